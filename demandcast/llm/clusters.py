"""Clusters of vectors around centroids, found by a progressive search in Walsh-Hadamard coefficients.

The transform turns a vector of 64 whole numbers into 64 whole coefficients and
keeps distances, times 64. The coefficients are ordered from coarse to fine. A
vector's distance to all centroids is summed over the coarse ones first; the
most promising centroid is then finished, and every centroid whose partial sum
is already greater drops out. Those that are left are finished, so the nearest
one is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.text import saved
from demandcast.llm.vectors import SUMS, collect_means, matrix, row_blocks, sum_rows, usable, whole_numbers
from demandcast.session import ship_package
from demandcast.sources.tables import read_table

WIDTH = 64
SCALE = 256
CLUSTERS, ROUNDS = 40, 5
#: Largest whole number that a component may become: distances then stay exact in 64 bits.
LIMIT = 1 << 21
#: Coefficients summed before centroids drop out, and at each further step.
STEPS = (8, 16, 32, 64)

#: Coefficient k of the plain transform changes sign as often as the bits of k say; reversed, the coarsest come first.
COARSE_FIRST = np.array([int(f"{k:06b}"[::-1], 2) for k in range(WIDTH)])


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row. Twice applied, it gives 64 times the row."""
    half = 1
    while half < WIDTH:
        pairs = vectors.reshape(-1, WIDTH // (2 * half), 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        vectors = np.stack([left + right, left - right], 2)
        half *= 2
    return vectors.reshape(-1, WIDTH)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each point, the first of equally near ones, and its squared distance.

    Both are given as coefficients from coarse to fine.
    """
    end = STEPS[0]
    near = np.square(points[:, None, :end] - centroids[:, :end]).sum(2)
    limit = np.square(points - centroids[near.argmin(1)]).sum(1)
    row, number = np.nonzero(near <= limit[:, None])
    near = near[row, number]
    for begin, end in zip(STEPS[:-1], STEPS[1:], strict=True):
        near += np.square(points[row, begin:end] - centroids[number, begin:end]).sum(1)
        left = near <= limit[row]
        row, number, near = row[left], number[left], near[left]
    order = np.lexsort((number, near, row))
    first = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
    return number[first], near[first] // WIDTH


def with_coefficients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in row_blocks(batches):
        found = transform(matrix(batch["numbers"]))[:, COARSE_FIRST]
        rows = pa.FixedSizeListArray.from_arrays(found.ravel(), WIDTH).cast(pa.list_(pa.int64()))
        yield pa.record_batch([batch["vec_id"], rows], ["vec_id", "coefficients"])


def member_sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For every component and centroid, the sum and number of the vectors nearest to the centroid."""
    totals, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
    for batch in row_blocks(batches):
        points = matrix(batch["coefficients"])
        own, _ = nearest_centroids(points, centroids)
        np.add.at(totals, own, points)
        counts += np.bincount(own, minlength=len(centroids))
    plain = np.empty_like(totals)
    plain[:, COARSE_FIRST] = totals
    yield sum_rows((transform(plain) // WIDTH).T, np.broadcast_to(counts, totals.T.shape))


def clustered_rows(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in row_blocks(batches):
        own, distance = nearest_centroids(matrix(batch["coefficients"]), centroids)
        yield pa.record_batch([batch["vec_id"], pa.array(own.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, seed: str = "2"
) -> tuple[DataFrame, np.ndarray]:
    """Group vectors of 64 components around centroids.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored. Components are multiplied by ``scale`` and rounded down;
    beyond 2**21 they count as 2**21. The centroids start as the vectors whose
    ids have the smallest digests together with ``seed``. Each round replaces a
    centroid by the mean, rounded down, of the vectors nearest to it; one without
    vectors stays.

    Returns one row per vector, ``vec_id, cluster`` (from 0) and ``distance``
    (squared), and the centroids as the rows of a matrix. Vectors that are null,
    have another length or hold a null or an infinite component have no row.
    Rows that repeat are placed each; a null id comes last among the digests.
    With fewer vectors than clusters each starts one. Without any, both results
    are empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kept = vectors.where(usable("embedding") & (F.size("embedding") == WIDTH))
    kept = kept.select("vec_id", whole_numbers("embedding", scale, LIMIT).alias("numbers"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = kept.select("numbers", digest.alias("digest")).orderBy(F.asc_nulls_last("digest"), "numbers").limit(clusters).collect()
    if not start:
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), np.empty((0, WIDTH), np.int64)
    centroids = np.array([row.numbers for row in start])

    vec_id = f"vec_id {dict(kept.dtypes)['vec_id']}"
    points = saved(kept.mapInArrow(with_coefficients, f"{vec_id}, coefficients array<long>"), "vector-coefficients")
    for _ in range(rounds):
        found = transform(centroids)[:, COARSE_FIRST]
        sums = points.select("coefficients").mapInArrow(lambda rows, found=found: member_sums(rows, found), SUMS)
        centroids = collect_means(sums, centroids)
    found = transform(centroids)[:, COARSE_FIRST]
    return points.mapInArrow(lambda rows: clustered_rows(rows, found), f"{vec_id}, cluster int, distance long"), centroids


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all embeddings and report how tight every cluster is."""
    placed, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    placed = saved(placed, "vector-clusters")
    sums = {row.cluster: row.total for row in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [
        (number, sums[number], sum(sums.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for number, centroid in enumerate(centroids.tolist())
        if number in sums
    ]
    # One row for each cluster, so always small enough to broadcast.
    about = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
