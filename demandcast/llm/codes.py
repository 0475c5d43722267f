"""Short codes for vectors: each part of a vector is named by its nearest entry in a learned codebook.

A block of vectors keeps, for each dimension, the distinct whole numbers that
occur there and every vector's place among them. The squared differences of
those numbers to all codebook entries are worked out once a block; a part's
distance to an entry is then a sum of looked-up values, and no vector is ever
compared component by component.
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

SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Largest whole number that a component may become.
LIMIT = 1 << 26
#: Vectors whose distances to all entries are held at once.
TILE_ROWS = 512


def part_edges(width: int, parts: int) -> list[int]:
    return [width * k // parts for k in range(parts + 1)]


def with_dictionaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors as one row each: distinct numbers by dimension, how many there are, and all places."""
    for batch in row_blocks(batches):
        found = [np.unique(column, return_inverse=True) for column in matrix(batch["numbers"]).T]
        numbers = np.concatenate([distinct for distinct, _ in found])
        sizes = np.array([len(distinct) for distinct, _ in found], np.int32)
        places = np.stack([place.astype(np.uint16) for _, place in found])
        whole = [pa.ListArray.from_arrays([0, batch.num_rows], batch[name]) for name in ("vec_id", "label")]
        coded = [pa.array([numbers]), pa.array([sizes]), pa.array([places.tobytes()], pa.binary())]
        yield pa.record_batch([*whole, *coded], ["vec_id", "label", "numbers", "sizes", "places"])


def read_dictionaries(batch: pa.RecordBatch, row: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct numbers of each dimension, and the places of all vectors by dimension."""
    sizes = np.asarray(batch["sizes"][row].values)
    numbers = np.split(np.asarray(batch["numbers"][row].values), np.cumsum(sizes)[:-1])
    return numbers, np.frombuffer(batch["places"][row].as_buffer(), np.uint16).reshape(len(sizes), -1)


def nearest_entries(numbers: list[np.ndarray], places: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codebook entry of each vector part, the first of equally near ones, and its squared distance."""
    peak = max(int(np.abs(entries).max()), *(int(np.abs(own).max()) for own in numbers))
    kind = np.int32 if 4 * peak * peak * len(numbers) < 1 << 31 else np.int64
    tables = [np.square(own[:, None] - column).astype(kind) for own, column in zip(numbers, entries.T, strict=True)]
    best, error = np.empty(places.shape[1], np.int64), np.empty(places.shape[1], np.int64)
    for begin in range(0, places.shape[1], TILE_ROWS):
        tile = places[:, begin : begin + TILE_ROWS]
        distance = np.zeros((tile.shape[1], len(entries)), kind)
        for table, place in zip(tables, tile, strict=True):
            distance += table[place]
        own = distance.argmin(1)
        best[begin : begin + TILE_ROWS] = own
        error[begin : begin + TILE_ROWS] = distance[np.arange(len(own)), own]
    return best, error


def entry_sums(batches: Iterator[pa.RecordBatch], book: np.ndarray, edges: list[int]) -> Iterator[pa.RecordBatch]:
    """For every dimension and entry, the sum and number of the vector parts nearest to the entry."""
    totals, counts = np.zeros(book.T.shape, np.int64), np.zeros(book.T.shape, np.int64)
    for batch in batches:
        for row in range(batch.num_rows):
            numbers, places = read_dictionaries(batch, row)
            for begin, end in zip(edges[:-1], edges[1:], strict=True):
                if begin == end:
                    continue
                best, _ = nearest_entries(numbers[begin:end], places[begin:end], book[:, begin:end])
                counts[begin:end] += np.bincount(best, minlength=len(book))
                for k in range(begin, end):  # sums of a block are exact in doubles
                    totals[k] += np.bincount(best, numbers[k][places[k]], len(book)).astype(np.int64)
    yield sum_rows(totals, counts)


def coded_rows(batches: Iterator[pa.RecordBatch], book: np.ndarray, edges: list[int]) -> Iterator[pa.RecordBatch]:
    """Each vector's code and its squared distance to what the code stands for."""
    for batch in batches:
        for row in range(batch.num_rows):
            numbers, places = read_dictionaries(batch, row)
            code = np.zeros((places.shape[1], len(edges) - 1), np.uint8)
            error = np.zeros(places.shape[1], np.int64)
            for part, (begin, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                if begin < end:
                    best, far = nearest_entries(numbers[begin:end], places[begin:end], book[:, begin:end])
                    code[:, part] = best
                    error += far
            yield pa.record_batch(
                [batch["vec_id"][row].values, batch["label"][row].values, pa.array([own.tobytes().hex() for own in code]), pa.array(error)],
                ["vec_id", "label", "code", "error"],
            )


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, np.ndarray]:
    """Learn a codebook for each part of the vectors and write every vector as one byte a part.

    ``vectors`` has ``vec_id``, ``embedding`` (an array of numbers) and
    ``label``; other columns are ignored. Components are multiplied by ``scale``
    and rounded down; beyond 2**26 they count as 2**26. Codebooks start as the
    parts of the first ``entries`` vectors (256 at most) by id; each round
    replaces an entry by the mean, rounded down, of the parts nearest to it.

    Returns one row per vector, ``vec_id, label, code`` (two hex digits a part)
    and ``error`` (squared distance), and the codebooks: a row for each entry,
    with the entries of all parts side by side. Vectors that are null, or hold a
    null or an infinite component, have no row, nor do vectors of another length
    than the one with the smallest id. A null id comes last. Rows that repeat
    are coded each. Without usable vectors both results are empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kept = vectors.where(usable("embedding") & (F.size("embedding") > 0))
    kept = kept.select("vec_id", "label", whole_numbers("embedding", scale, LIMIT).alias("numbers"))
    kinds = dict(kept.dtypes)
    by_id = [F.col("vec_id").isNull().alias("last"), F.col("vec_id")]
    first = kept.agg(F.min(F.struct(*by_id, F.size("numbers").alias("width"))).alias("first")).collect()[0].first
    if first is None:
        return kept.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).limit(0), np.empty((0, 0), np.int64)
    kept = kept.where(F.size("numbers") == first.width)
    start = kept.orderBy(*by_id, "numbers").limit(min(entries, 256)).select("numbers").collect()
    book, edges = np.array([row.numbers for row in start]), part_edges(first.width, parts)

    schema = f"vec_id array<{kinds['vec_id']}>, label array<{kinds['label']}>, numbers array<long>, sizes array<int>, places binary"
    blocks = saved(kept.mapInArrow(with_dictionaries, schema), "vector-dictionaries")
    for _ in range(rounds):
        sums = blocks.select("numbers", "sizes", "places").mapInArrow(lambda rows, book=book: entry_sums(rows, book, edges), SUMS)
        book = collect_means(sums, book)
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    return blocks.mapInArrow(lambda rows: coded_rows(rows, book, edges), schema), book


def codebook_digest(book: np.ndarray, parts: int = PARTS) -> str:
    """Names the codebooks: their numbers by part, entry and position, joined by commas, as a SHA-256."""
    edges = part_edges(book.shape[1], parts)
    numbers = [str(x) for begin, end in zip(edges[:-1], edges[1:], strict=True) for x in book[:, begin:end].ravel()]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compress all embeddings to four bytes each and report how much every label loses."""
    coded, book = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    coded = saved(coded, "vector-codes")
    losses = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(losses, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(book)).alias("codebooks_sha256")
    )
