"""Codes and clusters of vectors against plain versions, on small made-up vectors with odd rows among them."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from demandcast.llm import clusters, codes

SCHEMA = "vec_id long, embedding array<float>, label int, numbers string, code string, place string"


@pytest.fixture(scope="module")
def rows():
    """Random vectors, repeated ones, nulls, infinite and missing components and other lengths."""
    draw = random.Random(7)
    found = [(3 * k, [float(np.float32(draw.gauss(0, 0.2))) for _ in range(64)], k % 3 or None) for k in range(400)]
    found += [(5000 + k, found[k][1], 1) for k in range(30)]
    odd = [None, [], [None] * 64, [math.nan] * 64, [0.5] * 63 + [math.inf], [0.25] * 32, [0.0] * 64, [900.0] * 64]
    found += [(9000 + k, vector, 7) for k, vector in enumerate(odd)]
    return [(*row, "clash", "clash", None) for row in found]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def whole(rows, scale):
    """Usable vectors of 64 components as whole numbers, by id."""
    found = sorted((row for row in rows if row[1] and len(row[1]) == 64), key=lambda row: row[0])
    return {i: [math.floor(scale * x) for x in v] for i, v, *_ in found if all(x is not None and math.isfinite(x) for x in v)}


def far(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def settle(points, centres, rounds):
    """Plain clustering: nearest centre for every point, then each centre becomes its points' mean, rounded down."""
    for k in range(rounds + 1):
        own = [min(range(len(centres)), key=lambda c: (far(p, centres[c]), c)) for p in points]
        if k < rounds:
            for c in set(own):
                members = [p for p, o in zip(points, own, strict=True) if o == c]
                centres[c] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    return own, centres


def test_codes_of_vectors(vectors, rows):
    kept = whole(rows, 1024)
    code, error, books = {i: "" for i in kept}, dict.fromkeys(kept, 0), []
    for part in range(4):
        points = [v[16 * part : 16 * part + 16] for v in kept.values()]
        own, centres = settle(points, points[:20], 2)
        books += [x for centre in centres for x in centre]
        for i, point, entry in zip(kept, points, own, strict=True):
            code[i] += f"{entry:02x}"
            error[i] += far(point, centres[entry])
    got, book = codes.compress_vectors(vectors, entries=20, rounds=2)
    assert {r.vec_id: (r.code, r.error) for r in got.collect()} == {i: (code[i], error[i]) for i in kept}
    assert codes.codebook_digest(book) == hashlib.sha256(",".join(map(str, books)).encode()).hexdigest()


def test_codes_give_back_few_distinct_vectors(spark):
    """With an entry for every distinct part, nothing is lost."""
    made = [(k, [float(k % 5)] * 6, None) for k in range(50)]
    got, book = codes.compress_vectors(spark.createDataFrame(made, "vec_id long, embedding array<double>, label string"))
    assert {r.vec_id: (r.code, r.error) for r in got.collect()} == {k: (f"{k % 5:02x}" * 4, 0) for k in range(50)}
    assert book.shape == (50, 6)


def test_clusters_of_vectors(vectors, rows):
    kept = whole(rows, 256)
    first = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:9]
    own, centres = settle(list(kept.values()), [kept[i] for i in first], 3)
    got, found = clusters.cluster_vectors(vectors, clusters=9, rounds=3)
    expected = {i: (c, far(p, centres[c])) for (i, p), c in zip(kept.items(), own, strict=True)}
    assert {r.vec_id: (r.cluster, r.distance) for r in got.collect()} == expected
    assert found.tolist() == centres


def test_nearest_centroid_when_several_are_equally_near():
    points = np.array([[0] * 64, [4] * 64, [2] * 64])
    centroids = np.array([[9] * 64, [4] * 64, [0] * 64, [4] * 64, [0] * 64])
    def change(x):
        return clusters.transform(x)[:, clusters.COARSE_FIRST]

    number, distance = clusters.nearest_centroids(change(points), change(centroids))
    assert number.tolist() == [2, 1, 1] and distance.tolist() == [0, 0, 256]


def test_nothing_to_place(spark, vectors):
    for nothing in (vectors.limit(0), vectors.where("embedding is null")):
        assert codes.compress_vectors(nothing)[0].collect() == []
        assert clusters.cluster_vectors(nothing)[0].collect() == []
