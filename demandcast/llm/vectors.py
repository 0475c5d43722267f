"""Whole-number vectors and their sums by group, for operators that place vectors into groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors that one block of rows holds at most.
BLOCK_ROWS = 4096
SUMS = "place int, group int, n long, total long"


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def whole_numbers(vector: str, scale: int, limit: int) -> Column:
    """Each component times ``scale``, rounded down, and held within ``limit`` so that sums of squares stay exact."""
    bound = float(limit)
    return F.transform(
        vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(bound)), F.lit(-bound)).cast("long")
    )


def row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``BLOCK_ROWS``."""
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(begin, BLOCK_ROWS)


def matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return np.asarray(vectors.flatten()).reshape(len(vectors), -1)


def sum_rows(totals: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """What one task has summed: a row for each place (a component's index) and each group with members.

    ``totals`` and ``counts`` are indexed by place and group.
    """
    place, group = np.nonzero(counts)
    columns = [place.astype(np.int32), group.astype(np.int32), counts[place, group], totals[place, group]]
    return pa.record_batch([pa.array(column) for column in columns], ["place", "group", "n", "total"])


def collect_means(sums: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Replace each row of ``centres`` by its members' mean, rounded down; one without members stays.

    The driver gets one row for each component of each centre, however many vectors there are.
    """
    centres = centres.copy()
    for row in sums.groupBy("place", "group").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        centres[row.group, row.place] = row.total // row.n
    return centres
