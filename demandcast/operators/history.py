"""From typed sales lines to the daily history the models are fitted on.

A series is one ``(store, item)`` pair. The daily history has one row per
series and day with lines; days without lines stay absent (gaps are never
filled). The roll-up is a partial-then-final hash aggregate, so a very busy
series is combined map-side before the shuffle and never lands on one task
as raw lines. After the roll-up a series holds at most one row per calendar
day, which bounds every per-series step that follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.schemas import KEYS


def to_series(df: DataFrame, keys=KEYS, date_col: str = "date", value_col: str = "sales") -> DataFrame:
    """Keep the keys, the day as ``ds`` and the measure."""
    return df.select(*keys, F.col(date_col).cast("date").alias("ds"), F.col(value_col))


def daily_history(lines: DataFrame, keys=KEYS, date_col: str = "date", value_col: str = "sales") -> DataFrame:
    """``y`` = sum of the measure per series and day; nulls skipped, null when all are null.

    A null key or day forms its own group, as in SQL ``GROUP BY``.
    """
    return (
        to_series(lines, keys, date_col, value_col)
        .groupBy(*keys, "ds")
        .agg(F.sum(value_col).cast("bigint").alias("y"))
    )


def drop_incomplete(history: DataFrame) -> DataFrame:
    """Drop rows with a null in any column; zero and negative ``y`` stay."""
    return history.dropna(how="any")


def complete_history(lines: DataFrame, keys=KEYS) -> DataFrame:
    """The exact input of the per-series fit: daily sums with no null anywhere."""
    return drop_incomplete(daily_history(lines, keys))


def preview(df: DataFrame, order_by, n: int = 20) -> DataFrame:
    """The first ``n`` rows in the given order (a distributed top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def partition_by_series(df: DataFrame, keys=KEYS, n: int | None = None, cache: bool = False) -> DataFrame:
    """Hash-partition rows by series, so a later per-series step needs no further shuffle.

    With ``n`` unset the partition count is the cluster's default parallelism.
    """
    parts = n or df.sparkSession.sparkContext.defaultParallelism
    out = df.repartition(parts, *keys)
    return out.cache() if cache else out
