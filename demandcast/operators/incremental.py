"""Incremental upkeep of the daily history as new deliveries land.

Lines are split by when their delivery landed, to show which series-days new
deliveries change and which days a corrected resend would change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.schemas import KEYS
from demandcast.sources.landing import DELIVERY, SALES_DATASET, delivery_lines


def _is_new(since: dt.datetime) -> F.Column:
    return F.col("landed_at") >= F.lit(since)


def changed_series_days(parsed_lines: DataFrame, since: dt.datetime) -> DataFrame:
    """Series-days with at least one line landed at or after ``since``: old sum, new sum, new lines."""
    new = _is_new(since)
    lines = parsed_lines.where(F.col("store").isNotNull() & F.col("item").isNotNull() & F.col("date").isNotNull())
    return (
        lines.groupBy("store", "item", F.col("date").alias("ds"))
        .agg(
            F.sum(F.when(~new, F.col("sales"))).cast("bigint").alias("old_y"),
            F.sum("sales").cast("bigint").alias("new_y"),
            F.count_if(new).alias("new_lines"),
        )
        .where(F.col("new_lines") > 0)
    )


def resend_impact(sales_feed: DataFrame, landing_log: DataFrame, dataset: str = SALES_DATASET) -> DataFrame:
    """Series-days whose sum would change if each file's latest complete delivery replaced its earliest.

    Both histories come from one pass: a line counts for the landed sum, the
    corrected sum, or both. A side without any readable sale is null.
    """
    complete = landing_log.where((F.col("dataset") == dataset) & F.col("complete"))
    picks = complete.groupBy("file_name").agg(F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last"))
    at = F.col("landed_at")
    deliveries = picks.withColumn("landed_at", F.explode(F.array_distinct(F.array("_first", "_last")))).select(
        *DELIVERY, (at == F.col("_first")).alias("_landed"), (at == F.col("_last")).alias("_corrected")
    )
    lines = delivery_lines(sales_feed, deliveries, "_landed", "_corrected")
    sums = (
        lines.where(F.col("store").isNotNull() & F.col("item").isNotNull() & F.col("date").isNotNull())
        .groupBy(*KEYS, F.col("date").alias("ds"))
        .agg(
            F.sum(F.when(F.col("_landed"), F.col("sales"))).alias("landed_y"),
            F.sum(F.when(F.col("_corrected"), F.col("sales"))).alias("corrected_y"),
        )
    )
    change = F.coalesce("corrected_y", F.lit(0)) - F.coalesce("landed_y", F.lit(0))
    return sums.where(~F.col("landed_y").eqNullSafe(F.col("corrected_y"))).withColumn("change", change.cast("bigint"))
