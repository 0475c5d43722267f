"""Descriptions of the daily history: profiles, gaps, calendars and sketches.

All of these read the complete daily history (one row per series and day).
Per-series windows are bounded by the number of calendar days in a series'
span, never by the number of raw lines behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.schemas import KEYS


def series_profile(history: DataFrame, keys=KEYS) -> DataFrame:
    """Span, observed days, totals, zero and negative days, and scale per series."""
    return (
        history.groupBy(*keys)
        .agg(
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.count(F.lit(1)).alias("n_days"),
            F.sum("y").alias("total_y"),
            F.count_if(F.col("y") == 0).alias("zero_days"),
            F.count_if(F.col("y") < 0).alias("negative_days"),
            F.max(F.abs("y")).alias("max_abs_y"),
        )
        .select(
            *keys,
            "first_ds",
            "last_ds",
            "n_days",
            (F.datediff("last_ds", "first_ds") + 1).alias("span_days"),
            F.col("total_y").cast("bigint").alias("total_y"),
            (F.col("total_y").cast("double") / F.col("n_days")).alias("mean_y"),
            "zero_days",
            "negative_days",
            F.col("max_abs_y").cast("bigint").alias("max_abs_y"),
        )
    )


def history_gaps(history: DataFrame, keys=KEYS) -> DataFrame:
    """Every maximal run of missing days strictly inside a series' observed span."""
    w = Window.partitionBy(*keys).orderBy("ds")
    prev = F.lag("ds").over(w)
    return (
        history.select(*keys, "ds", prev.alias("prev_ds"))
        .where(F.datediff("ds", "prev_ds") > 1)
        .select(
            *keys,
            F.date_add("prev_ds", 1).alias("gap_start"),
            F.date_sub("ds", 1).alias("gap_end"),
            (F.datediff("ds", "prev_ds") - 1).alias("gap_days"),
        )
    )


def iso_weekday(ds) -> F.Column:
    """ISO weekday, 1 = Monday to 7 = Sunday."""
    return (F.weekday(ds) + 1).cast("int")


def weekday_profile(history: DataFrame, keys=KEYS) -> DataFrame:
    """Average daily sales per series and ISO weekday over the days with rows."""
    return (
        history.groupBy(*keys, iso_weekday("ds").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("n_days"), F.avg(F.col("y").cast("double")).alias("mean_y"))
    )


def store_daily_totals(history: DataFrame) -> DataFrame:
    """Store-level daily series: sum over the store's items, and how many items had a row."""
    return history.groupBy("store", "ds").agg(
        F.sum("y").cast("bigint").alias("total_y"),
        F.count(F.lit(1)).alias("n_items"),
    )


def future_calendar(history: DataFrame, periods: int = 90, keys=KEYS) -> DataFrame:
    """Observed days of each series plus ``periods`` days after its own last day."""
    observed = history.select(*keys, "ds", F.lit(False).alias("is_future"))
    if periods <= 0:
        return observed
    future = (
        history.groupBy(*keys)
        .agg(F.max("ds").alias("last_ds"))
        .select(
            *keys,
            F.explode(F.sequence(F.date_add("last_ds", 1), F.date_add("last_ds", periods))).alias("ds"),
            F.lit(True).alias("is_future"),
        )
    )
    return observed.unionByName(future)


def fit_eligibility(history: DataFrame, keys=KEYS, min_rows: int = 2) -> DataFrame:
    """Whether each series can be fitted: too short under ``min_rows`` rows; constant when all y agree."""
    return (
        history.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_days"), F.min("y").alias("lo"), F.max("y").alias("hi"))
        .select(
            *keys,
            "n_days",
            (F.col("lo") == F.col("hi")).alias("is_constant"),
            F.when(F.col("n_days") < min_rows, F.lit("too_short")).otherwise(F.lit("ok")).alias("status"),
        )
    )


def approx_series_count(history: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Distinct items sold per store and month, by HyperLogLog++ sketches merged map-side."""
    return history.groupBy("store", F.trunc("ds", "month").alias("month")).agg(
        F.approx_count_distinct("item", rsd=relative_error).alias("approx_items")
    )


def approx_quantiles(
    df: DataFrame, by, value: str, *counts: Column, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Exact ``counts`` and then approximate percentiles per group, from mergeable quantile sketches.

    With ``accuracy`` 10000 the rank error is at most n/10000, well inside a
    1% rank tolerance, and every returned value is one of the inputs.
    """
    qs = F.percentile_approx(F.col(value).cast("double"), list(probabilities), accuracy)
    names = [f"p{round(p * 100)}" for p in probabilities]
    sketched = df.groupBy(*by).agg(*counts, qs.alias("_q"))
    return sketched.select(*sketched.columns[:-1], *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def late_line_report(parsed_lines: DataFrame) -> DataFrame:
    """Lines recording a day before the month of the file they came in, per file month.

    The file month is the ``yyyymm`` just before ``.csv`` in the file name.
    """
    pattern = r"([0-9]{4})([0-9]{2})\.csv$"
    year = F.regexp_extract("file_name", pattern, 1).try_cast("int")
    month = F.regexp_extract("file_name", pattern, 2).try_cast("int")
    file_month = F.when(month.between(1, 12) & year.isNotNull(), F.make_date(year, month, F.lit(1)))
    lines = parsed_lines.where(F.col("date").isNotNull()).select(file_month.alias("file_month"), "date")
    late = F.col("date") < F.col("file_month")
    return (
        lines.where(F.col("file_month").isNotNull())
        .groupBy("file_month")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(late).alias("late_lines"),
            F.max(F.when(late, F.datediff("file_month", "date"))).alias("max_days_late"),
        )
    )


def history_outliers(history: DataFrame, threshold: float = 3.0, keys=KEYS) -> DataFrame:
    """Days whose sales sit far from their series' typical level, by a robust z-score.

    score = (y - median) / (1.4826 * MAD), with the median and the median
    absolute deviation of the series' daily values; days with
    ``|score| > threshold`` are returned. A series with MAD 0 flags nothing.
    Both medians are exact per-series percentiles over at most one value
    per calendar day.
    """
    med = history.groupBy(*keys).agg(F.median(F.col("y").cast("double")).alias("median_y"))
    dev = history.join(med, list(keys)).withColumn("_dev", F.abs(F.col("y") - F.col("median_y")))
    mad = dev.groupBy(*keys).agg(F.median("_dev").alias("mad"))
    scored = dev.join(mad, list(keys)).withColumn(
        "score", F.try_divide(F.col("y") - F.col("median_y"), F.lit(1.4826) * F.col("mad"))
    )
    return scored.where((F.col("mad") > 0) & (F.abs("score") > threshold)).select(
        *keys, "ds", "y", "median_y", "mad", "score"
    )
