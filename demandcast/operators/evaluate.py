"""In-sample evaluation of stored forecasts.

Metrics are built-in aggregates (``avg`` of ``|e|`` and ``e^2``), so they are
combined map-side like any sum; no Python runs. Errors are taken in double
from the stored floats and only the written evaluation narrows them back to
float. Metrics are in-sample: they score the days the model was fitted on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CUTOFF
from demandcast.schemas import KEYS, SETTINGS_COLUMNS

RUN_KEYS = ("training_date", "store", "item")
ROW_KEYS = ("training_date", "store", "item", "ds")
EVAL_COLUMNS = ["training_date", "store", "item", "y", "yhat", *SETTINGS_COLUMNS]


def distinct_forecasts(archive: DataFrame, by=RUN_KEYS) -> DataFrame:
    """Archived forecast rows with identical copies removed.

    Copies agree on ``(training_date, store, item, ds)``. The rows are
    hash-partitioned once on ``by`` (a subset of those keys), which also
    serves any later aggregate or window on ``by`` without a second shuffle.
    A run of one series holds at most its history days plus the horizon, so
    no partition key can grow with raw sales volume.
    """
    return archive.repartition(*by).dropDuplicates(list(ROW_KEYS))


def in_sample_window(archive: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Rows dated strictly before ``cutoff``, in the eleven columns the evaluation uses."""
    return archive.where(F.col("ds") < F.lit(cutoff)).select(*EVAL_COLUMNS)


def before_cutoff(forecasts: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Rows dated strictly before ``cutoff`` in the evaluation's columns (same as ``in_sample_window``)."""
    return in_sample_window(forecasts, cutoff)


def metrics_by(df: DataFrame, by, actual: str = "y", predicted: str = "yhat") -> DataFrame:
    """Unweighted MAE, MSE and RMSE of ``predicted`` against ``actual`` per group, in double."""
    e = F.col(actual).cast("double") - F.col(predicted).cast("double")
    return df.groupBy(*by).agg(*error_metrics(e))


def error_metrics(e: Column) -> list[Column]:
    """Unweighted MAE, MSE and RMSE of the error column ``e``."""
    mse = F.avg(e * e)
    return [F.avg(F.abs(e)).alias("mae"), mse.alias("mse"), F.sqrt(mse).alias("rmse")]


def _error() -> Column:
    return F.col("y").cast("double") - F.col("yhat").cast("double")


def evaluation_metrics(archive: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Per run and series: MAE, MSE and RMSE in double over kept in-sample rows."""
    kept = (
        distinct_forecasts(archive.where(F.col("ds") < F.lit(cutoff)))
        .where(F.col("y").isNotNull() & F.col("yhat").isNotNull())
    )
    return kept.groupBy(*RUN_KEYS).agg(*error_metrics(_error()))


def evaluate_forecasts(archive: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """The evaluation table: one row per ``(training_date, store, item)``, metrics stored as float."""
    return evaluation_metrics(archive, cutoff).select(
        *RUN_KEYS, *[F.col(c).cast("float").alias(c) for c in ("mae", "mse", "rmse")]
    )


def series_settings(archive: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Each run's settings from its earliest in-sample row (copies of a day are identical)."""
    first = F.min_by(F.struct(*SETTINGS_COLUMNS), F.col("ds"))
    return (
        archive.where(F.col("ds") < F.lit(cutoff))
        .groupBy(*RUN_KEYS)
        .agg(first.alias("_s"))
        .select(*RUN_KEYS, "_s.*")
    )


def best_run_per_series(metrics: DataFrame) -> DataFrame:
    """Per series, the run with the lowest RMSE; ties go to the later training date."""
    best = F.max_by(F.struct("training_date", "rmse"), F.struct(-F.col("rmse"), F.col("training_date")))
    return (
        metrics.groupBy(*KEYS)
        .agg(best.alias("_b"), F.count(F.lit(1)).alias("n_runs"))
        .select(*KEYS, "_b.training_date", "_b.rmse", "n_runs")
    )


def metric_drift(metrics: DataFrame) -> DataFrame:
    """Each run's RMSE and MAE next to the series' previous run's."""
    w = Window.partitionBy(*KEYS).orderBy("training_date")
    prev = F.lag(F.struct("training_date", "rmse", "mae")).over(w)
    return (
        metrics.withColumn("_p", prev)
        .where(F.col("_p").isNotNull())
        .select(
            *KEYS,
            "training_date",
            F.col("_p.training_date").alias("prev_training_date"),
            F.col("_p.rmse").alias("rmse_prev"),
            F.col("rmse").alias("rmse_new"),
            (F.col("rmse") - F.col("_p.rmse")).alias("change"),
            F.col("_p.mae").alias("mae_prev"),
            F.col("mae").alias("mae_new"),
        )
    )


def evaluation_summary(metrics: DataFrame) -> DataFrame:
    """Accuracy across all series per training run."""
    return metrics.groupBy("training_date").agg(
        F.count(F.lit(1)).alias("n_series"),
        F.avg("mae").alias("mean_mae"),
        F.avg("rmse").alias("mean_rmse"),
        F.max("rmse").alias("max_rmse"),
    )


def absolute_errors(archive: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """``|y - yhat|`` in double for every kept in-sample row."""
    kept = distinct_forecasts(archive.where(F.col("ds") < F.lit(cutoff))).where(
        F.col("y").isNotNull() & F.col("yhat").isNotNull()
    )
    return kept.select("training_date", "store", "item", F.abs(_error()).alias("a"))


def forecast_bias_by_weekday(archive: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Mean signed in-sample error ``y - yhat`` per run, series and ISO weekday.

    A weekday whose mean error stays far from zero shows a weekly pattern
    the model's weekly terms did not capture.
    """
    kept = distinct_forecasts(archive.where(F.col("ds") < F.lit(cutoff))).where(
        F.col("y").isNotNull() & F.col("yhat").isNotNull()
    )
    e = _error()
    return kept.groupBy(*RUN_KEYS, (F.weekday("ds") + 1).cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(e).alias("mean_error"),
        F.avg(F.abs(e)).alias("mae"),
    )
