"""Experiment tracking as tables.

Each evaluated ``(training_date, store, item)`` becomes one run under a
named experiment, with three metric rows and eight parameter rows. Run ids
are a hash of the experiment, training date and series, so a rerun computes
the same ids and appending only unseen ids adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_KEYS = ("training_date", "store", "item")
METRIC_KEYS = ("mae", "mse", "rmse")
PARAM_KEYS = (
    "store",
    "item",
    "interval_width",
    "growth",
    "daily_seasonality",
    "weekly_seasonality",
    "yearly_seasonality",
    "seasonality_mode",
)


def experiment_id_for(name: str) -> F.Column:
    """Deterministic id for an experiment created under ``name``."""
    return F.concat(F.lit("exp-"), F.substring(F.sha2(F.lit(name), 256), 1, 24))


def ensure_experiment(registry: DataFrame, name: str) -> DataFrame:
    """The active experiment named exactly ``name`` (latest created), or a new one.

    Output: one row ``name, experiment_id, artifact_location, reused``. A
    deleted experiment is never reused. The new id is a hash of the name,
    numbered on if the registry has ids made from it already.
    """
    match = (F.col("name") == F.lit(name)) & (F.col("lifecycle_stage") == "active")
    found = registry.agg(
        F.max_by(F.struct("experiment_id", "artifact_location"), F.when(match, F.col("created_at"))).alias("_e"),
        F.count_if(match).alias("_n"),
        F.count_if(F.col("experiment_id").startswith(experiment_id_for(name))).alias("_taken"),
    )
    new_id = F.when(F.col("_taken") == 0, experiment_id_for(name)).otherwise(
        F.concat(experiment_id_for(name), F.lit("-"), F.col("_taken").cast("string"))
    )
    return found.select(
        F.lit(name).alias("name"),
        F.when(F.col("_n") > 0, F.col("_e.experiment_id")).otherwise(new_id).alias("experiment_id"),
        F.when(F.col("_n") > 0, F.col("_e.artifact_location")).alias("artifact_location"),
        (F.col("_n") > 0).alias("reused"),
    )


def run_name() -> F.Column:
    """``store={store}_item{item}``, as the evaluation names its runs."""
    return F.format_string("store=%d_item%d", F.col("store"), F.col("item"))


def run_id(experiment: F.Column, keys: tuple[str, ...] = RUN_KEYS) -> F.Column:
    return F.sha2(F.concat_ws("|", experiment, *(F.col(key).cast("string") for key in keys)), 256)


def run_records(evaluation: DataFrame, experiment: str, keys: tuple[str, ...] = RUN_KEYS) -> DataFrame:
    """One run per evaluation row, with a run id stable across reruns.

    ``keys`` name a run: the training date and the series, then whatever else tells runs apart.
    """
    return evaluation.select(
        run_id(F.lit(experiment), keys).alias("run_id"),
        F.lit(experiment).alias("experiment"),
        run_name().alias("run_name"),
        *keys,
    )


def metric_records(evaluation: DataFrame, keys: tuple[str, ...] = RUN_KEYS) -> DataFrame:
    """Three rows per run: ``mae``, ``mse`` and ``rmse`` as stored, widened to double."""
    return evaluation.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(k).alias("key"), F.col(k).cast("double").alias("value")) for k in METRIC_KEYS])
        ).alias("_m"),
    ).select(*keys, "_m.key", "_m.value")


def _bool_text(c: str) -> F.Column:
    return F.when(F.col(c), F.lit("True")).when(~F.col(c), F.lit("False"))


def param_records(settings: DataFrame, keys: tuple[str, ...] = RUN_KEYS) -> DataFrame:
    """Eight text rows per run: the keys and the six settings.

    Integers print in decimal, ``interval_width`` as the shortest decimal that
    reads back as the stored float (``0.95``), booleans as ``True``/``False``.
    """
    text = {
        "store": F.col("store").cast("string"),
        "item": F.col("item").cast("string"),
        "interval_width": F.col("interval_width").cast("float").cast("string"),
        "growth": F.col("growth"),
        "daily_seasonality": _bool_text("daily_seasonality"),
        "weekly_seasonality": _bool_text("weekly_seasonality"),
        "yearly_seasonality": _bool_text("yearly_seasonality"),
        "seasonality_mode": F.col("seasonality_mode"),
    }
    return settings.select(
        *keys,
        F.explode(F.array(*[F.struct(F.lit(k).alias("key"), text[k].alias("value")) for k in PARAM_KEYS])).alias("_p"),
    ).select(*keys, "_p.key", "_p.value")


def tracking_rows(evaluation: DataFrame, settings: DataFrame, experiment: str) -> DataFrame:
    """Metrics and params of every run in one long table (the other value column null)."""
    runs = run_records(evaluation, experiment).select("experiment", *RUN_KEYS, "run_name")
    metrics = metric_records(evaluation).select(
        *RUN_KEYS, "key", F.col("value").alias("metric_value"), F.lit(None).cast("string").alias("param_value")
    )
    params = param_records(settings.join(evaluation.select(*RUN_KEYS), list(RUN_KEYS), "left_semi")).select(
        *RUN_KEYS, "key", F.lit(None).cast("double").alias("metric_value"), F.col("value").alias("param_value")
    )
    return runs.join(metrics.unionByName(params), list(RUN_KEYS)).select(
        "experiment", *RUN_KEYS, "run_name", "key", "metric_value", "param_value"
    )
