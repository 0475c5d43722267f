"""Stored models: choosing the current one, checking, publishing and scoring.

The model table has one row per save. The current model of a series is its
save with the latest ``training_date``, then the latest ``saved_at``, then the
highest ``model_id``. Choosing it is a partial-then-final ``max_by``
aggregate, so repeated saves collapse map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CONFIG, ModelConfig
from demandcast.functions.scoring import with_forecast, with_model_constants
from demandcast.schemas import KEYS
from demandcast.sources.store import committed_batches, read_latest_batch, replace_table

RECENCY = ("training_date", "saved_at", "model_id")


def current_models(registry: DataFrame, keys=KEYS) -> DataFrame:
    """One row per series: its most recent save, all columns unchanged."""
    cols = [c for c in registry.columns if c not in keys]
    latest = F.max_by(F.struct(*cols), F.struct(*RECENCY))
    return registry.groupBy(*keys).agg(latest.alias("_m")).select(*keys, "_m.*").select(*registry.columns)


def scorable(models: DataFrame) -> DataFrame:
    """Models that can be scored (status ``ok``), with their per-model scoring constants."""
    return with_model_constants(models.where(F.col("status") == "ok"))


def publish_models(current: DataFrame, saves: DataFrame, keys=KEYS) -> DataFrame:
    """Merge new saves into the current-model table.

    The result equals choosing the current model over everything merged so
    far, so merging the same rows again changes nothing and a newer save
    replaces only its own series' row.
    """
    return current_models(current.unionByName(saves.select(*current.columns)), keys)


def with_identity(models: DataFrame) -> DataFrame:
    """Fitted models with an id that follows from their content, and the time they are published."""
    model_id = F.xxhash64(*KEYS, "training_date", "n_obs", "k", "m", "sigma")
    return models.withColumns({"model_id": model_id, "saved_at": F.current_timestamp()})


def merge_promoted(first: DataFrame, promoted: DataFrame, path: str) -> DataFrame:
    """Put promoted models in place of their series' rows in the current-model table at ``path``.

    The table starts as ``first``. Models that are current already change
    nothing, and no new version is written when there are no others.
    """
    spark = promoted.sparkSession
    stored = committed_batches(spark, path)
    current = read_latest_batch(spark, path, first.schema) if stored else first
    fresh = promoted.join(current, [*KEYS, "model_id"], "left_anti")
    if stored and fresh.isEmpty():
        return current
    return replace_table(current.join(fresh, list(KEYS), "left_anti").unionByName(fresh), path)


def _strictly_increasing_inside_unit(arr: F.Column) -> F.Column:
    ok = F.forall(
        F.transform(arr, lambda x, i: (x > 0.0) & (x < 1.0) & ((i == 0) | (x > F.get(arr, i - 1)))),
        lambda b: b,
    )
    return F.coalesce(ok, F.lit(False))


def validate_models(registry: DataFrame) -> DataFrame:
    """Each stored model with the first consistency rule it breaks (``reason``), null when none."""
    arrays = ["changepoints", "delta", "beta_weekly", "beta_yearly"]
    missing = F.lit(False)
    for c in ["y_scale", "k", "m", "sigma", *arrays]:
        missing = missing | F.col(c).isNull()
    yearly_len = F.when(F.col("yearly_seasonality"), F.lit(20)).otherwise(F.lit(0))
    bad_arrays = (
        (F.size("delta") != F.size("changepoints"))
        | ~_strictly_increasing_inside_unit(F.col("changepoints"))
        | (F.size("beta_weekly") != 6)
        | (F.size("beta_yearly") != yearly_len)
    )
    bad_settings = (
        (F.col("growth") != "linear")
        | (F.col("seasonality_mode") != "multiplicative")
        | F.col("daily_seasonality")
    )
    reason = (
        F.when(F.col("status") != "ok", F.lit("not_ok"))
        .when(missing, F.lit("missing"))
        .when(F.col("end_ds") <= F.col("start_ds"), F.lit("bad_span"))
        .when(bad_arrays, F.lit("bad_arrays"))
        .when(bad_settings, F.lit("bad_settings"))
        .when((F.col("y_scale") <= 0) | (F.col("sigma") < 0), F.lit("bad_scale"))
    )
    return registry.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def forecast_days(models: DataFrame, periods: int) -> DataFrame:
    """Every calendar day from each model's ``start_ds`` to ``periods`` days past its ``end_ds``."""
    last = F.date_add(F.col("end_ds"), periods)
    # sequence() counts down when the end precedes the start; such a model has no days
    days = F.when(F.col("start_ds") <= last, F.sequence(F.col("start_ds"), last))
    return models.withColumn("ds", F.explode(days))


def forecast_components(models: DataFrame, periods: int = 90, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trend (data units), weekly and yearly parts and ``yhat`` for each day of a model's span and horizon."""
    days = forecast_days(scorable(models), periods)
    scored = with_forecast(days, "ds", config, components=True)
    return scored.select(*KEYS, "model_id", "ds", "trend", "weekly", "yearly", "yhat")


def changepoint_dates(models: DataFrame) -> DataFrame:
    """Each changepoint as a calendar day, its rate change and the slope after it."""
    ok = scorable(models)
    exploded = ok.select(
        *KEYS,
        "model_id",
        "start_ds",
        "end_ds",
        "k",
        "delta",
        F.posexplode(F.arrays_zip("changepoints", "delta")).alias("_pos", "_cp"),
    )
    span = F.datediff("end_ds", "start_ds").cast("double")
    return exploded.select(
        *KEYS,
        "model_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_cp.changepoints").alias("t"),
        F.date_add("start_ds", F.round(F.col("_cp.changepoints") * span, 0).cast("int")).alias("cp_date"),
        F.col("_cp.delta").alias("delta"),
        (F.col("k") + F.aggregate(F.slice("delta", 1, F.col("_pos") + 1), F.lit(0.0), lambda acc, d: acc + d)).alias(
            "slope_after"
        ),
    )


def forecast_date_range(models: DataFrame, start: dt.date, end: dt.date, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every ok model scored on every day of ``[start, end]``; no rows when the range is empty."""
    days = (
        scorable(models)
        .where(F.lit(start) <= F.lit(end))
        .withColumn("ds", F.explode(F.sequence(F.lit(start), F.lit(end))))
    )
    scored = with_forecast(days, "ds", config)
    return scored.select(*KEYS, "model_id", "ds", "yhat", "yhat_lower", "yhat_upper")


def model_fit_metrics(history: DataFrame, models: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """In-span accuracy of each ok model against the daily history."""
    rows = history.join(scorable(models), list(KEYS)).where(F.col("ds").between(F.col("start_ds"), F.col("end_ds")))
    e = F.col("y").cast("double") - F.col("yhat")
    return (
        with_forecast(rows, "ds", config)
        .groupBy(*KEYS, "model_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.abs(e)).alias("mae"),
            F.avg(e * e).alias("mse"),
        )
        .withColumn("rmse", F.sqrt("mse"))
    )


def model_coverage(history: DataFrame, models: DataFrame) -> DataFrame:
    """Series with history against current models: usable, missing, and how far models lag."""
    last = history.groupBy(*KEYS).agg(F.max("ds").alias("last_ds"))
    cur = models.select(
        *KEYS,
        "model_id",
        F.col("status").alias("model_status"),
        F.col("end_ds").alias("model_end_ds"),
    )
    return last.join(cur, list(KEYS), "full_outer").select(
        *KEYS,
        "last_ds",
        "model_id",
        "model_status",
        "model_end_ds",
        F.datediff("last_ds", "model_end_ds").alias("days_behind"),
    )



def as_of_timeline(registry: DataFrame, keys=KEYS) -> DataFrame:
    """Per series, which save was current over each interval ``[valid_from, valid_to)`` of save times.

    At each distinct ``saved_at`` of a series the current model is the most
    recent of all saves made up to then. Windows here run over the save
    history of one series, which is small.
    """
    w = Window.partitionBy(*keys).orderBy("saved_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.max(F.struct(*RECENCY)).over(w)
    per_time = (
        registry.select(*keys, "saved_at", best.alias("_best"))
        .dropDuplicates([*keys, "saved_at"])
        .select(*keys, F.col("saved_at").alias("valid_from"), F.col("_best.model_id").alias("model_id"))
    )
    nxt = Window.partitionBy(*keys).orderBy("valid_from")
    return per_time.withColumn("valid_to", F.lead("valid_from").over(nxt))
