"""Forecast tables from model rows: history days plus the horizon, with actuals.

Forecasting is a join of the history with one model row per series and a
generated run of future days, scored by Spark expressions; nothing is
refitted and no Python runs per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CONFIG, ModelConfig
from demandcast.functions.scoring import with_forecast
from demandcast.operators.models import scorable
from demandcast.schemas import FORECAST_COLUMNS, KEYS, SCORING_COLUMNS


def future_days(models: DataFrame, periods: int) -> DataFrame:
    """``periods`` calendar days after each model's ``end_ds`` (none when ``periods`` is 0)."""
    if periods <= 0:
        return models.limit(0).withColumn("ds", F.lit(None).cast("date"))
    return models.withColumn(
        "ds", F.explode(F.sequence(F.date_add("end_ds", 1), F.date_add("end_ds", periods)))
    )


def forecast_rows(
    history: DataFrame,
    models: DataFrame,
    periods: int = 90,
    config: ModelConfig = DEFAULT_CONFIG,
    future_actuals: bool = True,
) -> DataFrame:
    """Scored rows for each ok model: its history days within ``[start_ds, end_ds]`` plus ``periods`` days.

    ``y`` is the day's actual from ``history``, null when the history has no
    such day; a model older than the history therefore gets actuals on some
    of its future days. Models fitted on this same history end on each
    series' last day, so their future days cannot have actuals:
    ``future_actuals=False`` then skips that second join with the history.
    The model columns stay on the rows for the caller to stamp settings from.
    """
    ok = scorable(models)
    observed = history.join(ok, list(KEYS)).where(F.col("ds").between(F.col("start_ds"), F.col("end_ds")))
    days = future_days(ok, periods)
    if future_actuals:
        future = attach_actuals(days, history)
    else:
        future = days.withColumn("y", F.lit(None).cast(history.schema["y"].dataType))
    rows = observed.unionByName(future.select(*observed.columns))
    return with_forecast(rows, "ds", config)


def attach_actuals(predictions: DataFrame, history: DataFrame, keys=KEYS) -> DataFrame:
    """Left-join each predicted day to its series' actual ``y``; days without one keep a null ``y``."""
    return predictions.join(history.select(*keys, "ds", "y"), [*keys, "ds"], "left")


def stamp_training_date(df: DataFrame, on: dt.date | None = None) -> DataFrame:
    """Add ``training_date``: the given day, or today's date when None."""
    return df.withColumn("training_date", F.lit(on) if on is not None else F.current_date())


def to_forecast_schema(scored: DataFrame) -> DataFrame:
    """The forecast table's 14 columns in order, numbers narrowed to float."""
    floats = {"y", "yhat", "yhat_upper", "yhat_lower", "interval_width"}
    return scored.select(*[F.col(c).cast("float").alias(c) if c in floats else F.col(c) for c in FORECAST_COLUMNS])


def stamp_config(df: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """The six model settings as constants on every row."""
    return df.withColumns({name: F.lit(value) for name, value in config.settings().items()})


def forecast(
    history: DataFrame,
    models: DataFrame,
    training_date: dt.date | None = None,
    periods: int | None = None,
    config: ModelConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The forecast table of a training run from fitted models and the history they were fitted on.

    Future days follow each series' last history day, so their ``y`` is null.
    """
    horizon = config.horizon if periods is None else periods
    scored = forecast_rows(
        history, models.select(*KEYS, "status", *SCORING_COLUMNS), horizon, config, future_actuals=False
    )
    stamped = stamp_training_date(stamp_config(scored, config), training_date)
    return to_forecast_schema(stamped)


def forecast_from_registry(history: DataFrame, models: DataFrame, periods: int = 90, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Regenerate forecasts from stored models, settings and training date copied from each model row."""
    scored = forecast_rows(history, models, periods, config)
    return to_forecast_schema(scored)
