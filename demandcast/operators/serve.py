"""Answering prediction requests from stored models, without refitting.

A request is a raw ``(date, store, item)`` triple. It is parsed strictly,
matched to its series' model by an equi-join on the keys, and scored with
the column expressions of ``functions.scoring``; no Python runs per row.
The model side has one row per series: adaptive execution broadcasts it
when its measured size allows, and otherwise splits a hot series' requests
across tasks with its skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.config import DEFAULT_CONFIG, ModelConfig
from demandcast.functions.parsing import parse_date, parse_int
from demandcast.functions.scoring import with_forecast, with_model_constants
from demandcast.operators.models import as_of_timeline
from demandcast.schemas import KEYS, PREDICTION_COLUMNS, SCORING_COLUMNS


def parse_requests(requests: DataFrame) -> DataFrame:
    """Typed ``ds``, ``store`` and ``item`` for every request row; ``valid`` when all three parse."""
    parsed = requests.select(
        "*",
        parse_date("date").alias("ds"),
        parse_int("store").alias("_store"),
        parse_int("item").alias("_item"),
    )
    return (
        parsed.drop("store", "item", "date")
        .withColumnRenamed("_store", "store")
        .withColumnRenamed("_item", "item")
        .withColumn("valid", F.col("ds").isNotNull() & F.col("store").isNotNull() & F.col("item").isNotNull())
    )


def _score(matched: DataFrame, config: ModelConfig) -> DataFrame:
    scored = with_forecast(matched, "ds", config)
    usable = F.col("model_id").isNotNull() & (F.col("status") == "ok")
    return scored.select(
        "request_id",
        "received_at",
        "ds",
        "store",
        "item",
        "model_id",
        *[F.when(usable, F.col(c)).alias(c) for c in ("yhat", "yhat_lower", "yhat_upper")],
    )


def score_requests(parsed: DataFrame, models: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """One answer per parsed request row: the current model's ``yhat`` and bounds at ``ds``.

    ``model_id`` is null when a field did not parse or the series has no
    model; the predictions are null then, and when the model is not ``ok``.
    """
    return _score(lookup_models(parsed, models), config).select(*PREDICTION_COLUMNS)


def lookup_models(parsed: DataFrame, models: DataFrame, keys=KEYS) -> DataFrame:
    """Each parsed request with its series' model columns; no match, or an unparsed field, gives a null ``model_id``.

    An equi-join on the series keys: requests are never multiplied because
    ``models`` holds one row per series.
    """
    model_side = with_model_constants(models.select(*keys, "model_id", "status", *SCORING_COLUMNS))
    return parsed.join(model_side, list(keys), "left").withColumn(
        "model_id", F.when(F.col("valid"), F.col("model_id"))
    )


_DAY_MICROS = 86_400_000_000


def _utc_day(ts: str) -> F.Column:
    """Day number since 1970 in UTC, independent of the session time zone."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(_DAY_MICROS)).cast("bigint")


def _last_model(*by: str) -> F.Column:
    """The model of the last save up to each row, within ``by`` and in order of time; saves come before requests."""
    return F.last("model_id", ignorenulls=True).over(Window.partitionBy(*by).orderBy("_at", F.asc_nulls_last("model_id")))


def pick_models_as_of(parsed: DataFrame, registry: DataFrame, keys=KEYS) -> DataFrame:
    """Each request with the ``model_id`` that was current for its series when it arrived.

    Saves and requests are sorted together by time, and each request takes the
    last save before it, so no request is ever paired with several saves. This is
    done for each series and UTC day, which spreads a busy series over its days;
    the model that a day begins with is found first, from one row for each day.
    """
    day = [*keys, "_day"]
    saves = as_of_timeline(registry, keys).withColumn("_day", _utc_day("valid_from"))
    saves = saves.select(*day, F.unix_micros("valid_from").alias("_at"), "model_id")
    requests = parsed.select(
        *day[:-1],
        _utc_day("received_at").alias("_day"),
        F.unix_micros("received_at").alias("_at"),
        F.lit(None).cast("bigint").alias("model_id"),
        F.struct(*parsed.columns).alias("_request"),
    )
    begins = requests.select(*day).distinct().select(*day, (F.col("_day") * _DAY_MICROS).alias("_at"))
    begins = (
        begins.withColumn("_begins", F.lit(True))
        .unionByName(saves, allowMissingColumns=True)
        .withColumn("model_id", _last_model(*keys))
        .where("_begins")
        .drop("_begins")
    )
    events = requests.unionByName(saves.unionByName(begins), allowMissingColumns=True)
    return events.withColumn("model_id", _last_model(*day)).where("_request is not null").select("_request.*", "model_id")


def score_requests_as_of(parsed: DataFrame, registry: DataFrame, config: ModelConfig = DEFAULT_CONFIG) -> DataFrame:
    """Answer each request with the model that was current when it arrived (see ``pick_models_as_of``)."""
    picked = pick_models_as_of(parsed, registry)
    model_side = with_model_constants(registry.select("model_id", "status", *SCORING_COLUMNS))
    matched = picked.join(model_side, "model_id", "left").withColumn(
        "model_id", F.when(F.col("valid"), F.col("model_id"))
    )
    return _score(matched, config).select(*PREDICTION_COLUMNS)


def unanswered_requests(parsed: DataFrame, models: DataFrame) -> DataFrame:
    """Well-formed requests per series that get no prediction: no current model, or one not ``ok``."""
    model_side = models.select(*KEYS, "status", F.lit(True).alias("has_model"))
    return (
        parsed.where(F.col("valid"))
        .join(model_side, list(KEYS), "left")
        .where(F.col("status").isNull() | (F.col("status") != "ok"))
        .groupBy(*KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            F.coalesce(F.max("has_model"), F.lit(False)).alias("has_model"),
        )
    )


def stale_models(history: DataFrame, models: DataFrame, parsed: DataFrame, max_days_behind: int = 30) -> DataFrame:
    """Series whose current ``ok`` model ends more than ``max_days_behind`` days before its last history day.

    ``n_requests_since`` counts the well-formed requests for the series that
    arrived (UTC day) after the model's last history day, that is, answers
    given from a model that had not seen the latest sales.
    """
    last = history.groupBy(*KEYS).agg(F.max("ds").alias("last_ds"))
    current = models.where(F.col("status") == "ok").select(*KEYS, "model_id", F.col("end_ds").alias("model_end_ds"))
    behind = (
        last.join(current, list(KEYS))
        .withColumn("days_behind", F.datediff("last_ds", "model_end_ds"))
        .where(F.col("days_behind") > max_days_behind)
    )
    asked = parsed.where(F.col("valid")).select(*KEYS, F.date_from_unix_date(_utc_day("received_at")).alias("_day"))
    since = (
        asked.join(behind.select(*KEYS, "model_end_ds"), list(KEYS))
        .where(F.col("_day") > F.col("model_end_ds"))
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("n_requests_since"))
    )
    return behind.join(since, list(KEYS), "left").select(
        *KEYS,
        "model_id",
        "model_end_ds",
        "last_ds",
        "days_behind",
        F.coalesce(F.col("n_requests_since"), F.lit(0)).cast("bigint").alias("n_requests_since"),
    )
