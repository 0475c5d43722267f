"""Stream jobs over a folder of tables: the requests and sales lines are read as file streams.

Each job runs its query until everything available has been processed and
then returns the result table. A second call resumes from the checkpoint
and processes only files that arrived since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.operators import models as M
from demandcast.operators.archive import interval_breaches
from demandcast.schemas import HISTORY_SCHEMA, PREDICTION_COLUMNS
from demandcast.session import job_dir
from demandcast.sources import store as S
from demandcast.streaming import feed as SF
from demandcast.streaming import requests as SR
from demandcast.streaming.sinks import compact_upserted, read_unmerged, read_upserted, run_available, upsert_writer
from demandcast.sources.tables import (
    FORECAST_ARCHIVE,
    LANDING_LOG,
    MODEL_REGISTRY,
    PREDICTION_REQUESTS,
    SALES_FEED,
    read_table,
    stream_table,
)


def _base(spark: SparkSession, job: str, tables_dir: str, work_dir: str | None) -> str:
    return work_dir or job_dir(spark, job, tables_dir)


def serve_prediction_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Answer requests as they arrive against the current stored models; answers are appended once each."""
    base = _base(spark, "serve_prediction_stream", tables_dir, work_dir)
    # the current models are chosen once per run and stored, so every micro-batch joins a plain scan
    models = S.replace_table(M.current_models(read_table(spark, tables_dir, MODEL_REGISTRY)), f"{base}/current_models")
    answers = SR.answer_stream(stream_table(spark, tables_dir, PREDICTION_REQUESTS, max_files_per_trigger), models)
    writer = answers.writeStream.format("parquet").option("path", f"{base}/answers").outputMode("append")
    run_available(writer, f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/answers").select(*PREDICTION_COLUMNS)


DEDUPE_REQUEST_STREAM_SQL = """
SELECT request_id, arg_min_null(sent_at, received_at) AS sent_at, MIN(received_at) AS received_at,
       arg_min_null("date", received_at) AS "date", arg_min_null(store, received_at) AS store,
       arg_min_null(item, received_at) AS item, COUNT(*) AS n_copies
FROM prediction_requests GROUP BY request_id
"""

_FIRST_COPY_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("date", T.StringType()),
        T.StructField("store", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("n_copies", T.LongType()),
    ]
)


def dedupe_request_stream(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One row per request id: its earliest-received copy and the number of copies, kept current."""
    base = _base(spark, "dedupe_request_stream", tables_dir, work_dir)
    firsts = SR.first_copies_stream(stream_table(spark, tables_dir, PREDICTION_REQUESTS, max_files_per_trigger))
    writer = firsts.writeStream.outputMode("update").foreachBatch(upsert_writer(f"{base}/first_copies"))
    run_available(writer, f"{base}/checkpoint")
    compact_upserted(spark, f"{base}/first_copies", ["request_id"], _FIRST_COPY_SCHEMA)
    return read_upserted(spark, f"{base}/first_copies", ["request_id"], _FIRST_COPY_SCHEMA)


_DELIVERY_SUMS_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("landed_at", T.TimestampType()), *HISTORY_SCHEMA.fields]
)


def _pass_on_new_lines(
    spark: SparkSession,
    tables_dir: str,
    base: str,
    max_files_per_trigger: int | None,
    write: Callable[[DataFrame, int], None],
) -> None:
    """Hand the lines that arrived since the last run to ``write``, each line of a delivery once."""
    lines = stream_table(spark, tables_dir, SALES_FEED, max_files_per_trigger)
    run_available(lines.writeStream.foreachBatch(SF.each_line_once(f"{base}/seen", write)), f"{base}/checkpoint")
    SF.compact_seen(spark, f"{base}/seen")


def _history_so_far(spark: SparkSession, tables_dir: str, base: str, max_files_per_trigger: int | None) -> DataFrame:
    """Add all lines that arrived since the last run to the daily sums, and return the history they give."""
    add = upsert_writer(f"{base}/sums", SF.delivery_sums)
    _pass_on_new_lines(spark, tables_dir, base, max_files_per_trigger, add)
    keys = [name for name in _DELIVERY_SUMS_SCHEMA.fieldNames() if name != "y"]
    compact_upserted(spark, f"{base}/sums", keys, _DELIVERY_SUMS_SCHEMA, {"y": F.sum})
    sums = read_unmerged(spark, f"{base}/sums", _DELIVERY_SUMS_SCHEMA)
    return SF.history_now(sums, read_table(spark, tables_dir, LANDING_LOG)).select(*HISTORY_SCHEMA.fieldNames())


def stream_daily_history(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Daily sums per series kept current as sales lines and log entries arrive; equals the complete history."""
    base = _base(spark, "stream_daily_history", tables_dir, work_dir)
    return _history_so_far(spark, tables_dir, base, max_files_per_trigger)


_CHECKED_LINES_SCHEMA = "file_name string, line_no int, landed_at timestamp, reason string, valid boolean"


def stream_feed_validation(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Validate arriving lines into a clean table and a quarantine, each line once.

    Both tables keep the lines of all deliveries; the result has those that count by the log as it is now.
    """
    base = _base(spark, "stream_feed_validation", tables_dir, work_dir)
    _pass_on_new_lines(spark, tables_dir, base, max_files_per_trigger, SF.validation_writer(f"{base}/lines"))
    stored = S.read_or_empty(spark, f"{base}/lines", _CHECKED_LINES_SCHEMA)
    counted = SF.of_chosen_deliveries(stored, read_table(spark, tables_dir, LANDING_LOG))
    return counted.select("file_name", "line_no", "valid", "reason")


def stream_interval_breaches(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Flag days outside stored forecast intervals as their sales arrive; flags follow later lines and log entries."""
    base = _base(spark, "stream_interval_breaches", tables_dir, work_dir)
    history = _history_so_far(spark, tables_dir, base, max_files_per_trigger)
    return S.replace_table(interval_breaches(read_table(spark, tables_dir, FORECAST_ARCHIVE), history), f"{base}/flags")
