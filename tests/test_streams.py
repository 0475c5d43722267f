"""Stream jobs: any split and order of the input, and a stop part way, give the batch result."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from demandcast.plans import feed, streams
from demandcast.streaming.feed import of_chosen_deliveries
from tests.compare import assert_frames_match, duck

STATIC = ("landing_log", "model_registry", "forecast_archive", "experiment_registry")


def split_tables(source: str, streamed: str, parts: int, seed: int = 7) -> tuple[Path, list[Path]]:
    """Copy the static tables and cut ``streamed`` into shuffled part files kept aside.

    The copies can be written to, even if the given tables are read-only.
    """
    folder = Path(tempfile.mkdtemp(prefix="stream-tables-"))
    for name in STATIC:
        shutil.copyfile(Path(source) / f"{name}.parquet", folder / f"{name}.parquet")
    table = pq.read_table(Path(source) / f"{streamed}.parquet")
    order = np.random.default_rng(seed).permutation(table.num_rows)
    chunks = np.array_split(order, parts)
    aside = Path(tempfile.mkdtemp(prefix="stream-parts-"))
    files = []
    for i, idx in enumerate(chunks):
        path = aside / f"{streamed}-{i:03d}.parquet"
        pq.write_table(table.take(idx), path)
        files.append(path)
    return folder, files


def deliver(files: list[Path], folder: Path) -> None:
    for f in files:
        shutil.copyfile(f, folder / f.name)


def test_stream_with_rocksdb_state_store(spark, odd_dir):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        folder, files = split_tables(odd_dir, "sales_feed", parts=3)
        deliver(files, folder)
        work = tempfile.mkdtemp(prefix="rocksdb-")
        result = streams.stream_daily_history(spark, str(folder), work_dir=work, max_files_per_trigger=1)
        assert_frames_match(result, duck(odd_dir), feed.COMPLETE_HISTORY_SQL)
    finally:
        spark.conf.set(key, before)


@pytest.mark.parametrize("job,rows", [(streams.stream_daily_history, 5), (streams.stream_interval_breaches, 5), (streams.stream_feed_validation, 300)], ids=lambda v: getattr(v, "__name__", ""))
def test_lines_are_remembered_as_bitmaps(spark, job, rows):
    """Lines that come again in a later file count once, and the stream keeps a row for 64 lines, not for each."""
    folder, work = (Path(tempfile.mkdtemp(prefix=prefix)) for prefix in ("stream-tables-", "stream-work-"))
    at = dt.datetime(2016, 3, 2, tzinfo=dt.timezone.utc)
    day = dt.date(2016, 3, 1)
    # made-up lines for the test: 300 sales of 1 over five days, the last one unreadable
    lines = [("a", n, at, f"2016-03-0{1 + n % 5}", "1", "2", "1" if n < 299 else "?") for n in range(300)]
    log = [(1, "train", "a", at, 300, True, "x")]
    forecasts = [(day, 1, 2, day + dt.timedelta(n), 9.0, 8.0, 10.0) for n in range(5)]
    log_columns = "delivery_id long, dataset string, file_name string, landed_at timestamp, declared_lines long, complete boolean, checksum string"
    spark.createDataFrame(log, log_columns).write.parquet(f"{folder}/landing_log.parquet")
    forecast_columns = "training_date date, store int, item int, ds date, yhat float, yhat_lower float, yhat_upper float"
    spark.createDataFrame(forecasts, forecast_columns).write.parquet(f"{folder}/forecast_archive.parquet")
    line_columns = "file_name string, line_no int, landed_at timestamp, date string, store string, item string, sales string"
    for run in ([lines[:200] + lines[:10], lines[100:250]], [lines[:50] + lines[200:]]):
        for arrived in run:
            part = len(list(folder.iterdir()))
            spark.createDataFrame(arrived, line_columns).coalesce(1).write.parquet(f"{folder}/sales_feed-{part}.parquet")
        result = job(spark, str(folder), work_dir=str(work), max_files_per_trigger=1)
    found = result.collect()
    assert len(found) == rows
    sums = [row["y"] if "y" in row else row["actual"] for row in found if "valid" not in row]
    assert sum(sums) == (299 if sums else 0)
    assert not (work / "checkpoint" / "state").exists()
    assert spark.read.parquet(str(work / "seen" / "_snapshots" / "upto=000000000002")).count() == 5


def test_first_micro_batch_is_not_stored_twice(spark):
    """Sums of one micro-batch are read as written; those of a later one are added and then merged."""
    folder, work = (Path(tempfile.mkdtemp(prefix=prefix)) for prefix in ("stream-tables-", "stream-work-"))
    at = dt.datetime(2016, 3, 2, tzinfo=dt.timezone.utc)
    day = dt.date(2016, 3, 1)
    # made-up lines for the test: two files with sales of one series on one day, forecast as 5 to 10
    log = [(n, "train", name, at, 4, True, "x") for n, name in enumerate("ab")]
    log_columns = "delivery_id long, dataset string, file_name string, landed_at timestamp, declared_lines long, complete boolean, checksum string"
    spark.createDataFrame(log, log_columns).write.parquet(f"{folder}/landing_log.parquet")
    forecast_columns = "training_date date, store int, item int, ds date, yhat float, yhat_lower float, yhat_upper float"
    spark.createDataFrame([(day, 1, 2, day, 7.0, 5.0, 10.0)], forecast_columns).write.parquet(f"{folder}/forecast_archive.parquet")
    line_columns = "file_name string, line_no int, landed_at timestamp, date string, store string, item string, sales string"
    for name, actual, direction in (("a", 4, "below"), ("b", 12, "above")):
        lines = [(name, n, at, "2016-03-01", "1", "2", "1" if name == "a" else "2") for n in range(4)]
        spark.createDataFrame(lines, line_columns).coalesce(1).write.parquet(f"{folder}/sales_feed-{name}.parquet")
        found = streams.stream_interval_breaches(spark, str(folder), work_dir=str(work)).collect()
        assert [(row.actual, row.direction) for row in found] == [(actual, direction)]
        for table in ("sums", "seen"):
            assert (work / table / "_snapshots").exists() == (name == "b")


def test_lines_are_not_shuffled_for_a_long_delivery_log(spark, odd_dir):
    """Lines meet the deliveries that count where they are read, however many files the log has."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as if the log were too long for Spark to broadcast it by itself
    try:
        log = spark.read.parquet(f"{odd_dir}/landing_log.parquet")
        counted = of_chosen_deliveries(spark.read.parquet(f"{odd_dir}/sales_feed.parquet"), log)
        plan = counted._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert "BroadcastHashJoin [file_name" in plan
    assert "SortMergeJoin" not in plan
