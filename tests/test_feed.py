"""Feed jobs against their DuckDB statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from demandcast.plans import feed
from demandcast.sources.landing import chosen_deliveries, delivery_lines, repeated_deliveries
from demandcast.sources.store import committed_batches
from tests.compare import assert_frames_match, duck

CASES = [
    ("parse_sales_feed", feed.parse_sales_feed, feed.PARSE_SALES_FEED_SQL),
    ("landing_decisions", feed.landing_decisions, feed.LANDING_DECISIONS_SQL),
    ("reconcile_deliveries", feed.reconcile_deliveries, feed.RECONCILE_DELIVERIES_SQL),
    ("validate_sales_feed", feed.validate_sales_feed, feed.VALIDATE_SALES_FEED_SQL),
    ("land_sales_files", feed.land_sales_files, feed.LAND_SALES_FILES_SQL),
    ("daily_history", feed.daily_history, feed.DAILY_HISTORY_SQL),
    ("complete_history", feed.complete_history, feed.COMPLETE_HISTORY_SQL),
    ("ordered_history", feed.ordered_history, feed.ORDERED_HISTORY_SQL),
    ("history_preview", feed.history_preview, feed.HISTORY_PREVIEW_SQL),
    ("late_line_report", feed.late_line_report, feed.LATE_LINE_REPORT_SQL),
    ("series_profile", feed.series_profile, feed.SERIES_PROFILE_SQL),
    ("history_gaps", feed.history_gaps, feed.HISTORY_GAPS_SQL),
    ("weekday_profile", feed.weekday_profile, feed.WEEKDAY_PROFILE_SQL),
    ("store_daily_totals", feed.store_daily_totals, feed.STORE_DAILY_TOTALS_SQL),
    ("future_calendar", feed.future_calendar, feed.FUTURE_CALENDAR_SQL),
    ("fit_eligibility", feed.fit_eligibility, feed.FIT_ELIGIBILITY_SQL),
    ("resend_impact", feed.resend_impact, feed.RESEND_IMPACT_SQL),
    ("history_outliers", feed.history_outliers, feed.HISTORY_OUTLIERS_SQL),
    ("changed_series_days", feed.changed_series_days, feed.CHANGED_SERIES_DAYS_SQL),
    ("incremental_daily_history", feed.incremental_daily_history, feed.INCREMENTAL_DAILY_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_feed_job_matches_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_frames_match(job(spark, tables), duck(tables), sql)


def test_landing_later_deliveries_adds_only_new_files(spark, small_dir, scratch):
    """A first run sees only early deliveries; the next run lands the rest; a third adds nothing."""
    from pyspark.sql import functions as F

    from demandcast.sources.tables import read_table

    feed_df = read_table(spark, small_dir, "sales_feed")
    log = read_table(spark, small_dir, "landing_log")
    cut = log.select(F.percentile_approx("landed_at", 0.5)).first()[0]
    path = str(scratch / "landed")
    first = feed.land_files(feed_df, log.where(F.col("landed_at") < F.lit(cut)), path).count()
    full = feed.land_files(feed_df, log, path)
    again = feed.land_files(feed_df, log, path)
    assert 0 < first < full.count() == again.count()
    assert_frames_match(full, duck(small_dir), feed.LAND_SALES_FILES_SQL)


def test_late_lines_with_odd_file_names(spark):
    import datetime as dt

    from demandcast.operators.profiles import late_line_report

    # made-up parsed lines for the test: one late line, one on time, a file name without a month, a bad month
    rows = [
        ("pos_1_1_201603.csv", dt.date(2016, 2, 27)),
        ("pos_1_1_201603.csv", dt.date(2016, 3, 5)),
        ("pos_1_1_201603.csv", None),
        ("notes.csv", dt.date(2016, 3, 5)),
        ("pos_1_1_201613.csv", dt.date(2016, 3, 5)),
    ]
    df = spark.createDataFrame(rows, "file_name string, date date")
    got = [r.asDict() for r in late_line_report(df).collect()]
    assert got == [{"file_month": dt.date(2016, 3, 1), "n_lines": 2, "late_lines": 1, "max_days_late": 3}]


def test_merging_reads_only_new_deliveries(spark, small_dir, scratch):
    feed_lines, log = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("sales_feed", "landing_log"))
    chosen, path = chosen_deliveries(log), str(scratch / "merged_daily")
    first = chosen.where("landed_at < '2015-06-01'")
    assert feed.merge_deliveries(feed_lines, first, path).count() > 0
    whole = feed.merge_deliveries(feed_lines, chosen, path)
    # a feed without any line shows that nothing is read from it again
    again = feed.merge_deliveries(feed_lines.limit(0), chosen, path)
    expected = feed.complete_history(spark, small_dir)
    for made in (whole, again):
        assert made.count() == expected.count() and made.exceptAll(expected).isEmpty()
    assert len(committed_batches(spark, path)) == 2


def test_only_deliveries_with_repeated_lines_are_shuffled(spark):
    import datetime as dt

    early, late = dt.datetime(2016, 3, 1), dt.datetime(2016, 3, 2)
    # made-up lines for the test; b repeats its lines 64 and 200, and c has the same line numbers in two deliveries
    numbers = {("a", early): [0, 1, 63, 64, 65, 128], ("b", early): [63, 64, 64, 200, 200, 200], ("c", early): [1, 2], ("c", late): [1, 2]}
    rows = [(name, at, n, "2016-03-01", "1", str(n), " 5 ") for (name, at), lines in numbers.items() for n in lines]
    lines = spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no int, date string, store string, item string, sales string")
    assert [tuple(row) for row in repeated_deliveries(lines.repartition(5)).collect()] == [("b", early)]
    deliveries = lines.where("file_name != 'c' or landed_at > '2016-03-01 12:00:00'").select("file_name", "landed_at").distinct()
    kept = delivery_lines(lines.repartition(5), deliveries)
    found = sorted((row.file_name, row.landed_at, row.line_no, row.item, row.sales) for row in kept.collect())
    assert found == sorted((name, at, n, n, 5) for (name, at), own in numbers.items() if (name, at) != ("c", early) for n in set(own))
    assert delivery_lines(lines.limit(0), deliveries).isEmpty()


def test_lines_are_landed_without_shuffling_them_for_a_long_delivery_log(spark, small_dir):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as if the log were too long for Spark to broadcast it by itself
    try:
        log = spark.read.parquet(f"{small_dir}/landing_log.parquet")
        landed = delivery_lines(spark.read.parquet(f"{small_dir}/sales_feed.parquet"), chosen_deliveries(log))
        plan = landed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    assert plan.count("BroadcastHashJoin [file_name") == 2  # lines of deliveries loaded once, and of those loaded twice


def test_deliveries_are_reconciled_without_shuffling_line_numbers(spark, small_dir, capsys):
    feed.reconcile_deliveries(spark, small_dir).explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not any("line_no" in line for line in shuffles)


def test_resends_are_compared_without_shuffling_every_line(spark, monkeypatch):
    import datetime as dt

    from demandcast.operators.incremental import resend_impact
    from demandcast.sources import landing

    first, last = dt.datetime(2016, 3, 1), dt.datetime(2016, 3, 2)
    # made-up lines for the test: a is resent with one other sale and loaded twice, b came once
    rows = [("a", first, n, "2016-03-01", "1", "1", "5") for n in range(3)] + 2 * [("a", last, n, "2016-03-01", "1", "1", str(5 + n // 2)) for n in range(3)]
    rows += [("b", first, n, "2016-03-01", "1", "1", "1") for n in range(100)]
    lines = spark.createDataFrame(rows, "file_name string, landed_at timestamp, line_no int, date string, store string, item string, sales string")
    log = spark.createDataFrame([("train", "a", first, True), ("train", "a", last, True), ("train", "b", first, True)], "dataset string, file_name string, landed_at timestamp, complete boolean")
    shuffled, drop = [], landing.drop_repeated_lines
    monkeypatch.setattr(landing, "drop_repeated_lines", lambda lines: shuffled.append(lines.count()) or drop(lines))
    assert [tuple(row)[3:] for row in resend_impact(lines, log).collect()] == [(115, 116, 1)]
    assert shuffled == [6]


def test_checked_lines_are_written_without_sorting(spark, scratch, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from demandcast.sources.store import write_checked

    # Spark sorts rows by their folder unless a task may keep several files open
    key, write, open_files = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **b: open_files.append(int(spark.conf.get(key))) or write(self, *a, **b))
    before = spark.conf.get(key)
    everything, accepted, rejected = write_checked(spark.range(10).selectExpr("id", "id % 3 = 0 as valid"), str(scratch / "checked"))
    assert open_files == [3] and spark.conf.get(key) == before
    assert (everything.count(), accepted.count(), rejected.count()) == (10, 4, 6)
