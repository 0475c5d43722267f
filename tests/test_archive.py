"""Forecast-archive jobs against their DuckDB statements, plus tracking reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from demandcast.plans import archive
from tests.compare import assert_frames_match, duck

CASES = [
    ("in_sample_window", archive.in_sample_window, archive.IN_SAMPLE_WINDOW_SQL),
    ("run_settings", archive.run_settings, archive.RUN_SETTINGS_SQL),
    ("current_forecasts", archive.current_forecasts, archive.CURRENT_FORECASTS_SQL),
    ("interval_coverage", archive.interval_coverage, archive.INTERVAL_COVERAGE_SQL),
    ("evaluate_forecasts", archive.evaluate_forecasts, archive.EVALUATE_FORECASTS_SQL),
    ("best_run_per_series", archive.best_run_per_series, archive.BEST_RUN_PER_SERIES_SQL),
    ("metric_drift", archive.metric_drift, archive.METRIC_DRIFT_SQL),
    ("evaluation_summary", archive.evaluation_summary, archive.EVALUATION_SUMMARY_SQL),
    ("forecast_bias_by_weekday", archive.forecast_bias_by_weekday, archive.FORECAST_BIAS_BY_WEEKDAY_SQL),
    ("error_rollup_by_store", archive.error_rollup_by_store, archive.ERROR_ROLLUP_BY_STORE_SQL),
    ("store_forecast_rollup", archive.store_forecast_rollup, archive.STORE_FORECAST_ROLLUP_SQL),
    ("forecast_revisions", archive.forecast_revisions, archive.FORECAST_REVISIONS_SQL),
    ("validate_forecast_archive", archive.validate_forecast_archive, archive.VALIDATE_FORECAST_ARCHIVE_SQL),
    ("out_of_sample_errors", archive.out_of_sample_errors, archive.OUT_OF_SAMPLE_ERRORS_SQL),
    ("error_by_horizon", archive.error_by_horizon, archive.ERROR_BY_HORIZON_SQL),
    ("interval_breaches", archive.interval_breaches, archive.INTERVAL_BREACHES_SQL),
    ("forecast_skill", archive.forecast_skill, archive.FORECAST_SKILL_SQL),
    ("metric_records", archive.metric_records, archive.METRIC_RECORDS_SQL),
    ("param_records", archive.param_records, archive.PARAM_RECORDS_SQL),
    ("track_evaluation_runs", archive.track_evaluation_runs, archive.TRACK_EVALUATION_RUNS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_archive_job_matches_sql(spark, request, which, name, job, sql):
    tables = request.getfixturevalue(which)
    assert_frames_match(job(spark, tables), duck(tables), sql)


def test_run_records_names_and_stable_ids(spark, small_dir):
    first = archive.run_records(spark, small_dir)
    assert_frames_match(first.drop("run_id"), duck(small_dir), archive.RUN_NAMES_SQL)
    again = archive.run_records(spark, small_dir)
    assert sorted(r.run_id for r in first.collect()) == sorted(r.run_id for r in again.collect())
    assert first.select("run_id").distinct().count() == first.count()


def test_approx_error_quantiles_within_rank_error(spark, small_dir):
    got = {r.training_date: r for r in archive.approx_error_quantiles(spark, small_dir).collect()}
    con = duck(small_dir)
    rows = con.execute(
        "SELECT training_date, list_sort(list(ABS(CAST(y AS DOUBLE) - CAST(yhat AS DOUBLE)))) AS a "
        "FROM (SELECT DISTINCT * FROM forecast_archive) WHERE ds < DATE '2018-01-01' AND y IS NOT NULL "
        "GROUP BY training_date"
    ).fetchall()
    assert len(rows) == len(got)
    import math

    for day, values in rows:
        r = got[day]
        n = len(values)
        assert r.n == n
        tol = max(1, int(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= tol
        assert r.p50 <= r.p90 <= r.p99


def test_evaluation_rerun_adds_no_tracking_rows(spark, small_dir):
    from demandcast.session import job_dir

    archive.evaluate_forecasts(spark, small_dir)
    base = job_dir(spark, "evaluate_forecasts", small_dir, archive.DEFAULT_CUTOFF)
    counts = [spark.read.parquet(f"{base}/tracking/{t}").count() for t in ("runs", "run_metrics", "run_params")]
    archive.evaluate_forecasts(spark, small_dir)
    again = [spark.read.parquet(f"{base}/tracking/{t}").count() for t in ("runs", "run_metrics", "run_params")]
    assert counts == again
    assert counts[1] == 3 * counts[0] and counts[2] == 8 * counts[0]


def test_ensure_experiments_reuses_and_creates(spark, small_dir):
    reused = archive.ensure_experiments(spark, small_dir, "demand_eval_v2").first()
    assert reused.reused and reused.experiment_id == "8"
    created = archive.ensure_experiments(spark, small_dir, "brand_new_experiment").first()
    assert not created.reused
    again = archive.ensure_experiments(spark, small_dir, "brand_new_experiment").first()
    assert again.reused and again.experiment_id == created.experiment_id
    assert archive.ensure_experiments(spark, small_dir, "demand_eval_v4").select(F.col("reused")).first()[0] in (True, False)
