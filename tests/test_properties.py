"""Properties and agreements: scaling, Spark-versus-NumPy scoring, batch-versus-request answers, plans."""

from __future__ import annotations

import datetime as dt

import numpy as np
from demandcast.sources import store as S

from tests.test_training import  T

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_land_once_keeps_the_first_load(spark, scratch):
    path = str(scratch / "land_once")
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    second = spark.createDataFrame([(2, "b")], "k int, v string")
    S.land_once(first, path)
    kept = S.land_once(second, path).collect()
    assert [(r.k, r.v) for r in kept] == [(1, "a")]


def test_as_of_pick_at_same_day_boundaries(spark):
    from demandcast.operators.serve import parse_requests, pick_models_as_of

    # made-up saves and requests for the test
    ts = dt.datetime
    saves = spark.createDataFrame(
        [
            (1, 1, 1, dt.date(2017, 12, 1), ts(2018, 1, 1, 10, 0)),
            (2, 1, 1, dt.date(2017, 11, 1), ts(2018, 1, 1, 12, 0)),
            (3, 1, 1, dt.date(2018, 1, 1), ts(2018, 1, 2, 9, 0)),
            (4, 2, 2, dt.date(2018, 1, 1), ts(2017, 6, 1, 0, 0)),
        ],
        "model_id bigint, store int, item int, training_date date, saved_at timestamp",
    )
    requests = spark.createDataFrame(
        [
            (10, ts(2018, 1, 1, 9, 59), "2018-02-01", "1", "1"),
            (11, ts(2018, 1, 1, 10, 0), "2018-02-01", "1", "1"),
            (12, ts(2018, 1, 1, 12, 30), "2018-02-01", "1", "1"),
            (13, ts(2018, 1, 2, 8, 0), "2018-02-01", "1", "1"),
            (14, ts(2018, 1, 2, 9, 0), "2018-02-01", "1", "1"),
            (15, ts(2019, 5, 5, 5, 5), "2018-02-01", "2", "2"),
            (16, ts(2018, 1, 3, 0, 0), "2018-02-01", "9", "9"),
            (17, ts(2018, 1, 3, 0, 0), "2018-02-01", None, "1"),
        ],
        "request_id bigint, received_at timestamp, date string, store string, item string",
    )
    picked = {r.request_id: r.model_id for r in pick_models_as_of(parse_requests(requests), saves).collect()}
    assert picked == {10: None, 11: 1, 12: 1, 13: 1, 14: 3, 15: 4, 16: None, 17: None}


def test_model_with_end_before_start_gets_no_days(spark):
    from demandcast.operators.models import forecast_days

    # a made-up inconsistent model row for the test
    df = spark.createDataFrame([(1, dt.date(2017, 6, 1), dt.date(2017, 1, 1))], "model_id bigint, start_ds date, end_ds date")
    assert forecast_days(df, 90).count() == 0
    assert forecast_days(df, 200).count() == 200 - 151 + 1


def _scans(df) -> list[str]:
    plan = _plan(df)
    return [line for line in plan.split("\n") if "FileScan parquet" in line]


def test_evaluation_filter_and_columns_reach_the_scan(spark, small_dir):
    from demandcast.operators import evaluate
    from demandcast.sources.tables import read_table

    archive_df = read_table(spark, small_dir, "forecast_archive")
    scans = _scans(evaluate.evaluate_forecasts(archive_df))
    assert len(scans) == 1
    assert "LessThan(ds,2018-01-01)" in scans[0]
    read = scans[0].split("ReadSchema: ")[1]
    assert "yhat_upper" not in read and "growth" not in read and "yhat" in read


def test_positions_equal_sorted_rank_across_partitions(spark):
    from demandcast.operators.ordering import with_position

    rng = np.random.default_rng(11)
    keys = rng.choice(10_000_000, size=5000, replace=False)
    rows = [(int(k) % 97, int(k) // 97, int(k)) for k in keys]
    df = spark.createDataFrame(rows, "a int, b int, c long").repartition(5)
    got = with_position(df, ["a", "b"], partitions=7).toPandas()
    expected = got.sort_values(["a", "b"]).reset_index(drop=True)
    assert (expected["position"].to_numpy() == np.arange(1, len(rows) + 1)).all()
