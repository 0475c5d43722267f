"""Fitting, scoring and the stateful training jobs."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType
from demandcast.functions.scoring import with_forecast
from demandcast.sources import store
from tests.compare import duck

EPOCH = dt.date(1970, 1, 1)
START = (dt.date(2013, 1, 1) - EPOCH).days
DAYS = np.arange(START, START + 1826)
T = (DAYS - DAYS[0]) / (DAYS[-1] - DAYS[0])
U = DAYS.astype(float)


@pytest.fixture(scope="module")
def seasonal():
    rng = np.random.default_rng(1)
    truth = (20 + 10 * T) * (1 + 0.1 * np.sin(2 * np.pi * U / 7) + 0.2 * np.cos(2 * np.pi * U / 365.25))
    return truth, truth + rng.normal(0, 1.0, len(T))


def _synthetic_history(spark):
    """Made-up series for the test: a trend, a constant, and a single-row series."""
    rows = []
    for i, d in enumerate(range(START, START + 400)):
        day = EPOCH + dt.timedelta(days=d)
        rows.append((1, 1, day, int(20 + i // 10 + (3 if i % 7 == 0 else 0))))
        rows.append((1, 2, day, 5))
    rows.append((2, 1, EPOCH + dt.timedelta(days=START), 4))
    return spark.createDataFrame(rows, "store int, item int, ds date, y bigint")


FIXED_MODEL = dict(
    store=1, item=1, model_id=1, status="ok", start_ds=dt.date(2017, 1, 1), end_ds=dt.date(2017, 12, 31),
    y_scale=100.0, k=0.2, m=0.5, sigma=0.05, changepoints=[0.5], delta=[0.1],
    beta_weekly=[0.1, 0.0, 0.0, 0.0, 0.0, 0.0], beta_yearly=[0.0, 0.2] + [0.0] * 18,
)
GOLDEN = [
    (dt.date(2017, 1, 1), 62.1693, 52.3695, 71.9691),
    (dt.date(2017, 7, 2), 50.6036, 40.8037, 60.4034),
    (dt.date(2017, 12, 31), 93.2519, 83.4521, 103.0517),
    (dt.date(2018, 1, 1), 86.8412, 77.0414, 96.6410),
    (dt.date(2018, 3, 31), 91.1083, 81.0700, 101.1465),
]


def test_scoring_matches_golden_values(spark):
    rows = [dict(FIXED_MODEL, ds=d) for d, *_ in GOLDEN]
    schema = (
        "store int, item int, model_id bigint, status string, start_ds date, end_ds date, y_scale double, k double, "
        "m double, sigma double, changepoints array<double>, delta array<double>, beta_weekly array<double>, "
        "beta_yearly array<double>, ds date"
    )
    df = spark.createDataFrame(pd.DataFrame(rows), schema)
    got = {r.ds: r for r in with_forecast(df).collect()}
    for d, yhat, lo, hi in GOLDEN:
        assert got[d].yhat == pytest.approx(yhat, abs=1e-4)
        assert got[d].yhat_lower == pytest.approx(lo, abs=1e-4)
        assert got[d].yhat_upper == pytest.approx(hi, abs=1e-4)


def test_read_sales_csv_keeps_bad_rows(spark, scratch):
    from demandcast.operators.history import complete_history, daily_history
    from demandcast.sources.csv import read_sales_csv

    # a made-up dirty sales file for the test
    path = scratch / "dirty.csv"
    path.write_text(
        "date,store,item,sales\n2020-01-01,1,1,3\n2020-01-01,1,1,4\n2020-01-02,1,1,\n2020-01-03,1,1,abc\n"
        "bad,1,1,5\n2020-01-04,,1,6\n2020-01-05,1,1,2.5\n2020-01-06,1,1,-2\n2020-01-07,1,1,0\n"
    )
    lines = read_sales_csv(spark, str(path))
    assert lines.count() == 9
    assert daily_history(lines).count() == 8
    got = sorted((r.ds.isoformat(), r.y) for r in complete_history(lines).collect())
    assert got == [("2020-01-01", 7), ("2020-01-06", -2), ("2020-01-07", 0)]


def test_reruns_keep_storage_level(spark, scratch):
    path, rows = f"{scratch}/level", spark.range(100)
    for _ in range(5):
        assert store.replace_table(rows, path).count() == 100
    assert store.committed_batches(spark, path) == [0]
    assert store.replace_table(spark.range(99), path).count() == 99
    assert store.replace_table(rows, path).count() == 100
    assert store.committed_batches(spark, path) == [0, 1, 2]


def seasonal_history(spark):
    """Made-up series for the test: one whose weekly swing grows with its level, one whose swing stays, and a short one."""
    rng, rows = np.random.default_rng(5), []
    for k, d in enumerate(range(START, START + 700)):
        wave = math.sin(2 * math.pi * d / 7)
        day = EPOCH + dt.timedelta(days=d)
        rows.append((1, 1, day, int((20 + k) * (1 + 0.4 * wave) + rng.normal(0, 2))))
        rows.append((1, 2, day, int(20 + k + 60 * wave + rng.normal(0, 2))))
    rows.append((1, 3, EPOCH + dt.timedelta(days=START + 660), 4))
    return spark.createDataFrame(rows, "store int, item int, ds date, y bigint")
