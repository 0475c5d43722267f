"""Approximate queries against exact answers, and publishing models twice."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from demandcast.plans import feed
from demandcast.plans.sql import HISTORY_CTES_SQL
from tests.compare import assert_frames_match, duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_series_count_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    got = feed.approx_series_count(spark, tables).toPandas()
    exact = duck(tables).execute(
        HISTORY_CTES_SQL
        + "SELECT store, CAST(date_trunc('month', ds) AS DATE) AS month, COUNT(DISTINCT item) AS n FROM complete GROUP BY ALL"
    ).df()
    exact["month"] = pd.to_datetime(exact.month).dt.date
    merged = got.merge(exact, on=["store", "month"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    within = (merged.approx_items - merged.n).abs() <= 0.05 * merged.n
    assert within.mean() >= 0.95


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_approx_sales_quantiles_within_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {(r.store, r.item): r for r in feed.approx_sales_quantiles(spark, tables).collect()}
    rows = duck(tables).execute(HISTORY_CTES_SQL + "SELECT store, item, list_sort(list(y)) FROM complete GROUP BY ALL").fetchall()
    assert len(rows) == len(got)
    for store, item, values in rows:
        r = got[(store, item)]
        n = len(values)
        tol = max(1, int(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact) for k in ranks) <= tol
        assert r.p50 <= r.p90 <= r.p99
