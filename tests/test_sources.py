"""Round trips of the table readers and writers, views, and small operator helpers."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
from pyspark.sql import functions as F

from demandcast.operators import evaluate, history
from demandcast.sources import store, tables


def _same(a, b, key):
    left = a.toPandas().sort_values(key).reset_index(drop=True)
    right = b.toPandas().sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(left, right)


def test_views_answer_sql(spark, small_dir):
    feed = tables.read_table(spark, small_dir, "sales_feed")
    tables.register_views(train=feed)
    assert spark.sql("SELECT COUNT(*) AS n FROM train").first().n == feed.count()


def test_partition_by_series_feeds_a_per_series_step_without_another_shuffle(spark, small_dir):
    from demandcast.plans.feed import load_complete_history

    parted = history.partition_by_series(load_complete_history(spark, small_dir), n=6)
    per_series = parted.groupBy("store", "item").agg(F.count(F.lit(1)).alias("n"))
    plan = per_series._jdf.queryExecution().executedPlan().toString()
    by_series = re.findall(r"Exchange hashpartitioning\(store#\d+, item#\d+, (\d+)\), (\w+)", plan)
    assert by_series == [("6", "REPARTITION_BY_NUM")]
    assert parted.rdd.getNumPartitions() == 6


def test_metrics_by_and_before_cutoff(spark):
    # made-up forecast rows for the test: one series, one row on the cutoff, one null actual
    rows = [
        (dt.date(2017, 12, 29), 1, 2, 10.0, 12.0),
        (dt.date(2017, 12, 30), 1, 2, 20.0, 18.0),
        (dt.date(2017, 12, 31), 1, 2, 30.0, 33.0),
        (dt.date(2017, 12, 28), 1, 2, None, 40.0),
        (dt.date(2018, 1, 1), 1, 2, 99.0, 0.0),
    ]
    df = spark.createDataFrame(rows, "ds date, store int, item int, y float, yhat float")
    df = df.withColumn("training_date", F.lit(dt.date(2018, 1, 1)))
    for c, v in (("interval_width", 0.95), ("growth", "linear"), ("daily_seasonality", False),
                 ("weekly_seasonality", True), ("yearly_seasonality", True), ("seasonality_mode", "multiplicative")):
        df = df.withColumn(c, F.lit(v))
    window = evaluate.before_cutoff(df)
    assert window.count() == 4
    m = evaluate.metrics_by(window.where(F.col("y").isNotNull()), ["store", "item"]).first()
    assert round(m.mae, 6) == 2.333333 and round(m.mse, 6) == 5.666667 and round(m.rmse, 6) == 2.380476
