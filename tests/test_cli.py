"""The command-line runner finds every job and runs one."""

from __future__ import annotations

import datetime as dt

import pytest

from demandcast.__main__ import main
from demandcast.plans.feed import complete_history


def test_runs_a_job_to_parquet(spark, small_dir, scratch):
    out = scratch / "cli_history"
    main(["complete_history", small_dir, "--out", str(out)])
    assert spark.read.parquet(str(out)).count() > 0


def test_answers_a_statement_over_the_tables(spark, small_dir, scratch):
    out = scratch / "cli_statement"
    readable = "date IS NOT NULL AND item IS NOT NULL"  # the daily history has no other lines
    statement = f"SELECT store, SUM(sales) AS sold FROM train WHERE {readable} AND store IN (SELECT store FROM new_forecasts) GROUP BY store"
    main(["query_tables", small_dir, "--set", f"statement={statement}", "--out", str(out)])
    sold = {row.store: row.sold for row in spark.read.parquet(str(out)).collect()}
    history = complete_history(spark, small_dir).groupBy("store").sum("y").collect()
    assert sold and sold.items() <= {row[0]: row[1] for row in history}.items()
