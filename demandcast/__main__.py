"""Run one job from the command line.

    python -m demandcast JOB TABLES_DIR [--set NAME=VALUE ...] [--out PATH] [--show N]

JOB is the name of a job in ``demandcast.plans`` (for example
``train_forecasts`` or ``run_forecast_workflow``). The result is written as
Parquet to PATH when given, otherwise its first N rows are printed. ``--set``
gives a parameter of the job, for example ``--set training_date=2024-05-01``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from typing import get_type_hints

from demandcast.plans import archive, feed, models, streams, training

MODULES = (feed, models, archive, training, streams)


def jobs() -> dict[str, object]:
    """Every public job: functions of the plan modules whose first two parameters are spark and an input folder."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "tables_dir"], ["spark", "csv_dir"]):
                found[name] = fn
    return found


READERS = {dt.date: dt.date.fromisoformat, dt.datetime: dt.datetime.fromisoformat, int: int, float: float}


def job_parameters(job: object, settings: list[str]) -> dict[str, object]:
    """``NAME=VALUE`` texts as the job's own parameters, read by their declared types."""
    types = dict(list(get_type_hints(job).items())[2:])
    types.pop("return", None)
    values = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        if name not in types:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}; it takes: {', '.join(types) or 'none'}")
        values[name] = READERS.get(types[name], str)(text)
    return values


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m demandcast", description="Run one demandcast job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir", help="folder holding the tables as <name>.parquet, or the CSV files")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--out", help="write the result here as Parquet (replacing what is there)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    parameters = job_parameters(available[args.job], args.set)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"demandcast-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir, **parameters)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
