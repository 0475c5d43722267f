"""Read the project's tables from a folder.

Each table is stored as ``<folder>/<name>.parquet`` (a file or a folder of
part files), or as a table that jobs write, ``<folder>/<name>`` with its commit
log. Readers take the folder as an argument; nothing here knows where tables live.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from demandcast.sources.store import read_parts

SALES_FEED = "sales_feed"
LANDING_LOG = "landing_log"
MODEL_REGISTRY = "model_registry"
FORECAST_ARCHIVE = "forecast_archive"
PREDICTION_REQUESTS = "prediction_requests"
EXPERIMENT_REGISTRY = "experiment_registry"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table as it is now; of a table that jobs write, what is committed."""
    try:
        return spark.read.parquet(table_path(tables_dir, name))
    except AnalysisException as error:
        stored = read_parts(spark, f"{tables_dir.rstrip('/')}/{name}") if error.getCondition() == "PATH_NOT_FOUND" else None
        if stored is None:
            raise
        return stored


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream: new files in the folder ``<name>.parquet``, or new files ``<name>-<part>.parquet``.

    The schema is taken from the files present now, so the stream starts
    with a fixed schema as Structured Streaming requires.
    """
    path = f"{tables_dir.rstrip('/')}/{{{name}.parquet,{name}-*.parquet}}"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def register_views(**tables: DataFrame) -> None:
    """Expose DataFrames to SQL under the given names (for example ``train`` and ``new_forecasts``)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
