"""Reading sales files in their delivered CSV layout.

The file layout is ``date, store, item, sales`` with a header line. Columns
bind by position, so header names are ignored. Cells are read as text and
parsed by the same strict rules as the landed feed: a cell that does not parse
becomes null and its row stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.functions.parsing import parse_date, parse_int
from demandcast.schemas import SALES_CSV_SCHEMA


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed sales lines from CSV files at ``path`` (a file, folder or glob).

    Quoted cells may hold commas, doubled quotes and line breaks, so a file is
    read by one task; deliver large histories as several files.
    """
    cells = (
        spark.read.schema(", ".join(f"`{name}` string" for name in SALES_CSV_SCHEMA.fieldNames()))
        .options(header=True, multiLine=True, quote='"', escape='"', mode="PERMISSIVE")
        .csv(path)
    )
    return cells.select(
        parse_date("date").alias("date"), *[parse_int(name).alias(name) for name in ("store", "item", "sales")]
    )
