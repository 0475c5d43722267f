"""Streaming jobs over arriving sales lines.

Which delivery of a file counts is known only from the delivery log, and the log
may lag behind the lines: a delivery can be logged after its lines arrived, and
an earlier complete delivery after a later one. The streams therefore keep what
arrived by delivery, and the log as it is decides when results are read. No line
waits, none is lost, and nothing has to be taken back.

A line loaded twice counts once, whatever lies between the two loads. Lines may arrive
in any order and dated long ago, so every line number seen has to be remembered: they
are kept as bitmaps of 64 lines, in a table beside the results. Only a micro-batch that
repeats lines compares them one by one, and only those of the deliveries concerned.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.schemas import KEYS
from demandcast.sources import landing
from demandcast.sources.store import write_split
from demandcast.streaming.sinks import batch_path, compact_upserted, read_upserted

DELIVERY = ("file_name", "landed_at")

_SEEN_KEYS = [*DELIVERY, "block"]
_SEEN_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("block", T.IntegerType()),
        T.StructField("lines", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)
_SEEN_MERGE = {"lines": F.bit_or, "rows": F.sum}


def each_line_once(seen: str, write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function passing on the parsed lines of all deliveries, each line of a delivery once.

    ``seen`` is the table of line numbers that arrived. A replayed micro-batch
    writes its own part of it anew and looks only at earlier parts, so it passes
    on the same lines again.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landing.line_bitmaps(batch).write.mode("overwrite").parquet(batch_path(seen, batch_id))
        own = spark.read.schema(_SEEN_SCHEMA).parquet(batch_path(seen, batch_id))
        repeated = own.where(F.col("rows") > F.bit_count("lines")).select(*DELIVERY)
        earlier = None
        if batch_id > 0:
            earlier = read_upserted(spark, seen, _SEEN_KEYS, _SEEN_SCHEMA, _SEEN_MERGE, before=batch_id)
            earlier = earlier.select(*_SEEN_KEYS, F.col("lines").alias("_seen"))
            again = own.join(earlier, _SEEN_KEYS).where(F.col("lines").bitwiseAND(F.col("_seen")) != 0)
            repeated = repeated.union(again.select(*DELIVERY))
        repeated = repeated.distinct().persist()
        try:
            if repeated.isEmpty():
                write(landing.parse_sales_lines(batch), batch_id)
                return
            few = F.broadcast(repeated)  # at most a row per delivery, so lines are sorted out where they are read
            plain = landing.parse_sales_lines(batch.join(few, list(DELIVERY), "left_anti"))
            others = landing.parse_sales_lines(batch.join(few, list(DELIVERY), "left_semi"))
            others = others.dropDuplicates([*DELIVERY, "line_no"])
            if earlier is not None:
                known = earlier.join(repeated, list(DELIVERY), "left_semi")
                others = others.withColumn("block", landing.line_block()).join(known, _SEEN_KEYS, "left")
                is_new = F.coalesce("_seen", F.lit(0)).bitwiseAND(landing.line_bit()) == 0
                others = others.where(is_new).select(*plain.columns)
            write(plain.unionByName(others), batch_id)
        finally:
            repeated.unpersist()

    return run


def compact_seen(spark: SparkSession, seen: str) -> None:
    """Merge the line numbers of all micro-batches so far, so that later ones read one table."""
    compact_upserted(spark, seen, _SEEN_KEYS, _SEEN_SCHEMA, _SEEN_MERGE)


def delivery_sums(parsed: DataFrame) -> DataFrame:
    """Daily sums per delivery and series with no null key; those of several micro-batches add up."""
    return (
        parsed.where(F.col("store").isNotNull() & F.col("item").isNotNull() & F.col("date").isNotNull())
        .groupBy(*DELIVERY, *KEYS, F.col("date").alias("ds"))
        .agg(F.sum("sales").cast("bigint").alias("y"))
    )


def of_chosen_deliveries(rows: DataFrame, landing_log: DataFrame) -> DataFrame:
    """Rows of each file's first complete delivery, as the log has it now."""
    chosen = landing.chosen_deliveries(landing_log).select(*DELIVERY)
    return rows.join(F.broadcast(chosen), list(DELIVERY), "left_semi")  # a row per file, far fewer than the rows


def history_now(delivery_sums: DataFrame, landing_log: DataFrame) -> DataFrame:
    """The complete daily history: sums of the deliveries that count, without days whose sales are all unreadable."""
    days = of_chosen_deliveries(delivery_sums, landing_log).groupBy(*KEYS, "ds")
    return days.agg(F.sum("y").cast("bigint").alias("y")).where(F.col("y").isNotNull())


def validation_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Writer splitting the lines of a micro-batch into the clean table (``valid=true``) and the quarantine."""

    def write(lines: DataFrame, batch_id: int) -> None:
        write_split(landing.validate_lines(lines), batch_path(path, batch_id), "valid")

    return write
