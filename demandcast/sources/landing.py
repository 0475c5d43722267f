"""The land-once rule for delivered files.

Files are delivered, sometimes more than once: a landing may stop part way
(``complete`` is false), a file may be sent again later (possibly changed),
and a delivery may be loaded twice (identical rows). For each file the
earliest complete delivery counts; every other delivery is ignored, and each
line of the kept delivery counts once.

The decision table has one row per file, far smaller than the lines: about
100 bytes for hundreds of lines. It is broadcast whatever its size, so that
lines are matched where they are read and never shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.parsing import parse_date, parse_int

SALES_DATASET = "train"

#: What ties a line to its delivery.
DELIVERY = ["file_name", "landed_at"]


def landing_decisions(landing_log: DataFrame) -> DataFrame:
    """One row per (dataset, file_name): which delivery counts and which are ignored.

    ``chosen_delivery_id`` is the complete delivery with the earliest
    ``landed_at`` (ties to the smaller id), null when none is complete: such a
    file counts as absent and is loaded on the next run. ``changed_resend`` is
    true when complete deliveries disagree on the checksum, which is exactly
    when some complete delivery differs from the chosen one.
    """
    complete = F.col("complete")
    chosen = F.min(F.when(complete, F.struct("landed_at", "delivery_id")))
    n_complete = F.count_if(complete)
    checksum = F.when(complete, F.col("checksum"))
    return (
        landing_log.groupBy("dataset", "file_name")
        .agg(
            chosen.alias("chosen"),
            F.count(F.lit(1)).alias("n_deliveries"),
            F.count_if(~complete).alias("n_incomplete"),
            n_complete.alias("n_complete"),
            F.min(checksum).alias("min_checksum"),
            F.max(checksum).alias("max_checksum"),
        )
        .select(
            "dataset",
            "file_name",
            F.col("chosen.delivery_id").alias("chosen_delivery_id"),
            F.col("chosen.landed_at").alias("chosen_landed_at"),
            "n_deliveries",
            "n_incomplete",
            F.greatest(F.col("n_complete") - 1, F.lit(0)).alias("ignored_resends"),
            F.coalesce(F.col("min_checksum") != F.col("max_checksum"), F.lit(False)).alias("changed_resend"),
        )
    )


def chosen_deliveries(landing_log: DataFrame, dataset: str = SALES_DATASET) -> DataFrame:
    """``(file_name, landed_at, delivery_id)`` of the delivery that counts, per file."""
    return (
        landing_decisions(landing_log.where(F.col("dataset") == dataset))
        .where(F.col("chosen_delivery_id").isNotNull())
        .select(
            "file_name",
            F.col("chosen_landed_at").alias("landed_at"),
            F.col("chosen_delivery_id").alias("delivery_id"),
        )
    )


def land_once_lines(sales_feed: DataFrame, landing_log: DataFrame) -> DataFrame:
    """Typed lines of each file's chosen delivery, each ``(file_name, line_no)`` once."""
    return delivery_lines(sales_feed, chosen_deliveries(landing_log))


def delivery_lines(sales_feed: DataFrame, deliveries: DataFrame, *extra: str) -> DataFrame:
    """Typed lines of the given deliveries, each line of a delivery once, with the deliveries' ``extra`` columns.

    Rows equal in ``(file_name, landed_at, line_no)`` are copies, so keeping any
    one of them is exact. Repeats are rare (deliveries loaded twice): only the
    lines of deliveries that hold some are shuffled to remove them, all others
    pass as they are read. Cells are parsed before that shuffle, which then
    moves fixed-width numbers instead of raw text.
    """
    repeated, how = repeated_deliveries(sales_feed), "inner" if extra else "left_semi"
    deliveries = deliveries.select(*DELIVERY, *extra)
    plain = sales_feed.join(F.broadcast(deliveries.join(repeated, DELIVERY, "left_anti")), DELIVERY, how)
    loaded_twice = sales_feed.join(F.broadcast(deliveries.join(repeated, DELIVERY, "left_semi")), DELIVERY, how)
    plain, loaded_twice = (parse_sales_lines(lines, *map(F.col, extra)) for lines in (plain, loaded_twice))
    return plain.unionByName(drop_repeated_lines(loaded_twice))


def line_block() -> Column:
    """Number of the block of 64 lines that a line is in."""
    return F.shiftright("line_no", 6)


def line_bit() -> Column:
    """The line's bit in the bitmap of its block."""
    return F.expr("shiftleft(1L, cast(pmod(line_no, 64) as int))")


def line_bitmaps(sales_feed: DataFrame) -> DataFrame:
    """Line numbers per delivery as bitmaps of 64 lines (``lines``), each with its number of ``rows``.

    They are built before the shuffle, so that it moves one row for up to 64
    lines. A bitmap with fewer bits than rows holds a repeat. Only the three key
    columns are read.
    """
    return sales_feed.groupBy(*DELIVERY, line_block().alias("block")).agg(
        F.bit_or(line_bit()).alias("lines"), F.count(F.lit(1)).alias("rows")
    )


def repeated_deliveries(sales_feed: DataFrame) -> DataFrame:
    """``(file_name, landed_at)`` of the deliveries in which some line number occurs twice."""
    repeated = line_bitmaps(sales_feed).where(F.col("rows") > F.bit_count("lines"))
    return repeated.select(*DELIVERY).distinct()


def drop_repeated_lines(lines: DataFrame) -> DataFrame:
    """Keep each line of a delivery once.

    The lines are hash-partitioned on the line key first, so that the removal
    runs after the shuffle, in parallel reduce tasks, instead of hashing every
    line before it.
    """
    return lines.repartition("file_name", "line_no").dropDuplicates([*DELIVERY, "line_no"])


def parse_sales_lines(lines: DataFrame, *extra: Column) -> DataFrame:
    """Typed lines: ``date``, ``store``, ``item`` and ``sales`` parsed strictly, then ``extra`` columns; row count unchanged."""
    return lines.select(
        "file_name",
        "line_no",
        "landed_at",
        parse_date("date").alias("date"),
        parse_int("store").alias("store"),
        parse_int("item").alias("item"),
        parse_int("sales").alias("sales"),
        *extra,
    )


def validate_lines(parsed: DataFrame) -> DataFrame:
    """Flag each parsed line with the first rule it breaks, in the order date, store, item, sales."""
    reason = (
        F.when(F.col("date").isNull(), F.lit("bad_date"))
        .when(F.col("store").isNull(), F.lit("bad_store"))
        .when(F.col("item").isNull(), F.lit("bad_item"))
        .when(F.col("sales").isNull(), F.lit("bad_sales"))
    )
    return parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def reconcile_deliveries(landing_log: DataFrame, sales_feed: DataFrame, dataset: str = SALES_DATASET) -> DataFrame:
    """Lines landed against lines declared, per delivery of a sales file.

    The feed is first reduced to one row per ``(file_name, landed_at)``, so
    the join with the delivery log is between two small tables. Different lines
    are counted by their bitmaps, so no task keeps a list of its line numbers.
    """
    per_delivery = line_bitmaps(sales_feed).groupBy(*DELIVERY).agg(
        F.sum(F.bit_count("lines")).alias("landed_lines"),
        F.sum("rows").alias("loaded_rows"),
    )
    landed = F.coalesce(F.col("landed_lines"), F.lit(0)).cast("bigint")
    loaded = F.coalesce(F.col("loaded_rows"), F.lit(0)).cast("bigint")
    return (
        landing_log.where(F.col("dataset") == dataset)
        .join(per_delivery, ["file_name", "landed_at"], "left")
        .select(
            "delivery_id",
            "file_name",
            "landed_at",
            "complete",
            "declared_lines",
            landed.alias("landed_lines"),
            loaded.alias("loaded_rows"),
        )
        .withColumn(
            "status",
            F.when(F.col("landed_lines") < F.col("declared_lines"), F.lit("partial"))
            .when(F.col("loaded_rows") > F.col("landed_lines"), F.lit("duplicated"))
            .when(F.col("landed_lines") > F.col("declared_lines"), F.lit("extra"))
            .otherwise(F.lit("ok")),
        )
    )
