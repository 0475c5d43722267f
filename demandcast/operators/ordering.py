"""Global row positions without funnelling rows through one task.

A window ``row_number()`` with no partition sends every row to a single
task. Instead the rows are range-partitioned and sorted within partitions,
each row gets its offset inside its partition, and the per-partition counts
(one small row per partition, so a bounded broadcast) give every
partition's starting position. The sorted rows are checkpointed first, so
the numbering stays stable if a task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.session import ensure_checkpoint_dir


def with_position(df: DataFrame, order_by: list[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ascending ``order_by`` order (keys must be unique)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or max(spark.sparkContext.defaultParallelism, 1)
    ranged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # monotonically_increasing_id = partition index << 33 + index within the partition
    local = F.col("_row_id") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_part", "_row_id", "_offset")
    )
