"""Replay-safe sinks for streaming queries.

Appending queries use Spark's file sink, whose commit log makes each
micro-batch visible exactly once.

Queries that update rows by key (daily sums, first copies of a request) write
each micro-batch's changed rows to their own folder ``<table>/batch=<id>``,
replacing whatever an interrupted attempt at the same batch left. A replayed
batch therefore rewrites the same folder with the same rows. Readers take, per
key, the row from the highest batch, or merge the rows of all batches, for
example by adding up what each added to a sum. After a run, ``compact_upserted``
stores one row per key as a snapshot, and readers then combine the newest
snapshot with only the later micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.sources.store import read_if_exists

BATCH_COLUMN = "batch"


#: How to merge the rows that several micro-batches wrote for a key: an aggregate per value column.
Merge = dict[str, Callable[[str], Column]]


def batch_path(table: str, batch_id: int) -> str:
    """Folder of the rows that one micro-batch wrote."""
    return f"{table}/{BATCH_COLUMN}={batch_id:012d}"


def upsert_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing the batch's changed rows to ``<path>/batch=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        rows.write.mode("overwrite").parquet(batch_path(path, batch_id))

    return write


_SNAPSHOTS = "_snapshots"
_SNAPSHOT_LOG = T.StructType([T.StructField("upto", T.LongType())])


def _latest_snapshot(spark: SparkSession, path: str) -> int | None:
    log = read_if_exists(spark, f"{path}/{_SNAPSHOTS}/_log", _SNAPSHOT_LOG)
    if log is None:
        return None
    return log.agg(F.max("upto")).first()[0]


def _one_per_key(rows: DataFrame, keys: list[str], schema: T.StructType, merge: Merge | None) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    if merge:
        return rows.groupBy(*keys).agg(*[merge[name](name).alias(name) for name in values]).select(*schema.fieldNames())
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN))
    return rows.groupBy(*keys).agg(latest.alias("_v")).select(*keys, "_v.*").select(*schema.fieldNames())


def _stored_rows(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The newest snapshot and the micro-batches written after it, with the number of the micro-batch."""
    upto = _latest_snapshot(spark, path)
    parts = []
    if upto is not None:
        snapshot = spark.read.schema(schema).parquet(f"{path}/{_SNAPSHOTS}/upto={upto:012d}")
        parts.append(snapshot.withColumn(BATCH_COLUMN, F.lit(upto).cast("long")))
    stored = read_if_exists(spark, path)
    if stored is not None:
        recent = stored if upto is None else stored.where(F.col(BATCH_COLUMN) > upto)
        recent = recent if before is None else recent.where(F.col(BATCH_COLUMN) < before)
        parts.append(recent.select(*schema.fieldNames(), F.col(BATCH_COLUMN).cast("long")))
    if not parts:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())]))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def read_unmerged(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored rows of all micro-batches, for readers that add them up themselves: a key may have several."""
    return _stored_rows(spark, path, schema).select(*schema.fieldNames())


def read_upserted(
    spark: SparkSession,
    path: str,
    keys: list[str],
    schema: T.StructType,
    merge: Merge | None = None,
    before: int | None = None,
) -> DataFrame:
    """One row per key, the latest or all merged: the newest snapshot plus the micro-batches written after it.

    ``before`` leaves out the micro-batches from that number on.
    """
    return _one_per_key(_stored_rows(spark, path, schema, before), keys, schema, merge)


def compact_upserted(
    spark: SparkSession, path: str, keys: list[str], schema: T.StructType, merge: Merge | None = None
) -> None:
    """Write one row per key as a snapshot, so readers skip the micro-batches before it.

    The snapshot becomes visible only once its number is logged; an
    interrupted compaction leaves readers on the previous snapshot. A first
    micro-batch alone has nothing to merge with and is read as it is.
    """
    stored = read_if_exists(spark, path)
    if stored is None:
        return
    newest = stored.agg(F.max(BATCH_COLUMN)).first()[0]
    if not newest or newest == _latest_snapshot(spark, path):
        return
    upto = int(newest)
    latest = read_upserted(spark, path, keys, schema, merge)
    latest.write.mode("overwrite").parquet(f"{path}/{_SNAPSHOTS}/upto={upto:012d}")
    spark.createDataFrame([(upto,)], _SNAPSHOT_LOG).coalesce(1).write.mode("append").parquet(
        f"{path}/{_SNAPSHOTS}/_log"
    )


def run_available(query_writer, checkpoint: str):
    """Start a query that processes everything available now, wait for it, and return it."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
