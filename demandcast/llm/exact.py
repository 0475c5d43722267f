"""Exact duplicates: a tree merge of sorted digest runs.

Every partition turns its texts into a run of digests, each with the smallest
id that has it. In each round, groups of partitions exchange their runs by one
digit of the digest and merge what they receive, so the runs of equal digests
meet step by step. A partition sends a digest at most once a round, however many
copies it has seen, so a text that fills a third of the table is never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.text import WHITE_SPACE, saved, whole
from demandcast.session import ship_package
from demandcast.sources.tables import read_table

RUN_SCHEMA = "node long, digest binary, bytes long, keep_id long, group_size long"
#: Runs that meet in one merge.
FAN_IN = 16


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge rows sorted by node and digest: the smallest id and the number of copies of each digest.

    A digest counts as verified only together with the length of its text.
    The last digest of a batch waits for the next batch, which may go on with it.
    """
    keys, held = ["node", "digest", "bytes"], None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        if not rows.num_rows:
            continue
        merged = rows.group_by(keys, use_threads=False).aggregate([("keep_id", "min"), ("group_size", "sum")])
        merged = merged.rename_columns([*keys, "keep_id", "group_size"]).cast(rows.schema)
        held = merged.slice(merged.num_rows - 1)
        yield from merged.slice(0, merged.num_rows - 1).combine_chunks().to_batches()
    if held is not None:
        yield from held.combine_chunks().to_batches()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Which documents have the same text, and which of them stays.

    ``docs`` has ``doc_id, text``; other columns are ignored. Texts are equal
    when they are identical after each run of ASCII white space becomes one
    space; a null text counts as empty. One row per input row: ``doc_id,
    keep_id`` (smallest id of the group), ``group_size`` (rows), ``kept`` and
    ``text_sha256``. A null id stays only if all ids of its group are null; rows
    that repeat both id and text share one decision. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.regexp_replace(whole("text"), WHITE_SPACE, " ")
    digests = saved(
        docs.select("doc_id", text.alias("text")).select(
            "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").cast("long").alias("bytes")
        ),
        "text-digests",
    )
    # Two at least, so that runs of different partitions meet in one round or more.
    nodes = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2)
    runs = digests.select(
        (F.spark_partition_id() % nodes).cast("long").alias("node"),
        "digest",
        "bytes",
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
    )
    runs = runs.sortWithinPartitions("node", "digest", "bytes").mapInArrow(merge_runs, RUN_SCHEMA)
    step = 1
    while step < nodes:
        digit = F.floor(F.col("node") / step) % FAN_IN
        wanted = F.pmod(F.floor(F.hash("digest") / step), F.lit(FAN_IN))
        runs = (
            runs.withColumn("node", F.col("node") + (wanted - digit) * step)
            .repartition("node")
            .sortWithinPartitions("node", "digest", "bytes")
            .mapInArrow(merge_runs, RUN_SCHEMA)
        )
        step *= FAN_IN
    groups = runs.where("group_size > 1").select("digest", "bytes", "keep_id", "group_size")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (
        digests.join(groups, ["digest", "bytes"], "left")
        .withColumn("keep_id", keep_id)
        .select(
            "doc_id",
            "keep_id",
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find all documents whose whole text repeats another's."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
