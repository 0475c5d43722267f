"""Mix sources of documents to target weights by weighted fair queueing.

Every source sends its documents in a shuffled order. A document's virtual
finish time is the number of words its source has sent by its end, divided by
the source's target. Sorting all documents by finish time interleaves the
sources in proportion to their targets, so cutting the queue at the total
budget leaves each source close to its own target. A source whose target is
above its size sends its documents again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.llm.text import same_text, saved, text_key, words
from demandcast.sources.tables import read_table

#: Documents that one sorted slice of a queue holds on average.
SLICE_ROWS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """One row per source: ``source, queue, source_size, source_docs, target``.

    Sources in code-point order, null last, take the weights in turn. Targets
    add up to ``share`` of all words; none exceeds ``max_repeats`` times its
    source's size, and what is cut off there goes to the others by weight.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy(F.lit(0))
    by_level = Window.orderBy("level", "queue")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("queue") % len(weights) + 1)
    limit = F.col("source_size") * float(max_repeats)
    # With the sources sorted by limit / weight, the first ones are held at their limits and the rest
    # share what is left. The right number of held sources is the one that gives the largest share.
    held = F.sum("limit").over(by_level) - F.col("limit")
    free = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(everything) * min(float(share), float(max_repeats))
    return (
        sources.withColumn("queue", F.row_number().over(by_name) - 1)
        .withColumns({"weight": weight, "limit": limit})
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("per_weight", (budget - held) / free)
        .withColumn("target", F.least("limit", F.max("per_weight").over(everything) * F.col("weight")))
        .select("source", "queue", "source_size", "source_docs", "target")
    )


def running_total(rows: DataFrame, queue: list[str], place: Column, order: list[str], slices: Column) -> DataFrame:
    """Add ``total``: the sum of ``size`` up to and including each row of its queue.

    ``place`` in [0, 1) rises with the order. Each queue is cut into slices by
    place; a slice is summed on its own and then raised by the slices before
    it, so that no task sorts a whole queue.
    """
    within = Window.partitionBy(*queue, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*(queue or [F.lit(0)])).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("slice", F.floor(place * slices))
    before = (
        rows.groupBy(*queue, "slice")
        .agg(F.sum("size").alias("slice_size"))
        .select(*queue, "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("before"))
    )
    return (
        rows.withColumn("within", F.sum("size").over(within))
        .join(before, [*queue, "slice"])
        .withColumn("total", F.col("before") + F.col("within"))
        .drop("slice", "before", "within")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id, text, source``; other columns are ignored. One row
    per input row: ``doc_id, size`` (words), ``source_size, target`` (of its
    source), ``taken`` (words taken, repeats counted), ``copies, source`` and
    ``text_key``. A null text has no words, a null source is a source of its
    own, and a source without words is never taken. Repeated rows are documents
    of their own. The order depends only on ids, texts and ``seed``, so reruns
    agree. An empty table gives an empty result.
    """
    size = F.size(words("text")).cast("long")
    sizes = saved(docs.select("doc_id", "source", size.alias("size"), text_key("text").alias("text_key")), "mix-sizes")
    sources = saved(source_targets(sizes, weights, share, max_repeats), "mix-sources")
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_key"), 11) / F.lit(float(1 << 53))
    queued = sizes.join(
        sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")), "left"
    ).withColumn("place", place)
    slices = F.ceil(F.col("source_docs") / SLICE_ROWS)
    sent = running_total(queued, ["queue"], F.col("place"), ["place", "doc_id", "text_key"], slices)

    def finish(turn: Column) -> Column:
        return F.try_divide(F.col("total") + turn * F.col("source_size"), F.col("target"))

    whole_mix = sources.agg(F.sum("target").alias("budget"), F.sum("source_docs").alias("all_docs"))
    turns = (
        sent.select("*", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("turn"))
        .select("doc_id", "queue", "size", "turn", finish(F.col("turn")).alias("finish"))
        .where(F.col("finish") < 2)  # the budget is spent at a finish time near 1
        .join(F.broadcast(whole_mix))  # one row
    )
    order = ["finish", "queue", "doc_id", "turn"]
    merged = running_total(turns, [], F.col("finish") / 2, order, F.ceil(F.col("all_docs") / SLICE_ROWS))
    last = merged.where("total <= budget").agg(F.max("finish").alias("last_finish"))
    copies = sum(
        (F.coalesce(finish(F.lit(turn)) <= F.col("last_finish"), F.lit(False)).cast("int") for turn in range(max_repeats)),
        F.lit(0),
    )
    return (
        sent.join(F.broadcast(last))  # one row
        .withColumn("copies", copies)
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select("doc_id", "size", "source_size", "target", "taken", "copies", "source", "text_key")
    )


def mixed_documents(docs: DataFrame, **options: object) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``."""
    taken = (
        mix_sources(docs, **options)
        .where("copies > 0")
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"), F.col("source").alias("_source"))
        .agg(F.max("copies").alias("_copies"))
    )
    rows = docs.join(taken, same_text(docs, taken) & docs["source"].eqNullSafe(taken["_source"]))
    return rows.select(
        *(docs[name] for name in docs.columns), F.explode(F.sequence(F.lit(1), taken["_copies"])).alias("_copy")
    ).select(*(docs[name] for name in docs.columns))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents to the standard weights and report what is taken of each."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
