"""Benchmark decontamination by winnowed fingerprints.

A window is ten consecutive words. Its fingerprint is the smallest hash of the
five-word grams inside it, so equal windows always share a fingerprint and long
stretches of neighbouring windows share one too: a text is known by few numbers.
Documents that share a fingerprint with a benchmark are compared window by
window, and the words of all matching windows are hits.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.text import fold_ascii, same_text, saved, text_key, whole
from demandcast.sources.tables import read_table

WINDOW_WORDS = 10
GRAM_WORDS = 5
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def folded_words(text: str) -> Column:
    """Words of ASCII letters, digits and all other characters above ASCII, with A-Z lower-cased."""
    return F.array_remove(F.split(fold_ascii(whole(text)), NO_WORD), "")


def each_start(items: Column, length: int, value: Callable[[Column], Column]) -> Column:
    """``value(i)`` for each start i of ``length`` consecutive items; none where there are fewer items."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(items) - length, F.lit(0)))
    return F.transform(F.slice(starts, 1, F.greatest(F.size(items) - length + 1, F.lit(0))), value)


def item_window() -> Column:
    return F.least(F.size("words"), F.lit(WINDOW_WORDS))


def covered_words(spans: Column) -> Column:
    """Number of words inside any of the spans (``pos`` to before ``stop``), which are sorted."""
    merged = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("stop")),
        lambda seen, span: F.struct(
            (seen["words"] + F.greatest(F.lit(0), span["stop"] - F.greatest(span["pos"], seen["stop"]))).alias("words"),
            F.greatest(seen["stop"], span["stop"]).alias("stop"),
        ),
    )
    return merged["words"]


def with_prints(rows: DataFrame, length: int, name: str) -> DataFrame:
    """Add column ``name``: the distinct fingerprints of all windows of ``length`` words of ``words``."""
    gram = min(GRAM_WORDS, length)
    tokens, hashes = F.col("words"), F.col("grams")
    count = length - gram + 1
    rows = rows.withColumn("grams", each_start(tokens, gram, lambda i: F.xxhash64(*(tokens[i + k] for k in range(gram)))))
    if count > 1:
        smallest = each_start(hashes, count, lambda i: F.least(*(hashes[i + k] for k in range(count))))
        rows = rows.withColumn("grams", smallest)
    return rows.withColumn(name, F.array_distinct("grams")).drop("grams")


def windows(rows: DataFrame, length: int, *keep: str) -> DataFrame:
    """One row per window of ``length`` words of ``words``: its start ``pos``, ``length`` and text ``window``."""
    text = each_start(F.col("words"), length, lambda i: F.array_join(F.slice("words", i + 1, length), " "))
    return rows.select(*keep, F.lit(length).alias("length"), F.posexplode(text).alias("pos", "window"))


def contaminated_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which words of each document are part of a benchmark item.

    ``docs`` has ``doc_id, text``; ``benchmark`` has ``item_id, text``; other
    columns are ignored. An item of fewer than ten words is one window as a
    whole. One row per input row: ``doc_id, n_words, n_hit, n_items`` (items with
    a window in the document), ``items_sha256`` (of their ids, sorted as strings
    and joined by commas), ``contaminated`` and ``text_key``. Nulls and texts
    without words hit nothing; an item with a null id counts under no id.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), folded_words("text").alias("words"))
    items = items.where(F.size("words") > 0).withColumn("words_key", F.xxhash64("words"))
    # Items with the same words are compared once.
    texts = saved(
        items.groupBy("words_key").agg(F.first("words").alias("words")).withColumn("length", item_window()),
        "benchmark-texts",
    )
    lengths = [row.length for row in texts.select("length").distinct().collect()]  # ten numbers at most
    lengths = sorted(lengths) or [WINDOW_WORDS]

    parsed = docs.select("doc_id", text_key("text").alias("text_key"), folded_words("text").alias("words"))
    prints = F.array_distinct(F.concat(*(F.col(f"prints_{length}") for length in lengths)))
    for length in lengths:
        parsed = with_prints(parsed, length, f"prints_{length}")
    parsed = saved(
        parsed.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), prints.alias("prints")),
        "document-prints",
    )
    sought = [
        with_prints(texts.where(F.col("length") == length), length, "prints").select(F.explode("prints").alias("print"))
        for length in lengths
    ]
    sought = saved(reduce(DataFrame.union, sought).distinct(), "benchmark-prints")
    suspects = (
        parsed.select("doc_id", "text_key", F.explode("prints").alias("print"))
        .join(sought, "print", "left_semi")
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"))
        .distinct()
    )
    texts_only = docs.select("doc_id", "text")
    suspects = texts_only.join(suspects, same_text(texts_only, suspects))
    suspects = suspects.select("_id", "_text", folded_words("text").alias("words"))
    found = reduce(DataFrame.union, [windows(suspects, length, "_id", "_text") for length in lengths])
    wanted = reduce(
        DataFrame.union, [windows(texts.where(F.col("length") == length), length, "words_key") for length in lengths]
    )
    hits = (
        found.join(saved(wanted.select("window", "words_key").distinct(), "benchmark-windows"), "window")
        .groupBy("_id", "_text")
        .agg(
            F.collect_set(F.struct("pos", (F.col("pos") + F.col("length")).alias("stop"))).alias("spans"),
            F.collect_set("words_key").alias("texts"),
        )
    )
    hits = saved(hits.select("_id", "_text", covered_words(F.sort_array("spans")).alias("n_hit"), "texts"), "hits")
    ids = (
        hits.select("_id", "_text", F.explode("texts").alias("words_key"))
        .join(items.select("words_key", "item_id"), "words_key")
        .groupBy("_id", "_text")
        .agg(F.sort_array(F.collect_set("item_id")).alias("ids"))
        .withColumnsRenamed({"_id": "_item_doc", "_text": "_item_text"})
    )
    return (
        parsed.join(
            hits.drop("texts"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_text")), "left"
        )
        .join(
            ids,
            F.col("doc_id").eqNullSafe(F.col("_item_doc")) & (F.col("text_key") == F.col("_item_text")),
            "left",
        )
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_items"),
            F.sha2(F.coalesce(F.array_join("ids", ","), F.lit("")), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
            "text_key",
        )
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of any benchmark item, with the columns of ``docs``."""
    found = contaminated_words(docs, benchmark).where("contaminated")
    found = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"))
    return docs.join(found, same_text(docs, found), "left_anti")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the words that documents share with benchmark items."""
    return contaminated_words(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
