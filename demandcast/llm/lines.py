"""Line duplicates: passages of three lines that an earlier document already has.

Single lines repeat by chance (headings, greetings), so three consecutive lines
are compared at a time. Windows overlap; a repeated passage of any length from
three lines on is covered by its windows, and the covered lines are removed. A
text of fewer lines is one window, which only the same whole text repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.text import same_text, saved, text_key, whole
from demandcast.sources.tables import read_table

WINDOW_LINES = 3


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Remove lines that lie in a three-line window which also occurs earlier.

    ``docs`` has ``doc_id, text``; other columns are ignored. Lines end at line
    feeds and are compared as they are. Earlier means a smaller id, or the same
    document further up; a null id comes last. Windows of blank lines only are
    left alone. A text under three lines is removed if an earlier text is the
    same. One row per input row: ``doc_id, n_lines, n_removed`` and ``text``, the
    remaining lines. A null text stays null with no lines, and rows that repeat
    both id and text are one document. An empty table gives an empty result.
    """
    lines = docs.select("doc_id", text_key("text").alias("text_key"), F.split(whole("text"), "\n", -1).alias("lines"))
    line, start = F.col("lines"), F.sequence(F.lit(0), F.greatest(F.size("lines") - WINDOW_LINES, F.lit(0)))

    def window_key(i):
        three = [F.get(line, i + k) for k in range(WINDOW_LINES)]  # null after the end of a short text
        blank = F.length(F.trim(F.concat_ws("", *three))) == 0
        # Two hashes in different order make a key of 128 bits.
        key = F.struct(F.xxhash64(*three).alias("a"), F.xxhash64(*reversed(three), F.lit(1)).alias("b"))
        return F.when(~blank, key)

    found = (
        lines.select("doc_id", "text_key", F.posexplode(F.transform(start, window_key)).alias("pos", "key"))
        .where("key is not null")
        .select("key.a", "key.b", F.struct(F.isnull("doc_id").alias("last"), "doc_id", "text_key", "pos").alias("place"))
    )
    found = saved(found, "line-windows")
    first = found.groupBy("a", "b").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    covered = (
        found.join(first, ["a", "b"])
        .where("place != first")
        .select(
            F.col("place.doc_id").alias("_id"),
            F.col("place.text_key").alias("_text"),
            F.explode(F.sequence(F.col("place.pos"), F.col("place.pos") + WINDOW_LINES - 1)).alias("line"),
        )
        .groupBy("_id", "_text")
        .agg(F.collect_set("line").alias("covered"))
    )
    rows = docs.select("doc_id", "text")
    rows = rows.join(covered, same_text(rows, covered), "left").withColumn("lines", F.split("text", "\n", -1))
    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    left = F.array_except(numbers, F.col("covered"))
    kept = F.transform(left, lambda i: F.col("lines")[i])
    return rows.select(
        "doc_id",
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("lines") - F.size(left), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("covered").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
    )


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages of lines from all documents."""
    return repeated_lines(read_table(spark, tables_dir, "documents"))
