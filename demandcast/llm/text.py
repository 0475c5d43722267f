"""Column expressions and the table writer that the operators on documents share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.session import work_root

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    The copy survives lost executors, is computed once however often it is
    read, and has a known size, by which Spark decides whether to broadcast it.
    """
    path = f"{work_root(frame.sparkSession)}/llm/{name}-{uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def whole(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def words(text: str, separator: str = WHITE_SPACE) -> Column:
    """The words of a text column in order; none for a null."""
    return F.array_remove(F.split(whole(text), separator), "")


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, upper, lower))


def text_key(text: str) -> Column:
    """Tells apart rows that share an id but not a text."""
    return F.xxhash64(F.col(text))


def same_text(docs: DataFrame, found: DataFrame) -> Column:
    """Join condition: a document and the row of ``found`` with its id (``_id``) and text key (``_text``)."""
    return docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_text"])
