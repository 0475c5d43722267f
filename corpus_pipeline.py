"""From raw documents to packed training rows, in five stages.

Each stage takes the documents that the one before it kept. Between stages the
rows are written and read back, so a stage never repeats earlier work.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from demandcast.llm.decontaminate import clean_documents
from demandcast.llm.languages import documents_in_known_languages, learn_languages, read_pieces
from demandcast.llm.mixing import mixed_documents
from demandcast.llm.near import distinct_documents
from demandcast.llm.packing import pack_tokens
from demandcast.session import work_root
from demandcast.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose language can be told; what has no letters goes."""
    return documents_in_known_languages(docs, learn_languages(docs, read_pieces()))


def no_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return distinct_documents(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return clean_documents(docs, read_table(spark, tables_dir, "benchmark"))


def weighted_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixed_documents(docs)


def token_rows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of all documents into rows of equal length."""
    return pack_tokens(docs)


STAGES = [
    ("known language", known_language),
    ("near copies", no_near_copies),
    ("benchmark text", no_benchmark_text),
    ("source weights", weighted_sources),
    ("token rows", token_rows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result is the packed rows."""
    docs = read_table(spark, tables_dir, "documents")
    folder = f"{work_root(spark)}/corpus-{uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
