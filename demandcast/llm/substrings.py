"""Substring duplicates: passages of many words that already occur earlier in the corpus.

Every word position starts a window of a fixed number of words, which is compared
by a 64-bit hash. Windows are split by their first words into groups; a prefix
goes on until it has enough letters, so frequent short words lead to longer
prefixes and groups stay even. Of equal windows the earliest stays and the others
are repeats; overlapping windows join into maximal repeats.

Texts are read in blocks. A block settles its own repeats first and sends each
sequence once, so a passage that fills a third of the corpus does not fill a
group. Numbers travel packed, many windows to a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.text import text_key
from demandcast.llm.words import blocks, chain_hashes, mix, split_words
from demandcast.session import ship_package
from demandcast.sources.tables import read_table

WINDOW_WORDS = 20
#: Bytes of texts whose repeats are settled together before anything is sent.
RUN_BYTES = 4 << 20
#: Bytes of texts whose suffixes make one group: about 32 MB of hashes and places.
GROUP_BYTES = 16 << 20
#: Letters that make a prefix long enough, and the most words it may take.
PREFIX_LETTERS, PREFIX_WORDS = 24, 8
#: Id that stands for null: it comes after every other.
NO_ID = np.iinfo(np.int64).max

RUNS = "part long, block long, keys binary, at binary, ids binary, starts binary"
FOUND = "block long, at binary, ids binary, starts binary, texts binary"
SPANS = "doc_id long, text_key long, spans array<int>"


def pack(numbers: np.ndarray) -> bytes:
    """Differences of whole numbers, byte by byte place, which compresses well if they rise slowly."""
    steps = np.diff(numbers, prepend=numbers.dtype.type(0))
    return steps.view(np.uint8).reshape(len(steps), steps.itemsize).T.tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(kind).ravel(), dtype=kind)


def prefix_parts(hashes: np.ndarray, letters: np.ndarray, at: np.ndarray, parts: int) -> np.ndarray:
    """The group of each suffix, from a prefix of as many words as it takes to have enough letters."""
    so_far, name = np.zeros(len(at), np.int64), np.zeros(len(at), np.uint64)
    for k in range(PREFIX_WORDS):
        short = so_far < PREFIX_LETTERS
        name = np.where(short, mix(name + hashes[at + k]), name)
        so_far += np.where(short, letters[at + k], 0)
    return (name % np.uint64(parts)).astype(np.int64)


def repeats(keys: np.ndarray, ids: np.ndarray, pos: np.ndarray) -> np.ndarray:
    """Whether the same key occurs at a smaller id, or at the same id and a smaller position."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    shared = np.zeros(len(keys), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    some = np.flatnonzero(shared)
    some = some[np.lexsort((pos[some], ids[some], keys[some]))]
    opens = np.ones(len(some), bool)
    opens[1:] = keys[some][1:] != keys[some][:-1]
    first = some[np.maximum.accumulate(np.where(opens, np.arange(len(some)), 0))]
    out = np.zeros(len(keys), bool)
    out[some] = (ids[some] != ids[first]) | (pos[some] != pos[first])
    return out


def suffix_runs(batches: Iterator[pa.RecordBatch], window: int, parts: int) -> Iterator[pa.RecordBatch]:
    """For each block of texts, its suffixes by group, and a row about its documents for the end."""
    for batch in blocks(batches, limit=RUN_BYTES):
        words = split_words(batch["text"])
        ids = np.asarray(batch["doc_id"].fill_null(NO_ID))
        texts = np.asarray(batch["text_key"])
        first = words.first.astype(np.int32)
        text = words.text_of_word()
        at = np.flatnonzero(text[: max(len(text) - window + 1, 0)] == text[window - 1 :])
        if not len(at):
            continue
        keys, text = chain_hashes(words.hashes, window)[at], text[at]
        at = at.astype(np.int32)
        settled = repeats(keys, ids[text], at - first[text])
        block = int((mix(ids.view(np.uint64)) ^ texts.view(np.uint64)).sum() >> np.uint64(2))
        rows = [(-1 - block, block, texts.tobytes(), pack(at[settled]), ids.tobytes(), first[:-1].tobytes())]
        at, keys, text = at[~settled], keys[~settled], text[~settled]
        part = prefix_parts(words.hashes, words.end - words.start, at, parts)
        order = np.argsort(part, kind="stable")
        edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=parts))
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            own = order[begin:end]
            used = np.unique(text[own])
            rows.append(
                (int(part[own[0]]), block, keys[own].tobytes(), pack(at[own]), pack(ids[used]), pack(first[used]))
            )
        yield _rows(rows, RUNS)


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32())}
    fields = [column.split(" ") for column in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[] for _ in fields]
    return pa.record_batch(
        [pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields, strict=True)],
        [name for name, _ in fields],
    )


def subtree_repeats(group: pa.Table) -> pa.Table:
    """Of the suffixes of one group, those whose first words are an earlier suffix's too, by block."""
    rows = group.to_pylist()
    if rows[0]["part"] < 0:  # about the documents of a block
        out = [(r["block"], r["at"], r["ids"], r["starts"], r["keys"]) for r in rows]
        return pa.Table.from_batches([_rows(out, FOUND)])
    keys = np.concatenate([np.frombuffer(r["keys"], np.uint64) for r in rows])
    ats, ids, pos = [], [], []
    for r in rows:
        at, starts = unpack(r["at"], np.int32), unpack(r["starts"], np.int32)
        text = np.searchsorted(starts, at, side="right") - 1
        ats.append(at)
        ids.append(unpack(r["ids"], np.int64)[text])
        pos.append(at - starts[text])
    gone = repeats(keys, np.concatenate(ids), np.concatenate(pos))
    out, begin = [], 0
    for r, at in zip(rows, ats, strict=True):
        own = at[gone[begin : begin + len(at)]]
        begin += len(at)
        if len(own):
            out.append((r["block"], pack(own), None, None, None))
    return pa.Table.from_batches([_rows(out, FOUND)])


def block_spans(group: pa.Table, window: int) -> pa.Table:
    """Join all repeated windows of a block's documents into spans of words: from, before, from, before, ..."""
    rows = group.to_pylist()
    about = next(r for r in rows if r["ids"] is not None)
    ids, texts = np.frombuffer(about["ids"], np.int64), np.frombuffer(about["texts"], np.int64)
    starts = np.frombuffer(about["starts"], np.int32)
    at = np.unique(np.concatenate([unpack(r["at"], np.int32) for r in rows]))
    if not len(at):
        return pa.Table.from_batches([_rows([], SPANS)])
    text = np.searchsorted(starts, at, side="right") - 1
    opens = np.ones(len(at), bool)
    opens[1:] = (at[1:] > at[:-1] + window) | (text[1:] != text[:-1])
    begin = np.flatnonzero(opens)
    end = np.append(begin[1:], len(at)) - 1
    owner = text[begin]
    spans = np.stack([at[begin] - starts[owner], at[end] + window - starts[owner]], 1)
    edges = np.flatnonzero(np.diff(owner, prepend=-1, append=len(ids)))
    out = [
        (None if ids[owner[a]] == NO_ID else int(ids[owner[a]]), int(texts[owner[a]]), spans[a:b].ravel())
        for a, b in zip(edges[:-1], edges[1:], strict=True)
    ]
    return pa.Table.from_batches([_rows(out, SPANS)])


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its spans, its words joined by one space."""
    for batch in blocks(batches):
        n_words, n_removed, kept_texts = [], [], []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
            words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
            kept, end = [], 0
            for k in range(0, len(spans or ()), 2):
                kept += words[end : spans[k]]
                end = spans[k + 1]
            kept += words[end:]
            n_words.append(len(words))
            n_removed.append(len(words) - len(kept))
            kept_texts.append(b" ".join(kept))
        yield pa.record_batch(
            [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept_texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, parts: int | None = None) -> DataFrame:
    """Remove every word inside a window of words that also starts earlier in the corpus.

    ``docs`` has a whole-number ``doc_id`` and ``text``; other columns are
    ignored. Words are separated by ASCII white space. Earlier means at a
    smaller id, or in the same document further up; a null id comes last. One row
    per input row: ``doc_id, n_words, n_removed, text`` (the words that stay,
    joined by one space). A null text has no words, a text shorter than the
    window keeps them all, and rows that repeat both id and text are one
    document. ``parts`` is the number of groups of suffixes, by default one for
    every 16 MB of text and at least one for each shuffle partition, so a group fits into memory
    however large the table is. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    if not parts:
        size = docs.agg(F.sum(F.octet_length("text"))).collect()[0][0] or 0
        parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // GROUP_BYTES))
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    spans = (
        docs.select(doc_id, "text", text_key("text").alias("text_key"))
        .mapInArrow(lambda batches: suffix_runs(batches, window, parts), RUNS)
        .groupBy("part")
        .applyInArrow(subtree_repeats, FOUND)
        .groupBy("block")
        .applyInArrow(lambda group: block_spans(group, window), SPANS)
        .dropDuplicates(["doc_id", "text_key"])
        .withColumnsRenamed({"doc_id": "_id", "text_key": "_text"})
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key("text") == F.col("_text"))
    return (
        docs.select(doc_id, "text")
        .join(spans, same, "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(cut_spans, "doc_id long, n_words long, n_removed long, text string")
    )


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages of twenty words and more from all documents and name what stays by its digest."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
