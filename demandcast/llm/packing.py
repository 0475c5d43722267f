"""Token ids in packed rows of fixed length, ready for training.

Texts become token ids of a public vocabulary. A text longer than a row is split
into full rows and a rest. All rests are packed best fit first, longest first:
each goes where it leaves the least room. A segment tree over the room left in
open rows finds that row in logarithmic time.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.words import SpanHashes, blocks, text_bytes
from demandcast.session import ship_package
from demandcast.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Ends every document and fills up rows; the first id after the vocabulary's own.
END_ID = 50256
ROW_TOKENS = 2048

PACKED = (
    "input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<int>"
)


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes()


@lru_cache(maxsize=1)
def encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where texts can be cut without changing their tokens.

    The pattern always splits before a blank that follows a character other than
    white space. White space above ASCII is told apart by the lead byte.
    """
    cut = np.zeros(len(data), bool)
    solid = (data > 0x20) & (data < 0x7F)
    cut[1:] = (data[1:] == 0x20) & solid[:-1]
    cut[2:] |= (data[2:] == 0x20) & (data[:-2] == 0xC3)
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.flatnonzero(cut)


def tokenize(texts: pa.Array, ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text begins; every text ends with the end id.

    Equal chunks are encoded once.
    """
    data, offsets = text_bytes(texts)
    start = chunk_starts(data, offsets)
    end = np.append(start[1:], len(data))
    _, first, number = np.unique(SpanHashes(data).of(start, end), return_index=True, return_inverse=True)
    raw, encode = data.tobytes(), encoding(ranks).encode_ordinary
    known = [encode(raw[a:b].decode()) for a, b in zip(start[first], end[first], strict=True)]
    sizes = np.fromiter(map(len, known), np.int64, len(known))
    flat = np.fromiter((token for tokens in known for token in tokens), np.int32, sizes.sum())
    begin = (np.cumsum(sizes) - sizes)[number]
    sizes = sizes[number]
    before = np.cumsum(sizes) - sizes
    ids = flat[np.arange(sizes.sum()) + np.repeat(begin - before, sizes)]
    texts_begin = np.append(before, len(ids))[np.searchsorted(start, offsets)]
    texts_begin[-1] = len(ids)
    ids = np.insert(ids, texts_begin[1:], END_ID)
    return ids, texts_begin + np.arange(len(texts_begin))


class Rooms:
    """Open rows by the room they have left, under a segment tree of whether any row has it."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, room: int, change: int) -> None:
        at = room + self.leaves
        while at:
            self.tree[at] += change
            at >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of at least ``need``, and its room."""
        at = need + self.leaves
        while not self.tree[at]:
            while at & 1:  # a right child: nothing above it is further right
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.tree[2 * at] else 2 * at + 1
        room = at - self.leaves
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack pieces into rows, longest first, each into the fullest row that has room."""
    rooms, rows = Rooms(capacity), []
    for piece in np.argsort(-lengths, kind="stable"):
        length = int(lengths[piece])
        row, room = rooms.take(length) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(int(piece))
        rooms.put(row, room - length)
    return rows


def packed_rows(batches: Iterator[pa.RecordBatch], ranks: bytes, row_tokens: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        ids, begin = tokenize(batch["text"], ranks)
        sizes = np.diff(begin)
        parts = -(-sizes // row_tokens)
        text = np.repeat(np.arange(len(sizes)), parts)
        offset = (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)) * row_tokens
        length = np.minimum(sizes[text] - offset, row_tokens)
        rows = best_fit(length, row_tokens)
        doc_ids = batch["doc_id"].to_pylist()
        out = []
        for pieces in rows:
            edges = np.cumsum([0, *length[pieces]])
            row = np.full(row_tokens, END_ID, np.uint16)
            row[: edges[-1]] = np.concatenate([ids[begin[text[p]] + offset[p] :][: length[p]] for p in pieces])
            runs = np.diff(edges, append=row_tokens)
            positions = np.arange(row_tokens) - np.repeat(edges, runs)
            out.append(
                (row.tobytes(), positions.astype(np.uint16).tobytes(), edges, [doc_ids[text[p]] for p in pieces], offset[pieces])
            )
        columns = list(zip(*out, strict=True))
        kinds = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())]
        names = ["input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_offsets"]
        yield pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names)


def pack_tokens(docs: DataFrame, vocabulary: str | None = None, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Pack the token ids of all documents into rows of ``row_tokens`` ids.

    ``docs`` has a whole-number ``doc_id`` and ``text``; other columns are
    ignored. Each row has ``input_ids`` (16-bit little-endian, filled up with the
    end id), ``position_ids`` (likewise; they restart at 0 in each segment),
    ``cu_seqlens`` (where segments begin, and where the last ends), and by segment
    ``doc_ids`` and ``doc_offsets`` (its place in the document's tokens). Nothing is lost: a
    document's segments in order of offset are its tokens and one end id. Null
    and empty texts are a single end id. Repeated rows are packed each. An
    empty table gives an empty result.
    """
    if not 0 < row_tokens <= 1 << 16:
        raise ValueError("row_tokens must be between 1 and 65536")
    ship_package(docs.sparkSession)
    ranks = read_ranks(vocabulary)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(lambda batches: packed_rows(batches, ranks, row_tokens), PACKED)


def token_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn all documents into packed rows of token ids."""
    return pack_tokens(read_table(spark, tables_dir, "documents"))
