"""Words of whole Arrow batches as NumPy arrays, for operators that compare texts by their words.

A text is never turned into Python strings: words are found in the UTF-8 bytes
of a column and named by 64-bit hashes, all in array operations. Blocks of
texts are bounded by bytes, so memory does not follow the size of a partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C13  # odd, 3 modulo 8: its powers stay far apart modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@dataclass
class Words:
    """Words of a block of texts: ``data[start:end]`` are a word's bytes; text i has words ``first[i]:first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; nulls count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, fold_case: bool = False, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts at runs of separator bytes; with ``fold_case``, A-Z and a-z hash alike."""
    data, offsets = text_bytes(texts)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word ends where its text ends
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    spans = SpanHashes(data, fold_case)
    return Words(data, start, end, np.searchsorted(start, offsets), spans.of(start, end))


class SpanHashes:
    """Hashes of any spans of bytes, each in constant time; equal spans have equal hashes."""

    def __init__(self, data: np.ndarray, fold_case: bool = False) -> None:
        up, self._down = _powers(max(BLOCK_BYTES, 1 << max(len(data), 1).bit_length()))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_values(fold_case)[data] * up[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])


def chain_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` consecutive word hashes (across text borders too)."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + hashes[k : k + count]
    return mix(out)


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` text bytes each; a longer text gets a batch of its own."""
    held, held_bytes = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(np.diff(text_bytes(batch[text])[1]))
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            stop = int(np.searchsorted(ends, before + limit - held_bytes, side="right"))
            if stop == begin and held:
                yield _joined(held)
                held, held_bytes = [], 0
                continue
            stop = max(stop, begin + 1)
            held.append(batch.slice(begin, stop - begin))
            held_bytes += int(ends[stop - 1] - before)
            begin = stop
            if held_bytes >= limit:
                yield _joined(held)
                held, held_bytes = [], 0
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.concat_batches(parts) if len(parts) > 1 else parts[0]
