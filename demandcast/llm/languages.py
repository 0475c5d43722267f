"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word can be cut into pieces in many ways; its probability in a language is the
sum over all of them, which a forward pass finds without listing any. A text's
words are independent, so a text scores the sum of its words' logarithms.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.text import saved
from demandcast.llm.words import SpanHashes, blocks, split_words
from demandcast.session import ship_package
from demandcast.sources.tables import read_table

UNKNOWN = "und"
VOCABULARY_FILE = "piece_bpe_32k.model"
#: Bytes that are no part of a word: all of ASCII but letters.
NO_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())
#: Longer runs of letters are scored in parts of this many bytes.
LONGEST_WORD = 32
#: Probability of a byte that no piece covers, the same in every language.
BYTE_CHANCE = 1e-7
#: Natural logarithm of a letter's average probability, below which a text is in no learned language.
LEAST_LIKELY = -5.0
TRAINING_ROUNDS = 4
HELD_OUT_ONE_IN = 5


@dataclass
class Pieces:
    """Vocabulary pieces by hash: those that open a word and those inside one. ``opens`` marks a bare word start."""

    keys: np.ndarray
    longest: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of the piece with each hash; the number after the last piece where there is none."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, len(self.keys))


def read_pieces(folder: str | None = None) -> Pieces:
    """Letter pieces of the public vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    import sentencepiece

    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = (model.id_to_piece(k) for k in range(model.get_piece_size()) if not model.is_control(k) and not model.is_byte(k))
    # A blank marks the start of a word.
    found = sorted({text.replace("▁", " ").lower().encode() for text in texts})
    found = [piece for piece in found if len(piece) <= LONGEST_WORD and (piece == b" " or piece.strip(b" "))]
    data = np.frombuffer(b"".join(found), np.uint8)
    edges = np.cumsum([0, *map(len, found)])
    return Pieces(np.unique(SpanHashes(data).of(edges[:-1], edges[1:])), max(map(len, found)))


class Lattice:
    """All pieces at every place of a set of words, which are processed from the longest to the shortest."""

    def __init__(self, words: list[bytes], pieces: Pieces) -> None:
        sizes = np.array([len(word) + 1 for word in words])
        self.order = np.argsort(-sizes, kind="stable")
        self.sizes = sizes[self.order]
        starts = (np.cumsum(sizes) - sizes)[self.order]
        spans = SpanHashes(np.frombuffer(b" " + b" ".join(words), np.uint8))
        self.steps: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[]]
        for end in range(1, self.sizes[0] + 1):
            some = np.searchsorted(-self.sizes, -end, side="right")  # words that reach this far
            self.steps.append([])
            for begin in range(max(0, end - pieces.longest), end):
                piece = pieces.find(spans.of(starts[:some] + begin, starts[:some] + end))
                rows = np.flatnonzero(piece < len(pieces.keys))
                self.steps[-1].append((begin, rows, piece[rows]))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """By place, word and language: the summed probability of all segmentations up to there."""
        reach = np.zeros((len(self.steps), len(self.sizes), chances.shape[1]))
        reach[0] = 1
        for end in range(1, len(reach)):
            reach[end] = reach[end - 1] * BYTE_CHANCE
            for begin, rows, piece in self.steps[end]:
                reach[end, rows] += reach[begin, rows] * chances[piece]
        return reach

    def totals(self, reach: np.ndarray) -> np.ndarray:
        """The whole words' probabilities, in the order in which the words were given."""
        out = np.empty(reach.shape[1:])
        out[self.order] = reach[self.sizes, np.arange(len(self.sizes))]
        return out

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, over all segmentations, for one language."""
        reach, rest = self.forward(chances[:, None])[..., 0], np.zeros((len(self.steps), len(self.sizes)))
        rest[self.sizes, np.arange(len(self.sizes))] = 1
        scale = counts[self.order] / reach[self.sizes, np.arange(len(self.sizes))]
        out = np.zeros(len(chances))
        for end in range(len(rest) - 1, 0, -1):
            for begin, rows, piece in self.steps[end]:
                after = chances[piece] * rest[end, rows]
                np.add.at(out, piece, reach[begin, rows] * after * scale[rows])
                rest[begin, rows] += after
            rest[end - 1] += rest[end] * BYTE_CHANCE
        return out


def distinct_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of some texts, the number of each word in order, and the text it is in."""
    found = split_words(texts, separators=NO_LETTERS)
    sizes = found.end - found.start
    parts = -(-sizes // LONGEST_WORD)
    text = np.repeat(found.text_of_word(), parts)
    if (parts > 1).any():
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(found.start, parts) + part * LONGEST_WORD
        end = np.minimum(start + LONGEST_WORD, np.repeat(found.end, parts))
        hashes = SpanHashes(found.data).of(start, end)
    else:
        start, end, hashes = found.start, found.end, found.hashes
    _, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    raw = found.data.tobytes()
    return [raw[a:b] for a, b in zip(start[first], end[first], strict=True)], number, text


def slices(words: list[bytes], size: int = 16384) -> Iterator[slice]:
    return (slice(begin, begin + size) for begin in range(0, len(words), size))


def fit_language(texts: pa.Array, pieces: Pieces) -> np.ndarray:
    """Piece probabilities of one language by expectation maximisation, slightly smoothed."""
    words, number, _ = distinct_words(texts)
    counts = np.bincount(number, minlength=len(words)).astype(float)
    parts = [(Lattice(words[part], pieces), counts[part]) for part in slices(words)]
    chances = np.full(len(pieces.keys), 1 / len(pieces.keys))
    for _ in range(TRAINING_ROUNDS):
        expected = sum((lattice.expected(chances, own) for lattice, own in parts), np.zeros(len(chances))) + 0.01
        chances = expected / expected.sum()
    return chances


@dataclass
class LanguageModel:
    names: list[str]
    pieces: Pieces
    chances: np.ndarray  # by piece and language


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("has_letter")


def held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_ONE_IN == 0


def learn_languages(docs: DataFrame, pieces: Pieces, sample_docs: int = 1000) -> LanguageModel:
    """Learn every language of the labelled texts (``doc_id, text, lang``).

    About ``sample_docs`` whole texts of each language are used, chosen by a hash
    of their ids; a language with fewer gives all it has.
    """
    ship_package(docs.sparkSession)
    labelled = docs.where("lang is not null and text is not null")
    # Written first, one row per language is small enough to filter each text where it is read.
    sizes = saved(labelled.groupBy(F.col("lang").alias("name")).count(), "language-sizes")
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) * F.col("count") < sample_docs * (1 << 20)

    def fit(group: pa.Table) -> pa.Table:
        chances = fit_language(group["text"].combine_chunks(), pieces)
        return pa.table({"name": group["name"][:1], "chances": pa.array([chances], pa.list_(pa.float64()))})

    rows = (
        labelled.join(sizes, F.col("lang") == F.col("name"))
        .where(chosen)
        .select("name", F.lower("text").alias("text"))
        .groupBy("name")
        .applyInArrow(fit, "name string, chances array<double>")
        .collect()  # one row per language
    )
    rows = sorted(rows)
    chances = np.array([row.chances for row in rows]).reshape(len(rows), len(pieces.keys)).T
    return LanguageModel([row.name for row in rows], pieces, np.ascontiguousarray(chances))


def score_texts(
    texts: pa.Array, has_letter: pa.Array, model: LanguageModel, least: float = -np.inf
) -> tuple[np.ndarray, np.ndarray]:
    """The number of the best language of each lower-case text, the number after the last for none, and its score.

    A text has no language if even the best one gives its letters a smaller log-probability than ``least`` on average.
    """
    words, number, text = distinct_words(texts)
    logs = np.zeros((len(words), len(model.names)))
    for part in slices(words):
        lattice = Lattice(words[part], model.pieces)
        logs[part] = np.log(lattice.totals(lattice.forward(model.chances)))
    sums = [np.bincount(text, logs[number, k], len(texts)) for k in range(len(model.names))]
    sums = np.stack([*sums, np.full(len(texts), -np.inf)], 1)
    known = np.asarray(has_letter) & bool(model.names)
    if least > -np.inf:
        sizes = np.bincount(text, np.array([len(word.decode(errors="ignore")) + 1 for word in words])[number], len(texts))
        known = known & (sums.max(1) >= least * sizes)
    best = np.where(known, sums.argmax(1), len(model.names))
    score = np.where(known, 1 / np.exp(sums - np.where(known, sums.max(1), 0)[:, None]).sum(1).clip(1), 0)
    return best, score


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The most probable language of each whole text.

    ``docs`` has a whole-number ``doc_id`` and ``text``; other columns are
    ignored. One row per input row: ``doc_id, lang_pred, score`` (the language's
    probability among those learned). A text that is null or has no letter, and
    any text if no language was learned, is ``und`` with score 0. Case does not
    count. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    names = pa.array([*model.names, UNKNOWN])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            best, score = score_texts(batch["text"], batch["has_letter"], model)
            yield pa.record_batch(
                [batch["doc_id"], names.take(pa.array(best)), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"), has_letter("text"))
    return rows.mapInArrow(identify, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Learn languages from four fifths of the labelled documents and identify the language of all."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~held_out("doc_id")), read_pieces(vocabulary))
    return identify_languages(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def documents_in_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents in one of the learned languages, with the columns of ``docs``.

    Texts without a letter go, and so do texts that no learned language explains:
    other languages' scripts and strings of random signs. Without any learned
    language nothing can be told, and all documents stay.
    """
    if not model.names:
        return docs
    ship_package(docs.sparkSession)
    lowered = "_".join(["lower", *docs.columns])  # unlike any column of the table

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, text=lowered):
            best, _ = score_texts(batch[lowered], batch[batch.num_columns - 1], model, LEAST_LIKELY)
            yield batch.select(range(batch.num_columns - 2)).filter(pa.array(best < len(model.names)))

    return docs.select("*", F.lower("text").alias(lowered), has_letter("text")).mapInArrow(choose, docs.schema)
