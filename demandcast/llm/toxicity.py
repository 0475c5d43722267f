"""Toxicity by a chain of linear classifiers.

The chain predicts one category after the other from the words of a text and the
probabilities of the categories before. A later classifier must not learn to
trust earlier ones more than they deserve, so in training it sees out-of-fold
probabilities: each text is judged by a classifier that was fitted without it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.languages import NO_LETTERS
from demandcast.llm.words import SpanHashes, blocks, split_words
from demandcast.session import ship_package
from demandcast.sources.tables import read_table

FEATURES = 1 << 20
#: A word counts as a whole and by its first bytes, so that inflected and compound words share weights.
PREFIX_BYTES = (4, 6, 8)
FOLDS = 3
#: Training texts that must have a feature before it gets a weight.
LEAST_TEXTS = 3
STEPS, RATE, PENALTY = 150, 0.3, 2e-4


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: numbers of texts (rising) and of features."""
    words = split_words(texts, fold_case=True, separators=NO_LETTERS)
    spans, text = SpanHashes(words.data, fold_case=True), words.text_of_word()
    found = [text * FEATURES + (words.hashes % np.uint64(FEATURES)).astype(np.int64)]
    for size in PREFIX_BYTES:
        some = words.end - words.start >= size
        start = words.start[some]
        prefix = spans.of(start, start + size) + np.uint64(size)
        found.append(text[some] * FEATURES + (prefix % np.uint64(FEATURES)).astype(np.int64))
    both = np.unique(np.concatenate(found))
    return both // FEATURES, both % FEATURES


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_linear(text: np.ndarray, feature: np.ndarray, earlier: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression with few non-zero weights: those of all features, of earlier categories, and a constant."""
    common = np.bincount(feature, minlength=FEATURES) >= LEAST_TEXTS
    text, feature = text[common[feature]], feature[common[feature]]
    used, feature = np.unique(feature, return_inverse=True)
    dense = np.hstack([earlier, np.ones((len(labels), 1))])
    weights, seen = np.zeros(len(used) + dense.shape[1]), np.full(len(used) + dense.shape[1], 1e-12)
    penalty = np.append(np.full(len(used), PENALTY), np.zeros(dense.shape[1]))
    for _ in range(STEPS):
        margin = np.bincount(text, weights[feature], len(labels)) + dense @ weights[len(used) :]
        error = (probability(margin) - labels) / max(len(labels), 1)
        slope = np.append(np.bincount(feature, error[text], len(used)), error @ dense)
        seen += slope**2
        rate = RATE / np.sqrt(seen)
        weights -= rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
    out = np.zeros(FEATURES + dense.shape[1])
    out[used], out[FEATURES:] = weights[: len(used)], weights[len(used) :]
    return out


def margins(text: np.ndarray, feature: np.ndarray, earlier: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.bincount(text, weights[feature], len(earlier)) + earlier @ weights[FEATURES:-1] + weights[-1]


@dataclass
class Chain:
    categories: list[str]
    weights: list[np.ndarray]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Probabilities by text and category."""
        text, feature = features(texts)
        found = np.zeros((len(texts), 0))
        for weights in self.weights:
            found = np.column_stack([found, probability(margins(text, feature, found, weights))])
        return found


def fit_chain(text: np.ndarray, feature: np.ndarray, labels: np.ndarray, categories: Sequence[str]) -> Chain:
    """Fit the chain on texts with the given features; ``labels`` are 0 or 1 by text and category."""
    earlier, fitted = np.zeros((len(labels), 0)), []
    fold = np.arange(len(labels)) % FOLDS
    for k in range(len(categories)):
        fitted.append(fit_linear(text, feature, earlier, labels[:, k]))
        if k + 1 == len(categories):
            break
        judged = np.zeros(len(labels))
        for left_out in range(FOLDS):
            rest = np.flatnonzero(fold != left_out)
            own = fold[text] != left_out
            weights = fit_linear(np.searchsorted(rest, text[own]), feature[own], earlier[rest], labels[rest, k])
            here = fold == left_out
            judged[here] = probability(margins(text, feature, earlier, weights))[here]
        earlier = np.column_stack([earlier, judged])
    return Chain(list(categories), fitted)


def learn_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample_docs: int = 6000) -> Chain:
    """Fit a chain on about ``sample_docs`` labelled documents, chosen by a hash of their ids.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id`` and a 0 or 1 for each
    category. Rows with a null label are left out. Only feature numbers of the
    sample come to the driver.
    """
    ship_package(docs.sparkSession)
    labels = labels.dropna(subset=["doc_id", *categories]).dropDuplicates(["doc_id"])
    share = int(min(1.0, sample_docs / max(labels.count(), 1)) * (1 << 20))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share).select("doc_id", *categories)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            text, feature = features(batch["text"])
            edges = np.searchsorted(text, np.arange(batch.num_rows + 1))
            own = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(feature, pa.int32()))
            yield pa.record_batch([batch["doc_id"], own, batch["labels"]], ["doc_id", "features", "labels"])

    known = F.array(*(F.col(name).cast("double") for name in categories)).alias("labels")
    sample = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .join(chosen, "doc_id")
        .select("doc_id", "text", known)
        .mapInArrow(extract, "doc_id long, features array<int>, labels array<double>")
        .toArrow()
        .sort_by("doc_id")
        .combine_chunks()
    )
    found = sample["features"].combine_chunks()
    sizes = np.diff(np.asarray(found.offsets))
    answers = np.asarray(sample["labels"].combine_chunks().flatten()).reshape(-1, len(categories))
    return fit_chain(np.repeat(np.arange(len(found)), sizes), np.asarray(found.flatten()), answers, categories)


def score_documents(docs: DataFrame, chain: Chain) -> DataFrame:
    """The probability of each category for every document.

    ``docs`` has a whole-number ``doc_id`` and ``text``; other columns are
    ignored. One row per input row: ``doc_id`` and a column ``p_<category>`` for
    each. Whole texts count, case does not. Null and empty texts have no words and
    get what the constants alone give. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    names = [f"p_{name}" for name in chain.categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = chain.predict(batch["text"])
            yield pa.record_batch([batch["doc_id"], *map(pa.array, found.T)], ["doc_id", *names])

    schema = ", ".join(["doc_id long", *(f"`{name}` double" for name in names)])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, schema)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents by a chain of quality and toxicity, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    chain = learn_chain(docs, read_table(spark, tables_dir, "labels"), ["quality", "toxic"])
    return score_documents(docs, chain).withColumn("toxic", F.col("p_toxic") >= 0.5)
