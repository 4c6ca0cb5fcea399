"""Quality rules: fixed limits, then a calibrated n-gram model.

A logistic regression over hashed character and word n-grams learns from
labelled documents, and a second, one-dimensional fit on documents it has
not seen turns its scores into probabilities.  Texts are scored in Arrow
batches against fixed thresholds.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.text_counts import count_text
from perigee.sources.tables import read_table

BUCKETS = 1 << 15
#: Most labelled documents that train the model, taken in the order of a hash.
TRAINING_ROWS = 4000


@dataclass(frozen=True)
class Limits:
    """A text fails below ``min_words``, above ``max_repeat_pct`` repeated words, or below ``min_quality``."""

    min_words: int = 50
    max_repeat_pct: int = 50
    min_quality: float = 0.3


def ngram_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, values) of a text: dampened counts of hashed n-grams, scaled to length one.

    Characters are taken one to three at a time, words alone and in pairs.
    A pair is hashed by the difference of its words, so all pairs of equal
    words meet in one bucket.
    """
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    data = np.frombuffer(b" ".join(words), np.uint8).astype(np.uint32)
    hashes = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    mixed = [data * np.uint32(0x9E3779B1)]
    for gap in (1, 2):
        mixed.append((mixed[-1][:-1] ^ np.uint32(gap)) * np.uint32(0x85EBCA6B) + data[gap:] * np.uint32(0xC2B2AE35))
    mixed += [hashes * np.uint32(0x27D4EB2F), (hashes[1:] - hashes[:-1]) * np.uint32(0x165667B1)]
    counts = np.bincount((np.concatenate(mixed) >> np.uint32(17)).astype(np.int64), minlength=BUCKETS)
    buckets = np.flatnonzero(counts)
    values = np.log1p(counts[buckets])
    return buckets, values / np.sqrt(values @ values)


@dataclass
class NgramModel:
    """``probability = sigmoid(slope * (weights . features + bias) + shift)``."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, words: list[bytes]) -> float:
        buckets, values = ngram_features(words)
        return float(_sigmoid(self.slope * (self.weights[buckets] @ values + self.bias) + self.shift))


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def _calibrate(scores: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of a logistic fit of labels on scores, with labels pulled in so that it stays finite."""
    good, bad = labels.sum(), (1 - labels).sum()
    wanted = np.where(labels > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.column_stack([scores, np.ones(len(scores))])
    fit = np.array([1.0, 0.0])
    for _ in range(steps):
        p = _sigmoid(x @ fit)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        fit -= np.clip(np.linalg.solve(curve, x.T @ (p - wanted)), -2, 2)
    return max(float(fit[0]), 0.0), float(fit[1])


def fit_model(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 120, decay: float = 1e-5) -> NgramModel:
    """Train on three of four rows and calibrate on the fourth; without both labels, the model is the share of ones."""
    model = NgramModel(np.zeros(BUCKETS))
    held = np.arange(len(rows)) % 4 == 3
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        model.shift = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        return model
    train, y = [rows[i] for i in np.flatnonzero(~held)], labels[~held].astype(float)
    owner = np.repeat(np.arange(len(train)), [len(b) for b, _ in train])
    buckets, values = (np.concatenate(x) for x in zip(*train))
    balance = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)
    first, second = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    fit = np.zeros(BUCKETS + 1)
    for step in range(1, steps + 1):  # Adam over all rows
        scores = np.bincount(owner, values * fit[buckets], len(train)) + fit[-1]
        error = (_sigmoid(scores) - y) * balance
        slope = np.append(np.bincount(buckets, values * error[owner], BUCKETS), error.sum()) + decay * fit
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        fit -= 0.2 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    model.weights, model.bias = fit[:-1], float(fit[-1])
    scores = np.array([model.weights[b] @ v + model.bias for b, v in (rows[i] for i in np.flatnonzero(held))])
    model.slope, model.shift = _calibrate(scores, labels[held])
    return model


def train_on_labels(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> NgramModel:
    """Fit the model on at most ``most`` labelled documents, the same ones on every run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [ngram_features(count_text(t.as_py())[1]) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([b.astype(np.int16) for b, _ in features], pa.list_(pa.int16())),
                    pa.array([v.astype(np.float32) for _, v in features], pa.list_(pa.float32())),
                ],
                ["quality", "buckets", "values"],
            )

    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = known.join(docs.select("doc_id").distinct(), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    table = (
        sample.select("quality", "text", "doc_id").mapInArrow(run, "quality int, buckets array<short>, values array<float>").toArrow()
    )
    order = np.lexsort([np.array([len(b) for b in table["buckets"].to_pylist()]), table["quality"].to_numpy()]) if len(table) else []
    rows = [(table["buckets"][int(i)].values.to_numpy().astype(np.int64), table["values"][int(i)].values.to_numpy().astype(float)) for i in order]
    return fit_model(rows, table["quality"].to_numpy()[order] if len(table) else np.zeros(0))


def apply_rules(docs: DataFrame, model: NgramModel, limits: Limits = Limits()) -> DataFrame:
    """Measure each text and decide whether it stays.

    Reads ``doc_id, text``; returns one row per input row: ``doc_id,
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``,
    ``base_failed`` (too short or too repetitive), ``kept`` and ``quality``
    (the calibrated probability).

    A null, empty or blank text has no words and fails.  Repeated rows are
    judged alike.  An empty table gives an empty result.  Other columns are
    ignored.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                counts, words = count_text(text.as_py())
                failed = counts.n_words < limits.min_words or 100 * counts.n_repeat_words > limits.max_repeat_pct * counts.n_words
                quality = model.probability(words)
                rows.append((*counts, failed, not failed and quality >= limits.min_quality, quality))
            types = [pa.int64()] * len(names) + [pa.bool_(), pa.bool_(), pa.float64()]
            columns = zip(*rows) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", *names, "base_failed", "kept", "quality"],
            )

    counts = ", ".join(f"{n} long" for n in names)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, f"doc_id long, {counts}, base_failed boolean, kept boolean, quality double"
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by the rules, with a model trained on the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return apply_rules(docs, train_on_labels(docs, read_table(spark, data_dir, "labels")))
