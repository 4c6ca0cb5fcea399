"""Score documents for quality with an additive model over text measures."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm import additive_model
from perigee.llm.text_counts import count_text
from perigee.sources.tables import materialize, read_table

#: Most labelled documents that train the model, taken in the order of a hash.
TRAINING_ROWS = 20_000
FEATURES = (
    "words", "word_length", "symbols", "bars", "capitals", "digits", "exclaims", "stops", "dup_lines",
    "repeats", "distinct", "commonest", "same_next", "line_words", "long_words", "tagged_words",
)


def text_features(text: str | None) -> list[float]:
    """Measures of one text, in the order of ``FEATURES``; shares are per word or character."""
    text = text or ""
    counts, words = count_text(text)
    n, chars = max(counts.n_words, 1), max(counts.word_chars, 1)
    seen = Counter(words)
    capitals = sum(map(bytes.isupper, words))
    return [
        np.log1p(counts.n_words),
        counts.word_chars / n,
        (counts.n_symbols - text.count("|")) / chars,
        text.count("|") / n,
        capitals / n,
        sum(map(text.count, "0123456789")) / chars,
        text.count("!") / n,
        text.count(".") / n,
        counts.n_dup_lines / (text.count("\n") + 1),
        counts.n_repeat_words / n,
        len(seen) / n,
        max(seen.values(), default=0) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        n / (text.count("\n") + 1),
        sum(len(w) > 12 for w in words) / n,
        sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / n,
    ]


def _feature_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_features(t.as_py()) for t in batch.column(1)]
        columns = zip(*rows) if rows else [[]] * len(FEATURES)
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.float64()) for c in columns)], ["doc_id", *FEATURES])


def held_out(doc_id: str) -> Column:
    """Documents never learned from: a third, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> DataFrame:
    """Learn from labelled documents and score all.

    Reads ``doc_id, text`` of ``docs`` and ``doc_id, quality`` of ``labels``;
    returns one row per document row: ``doc_id, held_out, score`` (0 to 1,
    higher for documents like those labelled 1) and ``predicted``.

    At most ``most`` labelled documents outside the held-out third train the
    model.  A null or empty text is scored by its zero measures.  Without
    labels of both kinds every score is the share of ones.  Repeated rows
    score alike.  Other columns are ignored.
    """
    measured = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _feature_batches, "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES)
    )
    measured = materialize(measured, "quality-features")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("_label"))
    sample = measured.join(known, "doc_id").where(~held_out("doc_id")).orderBy(F.xxhash64("doc_id"), *measured.columns).limit(most)
    train = sample.select("_label", *FEATURES).toArrow()
    features = np.column_stack([train[f].to_numpy() for f in FEATURES])
    model = additive_model.fit(features, train["_label"].to_numpy().astype(float))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.probability(np.column_stack([batch.column(f).to_numpy() for f in FEATURES]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    scored = measured.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents that the classifier rejects; keeps the columns of ``docs``."""
    rejected = score_quality(docs, labels).where("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model learned from the labelled ones."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
