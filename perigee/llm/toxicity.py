"""Score texts for toxicity by how well two compression dictionaries suit them.

One zstandard dictionary is made of what is telling for toxic documents, the
other of what is common in the rest, above all where it looks like the
first.  Words are cut into windows, so that every letter of a text is in
one, and each window is compressed with both.  How many bytes the toxic
dictionary saves, and in how many windows, goes through a logistic fit on
labelled documents, so that fixed thresholds on the score mean the same
whatever the dictionaries hold.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.quality_classifier import held_out
from perigee.sources.tables import materialize, read_table

#: Most labelled documents that train the model, taken in the order of a hash.
TRAINING_ROWS = 20_000
#: Bytes of a window. A word's first one starts with the blank before it, its last one may end with the blank behind it.
WINDOW = 7
#: A window is telling if toxic documents hold it more often by this many standard errors.
TELLING = 5.0
#: Windows that each dictionary may start from.
TELLING_WINDOWS, COMMON_WINDOWS = 256, 4096
DICTIONARY_BYTES = 2048
#: Savings, in bytes, above which windows are counted.
MARGINS = (2, 3, 4, 5, 6, 7)
#: zstandard looks for no match near the end of its input, so windows end with this text, which both dictionaries hold.
_TAIL = b"0123456789ABCDEFGHIJKLMNOPQRSTUV"
_REMEMBERED = 200_000
_LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def text_windows(text: str | None) -> Counter[bytes]:
    """The windows of a whole text in lower case, and how often each occurs."""
    words = Counter((text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split())
    windows: Counter[bytes] = Counter()
    for word, n in words.items():
        spaced = b" %b " % word
        # Texts without blanks between words are one long word here.
        for at in range(0, len(word) + 1, WINDOW):
            windows[spaced[at : at + WINDOW]] += n
    return windows


def _signature(text: str | None) -> int:
    """A number that copies and most near-copies of a text share: the least checksum of three words in a row."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    return min((zlib.crc32(b" ".join(words[i : i + 3])) for i in range(max(1, len(words) - 2))), default=0)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    made = zstandard.ZstdCompressionDict((content + _TAIL).rjust(64), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    settings = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False,
        window_log=14, hash_log=12, chain_log=12, search_log=3, min_match=4, strategy=zstandard.STRATEGY_GREEDY,
    )
    made.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=made, compression_params=settings)


class Savings:
    """Bytes that the toxic dictionary saves over the ordinary one, window by window."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = _compressor(toxic), _compressor(ordinary)
        self.known: dict[bytes, int] = {}

    def of(self, window: bytes) -> int:
        saved = self.known.get(window)
        if saved is None:
            if len(self.known) >= _REMEMBERED:
                self.known.clear()
            saved = len(self.ordinary.compress(window + _TAIL)) - len(self.toxic.compress(window + _TAIL))
            self.known[window] = saved
        return saved

    def features(self, windows: Counter[bytes]) -> list[float]:
        """Dampened counts of windows by what they save, the length of the text, and the best saving."""
        saved: Counter[int] = Counter()
        for window, n in windows.items():
            saved[self.of(window)] += n
        over = [sum(n for s, n in saved.items() if s >= margin) for margin in MARGINS]
        return [*np.log1p([*over, saved.total()]).tolist(), float(max(saved, default=0)), 1.0]


@dataclass
class ToxicityModel:
    """Two dictionaries and the weights that turn savings into a probability."""

    toxic: bytes = b""
    ordinary: bytes = b""
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(MARGINS) + 3))

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(features @ self.weights, -40, 40)))


def _fit_weights(features: np.ndarray, labels: np.ndarray, decay: float = 0.1, steps: int = 100) -> np.ndarray:
    """Logistic regression by damped Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-np.clip(features @ weights, -40, 40)))
        curve = (features * (p * (1 - p))[:, None]).T @ features + decay * np.eye(len(weights))
        weights -= np.clip(np.linalg.solve(curve, features.T @ (p - labels) + decay * weights), -2, 2)
    return weights


def train_dictionaries(sample: DataFrame, rounds: int = 3, added: int = 50) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary for ``toxic, signature, windows`` of labelled documents.

    Near-copies count as one document.  The most telling or common windows
    come last, where matches are cheapest.  Each round appends the common
    windows that still look toxic to the ordinary dictionary.
    """
    texts = {bool(r["toxic"]): r["n"] for r in sample.groupBy("toxic").agg(F.countDistinct("signature").alias("n")).collect()}
    if len(texts) < 2:
        return b"", b""
    seen = sample.select("toxic", "signature", F.explode("windows").alias("window")).distinct().groupBy("window").agg(
        F.count_if(F.col("toxic") == 1).alias("a"), F.count_if(F.col("toxic") == 0).alias("b")
    )
    share = (F.col("a") + F.col("b")) / sum(texts.values())
    error = F.sqrt(share * (1 - share) * (1 / texts[True] + 1 / texts[False]) + 1e-12)
    scored = seen.where("a + b >= 5").withColumn("telling", (F.col("a") / texts[True] - F.col("b") / texts[False]) / error)
    scored = materialize(scored, "toxicity-windows")

    def first(rows: DataFrame, order: str, most: int) -> list[tuple[bytes, int]]:
        kept = rows.orderBy(F.col(order).desc(), "window").limit(most).collect()
        return [(bytes(r["window"]), r["b"]) for r in reversed(kept)]

    toxic = b"".join(w for w, _ in first(scored.where(F.col("telling") > TELLING), "telling", TELLING_WINDOWS))[-DICTIONARY_BYTES:]
    common = first(scored.where("telling < 1"), "b", COMMON_WINDOWS)
    ordinary = b"".join(w for w, _ in common)[-DICTIONARY_BYTES:]
    for _ in range(rounds):
        savings = Savings(toxic, ordinary)
        alike = sorted(((savings.of(w) - 1) * n, w) for w, n in common)[-added:]
        ordinary += b"".join(w for weight, w in alike if weight > 0)
    return toxic, ordinary


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``most`` labelled documents outside the held-out third, the same ones on every run."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            windows = [text_windows(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(map(_signature, texts), pa.int64()),
                    pa.array([list(w) for w in windows], pa.list_(pa.binary())),
                    pa.array([list(w.values()) for w in windows], pa.list_(pa.int32())),
                ],
                ["toxic", "signature", "windows", "counts"],
            )

    known = labels.where("toxic in (0, 1)").where(~held_out("doc_id")).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.join(docs.select("doc_id").distinct(), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").select("toxic", "text")
    sample = materialize(sample.mapInArrow(measure, "toxic int, signature long, windows array<binary>, counts array<int>"), "toxicity-sample")
    toxic, ordinary = train_dictionaries(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = Savings(toxic, ordinary)
        for batch in batches:
            rows = [savings.features(Counter(dict(zip(w, n)))) for w, n in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["toxic", "features"])

    table = sample.select("toxic", "windows", "counts").mapInArrow(features, "toxic int, features array<double>").toArrow()
    rows = np.array(sorted([*f, t] for t, f in zip(table["toxic"].to_pylist(), table["features"].to_pylist())))
    model = ToxicityModel(toxic, ordinary)
    ones = int(rows[:, -1].sum()) if len(rows) else 0
    if 0 < ones < len(rows):
        model.weights = _fit_weights(rows[:, :-1], rows[:, -1])
    else:
        model.weights[-1] = np.log((ones + 1) / (len(rows) - ones + 1))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Score every whole text.

    Reads ``doc_id, text``; returns one row per input row: ``doc_id,
    held_out`` (no label of it is ever learned from), ``score`` (0 to 1,
    higher for texts like those labelled toxic) and ``predicted`` (1 from
    ``threshold`` on).

    A null, empty or wordless text has no windows and scores low.  Repeated
    rows score alike; a null doc_id stays null.  An empty table gives an
    empty result.  Other columns are ignored.  Where the labels hold only
    one kind, every score is the share of toxic ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        savings = Savings(model.toxic, model.ordinary)
        for batch in batches:
            rows = np.array([savings.features(text_windows(t.as_py())) for t in batch.column(1)]).reshape(-1, len(model.weights))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.probability(rows))], ["doc_id", "score"])

    scored = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity(docs, read_table(spark, data_dir, "labels")))
