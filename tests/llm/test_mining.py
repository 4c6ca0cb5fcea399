"""Phrases, hard negatives and toxicity against plain counting on small rows that the tests make up."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from perigee.llm import hard_negatives, phrases, toxicity
from perigee.llm.hilbert import hilbert_keys
from pyspark.sql import functions as F


def _phrases_by_counting(rows, least):
    seen, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            seen[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    found = []
    for lang, count in seen.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= count[p[i:j]]}
        scored = []
        for phrase in frequent.keys() - inside:
            cuts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((1000 * count[phrase] * total[lang] // (a * b), k) for k, (a, b) in enumerate(cuts))
            scored.append((-score, -count[phrase], " ".join(phrase).encode(), *cuts[k]))
        found += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored), 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def talk(spark):
    rng = np.random.default_rng(5)
    words = ["New", "york", "city", "of", "the", "a", "ähre", " x", "hall", "is", "open"]
    rows = [("en", None), (None, ""), ("en", " . ,\n"), ("de", "word"), ("de", "new york " * 300)]
    for i in range(150):
        text = "".join(words[w] + " \t.,\n"[min(int(rng.pareto(0.6)), 4)] for w in rng.integers(0, len(words), int(rng.pareto(1) * 20) + 1))
        rows += [(["en", "de", None][i % 3], text)] * (1 + i % 2)
    return spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1)).withColumn("rank", F.lit("x"))


def test_phrases_equal_plain_counts(talk, monkeypatch):
    monkeypatch.setattr(phrases, "PARTITION_BYTES", 1 << 12)
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 1 << 10)
    rows = [(r["lang"], r["text"]) for r in talk.collect()]
    expected = _phrases_by_counting(rows, 8)
    assert len(expected) > 50
    assert sorted(map(tuple, phrases.mine_phrases(talk, min_count=8).collect())) == expected


def test_a_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(3)
    keys = np.minimum(rng.pareto(0.7, 60_000), 1e6).astype(np.uint64)
    summary = phrases.Summary(len(keys) // 100 + 1)
    for part in np.split(keys, 30):
        summary.merge(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= summary.capacity
    distinct, counts = np.unique(keys, return_counts=True)
    assert summary.error < 100 and set(distinct[counts >= 100].tolist()) <= set(summary.at_least(100).tolist())


def test_long_text_is_cut_at_breaks_only(monkeypatch):
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 16)
    data = b"one two three four, five six. seven eight nine ten eleven twelve"
    parts = list(phrases._cut(data))
    assert b"".join(parts) == data and [p[:1] for p in parts] == [b"o", b","]


def test_the_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("block_rows", [7, 1024])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "ZONE_ROWS", 5)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(3, 6))
    rows = [(i, [float(x) for x in centres[i % 3] + rng.normal(size=6) * 0.4], int(rng.integers(0, 3))) for i in range(200)]
    rows += [(200 + i, rows[4][1], i % 3) for i in range(40)]  # many equal vectors
    odd = [(300, None, 1), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (302, [float("nan")] * 6, 1), (303, [0.5] * 6, None), (350, [0.0] * 6, 1), (None, [1.0] * 6, 1), (360, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("score", F.lit("x"))
    table = table.unionByName(table.where("vec_id = 10"))
    found = sorted(map(tuple, hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    sound = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in [*rows, odd[4]]]
    expected = []
    for anchor, own, label in sound:
        if anchor % 10 == 0:
            ranked = sorted((-int(own @ v), i, other == label) for i, v, other in sound if i != anchor)
            for positive, near, _ in [r for r in ranked if r[2]][:5]:
                inside = [(i, -s) for s, i, same in ranked if not same and 50 * -positive <= 100 * -s <= 95 * -positive][:3]
                expected += [(anchor, near, rank, i, -positive, s) for rank, (i, s) in enumerate(inside, 1)]
    assert len(expected) > 100 and found == sorted(expected)


@pytest.fixture(scope="module")
def remarks(spark):
    """Made-up remarks; some hold one of three invented insults."""
    rng = np.random.default_rng(2)
    words = ["".join(s) for s in rng.choice(["ba", "ke", "lo", "mi", "tu", "ser"], (400, 3))]
    rows = []
    for i in range(900):
        text = list(rng.choice(words, 60))
        if i % 4 == 0:
            for at in rng.integers(0, 60, 4):
                text[at] = ["grumwit", "Zonkhead", "flurbag"][at % 3]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


@pytest.mark.parametrize("word", ["a", "abcdef", "abcdefg", "incomprehensibly", "一二三四五六七八九十百千"])
def test_windows_hold_every_letter(word):
    assert b"".join(toxicity.text_windows(word)).strip() == word.encode()


def test_toxic_remarks_are_found_among_held_out_rows(spark, remarks):
    labels = remarks.select("doc_id", "toxic")
    model = toxicity.train_toxicity(remarks.drop("toxic"), labels)
    rows = toxicity.score_toxicity(remarks.withColumn("score", F.lit("x")), model).join(labels, "doc_id").where("held_out").toPandas()
    assert len(rows) > 200 and rows["score"].between(0, 1).all()
    assert rows.loc[rows["toxic"] == 1, "predicted"].mean() > 0.95
    assert rows.loc[rows["toxic"] == 0, "predicted"].mean() < 0.01
    odd = spark.createDataFrame([(1, None), (None, ""), (2, "12 ..."), (3, "mi " * 200_000), (3, "grumwit " * 3)], "doc_id long, text string")
    scores = [r["predicted"] for r in toxicity.score_toxicity(odd, model).collect()]
    assert len(scores) == 5 and scores[:4] == [0, 0, 0, 0]


def test_labels_of_one_kind_give_their_share(remarks):
    model = toxicity.train_toxicity(remarks.drop("toxic"), remarks.where("toxic = 0").select("doc_id", "toxic"))
    scores = {r["score"] for r in toxicity.score_toxicity(remarks.limit(5), model).collect()}
    assert len(scores) == 1 and 0 < scores.pop() < 0.01


def test_empty_tables(spark, talk, remarks):
    assert phrases.mine_phrases(talk.limit(0)).count() == 0
    nothing = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.mine_hard_negatives(nothing, F.col("vec_id") % 2 == 0).count() == 0
    model = toxicity.train_toxicity(remarks.limit(0), remarks.limit(0))
    assert toxicity.score_toxicity(remarks.limit(0), model).count() == 0
