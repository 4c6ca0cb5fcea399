"""Operators that look at the corpus as a whole, against brute force on small rows."""

import os

import numpy as np
import pytest
from perigee.llm import bit_sliced_search, mixing, packing, simhash_dedup
from perigee.llm.components import connected_components
from perigee.llm.simhash_fingerprint import fingerprint
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(11)
    rows = [(0, None, "a", 1), (1, "", None, 1), (2, "word", "b", 1)]
    for i in range(3, 240):
        words = rng.integers(0, 300, int(rng.pareto(1.2) * 20) + 1)
        rows.append((i, " ".join(f"w{w}" for w in words), ["a", "a", "b", "c", None][i % 5], 1))
    base = " ".join(f"w{i}" for i in range(400))
    rows += [(300 + i, base.replace("w7 ", f"v{i % 20} "), "c", 1) for i in range(60)]
    # Clashing names: operators must ignore columns they do not read.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").withColumn("component", F.lit("x"))


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    assert len(rows) == docs.count()
    assert (rows["taken"] <= 3 * rows["size"]).all()
    per = rows.groupby(rows["source"].fillna("~")).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    # Share out by weight, cut at three times the source, and share the rest again.
    weights, left, open_ = np.array([5.0, 2.0, 1.0, 5.0]), float(per["size"].sum()), np.ones(4, bool)
    target = np.zeros(4)
    while True:
        target[open_] = left * weights[open_] / weights[open_].sum()
        over = open_ & (target > 3 * per["size"].to_numpy())
        if not over.any():
            break
        target[over] = 3 * per["size"].to_numpy()[over]
        left -= target[over].sum()
        open_ &= ~over
    assert np.allclose(per["target"], target)
    assert (abs(per["taken"] - per["target"]) <= 0.02 * per["target"]).all()
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns and taken.count() == rows["copies"].sum()


@pytest.mark.parametrize(("max_bits", "crowded"), [(4, 512), (4, 2), (3, 2)])
def test_near_duplicates_equal_all_pairs(docs, max_bits, crowded):
    rows = simhash_dedup.near_duplicates(docs, max_bits=max_bits, crowded=crowded).toPandas()
    prints = np.array([int(f, 16) for f in rows["fingerprint"]], np.uint64)
    group = rows["doc_id"].to_numpy().copy()
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
    while True:
        least = np.where(near, group[None, :], group.max()).min(axis=1)
        if (least == group).all():
            break
        group = least
    assert (rows["component_id"] == group).all()


def test_many_fingerprints_are_not_broadcast(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text"))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4m")
    try:
        rows = simhash_dedup.near_duplicates(docs).toPandas()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert sorted(rows["doc_id"]) == list(range(6000))


def test_rows_without_an_id_of_their_own_stay(spark):
    texts = [" ".join(f"{c}{i}" for i in range(50)) for c in "abcdef"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (None, texts[4]), (3, texts[4]), (9, texts[5])]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string")
    kept = simhash_dedup.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == list(zip(texts, [None, None, 7, 7, 3, 9]))
    taken = [r.text for r in mixing.take_mix(kept).collect()]
    assert sorted(taken) == texts


def test_fingerprint_by_hand():
    import xxhash

    assert fingerprint(None) == fingerprint(" \n") == 0
    assert fingerprint("A  b\tÉ") == xxhash.xxh64_intdigest("a b É".encode(), 42)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c d", b"b c d e", b"c d e f")]
    assert fingerprint("a b c d e f") == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("select 100L, 90L"))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 90: 90, 100: 90}


def test_packing_covers_every_document(docs):
    rows = packing.pack_documents(docs, TOKENIZER, capacity=packing.Capacity(tokens=256)).toPandas()
    assert set(rows["doc_id"]) == {r.doc_id for r in docs.select("doc_id").collect()}
    used = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    for _, sequence in used:
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 256
    assert used.ngroups <= 1.02 * rows["length"].sum() / 256 + 1
    assert rows[rows["piece"] > 0]["length"].eq(256).all()


def test_packed_sequences_hold_the_token_ids(docs):
    rows = packing.pack_documents(docs, TOKENIZER, capacity=packing.Capacity(tokens=256)).toPandas()
    assert (rows["ids"].map(len) == rows["length"]).all()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    packed = {doc_id: np.concatenate(own["ids"].tolist()).tolist() for doc_id, own in rows.sort_values("piece").groupby("doc_id")}
    assert packed == {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in docs.select("doc_id", "text").collect()}


@pytest.mark.parametrize("rule", ["dot", "norm"])
def test_packing_keeps_every_limit(rule):
    lengths = np.random.default_rng(2).integers(1, 120, 400)
    room = packing.Capacity(tokens=256, documents=4, attention=20_000)
    bins, _ = packing.best_fit(lengths, room, rule)
    for b in np.unique(bins):
        own = lengths[bins == b]
        assert own.sum() <= 256 and len(own) <= 4 and (own**2).sum() <= 20_000


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 0.2, (500, 16)).astype(np.float32)
    vectors[50:80] = vectors[0]  # ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1100, [None] * 16, 1), (1200, [float("nan")] * 16, 1), (1300, [], 1), (1400, [0.5, 0.5], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    found = bit_sliced_search.search(table, F.col("vec_id") % 100 == 0).toPandas()
    whole = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    assert set(found["query_id"]) == {0, 100, 200, 300, 400}
    for query, own in found.sort_values("rank").groupby("query_id"):
        scores = whole @ whole[query]
        best = [i for i in np.lexsort([np.arange(500), -scores]) if i != query][:10]
        assert own["vec_id"].tolist() == best and own["score"].tolist() == scores[best].tolist()


def test_search_for_a_zero_vector(spark):
    rows = [(i, [0.0, 0.0] if i == 0 else [1.0, float(i)]) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = bit_sliced_search.search(table, F.col("vec_id").isin(0, 7), k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, r.score >> 20) for r in found] == [
        (0, 1, 0), (0, 2, 0), (0, 3, 0), (7, 199, 1394), (7, 198, 1387), (7, 197, 1380)
    ]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert mixing.mix_sources(none).count() == 0
    assert simhash_dedup.near_duplicates(none).count() == 0
    assert packing.pack_documents(none, TOKENIZER).count() == 0
    assert bit_sliced_search.search(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
