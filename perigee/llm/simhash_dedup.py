"""Near-duplicate groups by SimHash with pigeonring candidate filtering.

Two fingerprints that differ in at most t of 64 bits are cut into t + 1
segments on a ring.  Some segment then starts a chain in which the first l
segments together differ in at most floor(l * t / (t + 1)) bits, for every l:
the first segment is equal and the second differs in one bit at most.  These
two form the join key, so a fingerprint only meets those that share a chain
start; longer chains and the full distance are checked on what is left.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.components import connected_components
from perigee.llm.simhash_fingerprint import fingerprint_batches
from perigee.sources.tables import ROW_KEY, materialize, read_table, with_row_key

BITS = 64
#: Fingerprints under one key above which they are linked through their neighbourhoods instead of in pairs.
CROWDED = 512


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _segments(count: int) -> list[tuple[int, int]]:
    """(first bit, width) of ``count`` segments around the ring."""
    edges = [round(i * BITS / count) for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _mask(start: int, width: int) -> int:
    return ((1 << width) - 1) << start


def _keys(segments: list[tuple[int, int]], flips: bool) -> Column:
    """All join keys of a fingerprint: per chain start, its first two segments, and with ``flips`` their variants."""
    keys = []
    for i, segment in enumerate(segments):
        start, width = segments[(i + 1) % len(segments)]
        pair = F.col("fingerprint").bitwiseAND(F.lit(_signed(_mask(*segment) | _mask(start, width))))
        variants = [0] + [1 << (start + b) for b in range(width)] * flips
        keys += [F.struct(F.lit(i).cast("byte").alias("ring"), pair.bitwiseXOR(F.lit(_signed(v))).alias("key")) for v in variants]
    return F.array(*keys)


def _chain_holds(segments: list[tuple[int, int]], max_bits: int) -> Column:
    """The longer chains from the matched start stay within their budgets, the whole ring within ``max_bits``."""
    differing = F.col("fingerprint").bitwiseXOR(F.col("other"))
    holds = F.bit_count(differing) <= max_bits
    for i in range(len(segments)):
        chain, ok = 0, F.lit(True)
        for length in range(1, len(segments)):
            chain |= _mask(*segments[(i + length - 1) % len(segments)])
            if length > 2:
                ok &= F.bit_count(differing.bitwiseAND(F.lit(_signed(chain)))) <= length * max_bits // len(segments)
        holds &= (F.col("ring") != i) | ok
    return holds


def _near_links(prints: DataFrame, max_bits: int, crowded: int) -> DataFrame:
    """Edges ``a, b`` between the representatives of linked fingerprints.

    Every link between different fingerprints is either an edge or implied
    by edges through a third one.  Each fingerprint has many keys, which
    Spark's size estimates leave out: left to them, it would broadcast what
    only fits the executors.
    """
    segments = _segments(max_bits + 1)
    rows = prints.select("fingerprint", "node")
    index = rows.select(F.explode(_keys(segments, False)).alias("k"), "fingerprint", "node").select("k.ring", "k.key", "fingerprint", "node")
    full = materialize(index.groupBy("ring", "key").count().where(F.col("count") > crowded).select("ring", "key"), "simhash-crowded")
    # A crowded key stands in the index once, without a fingerprint, to tell who meets it.
    met = index.join(full, ["ring", "key"], "left_anti").union(
        full.select("ring", "key", F.lit(None).cast("long"), F.lit(None).cast("long"))
    ).toDF("ring", "key", "other", "b")
    asking = rows.select(F.explode(_keys(segments, True)).alias("k"), "fingerprint", "node").select("k.ring", "k.key", "fingerprint", F.col("node").alias("a"))
    pairs = asking.join(met.hint("merge"), ["ring", "key"]).where(F.col("other").isNull() | ((F.col("a") < F.col("b")) & _chain_holds(segments, max_bits)))
    pairs = materialize(pairs.select("fingerprint", "a", "b"), "simhash-links")
    dense = pairs.where("b is null").select("fingerprint", F.col("a").alias("node")).distinct()
    return pairs.where("b is not null").select("a", "b").union(_links_by_neighbourhood(dense, max_bits))


def _links_by_neighbourhood(dense: DataFrame, max_bits: int) -> DataFrame:
    """Link fingerprints that share a value within half the distance of both.

    Values at most ``max_bits`` apart have such a middle value, and all
    fingerprints around one middle are that close, so hanging them on the
    least of them loses no link.  Rows grow with the number of fingerprints,
    not with their pairs.  An odd distance leaves one side the longer half.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2

    def ball(radius: int) -> Column:
        masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(BITS), r)]
        return F.explode(F.transform(F.array(*[F.lit(_signed(m)) for m in masks]), lambda m: F.col("fingerprint").bitwiseXOR(m)))

    around = dense.select(ball(far).alias("middle"), F.col("node").alias("a"))
    hub = dense.select(ball(near).alias("middle"), "node").groupBy("middle").agg(F.min("node").alias("b"))
    if near == far:
        return around.join(hub.hint("merge"), "middle").where("a != b").select("a", "b").distinct()
    inner = dense.select(ball(near).alias("middle"), F.col("node").alias("b"))
    return around.join(inner.hint("merge"), "middle").where("a != b").select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, seed: int = 42, crowded: int = CROWDED
) -> DataFrame:
    """Group documents whose fingerprints are linked by chains of small differences.

    Reads ``doc_id, text``; returns one row per input row: ``doc_id,
    fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id
    reachable over links of at most ``max_bits`` differing bits.

    A null or blank text has fingerprint zero and links like any other.
    Repeated rows and copies share a fingerprint and so a group.  A null
    doc_id keeps its fingerprint and takes its group's id, null if the
    group has no other.  An empty table gives an empty result.  Other
    columns are ignored.
    """
    signed = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        fingerprint_batches(shingle_words, seed), "doc_id long, fingerprint long"
    )
    signed = materialize(signed, "simhash-prints")
    prints = materialize(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-distinct")
    links = _near_links(prints.where("node is not null"), max_bits, crowded)
    groups = connected_components(links)
    named = materialize(
        prints.join(groups.hint("merge"), "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id")),
        "simhash-groups",
    )
    return signed.join(named.hint("merge"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, **options) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest doc_id.

    Rows are told apart by ``perigee_row_key``, which is written first if ``docs``
    has none, so repeated and null ids lose no text; a null doc_id comes
    last in its group.  Keeps the columns of ``docs``.
    """
    keyed = docs if ROW_KEY in docs.columns else materialize(with_row_key(docs), "simhash-rows")
    groups = near_duplicates(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text"), **options)
    groups = groups.select(F.col("doc_id").alias(ROW_KEY), "component_id").join(keyed.select(ROW_KEY, "doc_id"), ROW_KEY)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", ROW_KEY))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW_KEY}")
    return keyed.join(kept, ROW_KEY, "left_semi").select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
