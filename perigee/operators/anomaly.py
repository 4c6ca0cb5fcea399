"""Anomaly screening: three physical rules plus an isolation forest.

The forest follows Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008).  Each
tree isolates a sample of at most 256 rows by random axis-parallel splits
and stops at depth ceil(log2 sample size).  A row's score is
2 ** (-mean path length / c(sample size)), in (0, 1], higher when it is
isolated quickly.

Work split: samples are drawn by hashing ids (a distributed top-k), each
tree is fitted in its own ``applyInPandas`` group of at most 256 rows, the
forest (at most trees x 511 nodes, independent of the data size) is
collected and shipped to every task, and every row is scored in Arrow
batches with NumPy.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perigee.config import DEFAULT
from perigee.operators.ranking import exact_quantiles
from perigee.sources.tables import spread_rows

RULES = (
    ("very_large", "est_diameter_mean_m", ">", 1000.0),
    ("very_close", "miss_distance_lunar", "<", 1.0),
    ("very_fast", "relative_velocity_kmh", ">", 120_000.0),
)

FEATURES = ("z_log_diameter", "z_log_miss_lunar", "z_velocity")
_EULER = 0.5772156649


def _rule_test(name: str, column: str, op: str, bound: float) -> Column:
    c = F.col(column)
    return c > bound if op == ">" else c < bound


def rules_column() -> Column:
    """Comma-joined names of the rules that hold, '' when none does."""
    return F.concat_ws(",", *[F.when(_rule_test(*r), F.lit(r[0])) for r in RULES])


def broken_rules() -> Column:
    """The rules that hold, each with the value of the measure it tests."""
    tested = [F.struct(F.lit(r[0]).alias("rule"), F.col(r[1]).cast("double").alias("value")) for r in RULES]
    return F.array_compact(F.array(*[F.when(_rule_test(*r), pair) for r, pair in zip(RULES, tested)]))


def anomaly_rules(named: DataFrame) -> DataFrame:
    return named.select("approach_id", rules_column().alias("rules"))


def anomaly_rule_counts(named: DataFrame) -> DataFrame:
    """How many approaches each rule flags; always one row per rule."""
    row = named.agg(*[F.count_if(F.coalesce(_rule_test(*r), F.lit(False))).alias(r[0]) for r in RULES])
    stack = F.explode(
        F.array(*[F.struct(F.lit(r[0]).alias("rule"), F.col(r[0]).cast("long").alias("approaches")) for r in RULES])
    )
    return row.select(stack.alias("s")).select("s.rule", "s.approaches")


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def _raw_features() -> list[Column]:
    d = F.col("est_diameter_mean_m")
    lunar = F.col("miss_distance_lunar") + 0.1
    f1 = F.when(d > 0, F.log10(d))
    f2 = F.when(lunar > 0, F.log10(lunar))
    f3 = F.col("relative_velocity_kmh").cast("double")
    return [_finite(f1), _finite(f2), _finite(f3)]


def standardize_features(named: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Z-scores with population deviation over rows where a feature is finite.

    A constant feature gives 0; a non-finite one gives NULL for that row.
    The means and deviations are one aggregate, inlined as literals.
    ``keep`` names further columns to pass through.
    """
    raw = named.select("approach_id", *keep, *[c.alias(f"f{i}") for i, c in enumerate(_raw_features())])
    aggs = []
    for i in range(3):
        aggs += [F.avg(f"f{i}").alias(f"m{i}"), F.stddev_pop(f"f{i}").alias(f"s{i}")]
    row = raw.agg(*aggs).first()
    outs = []
    for i, name in enumerate(FEATURES):
        m, s = row[f"m{i}"], row[f"s{i}"]
        f = F.col(f"f{i}")
        if m is None:
            z = F.lit(None).cast("double")
        elif not s:
            z = F.when(f.isNotNull(), F.lit(0.0))
        else:
            z = (f - F.lit(m)) / F.lit(s)
        outs.append(z.alias(name))
    return raw.select("approach_id", *keep, *outs)


def average_path(m: np.ndarray | float) -> np.ndarray:
    """c(m): mean path length of an unsuccessful search in a binary tree."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    out = np.where(m == 2, 1.0, out)
    big = m > 2
    mm = np.where(big, m, 3.0)
    return np.where(big, 2.0 * (np.log(mm - 1.0) + _EULER) - 2.0 * (mm - 1.0) / mm, out)


_TREE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, size int, depth int"


def _fit_tree_factory(seed: int, max_depth: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("approach_id")
        tree = int(pdf["tree"].iloc[0])
        rng = np.random.default_rng([seed, tree])
        x = pdf[list(FEATURES)].to_numpy(dtype=float)
        nodes = []

        def grow(idx: np.ndarray, depth: int) -> int:
            node_id = len(nodes)
            nodes.append([tree, node_id, -1, 0.0, -1, -1, len(idx), depth])
            if depth >= max_depth or len(idx) <= 1:
                return node_id
            sub = x[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            usable = np.flatnonzero(hi > lo)
            if usable.size == 0:
                return node_id
            feature = int(rng.choice(usable))
            threshold = float(rng.uniform(lo[feature], hi[feature]))
            go_left = sub[:, feature] < threshold
            left = grow(idx[go_left], depth + 1)
            right = grow(idx[~go_left], depth + 1)
            nodes[node_id][2:6] = [feature, threshold, left, right]
            return node_id

        grow(np.arange(len(x)), 0)
        return pd.DataFrame(nodes, columns=["tree", "node", "feature", "threshold", "left", "right", "size", "depth"])

    return fit


@dataclass
class Forest:
    """Fitted trees as flat NumPy arrays, indexed by (tree, node)."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf_path: np.ndarray
    sample_size: int
    max_depth: int

    def score(self, x: np.ndarray) -> np.ndarray:
        n_trees = self.feature.shape[0]
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for t in range(n_trees):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.max_depth + 1):
                f = self.feature[t, node]
                inner = f >= 0
                if not inner.any():
                    break
                value = x[rows, np.where(inner, f, 0)]
                nxt = np.where(value < self.threshold[t, node], self.left[t, node], self.right[t, node])
                node = np.where(inner, nxt, node)
            total += self.leaf_path[t, node]
        if self.sample_size <= 1:
            return np.full(len(x), 0.5)
        return np.power(2.0, -(total / n_trees) / float(average_path(self.sample_size)))


def _forest_from_nodes(nodes: pd.DataFrame, sample_size: int, max_depth: int) -> Forest:
    n_trees = int(nodes["tree"].max()) + 1
    width = int(nodes["node"].max()) + 1
    shape = (n_trees, width)
    feature = np.full(shape, -1, dtype=np.int64)
    threshold = np.zeros(shape)
    left = np.zeros(shape, dtype=np.int64)
    right = np.zeros(shape, dtype=np.int64)
    leaf_path = np.zeros(shape)
    t, n = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
    feature[t, n] = nodes["feature"].to_numpy()
    threshold[t, n] = nodes["threshold"].to_numpy()
    left[t, n] = np.maximum(nodes["left"].to_numpy(), 0)
    right[t, n] = np.maximum(nodes["right"].to_numpy(), 0)
    leaf_path[t, n] = nodes["depth"].to_numpy() + average_path(nodes["size"].to_numpy())
    return Forest(feature, threshold, left, right, leaf_path, sample_size, max_depth)


_HASH_MIN = -(1 << 63)
_HASH_SPAN = 1 << 64


def smallest_hashes(df: DataFrame, h: str, k: int, n: int) -> DataFrame:
    """Rows that include the k smallest values of the 64-bit hash ``h``.

    Hashes are uniform, so a threshold passing about 2k of the n rows keeps
    every row the bottom k can contain; the threshold doubles until at
    least k rows pass, so the result is exact.  A top-k over the survivors
    then merges about 2k rows instead of k rows from every partition.
    """
    if n <= k:
        return df
    fraction = min(1.0, 2.0 * k / n)
    while True:
        cut = _HASH_MIN + int(fraction * _HASH_SPAN)
        kept = df if fraction >= 1.0 else df.where(F.col(h) < F.lit(cut))
        if fraction >= 1.0 or kept.count() >= k:
            return kept
        fraction = min(1.0, fraction * 2.0)


def forest_samples(
    features: DataFrame,
    n_trees: int = DEFAULT.n_trees,
    seed: int = DEFAULT.forest_seed,
    tree_sample: int = DEFAULT.tree_sample,
) -> tuple[DataFrame, int]:
    """Rows of each tree's sample: columns ``tree``, approach_id and features.

    Each tree gets psi = min(tree_sample, n) rows drawn uniformly without
    replacement.  A pool of the n_trees * psi rows with the smallest seeded
    hash of their id is taken as a top-k (each partition keeps only its own
    best rows), shuffled by a hash and dealt out to as many trees as it can
    fill; then it is shuffled anew for the next trees, until all have their
    rows.  The pool, and so this step, is bounded by n_trees * tree_sample
    rows whatever the data size.
    """
    usable = features.where(" AND ".join(f"{f} IS NOT NULL" for f in FEATURES))
    n = usable.count()
    psi = min(tree_sample, n)
    size = min(n_trees * psi, n)
    hashed = usable.withColumn("_h", F.xxhash64(F.lit(seed), "approach_id"))
    pool = smallest_hashes(hashed, "_h", size, n).orderBy("_h", "approach_id").limit(size).drop("_h")
    per_deal = max(size // psi, 1) if psi else 1
    deals = pool.withColumn("_deal", F.explode(F.sequence(F.lit(0), F.lit(-(-n_trees // per_deal) - 1))))
    shuffled = Window.partitionBy("_deal").orderBy(F.xxhash64(F.lit(seed), "_deal", "approach_id"), "approach_id")
    place = F.floor((F.row_number().over(shuffled) - 1) / max(psi, 1)).cast("int")
    dealt = deals.withColumn("_place", place).where(F.col("_place") < per_deal)
    samples = dealt.withColumn("tree", F.col("_deal") * per_deal + F.col("_place")).drop("_deal", "_place")
    return samples.where(F.col("tree") < n_trees), psi


def isolation_forest_fit(
    features: DataFrame, n_trees: int = DEFAULT.n_trees, seed: int = DEFAULT.forest_seed
) -> tuple[DataFrame, int]:
    """Fit the forest; returns its node table and the per-tree sample size."""
    samples, psi = forest_samples(features, n_trees, seed)
    max_depth = max(int(math.ceil(math.log2(psi))), 0) if psi > 1 else 0
    # The samples are small, so adaptive execution would pack every tree into
    # one task; an explicit partition count keeps the trees fitting in parallel.
    slots = features.sparkSession.sparkContext.defaultParallelism
    spread = samples.repartition(max(1, min(n_trees, slots)), "tree")
    nodes = spread.groupBy("tree").applyInPandas(_fit_tree_factory(seed, max_depth), _TREE_SCHEMA)
    return nodes, psi


def isolation_forest_score(
    features: DataFrame, n_trees: int = DEFAULT.n_trees, seed: int = DEFAULT.forest_seed
) -> DataFrame:
    """Score every row with finite features; others get a NULL score."""
    nodes, psi = isolation_forest_fit(features, n_trees, seed)
    node_table = nodes.toPandas()
    spark = features.sparkSession
    if node_table.empty:
        return features.select("approach_id", F.lit(None).cast("double").alias("anomaly_score"))
    max_depth = int(node_table["depth"].max())
    forest = _forest_from_nodes(node_table, psi, max_depth)
    # Plain arrays travel with standard pickling; the bounded forest is
    # broadcast once per executor rather than sent with every task.
    shipped = spark.sparkContext.broadcast(vars(forest))

    @F.pandas_udf("double")
    def score(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
        x = np.column_stack([a.to_numpy(dtype=float), b.to_numpy(dtype=float), c.to_numpy(dtype=float)])
        ok = ~np.isnan(x).any(axis=1)
        out = np.full(len(x), np.nan)
        if ok.any():
            out[ok] = Forest(**shipped.value).score(x[ok])
        return pd.Series(out)

    rows = spread_rows(features, "approach_id")
    scored = rows.withColumn("_s", score(*[F.col(f) for f in FEATURES]))
    return scored.select("approach_id", F.when(~F.isnan("_s"), F.col("_s")).alias("anomaly_score"))


def contamination_outliers(scores: DataFrame, contamination: float = DEFAULT.contamination) -> DataFrame:
    """iso_outlier: score strictly above its interpolated (1 - c) quantile."""
    scored = scores.where(F.col("anomaly_score").isNotNull())
    q = exact_quantiles(scored, "anomaly_score", [1.0 - contamination]).first()
    threshold = None if q is None else q["quantile"]
    flag = F.lit(False) if threshold is None else F.col("anomaly_score") > F.lit(threshold)
    return scored.select("approach_id", "anomaly_score", flag.alias("iso_outlier"))


ANOMALY_COLUMNS = [
    "approach_id",
    "neo_id",
    "name",
    "close_approach_date",
    "est_diameter_mean_m",
    "miss_distance_lunar",
    "relative_velocity_kmh",
    "is_potentially_hazardous",
    "iso_outlier",
    "anomaly_score",
    "rules",
    "is_anomaly",
]


def mart_neo_anomalies(named: DataFrame, outliers: DataFrame) -> DataFrame:
    """Approaches flagged by the forest or by any rule, each once."""
    joined = named.join(outliers, "approach_id", "left").withColumn("rules", rules_column())
    iso = F.coalesce(F.col("iso_outlier"), F.lit(False))
    flagged = joined.withColumn("iso_outlier", iso).withColumn("is_anomaly", iso | (F.col("rules") != ""))
    return flagged.where("is_anomaly").select(*ANOMALY_COLUMNS)
