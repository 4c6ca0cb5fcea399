"""Mix sources to target word counts by entropy balancing.

Every source gets a target number of words.  Within a source the documents
start at one copy each, and the rates that meet the target while staying
closest to that start (in relative entropy, none above ``max_repeat``) are
exponentially tilted by size: ``rate = min(max_repeat, exp(tilt * size))``.
The tilt of each source solves a convex dual problem; Newton steps find it
for all sources at once, each step one aggregate over the histogram of
document sizes.  Rates are then rounded into whole copies.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perigee.sources.tables import ROW_KEY, materialize, read_table, with_row_key

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 60
TOLERANCE = 1e-7
ROUNDING_PASSES = 4
SALTS = 256


def _size(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeat: float) -> DataFrame:
    """One row per source: ``source_key, source_size, target``.

    Sources in code-point order, null last, take the weights in turn and
    share ``share`` of all words by weight.  No target exceeds
    ``max_repeat`` times its source; what is cut off is shared out again by
    weight.  With the sources ordered by how soon they reach their limit,
    the final amount per unit of weight is the largest of the amounts left
    after the first k sources are taken at their limit.
    """
    # One row per source from here on: a single-task window is small.
    rows = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source_key") == "", "source_key")
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1
    rows = rows.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    rows = rows.withColumn("limit", F.col("source_size") * F.lit(float(max_repeat)))
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    everyone = Window.partitionBy(F.lit(1))
    before = F.coalesce(F.sum("limit").over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(everyone) * F.lit(float(share))
    rows = rows.withColumn("level", (total - before) / after)
    return rows.select(
        "source_key",
        "source_size",
        F.least("limit", F.max("level").over(everyone) * F.col("weight")).alias("target"),
    )


def _tilts(histogram: DataFrame, targets: DataFrame, max_repeat: float) -> DataFrame:
    """Solve for each source's tilt: ``source_key, target, mean, tilt``.

    The root is bracketed from the smallest size; a Newton step that leaves
    the bracket is replaced by its middle, so every source converges.
    """
    cap = F.lit(float(max_repeat))
    filled = histogram.where("size > 0")
    spread = filled.groupBy("source_key").agg(
        (F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"), F.min("size").alias("least")
    )
    unit = F.col("least") / F.col("mean")
    state = (
        spread.join(targets, "source_key")
        .withColumn("low", F.least(F.lit(0.0), F.log(F.greatest(F.col("target") / F.col("source_size"), F.lit(1e-300))) / unit))
        .withColumn("high", F.lit(math.log(max_repeat)) / unit)
        .select("source_key", "target", "mean", "low", "high", F.lit(0.0).alias("tilt"), F.lit(math.inf).alias("error"))
    )
    state = materialize(state, "mix-tilt")
    scaled = F.col("size") / F.col("mean")
    rate = F.exp(F.least(F.col("tilt") * scaled, F.lit(math.log(max_repeat))))
    words = F.col("n") * F.col("size") * rate
    constants = ("target", "mean", "low", "high", "tilt")
    for _ in range(NEWTON_STEPS):
        step = (
            filled.join(state.drop("error"), "source_key")
            .groupBy("source_key")
            .agg(
                F.sum(words).alias("taken"),
                F.sum(F.when(rate < cap, words * scaled).otherwise(0.0)).alias("slope"),
                *[F.max(c).alias(c) for c in constants],
            )
            .withColumn("gap", F.col("taken") - F.col("target"))
            .withColumn("low", F.when(F.col("gap") < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("gap") > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("newton", F.try_divide(-F.col("gap"), F.col("slope")) + F.col("tilt"))
            .withColumn(
                "next",
                F.when(F.col("newton").between(F.col("low"), F.col("high")), F.col("newton")).otherwise(
                    (F.col("low") + F.col("high")) / 2
                ),
            )
            .withColumn("error", F.abs("gap") / F.greatest("target", F.lit(1.0)))
        )
        done = F.col("error") <= TOLERANCE
        state = materialize(
            step.select(
                "source_key", "target", "mean", "low", "high",
                F.when(done, F.col("tilt")).otherwise(F.col("next")).alias("tilt"), "error",
            ),
            "mix-tilt",
        )
        worst = state.agg(F.max("error")).first()[0]
        if worst is None or worst <= TOLERANCE:
            break
    return state.select("source_key", "target", "mean", "tilt")


def _copies_by_size(histogram: DataFrame, tilts: DataFrame, max_repeat: int) -> DataFrame:
    """Whole copies for all documents of one size in a source together.

    Rates are rounded along falling sizes so that rounding errors cancel;
    a few passes then move the words still missing (or in excess) to the
    sizes that fit them best.
    """
    source = Window.partitionBy("source_key")
    falling = source.orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rate = F.exp(F.least(F.col("tilt") * F.col("size") / F.col("mean"), F.lit(math.log(max_repeat))))
    most = F.col("n") * max_repeat
    rows = histogram.join(tilts, "source_key", "left").withColumn("wanted", F.col("n") * F.coalesce(rate, F.lit(1.0)))
    rows = rows.withColumn("upto", F.sum("wanted").over(falling))
    rows = rows.withColumn(
        "copies",
        F.greatest(F.lit(0), F.least(most, F.round("upto") - F.round(F.col("upto") - F.col("wanted")))).cast("long"),
    )
    for _ in range(ROUNDING_PASSES):
        rows = rows.withColumn("left", F.coalesce(F.col("target"), F.lit(0.0)) - F.sum(F.col("copies") * F.col("size")).over(source))
        room = F.when(F.col("left") > 0, most - F.col("copies")).otherwise(F.col("copies"))
        fits = F.when(F.col("size") > 0, F.least(room, F.floor(F.abs("left") / F.col("size")))).otherwise(0).cast("long")
        rows = rows.withColumn("fits", fits)
        rows = rows.withColumn("best", F.max(F.struct(F.col("fits") * F.col("size"), F.col("size").alias("at"))).over(source))
        change = F.when(F.col("best.at") == F.col("size"), F.col("fits") * F.signum("left")).otherwise(0)
        rows = rows.withColumn("copies", (F.col("copies") + change).cast("long"))
    return rows.select("source_key", "size", F.col("n").alias("alike"), "copies")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, max_repeat: int = 3
) -> DataFrame:
    """Decide how many copies of each document a mix takes.

    Reads ``doc_id, text, source``.  Returns one row per input row:
    ``doc_id, size`` (words), ``source_size, target`` (words of its source:
    there are, and wanted), ``copies`` and ``taken`` (words of all copies).
    ``share`` is the size of the mix relative to the input.

    A null text has no words; documents without words are taken once and
    count nothing.  A null source is a source of its own, last in order.
    Rows that repeat a document are mixed like different ones.  An empty
    table gives an empty result.  Other columns are ignored.
    """
    sized = materialize(
        docs.select(
            "doc_id",
            _size("text").alias("size"),
            F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
            F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"),
        ),
        "mix-sizes",
    )
    cells = materialize(
        sized.groupBy("source_key", "size", "salt").agg(F.count(F.lit(1)).alias("n")), "mix-cells"
    )
    histogram = materialize(cells.groupBy("source_key", "size").agg(F.sum("n").alias("n")), "mix-histogram")
    targets = materialize(source_targets(sized, weights, share, max_repeat), "mix-targets")
    tilts = _tilts(histogram, targets, max_repeat)
    by_size = _copies_by_size(histogram, tilts, max_repeat)

    # Documents of one size share their copies: everyone gets the whole part, and the rest goes round.
    # A frequent size is dealt in salted cells, each with its part of the rest.
    along = Window.partitionBy("source_key", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rest = F.col("copies") % F.col("alike")
    upto = F.sum("n").over(along)
    dealt = F.floor(rest * upto / F.col("alike")) - F.floor(rest * (upto - F.col("n")) / F.col("alike"))
    quotas = materialize(
        cells.join(by_size, ["source_key", "size"]).select(
            "source_key", "size", "salt", F.floor(F.col("copies") / F.col("alike")).alias("whole"), dealt.alias("more")
        ).join(F.broadcast(targets), "source_key"),
        "mix-quotas",
    )
    cell = Window.partitionBy("source_key", "size", "salt").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    ranked = sized.withColumn("turn", F.row_number().over(cell)).join(quotas, ["source_key", "size", "salt"])
    copies = (F.col("whole") + (F.col("turn") <= F.col("more")).cast("long")).cast("long")
    return ranked.select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies")
    )


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents a mix takes, each as many times as it is taken.

    Rows are told apart by ``perigee_row_key``, which is written first if ``docs``
    has none, so repeated and null ids are mixed like any other.  Keeps the
    columns of ``docs``.
    """
    keyed = docs if ROW_KEY in docs.columns else materialize(with_row_key(docs), "mix-rows")
    plan = mix_sources(keyed.select(F.col(ROW_KEY).alias("doc_id"), "text", "source"), **options)
    plan = plan.where("copies > 0").select(F.col("doc_id").alias(ROW_KEY), F.col("copies").alias("_copies"))
    joined = keyed.join(plan, ROW_KEY)
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents so that sources weigh 5, 2, 1 in turn, at the size of the corpus."""
    return mix_sources(read_table(spark, data_dir, "documents"))
