"""Global row numbers and exact order statistics without a single partition.

A window ``row_number() OVER (ORDER BY ...)`` with no partition moves every
row into one task.  Instead the rows are range-partitioned on the sort key
and sorted within each partition; each row's offset inside its partition
plus the row count of all earlier partitions is its global position.  The
counts table has one row per partition, so the broadcast of the offsets is
bounded by the partition count, not by the data.

The sorted rows and their in-partition positions are written once, so the
counting pass and the numbering pass read the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perigee.sources.tables import materialize

_OFFSET_BITS = 33


def _order_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: Sequence[Column | str], id_col: str = "row_number") -> DataFrame:
    """Add ``id_col``: 1-based gapless positions in the given total order.

    Ties in ``order`` are numbered in an arbitrary but consistent way; pass
    a total order when the ids themselves must be reproducible.
    """
    cols = _order_columns(order)
    ordered = materialize(
        df.repartitionByRange(*cols).sortWithinPartitions(*cols).withColumn("_mid", F.monotonically_increasing_id()),
        "numbered",
    )
    part = F.shiftright("_mid", _OFFSET_BITS)
    offset = F.col("_mid").bitwiseAND((1 << _OFFSET_BITS) - 1)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a tiny table, so a single-task window is fine.
    starts = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    numbered = ordered.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return numbered.withColumn(id_col, F.col("_start") + offset + 1).drop("_mid", "_part", "_start")


def running_counts(counts: DataFrame, order: Sequence[str], count: str) -> DataFrame:
    """Add ``_first`` and ``_last``: the 0-based positions a row's ``count`` items take in ``order``.

    Rows of ``counts`` stand for that many equal items, so a value that
    fills most of a table is still one row here.
    """
    ordered = materialize(counts.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "counted")
    # One row per partition, as in number_rows.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("_part").agg(F.sum(count).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ordered.withColumn("_upto", F.sum(count).over(within)).join(F.broadcast(starts), "_part")
    last = F.col("_start") + F.col("_upto") - 1
    return placed.withColumn("_last", last).withColumn("_first", last - F.col(count) + 1).drop("_part", "_start", "_upto")


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group.

    For a group of n values sorted ascending, quantile p is taken at
    position p * (n - 1) between the two neighbouring order statistics,
    which makes p = 0.5 the median (the mean of the middle pair for an even
    count).  NULL values are ignored.  Returns one row per group and p with
    columns ``group_cols..., p, n, quantile``.

    Equal values are counted before anything is sorted, so neither a large
    group nor a frequent value is gathered into one task.
    """
    groups = list(group_cols)
    rows = df.select(*groups, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    counts = rows.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    placed = running_counts(counts, [*groups, "_v"], "_c")
    sizes = placed.groupBy(*groups).agg(F.sum("_c").alias("n"), F.min("_first").alias("_start"))
    # Without groups the sizes are a single row.
    placed = placed.join(sizes, groups) if groups else placed.join(F.broadcast(sizes), F.lit(True))

    def at(position: Column) -> Column:
        place = F.col("_start") + position.cast("long")
        return F.max(F.when((F.col("_first") <= place) & (place <= F.col("_last")), F.col("_v")))

    spots = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    picked = placed.groupBy(*groups, "n").agg(
        *[at(F.floor(s)).alias(f"_lo{i}") for i, s in enumerate(spots)], *[at(F.ceil(s)).alias(f"_hi{i}") for i, s in enumerate(spots)]
    )
    found = []
    for i, (p, spot) in enumerate(zip(probs, spots)):
        lo, hi, part = F.col(f"_lo{i}"), F.col(f"_hi{i}"), spot - F.floor(spot)
        # Weighted form: exact for the median's middle pair and safe with -inf.
        between = F.when((part == 0) | (lo == hi), lo).otherwise((1.0 - part) * lo + part * hi)
        found.append(F.struct(F.lit(float(p)).alias("p"), between.alias("quantile")))
    return picked.select(*groups, "n", F.explode(F.array(*found)).alias("_q")).select(*groups, "_q.p", "n", "_q.quantile")


def exact_median(df: DataFrame, value: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact median per group: columns ``group_cols..., n, median``."""
    q = exact_quantiles(df, value, [0.5], group_cols)
    return q.select(*group_cols, "n", F.col("quantile").alias("median"))
