"""What differs between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows that only one version has, or whose values differ, by their ``key``.

    Returns the key, ``change`` (added, removed or changed) and the other
    columns' values as the structs ``old`` and ``new``, NULL where the
    version lacks the row.  A key names at most one row of each version;
    NULL equals NULL, in keys and in values.

    Both versions are stacked and grouped by key, which needs one shuffle
    and, unlike a full join, treats a NULL key like any other.
    """
    values = [c for c in new.columns if c not in key]
    row = F.struct(*[F.col(c) for c in values], F.lit(True).alias("_there"))
    sides = [
        side.select(*key, *[(row if name == mine else F.lit(None)).alias(name) for name in ("old", "new")])
        for mine, side in (("old", old), ("new", new))
    ]
    paired = sides[0].unionByName(sides[1]).groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    )
    differing = paired.withColumn("change", change).where(F.col("change").isNotNull())
    if not values:
        return differing.select(*key, "change")
    return differing.select(*key, "change", *[F.col(side).dropFields("_there").alias(side) for side in ("old", "new")])
