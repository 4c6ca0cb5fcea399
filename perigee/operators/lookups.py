"""Range lookups by date and size on a staged table laid out for them.

A table sorted by date answers date ranges from few files, but a size range
then touches all of them.  Here rows follow a Z-order curve over both: date
and size are each cut into bins that hold about equally many rows, and the
bits of the two bin numbers are interleaved into one sort key.  Rows close on
the curve are close in date and in size, so every Parquet file covers a small
range of each, and the minimum and maximum in its footer let Spark skip it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perigee.operators.staging import APPROACH_KEY

ROWS_PER_FILE = 1_000_000
#: Small tables are cut into this many files too, so that a lookup can skip most of them.
MIN_FILES = 64


@dataclass(frozen=True)
class Lookup:
    """A range of dates, of sizes, or of both; lower bounds are included, upper bounds are not, None is open."""

    date_from: dt.date | None = None
    date_to: dt.date | None = None
    size_from: float | None = None
    size_to: float | None = None

    def condition(self) -> Column:
        date, size = F.col("close_approach_date"), F.col("est_diameter_mean_m")
        tests = [
            test(bound)
            for bound, test in (
                (self.date_from, lambda b: date >= F.lit(b)),
                (self.date_to, lambda b: date < F.lit(b)),
                (self.size_from, lambda b: size >= F.lit(float(b))),
                (self.size_to, lambda b: size < F.lit(float(b))),
            )
            if bound is not None
        ]
        return reduce(Column.__and__, tests, F.lit(True))


EXAMPLE_LOOKUPS = (
    Lookup(date_from=dt.date(2024, 3, 4), date_to=dt.date(2024, 3, 11)),
    Lookup(size_from=1000.0),
    Lookup(dt.date(2024, 4, 1), dt.date(2024, 5, 1), 140.0, 300.0),
)


def in_lookup_order(staged: DataFrame, rows_per_file: int = ROWS_PER_FILE, min_files: int = MIN_FILES) -> DataFrame:
    """The same rows, in partitions that each cover a small range of dates and of sizes.

    Reads ``staged`` three times (count, bin limits, rows), so it should be
    a written table.
    """
    files = max(min_files, -(-staged.count() // rows_per_file))
    # At least as many cells on the curve as files, and some to spare.
    bits = max(6, (files - 1).bit_length() // 2 + 1)
    measures = staged.withColumns(
        {"_day": F.unix_date("close_approach_date").cast("double"), "_size": F.col("est_diameter_mean_m")}
    )
    inner = [i / 2**bits for i in range(1, 2**bits)]
    limits = measures.approxQuantile(["_day", "_size"], inner, 0.25 / 2**bits)
    splits = [[float("-inf"), *(sorted(set(found)) or [0.0]), float("inf")] for found in limits]
    binned = Bucketizer(
        inputCols=["_day", "_size"], outputCols=["_day_bin", "_size_bin"], splitsArray=splits, handleInvalid="keep"
    ).transform(measures)

    def bit(name: str, i: int, place: int) -> Column:
        return F.shiftleft(F.shiftright(F.col(name).cast("long"), i).bitwiseAND(F.lit(1)), place)

    # One bit more than the bins need, for the bin of missing values.
    curve = reduce(Column.__add__, [bit(n, i, 2 * i + j) for i in range(bits + 1) for j, n in enumerate(("_day_bin", "_size_bin"))])
    # The key after the curve lets a crowded cell be cut into several files.
    order = [curve, "close_approach_date", "est_diameter_mean_m", *APPROACH_KEY]
    return binned.repartitionByRange(files, *order).sortWithinPartitions(*order).select(*staged.columns)


def lookup_approaches(stored: DataFrame, lookups: Sequence[Lookup] = EXAMPLE_LOOKUPS) -> DataFrame:
    """Each lookup's rows, under its number from 1; a row appears once per lookup that it matches.

    One scan serves all lookups: the filter that reaches the files is true
    wherever any of them may match.
    """
    wanted = [lookup.condition() for lookup in lookups]
    matches = F.array_compact(F.array(*[F.when(c, F.lit(i)) for i, c in enumerate(wanted, 1)]))
    found = stored.where(reduce(Column.__or__, wanted, F.lit(False)))
    return found.select(
        F.explode(matches.cast("array<int>")).alias("lookup_no"),
        "neo_id",
        "approach_datetime",
        "miss_distance_km",
        "name",
        "close_approach_date",
        "est_diameter_mean_m",
        "miss_distance_lunar",
        "relative_velocity_kmh",
        "is_potentially_hazardous",
    )
