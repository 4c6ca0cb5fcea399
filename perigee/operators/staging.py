"""From parsed pages to the staged approach table.

flatten -> filter -> deduplicate.  Every row keeps its feed position
(page, day, listing and approach positions) so that "first in feed order"
is well defined without relying on row order, which Spark does not keep.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as RowWindow
from pyspark.sql import functions as F

from perigee.config import DEFAULT, Window
from perigee.functions.columns import finite_double, iso_date, json_true, mean_of_present, redact_keys
from perigee.sources.feed import dated_members, parse_pages

POSITION = ["page_id", "day_pos", "listing_pos", "approach_pos"]
FEED_ORDER = ["fetched_at", "page_id", "day_pos", "listing_pos", "approach_pos"]
APPROACH_KEY = ["neo_id", "approach_datetime", "miss_distance_km"]

STAGED_COLUMNS = [
    "neo_id",
    "neo_reference_id",
    "name",
    "nasa_jpl_url",
    "absolute_magnitude_h",
    "est_diameter_min_m",
    "est_diameter_max_m",
    "est_diameter_mean_m",
    "is_potentially_hazardous",
    "is_sentry_object",
    "close_approach_date",
    "approach_datetime",
    "relative_velocity_kmh",
    "relative_velocity_kps",
    "miss_distance_km",
    "miss_distance_lunar",
    "miss_distance_au",
    "orbiting_body",
]

FLAT_COLUMNS = ["page_id", "fetched_at", "day_pos", "listing_pos", "approach_pos", *STAGED_COLUMNS]

_TEXT_COLUMNS = ["neo_id", "neo_reference_id", "name", "nasa_jpl_url", "approach_datetime", "orbiting_body"]


def flatten_pages(parsed: DataFrame, page_columns: Sequence[str] = ()) -> DataFrame:
    """Unnest readable parsed pages into one typed row per approach entry.

    With ``page_columns``, rows carry these columns of their page too, and a
    page, day or listing without entries keeps one row with NULL positions.

    A listing with a missing, null or empty approach list gives one row at
    approach position 0 with the approach fields NULL.  Repeated landings of
    a page give repeated rows; see :func:`distinct_positions`.
    """
    # Outer explodes followed by a filter on the generated position: a plain
    # explode makes the optimizer add a "non-empty" filter on its input and
    # push it below the page spread, which would parse every body twice.
    # Unreadable pages have no day map and yield no rows.
    page = ["page_id", "fetched_at", *page_columns]
    days = parsed.select(*page, F.posexplode_outer(dated_members("days")).alias("day_pos", "day_key", "listings"))
    if not page_columns:
        days = days.where(F.col("day_pos").isNotNull())
    listings = days.select(*page, "day_pos", "day_key", F.posexplode_outer("listings").alias("listing_pos", "l"))
    if not page_columns:
        listings = listings.where(F.col("listing_pos").isNotNull())
    approaches = listings.select(
        *page,
        "day_pos",
        "day_key",
        "listing_pos",
        "l",
        F.posexplode_outer("l.close_approach_data").alias("approach_pos", "a"),
    )
    meters = F.col("l.estimated_diameter.meters")
    lo = finite_double(meters["estimated_diameter_min"])
    hi = finite_double(meters["estimated_diameter_max"])
    raw_date = F.col("a.close_approach_date")
    out = approaches.select(
        *page,
        "day_pos",
        "listing_pos",
        F.coalesce("approach_pos", F.lit(0)).alias("approach_pos"),
        F.col("l.id").alias("neo_id"),
        F.col("l.neo_reference_id").alias("neo_reference_id"),
        F.col("l.name").alias("name"),
        F.col("l.nasa_jpl_url").alias("nasa_jpl_url"),
        finite_double("l.absolute_magnitude_h").alias("absolute_magnitude_h"),
        lo.alias("est_diameter_min_m"),
        hi.alias("est_diameter_max_m"),
        mean_of_present(lo, hi).alias("est_diameter_mean_m"),
        json_true("l.is_potentially_hazardous_asteroid").alias("is_potentially_hazardous"),
        json_true("l.is_sentry_object").alias("is_sentry_object"),
        iso_date(F.coalesce(F.nullif(raw_date, F.lit("")), F.col("day_key"))).alias("close_approach_date"),
        F.col("a.close_approach_date_full").alias("approach_datetime"),
        finite_double("a.relative_velocity.kilometers_per_hour").alias("relative_velocity_kmh"),
        finite_double("a.relative_velocity.kilometers_per_second").alias("relative_velocity_kps"),
        finite_double("a.miss_distance.kilometers").alias("miss_distance_km"),
        finite_double("a.miss_distance.lunar").alias("miss_distance_lunar"),
        finite_double("a.miss_distance.astronomical").alias("miss_distance_au"),
        F.col("a.orbiting_body").alias("orbiting_body"),
    )
    # Api keys never leave the parse: every stored text value is redacted.
    return out.select(*[redact_keys(c).alias(c) if c in _TEXT_COLUMNS else F.col(c) for c in [*FLAT_COLUMNS, *page_columns]])


def flatten_feed(pages: DataFrame) -> DataFrame:
    """Flattened approach entries of the landed pages, each position once."""
    return distinct_positions(flatten_pages(parse_pages(pages)))


def distinct_positions(flat: DataFrame) -> DataFrame:
    """One row per feed position; copies of a landed page are identical."""
    return flat.dropDuplicates(POSITION)


def _window_bounds(window: Window) -> tuple[Column, Column]:
    return F.lit(window.start).cast("date"), F.lit(window.end).cast("date")


def keep_condition(window: Window = DEFAULT.window, max_lunar: float = DEFAULT.max_miss_distance_lunar) -> Column:
    start, end = _window_bounds(window)
    d = F.col("close_approach_date")
    return (
        F.col("est_diameter_mean_m").isNotNull()
        & F.col("miss_distance_km").isNotNull()
        & F.col("relative_velocity_kmh").isNotNull()
        & d.isNotNull()
        & (d >= start)
        & (d < end)
        & F.col("miss_distance_lunar").isNotNull()
        & (F.col("miss_distance_lunar") <= F.lit(max_lunar))
    )


def filter_approaches(
    flat: DataFrame, window: Window = DEFAULT.window, max_lunar: float = DEFAULT.max_miss_distance_lunar
) -> DataFrame:
    """Rows with the required measures, dated inside the window, within the limit.

    The condition is the output of a generator, below which no filter moves.
    As a plain filter it would take a copy of every number and date
    conversion with it, which makes the generated code too long to be compiled.
    """
    kept = F.explode(F.array(keep_condition(window, max_lunar))).alias("_kept")
    return flat.select("*", kept).where("_kept").drop("_kept")


def reject_reason(window: Window = DEFAULT.window, max_lunar: float = DEFAULT.max_miss_distance_lunar) -> Column:
    """The first cleaning rule a row fails, NULL when it passes."""
    start, end = _window_bounds(window)
    d = F.col("close_approach_date")
    return (
        F.when(F.col("est_diameter_mean_m").isNull(), "no_diameter")
        .when(F.col("miss_distance_km").isNull(), "no_miss_km")
        .when(F.col("relative_velocity_kmh").isNull(), "no_velocity")
        .when(d.isNull(), "no_date")
        .when((d < start) | (d >= end), "outside_window")
        .when(F.col("miss_distance_lunar").isNull(), "no_lunar")
        .when(F.col("miss_distance_lunar") > F.lit(max_lunar), "too_far")
    )


def cleaning_rejects(
    flat: DataFrame, window: Window = DEFAULT.window, max_lunar: float = DEFAULT.max_miss_distance_lunar
) -> DataFrame:
    """Every flattened row that cleaning drops, with the first rule it fails."""
    return (
        flat.withColumn("reason", reject_reason(window, max_lunar))
        .where(F.col("reason").isNotNull())
        .select(*POSITION, "neo_id", "close_approach_date", "reason")
    )


def first_in_feed_order(rows: DataFrame, keep_order: bool = True) -> DataFrame:
    """Keep the first row in feed order of every approach key.

    The key groups with NULL equal to NULL.  Spark keeps only the first row
    of a key in every task before the shuffle, so a key repeated across many
    pages (or landed many times) never gathers all its copies in one task.
    """
    payload = [c for c in rows.columns if c not in APPROACH_KEY and c not in FEED_ORDER]
    place = F.row_number().over(RowWindow.partitionBy(*APPROACH_KEY).orderBy(*FEED_ORDER))
    kept = rows.withColumn("_place", place).where(F.col("_place") == 1)
    # A distance of -0.0 is the same key as 0.0, and is given as that.
    kept = kept.withColumn("miss_distance_km", F.col("miss_distance_km") + F.lit(0.0))
    return kept.select(*APPROACH_KEY, *(FEED_ORDER if keep_order else []), *payload)


def staged_with_order(
    pages: DataFrame, window: Window = DEFAULT.window, max_lunar: float = DEFAULT.max_miss_distance_lunar
) -> DataFrame:
    """The staged rows plus the feed position of each kept row."""
    flat = flatten_pages(parse_pages(pages))
    kept = first_in_feed_order(filter_approaches(flat, window, max_lunar))
    return kept.select(*STAGED_COLUMNS, *FEED_ORDER)


def clean_approaches(
    pages: DataFrame, window: Window = DEFAULT.window, max_lunar: float = DEFAULT.max_miss_distance_lunar
) -> DataFrame:
    """The staged table: filtered approaches, first landing of each key."""
    return staged_with_order(pages, window, max_lunar).select(*STAGED_COLUMNS)


def duplicate_conflicts(filtered: DataFrame) -> DataFrame:
    """Approach keys held by two or more filtered rows.

    copies counts the rows, versions the distinct value combinations of the
    staged columns (NULL equal to NULL), first_page_id is the kept landing
    and last_fetched_at the latest landing.  The version count is an exact
    distinct count per key done as a second grouping on (key, row values),
    so no key's versions are ever collected into one list.
    """
    first = F.min(F.struct(*[F.col(c) for c in FEED_ORDER]))
    by_version = filtered.groupBy(*STAGED_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), first.alias("first"), F.max("fetched_at").alias("last")
    )
    return (
        by_version.groupBy(*APPROACH_KEY)
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("versions"),
            F.min("first").alias("first"),
            F.max("last").alias("last_fetched_at"),
        )
        .where(F.col("copies") > 1)
        .select(
            *APPROACH_KEY,
            F.col("copies").cast("long"),
            F.col("versions").cast("long"),
            F.col("first.page_id").alias("first_page_id"),
            "last_fetched_at",
        )
    )


def new_approaches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming filtered rows whose approach key is not staged yet.

    ``existing`` holds staged rows; ``incoming`` holds filtered rows with
    their feed order.  Rows already staged are never touched; among new
    rows the first in feed order wins.  The NULL-safe anti join is a
    shuffle join on the key, sized by the data, with no broadcast.
    """
    fresh = first_in_feed_order(incoming)
    cond = [fresh[k].eqNullSafe(existing[k]) for k in APPROACH_KEY]
    return fresh.join(existing.select(*APPROACH_KEY), cond, "left_anti").select(*STAGED_COLUMNS, *FEED_ORDER)
