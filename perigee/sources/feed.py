"""Landed feed pages: parsing, readability, quarantine and sanitizing.

A landed page body is the feed's JSON response: ``element_count`` and
``near_earth_objects``, an object from a ``yyyy-MM-dd`` day key to a list of
object listings, each with a list of close approaches.

Bodies are parsed with a declared schema in which every numeric leaf is read
as text, so that one bad value ('n/a', '', 'NaN') spoils only itself.  Flags
are declared boolean: a flag written as the string "true" fails that field
alone and reads as NULL, and therefore as false.  Parsing is a row-wise
expression over the ``body`` column, so it runs in parallel over all pages
and needs no shuffle.
"""

from __future__ import annotations

import json
import re
import sys
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from perigee.functions.columns import API_KEY_REPLACEMENT

APPROACH_SCHEMA = (
    "struct<close_approach_date:string, close_approach_date_full:string,"
    " relative_velocity:struct<kilometers_per_second:string, kilometers_per_hour:string>,"
    " miss_distance:struct<astronomical:string, lunar:string, kilometers:string>,"
    " orbiting_body:string>"
)

LISTING_SCHEMA = (
    "struct<id:string, neo_reference_id:string, name:string, nasa_jpl_url:string,"
    " absolute_magnitude_h:string,"
    " estimated_diameter:struct<meters:struct<estimated_diameter_min:string, estimated_diameter_max:string>>,"
    " is_potentially_hazardous_asteroid:boolean, is_sentry_object:boolean,"
    f" close_approach_data:array<{APPROACH_SCHEMA}>>"
)

DAYS_SCHEMA = f"map<string, array<{LISTING_SCHEMA}>>"

# The whole response.  The corrupt-record column is set whenever anything in
# the body failed to parse, a syntax error or a value of the wrong type.
PAGE_SCHEMA = f"struct<element_count:bigint, near_earth_objects:{DAYS_SCHEMA}, _corrupt_record:string>"

# Syntax check only: every field read as text cannot fail on a type, so the
# corrupt-record column is set exactly when the text is not JSON.
_SYNTAX_SCHEMA = "struct<element_count:string, _corrupt_record:string>"

# When some list holds a value that is not an object, the typed parse voids the
# list or the whole map: days, listings and approaches are then read as text
# first and parsed one by one, so that a bad element spoils only itself.
_DAY_TEXT_SCHEMA = "struct<near_earth_objects:map<string,string>>"
_LISTING_TEXT_SCHEMA = LISTING_SCHEMA.replace(f"array<{APPROACH_SCHEMA}>", "array<string>")

# Single quotes and a bare NaN are not JSON.
_STRICT = {
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

PAGE_COLUMNS = ("page_id", "attempt_id", "start_date", "end_date", "page", "page_count", "fetched_at")


def _is_json(body: Column, parsed: Column) -> Column:
    """True when ``body`` is one valid JSON value and nothing else.

    The parser stops after the first value.  To see what follows, the body is
    also read as a member of an object whose next member is named by the
    body's own hash: only a single value leaves exactly these two names.
    """
    end = F.xxhash64(body).cast("string")
    names = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit(',"'), end, F.lit('":0}')))
    single = F.coalesce(names == F.array(F.lit("body"), end), F.lit(False))
    # A value of the wrong type marks the typed parse as corrupt too, which the syntax-only parse tells apart.
    syntax = F.from_json(body, _SYNTAX_SCHEMA, _STRICT)
    sound = parsed["_corrupt_record"].isNull() | syntax["_corrupt_record"].isNull() | ~body.rlike(r"^\s*\{")
    return single & F.coalesce(sound, F.lit(False))


def _holds_void_list(days: Column) -> Column:
    """Some day or approach list is NULL: missing, or voided by the typed parse."""
    return days.isNull() | F.exists(
        F.map_values(days),
        lambda day: F.coalesce(F.exists(day, lambda listing: listing["close_approach_data"].isNull()), F.lit(True)),
    )


def _days_one_by_one(body: Column) -> Column:
    def with_approaches(listing: Column) -> Column:
        approaches = F.transform(listing["close_approach_data"], lambda a: F.from_json(a, APPROACH_SCHEMA))
        return listing.withField("close_approach_data", approaches)

    def parse_day(_: Column, day: Column) -> Column:
        # Two steps: within one, each field of a listing would parse its text anew.
        listings = F.transform(F.from_json(day, "array<string>"), lambda text: F.from_json(text, _LISTING_TEXT_SCHEMA))
        return F.transform(listings, with_approaches)

    return F.transform_values(F.from_json(body, _DAY_TEXT_SCHEMA)["near_earth_objects"], parse_day)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse every landed page row.

    Adds ``is_json`` (the body is valid JSON), ``readable`` (it is a JSON
    object whose ``near_earth_objects`` is an object), ``element_count``
    (when a JSON integer) and ``days``, the parsed day map in text order.
    Keeps the page's own columns and ``body``; later selections prune it.
    """
    parsed = pages.withColumn("_parsed", F.from_json("body", PAGE_SCHEMA, _STRICT))
    is_json = _is_json(F.col("body"), F.col("_parsed"))
    typed = F.col("_parsed.near_earth_objects")
    spoiled = F.col("_parsed._corrupt_record").isNotNull() & _holds_void_list(typed)
    days = F.when(F.col("is_json"), F.when(spoiled, _days_one_by_one(F.col("body"))).otherwise(typed))
    return (
        parsed.withColumn("is_json", is_json)
        .withColumn("days", days)
        .withColumn("readable", F.col("days").isNotNull())
        .withColumn("element_count", F.when(F.col("is_json"), F.col("_parsed.element_count")))
        .drop("_parsed")
    )


def dated_members(days: Column | str) -> Column:
    """The day map without link blocks, which can stand between the days."""
    return F.map_filter(days, lambda key, _: key != "links")


def _size0(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def read_raw_feed(pages: DataFrame) -> DataFrame:
    """What each readable page holds: days, listings and approaches.

    One row per distinct page_id with a readable body; repeated landings of
    one page row give one row.  Counting is a per-row expression; only the
    small count rows are shuffled to drop repeats.
    """
    parsed = parse_pages(pages)
    listings = F.map_values("days")
    listing_count = F.aggregate(listings, F.lit(0), lambda acc, day: acc + _size0(day))
    approach_count = F.aggregate(
        listings,
        F.lit(0),
        lambda acc, day: acc
        + F.coalesce(F.aggregate(day, F.lit(0), lambda a, listing: a + _size0(listing["close_approach_data"])), F.lit(0)),
    )
    # Filtering after the de-duplicating aggregate keeps the filter from being
    # pushed below the parse, which would parse every body twice.
    return (
        parsed.select(
            "page_id",
            "readable",
            "element_count",
            F.size("days").alias("day_count"),
            listing_count.alias("listing_count"),
            approach_count.alias("approach_count"),
        )
        .dropDuplicates(["page_id"])
        .where("readable")
        .drop("readable")
    )


def quarantine_pages(pages: DataFrame) -> DataFrame:
    """Landed pages whose body cannot be read as a feed response, with why.

    reason is 'not_json' for text that is not JSON (empty text and HTML
    error pages included), else 'no_objects'.
    """
    parsed = parse_pages(pages)
    return (
        parsed.select(
            *PAGE_COLUMNS[:4],
            "page",
            "fetched_at",
            "readable",
            F.when(~F.col("is_json"), F.lit("not_json")).otherwise(F.lit("no_objects")).alias("reason"),
            F.char_length("body").cast("int").alias("body_chars"),
        )
        .dropDuplicates(["page_id"])
        .where(~F.col("readable"))
        .drop("readable")
    )


# --- Sanitizing whole documents -------------------------------------------------

_SANITIZED = StructType(
    [
        StructField("body_clean", StringType()),
        StructField("links_removed", IntegerType()),
        StructField("keys_redacted", IntegerType()),
    ]
)


_API_KEY = re.compile(r'api_key=[^&"\s]*')


class _Members(dict):
    """A JSON object that keeps its members as written, repeated names included, and counts those taken out."""

    def __init__(self, pairs: list[tuple], removed: int = 0):
        super().__init__(pairs)
        self.pairs, self.removed = pairs, removed

    def items(self):
        return self.pairs


def _removed_within(v) -> int:
    """Members taken out of a value and of what it holds."""
    if isinstance(v, dict):
        return getattr(v, "removed", 0) + sum(_removed_within(item) for _, item in v.items())
    return sum(map(_removed_within, v)) if isinstance(v, list) else 0


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _sanitize_text(text: str) -> tuple[str, int, int]:
    """Drop every 'links' member at any depth and redact api keys in strings.

    Member order and all other values are kept, numbers as they are written.
    Text that is not JSON, or nested too deeply to parse, gets the key
    redaction only.
    """
    usual = sys.getrecursionlimit()
    sys.setrecursionlimit(max(usual, 2 * text.count("{") + 2 * text.count("[") + 1000))
    try:
        return _sanitize_document(text)
    finally:
        sys.setrecursionlimit(usual)


def _sanitize_document(text: str) -> tuple[str, int, int]:
    counts = [0, 0]
    # Numbers pass through as strings that start with this tag, and lose it and their quotes at the end.
    tag = uuid.uuid4().hex

    def redact(s: str) -> str:
        out, n = _API_KEY.subn(API_KEY_REPLACEMENT, s)
        counts[1] += n
        return out

    def members(pairs: list[tuple]) -> dict:
        plain = dict(pairs)
        if len(plain) == len(pairs) and "links" not in plain:
            return plain
        kept = [pair for pair in pairs if pair[0] != "links"]
        removed = len(pairs) - len(kept)
        # What a removed member holds goes with it and is not counted by itself.
        counts[0] += removed - sum(_removed_within(v) for k, v in pairs if k == "links")
        return _Members(kept, removed)

    def redacted(v):
        if isinstance(v, dict):
            return _Members([(k, redacted(item)) for k, item in v.items()])
        if isinstance(v, list):
            return [redacted(item) for item in v]
        return redact(v) if isinstance(v, str) and not v.startswith(tag) else v

    try:
        number = tag.__add__
        doc = json.loads(text, object_pairs_hook=members, parse_float=number, parse_int=number, parse_constant=_no_constant)
        clean = json.dumps(doc, separators=(",", ":"))
        if "api_key=" in clean:
            clean = json.dumps(redacted(doc), separators=(",", ":"))
    except (ValueError, RecursionError):
        counts[:] = 0, 0
        return redact(text), 0, counts[1]
    return re.sub(f'"{tag}([^"]*)"', r"\1", clean), counts[0], counts[1]


@F.pandas_udf(_SANITIZED)
def _sanitize_udf(bodies: pd.Series) -> pd.DataFrame:
    rows = [(None, None, None) if b is None else _sanitize_text(b) for b in bodies]
    return pd.DataFrame(rows, columns=["body_clean", "links_removed", "keys_redacted"])


def sanitized(body: Column | str) -> Column:
    """A page body without link blocks and api keys."""
    return _sanitize_udf(body)["body_clean"]


def sanitize_payloads(pages: DataFrame) -> DataFrame:
    """Every distinct page body with link blocks removed and api keys redacted.

    Rewriting an arbitrary JSON document while keeping its unknown members
    has no built-in expression, so each body goes through a small JSON walk
    in an Arrow-batched UDF.  Repeated page rows are dropped on the page id
    before the body is touched, so each body is rewritten once.
    """
    distinct_pages = pages.select("page_id", "body").dropDuplicates(["page_id"])
    out = distinct_pages.select("page_id", _sanitize_udf("body").alias("s"))
    return out.select("page_id", "s.body_clean", "s.links_removed", "s.keys_redacted")


SUMMARY_COLUMNS = ("readable", "reason", "body_chars", "entries")


def summarized(parsed: DataFrame) -> DataFrame:
    """Parsed pages with their quarantine reason, body length and number of flattened entries."""
    return (
        parsed.withColumn("reason", F.when(~F.col("is_json"), F.lit("not_json")).otherwise(F.lit("no_objects")))
        .withColumn("body_chars", F.char_length("body").cast("int"))
        .withColumn("entries", F.when(F.col("readable"), _entries(F.col("days"))).otherwise(F.lit(0).cast("long")))
    )


def quarantine_from_summary(summary: DataFrame) -> DataFrame:
    """The quarantine rows among distinct :func:`summarized` pages."""
    return summary.where(~F.col("readable")).select(
        *PAGE_COLUMNS[:5], "fetched_at", "reason", "body_chars"
    )


def _entries(days: Column) -> Column:
    return F.aggregate(
        F.map_values(dated_members(days)),
        F.lit(0).cast("long"),
        lambda acc, day: acc
        + F.coalesce(
            F.aggregate(
                day,
                F.lit(0).cast("long"),
                lambda a, listing: a + F.greatest(_size0(listing["close_approach_data"]), F.lit(1)).cast("long"),
            ),
            F.lit(0).cast("long"),
        ),
    )
