"""Reference SQL (DuckDB dialect) for the staging chain.

The landing tables are views named ``feed_pages``, ``fetch_attempts`` and
``ingest_runs``.  The constants below restate flattening, filtering and
first-landing deduplication with DuckDB's JSON functions; the marts'
reference SQL builds on ``STAGED_CTE``.  They serve as an independent
statement of the results to test the Spark jobs against.
"""

from __future__ import annotations

_NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_KEY = r'api_key=[^&"\s]*'


def _num(doc: str, path: str) -> str:
    """A JSON number, or a string holding a finite decimal number, else NULL."""
    t = f"json_type({doc}, '{path}')"
    s = f"json_extract_string({doc}, '{path}')"
    v = f"TRY_CAST({s} AS DOUBLE)"
    ok = (
        f"({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') OR ({t} = 'VARCHAR' AND regexp_matches({s}, '{_NUMBER_TEXT}')))"
    )
    return f"CASE WHEN {ok} AND isfinite({v}) THEN {v} END"


def _text(doc: str, path: str) -> str:
    s = f"json_extract_string({doc}, '{path}')"
    return f"regexp_replace({s}, '{_KEY}', 'api_key=REDACTED', 'g')"


def _flag(doc: str, path: str) -> str:
    return f"coalesce(json_type({doc}, '{path}') = 'BOOLEAN' AND json_extract_string({doc}, '{path}') = 'true', false)"


def _date(text: str) -> str:
    return f"CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({text} AS DATE) END"


_RAW_DATE = "json_extract_string(a, '$.close_approach_date')"

FLAT_CTE = f"""
pages AS (
  SELECT page_id, any_value(fetched_at) AS fetched_at, any_value(body) AS body
  FROM feed_pages GROUP BY page_id
),
docs AS (
  SELECT page_id, fetched_at, CAST(body AS JSON) AS doc FROM pages WHERE json_valid(body)
),
readable AS (
  SELECT page_id, fetched_at, json_extract(doc, '$.near_earth_objects') AS neo
  FROM docs
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.near_earth_objects') = 'OBJECT'
),
day_rows AS (
  SELECT page_id, fetched_at, k.i - 1 AS day_pos, json_keys(neo)[k.i] AS day_key,
         json_extract(neo, '$."' || json_keys(neo)[k.i] || '"') AS lst
  FROM readable, range(1, CAST(len(json_keys(neo)) AS BIGINT) + 1) AS k(i)
),
listing_rows AS (
  SELECT page_id, fetched_at, day_pos, day_key, k.i AS listing_pos,
         json_extract(lst, '$[' || k.i || ']') AS l
  FROM day_rows, range(0, CAST(CASE WHEN json_type(lst) = 'ARRAY' THEN json_array_length(lst) ELSE 0 END AS BIGINT)) AS k(i)
),
approach_rows AS (
  SELECT page_id, fetched_at, day_pos, day_key, listing_pos, l, k.i AS approach_pos,
         CASE WHEN json_type(l, '$.close_approach_data') = 'ARRAY'
              THEN json_extract(l, '$.close_approach_data[' || k.i || ']') END AS a
  FROM listing_rows,
       range(0, CAST(CASE WHEN json_type(l, '$.close_approach_data') = 'ARRAY'
                     THEN greatest(json_array_length(l, '$.close_approach_data'), 1) ELSE 1 END AS BIGINT)) AS k(i)
),
flat AS (
  SELECT page_id, fetched_at, CAST(day_pos AS INTEGER) AS day_pos, CAST(listing_pos AS INTEGER) AS listing_pos,
         CAST(approach_pos AS INTEGER) AS approach_pos,
         {_text('l', '$.id')} AS neo_id,
         {_text('l', '$.neo_reference_id')} AS neo_reference_id,
         {_text('l', '$.name')} AS name,
         {_text('l', '$.nasa_jpl_url')} AS nasa_jpl_url,
         {_num('l', '$.absolute_magnitude_h')} AS absolute_magnitude_h,
         {_num('l', '$.estimated_diameter.meters.estimated_diameter_min')} AS est_diameter_min_m,
         {_num('l', '$.estimated_diameter.meters.estimated_diameter_max')} AS est_diameter_max_m,
         {_flag('l', '$.is_potentially_hazardous_asteroid')} AS is_potentially_hazardous,
         {_flag('l', '$.is_sentry_object')} AS is_sentry_object,
         {_date(f"coalesce(nullif({_RAW_DATE}, ''), day_key)")} AS close_approach_date,
         {_text('a', '$.close_approach_date_full')} AS approach_datetime,
         {_num('a', '$.relative_velocity.kilometers_per_hour')} AS relative_velocity_kmh,
         {_num('a', '$.relative_velocity.kilometers_per_second')} AS relative_velocity_kps,
         {_num('a', '$.miss_distance.kilometers')} AS miss_distance_km,
         {_num('a', '$.miss_distance.lunar')} AS miss_distance_lunar,
         {_num('a', '$.miss_distance.astronomical')} AS miss_distance_au,
         {_text('a', '$.orbiting_body')} AS orbiting_body
  FROM approach_rows
),
flat_typed AS (
  SELECT page_id, fetched_at, day_pos, listing_pos, approach_pos, neo_id, neo_reference_id, name, nasa_jpl_url,
         absolute_magnitude_h, est_diameter_min_m, est_diameter_max_m,
         coalesce((est_diameter_min_m + est_diameter_max_m) / 2, est_diameter_min_m, est_diameter_max_m)
           AS est_diameter_mean_m,
         is_potentially_hazardous, is_sentry_object, close_approach_date, approach_datetime,
         relative_velocity_kmh, relative_velocity_kps, miss_distance_km, miss_distance_lunar, miss_distance_au,
         orbiting_body
  FROM flat
),
filtered AS (
  SELECT * FROM flat_typed
  WHERE est_diameter_mean_m IS NOT NULL AND miss_distance_km IS NOT NULL AND relative_velocity_kmh IS NOT NULL
    AND close_approach_date IS NOT NULL AND close_approach_date >= DATE '2024-01-01'
    AND close_approach_date < DATE '2024-07-01'
    AND miss_distance_lunar IS NOT NULL AND miss_distance_lunar <= 200
)"""

STAGED_COLUMN_LIST = (
    "neo_id, neo_reference_id, name, nasa_jpl_url, absolute_magnitude_h, est_diameter_min_m, "
    "est_diameter_max_m, est_diameter_mean_m, is_potentially_hazardous, is_sentry_object, close_approach_date, "
    "approach_datetime, relative_velocity_kmh, relative_velocity_kps, miss_distance_km, miss_distance_lunar, "
    "miss_distance_au, orbiting_body"
)

STAGED_CTE = (
    FLAT_CTE
    + """,
ranked_copies AS (
  SELECT *, row_number() OVER (
    PARTITION BY neo_id, approach_datetime, miss_distance_km
    ORDER BY fetched_at, page_id, day_pos, listing_pos, approach_pos) AS copy_no
  FROM filtered
),
staged AS (SELECT * EXCLUDE (copy_no) FROM ranked_copies WHERE copy_no = 1),
fact AS (
  SELECT row_number() OVER (ORDER BY close_approach_date, miss_distance_km, fetched_at, page_id, day_pos,
                                     listing_pos, approach_pos) AS approach_id,
         neo_id, CAST(strftime(close_approach_date, '%Y%m%d') AS INTEGER) AS date_key, close_approach_date,
         approach_datetime, relative_velocity_kmh, relative_velocity_kps, miss_distance_km, miss_distance_lunar,
         miss_distance_au, est_diameter_mean_m, is_potentially_hazardous, is_sentry_object, orbiting_body
  FROM staged
)"""
)

FLATTEN_FEED_SQL = "WITH " + FLAT_CTE + "\nSELECT * FROM flat_typed"

FILTER_APPROACHES_SQL = "WITH " + FLAT_CTE + "\nSELECT * FROM filtered"

CLEAN_APPROACHES_SQL = "WITH " + STAGED_CTE + f"\nSELECT {STAGED_COLUMN_LIST} FROM staged"

FACT_CLOSE_APPROACH_SQL = "WITH " + STAGED_CTE + "\nSELECT * FROM fact"

# Merging later landings into a table staged from earlier ones ends with
# exactly the table staged from all pages at once.
MERGE_STAGED_SQL = CLEAN_APPROACHES_SQL

READ_RAW_FEED_SQL = (
    "WITH "
    + FLAT_CTE
    + """,
per_day AS (
  SELECT page_id, day_pos, count(l) AS listings,
         sum(CASE WHEN json_type(l, '$.close_approach_data') = 'ARRAY'
                  THEN json_array_length(l, '$.close_approach_data') ELSE 0 END) AS approaches
  FROM day_rows LEFT JOIN listing_rows USING (page_id, day_pos) GROUP BY page_id, day_pos
)
SELECT r.page_id,
       CASE WHEN json_type(d.doc, '$.element_count') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract_string(d.doc, '$.element_count') AS BIGINT) END AS element_count,
       CAST(len(json_keys(r.neo)) AS INTEGER) AS day_count,
       CAST(coalesce((SELECT sum(listings) FROM per_day p WHERE p.page_id = r.page_id), 0) AS INTEGER) AS listing_count,
       CAST(coalesce((SELECT sum(approaches) FROM per_day p WHERE p.page_id = r.page_id), 0) AS INTEGER)
         AS approach_count
FROM readable r JOIN docs d USING (page_id)"""
)

STAGE_FEED_SQL = (
    "WITH "
    + STAGED_CTE
    + """
SELECT (SELECT count(*) FROM flat_typed) AS rows_raw, (SELECT count(*) FROM staged) AS rows_clean,
       (SELECT count(*) FROM flat_typed) - (SELECT count(*) FROM staged) AS rows_removed,
       (SELECT count(*) FROM readable) AS pages_read,
       (SELECT count(*) FROM pages) - (SELECT count(*) FROM readable) AS pages_quarantined"""
)
