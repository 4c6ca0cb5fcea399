"""Reference SQL (DuckDB dialect) for the ingest ledger and page checks."""

from __future__ import annotations

_KEY = r'api_key=[^&"\s]*'

_READABILITY = """pages AS (
  SELECT page_id, any_value(attempt_id) AS attempt_id, any_value(start_date) AS start_date,
         any_value(end_date) AS end_date, any_value(page) AS page, any_value(page_count) AS page_count,
         any_value(fetched_at) AS fetched_at, any_value(body) AS body
  FROM feed_pages GROUP BY page_id
),
docs AS (SELECT page_id, CAST(body AS JSON) AS doc FROM pages WHERE json_valid(body)),
objects AS (
  SELECT page_id FROM docs
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.near_earth_objects') = 'OBJECT'
),
checked AS (
  SELECT p.*, coalesce(json_valid(p.body), false) AS is_json, o.page_id IS NOT NULL AS readable
  FROM pages p LEFT JOIN objects o USING (page_id)
)"""

_CHUNKS = """chunks AS (
  SELECT run_id, started_at, force, s, e, d, CAST(k.i AS INTEGER) AS chunk_no,
         CAST(s + CAST(k.i * d AS INTEGER) AS DATE) AS start_date,
         CAST(least(s + CAST(k.i * d + d - 1 AS INTEGER), e - 1) AS DATE) AS end_date
  FROM (
    SELECT run_id, started_at, force,
           CASE WHEN regexp_matches(window_start, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(window_start AS DATE) END AS s,
           CASE WHEN regexp_matches(window_end, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(window_end AS DATE) END AS e,
           coalesce(chunk_days, 7) AS d
    FROM ingest_runs) r,
    range(0, CAST(ceil((e - s) / d) AS BIGINT)) AS k(i)
  WHERE s IS NOT NULL AND e IS NOT NULL AND s < e AND d >= 1
)"""

RUN_CHUNKS_SQL = "WITH " + _CHUNKS + "\nSELECT run_id, chunk_no, start_date, end_date FROM chunks"

CHUNKS_TO_FETCH_SQL = (
    "WITH "
    + _READABILITY
    + ",\n"
    + _CHUNKS
    + """,
landed_rows AS (
  SELECT f.start_date, f.end_date, f.page, f.page_count, f.fetched_at
  FROM feed_pages f JOIN checked c USING (page_id) WHERE c.readable
)
SELECT c.run_id, c.chunk_no, c.start_date, c.end_date FROM chunks c
WHERE c.force OR NOT EXISTS (
  SELECT 1 FROM landed_rows p
  WHERE p.start_date = strftime(c.start_date, '%Y-%m-%d') AND p.end_date = strftime(c.end_date, '%Y-%m-%d')
    AND p.fetched_at < c.started_at AND p.page >= 0 AND p.page < p.page_count
  GROUP BY p.page_count HAVING count(DISTINCT p.page) = p.page_count)"""
)

REDACT_FETCH_LOG_SQL = f"""
SELECT attempt_id, run_id, requested_at, http_status,
       regexp_replace(request_url, '{_KEY}', 'api_key=REDACTED', 'g') AS request_url,
       regexp_replace(error_text, '{_KEY}', 'api_key=REDACTED', 'g') AS error_text
FROM fetch_attempts"""

UNLOGGED_PAGES_SQL = """
SELECT DISTINCT page_id, attempt_id, start_date, end_date, page, fetched_at
FROM feed_pages f WHERE NOT EXISTS (SELECT 1 FROM fetch_attempts a WHERE a.attempt_id = f.attempt_id)"""

QUARANTINE_PAGES_SQL = (
    "WITH "
    + _READABILITY
    + """
SELECT page_id, attempt_id, start_date, end_date, page, fetched_at,
       CASE WHEN NOT coalesce(is_json, false) THEN 'not_json' ELSE 'no_objects' END AS reason,
       CAST(length(body) AS INTEGER) AS body_chars
FROM checked WHERE NOT readable"""
)

FETCH_HEALTH_SQL = (
    "WITH "
    + _READABILITY
    + """,
per_run AS (
  SELECT run_id, count(*) AS attempts, count_if(http_status IS NULL OR http_status <> 200) AS failed,
         count_if(http_status IS NULL) AS timeouts, min(requested_at) AS first_request_at,
         max(requested_at) AS last_request_at, median(CAST(elapsed_ms AS DOUBLE)) AS median_elapsed_ms
  FROM fetch_attempts GROUP BY run_id
),
landed AS (
  SELECT a.run_id, count(*) AS pages_landed, count_if(NOT c.readable) AS pages_unreadable
  FROM checked c JOIN fetch_attempts a ON a.attempt_id = c.attempt_id GROUP BY a.run_id
)
SELECT r.run_id, r.attempts, r.failed, r.timeouts, coalesce(l.pages_landed, 0) AS pages_landed,
       coalesce(l.pages_unreadable, 0) AS pages_unreadable, r.first_request_at, r.last_request_at, r.median_elapsed_ms
FROM per_run r LEFT JOIN landed l USING (run_id)"""
)
