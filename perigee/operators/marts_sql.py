"""Reference SQL (DuckDB dialect) for quality checks, risk scores and dashboard measures, built on the staging chain.

Half-away-from-zero rounding is DuckDB's ``round`` on doubles; half-to-even
is ``round_even`` of the scaled value.
"""

from __future__ import annotations

from perigee.operators.staging_sql import STAGED_COLUMN_LIST, STAGED_CTE

_BAND = """CASE WHEN est_diameter_mean_m < 50 THEN '1. <50 m'
     WHEN est_diameter_mean_m < 140 THEN '2. 50-140 m'
     WHEN est_diameter_mean_m < 300 THEN '3. 140-300 m'
     WHEN est_diameter_mean_m < 1000 THEN '4. 300-1000 m'
     ELSE '5. >1000 m' END"""

_RISK = """terms AS (
  SELECT *,
         CASE WHEN est_diameter_mean_m = 0 THEN -CAST('inf' AS DOUBLE)
              WHEN est_diameter_mean_m > 0 THEN log10(est_diameter_mean_m) END AS ts,
         -CASE WHEN miss_distance_lunar + 0.1 = 0 THEN -CAST('inf' AS DOUBLE)
               WHEN miss_distance_lunar + 0.1 > 0 THEN log10(miss_distance_lunar + 0.1) END AS tp,
         CAST(relative_velocity_kmh AS DOUBLE) AS tv
  FROM named
),
bounds AS (SELECT min(ts) AS ls, max(ts) AS hs, min(tp) AS lp, max(tp) AS hp, min(tv) AS lv, max(tv) AS hv FROM terms),
factors AS (
  SELECT t.approach_id, t.neo_id, t.name, t.close_approach_date, t.est_diameter_mean_m, t.miss_distance_km,
         t.miss_distance_lunar, t.relative_velocity_kmh, t.is_potentially_hazardous,
         CASE WHEN ls IS NULL OR NOT isfinite(ls) OR hs = ls THEN 0.0 ELSE (ts - ls) / (hs - ls) END AS size_factor,
         CASE WHEN lp IS NULL OR NOT isfinite(lp) OR hp = lp THEN 0.0 ELSE (tp - lp) / (hp - lp) END AS proximity_factor,
         CASE WHEN lv IS NULL OR NOT isfinite(lv) OR hv = lv THEN 0.0 ELSE (tv - lv) / (hv - lv) END AS velocity_factor,
         CASE WHEN t.is_potentially_hazardous THEN 1.0 ELSE 0.0 END AS hazard_factor
  FROM terms t, bounds
),
risk AS (
  SELECT *, round_even((0.4 * size_factor + 0.35 * proximity_factor + 0.15 * velocity_factor
                        + 0.1 * hazard_factor) * 100.0 * 100, 0) / 100 AS risk_score
  FROM factors
)"""

_NAMED = """names AS (SELECT neo_id, min(name) AS name FROM staged GROUP BY neo_id),
named AS (
  SELECT approach_id, neo_id, name, close_approach_date, est_diameter_mean_m, miss_distance_km,
         miss_distance_lunar, relative_velocity_kmh, is_potentially_hazardous
  FROM fact JOIN names USING (neo_id)
)"""

_WITH = "WITH " + STAGED_CTE + ",\n" + _NAMED

FACT_WITH_NAME_SQL = _WITH + "\nSELECT * FROM named"

OBJECT_SUMMARY_SQL = (
    _WITH
    + """
SELECT neo_id, count(*) AS approaches, min(close_approach_date) AS first_date, max(close_approach_date) AS last_date,
       min(miss_distance_lunar) AS closest_lunar, max(relative_velocity_kmh) AS max_velocity_kmh,
       bool_or(is_potentially_hazardous) AS ever_hazardous
FROM fact WHERE neo_id IS NOT NULL GROUP BY neo_id"""
)

TABLE_METRICS_SQL = (
    "WITH "
    + STAGED_CTE
    + """
SELECT count(*) AS row_count, count(DISTINCT neo_id) AS distinct_neos,
       CASE WHEN count(*) > 0 THEN round_even(count_if(is_potentially_hazardous) / count(*) * 10000, 0) / 10000 END
         AS hazardous_share,
       min(close_approach_date) AS date_min, max(close_approach_date) AS date_max
FROM staged"""
)

COLUMN_PROFILE_SQL = (
    "WITH "
    + STAGED_CTE
    + ",\n"
    + ",\n".join(
        f"""p_{c} AS (SELECT '{c}' AS column_name,
  CASE WHEN count(*) > 0 THEN round_even(count_if({c} IS NULL) / count(*) * 10000, 0) / 10000 ELSE 0.0 END AS null_rate,
  CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value FROM staged)"""
        for c in (
            "est_diameter_mean_m",
            "relative_velocity_kmh",
            "miss_distance_km",
            "miss_distance_lunar",
            "absolute_magnitude_h",
        )
    )
    + "\nSELECT * FROM p_est_diameter_mean_m UNION ALL SELECT * FROM p_relative_velocity_kmh"
    + " UNION ALL SELECT * FROM p_miss_distance_km UNION ALL SELECT * FROM p_miss_distance_lunar"
    + " UNION ALL SELECT * FROM p_absolute_magnitude_h"
)

_CHECKS = (
    [(c, "not_nullable", f"{c} IS NULL", "NULL") for c in ("neo_id", "name", "is_potentially_hazardous",
                                                           "is_sentry_object", "close_approach_date")]
    + [("absolute_magnitude_h", "in_range(5, 40)",
        "absolute_magnitude_h IS NOT NULL AND (absolute_magnitude_h < 5 OR absolute_magnitude_h > 40)",
        "absolute_magnitude_h")]
    + [
        item
        for c in ("est_diameter_min_m", "est_diameter_max_m", "est_diameter_mean_m", "relative_velocity_kmh",
                  "miss_distance_km")
        for item in ((c, "not_nullable", f"{c} IS NULL", "NULL"), (c, "greater_than(0)", f"{c} <= 0", c))
    ]
    + [
        ("miss_distance_lunar", "not_nullable", "miss_distance_lunar IS NULL", "NULL"),
        ("miss_distance_lunar", "greater_than_or_equal_to(0)", "miss_distance_lunar < 0", "miss_distance_lunar"),
    ]
)

CONTRACT_VIOLATIONS_SQL = (
    "WITH "
    + STAGED_CTE
    + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT neo_id, approach_datetime, miss_distance_km, '{c}' AS column_name, '{chk}' AS \"check\", "
        f"CAST({val} AS DOUBLE) AS failure_value FROM staged WHERE {cond}"
        for c, chk, cond, val in _CHECKS
    )
)

CLEANING_REJECTS_SQL = (
    "WITH "
    + STAGED_CTE
    + """
SELECT * FROM (
  SELECT page_id, day_pos, listing_pos, approach_pos, neo_id, close_approach_date,
         CASE WHEN est_diameter_mean_m IS NULL THEN 'no_diameter'
              WHEN miss_distance_km IS NULL THEN 'no_miss_km'
              WHEN relative_velocity_kmh IS NULL THEN 'no_velocity'
              WHEN close_approach_date IS NULL THEN 'no_date'
              WHEN close_approach_date < DATE '2024-01-01' OR close_approach_date >= DATE '2024-07-01'
                THEN 'outside_window'
              WHEN miss_distance_lunar IS NULL THEN 'no_lunar'
              WHEN miss_distance_lunar > 200 THEN 'too_far' END AS reason
  FROM flat_typed) WHERE reason IS NOT NULL"""
)

DUPLICATE_CONFLICTS_SQL = (
    "WITH "
    + STAGED_CTE
    + f""",
versions AS (
  SELECT neo_id, approach_datetime, miss_distance_km, count(*) AS n
  FROM (SELECT DISTINCT {STAGED_COLUMN_LIST} FROM filtered) GROUP BY ALL
),
keys AS (
  SELECT neo_id, approach_datetime, miss_distance_km, count(*) AS copies,
         arg_min(page_id, (fetched_at, page_id, day_pos, listing_pos, approach_pos)) AS first_page_id,
         max(fetched_at) AS last_fetched_at
  FROM filtered GROUP BY ALL HAVING count(*) > 1
)
SELECT k.neo_id, k.approach_datetime, k.miss_distance_km, k.copies, v.n AS versions, k.first_page_id,
       k.last_fetched_at
FROM keys k JOIN versions v
  ON k.neo_id IS NOT DISTINCT FROM v.neo_id AND k.approach_datetime IS NOT DISTINCT FROM v.approach_datetime
 AND k.miss_distance_km IS NOT DISTINCT FROM v.miss_distance_km"""
)

MART_CLOSE_APPROACH_RISK_SQL = _WITH + ",\n" + _RISK + "\nSELECT * FROM risk"

MART_RISK_RANKING_SQL = (
    _WITH + ",\n" + _RISK + "\nSELECT * FROM risk ORDER BY risk_score DESC NULLS LAST, approach_id LIMIT 100"
)

CHART_SCATTER_POINTS_SQL = (
    _WITH
    + ",\n"
    + _RISK
    + """
SELECT approach_id, name, est_diameter_mean_m, miss_distance_km, relative_velocity_kmh, risk_score,
       CASE WHEN is_potentially_hazardous THEN 'Potentially hazardous' ELSE 'Not hazardous' END AS hazard_label
FROM risk"""
)

MONTHLY_RISK_LEADERS_SQL = (
    _WITH
    + ",\n"
    + _RISK
    + """
SELECT * FROM (
  SELECT CAST(year(close_approach_date) AS INTEGER) AS year, CAST(month(close_approach_date) AS INTEGER) AS month,
         CAST(row_number() OVER (PARTITION BY year(close_approach_date), month(close_approach_date)
                                 ORDER BY risk_score DESC, approach_id) AS INTEGER) AS rank,
         approach_id, neo_id, name, risk_score
  FROM risk WHERE risk_score IS NOT NULL) WHERE rank <= 5"""
)

SCORE_RISK_SQL = (
    _WITH + ",\n" + _RISK + "\nSELECT count(*) AS scored, max(risk_score) AS max_risk, median(risk_score) AS median_risk FROM risk"
)

LEADERS_SQL = (
    _WITH
    + ",\n"
    + _RISK
    + """
SELECT (SELECT name FROM named ORDER BY miss_distance_lunar, approach_id LIMIT 1) AS closest_name,
       (SELECT miss_distance_lunar FROM named ORDER BY miss_distance_lunar, approach_id LIMIT 1) AS closest_lunar,
       (SELECT name FROM risk WHERE risk_score IS NOT NULL ORDER BY risk_score DESC, approach_id LIMIT 1)
         AS riskiest_name,
       (SELECT max(risk_score) FROM risk) AS max_risk_score"""
)

ANOMALY_RULES_SQL = (
    _WITH
    + """
SELECT approach_id,
       concat_ws(',', CASE WHEN est_diameter_mean_m > 1000 THEN 'very_large' END,
                      CASE WHEN miss_distance_lunar < 1 THEN 'very_close' END,
                      CASE WHEN relative_velocity_kmh > 120000 THEN 'very_fast' END) AS rules
FROM named"""
)

ANOMALY_RULE_COUNTS_SQL = (
    _WITH
    + """
SELECT 'very_large' AS rule, count_if(est_diameter_mean_m > 1000) AS approaches FROM named
UNION ALL SELECT 'very_close', count_if(miss_distance_lunar < 1) FROM named
UNION ALL SELECT 'very_fast', count_if(relative_velocity_kmh > 120000) FROM named"""
)

STANDARDIZE_FEATURES_SQL = (
    _WITH
    + """,
feats AS (
  SELECT approach_id,
         CASE WHEN est_diameter_mean_m > 0 THEN log10(est_diameter_mean_m) END AS f1,
         CASE WHEN miss_distance_lunar + 0.1 > 0 THEN log10(miss_distance_lunar + 0.1) END AS f2,
         CAST(relative_velocity_kmh AS DOUBLE) AS f3
  FROM named
),
m AS (SELECT avg(f1) m1, stddev_pop(f1) s1, avg(f2) m2, stddev_pop(f2) s2, avg(f3) m3, stddev_pop(f3) s3 FROM feats)
SELECT approach_id,
       CASE WHEN s1 = 0 THEN CASE WHEN f1 IS NOT NULL THEN 0.0 END ELSE (f1 - m1) / s1 END AS z_log_diameter,
       CASE WHEN s2 = 0 THEN CASE WHEN f2 IS NOT NULL THEN 0.0 END ELSE (f2 - m2) / s2 END AS z_log_miss_lunar,
       CASE WHEN s3 = 0 THEN CASE WHEN f3 IS NOT NULL THEN 0.0 END ELSE (f3 - m3) / s3 END AS z_velocity
FROM feats, m"""
)

MONTH_OVER_MONTH_SQL = (
    _WITH
    + """,
months AS (SELECT * FROM (VALUES (2024, 1), (2024, 2), (2024, 3), (2024, 4), (2024, 5), (2024, 6)) AS t(year, month)),
counts AS (
  SELECT m.year, m.month, count(f.approach_id) AS approaches
  FROM months m LEFT JOIN fact f ON year(f.close_approach_date) = m.year AND month(f.close_approach_date) = m.month
  GROUP BY m.year, m.month
)
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, approaches,
       lag(approaches) OVER (ORDER BY year, month) AS prev_approaches,
       CASE WHEN lag(approaches) OVER (ORDER BY year, month) > 0
            THEN 100.0 * (approaches - lag(approaches) OVER (ORDER BY year, month))
                 / lag(approaches) OVER (ORDER BY year, month) END AS mom_pct
FROM counts"""
)

HAZARD_SHARE_OF_TOTAL_SQL = (
    _WITH
    + f""",
bands AS (SELECT {_BAND} AS size_band, count(*) AS n, count_if(is_potentially_hazardous) AS h FROM fact GROUP BY 1)
SELECT size_band, round(h * 100.0 / n, 2) AS band_share_pct,
       round(sum(h) OVER () * 100.0 / sum(n) OVER (), 2) AS overall_share_pct,
       CASE WHEN sum(h) OVER () > 0 THEN round(h * 100.0 / sum(h) OVER (), 2) END AS share_of_hazardous_pct
FROM bands"""
)

GROUP_LOG_MEDIAN_SQL = (
    _WITH
    + """,
g AS (SELECT * FROM (VALUES (true), (false)) AS t(is_potentially_hazardous)),
m AS (
  SELECT is_potentially_hazardous, count(*) AS n, count_if(est_diameter_mean_m < 0) AS bad,
         median(CASE WHEN est_diameter_mean_m = 0 THEN -CAST('inf' AS DOUBLE)
                     WHEN est_diameter_mean_m > 0 THEN log10(est_diameter_mean_m) END) AS lm
  FROM fact GROUP BY 1
)
SELECT g.is_potentially_hazardous, coalesce(m.n, 0) AS n,
       CASE WHEN coalesce(m.bad, 0) = 0 AND m.lm IS NOT NULL THEN round_even(pow(10, m.lm) * 10, 0) / 10 END
         AS median_m
FROM g LEFT JOIN m USING (is_potentially_hazardous)"""
)

CHECK_QUALITY_SQL = (
    "WITH "
    + STAGED_CTE
    + ",\nviolations AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{chk}' AS \"check\" FROM staged WHERE {cond}" for _c, chk, cond, _v in _CHECKS
    )
    + """
),
per_check AS (SELECT 'fail' AS status, "check", count(*) AS failures FROM violations GROUP BY "check")
SELECT * FROM per_check
UNION ALL
SELECT 'pass', NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM per_check)"""
)

CHART_HAZARD_BY_SIZE_SQL = (
    _WITH
    + f"""
SELECT {_BAND} AS size_band, count(*) AS approaches,
       round(avg(CAST(is_potentially_hazardous AS INTEGER)) * 100, 2) AS hazardous_share_pct
FROM fact GROUP BY 1"""
)

CHART_SIZE_DISTRIBUTION_SQL = (
    _WITH
    + """
SELECT CAST(CASE WHEN est_diameter_mean_m >= 1000 THEN 1000 ELSE floor(est_diameter_mean_m / 50) * 50 END AS INTEGER)
         AS size_bin_m,
       count_if(is_potentially_hazardous) AS hazardous_count, count_if(NOT is_potentially_hazardous) AS other_count
FROM fact GROUP BY 1"""
)
