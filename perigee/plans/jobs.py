"""Jobs that write tables, in the order a full run executes them.

ingest -> stage -> quality -> warehouse -> risk -> stats -> anomalies ->
export.  Every job replaces its tables in one step (see
:func:`perigee.plans.sinks.write_table`), so rerunning it on the same input
gives the same tables, and each job after staging reads the staged table
written before it rather than the raw pages.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.config import DEFAULT, Params
from perigee.operators import anomaly, changes, hazard_model as model, history, lookups, marts, neighbours, quality, risk, slices, staging, star, stats, weight_sweep
from perigee.operators.staging import STAGED_COLUMNS
from perigee.plans import sinks
from perigee.plans.landing import Landing
from perigee.sources import feed, ingest, ledger, tables
from perigee.sources.raw_file import read_json_array

STAGED_TABLE = "stg_approaches"

WAREHOUSE_TABLES = (
    "dim_date",
    "dim_neo",
    "fact_close_approach",
    "mart_daily_neo",
    "mart_hazard_summary",
    "mart_size_distribution",
    "mart_monthly_neo",
)

# What names a row of each table across two versions of the warehouse.  New
# approaches renumber the fact's ids, so it goes by the approach itself.
WAREHOUSE_KEYS = {
    "dim_date": ["date_key"],
    "dim_neo": ["neo_id"],
    "fact_close_approach": staging.APPROACH_KEY,
    "mart_daily_neo": ["date"],
    "mart_hazard_summary": ["size_band"],
    "mart_size_distribution": ["size_bin_m"],
    "mart_monthly_neo": ["year", "month"],
}

EXPORTED_TABLES = (
    "dim_date",
    "dim_neo",
    "fact_close_approach",
    "mart_close_approach_risk",
    "mart_daily_neo",
    "mart_hazard_stats",
    "mart_hazard_summary",
    "mart_monthly_neo",
    "mart_neo_anomalies",
    "mart_risk_ranking",
    "mart_size_distribution",
)


def _root(spark: SparkSession) -> str:
    return tables.output_root(spark)


def _counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, rows bigint")


# --- fetching --------------------------------------------------------------


def fetch_recorded(spark: SparkSession, data_dir: str, landing_dir: str, max_attempts: int = ingest.MAX_ATTEMPTS) -> DataFrame:
    """Fetch every run's missing chunks from the recorded service into ``landing_dir``; return the log of requests.

    Chunks that still lack pages are written to the table ``unfinished_chunks``.
    Called again with the same folder after a stop, it goes on from there.
    """
    pages = tables.read_table(spark, data_dir, "feed_pages")
    last = pages.agg(F.max("fetched_at")).first()[0] or dt.datetime(2000, 1, 1)
    service = ingest.RecordedService(tables.read_table(spark, data_dir, "service_replies"), last + dt.timedelta(hours=1))
    log, unfinished = ingest.ingest_feed(
        spark, tables.ingest_runs(spark, data_dir), pages, service, landing_dir, "", max_attempts=max_attempts
    )
    sinks.write_table(unfinished, _root(spark), "unfinished_chunks")
    return log


def new_landing(spark: SparkSession) -> str:
    """A fresh folder for fetched pages and their requests."""
    return f"{_root(spark)}/landing-{uuid.uuid4().hex}"


def landed_pages(spark: SparkSession, data_dir: str, landing_dir: str) -> DataFrame:
    """The pages of both landing folders, which may repeat."""
    pages = tables.read_table(spark, data_dir, "feed_pages")
    if not tables.path_exists(spark, f"{landing_dir}/feed_pages.parquet"):
        return pages
    return pages.unionByName(tables.read_table(spark, landing_dir, "feed_pages").select(pages.columns))


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch what the runs are missing; return the chunk pages that landed, without link blocks and api keys."""
    log = fetch_recorded(spark, data_dir, new_landing(spark))
    return log.where("landed").select("attempt_id", "run_id", "start_date", "end_date", "page", "fetched_at", "body")


def ingest_feed_ledger(spark: SparkSession, data_dir: str, max_attempts: int = ingest.MAX_ATTEMPTS) -> DataFrame:
    """Fetch what the runs are missing; return every request with its answer."""
    log = fetch_recorded(spark, data_dir, new_landing(spark), max_attempts)
    return log.select(
        "run_id", "chunk_no", "page", "attempt_no", "reply_id", "http_status", "elapsed_ms", "error_text", "landed", F.col("body").alias("body_clean")
    )


def fetch_and_stage(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Fetch what the runs are missing, then stage old and new pages together; return the staged table's rows.

    ``landing_dir`` may be the folder of an earlier call that was stopped.
    """
    landing_dir = landing_dir or new_landing(spark)
    fetch_recorded(spark, data_dir, landing_dir)
    pages = tables.spread_rows(landed_pages(spark, data_dir, landing_dir), "page_id")
    return sinks.write_table(staging.staged_with_order(pages), _root(spark), STAGED_TABLE).select(*STAGED_COLUMNS)


# --- staging ---------------------------------------------------------------


def clean_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged table (with the kept rows' feed-order columns), replacing the previous one; return its rows."""
    fresh = staging.staged_with_order(tables.feed_pages(spark, data_dir))
    return sinks.write_table(fresh, _root(spark), STAGED_TABLE).select(*STAGED_COLUMNS)


def staged_landing(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> Landing:
    """A context over the staged table written by :func:`stage_feed`."""
    staged = sinks.read_written(spark, _root(spark), STAGED_TABLE)
    return Landing(spark, data_dir, params, staged_ordered=staged)


def stage_summary(pages: DataFrame, staged: DataFrame) -> DataFrame:
    """Staging counts of distinct :func:`feed.summarized` pages and the staged rows."""
    per_page = pages.agg(
        F.sum("entries").alias("rows_raw"),
        F.count_if("readable").alias("pages_read"),
        F.count_if(~F.col("readable")).alias("pages_quarantined"),
    ).first()
    rows_raw = int(per_page["rows_raw"] or 0)
    rows_clean = sinks.count_rows(staged)
    row = (rows_raw, rows_clean, rows_raw - rows_clean, int(per_page["pages_read"]), int(per_page["pages_quarantined"]))
    return staged.sparkSession.createDataFrame(
        [row], "rows_raw bigint, rows_clean bigint, rows_removed bigint, pages_read bigint, pages_quarantined bigint"
    )


def stage_feed(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Parse, flatten, clean and deduplicate the landed pages; write the staged
    table and the quarantine; return the staging summary.

    Each body is parsed once: the flattened rows are written with what the
    summary and the quarantine need to know of their page."""
    root = _root(spark)
    page_columns = [c for c in feed.PAGE_COLUMNS if c not in staging.FLAT_COLUMNS] + [*feed.SUMMARY_COLUMNS]
    with tables.temporary_tables(spark):
        parsed = feed.summarized(feed.parse_pages(tables.feed_pages(spark, data_dir)))
        rows = tables.materialize(staging.flatten_pages(parsed, page_columns), "flattened")
        pages = rows.select(*feed.PAGE_COLUMNS, *feed.SUMMARY_COLUMNS).dropDuplicates(["page_id"])
        sinks.write_table(feed.quarantine_from_summary(pages), root, "quarantine_pages")
        kept = staging.filter_approaches(rows.select(*staging.FLAT_COLUMNS), params.window, params.max_miss_distance_lunar)
        fresh = staging.first_in_feed_order(kept).select(*STAGED_COLUMNS, *staging.FEED_ORDER)
        return stage_summary(pages, sinks.write_table(fresh, root, STAGED_TABLE))


def stage_raw_file(spark: SparkSession, path: str) -> DataFrame:
    """Stage an archived feed, one JSON file that holds an array of all responses; return the staged table's rows.

    Feed order is the place in the file.
    """
    archived = F.lit(dt.datetime(2000, 1, 1)).cast("timestamp_ntz")
    pages = read_json_array(spark, path).select(F.col("element").alias("page_id"), archived.alias("fetched_at"), "body")
    return sinks.write_table(staging.staged_with_order(pages), _root(spark), STAGED_TABLE).select(*STAGED_COLUMNS)


def stage_feed_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the same landing again and again, once stopped while it writes, and compare what readers find.

    Returns every distinct row of the staged table with how often it was
    there after the first run (``copies_first``), after the second
    (``copies_again``), and after a stopped run and another full one
    (``copies_recovered``).
    """
    root = _root(spark)

    def staged_again() -> DataFrame:
        stage_feed(spark, data_dir)
        return sinks.read_written(spark, root, STAGED_TABLE)

    reads = {"copies_first": staged_again(), "copies_again": staged_again()}
    # What a stopped run leaves behind: some of the table's files.
    sinks.write_part(reads["copies_again"].where(F.pmod(F.xxhash64("neo_id"), F.lit(2)) == 0), root, STAGED_TABLE)
    reads["copies_recovered"] = staged_again()
    found = None
    for name, read in reads.items():
        marked = read.select(*STAGED_COLUMNS, *[F.lit(int(other == name)).alias(other) for other in reads])
        found = marked if found is None else found.unionByName(marked)
    return found.groupBy(*STAGED_COLUMNS).agg(*[F.sum(name).alias(name) for name in reads])


def lookup_approaches(
    spark: SparkSession, data_dir: str, wanted: Sequence[lookups.Lookup] = lookups.EXAMPLE_LOOKUPS
) -> DataFrame:
    """Write the staged table in an order that suits lookups by date, size or both; return the rows that ``wanted`` finds."""
    ordered = lookups.in_lookup_order(Landing(spark, data_dir).staged_ordered)
    return lookups.lookup_approaches(sinks.write_table(ordered, _root(spark), STAGED_TABLE), wanted)


def write_quarantine(land: Landing) -> DataFrame:
    return sinks.write_table(feed.quarantine_pages(land.pages), _root(land.spark), "quarantine_pages")


def quarantine_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreadable pages with their reason, written to their own table."""
    return write_quarantine(Landing(spark, data_dir))


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows cleaning drops with the first rule they fail, written to their own table."""
    land = Landing(spark, data_dir)
    p = land.params
    rejects = staging.cleaning_rejects(land.flat, p.window, p.max_miss_distance_lunar)
    return sinks.write_table(rejects, _root(spark), "cleaning_rejects")


def approach_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every revision of each approach's measures, written to its own table."""
    return sinks.write_table(history.approach_history(Landing(spark, data_dir).filtered), _root(spark), "approach_history")


DEFAULT_MERGE_CUTOFF = "2024-07-01 12:00:00"


def merge_staged(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_MERGE_CUTOFF) -> DataFrame:
    """Stage the pages landed before ``cutoff``, then merge in the later ones.

    The merge appends only approaches whose key is not staged yet; rows
    already in the table are never rewritten.  Because feed order sorts by
    landing time first, the result equals staging all pages at once.
    """
    pages = tables.feed_pages(spark, data_dir)
    at = F.lit(cutoff).cast("timestamp")
    path = f"{_root(spark)}/merge/stg_approaches"
    before = staging.staged_with_order(pages.where(F.col("fetched_at") < at))
    before.write.mode("overwrite").parquet(path)
    existing = spark.read.parquet(path)
    later = staging.filter_approaches(staging.flatten_pages(feed.parse_pages(pages.where(F.col("fetched_at") >= at))))
    staging.new_approaches(existing, later).write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*STAGED_COLUMNS)


# --- quality ---------------------------------------------------------------


def check_quality(spark: SparkSession, data_dir: str, land: Landing | None = None) -> DataFrame:
    """Validate the staged rows, write the JSON quality report, never fail.

    Returns one row per failing check name, or a single 'pass' row.
    """
    land = land or Landing(spark, data_dir)
    staged = land.staged
    report = quality.quality_report(quality.contract_violations(staged))
    found = report.collect()  # one row per check
    rows = [r.asDict() for r in found]
    metrics, profile = quality.metrics_and_profile(staged)
    status = "pass" if rows and rows[0]["status"] == "pass" else "fail"
    payload = {"status": status, "metrics": metrics, "columns": profile, "failures": rows}
    sinks.write_json_report(spark, _root(spark), "quality_report", payload)
    return spark.createDataFrame(found, report.schema)


# --- warehouse -------------------------------------------------------------


def warehouse_frames(land: Landing, numbered: bool = True) -> dict[str, DataFrame]:
    """The warehouse's tables; without ``numbered`` the fact lacks its surrogate ids."""
    return {
        "dim_date": land.calendar,
        "dim_neo": land.objects,
        "fact_close_approach": land.fact if numbered else land.rows,
        "mart_daily_neo": marts.mart_daily_neo(land.rows_dated),
        "mart_hazard_summary": land.hazard_summary,
        "mart_size_distribution": marts.mart_size_distribution(land.rows),
        "mart_monthly_neo": marts.mart_monthly_neo(land.rows_dated),
    }


def build_warehouse(spark: SparkSession, data_dir: str, land: Landing | None = None) -> DataFrame:
    """Write the star schema and four marts; one row count per table."""
    land = land or Landing(spark, data_dir)
    root = _root(spark)
    frames = warehouse_frames(land)
    counts = []
    for name in WAREHOUSE_TABLES:
        written = sinks.write_table(frames[name], root, name)
        counts.append((name, sinks.count_rows(written)))
    return _counts_frame(spark, counts)


def compare_warehouse(
    spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_MERGE_CUTOFF, params: Params = DEFAULT
) -> DataFrame:
    """How many rows of each warehouse table the pages landed from ``cutoff`` on add, remove or change.

    The differing rows go to ``changes/<table>`` with their old and new
    values.  Published tables are neither read nor written.
    """
    root = _root(spark)
    new = Landing(spark, data_dir, params)
    with tables.temporary_tables(spark):
        earlier = new.pages.where(F.col("fetched_at") < F.lit(cutoff).cast("timestamp_ntz"))
        staged = staging.staged_with_order(earlier, params.window, params.max_miss_distance_lunar)
        old = Landing(spark, data_dir, params, staged_ordered=tables.materialize(staged, "staged-before"))
        old_frames, new_frames = warehouse_frames(old, numbered=False), warehouse_frames(new, numbered=False)
        counts = []
        for name, key in WAREHOUSE_KEYS.items():
            before, after = (tables.materialize(frames[name], name) for frames in (old_frames, new_frames))
            differing = sinks.write_table(changes.table_changes(before, after, key), root, f"changes/{name}")
            found = {r["change"]: r["count"] for r in differing.groupBy("change").count().collect()}
            kinds = [found.get(kind, 0) for kind in ("added", "removed", "changed")]
            counts.append((name, sinks.count_rows(before), sinks.count_rows(after), *kinds))
    return spark.createDataFrame(
        counts, "table_name string, rows_old bigint, rows_new bigint, added bigint, removed bigint, changed bigint"
    )


def slice_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary by day and size band; return the headline figures of every range of weeks, read from it alone."""
    land = Landing(spark, data_dir)
    summary = sinks.write_table(slices.slice_summary(land.rows), _root(spark), "slice_summary")
    return slices.slice_figures(summary, land.params.window)


# --- risk, statistics and anomalies ----------------------------------------


def write_risk_tables(land: Landing) -> tuple[DataFrame, DataFrame]:
    root = _root(land.spark)
    scored = sinks.write_table(land.risk, root, "mart_close_approach_risk")
    ranking = sinks.write_table(risk.risk_ranking(scored, land.params.ranking_length), root, "mart_risk_ranking")
    return scored, ranking


def score_risk(spark: SparkSession, data_dir: str, land: Landing | None = None) -> DataFrame:
    """Write the risk and top-100 tables; return rows scored, max and median."""
    land = land or Landing(spark, data_dir)
    scored, _ = write_risk_tables(land)
    return risk.risk_summary(scored)


def risk_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which approaches stay in the top of the risk ranking under other weights."""
    land = Landing(spark, data_dir)
    return weight_sweep.risk_weight_sweep(land.risk, land.params.ranking_length)


def hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hazard flag modelled from size, miss distance and speed together."""
    features = anomaly.standardize_features(Landing(spark, data_dir).named, ("is_potentially_hazardous",))
    return model.hazard_model(tables.materialize(features, "model-features"))


def hazard_stats(spark: SparkSession, data_dir: str, land: Landing | None = None) -> DataFrame:
    """Write the four size-versus-hazard statistics."""
    land = land or Landing(spark, data_dir)
    return sinks.write_table(stats.hazard_stats(land.rows), _root(spark), "mart_hazard_stats")


def write_anomalies(land: Landing) -> DataFrame:
    return sinks.write_table(land.anomalies, _root(land.spark), "mart_neo_anomalies")


def mart_neo_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the anomaly table."""
    return write_anomalies(Landing(spark, data_dir))


def flag_anomalies(spark: SparkSession, data_dir: str, land: Landing | None = None) -> DataFrame:
    """Write the anomaly table; return the approaches screened and flagged."""
    land = land or Landing(spark, data_dir)
    written = write_anomalies(land)
    screened = sinks.count_rows(land.named)
    flagged = sinks.count_rows(written)
    return spark.createDataFrame([(screened, flagged)], "approaches bigint, anomalies bigint")


def distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approaches far from their nearest neighbours: a repeatable check on the forest's anomalies."""
    land = Landing(spark, data_dir)
    return neighbours.distance_outliers(land.features, contamination=land.params.contamination)


# --- export ----------------------------------------------------------------


def export_tables(
    spark: SparkSession,
    data_dir: str,
    csv_row_limit: int = DEFAULT.csv_row_limit,
    land: Landing | None = None,
    frames: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Export the eleven tables as Parquet (and CSV under the limit) into a
    fresh folder with a JSON manifest; return the manifest.

    ``frames`` may supply tables already written by earlier stages.
    """
    if frames is None:
        land = land or Landing(spark, data_dir)
        frames = dict(warehouse_frames(land))
        frames["mart_close_approach_risk"] = land.risk
        frames["mart_risk_ranking"] = risk.risk_ranking(land.risk, land.params.ranking_length)
        frames["mart_hazard_stats"] = stats.hazard_stats(land.rows)
        frames["mart_neo_anomalies"] = land.anomalies
    folder = sinks.new_export_folder(_root(spark))
    entries = []
    for name in EXPORTED_TABLES:
        rows, formats = sinks.export_table(frames[name], folder, name, csv_row_limit)
        entries.append((name, rows, list(frames[name].columns), formats))
    manifest = sinks.manifest_frame(spark, entries)
    sinks.write_json_report(
        spark, folder, "manifest", {"tables": [dict(zip(["table_name", "rows", "columns", "formats"], e)) for e in entries]}
    )
    return manifest


# --- a full run ------------------------------------------------------------


def pending_chunks(spark: SparkSession, data_dir: str, params: Params = DEFAULT) -> DataFrame:
    """Chunks of the default window a new, unforced run would still fetch."""
    w = params.window
    run = spark.createDataFrame(
        [(0, dt.datetime.now(), w.start.isoformat(), w.end.isoformat(), params.chunk_days, False)],
        "run_id bigint, started_at timestamp, window_start string, window_end string, chunk_days int, force boolean",
    )
    return ledger.chunks_to_fetch(run, tables.feed_pages(spark, data_dir), params.chunk_days)


def run_all(
    spark: SparkSession,
    data_dir: str,
    params: Params = DEFAULT,
    transport=None,
    api_base: str = "",
    api_key: str = "",
) -> DataFrame:
    """Every stage in order; one row count per written table.

    Ingest fetches only chunks not yet landed (nothing, when all have
    landed) and appends them to the landing folder; a failing data contract
    is reported and the run continues.
    """
    pending = pending_chunks(spark, data_dir, params)
    if pending.limit(1).count() > 0:
        if transport is None:
            raise RuntimeError("chunks are missing from the landing and no feed transport was given")
        run = ingest.new_run(spark, int(dt.datetime.now().timestamp()), api_base, params)
        ingest.ingest_feed(spark, run, tables.feed_pages(spark, data_dir), transport, data_dir, api_key, params)
        missing = pending_chunks(spark, data_dir, params).count()
        if missing:
            raise RuntimeError(f"{missing} chunks could not be fetched; run again to resume with them")
    with tables.temporary_tables(spark):
        stage_feed(spark, data_dir, params)
        land = staged_landing(spark, data_dir, params)
        check_quality(spark, data_dir, land)
        build_warehouse(spark, data_dir, land)
        write_risk_tables(land)
        hazard_stats(spark, data_dir, land)
        write_anomalies(land)
        root = _root(spark)
        written = {name: sinks.read_written(spark, root, name) for name in EXPORTED_TABLES}
        manifest = export_tables(spark, data_dir, params.csv_row_limit, frames=written)
        staged_rows = sinks.count_rows(land.staged)
        counts = [(STAGED_TABLE, staged_rows)] + [(r["table_name"], r["rows"]) for r in manifest.collect()]
        return _counts_frame(spark, counts)
