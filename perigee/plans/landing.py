"""Every job as a function of (spark, data_dir) over the landing tables.

``data_dir`` holds ``feed_pages.parquet``, ``fetch_attempts.parquet`` and
``ingest_runs.parquet``.  Each function builds what it needs from the
landed pages through a :class:`Landing` context, which stages the pages
once (written, so that neither later steps nor later queries parse JSON
again until pages are added) and derives the star schema, scores and flags
from that staged table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.config import DEFAULT, Params
from perigee.operators import anomaly, marts, quality, reports, risk, staging, star, stats
from perigee.operators.staging import STAGED_COLUMNS
from perigee.plans import sinks
from perigee.sources import feed, ledger, tables


class Landing:
    """Lazily derived tables of one landing folder."""

    def __init__(
        self, spark: SparkSession, data_dir: str, params: Params = DEFAULT, staged_ordered: DataFrame | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.params = params
        if staged_ordered is not None:
            # A staged table written earlier (with its feed-order columns).
            self.__dict__["staged_ordered"] = staged_ordered

    # --- inputs ---------------------------------------------------------
    @cached_property
    def pages(self) -> DataFrame:
        return tables.feed_pages(self.spark, self.data_dir)

    @cached_property
    def attempts(self) -> DataFrame:
        return tables.fetch_attempts(self.spark, self.data_dir)

    @cached_property
    def runs(self) -> DataFrame:
        return tables.ingest_runs(self.spark, self.data_dir)

    # --- staging --------------------------------------------------------
    @cached_property
    def flat(self) -> DataFrame:
        """Flattened entries, each feed position once."""
        return staging.flatten_feed(self.pages)

    @cached_property
    def filtered(self) -> DataFrame:
        p = self.params
        return staging.filter_approaches(self.flat, p.window, p.max_miss_distance_lunar)

    @cached_property
    def staged_ordered(self) -> DataFrame:
        """Staged rows with the kept row's feed order.

        Pages are parsed only if no finished table was staged from these
        very files, with the same window and distance limit.
        """
        p = self.params
        start, end = p.window.start.isoformat(), p.window.end.isoformat()
        mark = tables.content_mark(tables.read_table(self.spark, self.data_dir, "feed_pages"))
        root, name = tables.output_root(self.spark), f"staged/{mark}-{start}-{end}-{p.max_miss_distance_lunar}"
        if not sinks.table_versions(self.spark, root, name):
            return sinks.write_table(staging.staged_with_order(self.pages, p.window, p.max_miss_distance_lunar), root, name)
        return sinks.read_written(self.spark, root, name)

    @cached_property
    def staged(self) -> DataFrame:
        return self.staged_ordered.select(*STAGED_COLUMNS)

    # --- star schema ----------------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        return star.dim_date(self.spark, self.params.window)

    @cached_property
    def objects(self) -> DataFrame:
        return star.dim_neo(self.staged)

    @cached_property
    def fact(self) -> DataFrame:
        return star.fact_close_approach(self.staged_ordered)

    @cached_property
    def fact_dated(self) -> DataFrame:
        return star.fact_with_date(self.fact, self.calendar, self.params.window)

    @cached_property
    def rows(self) -> DataFrame:
        """Fact rows without ids, for aggregates that do not use them."""
        return star.fact_rows(self.staged_ordered)

    @cached_property
    def rows_dated(self) -> DataFrame:
        return star.fact_with_date(self.rows, self.calendar, self.params.window)

    @cached_property
    def named(self) -> DataFrame:
        """Approaches with object names, written once: risk, features, rules
        and the anomaly table all read it, some several times."""
        names = tables.materialize(self.objects.select("neo_id", "name"), "object-names")
        return tables.materialize(star.fact_with_name(self.fact, names), "named")

    # --- analytics ------------------------------------------------------
    @cached_property
    def risk(self) -> DataFrame:
        return risk.score_risk(self.named, self.params.weights)

    @cached_property
    def features(self) -> DataFrame:
        """Standardized features, written once: sampling, fitting and scoring
        each read them."""
        return tables.materialize(anomaly.standardize_features(self.named), "features")

    @cached_property
    def scores(self) -> DataFrame:
        p = self.params
        return tables.materialize(anomaly.isolation_forest_score(self.features, p.n_trees, p.forest_seed), "scores")

    @cached_property
    def outliers(self) -> DataFrame:
        return anomaly.contamination_outliers(self.scores, self.params.contamination)

    @cached_property
    def anomalies(self) -> DataFrame:
        return anomaly.mart_neo_anomalies(self.named, self.outliers)

    @cached_property
    def hazard_summary(self) -> DataFrame:
        return marts.mart_hazard_summary(self.rows)


# --- sources and the ledger ------------------------------------------------


def read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.read_raw_feed(Landing(spark, data_dir).pages)


def sanitize_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.sanitize_payloads(Landing(spark, data_dir).pages)


def run_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.run_chunks(Landing(spark, data_dir).runs)


def chunks_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return ledger.chunks_to_fetch(land.runs, land.pages)


def redact_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.redact_fetch_log(Landing(spark, data_dir).attempts)


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return ledger.fetch_health(land.attempts, land.pages)


def unlogged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return ledger.unlogged_pages(land.attempts, land.pages)


# --- staging ---------------------------------------------------------------


def flatten_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).flat


def filter_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).filtered


def clean_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).staged


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    p = land.params
    return staging.cleaning_rejects(land.flat, p.window, p.max_miss_distance_lunar)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.duplicate_conflicts(Landing(spark, data_dir).filtered)


# --- star schema and marts -------------------------------------------------


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).calendar


def dim_neo(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).objects


def fact_close_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).fact


def fact_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).fact_dated.select(*star.FACT_WITH_DATE_COLUMNS)


def fact_with_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).named


def mart_daily_neo(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_daily_neo(Landing(spark, data_dir).rows_dated)


def mart_hazard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).hazard_summary


def mart_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_size_distribution(Landing(spark, data_dir).rows)


def mart_monthly_neo(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_monthly_neo(Landing(spark, data_dir).rows_dated)


def size_band_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.size_band_by_month(Landing(spark, data_dir).rows_dated)


def object_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.object_summary(Landing(spark, data_dir).rows)


def approx_daily_distinct_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.approx_daily_distinct_objects(Landing(spark, data_dir).rows)


def approx_daily_median_diameter(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.approx_daily_median_diameter(Landing(spark, data_dir).rows)


# --- quality ---------------------------------------------------------------


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_profile(Landing(spark, data_dir).staged)


def table_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_metrics(Landing(spark, data_dir).staged)


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.contract_violations(Landing(spark, data_dir).staged)


# --- risk ------------------------------------------------------------------


def mart_close_approach_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    from perigee.plans import jobs

    return jobs.write_risk_tables(Landing(spark, data_dir))[0]


def mart_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    from perigee.plans import jobs

    return jobs.write_risk_tables(Landing(spark, data_dir))[1]


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return risk.risk_band(land.risk, land.params.risk_band_cuts)


def risk_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return risk.risk_band_counts(land.risk, land.params.risk_band_cuts)


def monthly_risk_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.monthly_risk_leaders(Landing(spark, data_dir).risk)


def approx_risk_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.approx_risk_percentiles(Landing(spark, data_dir).risk)


# --- statistics ------------------------------------------------------------


def point_biserial(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.point_biserial(Landing(spark, data_dir).rows)


def mann_whitney_u(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.mann_whitney_u(Landing(spark, data_dir).rows)


def group_log_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.group_log_median(Landing(spark, data_dir).rows)


# --- anomalies -------------------------------------------------------------


def anomaly_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.anomaly_rules(Landing(spark, data_dir).named)


def anomaly_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.anomaly_rule_counts(Landing(spark, data_dir).named)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).features


def isolation_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    nodes, _ = anomaly.isolation_forest_fit(land.features, land.params.n_trees, land.params.forest_seed)
    return nodes


def isolation_forest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).scores


def contamination_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).outliers


# --- reports ---------------------------------------------------------------


def chart_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.chart_scatter_points(Landing(spark, data_dir).risk)


def chart_daily_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.chart_daily_approaches(Landing(spark, data_dir).rows_dated)


def chart_hazard_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.chart_hazard_by_size(Landing(spark, data_dir).hazard_summary)


def chart_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.chart_size_distribution(marts.mart_size_distribution(Landing(spark, data_dir).rows))


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return reports.kpi_overview(land.rows, land.risk, land.anomalies)


def moving_average_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    daily = land.rows.groupBy(F.col("close_approach_date").alias("date")).agg(F.count(F.lit(1)).alias("approaches"))
    return reports.moving_average_7d(daily, land.calendar)


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return reports.month_over_month(land.rows, land.params.window)


def hazard_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hazard_share_of_total(Landing(spark, data_dir).hazard_summary)


def leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return reports.leaders(land.named, land.risk)
