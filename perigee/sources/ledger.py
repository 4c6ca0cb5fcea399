"""Ingest runs and the fetch ledger: planning chunks, restarts and health.

An ingest run asks for a window ``[start, end)`` split into chunks of at
most ``chunk_days`` days; each chunk is requested page by page and every
attempt is logged.  These jobs plan the chunks, decide which ones a run
still has to fetch, redact secrets from the ledger and summarise it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perigee.config import DEFAULT
from perigee.functions.columns import redact_keys
from perigee.operators.ranking import exact_median
from perigee.sources.feed import parse_pages

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _strict_date(c: str) -> Column:
    return F.when(F.col(c).rlike(_ISO_DATE), F.try_to_date(F.col(c), "yyyy-MM-dd"))


def run_chunks(runs: DataFrame, default_days: int = DEFAULT.chunk_days) -> DataFrame:
    """The date chunks each run requests, ``chunk_no`` 0, 1, ... in date order.

    Runs with an unreadable or reversed window, or fewer than one day per
    chunk, request nothing.  A NULL chunk size means the default of 7.
    """
    start, end = _strict_date("window_start"), _strict_date("window_end")
    days = F.coalesce(F.col("chunk_days"), F.lit(default_days))
    # A chunk never reaches past its window, however many days it may have.
    days = F.when(days >= 1, F.least(days, F.datediff(end, start)))
    planned = runs.select("run_id", start.alias("s"), end.alias("e"), days.alias("d")).where(
        F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") < F.col("e")) & (F.col("d") >= 1)
    )
    n_chunks = F.ceil(F.datediff("e", "s") / F.col("d")).cast("int")
    chunks = planned.select("run_id", "s", "e", "d", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk_no"))
    first = F.date_add("s", F.col("chunk_no") * F.col("d"))
    last = F.least(F.date_add(first, F.col("d") - 1), F.date_sub("e", 1))
    return chunks.select("run_id", F.col("chunk_no").cast("int"), first.alias("start_date"), last.alias("end_date"))


def chunk_completion(pages: DataFrame) -> DataFrame:
    """When each requested chunk first had all of its pages landed readable.

    For a chunk's date range and a page count n, the chunk is complete once
    every page 0..n-1 of that count has landed; the completion time is the
    latest of those pages' first landings.  The earliest over all n is when
    the chunk became landed.  A page without a count of its own landed before
    the last page showed it, and stands for any count.  All steps are
    aggregates over page rows.
    """
    parsed = parse_pages(pages).select("start_date", "end_date", "page", "page_count", "fetched_at", "readable")
    in_range = parsed.where((F.col("page") >= 0) & F.coalesce(F.col("page") < F.col("page_count"), F.lit(True)))
    # Readability enters the aggregate rather than a filter, which the
    # optimizer would push below the parse and so parse twice.
    first_landing = (
        in_range.groupBy("start_date", "end_date", "page_count", "page")
        .agg(F.min(F.when(F.col("readable"), F.col("fetched_at"))).alias("first_at"))
        .where(F.col("first_at").isNotNull())
    )
    counts = F.collect_set("page_count").over(Window.partitionBy("start_date", "end_date"))
    counted = first_landing.withColumn("counts", counts).select(
        "start_date", "end_date", "page", "first_at",
        F.explode(F.when(F.col("page_count").isNull(), F.col("counts")).otherwise(F.array("page_count"))).alias("page_count"),
    )
    counted = counted.where(F.col("page") < F.col("page_count")).groupBy("start_date", "end_date", "page_count", "page").agg(
        F.min("first_at").alias("first_at")
    )
    per_count = counted.groupBy("start_date", "end_date", "page_count").agg(
        F.count(F.lit(1)).alias("pages"), F.max("first_at").alias("complete_at")
    )
    complete = per_count.where(F.col("pages") == F.col("page_count"))
    return complete.groupBy("start_date", "end_date").agg(F.min("complete_at").alias("landed_at"))


def chunks_to_fetch(runs: DataFrame, pages: DataFrame, default_days: int = DEFAULT.chunk_days) -> DataFrame:
    """Chunks each run must request: all when forced, else those not landed
    before the run started.  A resumed run lists only what is missing."""
    chunks = run_chunks(runs, default_days).join(runs.select("run_id", "started_at", "force"), "run_id")
    landed = chunk_completion(pages).select(
        F.col("start_date").alias("_s"), F.col("end_date").alias("_e"), "landed_at"
    )
    cond = [
        F.date_format("start_date", "yyyy-MM-dd") == F.col("_s"),
        F.date_format("end_date", "yyyy-MM-dd") == F.col("_e"),
    ]
    joined = chunks.join(landed, cond, "left")
    todo = F.col("force") | F.col("landed_at").isNull() | (F.col("landed_at") >= F.col("started_at"))
    return joined.where(todo).select("run_id", "chunk_no", "start_date", "end_date")


def redact_fetch_log(attempts: DataFrame) -> DataFrame:
    """The ledger with api keys redacted in URLs and error messages."""
    return attempts.select(
        "attempt_id",
        "run_id",
        "requested_at",
        "http_status",
        redact_keys("request_url").alias("request_url"),
        redact_keys("error_text").alias("error_text"),
    )


def page_readability(pages: DataFrame) -> DataFrame:
    """page_id, attempt_id and whether the body is readable, each page once."""
    return parse_pages(pages).select("page_id", "attempt_id", "readable").dropDuplicates(["page_id"])


def fetch_health(attempts: DataFrame, pages: DataFrame) -> DataFrame:
    """Per run: attempts, failures, timeouts, landed and unreadable pages,
    time span and exact median request time."""
    per_run = attempts.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count_if(F.coalesce(F.col("http_status") != 200, F.lit(True))).cast("long").alias("failed"),
        F.count_if(F.col("http_status").isNull()).cast("long").alias("timeouts"),
        F.min("requested_at").alias("first_request_at"),
        F.max("requested_at").alias("last_request_at"),
    )
    landed = page_readability(pages).join(attempts.select("attempt_id", "run_id"), "attempt_id")
    page_counts = landed.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("pages_landed"),
        F.count_if(~F.col("readable")).cast("long").alias("pages_unreadable"),
    )
    medians = exact_median(attempts.withColumn("ms", F.col("elapsed_ms").cast("double")), "ms", ["run_id"]).select(
        "run_id", F.col("median").alias("median_elapsed_ms")
    )
    out = per_run.join(page_counts, "run_id", "left").join(medians, "run_id", "left")
    return out.select(
        "run_id",
        "attempts",
        "failed",
        "timeouts",
        F.coalesce("pages_landed", F.lit(0)).cast("long").alias("pages_landed"),
        F.coalesce("pages_unreadable", F.lit(0)).cast("long").alias("pages_unreadable"),
        "first_request_at",
        "last_request_at",
        "median_elapsed_ms",
    )


def unlogged_pages(attempts: DataFrame, pages: DataFrame) -> DataFrame:
    """Landed pages whose attempt is missing from the ledger, each once."""
    cols = ["page_id", "attempt_id", "start_date", "end_date", "page", "fetched_at"]
    return (
        pages.select(*cols)
        .join(attempts.select("attempt_id"), "attempt_id", "left_anti")
        .dropDuplicates(["page_id"])
        .select(*cols)
    )
