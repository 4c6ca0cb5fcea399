"""Fetching the feed: chunk by chunk, page by page, into the landing tables.

A run's window is split into chunks (see :mod:`perigee.sources.ledger`);
chunks already landed are skipped unless the run is forced.  What is
requested next follows from each answer: a page that landed and names a next
one leads there, a page that did not land is asked for again, up to
``max_attempts`` times, and a chunk ends where either runs out.

All chunks move on side by side.  Every step asks for one page of each open
chunk, lands the answers and only then goes on, so a stopped run loses at
most the step it was in.  Where a chunk stands is read back from the landing
tables themselves, so a restart goes on from there.

The transport is injected.  It receives a DataFrame of requests and returns
an answer for each, so fetching itself runs in the tasks and nothing but
counts reaches the driver.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from functools import reduce
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perigee.config import DEFAULT, Params
from perigee.functions.columns import API_KEY_REPLACEMENT, redact_keys
from perigee.operators.ranking import number_rows
from perigee.sources import feed, ledger, tables

#: Tries of one page before its chunk is given up.
MAX_ATTEMPTS = 4

REQUESTS = (
    "attempt_id bigint, run_id bigint, chunk_no int, start_date string, end_date string, page int, attempt_no int, request_url string"
)
ANSWERS = (
    "attempt_id bigint, reply_id bigint, http_status int, body string, requested_at timestamp, fetched_at timestamp,"
    " elapsed_ms int, error_text string"
)
#: One row per request: what was asked, what came back, whether a page landed and whether another follows it.
LOG = f"{REQUESTS}, {ANSWERS.removeprefix('attempt_id bigint, ')}, landed boolean, more boolean"


class Transport(Protocol):
    """Answers a DataFrame of requests; a request without an answer counts as timed out."""

    def respond(self, requests: DataFrame) -> DataFrame: ...


class HttpTransport:
    """GET each request URL from the tasks with a timeout.

    A timeout or connection failure gives a NULL status.
    """

    def __init__(self, timeout_s: float = 60.0):
        self.timeout_s = timeout_s

    def respond(self, requests: DataFrame) -> DataFrame:
        timeout_s = self.timeout_s

        def get(attempt_id: int, url: str) -> tuple:
            start, clock = dt.datetime.now(), time.monotonic()
            status, body, error = None, None, None
            try:
                with urllib.request.urlopen(url, timeout=timeout_s) as response:
                    status, body = response.status, response.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as e:
                status, error = e.code, f"{e.code} {e.reason} for url: {url}"
            except Exception as e:  # timeouts and connection failures
                error = f"{type(e).__name__}: {e} for url: {url}"
            return attempt_id, None, status, body, start, dt.datetime.now(), int((time.monotonic() - clock) * 1000), error

        def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            names = [field.split()[0] for field in ANSWERS.split(", ")]
            for batch in batches:
                yield pd.DataFrame([get(*request) for request in zip(batch["attempt_id"], batch["request_url"])], columns=names)

        return requests.select("attempt_id", "request_url").mapInPandas(fetch, ANSWERS)


class RecordedService:
    """Answers from a recording of the service instead of the network.

    The k-th request of a run for a page gets the k-th recorded reply to it,
    by ``reply_id``.  Replies count as landed after ``since``, in the order
    of their ids.  A step's requests, one per open chunk, are broadcast, so
    that no step shuffles the whole recording.
    """

    def __init__(self, replies: DataFrame, since: dt.datetime):
        asked = ["run_id", "start_date", "end_date", "page"]
        turn = F.row_number().over(Window.partitionBy(*asked).orderBy("reply_id")).alias("attempt_no")
        self.turns = tables.materialize(replies.select(*asked, "reply_id", turn), "reply-turns")
        self.replies, self.since = replies, since

    def respond(self, requests: DataFrame) -> DataFrame:
        asked = F.broadcast(requests)
        turns = self.turns.join(asked, ["run_id", "start_date", "end_date", "page", "attempt_no"]).select("attempt_id", "reply_id")
        landed_at = F.timestamp_micros(F.unix_micros(F.lit(self.since).cast("timestamp")) + F.col("reply_id"))
        return self.replies.join(F.broadcast(turns), "reply_id").select(
            "attempt_id", "reply_id", "http_status", "body", landed_at.alias("requested_at"), landed_at.alias("fetched_at"),
            "elapsed_ms", "error_text",
        )


def request_url(api_base: Column) -> Column:
    """The feed request URL of a chunk page, with a placeholder for the api key."""
    return F.concat(
        api_base, F.lit("?start_date="), F.col("start_date"), F.lit("&end_date="), F.col("end_date"),
        F.lit("&page="), F.col("page").cast("string"), F.lit(f"&{API_KEY_REPLACEMENT}"),
    )


def _next_requests(last: DataFrame, max_attempts: int) -> DataFrame:
    """What each chunk asks for after its last request: the next page, the same one again, or nothing."""
    landed = F.col("landed")
    going_on = (landed & F.col("more")) | (~landed & (F.col("attempt_no") < max_attempts))
    return last.where(going_on).select(
        "run_id", "chunk_no",
        (F.col("page") + landed.cast("int")).alias("page"), F.when(landed, 1).otherwise(F.col("attempt_no") + 1).alias("attempt_no"),
    )


def _last_requests(spark: SparkSession, out_root: str, plan: DataFrame) -> DataFrame | None:
    """The last request of every planned chunk that the landing tables know of, None before the first."""
    if not tables.path_exists(spark, f"{out_root}/fetch_attempts.parquet"):
        return None
    runs = plan.select("run_id", "chunk_no", "start_date", "end_date")
    tried = tables.read_table(spark, out_root, "fetch_attempts").join(runs, ["run_id", "start_date", "end_date"])
    known = tried.select("run_id", "chunk_no", "page", "attempt_id")
    if tables.path_exists(spark, f"{out_root}/feed_pages.parquet"):
        pages = tables.read_table(spark, out_root, "feed_pages").select("attempt_id", F.lit(True).alias("landed"), F.col("page_count").isNull().alias("more"))
        known = known.join(pages.dropDuplicates(["attempt_id"]), "attempt_id", "left")
    else:
        known = known.select("*", F.lit(None).cast("boolean").alias("landed"), F.lit(None).cast("boolean").alias("more"))
    per_page = known.groupBy("run_id", "chunk_no", "page").agg(
        F.count_distinct("attempt_id").cast("int").alias("attempt_no"),
        F.coalesce(F.bool_or("landed"), F.lit(False)).alias("landed"), F.coalesce(F.bool_or("more"), F.lit(False)).alias("more"),
    )
    last = per_page.groupBy("run_id", "chunk_no").agg(F.max(F.struct("page", "attempt_no", "landed", "more")).alias("last"))
    return last.select("run_id", "chunk_no", "last.*")


def _ask(transport: Transport, requests: DataFrame, api_key: str) -> DataFrame:
    """Ask the transport with the key filled in; drop links and keys from what comes back before anything is written."""
    keyed = requests.withColumn("request_url", F.replace("request_url", F.lit(API_KEY_REPLACEMENT), F.lit(f"api_key={api_key}")))
    # One slot per task, so that requests go out side by side.
    slots = requests.sparkSession.sparkContext.defaultParallelism
    answers = feed.parse_pages(transport.respond(keyed.repartition(slots, "attempt_id")))
    landed = F.coalesce((F.col("http_status") == 200) & F.col("readable"), F.lit(False))
    judged = answers.select(
        "attempt_id", "reply_id", "http_status", F.when(landed, feed.sanitized("body")).alias("body"), "requested_at", "fetched_at",
        "elapsed_ms", redact_keys("error_text").alias("error_text"), landed.alias("landed"),
        F.get_json_object("body", "$.links.next").isNotNull().alias("more"),
    )
    return requests.join(judged, "attempt_id", "left").withColumns(
        {"landed": F.coalesce("landed", F.lit(False)), "more": F.coalesce("more", F.lit(False))}
    )


def _land(answered: DataFrame, out_root: str, last_page_id: int) -> int:
    """Append one step's answers to the landing tables; returns the last page id.

    Pages go first: after a stop between the two, a page is asked for and
    landed again, as the feed's own pages now and then are, and none is lost.
    """
    landed = number_rows(answered.where("landed"), ["fetched_at", "attempt_id"], "_seq")
    pages = landed.select(
        (F.lit(last_page_id) + F.col("_seq")).alias("page_id"), "attempt_id", "start_date", "end_date", "page",
        # How many pages there are shows only at the last one.
        F.when(~F.col("more"), F.col("page") + 1).alias("page_count"), F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"), "body",
    )
    pages.write.mode("append").parquet(f"{out_root}/feed_pages.parquet")
    asked_at = F.coalesce("requested_at", F.current_timestamp()).cast("timestamp_ntz")
    answered.select(
        "attempt_id", "run_id", "start_date", "end_date", "page", asked_at.alias("requested_at"), "http_status", "error_text", "request_url", "elapsed_ms"
    ).write.mode("append").parquet(f"{out_root}/fetch_attempts.parquet")
    return last_page_id + answered.where("landed").count()


def ingest_feed(
    spark: SparkSession,
    runs: DataFrame,
    landed_pages: DataFrame,
    transport: Transport,
    out_root: str,
    api_key: str,
    params: Params = DEFAULT,
    max_attempts: int = MAX_ATTEMPTS,
) -> tuple[DataFrame, DataFrame]:
    """Fetch what the runs still need and append it to the landing tables.

    Returns the log of this call's requests (see ``LOG``), bodies without
    links and keys, and the chunks that still lack pages, those given up in
    earlier calls included.  ``out_root`` receives ``fetch_attempts.parquet`` and
    ``feed_pages.parquet`` folders (appended to); called again after a stop,
    the run goes on from what they hold.
    """
    plan = ledger.chunks_to_fetch(runs, landed_pages, params.chunk_days).join(runs.select("run_id", "api_base"), "run_id")
    dates = {c: F.date_format(c, "yyyy-MM-dd") for c in ("start_date", "end_date")}
    plan = tables.materialize(plan.withColumns(dates), "chunks-to-fetch")
    last_id = int(landed_pages.agg(F.max("page_id")).first()[0] or 0)
    first = plan.select("run_id", "chunk_no", F.lit(0).alias("page"), F.lit(1).alias("attempt_no"))
    earlier = _last_requests(spark, out_root, plan)
    if earlier is None:
        todo = first
    else:
        earlier = tables.materialize(earlier, "last-requests")
        todo = _next_requests(earlier, max_attempts).unionByName(first.join(earlier, ["run_id", "chunk_no"], "left_anti"))
    steps = [spark.createDataFrame([], LOG)]
    while True:
        requests = todo.join(plan, ["run_id", "chunk_no"]).select(
            F.xxhash64("run_id", "start_date", "end_date", "page", "attempt_no").alias("attempt_id"), "run_id", "chunk_no", "start_date", "end_date",
            "page", "attempt_no", request_url(F.col("api_base")).alias("request_url"),
        )
        requests = tables.materialize(requests, "requests")
        if requests.isEmpty():
            return reduce(DataFrame.unionByName, steps), _unfinished_chunks(spark, out_root, plan)
        steps.append(tables.materialize(_ask(transport, requests, api_key), "answers"))
        last_id = _land(steps[-1], out_root, last_id)
        todo = _next_requests(steps[-1], max_attempts)


def _unfinished_chunks(spark: SparkSession, out_root: str, plan: DataFrame) -> DataFrame:
    """Planned chunks whose last request landed nothing, with the first page they lack."""
    last = _last_requests(spark, out_root, plan)
    given_up = plan.select("run_id", "chunk_no", F.lit(0).alias("page")).limit(0) if last is None else last.where(~F.col("landed"))
    return given_up.join(plan, ["run_id", "chunk_no"]).select(
        "run_id", "chunk_no", "start_date", "end_date", F.col("page").alias("missing_from_page")
    )


def new_run(spark: SparkSession, run_id: int, api_base: str, params: Params = DEFAULT, force: bool = False) -> DataFrame:
    """A one-row run over the default window, starting now."""
    w = params.window
    return spark.createDataFrame(
        [(run_id, dt.datetime.now(), w.start.isoformat(), w.end.isoformat(), params.chunk_days, force, api_base)],
        "run_id bigint, started_at timestamp, window_start string, window_end string, chunk_days int,"
        " force boolean, api_base string",
    )
