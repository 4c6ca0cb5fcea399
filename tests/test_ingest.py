"""Fetching: what is requested follows from each answer, a stop loses nothing, and no key is written."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from perigee.plans import jobs, landing, sinks
from perigee.sources import feed, ingest, ledger, tables

# A made-up key and address for the test.
KEY = "MADEUPKEY77"
BASE = "https://feed.example.invalid/v1/feed"


class RecordedPages:
    """Answers requests from pages landed earlier; the first try of every page fails."""

    def __init__(self, pages):
        self.pages = pages.dropDuplicates(["start_date", "end_date", "page"])

    def respond(self, requests):
        asked = requests.join(self.pages.select("start_date", "end_date", "page", "body"), ["start_date", "end_date", "page"], "left")
        found = F.col("body").isNotNull() & (F.col("attempt_no") > 1)
        now = F.current_timestamp()
        # The answer repeats the key, as a feed's own links do.
        body = F.regexp_replace("body", r"api_key=[^&\"]*", f"api_key={KEY}")
        return asked.select(
            "attempt_id", F.lit(None).cast("long").alias("reply_id"), F.when(found, 200).otherwise(503).alias("http_status"),
            F.when(found, body).alias("body"), now.alias("requested_at"), now.alias("fetched_at"), F.lit(5).alias("elapsed_ms"),
            F.when(~found, F.concat(F.lit("503 for url: "), "request_url")).alias("error_text"),
        )


class StoppedService:
    """Gives up after some steps, as a run does whose machine is lost."""

    def __init__(self, service, steps):
        self.service, self.steps = service, steps

    def respond(self, requests):
        if not self.steps:
            raise ConnectionAbortedError("stopped")
        self.steps -= 1
        return self.service.respond(requests)


def test_full_run_stages_the_pages_it_fetches(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    pages = spark.read.parquet(f"{folder}/feed_pages.parquet")
    readable = feed.parse_pages(pages).where("readable").select(pages.columns)
    week = F.col("start_date") == "2024-03-04"
    missing = readable.where(week)
    assert missing.count() > 0
    pages.where(~week).write.parquet(f"{tmp_path}/feed_pages.parquet")
    before = landing.clean_approaches(spark, str(tmp_path)).count()
    counts = {r["table_name"]: r["rows"] for r in jobs.run_all(spark, str(tmp_path), transport=RecordedPages(missing), api_base=BASE, api_key=KEY).collect()}
    assert counts["stg_approaches"] == landing.clean_approaches(spark, folder).count() > before
    assert jobs.pending_chunks(spark, str(tmp_path)).count() == 0
    landed = spark.read.parquet(f"{tmp_path}/feed_pages.parquet").where(week)
    assert landed.count() > 0 and landed.where(F.col("body").contains('"links"')).count() == 0
    for root in (tmp_path, spark.sparkContext.getCheckpointDir(), spark.conf.get("spark.perigee.output.dir")):
        written = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        assert written.format("binaryFile").load(str(root)).where(F.col("content").cast("string").contains(KEY)).count() == 0


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _expected_requests(spark, folder, max_attempts):
    """Follow every chunk by hand: page by page, reply by reply."""
    replies = {}
    for r in spark.read.parquet(f"{folder}/service_replies.parquet").orderBy("reply_id").collect():
        replies.setdefault((r["run_id"], r["start_date"], r["end_date"], r["page"]), []).append(r)
    chunks = ledger.chunks_to_fetch(tables.ingest_runs(spark, folder), tables.read_table(spark, folder, "feed_pages")).collect()
    for chunk in chunks:
        page, attempt = 0, 1
        while attempt <= max_attempts:
            given = replies.get((chunk["run_id"], str(chunk["start_date"]), str(chunk["end_date"]), page), [])
            reply = given[attempt - 1] if attempt <= len(given) else None
            body = None
            if reply and reply["http_status"] == 200:
                try:
                    body = json.loads(reply["body"])
                    body = body if isinstance(body, dict) and isinstance(body.get("near_earth_objects"), dict) else None
                except ValueError:
                    pass
            yield (chunk["run_id"], chunk["chunk_no"], page, attempt, *((reply["reply_id"], reply["http_status"], reply["elapsed_ms"]) if reply else (None,) * 3), body is not None)
            if body is None:
                attempt += 1
            elif (body.get("links") or {}).get("next") is None:
                break
            else:
                page, attempt = page + 1, 1


@pytest.mark.parametrize("max_attempts", [4, 2])
def test_every_answer_decides_the_next_request(spark, folder, max_attempts):
    log = jobs.ingest_feed_ledger(spark, folder, max_attempts)
    columns = ["run_id", "chunk_no", "page", "attempt_no", "reply_id", "http_status", "elapsed_ms", "landed"]
    expected = sorted(_expected_requests(spark, folder, max_attempts), key=repr)
    assert sorted(map(tuple, log.select(columns).collect()), key=repr) == expected
    secret = F.col("error_text").rlike("api_key=(?!REDACTED)") | F.col("body_clean").rlike('api_key=(?!REDACTED)|"links"')
    assert log.where(secret).count() == 0 and log.where("landed <> (body_clean is not null)").count() == 0
    given_up = {r[:3] for r in expected if not r[-1] and r[3] == max_attempts}
    assert given_up and _unfinished(spark) == given_up


def test_a_step_does_not_shuffle_the_recording(spark, folder):
    replies = spark.read.parquet(f"{folder}/service_replies.parquet")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    service = ingest.RecordedService(replies, dt.datetime(2024, 7, 1))
    asked = replies.where("page = 0").select("run_id", "start_date", "end_date", "page").distinct()
    requests = tables.materialize(asked.withColumns({"attempt_no": F.lit(1), "attempt_id": F.xxhash64(*asked.columns)}), "asked")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        plan = service.respond(requests)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "Exchange hashpartitioning" not in plan and plan.count("BroadcastHashJoin") == 2


def _unfinished(spark):
    rows = sinks.read_written(spark, spark.conf.get("spark.perigee.output.dir"), "unfinished_chunks").collect()
    return {(r["run_id"], r["chunk_no"], r["missing_from_page"]) for r in rows}


def test_a_stopped_run_goes_on_where_it_was(spark, folder, tmp_path):
    whole = jobs.fetch_and_stage(spark, folder)
    unfinished = _unfinished(spark)
    pages = tables.read_table(spark, folder, "feed_pages")
    since = pages.agg(F.max("fetched_at")).first()[0]
    service = ingest.RecordedService(tables.read_table(spark, folder, "service_replies"), since)
    for steps in (1, 2):
        with pytest.raises(ConnectionAbortedError):
            ingest.ingest_feed(spark, tables.ingest_runs(spark, folder), pages, StoppedService(service, steps), str(tmp_path), "")
    resumed = jobs.fetch_and_stage(spark, folder, str(tmp_path))
    assert resumed.exceptAll(whole).count() == whole.exceptAll(resumed).count() == 0
    assert _unfinished(spark) == unfinished
    log = jobs.fetch_recorded(spark, folder, str(tmp_path))
    assert log.count() == 0 and _unfinished(spark) == unfinished
    attempts = spark.read.parquet(f"{tmp_path}/fetch_attempts.parquet")
    assert attempts.count() == attempts.select("attempt_id").distinct().count() == len(list(_expected_requests(spark, folder, 4)))
    # Rows staged from the landing alone are all still there.
    assert landing.clean_approaches(spark, folder).exceptAll(whole).count() == 0
