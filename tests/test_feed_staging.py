"""Parsing, sanitizing, flattening and cleaning of hand-built feed pages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from perigee.functions.columns import redact_keys
from perigee.operators import staging
from perigee.sources import feed

# All bodies, keys and ids below are made up for the test.
FAKE_KEY = "FAKEKEY123"


def approach(date, full, kmh, km, lunar="10.5", body="Earth"):
    return {
        "close_approach_date": date,
        "close_approach_date_full": full,
        "relative_velocity": {"kilometers_per_second": "1.0", "kilometers_per_hour": kmh},
        "miss_distance": {"astronomical": "0.01", "lunar": lunar, "kilometers": km},
        "orbiting_body": body,
    }


def listing(oid, approaches, hazardous=True, mag=22.1, lo=10.0, hi=30.0, **extra):
    item = {
        "links": {"self": f"https://example.invalid/neo/{oid}?api_key={FAKE_KEY}"},
        "id": oid,
        "neo_reference_id": oid,
        "name": f"({oid})",
        "nasa_jpl_url": f"https://example.invalid/lookup?sstr={oid}&api_key={FAKE_KEY}",
        "absolute_magnitude_h": mag,
        "estimated_diameter": {"meters": {"estimated_diameter_min": lo, "estimated_diameter_max": hi}},
        "is_potentially_hazardous_asteroid": hazardous,
        "is_sentry_object": False,
    }
    if approaches is not None:
        item["close_approach_data"] = approaches
    item.update(extra)
    return item


def page_body(days):
    return json.dumps(
        {
            "links": {"self": f"https://example.invalid/feed?api_key={FAKE_KEY}&page=0"},
            "element_count": sum(len(v) for v in days.values()),
            "near_earth_objects": days,
        }
    )


GOOD = page_body(
    {
        "2024-01-02": [
            listing("1", [approach("2024-01-02", "2024-Jan-02 10:00", "50000.5", "1000000.0")]),
            listing("2", None),
            listing(
                "3",
                [
                    approach("2024-01-02", "2024-Jan-02 11:00", "n/a", "2000000.0"),
                    approach("2024-02-30", "2024-Feb-30 11:00", "60000", "3000000.0"),
                ],
                hazardous="true",
                mag="NaN",
            ),
        ],
        "2024-01-01": [listing("4", [approach("", "2024-Jan-01 09:00", "70000", "4000000.0")], hi=None)],
    }
)

PAGES = [
    (1, 11, "2024-01-01", "2024-01-07", 0, 1, dt.datetime(2024, 7, 1, 1, 0), GOOD),
    (1, 11, "2024-01-01", "2024-01-07", 0, 1, dt.datetime(2024, 7, 1, 1, 0), GOOD),
    (2, 12, "2024-01-01", "2024-01-07", 0, 1, dt.datetime(2024, 7, 1, 1, 1), GOOD[: len(GOOD) // 2]),
    (3, 13, "2024-01-01", "2024-01-07", 0, 1, dt.datetime(2024, 7, 1, 1, 2), "<html><body>502</body></html>"),
    (4, 14, "2024-01-01", "2024-01-07", 0, 1, dt.datetime(2024, 7, 1, 1, 3), '{"near_earth_objects": [1, 2]}'),
    (5, 15, "2024-01-01", "2024-01-07", 0, 1, dt.datetime(2024, 7, 1, 1, 4), ""),
]

SCHEMA = (
    "page_id bigint, attempt_id bigint, start_date string, end_date string, page int, page_count int,"
    " fetched_at timestamp, body string"
)


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(PAGES, SCHEMA)


def test_raw_feed_counts_readable_pages_once(pages):
    rows = {r["page_id"]: r for r in feed.read_raw_feed(pages).collect()}
    assert set(rows) == {1}
    assert (rows[1]["element_count"], rows[1]["day_count"], rows[1]["listing_count"], rows[1]["approach_count"]) == (
        4,
        2,
        4,
        4,
    )


def test_quarantine_reasons(pages):
    got = {r["page_id"]: (r["reason"], r["body_chars"]) for r in feed.quarantine_pages(pages).collect()}
    assert got[2][0] == "not_json"
    assert got[3][0] == "not_json"
    assert got[4][0] == "no_objects"
    assert got[5] == ("not_json", 0)
    assert 1 not in got


def test_flatten_positions_types_and_redaction(pages):
    flat = staging.flatten_feed(pages).orderBy(*staging.POSITION).collect()
    assert len(flat) == 5
    keys = [(r["day_pos"], r["listing_pos"], r["approach_pos"]) for r in flat]
    assert keys == [(0, 0, 0), (0, 1, 0), (0, 2, 0), (0, 2, 1), (1, 0, 0)]
    by_id = {(r["neo_id"], r["approach_pos"]): r for r in flat}
    no_list = by_id[("2", 0)]
    assert no_list["close_approach_date"] == dt.date(2024, 1, 2)
    assert no_list["miss_distance_km"] is None
    bad = by_id[("3", 0)]
    assert bad["relative_velocity_kmh"] is None
    assert bad["absolute_magnitude_h"] is None
    assert bad["is_potentially_hazardous"] is False
    assert by_id[("3", 1)]["close_approach_date"] is None
    empty_date = by_id[("4", 0)]
    assert empty_date["close_approach_date"] == dt.date(2024, 1, 1)
    assert empty_date["est_diameter_mean_m"] == 10.0
    assert all(FAKE_KEY not in (r["nasa_jpl_url"] or "") for r in flat)
    assert "api_key=REDACTED" in by_id[("1", 0)]["nasa_jpl_url"]


def test_filter_and_rejects_partition_the_flat_rows(pages):
    flat = staging.flatten_feed(pages)
    kept = staging.filter_approaches(flat)
    rejected = {(r["neo_id"], r["approach_pos"]): r["reason"] for r in staging.cleaning_rejects(flat).collect()}
    assert kept.count() + len(rejected) == flat.count()
    assert rejected == {("2", 0): "no_miss_km", ("3", 0): "no_velocity", ("3", 1): "no_date"}


def test_window_edges_and_lunar_limit(spark):
    rows = [
        (1, dt.datetime(2024, 1, 1), 0, 0, 0, "a", dt.date(2024, 1, 1), 200.0),
        (1, dt.datetime(2024, 1, 1), 0, 1, 0, "b", dt.date(2024, 7, 1), 1.0),
        (1, dt.datetime(2024, 1, 1), 0, 2, 0, "c", dt.date(2024, 6, 30), None),
        (1, dt.datetime(2024, 1, 1), 0, 3, 0, "d", dt.date(2024, 6, 30), 200.5),
    ]
    df = spark.createDataFrame(
        rows, "page_id bigint, fetched_at timestamp, day_pos int, listing_pos int, approach_pos int, neo_id string,"
        " close_approach_date date, miss_distance_lunar double"
    ).select(
        "*",
        F.lit(1.0).alias("est_diameter_mean_m"),
        F.lit(1.0).alias("miss_distance_km"),
        F.lit(1.0).alias("relative_velocity_kmh"),
    )
    assert [r["neo_id"] for r in staging.filter_approaches(df).collect()] == ["a"]
    reasons = {r["neo_id"]: r["reason"] for r in staging.cleaning_rejects(df).collect()}
    assert reasons == {"b": "outside_window", "c": "no_lunar", "d": "too_far"}


def _dup_rows(spark):
    base = (None, "2024-Jan-01 00:00", 5.0)
    rows = [
        (dt.datetime(2024, 7, 2), 9, 0, 0, 0, "late", *base),
        (dt.datetime(2024, 7, 1), 8, 0, 0, 0, "early", *base),
        (dt.datetime(2024, 7, 1), 8, 0, 1, 0, "other", "x", "2024-Jan-01 00:00", 5.0),
    ]
    return spark.createDataFrame(
        rows,
        "fetched_at timestamp, page_id bigint, day_pos int, listing_pos int, approach_pos int, tag string,"
        " neo_id string, approach_datetime string, miss_distance_km double",
    )


def test_first_in_feed_order_keeps_earliest_and_groups_nulls(spark):
    df = _dup_rows(spark)
    kept = {r["neo_id"]: r["tag"] for r in staging.first_in_feed_order(df).collect()}
    assert kept == {None: "early", "x": "other"}
    spread = staging.first_in_feed_order(df.repartition(3)).collect()
    assert {r["neo_id"]: r["tag"] for r in spread} == kept


def test_duplicate_conflicts_counts_versions(spark):
    df = _dup_rows(spark)
    for c in staging.STAGED_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    df = df.withColumn("name", F.col("tag"))
    out = staging.duplicate_conflicts(df).collect()
    assert len(out) == 1
    assert (out[0]["copies"], out[0]["versions"], out[0]["first_page_id"]) == (2, 2, 8)
    assert out[0]["last_fetched_at"] == dt.datetime(2024, 7, 2)


def test_sanitize_removes_links_and_redacts(pages):
    rows = {r["page_id"]: r for r in feed.sanitize_payloads(pages).collect()}
    good = rows[1]
    assert good["links_removed"] == 5
    assert good["keys_redacted"] == 4
    assert "links" not in json.loads(good["body_clean"])
    assert FAKE_KEY not in good["body_clean"]
    again = feed._sanitize_text(good["body_clean"])
    assert json.loads(again[0]) == json.loads(good["body_clean"]) and again[1] == 0
    assert rows[3]["body_clean"] == PAGES[3][7]


def test_sanitize_plain_text_redaction():
    text, links, keys = feed._sanitize_text('oops ?api_key=abc&z=1 "api_key=" done')
    assert text == 'oops ?api_key=REDACTED&z=1 "api_key=REDACTED" done'
    assert (links, keys) == (0, 2)


def test_sanitize_landed_pages(spark, data_root):
    import os
    import re

    folder = os.path.join(data_root, "sf0.001")
    raw = {r["page_id"]: r["body"] for r in spark.read.parquet(f"{folder}/feed_pages.parquet").collect()}
    out = feed.sanitize_payloads(spark.read.parquet(f"{folder}/feed_pages.parquet")).collect()
    assert len(out) == len(raw)
    for r in out:
        body = raw[r["page_id"]]
        try:
            json.loads(body)
            valid = True
        except ValueError:
            valid = False
        if valid:
            assert r["links_removed"] == body.count('"links":')
            assert '"links"' not in r["body_clean"]
        assert re.search(r"api_key=(?!REDACTED)", r["body_clean"]) is None
        again, links, keys = feed._sanitize_text(r["body_clean"])
        assert (links, keys) == (0, sum(1 for _ in re.finditer("api_key=", r["body_clean"])))
        assert (json.loads(again) == json.loads(r["body_clean"])) if valid else again == r["body_clean"]


def _one_page_each(spark, bodies):
    at = dt.datetime(2024, 7, 1)
    return spark.createDataFrame([(i, i, "2024-01-01", "2024-01-07", 0, 1, at, b) for i, b in enumerate(bodies)], SCHEMA)


def test_only_valid_json_is_readable(spark):
    # Deliberately damaged bodies, made up for the test.
    damaged = [
        GOOD.replace('"', "'"),
        GOOD.replace("22.1", "NaN"),
        GOOD + GOOD,
        GOOD + " done}",
        GOOD + ', "more": {}',
        GOOD + '} {"a": 1}',
        GOOD.replace("(1)", "(\t1)"),
    ]
    pages = _one_page_each(spark, [*damaged, GOOD + " \n", "[1, 2]", "17"])
    reasons = {r["page_id"]: r["reason"] for r in feed.quarantine_pages(pages).collect()}
    assert reasons == {**dict.fromkeys(range(7), "not_json"), 8: "no_objects", 9: "no_objects"}
    assert [r["page_id"] for r in feed.read_raw_feed(pages).collect()] == [7]


def test_a_bad_element_spoils_only_itself(spark):
    good = approach("2024-01-02", "2024-Jan-02 10:00", "50000.5", "1000000.0")
    day = [listing("1", [good, "oops", good, 7]), "stray", listing("2", [good])]
    body = json.dumps({"near_earth_objects": {"2024-01-02": day, "2024-01-03": None}})
    pages = _one_page_each(spark, [body])
    rows = staging.flatten_feed(pages).orderBy(*staging.POSITION).collect()
    assert [(r["listing_pos"], r["approach_pos"], r["miss_distance_km"]) for r in rows] == [
        (0, 0, 1e6), (0, 1, None), (0, 2, 1e6), (0, 3, None), (1, 0, None), (2, 0, 1e6),
    ]
    counts = feed.read_raw_feed(pages).first()
    assert (counts["day_count"], counts["listing_count"], counts["approach_count"]) == (2, 3, 5)


def test_each_listing_of_a_spoiled_page_is_parsed_once(spark):
    plan = feed.parse_pages(_one_page_each(spark, ["{}"])).select("days")._jdf.queryExecution().optimizedPlan().toString()
    # The page twice (values, syntax), its days as text, a day, a listing and an approach.
    assert plan.count("from_json(") == 6


def test_only_api_keys_are_redacted(spark):
    texts = [None, "", "api_ke=1 API_KEY=2", f"a?api_key={FAKE_KEY}&b=1 api_key=", "api_key"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(redact_keys("t")).collect()
    assert [r[0] for r in found] == [None, "", "api_ke=1 API_KEY=2", "a?api_key=REDACTED&b=1 api_key=REDACTED", "api_key"]


def test_a_day_written_twice_counts_twice(spark):
    day = json.dumps([listing("1", None)])
    body = f'{{"near_earth_objects": {{"2024-01-02": {day}, "2024-01-02": {day}}}}}'
    assert feed.read_raw_feed(_one_page_each(spark, [body])).first()["listing_count"] == 2


def test_sanitizing_keeps_values_as_written(spark):
    # Made-up body with half a surrogate pair, a huge number, many digits and a repeated name.
    body = r'{"a":"\ud83d","b":1e400,"c":0.12345678901234567890,"links":{"links":1},"d":1,"d":2,"e":"api_key=x\"y"}'
    row = feed.sanitize_payloads(_one_page_each(spark, [body])).first()
    assert row["body_clean"] == body.replace('"links":{"links":1},', "").replace("api_key=x", "api_key=REDACTED")
    assert (row["links_removed"], row["keys_redacted"]) == (1, 1)
    deep = "[" * 100_000 + "]" * 100_000
    assert feed._sanitize_text(deep) == (deep, 0, 0)
    assert feed._sanitize_text('{"links": NaN}') == ('{"links": NaN}', 0, 0)


def test_a_link_block_between_days_is_no_day(spark):
    days = {"2024-01-02": [listing("1", [approach("2024-01-02", "2024-Jan-02 10:00", "5", "6")])], "2024-01-03": [listing("2", None)]}
    for links in ({"next": "made-up"}, [listing("9", None)]):
        body = json.dumps({"near_earth_objects": {"links": links, **days}})
        page = spark.createDataFrame([(1, dt.datetime(2024, 7, 1), body)], "page_id bigint, fetched_at timestamp_ntz, body string")
        rows = staging.flatten_feed(page).select("neo_id", "day_pos").collect()
        assert sorted(map(tuple, rows)) == [("1", 0), ("2", 1)]
        entries = feed.summarized(feed.parse_pages(page)).select("entries").first()[0]
        assert entries == 2


@pytest.mark.parametrize("depth", [1_200, 4_000])
def test_links_go_at_any_depth(depth):
    text = '{"a":' * depth + '{"links":{"x":1},"b":[2]}' + "}" * depth
    assert feed._sanitize_text(text) == ('{"a":' * depth + '{"b":[2]}' + "}" * depth, 1, 0)


def test_numbers_are_converted_before_rows_are_filtered(spark):
    """A filter with its own copies of the conversions is too long to be compiled."""
    pages = spark.createDataFrame([(1, dt.datetime(2024, 7, 1), GOOD)], "page_id long, fetched_at timestamp_ntz, body string")
    plan = staging.staged_with_order(pages)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.split("\n") if line.strip(" +-:").startswith("Filter")]
    assert filters and not [line for line in filters if "RLIKE" in line]


def test_first_landing_of_a_key_wins(spark):
    """Missing ids are one key, and so are distances of 0.0 and -0.0."""
    rows = [(None, "t", -0.0, 2, "b"), (None, "t", 0.0, 1, "a"), ("1", "t", -0.0, 3, "c"), ("1", None, 5.0, 4, "d"), ("1", None, 5.0, 5, "e")]
    frame = spark.createDataFrame(rows, "neo_id string, approach_datetime string, miss_distance_km double, page_id long, name string")
    positions = {c: F.lit(0) for c in staging.FEED_ORDER if c != "page_id"}
    kept = staging.first_in_feed_order(frame.withColumns(positions), keep_order=False).collect()
    assert sorted(map(str, map(tuple, kept))) == ["('1', 't', 0.0, 'c')", "('1', None, 5.0, 'd')", "(None, 't', 0.0, 'a')"]


def test_only_documents_with_keys_are_rewritten(monkeypatch):
    """Links go while a body is parsed; strings are looked at only where a key is left. Bodies and keys are made up."""
    seen = []
    monkeypatch.setattr(feed, "_API_KEY", type("Pattern", (), {"subn": lambda self, new, text: (seen.append(text), (text, 0))[1]})())
    nested = '{"a":[{"links":{"links":{"links":1},"u":"api_key=FAKE"},"b":1.50,"b":2}],"links":[{"links":0}]}'
    assert feed._sanitize_text(nested) == ('{"a":[{"b":1.50,"b":2}]}', 2, 0) and not seen
    feed._sanitize_text('{"a":"api_key=FAKE","b":"c"}')
    assert seen == ["api_key=FAKE", "c"]
