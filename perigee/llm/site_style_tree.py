"""Extract the main text of web pages with the help of a site style tree.

The element trees of all different pages of a host are merged by branch.  A branch
whose looks and texts hardly vary over the pages belongs to the site's
frame; one that varies carries content.  The importance of a branch is the
entropy of its presentation and of its content, and branches of low
importance are removed from every page of the host.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.page_blocks import page_blocks
from perigee.sources.tables import materialize, read_table

#: A branch is judged once it was seen this often; below, its variety says little.
LEAST_SEEN = 20
#: Different pages a branch must stand on to belong to the frame.
LEAST_PAGES = 5
#: Importance, relative to the host's most important branch, below which a branch is removed.
LEAST_IMPORTANCE = 0.2
CONTENT_WEIGHT = 0.9

_BLOCK = pa.struct([("part", pa.int8()), ("branch", pa.string()), ("look", pa.string()), ("text", pa.string())])


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = pa.array([[b._asdict() for b in page_blocks(h.as_py())] for h in batch.column(2)], pa.list_(_BLOCK))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), blocks], ["page_id", "url", "blocks"])


def _entropy(counts: DataFrame, kind: str) -> DataFrame:
    """Entropy of what stands in a branch, 0 if always the same and 1 if always different or seen once."""
    seen, spread = F.sum("n"), F.sum(F.col("n") * F.log("n"))
    varied = F.coalesce(F.try_divide(F.log(seen) - spread / seen, F.log(seen)), F.lit(1.0))
    return counts.groupBy("host", "branch").agg(seen.alias(f"seen_{kind}"), varied.alias(kind))


def branch_importance(parsed: DataFrame) -> DataFrame:
    """The style tree of each host: ``host, branch, seen, pages, importance``.

    Copies of a page count once, whatever stands aside in them.
    """
    inner = parsed.select("host", F.filter("blocks", lambda b: b.part > 0).alias("blocks"))
    nodes = inner.select("host", F.xxhash64("blocks").alias("page"), F.posexplode("blocks").alias("place", "b"))
    nodes = nodes.select("host", "page", "place", "b.branch", "b.look", F.xxhash64("b.text").alias("content")).distinct()
    nodes = nodes.groupBy("host", "branch", "look", "content", "page").agg(F.count(F.lit(1)).alias("n"))
    nodes = materialize(nodes, "style-tree")
    pages = nodes.select("host", "branch", "page").distinct().groupBy("host", "branch").agg(F.count(F.lit(1)).alias("pages"))
    content = _entropy(nodes.groupBy("host", "branch", "content").agg(F.sum("n").alias("n")), "texts")
    looks = _entropy(nodes.groupBy("host", "branch", "look").agg(F.sum("n").alias("n")), "looks")
    importance = CONTENT_WEIGHT * F.col("texts") + (1 - CONTENT_WEIGHT) * F.col("looks")
    return content.join(looks, ["host", "branch"]).join(pages, ["host", "branch"]).select(
        "host", "branch", F.col("seen_texts").alias("seen"), "pages", importance.alias("importance")
    )


def _host(url: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def main_text(pages: DataFrame) -> DataFrame:
    """The article of each page, without the site's frame.

    Reads ``page_id, url, html``; returns one row per input row: ``page_id,
    url, text`` (blocks in page order, joined by an empty line) and
    ``n_chars``.  A page with an article or main element gives only what
    stands in it; menus, headers, footers, adverts, forms, notices and
    reader comments are left out everywhere.

    Null or empty html gives an empty text.  Pages without a readable host
    form one site.  Repeated rows are extracted each.  An empty table gives
    an empty result.  Other columns are ignored.
    """
    parsed = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")).mapInArrow(
        _parse, "page_id long, url string, blocks array<struct<part:byte,branch:string,look:string,text:string>>"
    )
    parsed = materialize(parsed.withColumn("host", _host("url")), "page-blocks")
    tree = materialize(branch_importance(parsed), "style-tree-importance")
    best = tree.groupBy("host").agg(F.max("importance").alias("best"))
    frame = (
        tree.join(best, "host")
        .where((F.col("seen") >= LEAST_SEEN) & (F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE * F.col("best")))
        .groupBy("host")
        .agg(F.collect_set("branch").alias("frame"))
    )
    frame = materialize(frame, "site-frames")
    part = F.array_max(F.transform("blocks", lambda b: b.part))
    kept = F.filter("blocks", lambda b: (b.part == part) & (b.part > 0) & ~F.coalesce(F.array_contains("frame", b.branch), F.lit(False)))
    text = F.array_join(F.transform(kept, lambda b: b.text), "\n\n")
    out = parsed.join(frame, "host", "left").select("page_id", "url", F.coalesce(text, F.lit("")).alias("text"))
    return out.withColumn("n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all pages."""
    return main_text(read_table(spark, data_dir, "pages"))
