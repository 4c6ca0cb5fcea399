"""Writing tables: Parquet replacement, CSV export and the export manifest."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{fmt}/{name}"


def table_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Finished versions of a written table, oldest first.

    A version is a folder of its own.  Spark puts the success marker there in
    one step, after all files are in place, so a folder without it is a write
    that is under way or was stopped.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_path(root, name)}/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(str(marker.getPath().getParent()) for marker in found)


def _new_version(root: str, name: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    return f"{table_path(root, name)}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_part(df: DataFrame, root: str, name: str) -> None:
    """Leave files of a new version without finishing it, to try what readers do after a stopped write."""
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(_new_version(root, name))


def write_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write a new version of the table ``name`` under ``root`` and read it back.

    Readers see the version before until the new one is finished, and then
    the new one whole.  Earlier versions stay readable; they are left to the
    storage's own clean-up.
    """
    path = _new_version(root, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_written(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The latest finished version of a written table."""
    versions = table_versions(spark, root, name)
    if not versions:
        raise FileNotFoundError(f"no finished version of {name} under {root}")
    return spark.read.parquet(versions[-1])


def scan_staged(spark: SparkSession, root: str, view: str = "stg_approaches") -> DataFrame:
    """The written staged table as a relation, also registered as a view."""
    staged = read_written(spark, root, view)
    staged.createOrReplaceTempView(view)
    return staged


def register_views(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    """Register written tables as temporary views for ``spark.sql``.

    New marts can then be written as SQL over the warehouse, e.g.
    ``spark.sql("SELECT ... FROM fact_close_approach JOIN dim_date USING (date_key)")``.
    """
    frames = {}
    for name in names:
        frames[name] = read_written(spark, root, name)
        frames[name].createOrReplaceTempView(name)
    return frames


def new_export_folder(root: str) -> str:
    """A fresh folder for one export run.

    Each run exports into its own folder, so a CSV left by an earlier run
    can never sit beside a table that has since outgrown the CSV limit: the
    files of a folder always match its manifest, and nothing is deleted.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/export/run={stamp}-{uuid.uuid4().hex[:8]}"


def export_table(df: DataFrame, folder: str, name: str, csv_row_limit: int) -> tuple[int, list[str]]:
    """Write Parquet always and CSV when the row count is within the limit.

    The CSV of a small table is written as one file (it is bounded by the
    limit), comma-separated with a header; text is not trimmed and quotes
    inside quoted fields are doubled.
    """
    df.write.parquet(table_path(folder, name))
    written = df.sparkSession.read.parquet(table_path(folder, name))
    rows = written.count()
    formats = ["parquet"]
    if rows <= csv_row_limit:
        written.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(table_path(folder, name, "csv"))
        formats.append("csv")
    return rows, formats


def manifest_frame(spark: SparkSession, entries: list[tuple[str, int, list[str], list[str]]]) -> DataFrame:
    rows = sorted(entries)
    return spark.createDataFrame(
        rows, "table_name string, rows bigint, columns array<string>, formats array<string>"
    )


def write_json_report(spark: SparkSession, root: str, name: str, payload: dict) -> str:
    """Write a small JSON document (a report or manifest) as one text file."""
    path = f"{root.rstrip('/')}/reports/{name}"
    text = json.dumps(payload, default=str, sort_keys=True)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return path


def count_rows(df: DataFrame) -> int:
    return int(df.agg(F.count(F.lit(1))).first()[0])
