"""Reading the landing tables and resolving where jobs write their output."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Named so that tables hardly have such a column of their own.
ROW_KEY = "perigee_row_key"
LANDING_TABLES = ("ingest_runs", "fetch_attempts", "feed_pages")

_OUTPUT_CONF = "spark.perigee.output.dir"
_SPREAD_CONF = "spark.perigee.scan.partitions"

# Folders written by materialize inside the current temporary_tables block.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever storage the path names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def content_mark(table: DataFrame) -> str:
    """A name for what a table read from files holds now: it changes when files come, go or are rewritten."""
    jvm, hadoop = table.sparkSession.sparkContext._jvm, table.sparkSession.sparkContext._jsc.hadoopConfiguration()
    folders: dict[str, list] = {}
    for name in table.inputFiles():
        folders.setdefault(name.rpartition("/")[0], []).append(name)
    found = hashlib.sha256()
    for folder, names in sorted(folders.items()):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(folder))
        wanted = {name.rpartition("/")[2] for name in names}
        for status in path.getFileSystem(hadoop).listStatus(path):
            if status.getPath().toUri().getRawPath().rpartition("/")[2] in wanted:
                found.update(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}\n".encode())
    return found.hexdigest()[:24]


def spread_rows(df: DataFrame, key: str) -> DataFrame:
    """Deal rows out by ``key`` before CPU-heavy work, when ``spark.perigee.scan.partitions`` says over how many tasks.

    Unset, rows are worked on where they are read, without a shuffle.  The
    setting is for tables so small that their few files keep only a few
    cores busy.
    """
    wanted = df.sparkSession.conf.get(_SPREAD_CONF, None)
    return df.repartition(int(wanted), key) if wanted else df


def feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed pages."""
    return spread_rows(read_table(spark, data_dir, "feed_pages"), "page_id")


def fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_attempts")


def ingest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_runs")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, choosing one only when unset.

    On a cluster the folder must be shared storage named by the user in
    ``spark.checkpoint.dir``; a fresh scratch folder is chosen only for a
    local session, where the machine's disk is the shared disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="perigee-checkpoint-"))
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.perigee.output.dir`` when set; otherwise a ``tables`` folder beside the
    session's checkpoints, which on a cluster is shared storage.
    """
    configured = spark.conf.get(_OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{root}/perigee-tables"
    spark.conf.set(_OUTPUT_CONF, path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, but computes the plan only
    once (a reliable RDD checkpoint of an uncached plan recomputes it to
    write the files) and stores columns compressed.  Every call writes a
    fresh folder, so concurrent jobs never share one.
    """
    spark = df.sparkSession
    root = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{root}/tables/{label}-{uuid.uuid4().hex}"
    made = _temporary.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``perigee_row_key``, a number that no other row has. Only once written does a row keep its number."""
    return docs.withColumn(ROW_KEY, F.monotonically_increasing_id())


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove, when the block ends, every table that :func:`materialize` wrote within it.

    For jobs whose result no longer reads them.  An inner block leaves its
    tables to the outer one, whose later steps may still need them.
    """
    if _temporary.get() is not None:
        yield
        return
    made: list[str] = []
    token = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(token)
        hadoop = spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(hadoop).delete(folder, True)
