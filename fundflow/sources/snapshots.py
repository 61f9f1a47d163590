"""Published snapshots on plain Parquet: write, audit, publish, resolve.

Layout under a warehouse root (any storage Spark can write to)::

    runs/<run_id>/<attempt>/<table>/   one folder per table written by one attempt of a run
    _commits/                          append-only: run_id, table_name, path, committed_at
    releases/                          append-only: run_id, release_seq, released_at

A table becomes part of a run only when its commit row is appended, after its files are
complete (the tables of one step are written side by side and committed together), so a
stopped attempt leaves no half-written table behind and a resumed run never
mixes rows of two attempts. A run becomes current only when its release row is appended,
after every check passed; the release row is the last thing a run writes. Nothing is ever
overwritten or deleted, so readers of the previous snapshot are never disturbed. One writer
per warehouse root is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.sources.workspace import join_path

COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("committed_at", T.TimestampType())])
RELEASE_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("release_seq", T.LongType()),
    T.StructField("released_at", T.TimestampType())])


class NothingPublished(RuntimeError):
    """No run has been published under this warehouse root."""


class AlreadyReleased(RuntimeError):
    """The run already has a release row; a run is published at most once."""


def _read_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def commits(spark: SparkSession, root: str) -> DataFrame:
    return _read_log(spark, join_path(root, "_commits"), COMMIT_SCHEMA)


def release_log(spark: SparkSession, root: str) -> DataFrame:
    """run_id, release_seq and is_current (true only for the latest release)."""
    rel = _read_log(spark, join_path(root, "releases"), RELEASE_SCHEMA)
    latest = Window.orderBy(F.desc("release_seq"))
    return rel.select("run_id", "release_seq",
                      (F.row_number().over(latest) == 1).alias("is_current"))


def new_attempt_path(root: str, run_id: str) -> str:
    return join_path(root, "runs", run_id, f"attempt-{uuid.uuid4().hex}")


def committed_tables(spark: SparkSession, root: str, run_id: str) -> dict[str, str]:
    """table name -> path of every table committed for the run (first commit wins)."""
    rows = (commits(spark, root).filter(F.col("run_id") == run_id)
            .orderBy("committed_at").collect())
    out: dict[str, str] = {}
    for r in rows:
        out.setdefault(r["table_name"], r["path"])
    return out


def write_table(attempt: str, name: str, df: DataFrame) -> str:
    """Write one table into the attempt's own folder; it is not part of the run until
    committed. Every run keeps full copies of its tables, so they are packed with zstd."""
    path = join_path(attempt, name)
    df.write.option("compression", "zstd").mode("errorifexists").parquet(path)
    return path


def commit_tables(spark: SparkSession, root: str, run_id: str, paths: dict[str, str]) -> None:
    """Append one commit row per written table (one small append for all of them)."""
    if not paths:
        return
    rows = [(run_id, name, path) for name, path in paths.items()]
    (spark.createDataFrame(rows, "run_id string, table_name string, path string")
     .withColumn("committed_at", F.current_timestamp())
     .write.mode("append").parquet(join_path(root, "_commits")))


def write_tables(spark: SparkSession, root: str, run_id: str, attempt: str,
                 tables: dict[str, DataFrame], parallelism: int = 6) -> dict[str, str]:
    """Write independent tables concurrently (Spark runs the jobs side by side), then commit
    them together; returns name -> path."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
        futures = {n: pool.submit(write_table, attempt, n, df) for n, df in tables.items()}
        paths = {n: f.result() for n, f in futures.items()}
    commit_tables(spark, root, run_id, paths)
    return paths


def is_released(spark: SparkSession, root: str, run_id: str) -> bool:
    return not release_log(spark, root).filter(F.col("run_id") == run_id).isEmpty()


def append_release(spark: SparkSession, root: str, run_id: str) -> int:
    """Append the release row that makes run_id current; refuses a run already released."""
    if is_released(spark, root, run_id):
        raise AlreadyReleased(run_id)
    last = release_log(spark, root).agg(F.max("release_seq")).first()[0] or 0
    seq = int(last) + 1
    (spark.createDataFrame([(run_id, seq)], "run_id string, release_seq bigint")
     .withColumn("released_at", F.current_timestamp())
     .write.mode("append").parquet(join_path(root, "releases")))
    return seq


def current_run(spark: SparkSession, root: str) -> str:
    row = release_log(spark, root).filter("is_current").first()
    if row is None:
        raise NothingPublished(root)
    return row["run_id"]


def query_published(spark: SparkSession, root: str, sql: str,
                    args: dict | None = None) -> DataFrame:
    """Run read-only SQL on the current snapshot, its tables registered under their names.

    The current run is resolved once, so every table the query reads comes from the same
    snapshot even if a newer run is published meanwhile. Parameters are bound, not formatted
    into the text. The text is read as a subquery, so a statement that is not a query is refused.
    """
    run_id = current_run(spark, root)
    for name, path in committed_tables(spark, root, run_id).items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM (\n{sql.strip().rstrip(';')}\n)", args=args or {})
