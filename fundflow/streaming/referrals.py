"""Streaming upsert of invitation snapshots into a current referral state table.

The state table is split into hash buckets of ``referral_id``. A micro-batch rewrites only the
buckets it touches: for those, the stored rows and the batch's rows are reduced to the latest
``_ingested_at`` per referral (an older row never replaces a newer one) and written as a new
version of each touched bucket, recorded in a commit log after the write. Readers take the
latest committed version of every bucket. A replayed batch finds its commit and does nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundflow.operators.staging import current_rows
from fundflow.schemas import RAW_SCHEMAS
from fundflow.sources.workspace import join_path

BUCKETS = 64
COMMITS = "batch_id bigint, bucket int, path string"
REFERRAL_SCHEMA = RAW_SCHEMAS["referrals"]


def bucket_of(key: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _commits(spark: SparkSession, state_root: str) -> DataFrame:
    try:
        return spark.read.schema(COMMITS).parquet(join_path(state_root, "_commits"))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], COMMITS)
        raise


def _latest_versions(spark: SparkSession, state_root: str) -> dict[int, str]:
    rows = (_commits(spark, state_root).groupBy("bucket")
            .agg(F.max_by("path", "batch_id").alias("path")).collect())
    return {r["bucket"]: r["path"] for r in rows}


def merge_batch(batch: DataFrame, state_root: str, batch_id: int,
                buckets: int = BUCKETS) -> bool:
    """Upsert one batch of referral rows into the state; False if it was already merged."""
    spark = batch.sparkSession
    if not _commits(spark, state_root).filter(F.col("batch_id") == batch_id).isEmpty():
        return False
    rows = batch.select(*[f.name for f in REFERRAL_SCHEMA.fields]).withColumn(
        "__bucket", bucket_of("referral_id", buckets))
    touched = [r["__bucket"] for r in rows.select("__bucket").distinct().collect()]
    if not touched:
        return True
    latest = _latest_versions(spark, state_root)
    old_paths = [latest[b] for b in touched if b in latest]
    merged = rows
    if old_paths:
        old = spark.read.schema(REFERRAL_SCHEMA).parquet(*old_paths).withColumn(
            "__bucket", bucket_of("referral_id", buckets))
        merged = old.unionByName(rows)
    merged = current_rows(merged, "referral_id")
    out = join_path(state_root, "data", f"batch-{batch_id}-{uuid.uuid4().hex}")
    merged.write.partitionBy("__bucket").mode("errorifexists").parquet(out)
    commits = [(batch_id, b, join_path(out, f"__bucket={b}")) for b in touched]
    (spark.createDataFrame(commits, COMMITS).write.mode("append")
     .parquet(join_path(state_root, "_commits")))
    return True


def start_referral_merge(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                         state_root: str, available_now: bool = True,
                         max_files_per_trigger: int = 50) -> StreamingQuery:
    stream = (spark.readStream.schema(REFERRAL_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    writer = (stream.writeStream.foreachBatch(
        lambda df, batch_id: merge_batch(df, state_root, batch_id))
        .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_referral_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The current row of every referral merged so far, all nine delivered columns."""
    paths = list(_latest_versions(spark, state_root).values())
    if not paths:
        return spark.createDataFrame([], REFERRAL_SCHEMA)
    return spark.read.schema(REFERRAL_SCHEMA).parquet(*paths)
