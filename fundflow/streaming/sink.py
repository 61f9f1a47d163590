"""An exactly-once batch sink on plain Parquet for ``foreachBatch``.

Each micro-batch writes into a folder of its own attempt and then appends a commit row
(batch id, folder). A batch replayed after a restart finds its commit row and writes nothing,
and a batch stopped before its commit leaves a folder that no reader ever lists, so the
stored table never holds a row twice or a row of a failed attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.sources.workspace import join_path

COMMITS = "batch_id bigint, path string"


def committed(spark: SparkSession, table_root: str) -> DataFrame:
    try:
        return spark.read.schema(COMMITS).parquet(join_path(table_root, "_commits"))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], COMMITS)
        raise


def is_committed(spark: SparkSession, table_root: str, batch_id: int) -> bool:
    return not committed(spark, table_root).filter(F.col("batch_id") == batch_id).isEmpty()


def commit_batch(df: DataFrame, table_root: str, batch_id: int) -> bool:
    """Write df as batch batch_id of the table once; False if that batch was already stored."""
    spark = df.sparkSession
    if is_committed(spark, table_root, batch_id):
        return False
    path = join_path(table_root, "data", f"batch-{batch_id}-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(path)
    (spark.createDataFrame([(batch_id, path)], COMMITS)
     .write.mode("append").parquet(join_path(table_root, "_commits")))
    return True


def read_table(spark: SparkSession, table_root: str, schema) -> DataFrame:
    """Every committed batch of the table (the first commit of a batch id wins)."""
    rows = committed(spark, table_root).groupBy("batch_id").agg(F.min("path").alias("path")) \
        .collect()
    paths = [r["path"] for r in rows]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
