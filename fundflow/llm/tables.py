"""Reading corpus tables and keeping intermediate ones where every executor sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundflow.sources.workspace import join_path, new_work_folder


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(join_path(root, f"{name}.parquet"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """df written under the session's shared checkpoint folder and read back.

    This cuts the lineage and survives lost executors. The written sizes also let Spark choose
    the joins that follow.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
