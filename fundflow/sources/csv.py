"""CSV import and export with a header, NULL as an empty field and quotes doubled.

Text payloads carry JSON with quotes and commas, so quotes are escaped by doubling them (the
usual CSV convention) rather than with a backslash, and files are read back with the declared
schema. Timestamps are written with microseconds and an explicit offset, so they read back
unchanged whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.schemas import DOMAIN_KEYS, RAW_SCHEMAS
from fundflow.sources.raw import raw_path
from fundflow.sources.workspace import join_path

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "encoding": "UTF-8",
    # Blanks around a value are part of it.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


# About how many bytes of CSV go into one file. A file is read by one task, as quoted values may span lines.
FILE_BYTES = 64 << 20


def csv_export(df: DataFrame, path: str, file_bytes: int = FILE_BYTES) -> bool:
    """Write df as CSV files with a header under path (which must not exist yet).

    Files hold about file_bytes each, by the average length of a row. An empty table writes nothing and returns
    False.
    """
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema.fields if f.dataType == T.StringType()]
    # Other values take up to 32 bytes, quotes and separators included.
    width = sum(texts, F.lit(32 * len(df.columns))).cast("long")
    rows, size = df.agg(F.count(F.lit(1)), F.sum(width)).first()
    if not rows:
        return False
    (df.write.options(**CSV_OPTIONS).option("maxRecordsPerFile", max(1, file_bytes * rows // size))
     .mode("errorifexists").csv(path))
    return True


def csv_read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files written by csv_export (or delivered the same way) with a declared schema.

    Quoted fields may span lines. A file whose header differs from the schema, or a value that does
    not fit its type, fails the read instead of becoming NULL.
    A path with nothing written (an empty table's export) reads as no rows.
    """
    try:
        return (spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("enforceSchema", "false")
                .option("mode", "FAILFAST").schema(schema).csv(path))
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def csv_ingest(spark: SparkSession, path: str, schema: T.StructType,
               ingested_at=None) -> DataFrame:
    """Read a delivered CSV with its declared schema and stamp the load time on every row.

    Pass ingested_at so every table of one load shares one value; by default it is the
    query's current timestamp.
    """
    df = csv_read(spark, path, T.StructType([f for f in schema.fields
                                             if f.name != "_ingested_at"]))
    stamp = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return df.withColumn("_ingested_at", stamp)


def column_profile(df: DataFrame, name: str) -> DataFrame:
    """One row per column: rows, NULLs, distinct values, and code points in all its texts.

    Each column is counted by its values on its own, so a task holds the values of one column at a time.
    """
    out = None
    for f in df.schema.fields:
        value, n = F.col("value"), F.col("n")
        length = F.coalesce(F.sum(F.length(value).cast("long") * n), F.lit(0)) if f.dataType == T.StringType() else F.lit(None)
        part = df.groupBy(F.col(f.name).alias("value")).agg(F.count(F.lit(1)).alias("n")).agg(
            F.coalesce(F.sum(n), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(value.isNull(), n)), F.lit(0)).alias("null_count"),
            F.count(value).alias("distinct_count"), length.cast("long").alias("text_length"))
        part = part.select(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), "*")
        out = part if out is None else out.union(part)
    return out


def load_csv_tables(spark: SparkSession, source_root: str, target_root: str, ingested_at) -> DataFrame:
    """Load the domain tables from CSV deliveries into the raw layer, and profile what it then holds.

    source_root has a folder or file NAME.csv for each table, without a load time. All rows, repeated
    ones included, get the one load time ingested_at. A failing table stops the load.
    """
    out = None
    for name in DOMAIN_KEYS:
        loaded = csv_ingest(spark, join_path(source_root, f"{name}.csv"), RAW_SCHEMAS[name], ingested_at)
        path = raw_path(target_root, name)
        loaded.write.mode("errorifexists").parquet(path)
        profile = column_profile(spark.read.schema(RAW_SCHEMAS[name]).parquet(path), name)
        out = profile if out is None else out.unionByName(profile)
    return out
