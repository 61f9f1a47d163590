"""Raw deliveries: read each table with its declared schema, check it, land it unchanged.

A folder of raw tables holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.schemas import DOMAIN_KEYS, RAW_SCHEMAS
from fundflow.sources.workspace import join_path


class SchemaMismatch(ValueError):
    """A delivered file whose columns or types differ from the declared schema."""


def raw_path(root: str, table: str) -> str:
    return join_path(root, f"{table}.parquet")


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(delivered: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise SchemaMismatch unless every declared column is present with the declared type."""
    got = dict(_shape(delivered))
    problems = []
    for name, typ in _shape(declared):
        if name not in got:
            problems.append(f"missing column {name}")
        elif got[name] != typ:
            problems.append(f"column {name} is {got[name]}, declared {typ}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def read_raw(spark: SparkSession, root: str, table: str, strict: bool = True) -> DataFrame:
    """Read one delivered table with its declared schema.

    With ``strict`` the file's own schema (read from the Parquet footers, no data scan) must
    match the declared one; nothing is coerced.
    """
    declared = RAW_SCHEMAS[table]
    path = raw_path(root, table)
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, table)
    return spark.read.schema(declared).parquet(path)


def check_files(spark: SparkSession, root: str, table: str) -> None:
    """Raise SchemaMismatch unless every file of a delivery has the declared columns and types.

    Spark merges the schemas of all files on the executors, which fails where types differ. A
    column that a file lacks reads as NULL, so the files in which a column holds nothing else are
    looked at one by one. Columns that are not declared are left out of the raw layer.
    """
    declared, path = RAW_SCHEMAS[table], raw_path(root, table)
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    except (PySparkException, Py4JJavaError) as exc:
        if "CANNOT_MERGE" in str(exc):
            raise SchemaMismatch(f"{table}: files differ in the type of a column") from exc
        raise
    check_schema(merged, declared, table)
    fewest = F.least(*[F.count(c) for c in declared.names])
    unfilled = (spark.read.schema(declared).parquet(path)
                .groupBy(F.col("_metadata.file_path").alias("file")).agg(fewest.alias("fewest"))
                .filter("fewest = 0"))
    for row in unfilled.toLocalIterator():
        check_schema(spark.read.parquet(unquote(row["file"])).schema, declared, row["file"])


def read_raw_tables(spark: SparkSession, root: str, tables=None,
                    strict: bool = True) -> dict[str, DataFrame]:
    return {t: read_raw(spark, root, t, strict) for t in (tables or DOMAIN_KEYS)}


def land_raw(raw: dict[str, DataFrame], target_root: str) -> dict[str, str]:
    """Write every delivered table unchanged (all rows, repeats included) to the raw layer."""
    out = {}
    for name, df in raw.items():
        path = raw_path(target_root, name)
        df.write.mode("errorifexists").parquet(path)
        out[name] = path
    return out


def row_counts(tables: dict[str, DataFrame], name_col: str = "table_name") -> DataFrame:
    """One row per table: its name and row count, as one union of single-row aggregates."""
    parts = [df.agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(n).alias(name_col), "cnt")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_ingest(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Read the six domain tables strictly, land them in the raw layer, and count their rows.

    The counts are taken from the landed copies, so they describe what the raw layer holds.
    """
    for table in DOMAIN_KEYS:
        check_files(spark, source_root, table)
    raw = read_raw_tables(spark, source_root, DOMAIN_KEYS, strict=False)
    land_raw(raw, target_root)
    landed = {t: spark.read.schema(RAW_SCHEMAS[t]).parquet(raw_path(target_root, t))
              for t in DOMAIN_KEYS}
    return row_counts(landed)
