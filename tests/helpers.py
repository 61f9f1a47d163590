"""Builders of small raw tables for tests: missing columns are NULL, times are text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fundflow.schemas import RAW_SCHEMAS

LOADED = dt.datetime(2024, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def ts(text: str) -> dt.datetime:
    """A zoneless timestamp from 'YYYY-MM-DD HH:MM[:SS]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt)


def raw(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[table]
    names = [f.name for f in schema.fields]
    data = []
    for r in rows:
        r = dict(r)
        if "_ingested_at" in names:
            r.setdefault("_ingested_at", LOADED)
        data.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(data, schema)


def sorted_rows(df: DataFrame) -> list[tuple]:
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted((tuple(r) for r in df.collect()), key=key)
