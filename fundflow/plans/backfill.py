"""Replacing a past range of purchase days in the stored purchase fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.operators.marts import FCT_PURCHASE_SQL
from fundflow.plans.incremental import INCREMENTAL_REFRESH_LOOKBACK_SQL, marts_fct_schema
from fundflow.sources.stored import StoredTable


def purchase_days(spark: SparkSession, root: str) -> StoredTable:
    """The purchase fact stored under root, with files of its own for every purchase day."""
    return StoredTable(spark, root, marts_fct_schema(), part_by="purchase_date")


def backfill(stored: StoredTable, fact: DataFrame, first_day: dt.date, last_day: dt.date) -> int:
    """Replace all days from first_day to last_day by the fact's rows of those days.

    A day without rows in the fact is emptied. The days switch together, so a run that stops midway
    changes none of them, and readers never see a range half replaced. Other days keep their files. Returns the
    number of files taken out.
    """
    files = stored.files(lambda e: str(first_day) <= e.part <= str(last_day))
    stored.replace(files, fact.filter(F.col("purchase_date").between(F.lit(first_day), F.lit(last_day))))
    return len(files)


# Reference SQL (DuckDB) over the delivered tables, for a backfill of March 2024.
BACKFILL_REPLAY_SQL = f"""
WITH refreshed AS ({INCREMENTAL_REFRESH_LOOKBACK_SQL}), rebuilt AS ({FCT_PURCHASE_SQL})
SELECT * FROM refreshed WHERE purchase_date NOT BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
UNION ALL
SELECT * FROM rebuilt WHERE purchase_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'"""
