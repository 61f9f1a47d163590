"""Laws that hold on the real tables: row counts kept, totals reconciled, and results that do
not depend on the number of shuffle partitions or on the session time zone."""

import os

import pytest
from pyspark.sql import functions as F

from fundflow.plans import jobs
from tests.helpers import sorted_rows

STABLE = ["fct_referral", "fct_rewards", "eligibility_breakdown", "user_day_activity",
          "ingest_lag_monitor", "incremental_refresh_lookback", "time_to_first_action",
          "retention_cohorts", "contract_status"]


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _run(spark, name, root, partitions, zone):
    old_p = spark.conf.get("spark.sql.shuffle.partitions")
    old_z = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = getattr(jobs, name)(spark, root)
        # Sums of doubles depend on the order of addition in their last bits.
        cols = [F.unix_micros(c).alias(c) if t == "timestamp"
                else F.round(c, 6).alias(c) if t == "double" else F.col(c)
                for c, t in df.dtypes]
        return sorted_rows(df.select(*cols))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_p)
        spark.conf.set("spark.sql.session.timeZone", old_z)


@pytest.mark.parametrize("name", STABLE)
def test_same_result_for_any_partitioning_and_zone(spark, root, name):
    base = _run(spark, name, root, 8, "UTC")
    assert _run(spark, name, root, 3, "Pacific/Auckland") == base
    assert _run(spark, name, root, 17, "America/Los_Angeles") == base


def test_marts_keep_row_counts(spark, root):
    assert jobs.fct_purchase(spark, root).count() == jobs.stg_purchases(spark, root).count()
    assert jobs.fct_referral(spark, root).count() == jobs.stg_referrals(spark, root).count()
    assert jobs.dim_user(spark, root).count() == jobs.stg_users(spark, root).count()


def test_rewards_timeline_ends_at_ledger_totals(spark, root):
    last = jobs.rewards_timeline(spark, root).orderBy(F.desc("d")).first()
    ledger = jobs.fct_rewards(spark, root)
    assert last["cum_awards"] == ledger.filter(F.col("awarded_at").isNotNull()).count()
    assert last["cum_redeems"] == ledger.filter(F.col("redeemed_at").isNotNull()).count()


def test_window_compliance_adds_to_conversions(spark, root):
    total = sum(r["cnt"] for r in jobs.window_compliance(spark, root).collect())
    assert total == jobs.fct_referral(spark, root).filter(F.col("status") == "converted").count()
