"""Plan shapes that matter at scale: pushdown, pruning, pre-shuffle limits, no Python, no
Cartesian products, NULL keys spread."""

import datetime as dt
import os

import pytest

from fundflow.operators import product
from fundflow.plans import jobs, nightly
from fundflow.plans.warehouse import Warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_dashboard_filters_reach_the_published_scan(spark, root, tmp_path_factory):
    wh_root = str(tmp_path_factory.mktemp("warehouse"))
    nightly.nightly_build_publish(spark, root, wh_root, "r1", nightly.key_test_names())
    wh = Warehouse.from_published(spark, root, wh_root)
    funnel = product.engagement_funnel(wh.stg_events, dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    text = funnel._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(event_at,2024-03-01T00:00)" in text
    assert "ReadSchema: struct<event_type:string,event_at:timestamp_ntz>" in text
    from_raw = product.engagement_funnel(Warehouse(spark, root).stg_events,
                                         dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    assert funnel.collect() == from_raw.collect()


def test_current_rows_limit_before_the_shuffle(spark, root):
    text = plan_of(jobs.stg_events(spark, root))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_null_referred_users_are_salted(spark, root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_of(jobs.fct_referral(spark, root))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin [__salt" in text


@pytest.mark.parametrize("name", [
    "fct_referral", "fct_rewards", "dim_user", "fct_purchase", "user_day_activity",
    "retention_cohorts", "device_clusters", "school_network", "conversion_by_segment",
    "daily_reward_forecast", "foreign_key_orphans", "user_risk_signals", "log_search",
    "incremental_refresh_lookback", "approx_daily_active_users"])
def test_no_python_and_no_cartesian_product(spark, root, name):
    text = plan_of(getattr(jobs, name)(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_size_check_is_redone_when_files_change(spark, tmp_path):
    from fundflow.functions.joins import small_side
    path = str(tmp_path / "dim")
    spark.range(3).write.parquet(path)
    plan = small_side(spark.read.parquet(path), max_bytes=100)._jdf.queryExecution()
    assert "ResolvedHint (strategy=broadcast)" in plan.analyzed().toString()
    spark.range(10).write.mode("append").parquet(path)
    again = small_side(spark.read.parquet(path), max_bytes=100)._jdf.queryExecution()
    assert "broadcast" not in again.analyzed().toString()


def test_hot_buyer_lines_join_a_broadcast_and_keep_the_fact(spark):
    from fundflow.functions.joins import hot_keys
    from fundflow.operators import marts
    when = dt.datetime(2024, 5, 1, 12, 0)
    # One buyer holds 400 of 600 lines; others are spread, unknown or NULL.
    purchases = spark.createDataFrame(
        [(i, 7 if i < 400 else (None if i % 50 == 0 else 100 + i % 40 if i % 7 else 999),
          1 + i % 3, 1, 2.5, 3, when, "Wednesday", 12) for i in range(600)],
        "purchase_id long, user_id long, product_id long, quantity int, price_paid double, "
        "points_earned int, purchased_at timestamp_ntz, day_of_week string, hour_of_day int")
    users = spark.createDataFrame([(7, 1)] + [(100 + k, k % 5) for k in range(40)],
                                  "user_id long, school_id long")
    products = spark.createDataFrame([(1, "snacks"), (2, "drinks")],
                                     "product_id long, category string")
    hot = hot_keys(purchases, ["user_id"], share=0.1)
    assert [r.user_id for r in hot.collect()] == [7]
    plain = marts.fct_purchase(purchases, users, products)
    split = marts.fct_purchase(purchases, users, products, hot_buyers=hot)
    assert sorted(split.collect()) == sorted(plain.collect())
    assert split.count() == 600
    assert "BroadcastHashJoin [user_id" in plan_of(split)


def test_stored_purchases_take_the_hot_buyer_split(spark, root, tmp_path):
    built = Warehouse(spark, root)
    path = str(tmp_path / "stg_purchases")
    built.stg_purchases.write.parquet(path)
    stored = Warehouse(spark, root).use({"stg_purchases": spark.read.parquet(path)})
    assert "Union" in plan_of(stored.fct_purchase)
    assert "Union" not in plan_of(built.fct_purchase)
    assert sorted(stored.fct_purchase.collect()) == sorted(built.fct_purchase.collect())
