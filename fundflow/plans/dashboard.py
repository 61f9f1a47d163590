"""Every dashboard figure from one published release.

The pages of the dashboards ask for these results. They are all planned over the stored tables of the
same release, which is looked up once, so no two figures can come from different nights.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.operators import forecast, network, product, quality, referrals, trust
from fundflow.plans.warehouse import Warehouse
from fundflow.sources import snapshots


def spend_by_user_type(wh: Warehouse) -> DataFrame:
    """Spend by type of user, over the range of days that has events."""
    start, end = product.default_date_range(wh.stg_events)
    if start is None:
        return product.spend_by_user_type(wh.fct_purchase.limit(0), wh.dim_user)
    return product.spend_by_user_type(wh.fct_purchase, wh.dim_user, start, end)


# Result -> (its key columns, how it is planned).
RESULTS: dict[str, tuple[list[str], Callable[[Warehouse], DataFrame]]] = {
    "overview_kpis": ([], lambda wh: product.overview_kpis(
        wh.dim_user, wh.dim_school, wh.fct_purchase, wh.fct_referral)),
    "referral_status_counts": (["status"], lambda wh: product.referral_status_counts(wh.fct_referral)),
    "top_schools_by_spend": (["school_id"], lambda wh: product.top_schools_by_spend(wh.fct_purchase)),
    "engagement_funnel": ([], lambda wh: product.engagement_funnel(wh.stg_events)),
    "funnel_rates": ([], lambda wh: product.funnel_rates(product.engagement_funnel(wh.stg_events))),
    "daily_activity": (["d"], lambda wh: product.daily_activity(wh.stg_events)),
    "spend_by_user_type": (["user_type"], spend_by_user_type),
    "referral_funnel": (["status"], lambda wh: referrals.referral_funnel(wh.fct_referral)),
    "window_compliance": (["bucket"], lambda wh: referrals.window_compliance(wh.fct_referral)),
    "rewards_timeline": (["d"], lambda wh: referrals.rewards_timeline(wh.fct_rewards)),
    "top_referrers": (["referrer_user_id"], lambda wh: referrals.top_referrers(wh.fct_referral)),
    "network_kpis": ([], lambda wh: network.network_kpis(wh.stg_referrals)),
    "degree_histogram": (["referrals_sent"], lambda wh: network.degree_histogram(
        network.referrer_degree(wh.stg_referrals))),
    "super_spreaders": (["referrer_user_id"], lambda wh: network.super_spreaders(
        network.referrer_degree(wh.stg_referrals))),
    "school_network": (["school_id"], lambda wh: network.school_network(wh.fct_referral, wh.dim_user)),
    "k_factor": ([], lambda wh: network.k_factor(wh.stg_referrals, wh.stg_events)),
    "device_reuse": (["device_id"], lambda wh: trust.device_reuse(wh.dim_user)),
    "referral_velocity": (["referrer_user_id", "d"], lambda wh: trust.referral_velocity(wh.stg_referrals)),
    "outstanding_rewards": (["reward_type"], lambda wh: trust.outstanding_rewards(wh.fct_rewards)),
    "eligibility_breakdown": (["bucket"], lambda wh: trust.eligibility_breakdown(wh.fct_referral)),
    "device_clusters": (["device_id"], lambda wh: trust.device_clusters(wh.dim_user, wh.stg_referrals)),
    "forecast_baseline": ([], lambda wh: forecast.forecast_baseline(wh.stg_referrals)),
    "quality_signals": ([], lambda wh: quality.quality_signals(wh.fct_referral, wh.stg_events, wh.fct_purchase)),
}


def as_metrics(result: DataFrame, query: str, keys: list[str]) -> DataFrame:
    """One row per result row and metric: query, row_key (keys joined by |), metric and value."""
    parts = [part for key in keys for part in (F.lit("|"), F.col(key).cast("string"))][1:]
    metrics = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value"))
               for c in result.columns if c not in keys]
    return result.select(F.lit(query).alias("query"), (F.concat(*parts) if parts else F.lit(None).cast("string")).alias("row_key"),
                         F.inline(F.array(*metrics)))


def dashboard_results(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """All results of the current release, with its run_id. Fails when nothing has been published."""
    run_id = snapshots.current_run(spark, warehouse_root)
    wh = Warehouse.of_run(spark, warehouse_root, run_id)
    parts = [as_metrics(plan(wh), name, keys) for name, (keys, plan) in RESULTS.items()]
    return reduce(DataFrame.unionByName, parts).select(F.lit(run_id).alias("run_id"), "query", "row_key", "metric", "value")
