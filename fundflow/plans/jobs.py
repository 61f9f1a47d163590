"""Ready-to-run jobs: each takes a Spark session and the folder of delivered tables.

Every job builds what it needs from the raw tables under ``root`` through a ``Warehouse`` and
returns a DataFrame; defaults are the programme's (48-hour window, top-k sizes, the forecast
scenario). Jobs that write take their output folders from the session's shared checkpoint
folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions.columns import utc_date, utc_wall_clock
from fundflow.operators import (
    activity, alerts, approx, churn, features, forecast, graph, marts, network, product, programme, quality,
    redemptions, referrals, releases, runs, scd, sessions, staging, trust,
)
from fundflow.plans import backfill, dashboard, erasure, incremental, layers, nightly
from fundflow.plans.active_users import ActiveUsers
from fundflow.plans.closing import PointsLedger
from fundflow.plans.log_index import LogIndex
from fundflow.plans.rings import Rings
from fundflow.plans.upkeep import ReferralFact
from fundflow.plans.warehouse import Warehouse
from fundflow.schemas import DOMAIN_KEYS, MART_TABLES, RAW_SCHEMAS
from fundflow.sources import csv as csv_source
from fundflow.sources import raw as raw_source
from fundflow.sources import snapshots
from fundflow.sources.stored import StoredTable
from fundflow.sources.workspace import join_path, new_work_folder


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


# Staging
def stg_schools(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_schools


def stg_users(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_users


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_products


def stg_purchases(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_purchases


def stg_referrals(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_referrals


def stg_events(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).stg_events


def purchase_points(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return marts.purchase_points(wh.stg_purchases, wh.stg_products)


# Marts
def dim_school(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_school


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_product


def dim_user(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).dim_user


def fct_purchase(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fct_purchase


def referral_milestones(spark: SparkSession, root: str) -> DataFrame:
    return marts.referral_milestones(_wh(spark, root).stg_events)


def first_purchase(spark: SparkSession, root: str) -> DataFrame:
    return marts.first_purchase(_wh(spark, root).stg_purchases)


def fct_referral(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fct_referral


def reward_events(spark: SparkSession, root: str) -> DataFrame:
    return marts.reward_events(_wh(spark, root).stg_events)


def fct_rewards(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).fct_rewards


# Overview and product analytics
def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return product.overview_kpis(wh.dim_user, wh.dim_school, wh.fct_purchase, wh.fct_referral)


def referral_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return product.referral_status_counts(_wh(spark, root).fct_referral)


def top_schools_by_spend(spark: SparkSession, root: str) -> DataFrame:
    return product.top_schools_by_spend(_wh(spark, root).fct_purchase)


def event_time_bounds(spark: SparkSession, root: str) -> DataFrame:
    return product.event_time_bounds(_wh(spark, root).stg_events)


def engagement_funnel(spark: SparkSession, root: str) -> DataFrame:
    return product.engagement_funnel(_wh(spark, root).stg_events)


def funnel_rates(spark: SparkSession, root: str) -> DataFrame:
    return product.funnel_rates(product.engagement_funnel(_wh(spark, root).stg_events))


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    return product.daily_activity(_wh(spark, root).stg_events)


def spend_by_user_type(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.spend_by_user_type(_wh(spark, root))


# Referral programme
def referral_funnel(spark: SparkSession, root: str) -> DataFrame:
    return referrals.referral_funnel(_wh(spark, root).fct_referral)


def window_compliance(spark: SparkSession, root: str) -> DataFrame:
    return referrals.window_compliance(_wh(spark, root).fct_referral)


def rewards_timeline(spark: SparkSession, root: str) -> DataFrame:
    return referrals.rewards_timeline(_wh(spark, root).fct_rewards)


def top_referrers(spark: SparkSession, root: str) -> DataFrame:
    return referrals.top_referrers(_wh(spark, root).fct_referral)


# Network effects
def network_kpis(spark: SparkSession, root: str) -> DataFrame:
    return network.network_kpis(_wh(spark, root).stg_referrals)


def referrer_degree(spark: SparkSession, root: str) -> DataFrame:
    return network.referrer_degree(_wh(spark, root).stg_referrals)


def degree_histogram(spark: SparkSession, root: str) -> DataFrame:
    return network.degree_histogram(network.referrer_degree(_wh(spark, root).stg_referrals))


def super_spreaders(spark: SparkSession, root: str) -> DataFrame:
    return network.super_spreaders(network.referrer_degree(_wh(spark, root).stg_referrals))


def school_network(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return network.school_network(wh.fct_referral, wh.dim_user)


def k_factor(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return network.k_factor(wh.stg_referrals, wh.stg_events)


# Trust and safety
def device_reuse(spark: SparkSession, root: str) -> DataFrame:
    return trust.device_reuse(_wh(spark, root).dim_user)


def referral_velocity(spark: SparkSession, root: str) -> DataFrame:
    return trust.referral_velocity(_wh(spark, root).stg_referrals)


def outstanding_rewards(spark: SparkSession, root: str) -> DataFrame:
    return trust.outstanding_rewards(_wh(spark, root).fct_rewards)


def eligibility_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return trust.eligibility_breakdown(_wh(spark, root).fct_referral)


def device_clusters(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return trust.device_clusters(wh.dim_user, wh.stg_referrals)


def self_referral_flags(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return trust.self_referral_flags(wh.stg_referrals, wh.stg_users)


def new_user_rule_check(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return trust.new_user_rule_check(wh.stg_referrals, wh.stg_users)


def user_risk_signals(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    flags = trust.self_referral_flags(wh.stg_referrals, wh.stg_users)
    return trust.user_risk_signals(wh.stg_referrals, wh.dim_user, flags)


def pending_rewards_over_48h(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    as_of = product.event_time_bounds(wh.stg_events).first()["max_dt"]
    return trust.pending_rewards_over_48h(wh.fct_referral, wh.fct_rewards, as_of)


def reward_rule_audit(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return trust.reward_rule_audit(wh.fct_rewards, wh.fct_referral)


# Finance forecast
def forecast_baseline(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_baseline(_wh(spark, root).stg_referrals)


def scenario_totals(spark: SparkSession, root: str) -> DataFrame:
    base = forecast.forecast_baseline(_wh(spark, root).stg_referrals)
    return forecast.scenario_totals(base, forecast.scenarios(spark))


def liability_curve(spark: SparkSession, root: str) -> DataFrame:
    return forecast.liability_curve(scenario_totals(spark, root))


def liability_weekly(spark: SparkSession, root: str) -> DataFrame:
    return forecast.liability_weekly(liability_curve(spark, root))


def daily_reward_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.daily_reward_forecast(_wh(spark, root).fct_rewards)


# Data quality and contracts
def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_wh(spark, root).stg_users, "school_id")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_wh(spark, root).raw("app_events"), "event_id")


def check_events_in_window(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_events_in_window(_wh(spark, root).stg_events)


def check_suite(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return quality.check_suite(spark, wh.raw("data_contracts"), wh.resolve)


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return quality.table_row_counts({
        "raw.schools": wh.raw("schools"), "raw.users": wh.raw("app_users"),
        "raw.products": wh.raw("products"), "raw.referrals": wh.raw("referrals"),
        "raw.purchases": wh.raw("purchases"), "raw.events": wh.raw("app_events"),
        "dim_user": wh.dim_user, "fct_purchase": wh.fct_purchase,
        "fct_referral": wh.fct_referral, "fct_rewards": wh.fct_rewards})


def quality_signals(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return quality.quality_signals(wh.fct_referral, wh.stg_events, wh.fct_purchase)


def table_freshness(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return quality.table_freshness(spark, wh.raw("data_contracts"), wh.resolve)


def last_load_time(wh: Warehouse):
    """UTC wall-clock time of the latest event load: the default 'now' for contract checks."""
    return wh.raw("app_events").agg(F.max(utc_wall_clock("_ingested_at")).alias("t")).first()["t"]


def contract_status(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    contracts = wh.raw("data_contracts")
    fresh = quality.table_freshness(spark, contracts, wh.resolve)
    return quality.contract_status(fresh, contracts, last_load_time(wh))


def contract_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.contract_summary(contract_status(spark, root))


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return quality.foreign_key_orphans({n: wh.table(n) for n in
                                        ("stg_purchases", "stg_referrals", "stg_events",
                                         "stg_users", "stg_products", "stg_schools")})


def ingest_lag_monitor(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return quality.ingest_lag_monitor(wh.raw("app_events"), wh.raw("purchases"))


def daily_volume_anomalies(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    counts = (quality.daily_counts(wh.stg_purchases, "purchased_at", "purchases")
              .unionByName(quality.daily_counts(wh.stg_referrals, "sent_at", "referrals"))
              .unionByName(quality.daily_counts(wh.stg_events, "event_at", "events")))
    return quality.daily_volume_anomalies(counts)


# Run metadata
def run_history(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_history(_wh(spark, root).raw("run_manifests"))


def run_steps(spark: SparkSession, root: str) -> DataFrame:
    return runs.run_steps(_wh(spark, root).raw("run_manifests"))


def previous_run(spark: SparkSession, root: str) -> DataFrame:
    return runs.previous_run(_wh(spark, root).raw("run_manifests"))


def log_search(spark: SparkSession, root: str) -> DataFrame:
    return runs.log_search(_wh(spark, root).raw("run_logs"))


def test_results(spark: SparkSession, root: str) -> DataFrame:
    return runs.test_results(_wh(spark, root).raw("test_runs"))


def test_status_summary(spark: SparkSession, root: str) -> DataFrame:
    return runs.test_status_summary(test_results(spark, root))


def test_results_filter(spark: SparkSession, root: str) -> DataFrame:
    return runs.test_results_filter(test_results(spark, root))


def run_catalog(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return runs.run_catalog(wh.raw("run_manifests"), wh.raw("test_runs"),
                            wh.raw("schema_snapshots"), wh.raw("run_logs"))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    snaps = _wh(spark, root).raw("schema_snapshots")
    return runs.schema_drift(runs.snapshot_columns(snaps), runs.previous_run(snaps))


def drift_summary(spark: SparkSession, root: str) -> DataFrame:
    return runs.drift_summary(schema_drift(spark, root))


def run_alerts(spark: SparkSession, root: str) -> DataFrame:
    """What went wrong in each run: failed steps and tests, broken schemas, unusually slow steps."""
    return alerts.run_alerts(_wh(spark, root).raw("run_manifests"), run_steps(spark, root),
                             test_results(spark, root), schema_drift(spark, root))


def release_diff(spark: SparkSession, root: str,
                 loaded_before: dt.datetime = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Compare the marts of all deliveries with those of the deliveries before a load time."""
    new = _wh(spark, root)
    old = Warehouse(spark, root, raw={
        name: new.raw(name).filter(F.col("_ingested_at") < F.lit(loaded_before)) for name in DOMAIN_KEYS})
    return releases.release_diff(old.table, new.table)


# Engagement and growth facts
def user_day_activity(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return activity.user_day_activity(wh.stg_events, wh.fct_purchase)


def school_day_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.school_day_activity(_wh(spark, root).fct_purchase)


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return activity.retention_cohorts(wh.stg_users, wh.stg_events)


def conversion_by_segment(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return activity.conversion_by_segment(wh.fct_referral, wh.dim_user)


def time_to_first_action(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return activity.time_to_first_action(wh.fct_referral, wh.dim_user)


def approx_time_to_action_quantiles(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return activity.approx_time_to_action_quantiles(wh.fct_referral, wh.dim_user)


def referral_latency_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return activity.referral_latency_cohorts(_wh(spark, root).stg_referrals)


def cost_per_active_user(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return activity.cost_per_active_user(wh.dim_user, wh.stg_events, wh.stg_referrals,
                                         wh.fct_rewards)


def pii_masked_users(spark: SparkSession, root: str) -> DataFrame:
    return activity.pii_masked_users(_wh(spark, root).dim_user)


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_active_users(_wh(spark, root).stg_events)


def approx_top_referrers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_referrers(_wh(spark, root).stg_referrals)


# Referral graph
def referral_chain_depth(spark: SparkSession, root: str) -> DataFrame:
    return graph.referral_chain_depth(_wh(spark, root).stg_referrals)


def fraud_ring_components(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return graph.fraud_ring_components(wh.stg_users, wh.stg_referrals)


# Jobs that write: each run gets a fresh folder under the session's shared checkpoint folder.
def run_id_of_last_load(wh: Warehouse) -> str:
    """A run id (UTC stamp like 20240101T000000Z) taken from the latest event load."""
    t = last_load_time(wh)
    return t.strftime("%Y%m%dT%H%M%SZ") if t else "00000000T000000Z"


def current_rows_dedup(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    raw = {n: wh.raw(n) for n in layers.REDELIVERED}
    return layers.write_current_rows(raw, new_work_folder(spark, "current_rows"))


def quarantine_bad_events(spark: SparkSession, root: str) -> DataFrame:
    return layers.write_validated_events(_wh(spark, root).raw("app_events"),
                                         new_work_folder(spark, "validated_events"))


def raw_ingest(spark: SparkSession, root: str) -> DataFrame:
    return raw_source.raw_ingest(spark, root, new_work_folder(spark, "raw"))


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    path = join_path(new_work_folder(spark, "csv_export"), "app_events")
    events = _wh(spark, root).raw("app_events")
    csv_source.csv_export(events, path)
    return csv_source.csv_read(spark, path, RAW_SCHEMAS["app_events"])


def materialize_layers(spark: SparkSession, root: str) -> DataFrame:
    return nightly.materialize_layers(spark, _wh(spark, root), "fundflow_marts",
                                      new_work_folder(spark, "marts"))


def nightly_build_publish(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return nightly.nightly_build_publish(spark, root, new_work_folder(spark, "warehouse"),
                                         run_id_of_last_load(wh))


def schema_snapshot(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    warehouse_root = new_work_folder(spark, "warehouse")
    run_id = run_id_of_last_load(wh)
    try:
        nightly.nightly_build_publish(spark, root, warehouse_root, run_id,
                                      until_step="record_schema")
    except nightly.RunStopped:
        pass
    return nightly.schema_history(spark, warehouse_root).filter(F.col("run_id") == run_id)


def publish_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Publish a sequence of nightly runs of the same tables and return the release log.

    The first run is gated on all 30 tests, the others on key integrity; the second call is
    repeated, which is refused, and the last released run is current.
    """
    wh = _wh(spark, root)
    run_id = run_id_of_last_load(wh)
    keys = nightly.key_test_names()
    calls = [(f"{run_id}-a", None), (f"{run_id}-b", keys), (f"{run_id}-b", keys),
             (f"{run_id}-c", keys)]
    return nightly.publish_runs(spark, root, new_work_folder(spark, "warehouse"), calls)


def query_published(spark: SparkSession, root: str) -> DataFrame:
    """Publish a nightly run, then ask the snapshot for conversions by status in a date range."""
    wh = _wh(spark, root)
    warehouse_root = new_work_folder(spark, "warehouse")
    nightly.nightly_build_publish(spark, root, warehouse_root, run_id_of_last_load(wh),
                                  nightly.key_test_names())
    return snapshots.query_published(
        spark, warehouse_root,
        "SELECT status, count(*) AS referrals, count_if(eligible_referral) AS eligible "
        "FROM fct_referral WHERE CAST(sent_at AS DATE) BETWEEN :start AND :end "
        "GROUP BY status ORDER BY referrals DESC, status",
        {"start": dt.date(2024, 1, 1), "end": dt.date(2024, 6, 30)})


def activation_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Which features go with activation and retention. They are stored, as fitting reads them often."""
    wh = _wh(spark, root)
    path = join_path(new_work_folder(spark, "features"), "user_features")
    features.user_features(wh.stg_users, wh.stg_events, wh.stg_purchases).write.parquet(path)
    return features.activation_drivers(spark.read.parquet(path))


def user_profile_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Store the user dimension of the earlier deliveries, then merge the later half into it."""
    users, folder, stored = _wh(spark, root).raw("app_users"), new_work_folder(spark, "user_dimension"), None
    loaded = F.unix_micros("_ingested_at")
    middle = users.agg(F.percentile_approx(loaded, 0.5)).first()[0]
    later = F.coalesce(loaded > F.lit(middle), F.lit(False))
    for part, deliveries in (("earlier", users.filter(~later)), ("merged", users.filter(later))):
        scd.scd2_merge(stored, deliveries).write.parquet(join_path(folder, part))
        stored = spark.read.parquet(join_path(folder, part))
    return scd.user_profile_scd2(stored)


def incremental_refresh_lookback(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return incremental.fct_purchase_with_lookback(wh.raw("purchases"), wh.raw("app_users"),
                                                  wh.raw("products"))


def dashboard_snapshot_reads(spark: SparkSession, root: str, run_id: str = "20240701T000000Z") -> DataFrame:
    """Publish a nightly run, then read every dashboard figure from the release."""
    warehouse_root = new_work_folder(spark, "warehouse")
    nightly.nightly_build_publish(spark, root, warehouse_root, run_id, nightly.key_test_names(MART_TABLES))
    return dashboard.dashboard_results(spark, warehouse_root)


# Load times (UTC) at which the delivered rows are cut into batches for the referral fact.
UPKEEP_BATCHES = tuple(dt.datetime(2024, 6, day, tzinfo=dt.timezone.utc) for day in (1, 8, 15, 22))


def _deliveries(bounds: tuple[dt.datetime, ...]) -> Iterator[tuple[int, Column]]:
    """Number and condition of each batch of rows, cut at some load times."""
    loaded = F.col("_ingested_at")
    for batch, (start, end) in enumerate(zip((None, *bounds), (*bounds, None)), 1):
        due = F.lit(True)
        if start is not None:
            due = due & (loaded >= F.lit(start))
        if end is not None:
            due = due & (loaded < F.lit(end))
        yield batch, due


def referral_fact_upkeep(spark: SparkSession, root: str,
                         bounds: tuple[dt.datetime, ...] = UPKEEP_BATCHES) -> DataFrame:
    """Bring a stored referral fact up to date batch by batch; what each batch changed."""
    wh, stored = _wh(spark, root), ReferralFact(spark, new_work_folder(spark, "referral_fact"))
    for batch, due in _deliveries(bounds):
        stored.apply_deliveries(batch, {t: wh.raw(t).filter(due) for t in stored.state})
    return stored.log()


def fraud_ring_changes(spark: SparkSession, root: str, bounds: tuple[dt.datetime, ...] = UPKEEP_BATCHES) -> DataFrame:
    """Bring stored abuse rings up to date batch by batch; the accounts whose ring each batch changed."""
    wh, stored = _wh(spark, root), Rings(spark, new_work_folder(spark, "rings"))
    for batch, due in _deliveries(bounds):
        stored.apply_deliveries(batch, wh.raw("app_users").filter(due), wh.raw("referrals").filter(due))
    return stored.changes()


def school_points_closing(spark: SparkSession, root: str) -> DataFrame:
    """Close the first half of 2024 month by month, then post what arrived after it."""
    wh, ledger = _wh(spark, root), PointsLedger(spark, new_work_folder(spark, "school_points"))
    for closing in range(1, 7):
        before = F.col("_ingested_at") < F.lit(dt.datetime(2024, closing + 1, 1, tzinfo=dt.timezone.utc))
        ledger.close(closing, wh.raw("purchases").filter(before), wh.raw("app_users").filter(before))
    ledger.close(7, wh.raw("purchases"), wh.raw("app_users"))
    return ledger.statements.read()


def backfill_replay(spark: SparkSession, root: str, first_day: dt.date = dt.date(2024, 3, 1),
                    last_day: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Store the incrementally refreshed purchase fact, then rebuild a range of its days from all deliveries."""
    stored = backfill.purchase_days(spark, new_work_folder(spark, "purchase_days"))
    stored.append(incremental_refresh_lookback(spark, root), "refreshed")
    backfill.backfill(stored, _wh(spark, root).fct_purchase, first_day, last_day)
    return stored.read()


def inactive_account_erasure(spark: SparkSession, root: str,
                             inactive_since: dt.datetime = dt.datetime(2024, 5, 1)) -> DataFrame:
    """Store the delivered users and referrals, and erase the personal data of inactive accounts there."""
    wh, stored = _wh(spark, root), erasure.PersonalData(spark, new_work_folder(spark, "personal_data"))
    for name, table in stored.tables.items():
        table.append(wh.raw(name), "delivered")
    before = stored.counts()
    stored.erase(erasure.inactive_accounts(wh.raw("app_users"), wh.raw("purchases"), wh.raw("app_events"),
                                           inactive_since), inactive_since)
    return erasure.erasure_report(before, stored.counts())


def churn_scores(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2024, 6, 3)) -> DataFrame:
    """How likely each active user is to leave, by a model learned 28 days earlier.

    The model and its quality on users that it did not learn from are stored.
    """
    events, folder = _wh(spark, root).stg_events, new_work_folder(spark, "churn")
    before = cutoff - churn.WINDOW
    past = churn.with_outcome(churn.habits(events, before), events, before)
    past.write.parquet(join_path(folder, "past"))
    past = spark.read.parquet(join_path(folder, "past"))
    churn.fit(past.filter(~churn.held_out())).write.parquet(join_path(folder, "model"))
    model = spark.read.parquet(join_path(folder, "model"))
    churn.quality(churn.score(past.filter(churn.held_out()), model)).write.parquet(join_path(folder, "quality"))
    users = churn.with_outcome(churn.habits(events, cutoff), events, cutoff)
    return churn.score(users, model).select("user_id", "churned", "churn_probability")


def redemption_forecast(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2024, 5, 1),
                        reward_amount: float = 5) -> DataFrame:
    """How many open rewards will be redeemed in 30, 60 and 90 days. The fitted model is stored."""
    folder = new_work_folder(spark, "redemptions")
    redemptions.awards_by_age(_wh(spark, root).fct_rewards, cutoff).write.parquet(join_path(folder, "awards"))
    awards = spark.read.parquet(join_path(folder, "awards"))
    redemptions.fit(awards).write.parquet(join_path(folder, "model"))
    return redemptions.redemption_forecast(awards, spark.read.parquet(join_path(folder, "model")), reward_amount)


def event_store_upkeep(spark: SparkSession, root: str) -> DataFrame:
    """Append the events of each load month to a stored table that packs its small files."""
    events = _wh(spark, root).raw("app_events")
    stored = StoredTable(spark, new_work_folder(spark, "event_store"), RAW_SCHEMAS["app_events"])
    month = F.trunc(utc_date("_ingested_at"), "month")
    log, total = [], 0
    for load_month in sorted(row[0] for row in events.select(month).distinct().collect()):
        stored.append(events.filter(month == F.lit(load_month)), str(load_month))
        added = sum(e.rows for e in stored.files(lambda e: e.batch == str(load_month)))
        stored.pack()
        stored.remove_replaced()
        total += added
        log.append((load_month, added, total, len(stored.files())))
    return spark.createDataFrame(log, "load_month date, rows_added bigint, total_rows bigint, data_files int")


def rolling_active_users(spark: SparkSession, root: str, late_from: dt.datetime = UPKEEP_BATCHES[0]) -> DataFrame:
    """Weekly and monthly active users of every day, from daily summaries renewed by a later batch."""
    events, stored = _wh(spark, root).raw("app_events"), ActiveUsers(spark, new_work_folder(spark, "active_users"))
    late = F.coalesce(F.col("_ingested_at") >= F.lit(late_from), F.lit(False))
    stored.apply_deliveries(1, events.filter(~late), events.filter(~late))
    stored.apply_deliveries(2, events.filter(late), events)
    return stored.rolling()


def log_phrase_history(spark: SparkSession, root: str,
                       phrases: tuple[str, ...] = ("exit code", "SKIPPED", "schéma", "Traceback")) -> DataFrame:
    """In how many runs phrases were logged, from an index to which the latest run is added last."""
    logs, index = _wh(spark, root).raw("run_logs"), LogIndex(spark, new_work_folder(spark, "log_index"))
    latest = F.lit(logs.agg(F.max("run_id")).first()[0])
    index.add(logs.filter(F.col("run_id") < latest), "earlier")
    index.add(logs.filter(F.col("run_id") == latest), "latest")
    return index.history(phrases)


def app_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.app_sessions(_wh(spark, root).stg_events)


# Programme health
def points_discrepancy(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return programme.points_discrepancy(wh.stg_purchases, wh.stg_products)


def reward_liability_by_school(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return programme.reward_liability_by_school(wh.fct_rewards, wh.stg_referrals, wh.dim_user)


def referral_funnel_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return programme.referral_funnel_by_cohort(wh.fct_referral, wh.fct_rewards)
