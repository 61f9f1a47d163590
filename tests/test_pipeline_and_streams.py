"""Nightly build, publishing, restart, layers and the streaming jobs on built inputs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fundflow.plans import jobs, nightly
from fundflow.plans.warehouse import Warehouse
from fundflow.schemas import DOMAIN_KEYS, MART_TABLES, STAGING_TABLES
from fundflow.sources import raw as raw_source
from fundflow.sources import snapshots
from fundflow.streaming import events as event_streams
from fundflow.streaming import referrals as referral_streams
from tests.helpers import raw, sorted_rows, ts

U = dt.timezone.utc


def _raw_root(spark, tmp_path, extra_users=()):
    """A folder of delivered tables: two referrals, one converted, and their events."""
    root = str(tmp_path / "delivered")
    tables = {
        "schools": [dict(school_id=1, name="S", created_at=ts("2023-01-01 00:00"))],
        "products": [dict(product_id=1, name="P", category="Snacks", price=2.0,
                          points_per_dollar=2, created_at=ts("2023-01-01 00:00"))],
        "app_users": [dict(user_id=1, school_id=1, created_at=ts("2023-01-01 00:00")),
                      dict(user_id=2, school_id=1, created_at=ts("2024-01-02 00:00")),
                      *extra_users],
        "referrals": [dict(referral_id=1, referrer_user_id=1, referred_user_id=2,
                           status="converted", sent_at=ts("2024-01-01 00:00")),
                      dict(referral_id=2, referrer_user_id=1, status="sent",
                           sent_at=ts("2024-01-01 00:00"))],
        "purchases": [dict(purchase_id=1, user_id=2, product_id=1, quantity=1, price_paid=2.0,
                           purchased_at=ts("2024-01-03 00:00"))],
        "app_events": [dict(event_id=i, user_id=2, referral_id=1, event_type=t,
                            event_at=ts(f"2024-01-02 0{i}:00"), metadata_json="{}")
                       for i, t in enumerate(["install", "referral_applied",
                                              "onboarding_complete", "school_linked"], 1)],
    }
    for name, rows in tables.items():
        raw(spark, name, rows).write.parquet(raw_source.raw_path(root, name))
    return root


def test_nightly_publish_and_refusal(spark, tmp_path):
    root = _raw_root(spark, tmp_path)
    wh_root = str(tmp_path / "warehouse")
    results = nightly.nightly_build_publish(spark, root, wh_root, "r1")
    assert results.count() == 30
    assert results.filter("status <> 'pass'").count() == 0
    assert sorted_rows(snapshots.release_log(spark, wh_root)) == [("r1", 1, True)]
    with pytest.raises(snapshots.AlreadyReleased):
        snapshots.append_release(spark, wh_root, "r1")
    history = nightly.schema_history(spark, wh_root)
    assert set(r[0] for r in history.select("table_name").distinct().collect()) == \
        set(STAGING_TABLES) | set(MART_TABLES)
    assert history.filter(~F.col("nullable")).count() == 0
    out = snapshots.query_published(spark, wh_root,
                                    "SELECT count(*) AS n FROM fct_referral WHERE "
                                    "eligible_referral = :flag", {"flag": True})
    assert out.first()["n"] == 1


def test_failed_tests_keep_previous_snapshot(spark, tmp_path):
    good = _raw_root(spark, tmp_path / "a")
    bad = _raw_root(spark, tmp_path / "b", extra_users=[dict(user_id=3, school_id=None,
                                                             created_at=ts("2024-01-01 00:00"))])
    wh_root = str(tmp_path / "warehouse")
    with pytest.raises(snapshots.NothingPublished):
        snapshots.query_published(spark, wh_root, "SELECT 1")
    nightly.nightly_build_publish(spark, good, wh_root, "r1")
    failed = nightly.nightly_build_publish(spark, bad, wh_root, "r2")
    assert [r["test_name"] for r in failed.filter("status = 'fail'").collect()] == \
        ["not_null_stg_users_school_id"]
    assert snapshots.current_run(spark, wh_root) == "r1"
    log = nightly.publish_runs(spark, bad, wh_root, [("r3", nightly.key_test_names()),
                                                     ("r3", None), ("r1", None)])
    assert sorted_rows(log) == [("r1", 1, False), ("r3", 2, True)]


@pytest.mark.parametrize("stop", ["load_raw", "record_schema"])
def test_restart_equals_uninterrupted(spark, tmp_path, stop):
    root = _raw_root(spark, tmp_path)
    whole = str(tmp_path / "whole")
    nightly.nightly_build_publish(spark, root, whole, "r1")
    stopped = str(tmp_path / "stopped")
    with pytest.raises(nightly.RunStopped):
        nightly.nightly_build_publish(spark, root, stopped, "r1", until_step=stop)
    assert snapshots.release_log(spark, stopped).count() == 0
    tables = nightly.resume_run(spark, root, stopped, "r1")
    again = nightly.resume_run(spark, root, stopped, "r1")
    assert sorted_rows(tables) == sorted_rows(again) == sorted_rows(
        nightly.run_tables(spark, whole, "r1"))
    assert tables.count() == 12
    assert snapshots.release_log(spark, stopped).count() == 1
    assert nightly.schema_history(spark, stopped).count() == \
        nightly.schema_history(spark, whole).count()
    for name, path in snapshots.committed_tables(spark, stopped, "r1").items():
        other = snapshots.committed_tables(spark, whole, "r1")[name]
        assert sorted_rows(spark.read.parquet(path)) == sorted_rows(spark.read.parquet(other))


def test_runs_record_how_they_ended(spark, tmp_path):
    root, wh_root = _raw_root(spark, tmp_path), str(tmp_path / "warehouse")
    nightly.nightly_build_publish(spark, root, wh_root, "r1")
    with pytest.raises(Exception):
        nightly.nightly_build_publish(spark, str(tmp_path / "nothing"), wh_root, "r2")
    bad = _raw_root(spark, tmp_path / "b", extra_users=[dict(user_id=3, created_at=ts("2024-01-01 00:00"))])
    for _ in range(2):
        assert nightly.nightly_build_publish(spark, bad, wh_root, "r3").count() == 30
    outcomes = nightly.run_outcomes(nightly.records(spark, wh_root, "run_manifests"),
                                    nightly.records(spark, wh_root, "test_runs"),
                                    snapshots.release_log(spark, wh_root))
    assert sorted_rows(outcomes) == [("r1", "success", None, 30, 0, True, True),
                                     ("r2", "failed", "load_raw", None, None, False, False),
                                     ("r3", "failed", "run_tests", 30, 1, False, False)]
    steps = {(r.run_id, r.name): r.return_code for r in jobs.run_steps(spark, wh_root).collect()}
    assert steps["r1", "publish"] == 0 and steps["r2", "load_raw"] == 1 and steps["r3", "run_tests"] == 1
    assert len(steps) == 5 + 1 + 4
    assert [r.failed_step for r in jobs.run_history(spark, wh_root).collect()] == ["run_tests", "load_raw", "-"]
    assert jobs.test_results(spark, wh_root).filter("status = 'fail'").first().name == "not_null_stg_users_school_id"


def test_materialize_layers_replaces_marts(spark, tmp_path):
    root = _raw_root(spark, tmp_path)
    wh = Warehouse(spark, root)
    first = sorted_rows(nightly.materialize_layers(spark, wh, "layers_test",
                                                   str(tmp_path / "db")))
    second = sorted_rows(nightly.materialize_layers(spark, wh, "layers_test"))
    assert first == second
    assert spark.table("layers_test.fct_referral").count() == 2
    assert ("stg_events", "staging", 4) in first


def test_raw_read_rejects_changed_schema(spark, tmp_path):
    root = str(tmp_path / "delivered")
    spark.createDataFrame([(1, "x")], "school_id int, name string").write.parquet(
        raw_source.raw_path(root, "schools"))
    with pytest.raises(raw_source.SchemaMismatch):
        raw_source.read_raw(spark, root, "schools")


@pytest.mark.parametrize("change", ["zip_code dropped", "school_id narrowed"])
def test_ingest_rejects_one_bad_file_among_good_ones(spark, tmp_path, change):
    root = _raw_root(spark, tmp_path)
    path = raw_source.raw_path(root, "schools")
    assert raw_source.raw_ingest(spark, root, str(tmp_path / "good")).count() == 6
    bad = raw(spark, "schools", [dict(school_id=2, name="T", created_at=ts("2023-01-01 00:00"))])
    bad = bad.drop("zip_code") if "dropped" in change else bad.withColumn("school_id", F.col("school_id").cast("int"))
    bad.write.mode("append").parquet(path)
    with pytest.raises(raw_source.SchemaMismatch):
        raw_source.raw_ingest(spark, root, str(tmp_path / "bad"))


def _deliver(spark, folder, table, rows):
    raw(spark, table, rows).coalesce(1).write.mode("append").parquet(folder)


def _event(eid, day, hour, load_day, load_hour=0, etype="app_open"):
    return dict(event_id=eid, user_id=1, event_type=etype,
                event_at=ts(f"2024-01-{day:02d} {hour:02d}:00"), metadata_json="{}",
                _ingested_at=dt.datetime(2024, 1, load_day, load_hour, tzinfo=U))


def test_event_stream_first_copy_and_restart(spark, tmp_path):
    src, ck, out = (str(tmp_path / n) for n in ("landing", "checkpoint", "table"))
    _deliver(spark, src, "app_events", [_event(1, 1, 1, 1, 5), _event(1, 1, 1, 1, 3),
                                        _event(2, 1, 2, 1)])
    event_streams.start_event_ingest(spark, src, ck, out).awaitTermination()
    _deliver(spark, src, "app_events", [_event(2, 1, 2, 2), _event(3, 1, 3, 2)])
    event_streams.start_event_ingest(spark, src, ck, out).awaitTermination()
    event_streams.start_event_ingest(spark, src, ck, out).awaitTermination()
    got = {r["event_id"]: r["_ingested_at"] for r in
           event_streams.read_ingested_events(spark, out)
           .select("event_id", F.unix_micros("_ingested_at").alias("_ingested_at")).collect()}
    hour = 3_600_000_000
    base = int(dt.datetime(2024, 1, 1, tzinfo=U).timestamp()) * 1_000_000
    assert got == {1: base + 3 * hour, 2: base, 3: base + 24 * hour}


def test_daily_activity_stream_allowance(spark, tmp_path):
    src, ck, out = (str(tmp_path / n) for n in ("landing", "checkpoint", "counts"))
    _deliver(spark, src, "app_events", [_event(1, 1, 1, 2), _event(2, 1, 2, 8, 1),
                                        _event(3, 1, 3, 9)])
    _deliver(spark, src, "app_events", [_event(1, 1, 1, 3), _event(4, 2, 0, 20),
                                        _event(5, 12, 0, 12)])
    event_streams.start_daily_activity(spark, src, ck, out, max_files_per_trigger=1) \
        .awaitTermination()
    counts = sorted_rows(event_streams.daily_activity_counts(spark, out))
    assert counts == [(dt.date(2024, 1, 1), "app_open", 2), (dt.date(2024, 1, 12), "app_open", 1)]
    # The latest load (Jan 20) closes Jan 1 and Jan 12: nothing of those days may still count.
    final = sorted_rows(event_streams.final_daily_activity(spark, out))
    assert final == counts


def test_referral_state_merge(spark, tmp_path):
    src, ck, state = (str(tmp_path / n) for n in ("landing", "checkpoint", "state"))

    def ref(rid, status, load_day):
        return dict(referral_id=rid, referrer_user_id=1, status=status,
                    sent_at=ts("2024-01-01 00:00"),
                    _ingested_at=dt.datetime(2024, 1, load_day, tzinfo=U))
    _deliver(spark, src, "referrals", [ref(1, "sent", 1), ref(2, "sent", 1), ref(1, "clicked", 2)])
    referral_streams.start_referral_merge(spark, src, ck, state).awaitTermination()
    _deliver(spark, src, "referrals", [ref(1, "sent", 1), ref(2, "converted", 3)])
    referral_streams.start_referral_merge(spark, src, ck, state).awaitTermination()
    got = dict(referral_streams.read_referral_state(spark, state)
               .select("referral_id", "status").collect())
    assert got == {1: "clicked", 2: "converted"}
