"""Stored tables under change: upkeep of the referral fact, backfills, erasure, packing; churn scores.

Names and addresses are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fundflow.operators import churn
from fundflow.plans import dashboard, erasure, jobs, nightly
from fundflow.plans.backfill import backfill, purchase_days
from fundflow.plans.upkeep import ReferralFact
from fundflow.plans.warehouse import Warehouse
from fundflow.schemas import DOMAIN_KEYS, MART_TABLES
from fundflow.sources.snapshots import NothingPublished
from tests.helpers import raw, sorted_rows, ts


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_referral_fact_equals_a_rebuild_after_each_batch(spark, root, tmp_path):
    wh, fact = Warehouse(spark, root), ReferralFact(spark, str(tmp_path))
    loaded, previous, log = F.col("_ingested_at"), {}, []
    bounds = [dt.datetime(2024, m, 1, tzinfo=dt.timezone.utc) for m in (3, 6)] + [dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)]
    for batch, (start, end) in enumerate(zip([dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc), *bounds], bounds), 1):
        new = {t: wh.raw(t).filter((loaded >= F.lit(start)) & (loaded < F.lit(end))) for t in fact.state}
        assert fact.apply_deliveries(batch, new)
        so_far = Warehouse(spark, root, raw={t: wh.raw(t).filter(loaded < F.lit(end)) for t in fact.state})
        want = {r["referral_id"]: tuple(r) for r in so_far.fct_referral.collect()}
        assert {r["referral_id"]: tuple(r) for r in fact.read().collect()} == want
        log.append((batch, len(want.keys() - previous.keys()), sum(want[k] != v for k, v in previous.items()), len(want)))
        previous = want
    assert sorted_rows(fact.log()) == log
    assert not fact.apply_deliveries(3, new)
    assert ReferralFact(spark, str(tmp_path)).changes.read().count() == sum(i + u for _, i, u, _ in log)


def test_late_events_and_purchases_update_referrals(spark, tmp_path):
    first, later = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 9, tzinfo=dt.timezone.utc)
    fact = ReferralFact(spark, str(tmp_path))
    event = lambda i, ref, kind, loaded=first: dict(event_id=i, user_id=9, referral_id=ref, event_type=kind,
                                                    event_at=ts("2024-02-01 10:00"), _ingested_at=loaded)
    fact.apply_deliveries(1, {
        "referrals": raw(spark, "referrals", [dict(referral_id=r, referred_user_id=9 if r < 3 else None, status="converted",
                                                   _ingested_at=first) for r in (1, 2, 3)]),
        "app_events": raw(spark, "app_events", [event(1, 1, "install"), event(2, 2, "install")]),
        "purchases": raw(spark, "purchases", [])})
    # The install moves from referral 2 to 1, and the user of both buys something.
    fact.apply_deliveries(2, {
        "referrals": raw(spark, "referrals", []), "app_events": raw(spark, "app_events", [event(2, None, "install", later)]),
        "purchases": raw(spark, "purchases", [dict(purchase_id=1, user_id=9, purchased_at=ts("2024-02-02 10:00"),
                                                   _ingested_at=later)])})
    got = {r.referral_id: (r.install_at, r.first_purchase_at) for r in fact.read().collect()}
    assert got == {1: (ts("2024-02-01 10:00"), ts("2024-02-02 10:00")), 2: (None, ts("2024-02-02 10:00")), 3: (None, None)}
    assert sorted_rows(fact.log()) == [(1, 3, 0, 3), (2, 0, 2, 3)]


def test_backfill_replaces_only_its_days(spark, tmp_path):
    table = purchase_days(spark, str(tmp_path))
    def fact(rows):
        df = spark.createDataFrame([(i, ts(f"{d} 10:00"), q) for i, d, q in rows], "purchase_id long, purchased_at timestamp_ntz, quantity int")
        return df.select(*[F.col(f.name) if f.name in df.columns else F.to_date("purchased_at").alias(f.name)
                           if f.name == "purchase_date" else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in spark.createDataFrame([], table.schema).schema.fields])
    table.append(fact([(1, "2024-03-01", 1), (2, "2024-03-02", 1), (3, "2024-03-03", 1), (4, "2024-03-04", 1)]), "start")
    untouched = {e.path for e in table.files(lambda e: e.part in ("2024-03-01", "2024-03-04"))}
    new = fact([(1, "2024-03-01", 7), (2, "2024-03-02", 7), (5, "2024-03-02", 7)])
    for _ in range(2):
        backfill(table, new, dt.date(2024, 3, 2), dt.date(2024, 3, 3))
        rows = purchase_days(spark, str(tmp_path)).read().select("purchase_id", "quantity")
        assert sorted_rows(rows) == [(1, 1), (2, 7), (4, 1), (5, 7)]
        assert untouched < {e.path for e in table.files()}


def test_backfill_replay_mixes_refreshed_and_rebuilt_days(spark, root):
    inside = F.col("purchase_date").between(F.lit(dt.date(2024, 3, 1)), F.lit(dt.date(2024, 3, 31)))
    want = (jobs.incremental_refresh_lookback(spark, root).filter(~inside)
            .unionByName(jobs.fct_purchase(spark, root).filter(inside)))
    assert sorted_rows(jobs.backfill_replay(spark, root)) == sorted_rows(want)


def test_erasure_reaches_every_copy_and_leaves_other_files(spark, tmp_path):
    old, new = ts("2023-01-01 00:00"), ts("2024-06-01 00:00")
    person = lambda i, mail, at: dict(user_id=i, first_name=f"N{i}", last_name="L", email=mail, device_id="d", created_at=at)
    users = [person(1, " Ann@Example.org", old), person(1, "ann2@example.org", None), person(2, "bo@example.org", old),
             person(3, "cy@example.org", old), person(4, "  ", None), person(None, "no@example.org", old)]
    active = raw(spark, "app_users", [person(5, "di@example.org", new)])
    data = erasure.PersonalData(spark, str(tmp_path))
    data.tables["app_users"].append(raw(spark, "app_users", users).coalesce(1), "old")
    data.tables["app_users"].append(active.coalesce(1), "new")
    data.tables["referrals"].append(raw(spark, "referrals", [
        dict(referral_id=1, referred_user_id=1, referred_email="other@example.org"),
        dict(referral_id=2, referred_user_id=5, referred_email="ANN@example.org "),
        dict(referral_id=3, referred_email="  "), dict(referral_id=4, referred_email="bo@example.org"),
        dict(referral_id=5)]).coalesce(1), "all")
    since = ts("2024-05-01 00:00")
    due = erasure.inactive_accounts(
        data.tables["app_users"].read(), raw(spark, "purchases", [dict(user_id=2, purchased_at=since)]),
        raw(spark, "app_events", [dict(user_id=3, event_at=new), dict(user_id=1, event_at=None)]), since)
    assert sorted_rows(due) == [(1,), (4,)]
    before = data.counts()
    assert data.erase(due, since) == {"referrals": 1, "app_users": 1}
    assert sorted_rows(erasure.erasure_report(before, data.counts())) == sorted([
        ("app_users", "first_name", 7, 3, 4), ("app_users", "last_name", 7, 3, 4), ("app_users", "email", 7, 3, 4),
        ("app_users", "device_id", 7, 3, 4), ("referrals", "referred_email", 5, 2, 2)], key=str)
    again = erasure.PersonalData(spark, str(tmp_path))
    assert again.erase(spark.createDataFrame([(1,), (4,)], "user_id long"), since) == {"referrals": 0, "app_users": 0}
    assert sorted_rows(again.erased.read().select("user_id")) == [(1,), (4,)]


def test_dashboard_reads_one_release_and_equals_raw(spark, root, tmp_path):
    with pytest.raises(NothingPublished):
        dashboard.dashboard_results(spark, str(tmp_path))
    nightly.nightly_build_publish(spark, root, str(tmp_path), "20240701T000000Z", nightly.key_test_names(MART_TABLES))
    got = dashboard.dashboard_results(spark, str(tmp_path))
    assert not any(f"/{table}.parquet" in file for file in got.inputFiles() for table in DOMAIN_KEYS)
    rows = got.collect()
    assert {r.run_id for r in rows} == {"20240701T000000Z"} and len({r.query for r in rows}) > 15
    for name, (keys, _) in dashboard.RESULTS.items():
        want = sorted_rows(dashboard.as_metrics(getattr(jobs, name)(spark, root), name, keys))
        mine = sorted((tuple(r[1:]) for r in rows if r.query == name), key=lambda r: tuple((x is None, str(x)) for x in r))
        assert [r[:3] for r in mine] == [r[:3] for r in want]
        assert [r[3] for r in mine] == pytest.approx([r[3] for r in want], nan_ok=True)
    with pytest.raises(LookupError):
        Warehouse.of_run(spark, str(tmp_path), "20240701T000000Z").raw("schools")


def test_churn_model_holds_on_users_it_did_not_learn_from(spark, data_dir):
    events = Warehouse(spark, os.path.join(data_dir, "sf0.01")).stg_events.cache()
    rows = jobs.churn_scores(spark, os.path.join(data_dir, "sf0.01")).collect()
    users = spark.createDataFrame(rows)
    found = churn.quality(users).first()
    assert found.ranked_right >= 0.58 and abs(found.mean_probability - found.churned_share) < 0.05
    gone = {r.churn_probability for r in rows if r.churned}
    assert len(gone) > 5 and all(0 <= r.churn_probability <= 1 for r in rows)
    cutoff = dt.datetime(2024, 6, 3)
    later = churn.habits(events.filter(F.col("event_at") < F.lit("2024-06-03").cast("timestamp_ntz")), cutoff)
    assert later.exceptAll(churn.habits(events, cutoff)).isEmpty()


def test_churn_quality_counts_pairs(spark):
    scored = spark.createDataFrame([(True, 0.5), (True, 0.2), (False, 0.2), (False, 0.1)], "churned boolean, churn_probability double")
    found = churn.quality(scored).first()
    assert (found.users, found.churned_share, found.ranked_right) == (4, 0.5, 3.5 / 4)
    assert churn.quality(scored.limit(0)).first().ranked_right is None
