"""Rewards are approved once, at the load time that first makes a referral eligible. All rows are made up for the test."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fundflow.operators.eligibility import first_eligible
from fundflow.schemas import RAW_SCHEMAS
from fundflow.streaming.rewards import RewardDecisions, start_reward_decisions
from tests.helpers import raw, ts

KINDS = ("install", "referral_applied", "onboarding_complete", "school_linked")


def loaded(n: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def deliveries():
    """Many corrected rows of few keys, so that eligibility begins and ends often."""
    rng = random.Random(5)
    some = lambda *values: rng.choice(values)
    rows = {"referrals": [], "app_events": [], "purchases": []}
    for i in range(150):
        for day in rng.sample(range(12), 3):
            rows["referrals"].append(dict(referral_id=i, referrer_user_id=some(90, 91), referred_user_id=some(i % 20, i % 20, None),
                                          status=some("converted", "converted", "pending", None), _ingested_at=loaded(day)))
        for k, kind in enumerate((*KINDS, "install")):
            for day in rng.sample(range(12), some(1, 2)):
                rows["app_events"].append(dict(
                    event_id=10 * i + k, user_id=i % 20, event_type=kind if rng.random() < 0.9 else "app_open", referral_id=i if rng.random() < 0.9 else None,
                    event_at=ts(some("2024-02-01 10:00", "2024-02-02 10:00", "2024-02-05 10:00")), _ingested_at=loaded(day)))
    for i in range(12):
        for day in rng.sample(range(12), 2):
            rows["purchases"].append(dict(purchase_id=i, user_id=rng.randrange(20), purchased_at=ts("2024-02-03 10:00"), _ingested_at=loaded(day)))
    return {name: found + found[::7] for name, found in rows.items()}


def eligible_at(rows: dict, now: dt.datetime) -> dict:
    """referral_id: (referrer, referred) of the referrals eligible by the rows delivered until now."""
    def current(name, key):
        found = {}
        for r in sorted(rows[name], key=lambda r: r["_ingested_at"]):
            if r["_ingested_at"] <= now:
                found[r[key]] = r
        return found.values()
    events, buyers = current("app_events", "event_id"), {p["user_id"] for p in current("purchases", "purchase_id")}
    out = {}
    for r in current("referrals", "referral_id"):
        user, at = r["referred_user_id"], {}
        for e in events:
            if user is not None and (e["referral_id"], e["user_id"]) == (r["referral_id"], user):
                at[e["event_type"]] = min(e["event_at"], at.get(e["event_type"], e["event_at"]))
        if (r["status"] in ("converted", None) and "onboarding_complete" in at and ("school_linked" in at or user in buyers)
                and "install" in at and "referral_applied" in at and at["referral_applied"] - at["install"] <= dt.timedelta(hours=48)):
            out[r["referral_id"]] = (r["referrer_user_id"], user)
    return out


@pytest.fixture(scope="module")
def decided(deliveries):
    found = {}
    for day in range(12):
        for referral, users in eligible_at(deliveries, loaded(day)).items():
            found.setdefault(referral, (*users, loaded(day)))
    last = eligible_at(deliveries, loaded(11))
    want = {referral: (*row, referral in last) for referral, row in found.items()}
    assert 10 < sum(row[-1] for row in want.values()) < len(want) - 5
    return want


def approvals(df) -> dict:
    rows = df.withColumn("approved_at", F.unix_seconds("approved_at")).collect()
    assert len(rows) == len({r.referral_id for r in rows})
    return {r.referral_id: (r.referrer_user_id, r.referred_user_id, dt.datetime.fromtimestamp(r.approved_at, dt.timezone.utc),
                            *r[4:]) for r in rows}


def test_first_eligible_equals_judging_every_load_time(spark, deliveries, decided):
    got = approvals(first_eligible(*[raw(spark, name, deliveries[name]) for name in ("referrals", "app_events", "purchases")]))
    assert got == {referral: row[:3] for referral, row in decided.items()}


def test_stream_decides_once_whatever_the_batches(spark, deliveries, decided, tmp_path):
    folders = [str(tmp_path / name) for name in ("landing", "checkpoint", "decisions")]
    before = {}
    for first, last in ((0, 5), (5, 12)):
        for name, rows in deliveries.items():
            due = [r for r in rows if loaded(first) <= r["_ingested_at"] < loaded(last)]
            raw(spark, name, due).write.mode("append").parquet(f"{folders[0]}/{name}")
        start_reward_decisions(spark, *folders).awaitTermination()
        stored = RewardDecisions(spark, folders[2])
        now = approvals(stored.approvals.read())
        assert before.items() <= now.items()
        before = now
    assert approvals(stored.read()) == decided
    nothing = {name: spark.createDataFrame([], RAW_SCHEMAS[name]) for name in deliveries}
    assert not stored.apply_deliveries(0, nothing)
