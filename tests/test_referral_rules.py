"""Hand-made edge cases of the referral fact, eligibility and the reward ledger."""

import hashlib

import pytest
from pyspark.sql import functions as F

from fundflow.functions.columns import reward_key
from fundflow.operators import marts, product, staging, trust
from tests.helpers import raw, sorted_rows, ts

INSTALL = "2024-01-01 00:00"
APPLIED = "2024-01-01 02:00"


def referral_case(spark, rid, *, install=INSTALL, applied=APPLIED, onboarded=True,
                  linked=True, status="converted", purchase=None, install_has_referral=True):
    """Events and rows of one referral: referrer 1000 + rid invites user rid."""
    user = rid
    refs = [dict(referral_id=rid, referrer_user_id=1000 + rid, referred_user_id=user,
                 status=status, sent_at=ts("2023-12-31 12:00"))]
    evs = []
    eid = rid * 100
    if install is not None:
        evs.append(dict(event_id=eid + 1, user_id=user, event_type="install",
                        event_at=ts(install), referral_id=rid if install_has_referral else None))
    if applied is not None:
        evs.append(dict(event_id=eid + 2, user_id=user, event_type="referral_applied",
                        event_at=ts(applied), referral_id=rid))
    if onboarded:
        evs.append(dict(event_id=eid + 3, user_id=user, event_type="onboarding_complete",
                        event_at=ts("2024-01-01 03:00"), referral_id=rid))
    if linked:
        evs.append(dict(event_id=eid + 4, user_id=user, event_type="school_linked",
                        event_at=ts("2024-01-01 04:00"), referral_id=rid))
    purchases = []
    if purchase is not None:
        purchases.append(dict(purchase_id=rid, user_id=user, product_id=1,
                              purchased_at=ts(purchase), price_paid=1.0))
    return refs, evs, purchases


CASES = {
    # name: (kwargs, within_48h_window, eligible, bucket)
    "last passing hour": (dict(applied="2024-01-03 00:59:59"), True, True, "eligible"),
    "boundary count": (dict(install="2024-01-01 00:59", applied="2024-01-03 01:00"),
                       False, False, "over_48h"),
    "negative gap": (dict(install="2024-01-02 00:00", applied="2024-01-01 05:00"),
                     True, True, "eligible"),
    "missing event": (dict(applied=None), None, False, "missing_events"),
    "one action": (dict(linked=False, purchase="2023-06-01 10:00"), True, True, "eligible"),
    "no action": (dict(linked=False), True, False, "missing_qualifying_action"),
    "wrong install": (dict(install_has_referral=False), None, False, "missing_events"),
    "precedence": (dict(applied="2024-01-05 00:00", onboarded=False), False, False, "over_48h"),
    "null status": (dict(status=None), True, True, "eligible"),
    "not converted": (dict(status="Converted"), True, False, "not_converted"),
}


@pytest.fixture(scope="module")
def fact(spark):
    refs, evs, pur = [], [], []
    for i, (kwargs, _, _, _) in enumerate(CASES.values(), start=1):
        r, e, p = referral_case(spark, i, **kwargs)
        refs += r
        evs += e
        pur += p
    # An invitation that never converted has no referred user at all.
    refs.append(dict(referral_id=99, referrer_user_id=5, status="sent",
                     sent_at=ts("2024-01-01 00:00")))
    stg_r = staging.stg_referrals(raw(spark, "referrals", refs))
    stg_e = staging.stg_events(raw(spark, "app_events", evs))
    stg_p = staging.stg_purchases(raw(spark, "purchases", pur))
    return marts.fct_referral(stg_r, stg_e, stg_p).cache()


def test_each_case(fact):
    rows = {r["referral_id"]: r for r in fact.collect()}
    buckets = {r["referral_id"]: r["bucket"] for r in
               fact.select("referral_id", trust.eligibility_bucket().alias("bucket")).collect()}
    for i, (name, (_, within, eligible, bucket)) in enumerate(CASES.items(), start=1):
        assert rows[i]["within_48h_window"] == within, name
        assert rows[i]["eligible_referral"] == eligible, name
        assert buckets[i] == bucket, name
    assert rows[99]["eligible_referral"] is False
    assert buckets[99] == "not_converted"


def test_wrong_install_is_ignored(fact):
    wrong = list(CASES).index("wrong install") + 1
    assert fact.filter(F.col("referral_id") == wrong).first()["install_at"] is None


def test_one_action_uses_the_purchase(fact):
    one = list(CASES).index("one action") + 1
    row = fact.filter(F.col("referral_id") == one).first()
    assert row["qualifying_action_at"] == ts("2023-06-01 10:00")


def test_breakdown_laws(fact):
    counts = dict(trust.eligibility_breakdown(fact).collect())
    assert sum(counts.values()) == fact.count()
    assert counts["eligible"] == fact.filter("eligible_referral").count()


def test_row_count_is_kept(fact):
    assert fact.count() == len(CASES) + 1
    assert fact.select("referral_id").distinct().count() == fact.count()


def test_funnel_rate_floor(spark):
    funnel = spark.createDataFrame([(0, 3, 1)], "app_opens long, scan_started long, "
                                                "scan_completed long")
    row = product.funnel_rates(funnel).first()
    assert row["open_to_scan_rate"] == 3.0
    assert row["scan_completion_rate"] == pytest.approx(1 / 3)


def test_reward_key_matches_md5(spark):
    df = spark.createDataFrame([(7, 9, "x"), (None, 9, "x"), (7, 9, None)],
                               "r long, u long, t string")
    got = [r[0] for r in df.select(reward_key("r", "u", "t")).collect()]
    assert got[0] == "dfb7a70942b2bf9368b1797c2b4b52ee"
    assert got[0] == hashlib.md5(b"7|9|x").hexdigest()
    assert got[1] is None
    assert got[2] == hashlib.md5(b"7|9|").hexdigest()


def test_reward_type_from_payload(spark):
    # Made-up payloads covering the text forms the app sends.
    evs = [dict(event_id=1, user_id=1, referral_id=1, event_type="reward_awarded",
                event_at=ts("2024-01-01 00:00"), metadata_json='{"reward_type":"referrer_bonus"}'),
           dict(event_id=2, user_id=1, referral_id=1, event_type="reward_awarded",
                event_at=ts("2024-01-01 00:00"), metadata_json="{}"),
           dict(event_id=3, user_id=1, referral_id=1, event_type="reward_awarded",
                event_at=ts("2024-01-01 00:00"), metadata_json='{"reward_type": "x"}'),
           dict(event_id=4, user_id=1, referral_id=1, event_type="reward_redeemed",
                event_at=ts("2024-01-01 00:00"), metadata_json=None),
           dict(event_id=5, user_id=1, referral_id=1, event_type="app_open",
                event_at=ts("2024-01-01 00:00"), metadata_json="{}")]
    out = dict(marts.reward_events(staging.stg_events(raw(spark, "app_events", evs)))
               .select("event_id", "reward_type").collect())
    assert out == {1: "referrer_bonus", 2: "", 3: "", 4: None}


def test_ledger_awards_and_redemptions(spark):
    def ev(eid, etype, at, user=1, ref=1, rtype="a"):
        payload = None if rtype is None else f'{{"reward_type":"{rtype}"}}'
        return dict(event_id=eid, user_id=user, referral_id=ref, event_type=etype,
                    event_at=ts(at), metadata_json=payload)
    evs = [
        ev(1, "reward_awarded", "2024-01-01 00:00"),
        ev(2, "reward_awarded", "2024-01-01 00:00"),   # same award again: collapses
        ev(3, "reward_awarded", "2024-01-05 00:00"),   # same award, another time: 2nd row
        ev(4, "reward_redeemed", "2024-01-10 00:00"),
        ev(5, "reward_redeemed", "2024-01-03 00:00"),  # earliest redemption wins
        ev(6, "reward_redeemed", "2024-01-04 00:00", ref=2),  # no award: no row
        ev(7, "reward_awarded", "2024-01-02 00:00", ref=3, rtype=None),
        ev(8, "reward_redeemed", "2024-01-06 00:00", ref=3, rtype="x") | {"metadata_json": "{}"},
        ev(9, "reward_awarded", "2024-01-02 00:00", ref=None),
    ]
    ledger = marts.fct_rewards(staging.stg_events(raw(spark, "app_events", evs)))
    rows = sorted_rows(ledger.select("referral_id", "awarded_at", "redeemed_at", "reward_id"))
    key = hashlib.md5(b"1|1|a").hexdigest()
    assert rows == [
        (1, ts("2024-01-01 00:00"), ts("2024-01-03 00:00"), key),
        (1, ts("2024-01-05 00:00"), ts("2024-01-03 00:00"), key),
        (3, ts("2024-01-02 00:00"), ts("2024-01-06 00:00"), hashlib.md5(b"3|1|").hexdigest()),
        (None, ts("2024-01-02 00:00"), None, None),
    ]


def test_orphan_purchase_keeps_row_with_null_school(spark):
    users = staging.stg_users(raw(spark, "app_users", [dict(user_id=1, school_id=10)]))
    products = staging.stg_products(raw(spark, "products", [dict(product_id=1, category="A")]))
    purchases = staging.stg_purchases(raw(spark, "purchases", [
        dict(purchase_id=1, user_id=1, product_id=1, purchased_at=ts("2024-01-01 00:00"),
             price_paid=2.5),
        dict(purchase_id=2, user_id=77, product_id=1, purchased_at=ts("2024-01-01 00:00"),
             price_paid=1.25)]))
    fact = marts.fct_purchase(purchases, users, products)
    assert dict(fact.select("purchase_id", "school_id").collect()) == {1: 10, 2: None}
    top = dict(product.top_schools_by_spend(fact).select("school_id", "total_spend").collect())
    assert top == {10: 2.5, None: 1.25}
    dim = marts.dim_user(users, staging.stg_schools(raw(spark, "schools", [])))
    by_type = product.spend_by_user_type(fact, dim).collect()
    assert [(r["purchases"], r["spend"]) for r in by_type] == [(1, 2.5)]


def test_velocity_counts_calendar_days(spark):
    def sent(n, day, hour):
        return [dict(referral_id=day * 1000 + hour * 10 + i, referrer_user_id=n,
                     sent_at=ts(f"2024-01-{day:02d} {hour:02d}:{i:02d}")) for i in range(8)]
    rows = (sent(1, 3, 10)[:7]            # 7 in a day
            + sent(2, 4, 10)              # 8 in a day
            + sent(3, 5, 23)[:4] + sent(3, 6, 0)[:4])  # 4 + 4 across midnight
    out = trust.referral_velocity(staging.stg_referrals(raw(spark, "referrals", rows)))
    assert [(r["referrer_user_id"], r["invites_sent"]) for r in out.collect()] == [(2, 8)]
