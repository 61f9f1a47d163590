"""Abuse rings kept up to date by batches, and monthly closings of school points. Accounts are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fundflow.operators import graph, staging
from fundflow.plans import jobs
from fundflow.plans.closing import PointsLedger
from fundflow.plans.rings import Rings
from fundflow.plans.warehouse import Warehouse
from tests.helpers import raw, sorted_rows, ts


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 3, n, tzinfo=dt.timezone.utc)


def test_rings_join_split_and_dissolve(spark, tmp_path):
    rings = Rings(spark, str(tmp_path))
    user = lambda i, device, n, email=None: dict(user_id=i, device_id=device, email=email, _ingested_at=day(n))
    sent = lambda i, a, b, status, n: dict(referral_id=i, referrer_user_id=a, referred_user_id=b, status=status, _ingested_at=day(n))
    batches = [
        # Two rings of three, a pair and somebody alone.
        ([user(i, "x" if i < 4 else "y" if i < 7 else "z" if i < 9 else None, 1) for i in range(1, 10)], []),
        # A referral joins the pair and user 9, another one both rings; user 9 has a copy.
        ([user(9, None, 2), user(9, None, 2)], [sent(1, 8, 9, "converted", 2), sent(2, 3, 4, "converted", 2)]),
        # The second referral is taken back; user 1 changes the device and shares an address with 20, who is new.
        ([user(1, "q", 3, " A@example.org"), user(20, None, 3, "a@example.org ")], [sent(2, 3, 4, "rejected", 3)]),
        ([], []),
    ]
    users, referrals, before, want = [], [], {}, []
    for batch, (new_users, new_referrals) in enumerate(batches, 1):
        untouched = set(map(tuple, rings.groups.read().collect()))
        new = raw(spark, "app_users", new_users), raw(spark, "referrals", new_referrals)
        assert rings.apply_deliveries(batch, *new)
        assert not rings.apply_deliveries(batch, *new)
        assert untouched <= set(map(tuple, rings.groups.read().collect()))
        users += new_users
        referrals += new_referrals
        rebuilt = graph.fraud_ring_components(staging.stg_users(raw(spark, "app_users", users)),
                                              staging.stg_referrals(raw(spark, "referrals", referrals)))
        assert sorted_rows(rings.read()) == sorted_rows(rebuilt)
        now = {r.user_id: r.component_id for r in rebuilt.collect()}
        want += [(batch, u, before.get(u), now.get(u)) for u in before.keys() | now.keys() if before.get(u) != now.get(u)]
        before = now
    assert before == {4: 4, 5: 4, 6: 4, 7: 7, 8: 7, 9: 7}
    assert sorted_rows(rings.changes()) == sorted(want, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_ring_changes_lead_to_the_rings_of_all_rows(spark, data_dir):
    root, rings = os.path.join(data_dir, "sf0.001"), {}
    for r in jobs.fraud_ring_changes(spark, root).orderBy("batch").collect():
        assert rings.get(r.user_id) == r.old_component_id != r.new_component_id
        rings[r.user_id] = r.new_component_id
    want = {r.user_id: r.component_id for r in jobs.fraud_ring_components(spark, root).collect()}
    assert {u: c for u, c in rings.items() if c is not None} == want


def test_closed_statements_stay_and_corrections_are_posted_later(spark, tmp_path):
    line = lambda i, user, points, n: dict(purchase_id=i, user_id=user, points_earned=points,
                                           purchased_at=ts("2024-01-31 23:59"), _ingested_at=day(n))
    user = lambda i, school, n: dict(user_id=i, school_id=school, _ingested_at=day(n))
    purchases = [line(1, 1, 10, 1), line(2, 1, 5, 1), line(3, 2, 7, 1), line(4, 3, None, 1), line(1, 1, 4, 2), line(5, 1, 1, 3)]
    users = [user(1, 100, 1), user(2, None, 1), user(1, 200, 3)]
    ledger, january = PointsLedger(spark, str(tmp_path)), dt.date(2024, 1, 1)
    for closing in (1, 2, 3):
        due = F.col("_ingested_at") < F.lit(day(closing + 1))
        rows = raw(spark, "purchases", purchases).filter(due), raw(spark, "app_users", users).filter(due)
        assert ledger.close(closing, *rows)
        assert not ledger.close(closing, *rows)
    assert sorted_rows(ledger.statements.read()) == [
        (1, 100, january, 15, 15), (1, None, january, 7, 7), (2, 100, january, -6, 9),
        (3, 100, january, -9, 0), (3, 200, january, 10, 10)]
