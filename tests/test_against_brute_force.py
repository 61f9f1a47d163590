"""Queries without reference SQL checked against plain-Python brute force on built rows."""

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fundflow.functions.ranking import nearest_rank_index, nearest_rank_percentiles
from fundflow.operators import activity, approx, graph, scd, staging
from fundflow.plans import incremental
from tests.helpers import raw, sorted_rows, ts


def test_nearest_rank_percentiles(spark):
    rnd = random.Random(1)
    rows = [("big", float(rnd.randint(0, 500))) for _ in range(3000)]
    rows += [("small", float(v)) for v in (5, 1, 3)] + [(None, 2.0), (None, None), ("one", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n"], r["p50"], r["p90"]) for r in
           nearest_rank_percentiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}, 7).collect()}
    groups = defaultdict(list)
    for g, v in rows:
        if v is not None:
            groups[g].append(v)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[g] == (n, vals[nearest_rank_index(0.5, n) - 1],
                          vals[nearest_rank_index(0.9, n) - 1]), g
    assert nearest_rank_index(0.9, 30) == 27


def test_approx_quantiles_within_rank_error(spark):
    rnd = random.Random(2)
    hours = [rnd.uniform(-5, 300) for _ in range(2500)]
    fact = spark.createDataFrame(
        [(i, ts("2024-01-01 00:00"), ts("2024-01-01 00:00") + dt.timedelta(hours=h))
         for i, h in enumerate(hours)],
        "referred_user_id long, install_at timestamp_ntz, qualifying_action_at timestamp_ntz")
    users = spark.createDataFrame([(i, "parent" if i % 3 else None) for i in range(2500)],
                                  "user_id long, user_type string")
    exact = {r["user_type"]: r for r in activity.time_to_first_action(fact, users).collect()}
    approx_rows = activity.approx_time_to_action_quantiles(fact, users).collect()
    for r in approx_rows:
        vals = sorted(h for i, h in enumerate(hours) if (i % 3 != 0) == (r["user_type"] is not None))
        n = len(vals)
        assert r["n"] == n == exact[r["user_type"]]["n"]
        for p, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            want = nearest_rank_index(p, n)
            rank = vals.index(min(vals, key=lambda v: abs(v - r[col]))) + 1
            assert abs(rank - want) <= math.floor(0.01 * n)
        assert exact[r["user_type"]]["mean_hours"] == pytest.approx(sum(vals) / n)


def test_approx_daily_active_users(spark):
    rnd = random.Random(3)
    rows = []
    eid = 0
    for day, users in ((1, 40), (2, 3000)):
        for u in range(users):
            for _ in range(2):
                eid += 1
                rows.append(dict(event_id=eid, user_id=u, event_type="app_open",
                                 event_at=ts(f"2024-01-{day:02d} {rnd.randint(0, 23):02d}:00")))
    rows.append(dict(event_id=eid + 1, user_id=1, event_type="app_open", event_at=None))
    out = dict(approx.approx_daily_active_users(
        staging.stg_events(raw(spark, "app_events", rows))).collect())
    assert set(out) == {dt.date(2024, 1, 1), dt.date(2024, 1, 2)}
    assert out[dt.date(2024, 1, 1)] == 40
    assert abs(out[dt.date(2024, 1, 2)] - 3000) <= 0.05 * 3000


def test_approx_top_referrers_bound(spark):
    rows = [dict(referral_id=i, referrer_user_id=i % 40 if i % 3 else 7,
                 sent_at=ts("2024-01-01 00:00")) for i in range(2000)]
    stg = staging.stg_referrals(raw(spark, "referrals", rows))
    exact = defaultdict(int)
    for r in rows:
        exact[r["referrer_user_id"]] += 1
    c15 = sorted(exact.values(), reverse=True)[14]
    n = len(rows)
    got = dict(approx.approx_top_referrers(stg).collect())
    assert len(got) <= 15
    for u, c in exact.items():
        if c > c15 + 0.001 * n:
            assert u in got
    for u, est in got.items():
        assert exact[u] >= c15 - 0.001 * n and abs(est - exact[u]) <= 0.001 * n


def _converted(pairs):
    return [dict(referral_id=i, referrer_user_id=a, referred_user_id=b, status="converted",
                 sent_at=ts("2024-01-01 00:00")) for i, (a, b) in enumerate(pairs)]


def test_referral_chain_depth_bfs(spark):
    pairs = [(1, 2), (2, 3), (3, 4), (1, 5), (5, 3), (4, 2),  # a cycle below root 1
             (10, 11), (10, 11), (11, 11),                 # repeated edge and self-loop
             (20, 21), (21, 20),                           # cycle with no root
             (30, 2)]                                      # second root sharing descendants
    stg = staging.stg_referrals(raw(spark, "referrals", _converted(pairs) + [
        dict(referral_id=99, referrer_user_id=50, referred_user_id=51, status="Converted",
             sent_at=ts("2024-01-01 00:00"))]))
    got = {r["root_user_id"]: (r["descendants"], r["max_depth"]) for r in
           graph.referral_chain_depth(stg).collect()}
    edges = defaultdict(set)
    for a, b in pairs:
        if a != b:
            edges[a].add(b)
    targets = {b for bs in edges.values() for b in bs}
    want = {}
    for root in set(edges) - targets:
        depth = {root: 0}
        frontier = [root]
        while frontier:
            nxt = []
            for u in frontier:
                for v in edges[u]:
                    if v not in depth:
                        depth[v] = depth[u] + 1
                        nxt.append(v)
            frontier = nxt
        want[root] = (len(depth) - 1, max(depth.values()))
    assert got == want


def test_fraud_ring_components_union_find(spark):
    users = [dict(user_id=i, device_id=d, email=e) for i, d, e in [
        (1, "dev-a", "x@example.test"), (2, "dev-a", None), (3, None, " X@Example.test "),
        (4, "dev-b", "y@example.test"), (5, "dev-c", None), (6, None, None), (7, "dev-b", None),
        (8, "dev-z", "y@example.test")]]
    refs = _converted([(6, 5), (5, 100), (100, 101)])
    stg_u = staging.stg_users(raw(spark, "app_users", users))
    stg_r = staging.stg_referrals(raw(spark, "referrals", refs))
    got = {r["user_id"]: (r["component_id"], r["component_size"]) for r in
           graph.fraud_ring_components(stg_u, stg_r).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 3), 7: (4, 3), 8: (4, 3),
                   5: (5, 4), 6: (5, 4), 100: (5, 4), 101: (5, 4)}


def test_connected_components_with_a_giant_component_union_find(spark):
    rng = random.Random(11)
    ids = rng.sample(range(1, 5000), 400)
    # A long chain in random id order (one component holding most nodes, so its label is
    # hot), a star around one hub, small random pieces and isolated nodes.
    pairs = list(zip(ids[:200], ids[1:201]))
    pairs += [(ids[210], ids[k]) for k in range(211, 300)]
    pairs += [(ids[rng.randrange(300, 380)], ids[rng.randrange(300, 380)]) for _ in range(40)]
    pairs += [(ids[5], ids[250])]
    nodes = spark.createDataFrame([(i,) for i in ids], "node long")
    edges = spark.createDataFrame([(a, b) for a, b in pairs if a != b], "a long, b long")
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    got = {r["node"]: r["component"] for r in graph.connected_components(nodes, both).collect()}
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for i in ids:
        members[find(i)].append(i)
    want = {i: min(m) for m in members.values() for i in m}
    assert got == want
    assert max(len(m) for m in members.values()) > 250


def test_incremental_batches_equal_one_pass(spark, tmp_path):
    U = dt.timezone.utc

    def at(day, hour=12):
        return dt.datetime(2024, 1, day, hour, tzinfo=U)
    users = [dict(user_id=1, school_id=10, _ingested_at=at(1)),
             dict(user_id=1, school_id=11, _ingested_at=at(5)),
             dict(user_id=2, school_id=20, _ingested_at=at(1))]
    products = [dict(product_id=1, category="A", _ingested_at=at(1))]
    purchases = [
        dict(purchase_id=1, user_id=1, product_id=1, purchased_at=ts("2024-01-01 09:00"),
             price_paid=1.0, _ingested_at=at(1)),
        dict(purchase_id=1, user_id=1, product_id=1, purchased_at=ts("2024-01-01 09:00"),
             price_paid=2.0, _ingested_at=at(6)),          # correction within the window
        dict(purchase_id=1, user_id=1, product_id=1, purchased_at=ts("2024-01-01 09:00"),
             price_paid=3.0, _ingested_at=at(12)),         # correction after the window
        dict(purchase_id=2, user_id=2, product_id=1, purchased_at=ts("2024-01-02 09:00"),
             price_paid=1.0, _ingested_at=at(15)),         # first seen too late
        dict(purchase_id=3, user_id=9, product_id=2, purchased_at=ts("2024-01-10 09:00"),
             price_paid=1.0, _ingested_at=at(10)),
        dict(purchase_id=3, user_id=9, product_id=2, purchased_at=ts("2024-01-10 09:00"),
             price_paid=1.0, _ingested_at=at(10))]
    tables = {"app_users": raw(spark, "app_users", users),
              "products": raw(spark, "products", products),
              "purchases": raw(spark, "purchases", purchases)}
    one_pass = incremental.fct_purchase_with_lookback(
        tables["purchases"], tables["app_users"], tables["products"])
    state = str(tmp_path / "state")
    for day in (1, 5, 6, 10, 12, 15):
        assert incremental.apply_batch(spark, state, dt.date(2024, 1, day), tables)
    assert not incremental.apply_batch(spark, state, dt.date(2024, 1, 6), tables)
    batched = incremental.read_fact(spark, state)
    assert sorted_rows(batched) == sorted_rows(one_pass)
    got = {r["purchase_id"]: (r["price_paid"], r["school_id"]) for r in one_pass.collect()}
    assert got == {1: (2.0, 11), 3: (1.0, None)}


def test_scd2_merge_in_steps_equals_merge_at_once(spark):
    U = dt.timezone.utc

    def at(day):
        return dt.datetime(2024, 1, day, tzinfo=U)
    rows = [dict(user_id=1, email="A@x.test", school_id=1, _ingested_at=at(1)),
            dict(user_id=1, email="A@x.test", school_id=1, _ingested_at=at(1)),   # copy
            dict(user_id=1, email="A@x.test", school_id=1, _ingested_at=at(2)),   # unchanged
            dict(user_id=1, email="a@x.test", school_id=2, _ingested_at=at(3)),
            dict(user_id=2, email=None, school_id=None, _ingested_at=at(2)),
            dict(user_id=1, email="a@x.test", school_id=1, _ingested_at=at(5))]
    all_rows = raw(spark, "app_users", rows)
    at_once = scd.scd2_merge(None, all_rows)
    first = scd.scd2_merge(None, raw(spark, "app_users", rows[:3]))
    stepped = scd.scd2_merge(first, raw(spark, "app_users", rows[3:]))
    assert sorted_rows(at_once) == sorted_rows(stepped)
    out = sorted_rows(scd.user_profile_scd2(at_once).select(
        "user_id", "school_id", F.unix_micros("valid_from"), F.unix_micros("valid_to"),
        "is_current"))

    def us(day):
        return int(at(day).timestamp()) * 1_000_000
    assert out == [(1, 1, us(1), us(3), False), (1, 1, us(5), None, True),
                   (1, 2, us(3), us(5), False), (2, None, us(2), None, True)]
