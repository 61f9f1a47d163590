"""Forecast figures, data tests, contract verdicts, schema drift and the CSV round trip."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fundflow.operators import forecast, quality, staging
from fundflow.schemas import RAW_SCHEMAS
from fundflow.sources import csv as csv_source
from tests.helpers import raw, sorted_rows, ts


def test_default_forecast(spark):
    refs = spark.range(1000).selectExpr("'sent' AS status")
    base = forecast.forecast_baseline(refs)
    totals = forecast.scenario_totals(base, forecast.scenarios(spark)).first()
    assert (totals["expected_awards"], totals["expected_redeems"], totals["total_liability"],
            totals["expected_cash_out"]) == (250.0, 187.5, 1250.0, 937.5)
    curve = forecast.liability_curve(forecast.scenario_totals(base, forecast.scenarios(spark)))
    rows = curve.orderBy("day").collect()
    assert len(rows) == 61
    assert rows[0]["cumulative_redeemed"] == 0 and rows[0]["remaining_liability"] == 1250
    for r in rows:
        assert r["cumulative_redeemed"] + r["remaining_liability"] == pytest.approx(1250)
    assert all(a["cumulative_redeemed"] <= b["cumulative_redeemed"]
               for a, b in zip(rows, rows[1:]))
    weekly = forecast.liability_weekly(curve).orderBy("week").collect()
    assert [w["week"] for w in weekly] == list(range(9))
    assert weekly[0]["remaining_liability"] == 1250


def test_scenario_grid_by_segment(spark):
    refs = spark.createDataFrame([("a", "sent")] * 4 + [("b", "converted")] * 8,
                                 "seg string, status string")
    grid = forecast.scenarios(spark, [(1, 0.5, 0.5, 10.0, 2.0, 30, 1.0),
                                      (2, 0.25, 1.0, 5.0, 4.0, 90, 2.0)])
    base = forecast.forecast_baseline(refs, ["seg"])
    out = {(r["seg"], r["scenario_id"]): r["total_liability"] for r in
           forecast.scenario_totals(base, grid, ["seg"]).collect()}
    assert out == {("a", 1): 4.0, ("a", 2): 8.0, ("b", 1): 8.0, ("b", 2): 16.0}
    curve = forecast.liability_curve(forecast.scenario_totals(base, grid, ["seg"]), ["seg"])
    assert curve.count() == 2 * 31 + 2 * 91


def test_daily_reward_forecast_matches_brute_force(spark):
    ledger = spark.createDataFrame(
        [(ts("2024-01-01 10:00"), ts("2024-01-03 00:00")), (ts("2024-01-01 11:00"), None),
         (ts("2024-01-04 00:00"), ts("2024-01-20 00:00")), (None, None)],
        "awarded_at timestamp_ntz, redeemed_at timestamp_ntz")
    out = forecast.daily_reward_forecast(ledger, 0.75, 14.0, 5.0, 10).collect()
    awards = [dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(2024, 1, 4)]
    redeems = [dt.date(2024, 1, 3), dt.date(2024, 1, 20)]
    import math
    assert len(out) == 14
    for r in out:
        d = r["d"]
        mine = [a for a in awards if a <= d]
        assert r["awards_to_date"] == len(mine)
        exp = 5.0 * sum(0.75 * (1 - math.exp(-(d - a).days / 14.0)) for a in mine)
        assert r["expected_redeemed"] == pytest.approx(exp, abs=1e-9)
        assert r["actual_redeemed"] == 5.0 * len([x for x in redeems if x <= d])
        assert r["expected_outstanding"] == pytest.approx(5.0 * len(mine) - exp, abs=1e-9)


@pytest.mark.parametrize("outside,total,passed", [(1, 1000, True), (2, 1000, False),
                                                  (0, 0, True)])
def test_events_in_window(spark, outside, total, passed):
    rows = [dict(event_id=i, user_id=1, event_type="app_open",
                 event_at=ts("2023-12-31 23:59:59") if i < outside else ts("2024-06-30 23:59:59"))
            for i in range(total)]
    rows += [dict(event_id=10_000, user_id=1, event_type="install", event_at=ts("2020-01-01 00:00")),
             dict(event_id=10_001, user_id=1, event_type=None, event_at=ts("2020-01-01 00:00"))]
    out = quality.check_events_in_window(staging.stg_events(raw(spark, "app_events", rows)))
    row = out.first()
    assert row["passed"] is passed
    assert row["total_events"] == total and row["outside_window"] == outside


def test_not_null_and_unique_checks(spark):
    users = raw(spark, "app_users", [dict(user_id=1, school_id=None), dict(user_id=2, school_id=3),
                                     dict(user_id=2, school_id=4), dict(user_id=None)])
    assert quality.check_not_null(users, "school_id").count() == 2
    assert sorted_rows(quality.check_unique(users, "user_id")) == [(2, 2)]
    assert quality.check_not_null(users.limit(0), "school_id").count() == 0


def _contract(spark, name, field, days, min_rows, tests=()):
    return spark.createDataFrame(
        [(name, "mart", "team", "", "k", field, (days, min_rows), list(tests))],
        RAW_SCHEMAS["data_contracts"])


def test_contract_freshness_boundaries(spark):
    table = spark.createDataFrame([(ts("2024-01-01 00:00"),)], "t timestamp_ntz")
    contracts = _contract(spark, "fact", "t", 1, 1).unionByName(
        _contract(spark, "nofield", "missing", 1, 0)).unionByName(
        _contract(spark, "gone", "t", None, None))
    resolve = {"fact": table, "nofield": table}.get
    fresh = quality.table_freshness(spark, contracts, resolve)

    def status(as_of):
        return {r["dataset"]: (r["status"], r["checks"]) for r in
                quality.contract_status(fresh, contracts, as_of).collect()}

    exactly = status(dt.datetime(2024, 1, 2, 0, 0, 0))
    assert exactly["fact"] == ("PASS", "ROWCOUNT_OK, FRESHNESS_COL=t, FRESH_OK")
    later = status(dt.datetime(2024, 1, 2, 0, 0, 1))
    assert later["fact"] == ("FAIL", "ROWCOUNT_OK, FRESHNESS_COL=t, STALE>1d")
    assert later["nofield"] == ("ERROR", "ROWCOUNT_OK, FRESHNESS_COL_MISSING=_ingested_at,"
                                         "missing, FRESH_NA")
    assert later["gone"] == ("ERROR", "TABLE_MISSING")
    summary = quality.contract_summary(quality.contract_status(
        fresh, contracts, dt.datetime(2024, 1, 2, 0, 0, 1))).first()
    assert (summary["passed"], summary["failed"], summary["errors"]) == (0, 1, 2)


def test_check_suite_statuses(spark):
    table = spark.createDataFrame([(1,), (1,), (None,)], "k long")
    contracts = _contract(spark, "t", "k", 1, 1, ["not_null(k)", "unique(k)", "unique(zz)",
                                                   "other(k)"])
    out = {r["test"]: (r["failures"], r["status"]) for r in
           quality.check_suite(spark, contracts, {"t": table}.get).collect()}
    assert out == {"not_null(k)": (1, "fail"), "unique(k)": (1, "fail"),
                   "unique(zz)": (None, "error"), "other(k)": (None, "error")}


def _snapshot(run_id, cols):
    return (run_id, "", "", [("main", t, c, typ, "YES") for t, c, typ in cols])


def test_csv_round_trip(spark, tmp_path):
    # Made-up payloads with quotes, commas, braces and non-ASCII text.
    rows = [dict(event_id=1, user_id=2, event_type="reward_awarded",
                 event_at=dt.datetime(2024, 1, 1, 0, 0, 0, 123456),
                 metadata_json='{"reward_type":"referrer_bonus","note":"a, \\"b\\" ü"}'),
            dict(event_id=1, user_id=2, event_type="reward_awarded",
                 event_at=dt.datetime(2024, 1, 1, 0, 0, 0, 123456),
                 metadata_json='{"reward_type":"referrer_bonus","note":"a, \\"b\\" ü"}'),
            dict(event_id=3, user_id=None, event_type=None, event_at=None, metadata_json=None),
            dict(event_id=4, user_id=5, event_type="app_open", metadata_json="{}\nline two")]
    events = raw(spark, "app_events", rows)
    path = str(tmp_path / "events_csv")
    csv_source.csv_export(events, path)
    back = csv_source.csv_read(spark, path, RAW_SCHEMAS["app_events"])
    assert sorted_rows(back) == sorted_rows(events)
    empty = str(tmp_path / "empty_csv")
    assert not csv_source.csv_export(events.limit(0), empty)
    assert not os.path.exists(empty)
    assert csv_source.csv_read(spark, empty, RAW_SCHEMAS["app_events"]).count() == 0
    schools = raw(spark, "schools", [dict(school_id=1, zip_code="01234", name="A")])
    spath = str(tmp_path / "schools_csv")
    csv_source.csv_export(schools, spath)
    assert csv_source.csv_read(spark, spath, RAW_SCHEMAS["schools"]).first()["zip_code"] == "01234"
