"""Exports, forecasts and published reads on odd rows, and joins that nobody needs."""

import datetime as dt

import pytest
from pyspark.errors import ParseException

from fundflow.operators import forecast, product
from fundflow.plans import jobs
from fundflow.sources import snapshots
from fundflow.sources.csv import csv_export, csv_ingest, csv_read


def test_padded_text_survives_the_csv_round_trip(spark, tmp_path):
    rows = spark.createDataFrame([(1, "app_open "), (2, "  x"), (3, " "), (4, None), (5, 'a "b", c\n d ')],
                                 "n long, text string")
    assert csv_export(rows, str(tmp_path / "out"))
    assert sorted(csv_read(spark, str(tmp_path / "out"), rows.schema).collect()) == sorted(rows.collect())
    stamped = csv_ingest(spark, str(tmp_path / "out"), rows.schema, dt.datetime(2024, 1, 2))
    assert {r["_ingested_at"] for r in stamped.collect()} == {dt.datetime(2024, 1, 2)} and stamped.count() == 5


def rewards(spark, rows):
    days = [tuple(dt.datetime.fromisoformat(x) if x else None for x in row) for row in rows]
    return spark.createDataFrame(days, "awarded_at timestamp_ntz, redeemed_at timestamp_ntz")


def test_forecast_counts_redemptions_before_the_first_award(spark):
    got = forecast.daily_reward_forecast(rewards(spark, [("2024-01-10", "2024-01-05")])).collect()
    assert got[0].d == dt.date(2024, 1, 10) and {r.actual_redeemed for r in got} == {5.0} and len(got) == 61


def test_forecast_stays_finite_over_decades(spark):
    got = {r.d: r for r in forecast.daily_reward_forecast(
        rewards(spark, [("1970-01-01", None), ("2024-01-01", None)])).collect()}
    late = got[dt.date(2024, 1, 1)]
    assert late.awards_to_date == 2 and late.expected_redeemed == pytest.approx(3.75)
    assert got[dt.date(1970, 1, 1)].expected_redeemed == 0


def test_published_tables_can_only_be_queried(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshots, "current_run", lambda *a: "run")
    monkeypatch.setattr(snapshots, "committed_tables", lambda *a: {})
    assert snapshots.query_published(spark, "", "SELECT :n AS n -- a note", {"n": 3}).first().n == 3
    with pytest.raises(ParseException):
        snapshots.query_published(spark, "", f"INSERT OVERWRITE DIRECTORY '{tmp_path}' USING parquet SELECT 1")


def test_status_counts_read_referrals_only(spark, data_dir):
    plan = jobs.referral_status_counts(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "referral" in plan and "metadata_json" not in plan and "purchase_id" not in plan


def test_open_date_ranges(spark):
    events = spark.createDataFrame([("app_open", dt.datetime(2024, 1, d)) for d in (1, 2, 3)] + [("app_open", None)],
                                   "event_type string, event_at timestamp_ntz")
    for (start, end), n in {(None, None): 3, ("2024-01-02", None): 2, (None, "2024-01-02"): 2}.items():
        assert product.engagement_funnel(events, start, end).first().app_opens == n
