"""Forecast redemptions against simulated ones. The awards are made up for the test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fundflow.operators.redemptions import awards_by_age, fit, redemption_forecast

CUTOFF = dt.datetime(2024, 5, 1)
LEDGER = "awarded_at timestamp_ntz, redeemed_at timestamp_ntz"


def forecast(ledger):
    awards = awards_by_age(ledger, CUTOFF)
    return [tuple(r) for r in redemption_forecast(awards, fit(awards), 2).orderBy("horizon_days").collect()]


def test_forecast_is_near_and_uses_no_later_event(spark):
    rng, rows = random.Random(3), [(None, None), (dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 1))]
    for _ in range(6000):
        awarded = CUTOFF + dt.timedelta(days=rng.uniform(-150, 60))
        # Seven of ten are redeemed, most of them within some weeks.
        rows.append((awarded, awarded + dt.timedelta(days=rng.expovariate(1 / 25)) if rng.random() < 0.7 else None))
    ledger = spark.createDataFrame(rows, LEDGER)
    got, before = forecast(ledger), [r for r in rows if r[0] and r[0] < CUTOFF]
    still_open = [r for r in before if r[1] is None or r[1] >= CUTOFF]
    for (days, n, expected, cost, actual), horizon in zip(got, (30, 60, 90), strict=True):
        assert (days, n, cost) == (horizon, len(still_open), 2 * expected)
        assert actual == sum(r[1] is not None and r[1] < CUTOFF + dt.timedelta(days=horizon) for r in still_open) > 200
        assert abs(expected - actual) < 0.2 * actual
    assert got[0][2] <= got[1][2] <= got[2][2] <= len(still_open)
    later = F.when(F.col("redeemed_at") < F.lit("2024-05-01").cast("timestamp_ntz"), F.col("redeemed_at"))
    assert [r[2] for r in forecast(ledger.withColumn("redeemed_at", later))] == [r[2] for r in got]


def test_forecast_without_open_or_any_awards(spark):
    done = spark.createDataFrame([(dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 2))], LEDGER)
    for ledger in (done, done.limit(0)):
        assert forecast(ledger) == [(h, 0, 0.0, 0.0, 0) for h in (30, 60, 90)]
