"""Reward-liability forecast.

A scenario grid (conversion rate, redemption rate, redemption delay, reward amount, horizon)
is applied to the referral baseline, optionally per segment, so one job evaluates a whole
grid of scenarios.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.functions.columns import count_where
from fundflow.operators.referrals import with_fct_rewards
from fundflow.operators.staging import with_staging

SCENARIO_SCHEMA = T.StructType([
    T.StructField("scenario_id", T.IntegerType()),
    T.StructField("conv_rate", T.DoubleType()),
    T.StructField("redeem_rate", T.DoubleType()),
    T.StructField("avg_days_to_redeem", T.DoubleType()),
    T.StructField("reward_amount", T.DoubleType()),
    T.StructField("forecast_days", T.IntegerType()),
    T.StructField("awards_per_conversion", T.DoubleType()),
])

# The programme's default scenario: 25% conversion, 75% redeemed after 14 days on average,
# a 5-unit reward, a 60-day horizon and one award per conversion.
DEFAULT_SCENARIO = (1, 0.25, 0.75, 14.0, 5.0, 60, 1.0)


def scenarios(spark: SparkSession, rows: Sequence[tuple] = (DEFAULT_SCENARIO,)) -> DataFrame:
    return spark.createDataFrame(list(rows), SCENARIO_SCHEMA)


def forecast_baseline(fct_referral: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Referral count and historical conversions, overall or per segment."""
    return fct_referral.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_referrals"),
        count_where(F.col("status") == "converted").alias("historical_conversions"))


# Multiples of the mean waiting time after which an award's share no longer shows in a double.
DECAYED_AFTER = 40

# Parts into which a scenario grid is dealt, so that a long one is worked on by many tasks.
GRID_PARTS = 32


def scenario_totals(baseline: DataFrame, scenario_table, by: Sequence[str] = ()) -> DataFrame:
    """Every baseline row (overall or per segment) under every scenario of the grid.

    The grid is a DataFrame or a list of rows in SCENARIO_SCHEMA order, of any length. It is dealt
    into parts, and each part meets its own copy of the baseline.
    """
    if not isinstance(scenario_table, DataFrame):
        scenario_table = scenarios(baseline.sparkSession, scenario_table)
    grid = scenario_table.select(*SCENARIO_SCHEMA.names).withColumn(
        "__part", F.pmod(F.xxhash64(*SCENARIO_SCHEMA.names), F.lit(GRID_PARTS)))
    copies = baseline.withColumn("__part", F.explode(F.sequence(
        F.lit(0).cast("long"), F.lit(GRID_PARTS - 1).cast("long"))))
    awards = F.col("total_referrals") * F.col("conv_rate") * F.col("awards_per_conversion")
    return (copies.join(grid, "__part")
            .withColumn("expected_awards", awards)
            .withColumn("expected_redeems", F.col("expected_awards") * F.col("redeem_rate"))
            .select(*by, "scenario_id", "total_referrals", "conv_rate", "redeem_rate",
                    "avg_days_to_redeem", "reward_amount", "forecast_days", "expected_awards",
                    "expected_redeems",
                    (F.col("expected_awards") * F.col("reward_amount")).alias("total_liability"),
                    (F.col("expected_redeems") * F.col("reward_amount"))
                    .alias("expected_cash_out")))


def liability_curve(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per scenario and day 0..forecast_days: redeemed value and remaining liability."""
    r = F.col("expected_redeems") * (F.lit(1.0) - F.exp(-F.col("day") / F.col("avg_days_to_redeem")))
    return (totals.withColumn("day", F.explode(F.sequence(F.lit(0), F.col("forecast_days"))))
            .select(*by, "scenario_id", F.col("day").cast("int").alias("day"),
                    (r * F.col("reward_amount")).alias("cumulative_redeemed"),
                    ((F.col("expected_awards") - r) * F.col("reward_amount"))
                    .alias("remaining_liability")))


def liability_weekly(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Weeks of the curve: redemptions at end of week, liability at start of week (maxima)."""
    return (curve.groupBy(*by, "scenario_id", (F.col("day") / 7).cast("int").alias("week"))
            .agg(F.max("cumulative_redeemed").alias("cumulative_redeemed"),
                 F.max("remaining_liability").alias("remaining_liability")))


def daily_reward_forecast(fct_rewards: DataFrame, redeem_rate: float = 0.75,
                          avg_days_to_redeem: float = 14.0, reward_amount: float = 5.0,
                          forecast_days: int = 60) -> DataFrame:
    """Per day from the first award to the last award plus the horizon: awards to date,
    expected and actual redemptions, and expected outstanding liability.

    Awards are first counted per award date; the day axis holds one row per calendar day.
    Awards still waiting on day d are n_a * exp(-(d - a) / tau) summed over award dates a. Each
    award date adds its share to the days that follow, until that is too small for a double to
    show. A redemption dated before the first award counts from the first day on.
    """
    tau = float(avg_days_to_redeem)
    dated = fct_rewards.filter(F.col("awarded_at").isNotNull()).select(
        F.to_date("awarded_at").alias("a"), F.to_date("redeemed_at").alias("r"))
    awards = dated.groupBy(F.col("a").alias("d")).agg(F.count(F.lit(1)).alias("n_award"))
    bounds = dated.agg(F.min("a").alias("lo"), F.max("a").alias("hi"), F.min("r").alias("first"))
    redeems = (dated.filter(F.col("r").isNotNull()).groupBy(F.col("r").alias("d"))
               .agg(F.count(F.lit(1)).alias("n_redeem")))
    ages = F.sequence(F.lit(0), F.lit(math.ceil(DECAYED_AFTER * tau)))
    waiting = (awards.select("d", "n_award", F.explode(ages).alias("age"))
               .groupBy(F.date_add("d", F.col("age")).alias("d"))
               .agg(F.sum(F.col("n_award") * F.exp(-F.col("age") / tau)).alias("waiting")))
    axis = bounds.filter(F.col("lo").isNotNull()).select("lo", F.explode(
        F.sequence(F.least("lo", "first"), F.date_add("hi", forecast_days))).alias("d"))
    w = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (axis.join(awards, "d", "left").join(redeems, "d", "left").join(waiting, "d", "left")
            .select("d", "lo", F.coalesce("waiting", F.lit(0.0)).alias("waiting"),
                    F.sum(F.coalesce("n_award", F.lit(0))).over(w).cast("long").alias("awards_to_date"),
                    F.sum(F.coalesce("n_redeem", F.lit(0))).over(w).cast("long").alias("redeemed_to_date"))
            .filter("d >= lo"))
    expected = F.lit(reward_amount * redeem_rate) * (F.col("awards_to_date") - F.col("waiting"))
    return days.select(
        "d", "awards_to_date", expected.alias("expected_redeemed"),
        (F.lit(reward_amount) * F.col("redeemed_to_date")).alias("actual_redeemed"),
        (F.lit(reward_amount) * F.col("awards_to_date") - expected).alias("expected_outstanding")
    ).orderBy("d")


_BASELINE_BODY = """SELECT count(*) AS total_referrals,
  count(*) FILTER (WHERE status = 'converted') AS historical_conversions FROM stg_referrals"""

FORECAST_BASELINE_SQL = with_staging(_BASELINE_BODY, "stg_referrals")

_TOTALS_BODY = """
SELECT 1 AS scenario_id, total_referrals, 0.25::DOUBLE AS conv_rate, 0.75::DOUBLE AS redeem_rate,
  14.0::DOUBLE AS avg_days_to_redeem, 5.0::DOUBLE AS reward_amount, 60 AS forecast_days,
  total_referrals * 0.25 AS expected_awards, total_referrals * 0.25 * 0.75 AS expected_redeems,
  total_referrals * 0.25 * 5.0 AS total_liability,
  total_referrals * 0.25 * 0.75 * 5.0 AS expected_cash_out
FROM baseline"""

SCENARIO_TOTALS_SQL = with_staging(_TOTALS_BODY, "stg_referrals",
                                   extra={"baseline": _BASELINE_BODY})

_CURVE_BODY = """
SELECT scenario_id, day::INTEGER AS day,
  expected_redeems * (1 - exp(-day / avg_days_to_redeem)) * reward_amount AS cumulative_redeemed,
  (expected_awards - expected_redeems * (1 - exp(-day / avg_days_to_redeem))) * reward_amount
    AS remaining_liability
FROM totals, range(0, 61) r(day)"""

LIABILITY_CURVE_SQL = with_staging(_CURVE_BODY, "stg_referrals",
                                   extra={"baseline": _BASELINE_BODY, "totals": _TOTALS_BODY})

LIABILITY_WEEKLY_SQL = with_staging("""
SELECT scenario_id, (day // 7)::INTEGER AS week, max(cumulative_redeemed) AS cumulative_redeemed,
  max(remaining_liability) AS remaining_liability FROM curve GROUP BY 1, 2""", "stg_referrals",
                                    extra={"baseline": _BASELINE_BODY, "totals": _TOTALS_BODY,
                                           "curve": _CURVE_BODY})

DAILY_REWARD_FORECAST_SQL = with_fct_rewards("""
SELECT d.d::DATE AS d, count(l.a) AS awards_to_date,
  coalesce(5.0 * sum(0.75 * (1 - exp(-(d.d::DATE - l.a) / 14.0))), 0) AS expected_redeemed,
  (SELECT 5.0 * count(*) FROM ledger x WHERE x.r <= d.d::DATE) AS actual_redeemed,
  5.0 * count(l.a) - coalesce(5.0 * sum(0.75 * (1 - exp(-(d.d::DATE - l.a) / 14.0))), 0)
    AS expected_outstanding
FROM (SELECT unnest(generate_series(min(a)::TIMESTAMP, max(a)::TIMESTAMP + INTERVAL 60 DAY,
        INTERVAL 1 DAY)) AS d FROM ledger) d
LEFT JOIN ledger l ON l.a <= d.d::DATE
GROUP BY d.d ORDER BY 1""", extra={"ledger": """SELECT CAST(awarded_at AS DATE) AS a,
  CAST(redeemed_at AS DATE) AS r FROM fct_rewards WHERE awarded_at IS NOT NULL"""})
