"""Forecast of redemptions of open rewards, learned from how long earlier awards stayed open.

Awards are first counted by age, so all later steps work on a few rows per day of history. The model is the
share of awards still open at each age. Awards that were open at the cutoff count until then, so young
awards neither look unredeemed nor are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.columns import micros_between

DAY = 86_400_000_000
HORIZONS = (30, 60, 90)


def awards_by_age(fct_rewards: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Awards made before the cutoff, counted by full days.

    age: from award to cutoff; redeemed_age: from award to a redemption before the cutoff, else NULL;
    days_ahead: from the cutoff to a later redemption, else NULL. A redemption dated before its award counts
    for age 0.
    """
    at = F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    days = lambda start, end: F.floor(micros_between(start, end) / DAY).cast("int")
    return (fct_rewards.filter(F.col("awarded_at") < at)
            .select(days("awarded_at", at).alias("age"),
                    F.when(F.col("redeemed_at") < at, F.greatest(days("awarded_at", "redeemed_at"), F.lit(0))).alias("redeemed_age"),
                    F.when(F.col("redeemed_at") >= at, days(at, "redeemed_at")).alias("days_ahead"))
            .groupBy("age", "redeemed_age", "days_ahead").agg(F.count(F.lit(1)).alias("awards")))


def fit(awards: DataFrame) -> DataFrame:
    """The share of awards still open in the middle of each day of age (age, still_open); no later redemption is used.

    Awards whose age ends at the cutoff were at risk for half of their last day. The windows order one row
    per day of history.
    """
    seen = (awards.groupBy(F.coalesce("redeemed_age", "age").alias("age"))
            .agg(F.sum("awards").alias("ended"), F.sum(F.when(F.col("redeemed_age").isNotNull(), F.col("awards"))
                                                       .otherwise(0)).alias("redeemed")))
    ages = seen.agg(F.max("age").alias("oldest")).select(F.explode(F.sequence(F.lit(0), "oldest")).alias("age"))
    by_age = Window.orderBy("age")
    later, earlier = by_age.rowsBetween(0, Window.unboundedFollowing), by_age.rowsBetween(Window.unboundedPreceding, -1)
    return (ages.join(seen, "age", "left").na.fill(0, ["ended", "redeemed"])
            .withColumn("at_risk", F.sum("ended").over(later) - (F.col("ended") - F.col("redeemed")) / 2)
            .withColumn("stay", 1 - F.col("redeemed") / F.col("at_risk"))
            .withColumn("open_before", F.coalesce(F.product("stay").over(earlier), F.lit(1.0)))
            .select("age", (F.col("open_before") * (1 + F.col("stay")) / 2).alias("still_open")))


def redemption_forecast(awards: DataFrame, model: DataFrame, reward_amount: float = 5,
                        horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Expected and actual redemptions of the open awards, one row per horizon in days.

    Awards older than all that the model knows are expected to stay open.
    """
    waiting = awards.filter("redeemed_age is null")
    horizon = F.explode(F.array(*map(F.lit, horizons))).alias("horizon_days")
    known = waiting.agg(F.coalesce(F.sum("awards"), F.lit(0)).alias("open_awards"), *[
        F.coalesce(F.sum(F.when(F.col("days_ahead") < h, F.col("awards"))), F.lit(0)).alias(f"within_{h}") for h in horizons])
    actual = known.select("open_awards", F.inline(F.array(*[
        F.struct(F.lit(h).alias("horizon_days"), F.col(f"within_{h}").alias("actual_redemptions")) for h in horizons])))

    model = model.withColumn("oldest", F.max("age").over(Window.partitionBy()))
    then = model.select(F.col("age").alias("age_then"), F.col("still_open").alias("open_then"))
    ahead = (waiting.groupBy("age").agg(F.sum("awards").alias("awards")).join(model, "age")
             .select("age", "awards", "still_open", "oldest", horizon)
             .withColumn("age_then", F.least(F.col("age") + F.col("horizon_days"), F.col("oldest"))).join(then, "age_then"))
    # Decimals add up to the same sum in any order.
    redeemed = (F.col("awards") * (1 - F.col("open_then") / F.col("still_open"))).cast("decimal(28,9)")
    expected = ahead.groupBy("horizon_days").agg(F.sum(redeemed).cast("double").alias("expected_redemptions"))
    return (actual.join(expected, "horizon_days", "left").na.fill(0.0, ["expected_redemptions"])
            .select("horizon_days", "open_awards", "expected_redemptions",
                    (F.col("expected_redemptions") * reward_amount).alias("expected_cost"), "actual_redemptions"))
