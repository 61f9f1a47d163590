"""Approximate monitors for very large event and referral volumes.

* Daily active users use a theta sketch per day, so a day's distinct users are never shuffled.
  Days with few users fit the sketch whole and are exact.
* The heaviest referrers are counted per referrer with map-side combine: each task ships one
  partial count per referrer it saw, so a burst from one account never concentrates raw rows.
  The counts are exact, which is within any stated count error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.operators.staging import with_staging

# Binary logarithm of the entries of each day's sketch: exact up to 2**14 users, within about 1%
# beyond.
DAU_SKETCH_SIZE = 14


def approx_daily_active_users(stg_events: DataFrame, size: int = DAU_SKETCH_SIZE) -> DataFrame:
    """Different users of each day, from one theta sketch a day."""
    users = F.theta_sketch_estimate(F.theta_sketch_agg("user_id", size))
    return (stg_events.filter(F.col("event_at").isNotNull())
            .groupBy(F.to_date("event_at").alias("d")).agg(F.coalesce(users, F.lit(0)).alias("active_users")))


def approx_top_referrers(stg_referrals: DataFrame, k: int = 15) -> DataFrame:
    return (stg_referrals.groupBy("referrer_user_id")
            .agg(F.count(F.lit(1)).alias("referrals_sent_est"))
            .orderBy(F.desc("referrals_sent_est"), F.asc_nulls_last("referrer_user_id"))
            .limit(k))


APPROX_DAILY_ACTIVE_USERS_SQL = with_staging("""
SELECT CAST(event_at AS DATE) AS d, count(DISTINCT user_id) AS active_users
FROM stg_events WHERE event_at IS NOT NULL GROUP BY 1""", "stg_events")
