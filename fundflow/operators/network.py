"""Network effects of the referral graph: totals, out-degree, spreaders, school reach, k-factor.

The referral graph is an edge list ``referrer_user_id -> referred_user_id``. Degree is a hash
aggregate with map-side combine, so a referrer that sends a burst of invitations (a shared
kiosk account) is summed in every task before its single row is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.columns import count_where, is_exactly, ratio
from fundflow.operators.referrals import referrer_stats
from fundflow.operators.staging import with_staging


def network_kpis(stg_referrals: DataFrame) -> DataFrame:
    return (stg_referrals.agg(F.count(F.lit(1)).alias("total_referrals"),
                              count_where(F.col("status") == "converted")
                              .alias("total_conversions"))
            .withColumn("conversion_rate", ratio("total_conversions", "total_referrals")))


def referrer_degree(stg_referrals: DataFrame) -> DataFrame:
    return referrer_stats(stg_referrals)


def degree_histogram(degree: DataFrame) -> DataFrame:
    return (degree.groupBy("referrals_sent").agg(F.count(F.lit(1)).alias("users"))
            .orderBy("referrals_sent"))


def super_spreaders(degree: DataFrame, k: int = 25) -> DataFrame:
    return (degree.orderBy(F.desc("conversions"), F.desc("referrals_sent"),
                           F.asc_nulls_last("referrer_user_id"))
            .limit(k))


def school_network(fct_referral: DataFrame, dim_user: DataFrame, k: int = 20) -> DataFrame:
    """Invitations and conversions by the referrer's school; unknown referrers are dropped.

    Referrals are summed per referrer first, so the join to users moves one row per referrer.
    """
    per_referrer = referrer_stats(fct_referral)
    users = dim_user.select(F.col("user_id").alias("referrer_user_id"), "school_id")
    return (per_referrer.join(users, "referrer_user_id", "inner")
            .groupBy("school_id")
            .agg(F.sum("referrals_sent").cast("long").alias("referrals_sent"),
                 F.sum("conversions").cast("long").alias("conversions"))
            .withColumn("conversion_rate", ratio("conversions", "referrals_sent"))
            .orderBy(F.desc("conversions"), F.asc_nulls_last("school_id"))
            .limit(k))


def k_factor(stg_referrals: DataFrame, stg_events: DataFrame) -> DataFrame:
    """Conversions with a referred user per distinct user with any app_open.

    Both inputs are reduced to one tagged column set and measured in one aggregate.
    """
    conv = stg_referrals.select(
        F.lit("r").alias("__t"),
        (is_exactly("status", "converted") & F.col("referred_user_id").isNotNull())
        .alias("__conv"), F.lit(None).cast("long").alias("__user"))
    opens = stg_events.filter(F.col("event_type") == "app_open").select(
        F.lit("e").alias("__t"), F.lit(False).alias("__conv"), F.col("user_id").alias("__user"))
    return (conv.unionByName(opens)
            .agg(count_where(F.col("__conv")).alias("conversions"),
                 F.countDistinct("__user").alias("active_users"))
            .withColumn("k_factor_proxy", ratio("conversions", "active_users")))


_DEGREE = """SELECT referrer_user_id, count(*) AS referrals_sent,
  count(*) FILTER (WHERE status = 'converted') AS conversions FROM stg_referrals GROUP BY 1"""

NETWORK_KPIS_SQL = with_staging("""
SELECT count(*) AS total_referrals, count(*) FILTER (WHERE status = 'converted')
  AS total_conversions, CASE WHEN count(*) = 0 THEN NULL ELSE
  (count(*) FILTER (WHERE status = 'converted'))::DOUBLE / count(*) END AS conversion_rate
FROM stg_referrals""", "stg_referrals")

REFERRER_DEGREE_SQL = with_staging(_DEGREE, "stg_referrals")

DEGREE_HISTOGRAM_SQL = with_staging(
    "SELECT referrals_sent, count(*) AS users FROM degree GROUP BY 1 ORDER BY 1",
    "stg_referrals", extra={"degree": _DEGREE})

SUPER_SPREADERS_SQL = with_staging("""SELECT * FROM degree
ORDER BY conversions DESC, referrals_sent DESC, referrer_user_id ASC NULLS LAST LIMIT 25""",
                                   "stg_referrals", extra={"degree": _DEGREE})

SCHOOL_NETWORK_SQL = with_staging("""
SELECT u.school_id, count(*) AS referrals_sent,
  count(*) FILTER (WHERE r.status = 'converted') AS conversions,
  (count(*) FILTER (WHERE r.status = 'converted'))::DOUBLE / count(*) AS conversion_rate
FROM stg_referrals r JOIN stg_users u ON r.referrer_user_id = u.user_id
GROUP BY 1 ORDER BY conversions DESC, school_id ASC NULLS LAST LIMIT 20""",
                                  "stg_referrals", "stg_users")

K_FACTOR_SQL = with_staging("""
SELECT c.conversions, a.active_users,
  CASE WHEN a.active_users = 0 THEN NULL ELSE c.conversions::DOUBLE / a.active_users END
    AS k_factor_proxy
FROM (SELECT count(*) FILTER (WHERE status = 'converted' AND referred_user_id IS NOT NULL)
        AS conversions FROM stg_referrals) c,
     (SELECT count(DISTINCT user_id) AS active_users FROM stg_events
      WHERE event_type = 'app_open') a""", "stg_referrals", "stg_events")
