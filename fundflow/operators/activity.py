"""Engagement and growth facts: per-user and per-school days, cohorts, segments, latency.

All of these are grouped aggregates with map-side combine. Where users are joined to events,
events are first reduced to one row per user and day or week, so the hot kiosk account
contributes a handful of rows to the join rather than a tenth of all events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.columns import (
    count_where, hours_between, is_exactly, monday_of, money_sum, ratio,
)
from fundflow.functions.ranking import nearest_rank_percentiles
from fundflow.operators.referrals import with_fct_referral, with_fct_rewards
from fundflow.operators.staging import with_staging

ACTIVITY_START = dt.date(2024, 1, 1)
ACTIVITY_END = dt.date(2024, 6, 30)


def user_day_activity(stg_events: DataFrame, fct_purchase: DataFrame) -> DataFrame:
    """Per user and day: events, opens, completed scans, purchases and spend."""
    t = F.col("event_type")
    ev = (stg_events.filter(F.col("event_at").isNotNull())
          .groupBy("user_id", F.to_date("event_at").alias("d"))
          .agg(F.count(F.lit(1)).alias("events"),
               count_where(t == "app_open").alias("app_opens"),
               count_where(t == "receipt_scan_completed").alias("scans_completed")))
    pu = (fct_purchase.filter(F.col("purchase_date").isNotNull())
          .groupBy("user_id", F.col("purchase_date").alias("d"))
          .agg(F.count(F.lit(1)).alias("purchases"),
               F.sum(F.round(F.col("price_paid") * 100).cast("long")).alias("__cents")))
    j = ev.join(pu, ["user_id", "d"], "full")
    zero = F.lit(0).cast("long")
    return j.select("user_id", "d",
                    F.coalesce("events", zero).alias("events"),
                    F.coalesce("app_opens", zero).alias("app_opens"),
                    F.coalesce("scans_completed", zero).alias("scans_completed"),
                    F.coalesce("purchases", zero).alias("purchases"),
                    (F.coalesce("__cents", zero).cast("decimal(38,0)") / 100).cast("double")
                    .alias("spend"))


def school_day_activity(fct_purchase: DataFrame) -> DataFrame:
    return (fct_purchase.groupBy("school_id", "purchase_date")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.countDistinct("user_id").alias("buyers"),
                 money_sum("price_paid").alias("spend"),
                 F.sum("points_earned").cast("long").alias("points")))


def retention_cohorts(stg_users: DataFrame, stg_events: DataFrame, start=ACTIVITY_START,
                      end=ACTIVITY_END, weeks: int = 12) -> DataFrame:
    """Weekly signup cohorts and the share opening the app in each following week."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    members = (stg_users.select("user_id", F.to_date("created_at").alias("c"))
               .filter((F.col("c") >= lo) & (F.col("c") <= hi))
               .select("user_id", monday_of("c").alias("cohort_week")))
    sizes = members.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    opens = (stg_events.filter((F.col("event_type") == "app_open") & F.col("event_at").isNotNull())
             .select("user_id", monday_of(F.to_date("event_at")).alias("wk"))
             .distinct())
    active = (members.join(opens, "user_id")
              .withColumn("week_offset", (F.datediff("wk", "cohort_week") / 7).cast("int"))
              .filter((F.col("week_offset") >= 0) & (F.col("week_offset") <= weeks))
              .groupBy("cohort_week", "week_offset")
              .agg(F.countDistinct("user_id").alias("active_users")))
    grid = (sizes.withColumn("week_offset", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
            .filter(F.date_add("cohort_week", F.col("week_offset") * 7) <= hi))
    return (grid.join(active, ["cohort_week", "week_offset"], "left")
            .select("cohort_week", F.col("week_offset").cast("int"), "cohort_size",
                    F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"))
            .withColumn("retention_rate", ratio("active_users", "cohort_size")))


def conversion_by_segment(fct_referral: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Conversion and eligibility by the referrer's channel, user type and school, and overall,
    as one grouping-sets aggregate over per-referrer sums."""
    per_ref = fct_referral.groupBy("referrer_user_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(F.col("status") == "converted").alias("conv"),
        count_where(F.col("eligible_referral")).alias("elig"))
    users = dim_user.select(F.col("user_id").alias("referrer_user_id"), "marketing_channel",
                            "user_type", F.col("school_id").cast("string").alias("school"))
    j = per_ref.join(users, "referrer_user_id", "left")
    g = j.groupingSets([["marketing_channel"], ["user_type"], ["school"], []],
                       "marketing_channel", "user_type", "school").agg(
        F.sum("n").cast("long").alias("referrals"),
        F.sum("conv").cast("long").alias("conversions"),
        F.sum("elig").cast("long").alias("eligible"),
        F.grouping("marketing_channel").alias("__gc"), F.grouping("user_type").alias("__gu"),
        F.grouping("school").alias("__gs"))
    kind = (F.when(F.col("__gc") == 0, F.lit("channel"))
            .when(F.col("__gu") == 0, F.lit("user_type"))
            .when(F.col("__gs") == 0, F.lit("school")).otherwise(F.lit("all")))
    value = (F.when(F.col("__gc") == 0, F.col("marketing_channel"))
             .when(F.col("__gu") == 0, F.col("user_type"))
             .when(F.col("__gs") == 0, F.col("school")))
    return g.select(kind.alias("segment_kind"), value.alias("segment_value"), "referrals",
                    "conversions", "eligible",
                    ratio("conversions", "referrals").alias("conversion_rate"))


def _action_hours(fct_referral: DataFrame, dim_user: DataFrame) -> DataFrame:
    r = fct_referral.filter(F.col("install_at").isNotNull()
                            & F.col("qualifying_action_at").isNotNull()).select(
        "referred_user_id",
        hours_between("install_at", "qualifying_action_at").alias("hours"))
    users = dim_user.select(F.col("user_id").alias("referred_user_id"), "user_type")
    return r.join(users, "referred_user_id", "left")


def time_to_first_action(fct_referral: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile, and the mean, of install-to-action hours."""
    h = _action_hours(fct_referral, dim_user)
    pct = nearest_rank_percentiles(h, ["user_type"], "hours",
                                   {"p50_hours": 0.5, "p90_hours": 0.9})
    means = h.groupBy("user_type").agg(F.avg("hours").alias("mean_hours"))
    cond = pct["user_type"].eqNullSafe(means["user_type"])
    return pct.join(means, cond).select(pct["user_type"], "n", "p50_hours", "p90_hours",
                                        "mean_hours")


def approx_time_to_action_quantiles(fct_referral: DataFrame, dim_user: DataFrame,
                                    accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile from Spark's quantile sketch (rank error 1/accuracy)."""
    h = _action_hours(fct_referral, dim_user)
    return h.groupBy("user_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("hours", 0.5, accuracy).alias("p50_hours"),
        F.percentile_approx("hours", 0.9, accuracy).alias("p90_hours"))


def referral_latency_cohorts(stg_referrals: DataFrame) -> DataFrame:
    """Per weekly send cohort: invitations, conversions, rate and median hours to convert."""
    r = stg_referrals.withColumn("cohort_week", monday_of(F.to_date("sent_at")))
    counts = r.groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("referrals"),
        count_where(F.col("status") == "converted").alias("conversions"))
    lat = (r.filter(is_exactly("status", "converted") & F.col("converted_at").isNotNull())
           .select("cohort_week", hours_between("sent_at", "converted_at").alias("h")))
    med = nearest_rank_percentiles(lat, ["cohort_week"], "h",
                                   {"median_hours_to_convert": 0.5})
    cond = counts["cohort_week"].eqNullSafe(med["cohort_week"])
    return (counts.join(med, cond, "left")
            .select(counts["cohort_week"], "referrals", "conversions",
                    ratio("conversions", "referrals").alias("conversion_rate"),
                    "median_hours_to_convert"))


def cost_per_active_user(dim_user: DataFrame, stg_events: DataFrame,
                         stg_referrals: DataFrame, fct_rewards: DataFrame,
                         reward_amount: float = 5.0, start=ACTIVITY_START,
                         end=ACTIVITY_END) -> DataFrame:
    """Reward cost per active acquired user, per acquisition channel."""
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    members = dim_user.filter((F.to_date("created_at") >= lo) & (F.to_date("created_at") <= hi)) \
        .select("user_id", "marketing_channel")
    scanners = (stg_events.filter(F.col("event_type") == "receipt_scan_completed")
                .select("user_id").distinct().withColumn("__active", F.lit(True)))
    m = members.join(scanners, "user_id", "left").withColumn(
        "__active", F.coalesce("__active", F.lit(False)))
    rewards_per_ref = (fct_rewards.filter(F.col("referral_id").isNotNull())
                       .groupBy("referral_id").agg(F.count(F.lit(1)).alias("__r")))
    ref_rewards = (stg_referrals.filter(F.col("referred_user_id").isNotNull())
                   .select("referral_id", F.col("referred_user_id").alias("user_id"))
                   .join(rewards_per_ref, "referral_id")
                   .groupBy("user_id").agg(F.sum("__r").alias("__rewards")))
    j = m.join(ref_rewards, "user_id", "left")
    out = j.groupBy("marketing_channel").agg(
        F.count(F.lit(1)).alias("acquired_users"),
        count_where(F.col("__active")).alias("active_users"),
        F.coalesce(F.sum(F.when(F.col("__active"), F.col("__rewards"))), F.lit(0)).cast("long")
        .alias("rewards"))
    return (out.withColumn("reward_cost", F.col("rewards") * F.lit(float(reward_amount)))
            .withColumn("cost_per_active_user", ratio("reward_cost", "active_users")))


def pii_masked_users(dim_user: DataFrame) -> DataFrame:
    """dim_user without names and with a SHA-256 of the trimmed, lower-cased e-mail."""
    h = F.sha2(F.lower(F.trim(F.col("email"))), 256)
    return dim_user.select("user_id", h.alias("email_hash"), "school_id", "school_name",
                           "school_state", "created_at", "user_type", "is_verified",
                           "device_id", "marketing_channel")


USER_DAY_ACTIVITY_SQL = with_staging("""
SELECT coalesce(e.user_id, p.user_id) AS user_id, coalesce(e.d, p.d) AS d,
  coalesce(e.events, 0) AS events, coalesce(e.app_opens, 0) AS app_opens,
  coalesce(e.scans_completed, 0) AS scans_completed, coalesce(p.purchases, 0) AS purchases,
  coalesce(p.spend, 0)::DOUBLE AS spend
FROM (SELECT user_id, CAST(event_at AS DATE) AS d, count(*) AS events,
        count(*) FILTER (WHERE event_type = 'app_open') AS app_opens,
        count(*) FILTER (WHERE event_type = 'receipt_scan_completed') AS scans_completed
      FROM stg_events WHERE event_at IS NOT NULL GROUP BY 1, 2) e
FULL JOIN (SELECT user_id, CAST(purchased_at AS DATE) AS d, count(*) AS purchases,
        (sum(round(price_paid * 100)::BIGINT) / 100)::DOUBLE AS spend
      FROM stg_purchases WHERE purchased_at IS NOT NULL GROUP BY 1, 2) p
  ON e.user_id = p.user_id AND e.d = p.d""", "stg_events", "stg_purchases")

SCHOOL_DAY_ACTIVITY_SQL = with_staging("""
SELECT u.school_id, CAST(p.purchased_at AS DATE) AS purchase_date, count(*) AS purchases,
  count(DISTINCT p.user_id) AS buyers, (sum(round(p.price_paid * 100)::BIGINT) / 100)::DOUBLE
    AS spend, sum(p.points_earned)::BIGINT AS points
FROM stg_purchases p LEFT JOIN stg_users u ON p.user_id = u.user_id GROUP BY 1, 2""",
                                       "stg_purchases", "stg_users")

RETENTION_COHORTS_SQL = with_staging("""
WITH m AS (SELECT user_id, date_trunc('week', CAST(created_at AS DATE))::DATE AS cohort_week
           FROM stg_users WHERE CAST(created_at AS DATE) BETWEEN DATE '2024-01-01'
             AND DATE '2024-06-30'),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM m GROUP BY 1),
g AS (SELECT s.*, o.week_offset FROM s, range(0, 13) o(week_offset)
      WHERE s.cohort_week + (7 * o.week_offset)::INTEGER <= DATE '2024-06-30'),
o AS (SELECT DISTINCT user_id, date_trunc('week', CAST(event_at AS DATE))::DATE AS wk
      FROM stg_events WHERE event_type = 'app_open' AND event_at IS NOT NULL),
a AS (SELECT m.cohort_week, (o.wk - m.cohort_week) // 7 AS week_offset,
        count(DISTINCT m.user_id) AS active_users
      FROM m JOIN o ON m.user_id = o.user_id GROUP BY 1, 2)
SELECT g.cohort_week, g.week_offset::INTEGER AS week_offset, g.cohort_size,
  coalesce(a.active_users, 0) AS active_users,
  coalesce(a.active_users, 0)::DOUBLE / g.cohort_size AS retention_rate
FROM g LEFT JOIN a ON g.cohort_week = a.cohort_week AND g.week_offset = a.week_offset""",
                                     "stg_users", "stg_events")

CONVERSION_BY_SEGMENT_SQL = with_fct_referral("""
WITH j AS (SELECT f.status, f.eligible_referral, u.marketing_channel, u.user_type,
             CAST(u.school_id AS VARCHAR) AS school
           FROM fct_referral f LEFT JOIN stg_users u ON f.referrer_user_id = u.user_id)
SELECT CASE WHEN grouping(marketing_channel) = 0 THEN 'channel'
  WHEN grouping(user_type) = 0 THEN 'user_type' WHEN grouping(school) = 0 THEN 'school'
  ELSE 'all' END AS segment_kind,
  CASE WHEN grouping(marketing_channel) = 0 THEN marketing_channel
  WHEN grouping(user_type) = 0 THEN user_type WHEN grouping(school) = 0 THEN school END
    AS segment_value,
  count(*) AS referrals, count(*) FILTER (WHERE status = 'converted') AS conversions,
  count(*) FILTER (WHERE eligible_referral) AS eligible,
  (count(*) FILTER (WHERE status = 'converted'))::DOUBLE / count(*) AS conversion_rate
FROM j GROUP BY GROUPING SETS ((marketing_channel), (user_type), (school), ())""",
                                              "stg_users")

_ACTION_HOURS = """SELECT u.user_type,
  date_diff('microsecond', f.install_at, f.qualifying_action_at) / 3600000000.0 AS hours
FROM fct_referral f LEFT JOIN stg_users u ON f.referred_user_id = u.user_id
WHERE f.install_at IS NOT NULL AND f.qualifying_action_at IS NOT NULL"""

TIME_TO_FIRST_ACTION_SQL = with_fct_referral("""
SELECT user_type, count(*) AS n,
  (array_agg(hours ORDER BY hours))[greatest(1, ceil(0.5 * count(*))::BIGINT)] AS p50_hours,
  (array_agg(hours ORDER BY hours))[greatest(1, ceil(0.9 * count(*))::BIGINT)] AS p90_hours,
  avg(hours) AS mean_hours
FROM h GROUP BY 1""", "stg_users", extra={"h": _ACTION_HOURS})

REFERRAL_LATENCY_COHORTS_SQL = with_staging("""
SELECT date_trunc('week', CAST(sent_at AS DATE))::DATE AS cohort_week, count(*) AS referrals,
  count(*) FILTER (WHERE status = 'converted') AS conversions,
  (count(*) FILTER (WHERE status = 'converted'))::DOUBLE / count(*) AS conversion_rate,
  (array_agg(date_diff('microsecond', sent_at, converted_at) / 3600000000.0
     ORDER BY date_diff('microsecond', sent_at, converted_at)) FILTER (WHERE
     status = 'converted' AND converted_at IS NOT NULL))[greatest(1, ceil(0.5 * count(*)
     FILTER (WHERE status = 'converted' AND converted_at IS NOT NULL))::BIGINT)]
    AS median_hours_to_convert
FROM stg_referrals GROUP BY 1""", "stg_referrals")

COST_PER_ACTIVE_USER_SQL = with_fct_rewards("""
WITH m AS (SELECT u.user_id, u.marketing_channel, EXISTS (SELECT 1 FROM stg_events e
             WHERE e.user_id = u.user_id AND e.event_type = 'receipt_scan_completed') AS active
           FROM stg_users u WHERE CAST(u.created_at AS DATE) BETWEEN DATE '2024-01-01'
             AND DATE '2024-06-30'),
r AS (SELECT s.referred_user_id AS user_id, count(*) AS n FROM stg_referrals s
      JOIN fct_rewards w ON w.referral_id = s.referral_id GROUP BY 1)
SELECT m.marketing_channel, count(*) AS acquired_users,
  count(*) FILTER (WHERE m.active) AS active_users,
  coalesce(sum(r.n) FILTER (WHERE m.active), 0)::BIGINT AS rewards,
  coalesce(sum(r.n) FILTER (WHERE m.active), 0) * 5.0 AS reward_cost,
  CASE WHEN count(*) FILTER (WHERE m.active) = 0 THEN NULL ELSE
    coalesce(sum(r.n) FILTER (WHERE m.active), 0) * 5.0
      / count(*) FILTER (WHERE m.active) END AS cost_per_active_user
FROM m LEFT JOIN r ON m.user_id = r.user_id GROUP BY 1""", "stg_users", "stg_referrals")

PII_MASKED_USERS_SQL = with_staging("""
SELECT u.user_id, sha256(lower(trim(u.email))) AS email_hash, u.school_id,
  s.name AS school_name, s.state AS school_state, u.created_at, u.user_type, u.is_verified,
  u.device_id, u.marketing_channel
FROM stg_users u LEFT JOIN stg_schools s ON u.school_id = s.school_id""",
                                    "stg_users", "stg_schools")
