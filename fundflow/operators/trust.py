"""Trust and safety: shared devices, invitation bursts, self-referrals and reward-rule audits.

Devices and referrers are heavily skewed (an emulator device shared by accounts everywhere, a
kiosk account sending bursts). Every grouping here is a hash aggregate with map-side combine,
and joins to users go through per-user aggregates, so no step collects a hot key's raw rows
into one task; AQE's skew-join split covers the remaining referrer-keyed joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.columns import hours_between, is_exactly, normalized_email, ntz_literal
from fundflow.operators.referrals import with_fct_referral, with_fct_rewards
from fundflow.functions.joins import join_splitting_hot_keys
from fundflow.operators.marts import _FCT_REWARDS_BODY, _REWARD_EVENTS_BODY
from fundflow.operators.staging import with_staging


def device_reuse(dim_user: DataFrame, k: int = 50) -> DataFrame:
    return (dim_user.filter(F.col("device_id").isNotNull())
            .groupBy("device_id").agg(F.count(F.lit(1)).alias("users_on_device"))
            .filter(F.col("users_on_device") > 1)
            .orderBy(F.desc("users_on_device"), F.asc("device_id"))
            .limit(k))


def referral_velocity(stg_referrals: DataFrame, min_invites: int = 8, k: int = 50) -> DataFrame:
    """Referrer-days (calendar days of sent_at) with at least min_invites invitations."""
    return (stg_referrals.groupBy("referrer_user_id", F.to_date("sent_at").alias("d"))
            .agg(F.count(F.lit(1)).alias("invites_sent"))
            .filter(F.col("invites_sent") >= min_invites)
            .orderBy(F.desc("invites_sent"), F.asc_nulls_last("referrer_user_id"),
                     F.asc_nulls_last("d"))
            .limit(k))


def outstanding_rewards(fct_rewards: DataFrame) -> DataFrame:
    return (fct_rewards.filter(F.col("redeemed_at").isNull())
            .groupBy("reward_type").agg(F.count(F.lit(1)).alias("outstanding_rewards"))
            .orderBy(F.desc("outstanding_rewards"), F.asc_nulls_last("reward_type")))


def eligibility_bucket() -> "F.Column":
    """First matching reason a referral did or did not earn a reward."""
    w = F.col("within_48h_window")
    return (F.when(F.col("status").isNotNull() & (F.col("status") != "converted"),
                   F.lit("not_converted"))
            .when(~w, F.lit("over_48h"))
            .when(F.col("onboarding_completed_at").isNull(), F.lit("missing_onboarding"))
            .when(F.col("qualifying_action_at").isNull(), F.lit("missing_qualifying_action"))
            .when(w.isNull(), F.lit("missing_events"))
            .otherwise(F.lit("eligible")))


def eligibility_breakdown(fct_referral: DataFrame) -> DataFrame:
    return (fct_referral.groupBy(eligibility_bucket().alias("bucket"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def _conversions_per_referred_user(stg_referrals: DataFrame) -> DataFrame:
    return (stg_referrals.filter(is_exactly("status", "converted")
                                 & F.col("referred_user_id").isNotNull())
            .groupBy(F.col("referred_user_id").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("__conv")))


def device_clusters(dim_user: DataFrame, stg_referrals: DataFrame, k: int = 25) -> DataFrame:
    users = dim_user.filter(F.col("device_id").isNotNull()).select("user_id", "device_id")
    conv = _conversions_per_referred_user(stg_referrals)
    return (users.join(conv, "user_id", "left")
            .groupBy("device_id")
            .agg(F.count(F.lit(1)).alias("users_on_device"),
                 F.coalesce(F.sum("__conv"), F.lit(0)).cast("long")
                 .alias("converted_users_on_device"))
            .filter(F.col("users_on_device") > 1)
            .orderBy(F.desc("converted_users_on_device"), F.desc("users_on_device"),
                     F.asc("device_id"))
            .limit(k))


def self_referral_flags(stg_referrals: DataFrame, stg_users: DataFrame) -> DataFrame:
    """Converted referrals whose two sides share an account, a device or an e-mail."""
    conv = stg_referrals.filter(is_exactly("status", "converted")).select(
        "referral_id", "referrer_user_id", "referred_user_id", "referred_email")
    referrer = stg_users.select(F.col("user_id").alias("referrer_user_id"),
                                F.col("device_id").alias("referrer_device"),
                                F.col("email").alias("referrer_email"))
    referred = stg_users.select(F.col("user_id").alias("referred_user_id"),
                                F.col("device_id").alias("referred_device"))
    r = (join_splitting_hot_keys(conv, referrer, ["referrer_user_id"], "left")
         .join(referred, "referred_user_id", "left"))
    same_user = F.coalesce(F.col("referred_user_id") == F.col("referrer_user_id"), F.lit(False))
    same_device = F.coalesce(F.col("referrer_device") == F.col("referred_device"), F.lit(False))
    same_email = F.coalesce(normalized_email("referred_email")
                            == normalized_email("referrer_email"), F.lit(False))
    return r.select("referral_id", "referrer_user_id", "referred_user_id",
                    same_user.alias("same_user"), same_device.alias("same_device"),
                    same_email.alias("same_email"),
                    (same_user | same_device | same_email).alias("disallowed"))


def new_user_rule_check(stg_referrals: DataFrame, stg_users: DataFrame) -> DataFrame:
    conv = stg_referrals.filter(is_exactly("status", "converted")
                                & F.col("referred_user_id").isNotNull()).select(
        "referral_id", "referred_user_id", "sent_at")
    users = stg_users.select(F.col("user_id").alias("referred_user_id"),
                             F.col("created_at").alias("user_created_at"))
    return (conv.join(users, "referred_user_id", "left")
            .select("referral_id", "referred_user_id", "sent_at", "user_created_at",
                    (F.col("user_created_at") >= F.col("sent_at")).alias("is_new")))


def user_risk_signals(stg_referrals: DataFrame, dim_user: DataFrame,
                      flags: DataFrame, min_invites: int = 8) -> DataFrame:
    """Per referrer: users sharing its device, its busiest day, its self-referrals, a flag."""
    daily = (stg_referrals.groupBy("referrer_user_id", F.to_date("sent_at").alias("d"))
             .agg(F.count(F.lit(1)).alias("n"))
             .groupBy("referrer_user_id").agg(F.max("n").alias("max_daily_invites")))
    devices = (dim_user.filter(F.col("device_id").isNotNull())
               .groupBy("device_id").agg(F.count(F.lit(1)).alias("device_users")))
    referrer_device = dim_user.filter(F.col("device_id").isNotNull()).select(
        F.col("user_id").alias("referrer_user_id"), "device_id")
    device_users = join_splitting_hot_keys(referrer_device, devices, ["device_id"]).select(
        "referrer_user_id", "device_users")
    selfs = (flags.filter(F.col("disallowed")).groupBy("referrer_user_id")
             .agg(F.count(F.lit(1)).alias("self_referrals")))
    out = (daily.join(device_users, "referrer_user_id", "left")
           .join(selfs, "referrer_user_id", "left")
           .select("referrer_user_id", "device_users", "max_daily_invites",
                   F.coalesce("self_referrals", F.lit(0)).cast("long").alias("self_referrals")))
    flagged = (F.coalesce(F.col("device_users") > 1, F.lit(False))
               | (F.col("max_daily_invites") >= min_invites) | (F.col("self_referrals") > 0))
    return out.withColumn("flagged", flagged)


def pending_rewards_over_48h(fct_referral: DataFrame, fct_rewards: DataFrame,
                             as_of) -> DataFrame:
    """Eligible referrals with no award yet, more than 48 hours after the qualifying action."""
    awarded = fct_rewards.filter(F.col("referral_id").isNotNull()).select("referral_id")
    pending = (fct_referral.filter(F.col("eligible_referral")
                                   & F.col("qualifying_action_at").isNotNull())
               .join(awarded, "referral_id", "left_anti"))
    hours = hours_between(F.col("qualifying_action_at"), ntz_literal(as_of))
    return (pending.select("referral_id", "referrer_user_id", "referred_user_id",
                           "qualifying_action_at", hours.alias("hours_pending"))
            .filter(F.col("hours_pending") > 48))


def reward_rule_audit(fct_rewards: DataFrame, fct_referral: DataFrame) -> DataFrame:
    """Every ledger award with its referral's eligibility; rule_ok false flags a bad payout."""
    elig = fct_referral.select("referral_id", "eligible_referral")
    a = fct_rewards.select("referral_id", "user_id", "reward_type", "awarded_at").join(
        elig, "referral_id", "left")
    return a.withColumn("rule_ok", F.coalesce(F.col("eligible_referral"), F.lit(False)))


DEVICE_REUSE_SQL = with_staging("""
SELECT device_id, count(*) AS users_on_device FROM stg_users WHERE device_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1 ORDER BY users_on_device DESC, device_id LIMIT 50""",
                                "stg_users")

REFERRAL_VELOCITY_SQL = with_staging("""
SELECT referrer_user_id, CAST(sent_at AS DATE) AS d, count(*) AS invites_sent
FROM stg_referrals GROUP BY 1, 2 HAVING count(*) >= 8
ORDER BY invites_sent DESC, referrer_user_id ASC NULLS LAST, d ASC NULLS LAST LIMIT 50""",
                                     "stg_referrals")

OUTSTANDING_REWARDS_SQL = with_fct_rewards("""
SELECT reward_type, count(*) AS outstanding_rewards FROM fct_rewards WHERE redeemed_at IS NULL
GROUP BY 1 ORDER BY outstanding_rewards DESC, reward_type ASC NULLS LAST""")

ELIGIBILITY_BREAKDOWN_SQL = with_fct_referral("""
SELECT CASE WHEN status IS NOT NULL AND status <> 'converted' THEN 'not_converted'
  WHEN within_48h_window = false THEN 'over_48h'
  WHEN onboarding_completed_at IS NULL THEN 'missing_onboarding'
  WHEN qualifying_action_at IS NULL THEN 'missing_qualifying_action'
  WHEN within_48h_window IS NULL THEN 'missing_events'
  ELSE 'eligible' END AS bucket, count(*) AS cnt
FROM fct_referral GROUP BY 1""")

DEVICE_CLUSTERS_SQL = with_staging("""
SELECT u.device_id, count(DISTINCT u.user_id) AS users_on_device,
  count(r.referral_id) AS converted_users_on_device
FROM stg_users u LEFT JOIN stg_referrals r
  ON r.referred_user_id = u.user_id AND r.status = 'converted'
WHERE u.device_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT u.user_id) > 1
ORDER BY converted_users_on_device DESC, users_on_device DESC, device_id LIMIT 25""",
                                   "stg_users", "stg_referrals")

_SELF_REFERRAL_BODY = """
SELECT r.referral_id, r.referrer_user_id, r.referred_user_id,
  coalesce(r.referred_user_id = r.referrer_user_id, false) AS same_user,
  coalesce(a.device_id = b.device_id, false) AS same_device,
  coalesce(lower(trim(r.referred_email)) = lower(trim(a.email)), false) AS same_email,
  coalesce(r.referred_user_id = r.referrer_user_id, false)
    OR coalesce(a.device_id = b.device_id, false)
    OR coalesce(lower(trim(r.referred_email)) = lower(trim(a.email)), false) AS disallowed
FROM stg_referrals r LEFT JOIN stg_users a ON r.referrer_user_id = a.user_id
LEFT JOIN stg_users b ON r.referred_user_id = b.user_id WHERE r.status = 'converted'"""

SELF_REFERRAL_FLAGS_SQL = with_staging(_SELF_REFERRAL_BODY, "stg_referrals", "stg_users")

NEW_USER_RULE_CHECK_SQL = with_staging("""
SELECT r.referral_id, r.referred_user_id, r.sent_at, u.created_at AS user_created_at,
  u.created_at >= r.sent_at AS is_new
FROM stg_referrals r LEFT JOIN stg_users u ON r.referred_user_id = u.user_id
WHERE r.status = 'converted' AND r.referred_user_id IS NOT NULL""", "stg_referrals", "stg_users")

USER_RISK_SIGNALS_SQL = with_staging("""
SELECT d.referrer_user_id, dev.device_users, d.max_daily_invites,
  coalesce(s.n, 0)::BIGINT AS self_referrals,
  coalesce(dev.device_users > 1, false) OR d.max_daily_invites >= 8 OR coalesce(s.n, 0) > 0
    AS flagged
FROM (SELECT referrer_user_id, max(n) AS max_daily_invites FROM
        (SELECT referrer_user_id, CAST(sent_at AS DATE), count(*) AS n FROM stg_referrals
         GROUP BY 1, 2) GROUP BY 1) d
LEFT JOIN (SELECT u.user_id, c.device_users FROM stg_users u JOIN
            (SELECT device_id, count(*) AS device_users FROM stg_users
             WHERE device_id IS NOT NULL GROUP BY 1) c ON u.device_id = c.device_id) dev
  ON d.referrer_user_id = dev.user_id
LEFT JOIN (SELECT referrer_user_id, count(*) AS n FROM self_flags WHERE disallowed
           GROUP BY 1) s ON d.referrer_user_id = s.referrer_user_id""",
                                     "stg_referrals", "stg_users",
                                     extra={"self_flags": _SELF_REFERRAL_BODY})

_BOTH_LEDGERS = {"reward_events": _REWARD_EVENTS_BODY, "fct_rewards": _FCT_REWARDS_BODY}

PENDING_REWARDS_OVER_48H_SQL = with_fct_referral("""
SELECT f.referral_id, f.referrer_user_id, f.referred_user_id, f.qualifying_action_at,
  date_diff('microsecond', f.qualifying_action_at, b.as_of) / 3600000000.0 AS hours_pending
FROM fct_referral f, (SELECT max(event_at) AS as_of FROM stg_events) b
WHERE f.eligible_referral AND f.qualifying_action_at IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fct_rewards w WHERE w.referral_id = f.referral_id)
  AND date_diff('microsecond', f.qualifying_action_at, b.as_of) > 48 * 3600000000""",
                                                 extra=_BOTH_LEDGERS)

REWARD_RULE_AUDIT_SQL = with_fct_referral("""
SELECT w.referral_id, w.user_id, w.reward_type, w.awarded_at, f.eligible_referral,
  coalesce(f.eligible_referral, false) AS rule_ok
FROM fct_rewards w LEFT JOIN fct_referral f ON w.referral_id = f.referral_id""",
                                          extra=_BOTH_LEDGERS)
