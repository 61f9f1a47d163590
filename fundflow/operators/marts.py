"""Dimensions and facts built from the staging tables.

Joins to schools and products broadcast them after a size check; joins to users are left to
Spark. Facts are aggregated before they are joined (milestones, first purchases, redemptions),
so each join sees at most one row per key on its right side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.columns import (
    hour_boundaries_between, reward_key, reward_type_from_payload,
)
from fundflow.functions.joins import join_splitting_hot_keys, left_join_nonnull, small_side
from fundflow.operators.staging import with_staging

MILESTONE_TYPES = {
    "install_at": "install",
    "referral_applied_at": "referral_applied",
    "onboarding_completed_at": "onboarding_complete",
    "school_linked_at": "school_linked",
}

FCT_PURCHASE_COLUMNS = ["purchase_id", "user_id", "school_id", "product_id", "product_category",
                        "quantity", "price_paid", "points_earned", "purchased_at",
                        "purchase_date", "day_of_week", "hour_of_day"]
DIM_USER_COLUMNS = ["user_id", "first_name", "last_name", "email", "school_id", "school_name",
                    "school_state", "created_at", "user_type", "is_verified", "device_id",
                    "marketing_channel"]


def dim_school(stg_schools: DataFrame) -> DataFrame:
    return stg_schools.select("school_id", "name", "address", "city", "state", "zip_code",
                              "created_at")


def dim_product(stg_products: DataFrame) -> DataFrame:
    return stg_products.select("product_id", "name", "category", "price", "points_per_dollar",
                               "created_at")


def dim_user(stg_users: DataFrame, stg_schools: DataFrame) -> DataFrame:
    """Users with their school's name and state; users without a known school are kept."""
    schools = small_side(stg_schools.select(
        "school_id", F.col("name").alias("school_name"), F.col("state").alias("school_state")))
    return stg_users.join(schools, "school_id", "left").select(*DIM_USER_COLUMNS)


def fct_purchase(stg_purchases: DataFrame, stg_users: DataFrame,
                 stg_products: DataFrame, hot_buyers: DataFrame | None = None) -> DataFrame:
    """Each current receipt line with the buyer's school, product category and date.

    Unknown buyers and products are kept with NULLs. The user side is a shuffle join (users
    grow with the data); products are broadcast after a size check. When `hot_buyers` (a
    small set of user ids, see ``hot_keys``) is given, those buyers' lines join a broadcast
    of their user rows instead of the shuffle, so no task receives a hot buyer's lines.
    """
    users = stg_users.select("user_id", F.col("school_id"))
    products = small_side(stg_products.select(
        "product_id", F.col("category").alias("product_category")))
    if hot_buyers is None:
        with_school = stg_purchases.join(users, "user_id", "left")
    else:
        with_school = join_splitting_hot_keys(stg_purchases, users, ["user_id"], "left",
                                              hot=hot_buyers)
    with_product = with_school.join(products, "product_id", "left")
    return with_product.withColumn(
        "purchase_date", F.to_date("purchased_at")).select(*FCT_PURCHASE_COLUMNS)


def referral_milestones(stg_events: DataFrame) -> DataFrame:
    """Earliest install, code application, onboarding and school link per (referral, user).

    Only events carrying a referral id count; types must match exactly. One hash aggregate
    with partial aggregation, so a hot user does not concentrate raw rows in one task.
    """
    evs = stg_events.filter(F.col("referral_id").isNotNull())
    aggs = [F.min(F.when(F.col("event_type") == F.lit(t), F.col("event_at"))).alias(name)
            for name, t in MILESTONE_TYPES.items()]
    return evs.groupBy("referral_id", "user_id").agg(*aggs)


def first_purchase(stg_purchases: DataFrame) -> DataFrame:
    """Earliest purchase time of every user over all time (NULL times ignored)."""
    return stg_purchases.groupBy("user_id").agg(F.min("purchased_at").alias("first_purchase_at"))


def with_eligibility(df: DataFrame, window_hours: int = 48) -> DataFrame:
    """Add the qualifying action, the window flag and reward eligibility to invitations with their milestones."""
    within = hour_boundaries_between("install_at", "referral_applied_at") <= F.lit(window_hours)
    # An unknown status does not stand in the way; an unknown time does.
    eligible = (F.coalesce(F.col("status") == "converted", F.lit(True))
                & F.col("onboarding_completed_at").isNotNull()
                & F.col("qualifying_action_at").isNotNull()
                & F.coalesce(F.col("within_48h_window"), F.lit(False)))
    return (df.withColumn("qualifying_action_at", F.least("first_purchase_at", "school_linked_at"))
            .withColumn("within_48h_window", within)
            .withColumn("eligible_referral", eligible))


def fct_referral(stg_referrals: DataFrame, stg_events: DataFrame, stg_purchases: DataFrame,
                 window_hours: int = 48) -> DataFrame:
    """Each invitation with milestones, first purchase, qualifying action and eligibility.

    Most invitations never convert and have no referred user. Both joins on the referred user
    salt those NULL keys (see ``left_join_nonnull``), so they spread over many partitions
    instead of piling up in the one partition of the NULL key.
    """
    milestones = referral_milestones(stg_events).withColumnRenamed("user_id", "referred_user_id")
    firsts = first_purchase(stg_purchases).withColumnRenamed("user_id", "referred_user_id")
    r = left_join_nonnull(stg_referrals, milestones, ["referral_id", "referred_user_id"])
    r = left_join_nonnull(r, firsts, ["referred_user_id"])
    return (with_eligibility(r, window_hours)
            .select("referral_id", "referrer_user_id", "referred_email", "referred_user_id",
                    "referral_code", "sent_at", "converted_at", "status", "install_at",
                    "referral_applied_at", "onboarding_completed_at", "school_linked_at",
                    "first_purchase_at", "qualifying_action_at", "within_48h_window",
                    "eligible_referral"))


def reward_events(stg_events: DataFrame) -> DataFrame:
    """Award and redemption events with the reward type read from the text payload."""
    return (stg_events.filter(F.col("event_type").isin("reward_awarded", "reward_redeemed"))
            .select("event_id", "referral_id", "user_id", "event_type", "event_at",
                    reward_type_from_payload("metadata_json").alias("reward_type")))


def fct_rewards(stg_events: DataFrame) -> DataFrame:
    """Reward ledger: distinct awards, each with its earliest matching redemption.

    Redemptions are reduced to their earliest time per (referral, user, type) before the join,
    and NULL and '' types are matched as one. A redemption without an award gives no row.
    """
    rewards = reward_events(stg_events).withColumn(
        "__type_key", F.coalesce("reward_type", F.lit("")))
    awards = (rewards.filter(F.col("event_type") == "reward_awarded")
              .select("referral_id", "user_id", "reward_type", "__type_key",
                      F.col("event_at").alias("awarded_at"))
              .distinct())
    redeems = (rewards.filter((F.col("event_type") == "reward_redeemed")
                              & F.col("referral_id").isNotNull() & F.col("user_id").isNotNull())
               .groupBy("referral_id", "user_id", "__type_key")
               .agg(F.min("event_at").alias("redeemed_at")))
    ledger = awards.join(redeems, ["referral_id", "user_id", "__type_key"], "left")
    return ledger.select(
        reward_key("referral_id", "user_id", "reward_type").alias("reward_id"),
        "referral_id", "user_id", "reward_type", "awarded_at", "redeemed_at")


def purchase_points(stg_purchases: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Points by the programme rule (price x points per dollar, ties to even) beside the credit."""
    products = small_side(stg_products.select("product_id", "points_per_dollar"))
    p = stg_purchases.join(products, "product_id", "left")
    return p.select(
        "purchase_id",
        F.bround(F.col("price_paid") * F.col("points_per_dollar"), 0).cast("int")
        .alias("points_earned"),
        F.col("points_earned").alias("credited"),
        F.date_format("purchased_at", "EEEE").alias("day_of_week"),
        F.hour("purchased_at").alias("hour_of_day"))


# Reference SQL (DuckDB) over the delivered tables.
DIM_SCHOOL_SQL = with_staging("SELECT * FROM stg_schools", "stg_schools")
DIM_PRODUCT_SQL = with_staging("SELECT * FROM stg_products", "stg_products")

DIM_USER_SQL = with_staging("""
SELECT u.user_id, u.first_name, u.last_name, u.email, u.school_id, s.name AS school_name,
  s.state AS school_state, u.created_at, u.user_type, u.is_verified, u.device_id,
  u.marketing_channel
FROM stg_users u LEFT JOIN stg_schools s ON u.school_id = s.school_id""",
                            "stg_users", "stg_schools")

FCT_PURCHASE_SQL = with_staging("""
SELECT p.purchase_id, p.user_id, u.school_id, p.product_id, pr.category AS product_category,
  p.quantity, p.price_paid, p.points_earned, p.purchased_at, CAST(p.purchased_at AS DATE)
  AS purchase_date, p.day_of_week, p.hour_of_day
FROM stg_purchases p LEFT JOIN stg_users u ON p.user_id = u.user_id
LEFT JOIN stg_products pr ON p.product_id = pr.product_id""",
                                "stg_purchases", "stg_users", "stg_products")

_MILESTONES_BODY = """
SELECT referral_id, user_id,
  min(event_at) FILTER (WHERE event_type = 'install') AS install_at,
  min(event_at) FILTER (WHERE event_type = 'referral_applied') AS referral_applied_at,
  min(event_at) FILTER (WHERE event_type = 'onboarding_complete') AS onboarding_completed_at,
  min(event_at) FILTER (WHERE event_type = 'school_linked') AS school_linked_at
FROM stg_events WHERE referral_id IS NOT NULL GROUP BY referral_id, user_id"""

REFERRAL_MILESTONES_SQL = with_staging(_MILESTONES_BODY, "stg_events")

_FIRST_PURCHASE_BODY = """
SELECT user_id, min(purchased_at) AS first_purchase_at FROM stg_purchases GROUP BY user_id"""

FIRST_PURCHASE_SQL = with_staging(_FIRST_PURCHASE_BODY, "stg_purchases")

_FCT_REFERRAL_BODY = """
WITH timed AS (
  SELECT r.*, m.* EXCLUDE (referral_id, user_id), f.first_purchase_at,
    least(f.first_purchase_at, m.school_linked_at) AS qualifying_action_at,
    date_diff('hour', m.install_at, m.referral_applied_at) <= 48 AS within_48h_window
  FROM stg_referrals r
  LEFT JOIN milestones m ON m.referral_id = r.referral_id AND m.user_id = r.referred_user_id
  LEFT JOIN first_purchases f ON f.user_id = r.referred_user_id)
SELECT referral_id, referrer_user_id, referred_email, referred_user_id, referral_code, sent_at,
  converted_at, status, install_at, referral_applied_at, onboarding_completed_at,
  school_linked_at, first_purchase_at, qualifying_action_at, within_48h_window,
  ifnull(status = 'converted', true) AND ifnull(within_48h_window, false)
    AND onboarding_completed_at IS NOT NULL AND qualifying_action_at IS NOT NULL
    AS eligible_referral
FROM timed"""

FCT_REFERRAL_SQL = with_staging(_FCT_REFERRAL_BODY, "stg_referrals", "stg_events",
                                "stg_purchases", extra={"milestones": _MILESTONES_BODY,
                                                        "first_purchases": _FIRST_PURCHASE_BODY})

_REWARD_EVENTS_BODY = """
SELECT event_id, referral_id, user_id, event_type, event_at,
  regexp_extract(metadata_json, '"reward_type":"([^"]+)"', 1) AS reward_type
FROM stg_events WHERE event_type IN ('reward_awarded', 'reward_redeemed')"""

REWARD_EVENTS_SQL = with_staging(_REWARD_EVENTS_BODY, "stg_events")

_FCT_REWARDS_BODY = """
WITH ledger AS (
  SELECT *, min(event_at) FILTER (event_type = 'reward_redeemed') OVER same_reward AS first_redeemed
  FROM reward_events
  WINDOW same_reward AS (PARTITION BY referral_id, user_id, ifnull(reward_type, '')))
SELECT DISTINCT
  md5(referral_id || '|' || user_id || '|' || ifnull(reward_type, '')) AS reward_id,
  referral_id, user_id, reward_type, event_at AS awarded_at,
  if(referral_id IS NULL OR user_id IS NULL, NULL, first_redeemed) AS redeemed_at
FROM ledger WHERE event_type = 'reward_awarded'"""

FCT_REWARDS_SQL = with_staging(_FCT_REWARDS_BODY, "stg_events",
                               extra={"reward_events": _REWARD_EVENTS_BODY})

PURCHASE_POINTS_SQL = with_staging("""
SELECT p.purchase_id,
  CAST(round_even(p.price_paid * pr.points_per_dollar, 0) AS INTEGER) AS points_earned,
  p.points_earned AS credited, dayname(p.purchased_at) AS day_of_week,
  CAST(hour(p.purchased_at) AS INTEGER) AS hour_of_day
FROM stg_purchases p LEFT JOIN stg_products pr ON p.product_id = pr.product_id""",
                                   "stg_purchases", "stg_products")
