"""Programme health: points crediting errors, open reward liability by school, and the weekly
referral funnel from invitation to reward.

Each is one pass of hash aggregates over the marts; dimension joins are broadcast after a
size check (products) or go through per-referral rows (the ledger).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.columns import count_where, is_exactly, monday_of, ratio
from fundflow.functions.joins import small_side
from fundflow.operators.marts import _FCT_REWARDS_BODY, _REWARD_EVENTS_BODY
from fundflow.operators.referrals import with_fct_referral, with_fct_rewards
from fundflow.operators.staging import with_staging


def points_discrepancy(stg_purchases: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Per product category and purchase date: lines, lines whose credited points differ from
    the rule (price x points per dollar, ties to even), lines without credit, and the totals
    credited and due by the rule."""
    products = small_side(stg_products.select(
        "product_id", F.col("category").alias("product_category"), "points_per_dollar"))
    p = stg_purchases.join(products, "product_id", "left")
    rule = F.bround(F.col("price_paid") * F.col("points_per_dollar"), 0).cast("long")
    credited = F.col("points_earned").cast("long")
    return (p.groupBy("product_category", F.to_date("purchased_at").alias("purchase_date"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 count_where(credited.isNotNull() & rule.isNotNull() & (credited != rule))
                 .alias("mismatched_lines"),
                 count_where(credited.isNull()).alias("uncredited_lines"),
                 F.sum(credited).alias("credited_points"),
                 F.sum(rule).alias("rule_points"),
                 F.sum(F.when(rule.isNotNull(), credited - rule)).alias("excess_points")))


def reward_liability_by_school(fct_rewards: DataFrame, stg_referrals: DataFrame,
                               dim_user: DataFrame, reward_amount: float = 5.0) -> DataFrame:
    """Unredeemed awards and their value per referrer school and reward type.

    Awards are first counted per referral, so the joins carry one row per referral.
    """
    open_per_ref = (fct_rewards.filter(F.col("redeemed_at").isNull())
                    .groupBy("referral_id", "reward_type")
                    .agg(F.count(F.lit(1)).alias("__n")))
    referrer = stg_referrals.select("referral_id", "referrer_user_id")
    school = dim_user.select(F.col("user_id").alias("referrer_user_id"), "school_id")
    j = (open_per_ref.join(referrer, "referral_id", "left")
         .join(school, "referrer_user_id", "left"))
    return (j.groupBy("school_id", "reward_type")
            .agg(F.sum("__n").cast("long").alias("open_awards"))
            .withColumn("open_liability", F.col("open_awards") * F.lit(float(reward_amount))))


def referral_funnel_by_cohort(fct_referral: DataFrame, fct_rewards: DataFrame) -> DataFrame:
    """Per weekly send cohort: invitations and the shares that were clicked or converted,
    converted, onboarded, reached a qualifying action, were eligible and were rewarded."""
    rewarded = (fct_rewards.filter(F.col("referral_id").isNotNull()).select("referral_id")
                .distinct().withColumn("__rewarded", F.lit(True)))
    r = (fct_referral.join(rewarded, "referral_id", "left")
         .withColumn("cohort_week", monday_of(F.to_date("sent_at"))))
    conv = is_exactly("status", "converted")
    out = r.groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("invitations"),
        count_where(F.col("status").isin("clicked", "converted")).alias("clicked"),
        count_where(conv).alias("converted"),
        count_where(conv & F.col("onboarding_completed_at").isNotNull()).alias("onboarded"),
        count_where(conv & F.col("qualifying_action_at").isNotNull()).alias("qualified"),
        count_where(F.col("eligible_referral")).alias("eligible"),
        count_where(F.col("__rewarded")).alias("rewarded"))
    for c in ("clicked", "converted", "onboarded", "qualified", "eligible", "rewarded"):
        out = out.withColumn(f"{c}_rate", ratio(c, "invitations"))
    return out


POINTS_DISCREPANCY_SQL = with_staging("""
SELECT r.category AS product_category, CAST(p.purchased_at AS DATE) AS purchase_date,
  count(*) AS lines,
  count(*) FILTER (WHERE p.points_earned IS NOT NULL AND r.points_per_dollar IS NOT NULL
    AND p.price_paid IS NOT NULL
    AND p.points_earned <> round_even(p.price_paid * r.points_per_dollar, 0)) AS mismatched_lines,
  count(*) FILTER (WHERE p.points_earned IS NULL) AS uncredited_lines,
  sum(p.points_earned)::BIGINT AS credited_points,
  sum(round_even(p.price_paid * r.points_per_dollar, 0))::BIGINT AS rule_points,
  sum(p.points_earned - round_even(p.price_paid * r.points_per_dollar, 0))::BIGINT
    AS excess_points
FROM stg_purchases p LEFT JOIN stg_products r ON p.product_id = r.product_id GROUP BY 1, 2""",
                                      "stg_purchases", "stg_products")

REWARD_LIABILITY_BY_SCHOOL_SQL = with_fct_rewards("""
SELECT u.school_id, w.reward_type, count(*) AS open_awards, count(*) * 5.0 AS open_liability
FROM fct_rewards w LEFT JOIN stg_referrals r ON w.referral_id = r.referral_id
LEFT JOIN stg_users u ON r.referrer_user_id = u.user_id
WHERE w.redeemed_at IS NULL GROUP BY 1, 2""", "stg_referrals", "stg_users")

REFERRAL_FUNNEL_BY_COHORT_SQL = with_fct_referral("""
SELECT cohort_week, invitations, clicked, converted, onboarded, qualified, eligible, rewarded,
  clicked / invitations::DOUBLE AS clicked_rate, converted / invitations::DOUBLE AS converted_rate,
  onboarded / invitations::DOUBLE AS onboarded_rate,
  qualified / invitations::DOUBLE AS qualified_rate,
  eligible / invitations::DOUBLE AS eligible_rate, rewarded / invitations::DOUBLE AS rewarded_rate
FROM (SELECT date_trunc('week', CAST(f.sent_at AS DATE))::DATE AS cohort_week,
        count(*) AS invitations,
        count(*) FILTER (WHERE f.status IN ('clicked', 'converted')) AS clicked,
        count(*) FILTER (WHERE f.status = 'converted') AS converted,
        count(*) FILTER (WHERE f.status = 'converted' AND f.onboarding_completed_at IS NOT NULL)
          AS onboarded,
        count(*) FILTER (WHERE f.status = 'converted' AND f.qualifying_action_at IS NOT NULL)
          AS qualified,
        count(*) FILTER (WHERE f.eligible_referral) AS eligible,
        count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fct_rewards w
                                       WHERE w.referral_id = f.referral_id)) AS rewarded
      FROM fct_referral f GROUP BY 1)""", extra={"reward_events": _REWARD_EVENTS_BODY,
                                                 "fct_rewards": _FCT_REWARDS_BODY})
