"""When referrals first became eligible for a reward, judged by what had been delivered at each time.

Every delivered row counts from its load time until the next version of its key arrives. Eligibility can
begin only when such a span begins or ends, so it is judged at those moments alone. Spans are aggregated
before they are joined: what a referral or buyer brings into a join depends on the number of its load
times, not of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.operators.marts import MILESTONE_TYPES, with_eligibility

# Stands for "until now" in spans that no later version has ended.
OPEN = "9999-12-31 00:00:00+00:00"


def spans(rows: DataFrame, key: str) -> DataFrame:
    """Every version of a key with the time in which it was current: since, and until (exclusive)."""
    following = F.lead("_ingested_at").over(Window.partitionBy(key).orderBy("_ingested_at"))
    return (rows.withColumn("until", F.coalesce(following, F.lit(OPEN).cast("timestamp"))).withColumnRenamed("_ingested_at", "since")
            .filter("until > since"))


def buying_spans(purchases: DataFrame) -> DataFrame:
    """Per user the times in which at least one purchase was known, without overlaps."""
    known = (spans(purchases, "purchase_id").filter("purchased_at is not null").groupBy("user_id", "since")
             .agg(F.max("until").alias("until"), F.min("purchased_at").alias("purchased_at")))
    by_time = Window.partitionBy("user_id").orderBy("since")
    reached = F.max("until").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    return (known.withColumn("begins", F.coalesce(F.col("since") > reached, F.lit(True)).cast("int"))
            .withColumn("span", F.sum("begins").over(by_time)).groupBy("user_id", "span")
            .agg(F.min("since").alias("since"), F.max("until").alias("until"), F.min("purchased_at").alias("purchased_at"))
            .drop("span"))


def first_eligible(referrals: DataFrame, app_events: DataFrame, purchases: DataFrame) -> DataFrame:
    """Referrals that were ever eligible: the earliest load time at which they were, and their users then.

    Takes all delivered versions. Returns referral_id, referrer_user_id, referred_user_id, approved_at.
    """
    invitations = (spans(referrals, "referral_id").filter("referred_user_id is not null")
                   .select("referral_id", "referrer_user_id", "referred_user_id", "status",
                           F.col("since").alias("sent_since"), F.col("until").alias("sent_until")))
    milestones = (spans(app_events, "event_id").filter(F.col("event_type").isin(*MILESTONE_TYPES.values()))
                  .groupBy("referral_id", F.col("user_id").alias("referred_user_id"), "event_type", "since", "until")
                  .agg(F.min("event_at").alias("event_at")))
    bought = buying_spans(purchases).withColumnRenamed("user_id", "referred_user_id")

    reached = invitations.join(milestones, ["referral_id", "referred_user_id"])
    moments = (reached.select(*invitations.columns, F.explode(F.array("since", "until")).alias("moment"))
               .unionByName(invitations.join(bought, "referred_user_id")
                            .select(*invitations.columns, F.col("since").alias("moment")))
               .withColumn("moment", F.greatest("moment", "sent_since")).filter("moment < sent_until").distinct())
    earliest = [F.min(F.when(F.col("event_type") == kind, F.col("event_at"))).alias(name)
                for name, kind in MILESTONE_TYPES.items()]
    at_moment = ["referral_id", "referrer_user_id", "referred_user_id", "status", "moment"]
    known = (moments.join(milestones, ["referral_id", "referred_user_id"])
             .filter("since <= moment and moment < until").groupBy(*at_moment).agg(*earliest))
    buying = (known.select("referral_id", "referred_user_id", "moment").join(bought, "referred_user_id")
              .filter("since <= moment and moment < until")
              .select("referral_id", "moment", F.col("purchased_at").alias("first_purchase_at")))
    judged = with_eligibility(known.join(buying, ["referral_id", "moment"], "left"))
    return (judged.filter("eligible_referral").groupBy("referral_id")
            .agg(F.min("moment").alias("approved_at"),
                 F.min_by(F.struct("referrer_user_id", "referred_user_id"), "moment").alias("users"))
            .select("referral_id", "users.*", "approved_at"))
