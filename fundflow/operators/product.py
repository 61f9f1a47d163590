"""Overview and product analytics: headline counts, engagement funnel, daily activity, spend.

Date ranges are inclusive calendar dates. Filtering on the date of a timestamp is rewritten
by Catalyst into a range on the timestamp itself, which reaches the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.columns import count_where, money_sum
from fundflow.operators.staging import with_staging


def _date_range(col: str, start, end):
    d = F.to_date(F.col(col))
    cond = F.col(col).isNotNull()
    if start is not None:
        cond = cond & (d >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (d <= F.lit(end).cast("date"))
    return cond


def overview_kpis(dim_user: DataFrame, dim_school: DataFrame, fct_purchase: DataFrame,
                  fct_referral: DataFrame) -> DataFrame:
    """One row of counts: users, schools, purchases, referrals.

    The four tables are tagged and unioned, then counted in one aggregate.
    """
    names = ("users", "schools", "purchases", "referrals")
    tagged = None
    for n, df in zip(names, (dim_user, dim_school, fct_purchase, fct_referral)):
        part = df.select(F.lit(n).alias("__t"))
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.agg(*[count_where(F.col("__t") == n).alias(n) for n in names])


def referral_status_counts(fct_referral: DataFrame) -> DataFrame:
    return (fct_referral.groupBy("status").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.desc("cnt"), F.asc_nulls_last("status")))


def top_schools_by_spend(fct_purchase: DataFrame, k: int = 10) -> DataFrame:
    return (fct_purchase.groupBy("school_id")
            .agg(money_sum("price_paid").alias("total_spend"),
                 F.sum("points_earned").cast("long").alias("total_points"),
                 F.count(F.lit(1)).alias("purchases"))
            .orderBy(F.desc_nulls_last("total_spend"), F.asc_nulls_last("school_id"))
            .limit(k))


def event_time_bounds(stg_events: DataFrame) -> DataFrame:
    return stg_events.agg(F.min("event_at").alias("min_dt"), F.max("event_at").alias("max_dt"))


def default_date_range(stg_events: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """The dates of the earliest and latest event: one small aggregate read back."""
    row = event_time_bounds(stg_events).first()
    return tuple(t.date() if t else None for t in row)


def engagement_funnel(stg_events: DataFrame, start=None, end=None) -> DataFrame:
    """Counts of opens, incentive views, scans started and completed in [start, end]."""
    t = F.col("event_type")
    evs = stg_events.filter(_date_range("event_at", start, end))
    return evs.agg(count_where(t == "app_open").alias("app_opens"),
                   count_where(t == "incentive_viewed").alias("incentive_views"),
                   count_where(t == "receipt_scan_started").alias("scan_started"),
                   count_where(t == "receipt_scan_completed").alias("scan_completed"))


def funnel_rates(funnel: DataFrame) -> DataFrame:
    """Open-to-scan and scan-completion rates with a denominator floor of one."""
    return funnel.select(
        "app_opens", "scan_started", "scan_completed",
        (F.col("scan_started") / F.greatest(F.lit(1), F.col("app_opens")))
        .cast("double").alias("open_to_scan_rate"),
        (F.col("scan_completed") / F.greatest(F.lit(1), F.col("scan_started")))
        .cast("double").alias("scan_completion_rate"))


def daily_activity(stg_events: DataFrame, start=None, end=None) -> DataFrame:
    t = F.col("event_type")
    evs = stg_events.filter(_date_range("event_at", start, end))
    return (evs.groupBy(F.to_date("event_at").alias("d"))
            .agg(count_where(t == "app_open").alias("app_opens"),
                 count_where(t == "receipt_scan_started").alias("scan_started"),
                 count_where(t == "receipt_scan_completed").alias("scan_completed"))
            .orderBy("d"))


def spend_by_user_type(fct_purchase: DataFrame, dim_user: DataFrame, start=None,
                       end=None) -> DataFrame:
    """Purchases and spend per user type in [start, end]; unknown buyers are dropped.

    Purchases are first reduced to one row per buyer, so the join to users carries one row
    per buyer rather than per receipt line.
    """
    p = fct_purchase.filter(_date_range("purchase_date", start, end))
    per_user = p.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.round(F.col("price_paid") * 100).cast("long")).alias("cents"))
    users = dim_user.select("user_id", "user_type")
    return (per_user.join(users, "user_id", "inner")
            .groupBy("user_type")
            .agg(F.sum("n").cast("long").alias("purchases"),
                 (F.sum("cents").cast("decimal(38,0)") / 100).cast("double").alias("spend"))
            .orderBy(F.desc_nulls_last("spend"), F.asc_nulls_last("user_type")))


OVERVIEW_KPIS_SQL = with_staging("""
SELECT (SELECT count(*) FROM stg_users) AS users, (SELECT count(*) FROM stg_schools) AS schools,
  (SELECT count(*) FROM stg_purchases) AS purchases,
  (SELECT count(*) FROM stg_referrals) AS referrals""",
                                 "stg_users", "stg_schools", "stg_purchases", "stg_referrals")

EVENT_TIME_BOUNDS_SQL = with_staging(
    "SELECT min(event_at) AS min_dt, max(event_at) AS max_dt FROM stg_events", "stg_events")

_RANGE = """(SELECT CAST(min(event_at) AS DATE) AS lo, CAST(max(event_at) AS DATE) AS hi
  FROM stg_events)"""

_FUNNEL_BODY = f"""
SELECT count(*) FILTER (WHERE event_type = 'app_open') AS app_opens,
  count(*) FILTER (WHERE event_type = 'incentive_viewed') AS incentive_views,
  count(*) FILTER (WHERE event_type = 'receipt_scan_started') AS scan_started,
  count(*) FILTER (WHERE event_type = 'receipt_scan_completed') AS scan_completed
FROM stg_events, {_RANGE} b WHERE CAST(event_at AS DATE) BETWEEN b.lo AND b.hi"""

ENGAGEMENT_FUNNEL_SQL = with_staging(_FUNNEL_BODY, "stg_events")

FUNNEL_RATES_SQL = with_staging("""
SELECT app_opens, scan_started, scan_completed,
  scan_started / greatest(1, app_opens)::DOUBLE AS open_to_scan_rate,
  scan_completed / greatest(1, scan_started)::DOUBLE AS scan_completion_rate FROM funnel""",
                                "stg_events", extra={"funnel": _FUNNEL_BODY})

DAILY_ACTIVITY_SQL = with_staging(f"""
SELECT CAST(event_at AS DATE) AS d,
  count(*) FILTER (WHERE event_type = 'app_open') AS app_opens,
  count(*) FILTER (WHERE event_type = 'receipt_scan_started') AS scan_started,
  count(*) FILTER (WHERE event_type = 'receipt_scan_completed') AS scan_completed
FROM stg_events, {_RANGE} b WHERE CAST(event_at AS DATE) BETWEEN b.lo AND b.hi
GROUP BY 1 ORDER BY 1""", "stg_events")

_SPEND = "(sum(round(price_paid * 100)::BIGINT) / 100)::DOUBLE"

TOP_SCHOOLS_BY_SPEND_SQL = with_staging(f"""
SELECT u.school_id, {_SPEND} AS total_spend, sum(p.points_earned)::BIGINT AS total_points,
  count(*) AS purchases
FROM stg_purchases p LEFT JOIN stg_users u ON p.user_id = u.user_id
GROUP BY 1 ORDER BY total_spend DESC NULLS LAST, school_id ASC NULLS LAST LIMIT 10""",
                                        "stg_purchases", "stg_users")

REFERRAL_STATUS_COUNTS_SQL = with_staging("""
SELECT status, count(*) AS cnt FROM stg_referrals GROUP BY 1
ORDER BY cnt DESC, status ASC NULLS LAST""", "stg_referrals")

SPEND_BY_USER_TYPE_SQL = with_staging(f"""
SELECT u.user_type, count(*) AS purchases, {_SPEND} AS spend
FROM stg_purchases p JOIN stg_users u ON p.user_id = u.user_id, {_RANGE} b
WHERE CAST(p.purchased_at AS DATE) BETWEEN b.lo AND b.hi
GROUP BY 1 ORDER BY spend DESC NULLS LAST, user_type ASC NULLS LAST""",
                                      "stg_purchases", "stg_users", "stg_events")
