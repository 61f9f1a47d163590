"""Staging: the current row of every key, typed and projected.

Tables are delivered more than once: snapshots of an invitation, corrected receipt lines, exact
re-deliveries. The current row of a key is the one with the latest ``_ingested_at``; rows equal
in key and ``_ingested_at`` are identical copies, so any one of them will do.

``current_rows`` uses ``row_number() == 1`` over the key. Spark plans this as a window group
limit, which keeps only the newest row per key inside each map task *before* the shuffle, so
re-deliveries are dropped early and the sort after the shuffle sees one row per key per task.
Keys are ids, so no key is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.schemas import EVENT_TYPES

INGESTED = "_ingested_at"


def current_rows(df: DataFrame, key: str | list[str], order_col: str = INGESTED) -> DataFrame:
    """One row per key: the one with the latest order_col (all columns kept)."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_last())
    return (df.withColumn("__rn", F.row_number().over(w))
            .filter(F.col("__rn") == 1).drop("__rn"))


def superseded_rows(df: DataFrame, key: str, order_col: str = INGESTED) -> DataFrame:
    """Every row except one current row per key: older versions and surplus copies."""
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc_nulls_last())
    return (df.withColumn("__rn", F.row_number().over(w))
            .filter(F.col("__rn") > 1).drop("__rn"))


STG_SCHOOLS_COLUMNS = ["school_id", "name", "address", "city", "state", "zip_code", "created_at"]
STG_USERS_COLUMNS = ["user_id", "first_name", "last_name", "email", "school_id", "created_at",
                     "user_type", "is_verified", "device_id", "marketing_channel"]
STG_PRODUCTS_COLUMNS = ["product_id", "name", "category", "price", "points_per_dollar",
                        "created_at"]
STG_PURCHASES_COLUMNS = ["purchase_id", "user_id", "product_id", "quantity", "price_paid",
                         "points_earned", "purchased_at", "day_of_week", "hour_of_day"]
STG_REFERRALS_COLUMNS = ["referral_id", "referrer_user_id", "referred_email", "referred_user_id",
                         "referral_code", "sent_at", "converted_at", "status"]
STG_EVENTS_COLUMNS = ["event_id", "user_id", "event_type", "event_at", "referral_id",
                      "metadata_json"]


def stg_schools(schools: DataFrame) -> DataFrame:
    """Current school rows; ZIP stays text with its leading zeros."""
    return current_rows(schools, "school_id").select(*STG_SCHOOLS_COLUMNS)


def stg_users(app_users: DataFrame) -> DataFrame:
    """Current version of each user; e-mail lower-cased but not trimmed."""
    cols = [F.lower("email").alias("email") if c == "email" else F.col(c)
            for c in STG_USERS_COLUMNS]
    return current_rows(app_users, "user_id").select(*cols)


def stg_products(products: DataFrame) -> DataFrame:
    return current_rows(products, "product_id").select(*STG_PRODUCTS_COLUMNS)


def stg_purchases(purchases: DataFrame) -> DataFrame:
    """Current version of each receipt line: a later correction replaces the original."""
    return current_rows(purchases, "purchase_id").select(*STG_PURCHASES_COLUMNS)


def stg_referrals(referrals: DataFrame) -> DataFrame:
    """Current state of each invitation; referred e-mail lower-cased, status copied exactly."""
    cols = [F.lower("referred_email").alias("referred_email") if c == "referred_email"
            else F.col(c) for c in STG_REFERRALS_COLUMNS]
    return current_rows(referrals, "referral_id").select(*cols)


def stg_events(app_events: DataFrame) -> DataFrame:
    """One row per event id; types and payloads untouched, odd times kept."""
    return current_rows(app_events, "event_id").select(*STG_EVENTS_COLUMNS)


def dedup_report(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per table: rows delivered, distinct keys and superseded rows (delivered minus keys).

    One aggregate per table with partial aggregation; the distinct key count is exact.
    """
    parts = []
    for name, (df, key) in tables.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_in"),
                            F.countDistinct(key).alias("n_keys"))
                     .select(F.lit(name).alias("table_name"), "rows_in", "n_keys",
                             (F.col("rows_in") - F.col("n_keys")).alias("superseded")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def event_quality_reason(event_type: str = "event_type", event_at: str = "event_at"):
    """Reason an event fails validation, first failing rule wins; NULL when it passes."""
    t = F.col(event_type)
    return (F.when(t.isNull(), F.lit("null_event_type"))
            .when(~t.isin(*EVENT_TYPES), F.lit("unknown_event_type"))
            .when(F.col(event_at).isNull(), F.lit("null_event_at")))


def split_bad_events(app_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, failing rows with event_id, _ingested_at and reason)."""
    tagged = app_events.withColumn("__reason", event_quality_reason())
    clean = tagged.filter(F.col("__reason").isNull()).drop("__reason")
    bad = tagged.filter(F.col("__reason").isNotNull()).select(
        "event_id", INGESTED, F.col("__reason").alias("reason"))
    return clean, bad


# Reference SQL (DuckDB) of the staging tables over the delivered tables of the same names.
STG_SCHOOLS_SQL = """SELECT school_id, name, address, city, state, zip_code, created_at
FROM schools QUALIFY row_number() OVER (PARTITION BY school_id ORDER BY _ingested_at DESC) = 1"""

STG_USERS_SQL = """SELECT user_id, first_name, last_name, lower(email) AS email, school_id,
  created_at, user_type, is_verified, device_id, marketing_channel
FROM app_users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY _ingested_at DESC) = 1"""

STG_PRODUCTS_SQL = """SELECT product_id, name, category, price, points_per_dollar, created_at
FROM products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingested_at DESC) = 1"""

STG_PURCHASES_SQL = """SELECT purchase_id, user_id, product_id, quantity, price_paid,
  points_earned, purchased_at, day_of_week, hour_of_day
FROM purchases QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY _ingested_at DESC) = 1"""

STG_REFERRALS_SQL = """SELECT referral_id, referrer_user_id, lower(referred_email) AS referred_email,
  referred_user_id, referral_code, sent_at, converted_at, status
FROM referrals QUALIFY row_number() OVER (PARTITION BY referral_id ORDER BY _ingested_at DESC) = 1"""

STG_EVENTS_SQL = """SELECT event_id, user_id, event_type, event_at, referral_id, metadata_json
FROM app_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _ingested_at DESC) = 1"""

STAGING_SQL = {
    "stg_schools": STG_SCHOOLS_SQL, "stg_users": STG_USERS_SQL,
    "stg_products": STG_PRODUCTS_SQL, "stg_purchases": STG_PURCHASES_SQL,
    "stg_referrals": STG_REFERRALS_SQL, "stg_events": STG_EVENTS_SQL,
}


def with_staging(body: str, *names: str, extra: dict[str, str] | None = None) -> str:
    """Prefix a query with the staging tables (and extra named queries) it reads, as CTEs."""
    ctes = [f"{n} AS ({STAGING_SQL[n]})" for n in names]
    ctes += [f"{n} AS ({q})" for n, q in (extra or {}).items()]
    if not ctes:
        return body
    head = body.lstrip()
    if head[:5].upper() == "WITH ":
        return "WITH " + ",\n".join(ctes) + ",\n" + head[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body


CURRENT_ROWS_DEDUP_SQL = """
SELECT 'app_users' AS table_name, count(*) AS rows_in, count(DISTINCT user_id) AS n_keys,
       count(*) - count(DISTINCT user_id) AS superseded FROM app_users
UNION ALL SELECT 'referrals', count(*), count(DISTINCT referral_id),
       count(*) - count(DISTINCT referral_id) FROM referrals
UNION ALL SELECT 'purchases', count(*), count(DISTINCT purchase_id),
       count(*) - count(DISTINCT purchase_id) FROM purchases
UNION ALL SELECT 'app_events', count(*), count(DISTINCT event_id),
       count(*) - count(DISTINCT event_id) FROM app_events"""

QUARANTINE_BAD_EVENTS_SQL = """
SELECT event_id, _ingested_at, CASE
    WHEN event_type IS NULL THEN 'null_event_type'
    WHEN event_type NOT IN ('install', 'app_open', 'invite_sent', 'referral_applied',
      'onboarding_complete', 'school_linked', 'reward_awarded', 'reward_redeemed',
      'receipt_scan_started', 'receipt_scan_completed', 'incentive_viewed')
      THEN 'unknown_event_type'
    ELSE 'null_event_at' END AS reason
FROM app_events
WHERE event_type IS NULL OR event_at IS NULL OR event_type NOT IN ('install', 'app_open',
  'invite_sent', 'referral_applied', 'onboarding_complete', 'school_linked', 'reward_awarded',
  'reward_redeemed', 'receipt_scan_started', 'receipt_scan_completed', 'incentive_viewed')"""
