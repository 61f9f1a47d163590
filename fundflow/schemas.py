"""Declared schemas of the delivered tables and of the tables the warehouse builds.

Raw tables are read with these schemas instead of inference: inference costs an extra scan,
turns ZIP codes such as 01234 into numbers and would let a changed upstream type slip in.
Business times are zoneless (``timestamp_ntz``); ``_ingested_at`` is an instant (``timestamp``).
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
TS, NTZ, DATE, B = T.TimestampType(), T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "schools": _struct(
        ("school_id", L), ("name", S), ("address", S), ("city", S), ("state", S),
        ("zip_code", S), ("created_at", NTZ), ("_ingested_at", TS),
    ),
    "products": _struct(
        ("product_id", L), ("name", S), ("category", S), ("price", D),
        ("points_per_dollar", I), ("created_at", NTZ), ("_ingested_at", TS),
    ),
    "app_users": _struct(
        ("user_id", L), ("first_name", S), ("last_name", S), ("email", S), ("school_id", L),
        ("created_at", NTZ), ("user_type", S), ("is_verified", I), ("device_id", S),
        ("marketing_channel", S), ("_ingested_at", TS),
    ),
    "referrals": _struct(
        ("referral_id", L), ("referrer_user_id", L), ("referred_email", S),
        ("referred_user_id", L), ("referral_code", S), ("sent_at", NTZ), ("converted_at", NTZ),
        ("status", S), ("_ingested_at", TS),
    ),
    "purchases": _struct(
        ("purchase_id", L), ("user_id", L), ("product_id", L), ("quantity", I),
        ("price_paid", D), ("points_earned", I), ("purchased_at", NTZ), ("day_of_week", S),
        ("hour_of_day", I), ("_ingested_at", TS),
    ),
    "app_events": _struct(
        ("event_id", L), ("user_id", L), ("event_type", S), ("event_at", NTZ),
        ("referral_id", L), ("metadata_json", S), ("_ingested_at", TS),
    ),
    "data_contracts": _struct(
        ("name", S), ("layer", S), ("owner", S), ("description", S), ("primary_key", S),
        ("freshness_field", S),
        ("sla", _struct(("fresh_within_days", I), ("min_rows", L))),
        ("critical_tests", T.ArrayType(S, True)),
    ),
    "run_manifests": _struct(
        ("run_id", S), ("status", S), ("failed_step", S), ("started_at_utc", S),
        ("ended_at_utc", S), ("duration_seconds", D), ("log_path", S),
        ("steps", T.ArrayType(_struct(
            ("name", S), ("cmd", T.ArrayType(S, True)), ("return_code", I),
            ("duration_seconds", D)), True)),
    ),
    "test_runs": _struct(
        ("run_id", S), ("invocation_id", S), ("generated_at", S), ("elapsed_time", D),
        ("results", T.ArrayType(_struct(
            ("unique_id", S), ("status", S), ("execution_time", D), ("message", S),
            ("failures", I), ("thread_id", S)), True)),
    ),
    "schema_snapshots": _struct(
        ("run_id", S), ("captured_at_utc", S), ("db_path", S),
        ("columns", T.ArrayType(_struct(
            ("schema_name", S), ("table_name", S), ("column_name", S), ("data_type", S),
            ("nullable", S)), True)),
    ),
    "run_logs": _struct(("run_id", S), ("log_path", S), ("log_text", S)),
}

# The six domain tables a nightly run loads, and the key that identifies one row of each.
DOMAIN_KEYS: dict[str, str] = {
    "schools": "school_id",
    "products": "product_id",
    "app_users": "user_id",
    "referrals": "referral_id",
    "purchases": "purchase_id",
    "app_events": "event_id",
}

# Staging and mart tables in build order, with their key column.
STAGING_TABLES = ("stg_schools", "stg_users", "stg_products", "stg_purchases",
                  "stg_referrals", "stg_events")
MART_TABLES = ("dim_school", "dim_user", "dim_product", "fct_purchase", "fct_referral",
               "fct_rewards")

TABLE_KEYS: dict[str, str] = {
    "stg_schools": "school_id", "stg_users": "user_id", "stg_products": "product_id",
    "stg_purchases": "purchase_id", "stg_referrals": "referral_id", "stg_events": "event_id",
    "dim_school": "school_id", "dim_user": "user_id", "dim_product": "product_id",
    "fct_purchase": "purchase_id", "fct_referral": "referral_id", "fct_rewards": "reward_id",
}

# The event types the app emits; anything else is quarantined by validation.
EVENT_TYPES = (
    "install", "app_open", "invite_sent", "referral_applied", "onboarding_complete",
    "school_linked", "reward_awarded", "reward_redeemed", "receipt_scan_started",
    "receipt_scan_completed", "incentive_viewed",
)


def simple_type_name(dt: T.DataType) -> str:
    """Short SQL name of a type as used in the schema history (bigint, int, timestamp_ntz...)."""
    return dt.simpleString()
