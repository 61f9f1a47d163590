"""Data quality: data tests, the activity-window check, contracts, freshness and integrity.

Tests are counted with aggregates only: every NULL check of a table is one column of a single
aggregate over it, and a uniqueness check is a grouped count with map-side combine, so a
suite reads each table once per unique column at most and never brings rows to the driver.
Contracts are a handful of metadata rows; they are read to plan the checks, which then run
on the cluster.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.functions.columns import (
    count_where, days_between, hours_between, is_exactly, money_sum, ntz_literal, ratio,
    share_where, utc_date, utc_wall_clock,
)
from fundflow.operators.marts import _FCT_REWARDS_BODY, _REWARD_EVENTS_BODY
from fundflow.operators.referrals import with_fct_referral
from fundflow.operators.staging import with_staging

Resolver = Callable[[str], "DataFrame | None"]

WINDOW_START = dt.datetime(2024, 1, 1, 0, 0, 0)
WINDOW_END = dt.datetime(2024, 6, 30, 23, 59, 59)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where col is NULL; the test passes when there are none."""
    return df.filter(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL value of col occurring more than once, with its number of rows."""
    return (df.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .filter(F.col("n_records") > 1))


def check_events_in_window(stg_events: DataFrame, start=WINDOW_START, end=WINDOW_END,
                           tolerance: float = 0.001,
                           exclude: Sequence[str] = ("install",)) -> DataFrame:
    """Share of typed, non-excluded events outside [start, end]; passes at or below tolerance."""
    evs = stg_events.filter(F.col("event_type").isNotNull()
                            & ~F.col("event_type").isin(*exclude))
    t = F.col("event_at")
    lo, hi = ntz_literal(start), ntz_literal(end)
    out = evs.agg(F.count(F.lit(1)).alias("total_events"),
                  count_where(t.isNotNull() & ((t < lo) | (t > hi))).alias("outside_window"))
    out = out.withColumn("outside_ratio", ratio("outside_window", "total_events"))
    return out.withColumn("passed", F.coalesce(F.col("outside_ratio") <= F.lit(tolerance),
                                               F.lit(True)))


_TEST = re.compile(r"^\s*(not_null|unique)\(\s*([A-Za-z_][A-Za-z0-9_]*)\s*\)\s*$")


def parse_test(text: str | None) -> tuple[str, str] | None:
    """('not_null' | 'unique', column) for a test text like not_null(event_id), else None."""
    m = _TEST.match(text or "")
    return (m.group(1), m.group(2)) if m else None


def run_tests(df: DataFrame, tests: Sequence[tuple[str, str, str]]) -> DataFrame:
    """test, failures for each (test, 'not_null' | 'unique', column) on one table.

    All NULL checks are one aggregate, so one pass over the table; each uniqueness check is a
    grouped count.
    """
    nulls = [(name, c) for name, kind, c in tests if kind == "not_null"]
    parts = [check_unique(df, c).agg(F.count(F.lit(1)).alias("failures"))
             .select(F.lit(name).alias("test"), "failures")
             for name, kind, c in tests if kind == "unique"]
    if nulls:
        counts = F.array(*[F.struct(F.lit(name).alias("test"),
                                    count_where(F.col(c).isNull()).cast("long").alias("failures"))
                           for name, c in nulls])
        parts.append(df.agg(counts.alias("counts")).select(F.inline("counts")))
    return reduce(DataFrame.unionByName, parts)


def _contract_rows(contracts: DataFrame) -> list:
    return contracts.select("name", "layer", "owner", "sla", "critical_tests",
                            "freshness_field").collect()


def check_suite(spark: SparkSession, contracts: DataFrame, resolve: Resolver) -> DataFrame:
    """One row per contract and critical test: failures and pass / fail / error."""
    schema = T.StructType([T.StructField("dataset", T.StringType()),
                           T.StructField("test", T.StringType()),
                           T.StructField("failures", T.LongType())])
    parts = []
    errors = []
    for row in _contract_rows(contracts):
        tests = list(row["critical_tests"] or [])
        if not tests:
            continue
        df = resolve(row["name"])
        parsed = [(t, parse_test(t)) for t in tests]
        known = [(t, *p) for t, p in parsed if df is not None and p and p[1] in df.columns]
        errors += [(row["name"], t, None) for t, p in parsed if (t, *(p or ())) not in known]
        if known:
            parts.append(run_tests(df, known).select(F.lit(row["name"]).alias("dataset"), "test", "failures"))
    out = spark.createDataFrame(errors, schema)
    for p in parts:
        out = out.unionByName(p)
    status = (F.when(F.col("failures").isNull(), F.lit("error"))
              .when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))
    return out.withColumn("status", status)


def table_freshness(spark: SparkSession, contracts: DataFrame, resolve: Resolver) -> DataFrame:
    """Per contract: row count and latest load time (or business time) of its dataset."""
    schema = T.StructType([T.StructField("dataset", T.StringType()),
                           T.StructField("row_count", T.LongType()),
                           T.StructField("freshness_col", T.StringType()),
                           T.StructField("max_ts", T.TimestampNTZType()),
                           T.StructField("error", T.StringType())])
    fixed, parts = [], []
    for row in _contract_rows(contracts):
        name, field = row["name"], row["freshness_field"]
        df = resolve(name)
        if df is None:
            fixed.append((name, None, None, None, "TABLE_MISSING"))
            continue
        types = dict(df.dtypes)
        if "_ingested_at" in types:
            col = "_ingested_at"
        elif field is not None and field in types:
            col = field
        else:
            col = None
        if col is None:
            agg = df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("dataset"), "row_count",
                F.lit(None).cast("string").alias("freshness_col"),
                F.lit(None).cast("timestamp_ntz").alias("max_ts"),
                F.lit(f"FRESHNESS_COL_MISSING=_ingested_at,{field}").alias("error"))
        else:
            value = utc_wall_clock(col) if types[col] == "timestamp" else \
                F.col(col).cast("timestamp_ntz")
            agg = df.agg(F.count(F.lit(1)).alias("row_count"), F.max(value).alias("max_ts")) \
                .select(F.lit(name).alias("dataset"), "row_count",
                        F.lit(col).alias("freshness_col"), "max_ts",
                        F.lit(None).cast("string").alias("error"))
        parts.append(agg)
    out = spark.createDataFrame(fixed, schema)
    for p in parts:
        out = out.unionByName(p)
    return out


def contract_status(freshness: DataFrame, contracts: DataFrame, as_of) -> DataFrame:
    """PASS, FAIL or ERROR per contract with its check tokens, at the UTC time as_of."""
    c = contracts.select(F.col("name").alias("dataset"), "layer", "owner",
                         F.coalesce(F.col("sla.min_rows"), F.lit(0)).cast("long")
                         .alias("sla_min_rows"),
                         F.coalesce(F.col("sla.fresh_within_days"), F.lit(9999)).cast("int")
                         .alias("sla_fresh_within_days"))
    j = c.join(freshness, "dataset", "left")
    age = days_between(F.col("max_ts"), ntz_literal(as_of))
    j = j.withColumn("age_days", age)
    missing = F.col("error") == "TABLE_MISSING"
    row_ok = F.col("row_count") >= F.col("sla_min_rows")
    row_tok = F.when(row_ok, F.lit("ROWCOUNT_OK")).otherwise(
        F.concat(F.lit("ROWCOUNT<"), F.col("sla_min_rows").cast("string")))
    col_tok = F.when(F.col("error").isNull(),
                     F.concat(F.lit("FRESHNESS_COL="), F.col("freshness_col"))
                     ).otherwise(F.col("error"))
    stale = F.col("age_days") > F.col("sla_fresh_within_days")
    fresh_tok = (F.when(F.col("age_days").isNull(), F.lit("FRESH_NA"))
                 .when(stale, F.concat(F.lit("STALE>"),
                                       F.col("sla_fresh_within_days").cast("string"), F.lit("d")))
                 .otherwise(F.lit("FRESH_OK")))
    checks = F.when(missing, F.lit("TABLE_MISSING")).otherwise(
        F.concat_ws(", ", row_tok, col_tok, fresh_tok))
    status = (F.when(F.col("error").isNotNull(), F.lit("ERROR"))
              .when(~row_ok | F.coalesce(stale, F.lit(False)), F.lit("FAIL"))
              .otherwise(F.lit("PASS")))
    return j.select("dataset", "layer", "owner", "row_count", "sla_min_rows",
                    "sla_fresh_within_days", "freshness_col", "age_days",
                    status.alias("status"), checks.alias("checks"))


def contract_summary(status: DataFrame) -> DataFrame:
    s = F.col("status")
    return status.agg(count_where(s == "PASS").alias("passed"),
                      count_where(s == "FAIL").alias("failed"),
                      count_where(s == "ERROR").alias("errors"))


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(n).alias("table_name"), "cnt")
             for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name")


def quality_signals(fct_referral: DataFrame, stg_events: DataFrame,
                    fct_purchase: DataFrame) -> DataFrame:
    """One row of business sanity signals, from one aggregate over the three tables tagged
    and unioned (each contributes only the columns its signals need)."""
    null_b, null_s = F.lit(None).cast("boolean"), F.lit(None).cast("string")
    null_d, null_l = F.lit(None).cast("double"), F.lit(None).cast("long")
    refs = fct_referral.select(F.lit("r").alias("__t"), F.col("status").alias("__status"),
                               F.col("eligible_referral").alias("__elig"),
                               F.col("within_48h_window").alias("__within"),
                               null_s.alias("__type"), null_d.alias("__price"),
                               null_l.alias("__points"))
    evs = stg_events.select(F.lit("e").alias("__t"), null_s.alias("__status"),
                            null_b.alias("__elig"), null_b.alias("__within"),
                            F.col("event_type").alias("__type"), null_d.alias("__price"),
                            null_l.alias("__points"))
    pur = fct_purchase.select(F.lit("p").alias("__t"), null_s.alias("__status"),
                              null_b.alias("__elig"), null_b.alias("__within"),
                              null_s.alias("__type"), F.col("price_paid").alias("__price"),
                              F.col("points_earned").cast("long").alias("__points"))
    is_ref = F.col("__t") == "r"

    def ref_share(cond):
        return F.avg(F.when(is_ref, F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))))
    t = F.col("__type")
    out = refs.unionByName(evs).unionByName(pur).agg(
        ref_share(is_exactly("__status", "converted")).alias("referral_conversion_rate"),
        ref_share(F.col("__elig")).alias("eligible_rate"),
        ref_share(F.col("__within")).alias("within_48h_rate"),
        count_where(t == "receipt_scan_started").alias("scan_started"),
        count_where(t == "receipt_scan_completed").alias("scan_completed"),
        money_sum("__price").alias("purchase_spend"),
        F.sum("__points").cast("long").alias("points_earned"))
    return out.select("referral_conversion_rate", "eligible_rate", "within_48h_rate",
                      "scan_started", "scan_completed",
                      ratio("scan_completed", "scan_started").alias("scan_completion_rate"),
                      "purchase_spend", "points_earned")


# Child column -> parent key, checked over the staging tables.
FOREIGN_KEYS = (
    ("purchases.user_id", "stg_purchases", "user_id", "stg_users", "user_id"),
    ("referrals.referrer_user_id", "stg_referrals", "referrer_user_id", "stg_users", "user_id"),
    ("referrals.referred_user_id", "stg_referrals", "referred_user_id", "stg_users", "user_id"),
    ("events.user_id", "stg_events", "user_id", "stg_users", "user_id"),
    ("purchases.product_id", "stg_purchases", "product_id", "stg_products", "product_id"),
    ("users.school_id", "stg_users", "school_id", "stg_schools", "school_id"),
    ("events.referral_id", "stg_events", "referral_id", "stg_referrals", "referral_id"),
)


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
            relation: str) -> DataFrame:
    """Rows and distinct values of child_col with no parent row (NULLs are not orphans).

    The child is first counted per value (map-side combine absorbs hot values), so the anti
    join moves one row per distinct value.
    """
    per_key = (child.filter(F.col(child_col).isNotNull())
               .groupBy(F.col(child_col).alias("__k")).agg(F.count(F.lit(1)).alias("__n")))
    keys = parent.select(F.col(parent_col).alias("__k")).filter(F.col("__k").isNotNull())
    missing = per_key.join(keys.distinct(), "__k", "left_anti")
    return missing.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("orphan_rows"),
                       F.count(F.lit(1)).alias("orphan_keys")) \
        .select(F.lit(relation).alias("relation"), "orphan_rows", "orphan_keys")


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [orphans(tables[c], cc, tables[p], pc, rel) for rel, c, cc, p, pc in FOREIGN_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_lag(df: DataFrame, business_col: str, table_name: str,
               late_after_hours: float = 24.0) -> DataFrame:
    """Per UTC load date: rows loaded, rows later than late_after_hours, the largest lag."""
    lag = hours_between(F.col(business_col), utc_wall_clock("_ingested_at"))
    return (df.filter(F.col(business_col).isNotNull())
            .select(utc_date("_ingested_at").alias("load_date"), lag.alias("lag"))
            .groupBy("load_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 count_where(F.col("lag") > late_after_hours).alias("late_rows"),
                 F.max("lag").alias("max_lag_hours"))
            .select(F.lit(table_name).alias("table_name"), "load_date", "n_rows", "late_rows",
                    "max_lag_hours"))


def ingest_lag_monitor(app_events: DataFrame, purchases: DataFrame,
                       late_after_hours: float = 24.0) -> DataFrame:
    return (ingest_lag(app_events, "event_at", "app_events", late_after_hours)
            .unionByName(ingest_lag(purchases, "purchased_at", "purchases", late_after_hours)))


def daily_counts(df: DataFrame, time_col: str, source: str) -> DataFrame:
    return (df.filter(F.col(time_col).isNotNull())
            .groupBy(F.to_date(time_col).alias("d")).agg(F.count(F.lit(1)).alias("cnt"))
            .select(F.lit(source).alias("source"), "d", "cnt"))


def daily_volume_anomalies(counts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Day-over-day change per source; the previous calendar day counts 0 when it is absent."""
    prev = counts.select("source", F.date_add("d", 1).alias("d"), F.col("cnt").alias("prev_cnt"))
    j = counts.join(prev, ["source", "d"], "left").withColumn(
        "prev_cnt", F.coalesce("prev_cnt", F.lit(0)).cast("long"))
    pct = F.try_divide((F.col("cnt") - F.col("prev_cnt")).cast("double"),
                       F.col("prev_cnt").cast("double"))
    return (j.withColumn("pct_change", pct)
            .withColumn("anomaly", F.coalesce(F.abs("pct_change") > threshold, F.lit(False)))
            .select("source", "d", "cnt", "prev_cnt", "pct_change", "anomaly"))


CHECK_NOT_NULL_SQL = with_staging("SELECT * FROM stg_users WHERE school_id IS NULL", "stg_users")

CHECK_UNIQUE_SQL = """SELECT event_id AS unique_field, count(*) AS n_records FROM app_events
WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""

CHECK_EVENTS_IN_WINDOW_SQL = with_staging("""
SELECT count(*) AS total_events,
  count(*) FILTER (WHERE event_at < TIMESTAMP '2024-01-01 00:00:00'
                   OR event_at > TIMESTAMP '2024-06-30 23:59:59') AS outside_window,
  CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE
    event_at < TIMESTAMP '2024-01-01 00:00:00' OR event_at > TIMESTAMP '2024-06-30 23:59:59'))
    ::DOUBLE / count(*) END AS outside_ratio,
  coalesce((count(*) FILTER (WHERE event_at < TIMESTAMP '2024-01-01 00:00:00'
    OR event_at > TIMESTAMP '2024-06-30 23:59:59'))::DOUBLE / nullif(count(*), 0) <= 0.001, true)
    AS passed
FROM stg_events WHERE event_type IS NOT NULL AND event_type <> 'install'""", "stg_events")

QUALITY_SIGNALS_SQL = with_fct_referral("""
SELECT r.*, e.scan_started, e.scan_completed,
  CASE WHEN e.scan_started = 0 THEN NULL ELSE e.scan_completed::DOUBLE / e.scan_started END
    AS scan_completion_rate, p.purchase_spend, p.points_earned
FROM (SELECT avg(CASE WHEN status = 'converted' THEN 1.0 ELSE 0.0 END)::DOUBLE
        AS referral_conversion_rate,
        avg(CASE WHEN eligible_referral THEN 1.0 ELSE 0.0 END)::DOUBLE AS eligible_rate,
        avg(CASE WHEN within_48h_window THEN 1.0 ELSE 0.0 END)::DOUBLE AS within_48h_rate
      FROM fct_referral) r,
     (SELECT count(*) FILTER (WHERE event_type = 'receipt_scan_started') AS scan_started,
        count(*) FILTER (WHERE event_type = 'receipt_scan_completed') AS scan_completed
      FROM stg_events) e,
     (SELECT (sum(round(price_paid * 100)::BIGINT) / 100)::DOUBLE AS purchase_spend,
        sum(points_earned)::BIGINT AS points_earned FROM stg_purchases) p""")

TABLE_ROW_COUNTS_SQL = with_fct_referral("""
SELECT * FROM (
  SELECT 'raw.schools' AS table_name, count(*) AS cnt FROM schools
  UNION ALL SELECT 'raw.users', count(*) FROM app_users
  UNION ALL SELECT 'raw.products', count(*) FROM products
  UNION ALL SELECT 'raw.referrals', count(*) FROM referrals
  UNION ALL SELECT 'raw.purchases', count(*) FROM purchases
  UNION ALL SELECT 'raw.events', count(*) FROM app_events
  UNION ALL SELECT 'dim_user', count(*) FROM stg_users
  UNION ALL SELECT 'fct_purchase', count(*) FROM stg_purchases
  UNION ALL SELECT 'fct_referral', count(*) FROM fct_referral
  UNION ALL SELECT 'fct_rewards', count(*) FROM fct_rewards) ORDER BY table_name""",
                                         "stg_users", extra={"reward_events": _REWARD_EVENTS_BODY,
                                                             "fct_rewards": _FCT_REWARDS_BODY})

_FK = """SELECT '{rel}' AS relation, count(*) AS orphan_rows, count(DISTINCT c.{cc}) AS orphan_keys
FROM {child} c WHERE c.{cc} IS NOT NULL AND NOT EXISTS
  (SELECT 1 FROM {parent} p WHERE p.{pc} = c.{cc})"""

FOREIGN_KEY_ORPHANS_SQL = with_staging("\nUNION ALL\n".join(
    _FK.format(rel=rel, child=c, cc=cc, parent=p, pc=pc) for rel, c, cc, p, pc in FOREIGN_KEYS),
    "stg_purchases", "stg_referrals", "stg_events", "stg_users", "stg_products", "stg_schools")

INGEST_LAG_MONITOR_SQL = """
SELECT 'app_events' AS table_name, CAST(timezone('UTC', _ingested_at) AS DATE) AS load_date,
  count(*) AS n_rows, count(*) FILTER (WHERE date_diff('microsecond', event_at,
    timezone('UTC', _ingested_at)) / 3600000000.0 > 24) AS late_rows,
  max(date_diff('microsecond', event_at, timezone('UTC', _ingested_at)) / 3600000000.0)
    AS max_lag_hours
FROM app_events WHERE event_at IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'purchases', CAST(timezone('UTC', _ingested_at) AS DATE), count(*),
  count(*) FILTER (WHERE date_diff('microsecond', purchased_at,
    timezone('UTC', _ingested_at)) / 3600000000.0 > 24),
  max(date_diff('microsecond', purchased_at, timezone('UTC', _ingested_at)) / 3600000000.0)
FROM purchases WHERE purchased_at IS NOT NULL GROUP BY 2"""

DAILY_VOLUME_ANOMALIES_SQL = with_staging("""
SELECT c.source, c.d, c.cnt, coalesce(p.cnt, 0) AS prev_cnt,
  CASE WHEN coalesce(p.cnt, 0) = 0 THEN NULL ELSE (c.cnt - p.cnt)::DOUBLE / p.cnt END
    AS pct_change,
  coalesce(abs((c.cnt - p.cnt)::DOUBLE / nullif(p.cnt, 0)) > 0.5, false) AS anomaly
FROM counts c LEFT JOIN counts p ON p.source = c.source AND p.d = c.d - 1""",
                                          "stg_purchases", "stg_referrals", "stg_events",
                                          extra={"counts": """
SELECT 'purchases' AS source, CAST(purchased_at AS DATE) AS d, count(*) AS cnt
FROM stg_purchases WHERE purchased_at IS NOT NULL GROUP BY 2
UNION ALL SELECT 'referrals', CAST(sent_at AS DATE), count(*) FROM stg_referrals
WHERE sent_at IS NOT NULL GROUP BY 2
UNION ALL SELECT 'events', CAST(event_at AS DATE), count(*) FROM stg_events
WHERE event_at IS NOT NULL GROUP BY 2"""})
