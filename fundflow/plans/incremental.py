"""Daily incremental refresh of the purchase fact with a seven-day reprocessing window.

Rows are applied in daily batches by the UTC date they were loaded. A batch upserts the
current-row tables (latest ``_ingested_at`` per key wins, an older copy never replaces a newer
one) and rebuilds only the fact days from seven days before the batch date onwards. So the
final content of fact day D is the purchase fact computed from what had been loaded by
D + 7 days.

Two ways to get there:

* ``apply_batch`` is the production step: one load date at a time, idempotent, writing the
  rebuilt days of each batch into their own folder; ``read_fact`` assembles the fact by taking
  every day from the last batch that rebuilt it. Nothing is overwritten.
* ``fct_purchase_with_lookback`` computes the same final fact in one distributed pass (for
  backfills and audits): a receipt version lands on its day D when it is the latest version
  loaded by D + 7, and its buyer's school and product's category are those current at D + 7,
  found by joining on the key and the interval during which each version was current.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.functions.columns import utc_date
from fundflow.functions.joins import small_side
from fundflow.operators import marts, staging
from fundflow.operators.marts import FCT_PURCHASE_COLUMNS
from fundflow.sources.workspace import join_path

LOOKBACK_DAYS = 7
TABLE_KEYS = {"app_users": "user_id", "purchases": "purchase_id", "products": "product_id"}


def _version_intervals(df: DataFrame, key: str) -> DataFrame:
    """Current-row versions by load date: each row with the first load date it is current on
    (its own) and the load date of the key's next newer row (exclusive), NULL if none.

    Several loads of a key on one date leave only the latest of them current from that date.
    """
    d = df.withColumn("__from", utc_date("_ingested_at"))
    w = Window.partitionBy(key).orderBy("_ingested_at")
    d = d.withColumn("__to", F.lead("__from").over(w))
    return d.filter(F.col("__to").isNull() | (F.col("__to") > F.col("__from")))


def fct_purchase_with_lookback(purchases: DataFrame, app_users: DataFrame,
                               products: DataFrame, lookback_days: int = LOOKBACK_DAYS
                               ) -> DataFrame:
    p = _version_intervals(purchases, "purchase_id")
    p = p.withColumn("purchase_date", F.to_date("purchased_at"))
    cutoff = F.date_add("purchase_date", lookback_days)
    p = (p.filter(F.col("purchase_date").isNotNull()
                  & (F.col("__from") <= cutoff)
                  & (F.col("__to").isNull() | (F.col("__to") > cutoff)))
         .withColumn("__cutoff", cutoff)
         .drop("__from", "__to"))
    users = _version_intervals(app_users, "user_id").select(
        F.col("user_id").alias("__uid"), F.col("school_id").alias("__school"),
        F.col("__from").alias("__ufrom"), F.col("__to").alias("__uto"))
    prods = small_side(_version_intervals(products, "product_id").select(
        F.col("product_id").alias("__pid"), F.col("category").alias("__cat"),
        F.col("__from").alias("__pfrom"), F.col("__to").alias("__pto")))
    on_user = ((p["user_id"] == users["__uid"]) & (users["__ufrom"] <= p["__cutoff"])
               & (users["__uto"].isNull() | (users["__uto"] > p["__cutoff"])))
    j = p.join(users, on_user, "left")
    on_prod = ((j["product_id"] == prods["__pid"]) & (prods["__pfrom"] <= j["__cutoff"])
               & (prods["__pto"].isNull() | (prods["__pto"] > j["__cutoff"])))
    j = j.join(prods, on_prod, "left")
    return j.select("purchase_id", "user_id", F.col("__school").alias("school_id"),
                    "product_id", F.col("__cat").alias("product_category"), "quantity",
                    "price_paid", "points_earned", "purchased_at", "purchase_date",
                    "day_of_week", "hour_of_day")


def load_dates(df: DataFrame) -> DataFrame:
    return df.select(utc_date("_ingested_at").alias("load_date")).distinct()


BATCH_LOG = ("load_date date, app_users string, purchases string, products string, "
             "fact string")


def _batches_done(spark: SparkSession, state_root: str) -> dict[dt.date, dict]:
    """load date -> the folders its batch wrote, for every applied batch."""
    path = join_path(state_root, "batches")
    try:
        rows = spark.read.schema(BATCH_LOG).parquet(path).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return {}
        raise
    return {r["load_date"]: r.asDict() for r in rows}


def apply_batch(spark: SparkSession, state_root: str, batch_date: dt.date,
                raw: dict[str, DataFrame], lookback_days: int = LOOKBACK_DAYS) -> bool:
    """Apply the rows loaded on batch_date; False if that batch was already applied.

    Each attempt writes its current-row tables and rebuilt fact days into folders of its own;
    the batch is recorded (with those folders) last, so a batch stopped midway is simply
    applied again and its partial output is never read.
    """
    done = _batches_done(spark, state_root)
    if batch_date in done:
        return False
    previous = max((d for d in done if d < batch_date), default=None)
    attempt = f"{batch_date}-{uuid.uuid4().hex}"
    paths, current = {}, {}
    for table, key in TABLE_KEYS.items():
        new = raw[table].filter(utc_date("_ingested_at") == F.lit(batch_date))
        if previous is not None:
            new = spark.read.parquet(done[previous][table]).unionByName(new)
        paths[table] = join_path(state_root, "current", table, attempt)
        staging.current_rows(new, key).write.mode("errorifexists").parquet(paths[table])
        current[table] = spark.read.parquet(paths[table])
    fact = marts.fct_purchase(
        staging.stg_purchases(current["purchases"]), staging.stg_users(current["app_users"]),
        staging.stg_products(current["products"]))
    first_day = batch_date - dt.timedelta(days=lookback_days)
    paths["fact"] = join_path(state_root, "fact", attempt)
    (fact.filter(F.col("purchase_date") >= F.lit(first_day))
     .write.mode("errorifexists").parquet(paths["fact"]))
    (spark.createDataFrame([(batch_date, paths["app_users"], paths["purchases"],
                             paths["products"], paths["fact"])], BATCH_LOG)
     .write.mode("append").parquet(join_path(state_root, "batches")))
    return True


def read_fact(spark: SparkSession, state_root: str, lookback_days: int = LOOKBACK_DAYS
              ) -> DataFrame:
    """The fact as of the last applied batch: every day from the last batch that rebuilt it."""
    done = _batches_done(spark, state_root)
    batches = sorted(done)
    parts = [spark.read.parquet(done[b]["fact"]).withColumn("__batch", F.lit(b))
             for b in batches]
    if not parts:
        return spark.createDataFrame([], marts_fct_schema())
    facts = parts[0]
    for p in parts[1:]:
        facts = facts.unionByName(p)
    owner = spark.createDataFrame([(b,) for b in batches], "__b date")
    last = (facts.select("purchase_date").distinct()
            .join(F.broadcast(owner), F.col("__b") <= F.date_add("purchase_date", lookback_days))
            .groupBy("purchase_date").agg(F.max("__b").alias("__owner")))
    return (facts.join(last, "purchase_date")
            .filter(F.col("__batch") == F.col("__owner"))
            .select(*FCT_PURCHASE_COLUMNS))


def marts_fct_schema() -> str:
    return ("purchase_id bigint, user_id bigint, school_id bigint, product_id bigint, "
            "product_category string, quantity int, price_paid double, points_earned int, "
            "purchased_at timestamp_ntz, purchase_date date, day_of_week string, "
            "hour_of_day int")


def _versions_sql(table: str, key: str) -> str:
    return f"""SELECT * FROM (SELECT *, CAST(timezone('UTC', _ingested_at) AS DATE) AS f,
  lead(CAST(timezone('UTC', _ingested_at) AS DATE)) OVER (PARTITION BY {key}
    ORDER BY _ingested_at) AS t FROM {table}) WHERE t IS NULL OR t > f"""


INCREMENTAL_REFRESH_LOOKBACK_SQL = f"""
WITH pv AS ({_versions_sql('purchases', 'purchase_id')}),
uv AS ({_versions_sql('app_users', 'user_id')}),
rv AS ({_versions_sql('products', 'product_id')}),
p AS (SELECT *, CAST(purchased_at AS DATE) AS purchase_date,
        CAST(purchased_at AS DATE) + 7 AS cutoff FROM pv
      WHERE purchased_at IS NOT NULL AND f <= CAST(purchased_at AS DATE) + 7
        AND (t IS NULL OR t > CAST(purchased_at AS DATE) + 7))
SELECT p.purchase_id, p.user_id, u.school_id, p.product_id, r.category AS product_category,
  p.quantity, p.price_paid, p.points_earned, p.purchased_at, p.purchase_date, p.day_of_week,
  p.hour_of_day
FROM p LEFT JOIN uv u ON p.user_id = u.user_id AND u.f <= p.cutoff
  AND (u.t IS NULL OR u.t > p.cutoff)
LEFT JOIN rv r ON p.product_id = r.product_id AND r.f <= p.cutoff
  AND (r.t IS NULL OR r.t > p.cutoff)"""
