"""Monthly closing of the points that schools raised.

A statement is never changed once it is closed. What arrives later (late receipts, corrections, buyers
who moved to another school) is posted by the next closing as an adjustment, so the postings of a school
and month always add up to its balance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.operators.staging import current_rows
from fundflow.sources.stored import StoredTable

STATEMENT = "closing int, school_id bigint, purchase_month date, points_posted bigint, points_to_date bigint"


def school_points(purchases: DataFrame, app_users: DataFrame) -> DataFrame:
    """Points raised so far per school_id and purchase_month, from delivered rows.

    Points are summed per buyer before the buyers' schools are looked up, so a busy buyer is one row a
    month in the join. Buyers without a school or a user row count for the school NULL.
    """
    by_buyer = (current_rows(purchases, "purchase_id")
                .groupBy("user_id", F.trunc(F.to_date("purchased_at"), "month").alias("purchase_month"))
                .agg(F.sum(F.coalesce("points_earned", F.lit(0))).alias("points")))
    schools = current_rows(app_users, "user_id").select("user_id", "school_id")
    return (by_buyer.join(schools, "user_id", "left").groupBy("school_id", "purchase_month")
            .agg(F.sum("points").cast("long").alias("points")))


class PointsLedger:
    """The stored statements of all closings."""

    def __init__(self, spark: SparkSession, root: str):
        self.statements = StoredTable(spark, root, STATEMENT)

    def close(self, closing: int, purchases: DataFrame, app_users: DataFrame) -> bool:
        """Post what changed since the closing before; the rows are all that were delivered so far.

        False, with nothing posted, if this closing was made before.
        """
        posted = self.statements.read().select("school_id", "purchase_month", F.lit(0).cast("long").alias("points"),
                                               F.col("points_posted").alias("earlier"))
        balance = school_points(purchases, app_users).withColumn("earlier", F.lit(0).cast("long"))
        due = (balance.unionByName(posted).groupBy("school_id", "purchase_month")
               .agg(F.sum("points").alias("points_to_date"), F.sum("earlier").alias("earlier"))
               .withColumn("points_posted", F.col("points_to_date") - F.col("earlier"))
               .filter("points_posted <> 0"))
        return self.statements.append(
            due.select(F.lit(closing).alias("closing"), "school_id", "purchase_month", "points_posted",
                       "points_to_date"), str(closing))


# Each closing over the rows delivered before its time, the last over all of them.
SCHOOL_POINTS_CLOSING_SQL = """
WITH closings AS (
    SELECT month AS closing, make_timestamptz(2024, month + 1, 1, 0, 0, 0, 'UTC') AS closed_at
    FROM range(1, 7) AS months(month)
    UNION ALL SELECT 7, 'infinity'::TIMESTAMPTZ
),
lines AS (
    SELECT closing, user_id, date_trunc('month', purchased_at)::DATE AS purchase_month, points_earned
    FROM closings JOIN purchases ON _ingested_at < closed_at
    QUALIFY row_number() OVER (PARTITION BY closing, purchase_id ORDER BY _ingested_at DESC) = 1
),
buyers AS (
    SELECT closing, user_id, school_id
    FROM closings JOIN app_users ON _ingested_at < closed_at
    QUALIFY row_number() OVER (PARTITION BY closing, user_id ORDER BY _ingested_at DESC) = 1
),
raised AS (
    SELECT closing, school_id, purchase_month, sum(coalesce(points_earned, 0)) AS points
    FROM lines LEFT JOIN buyers USING (closing, user_id)
    GROUP BY ALL
),
balances AS (
    SELECT closings.closing, accounts.school_id, accounts.purchase_month, coalesce(points, 0) AS points_to_date
    FROM closings
    CROSS JOIN (SELECT DISTINCT school_id, purchase_month FROM raised) AS accounts
    LEFT JOIN raised ON raised.closing = closings.closing
        AND raised.school_id IS NOT DISTINCT FROM accounts.school_id
        AND raised.purchase_month IS NOT DISTINCT FROM accounts.purchase_month
),
postings AS (
    SELECT closing, school_id, purchase_month,
           points_to_date - lag(points_to_date, 1, 0) OVER (
               PARTITION BY school_id, purchase_month ORDER BY closing) AS points_posted,
           points_to_date
    FROM balances
)
SELECT closing::INTEGER AS closing, school_id, purchase_month, points_posted::BIGINT AS points_posted,
       points_to_date::BIGINT AS points_to_date
FROM postings WHERE points_posted <> 0
"""
