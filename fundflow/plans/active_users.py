"""Active users of any period, from one small stored summary per day.

A summary is a theta sketch of the day's users. Sketches of several days merge into one that counts a
user once, so weekly, monthly or any other figures need no events. A batch of deliveries appends new
summaries of the days that it touches; the newest summary of a day is the valid one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.operators import staging
from fundflow.operators.staging import with_staging
from fundflow.sources.stored import StoredTable

# Binary logarithm of the entries of a sketch: exact up to 2**14 users, within about 1% beyond.
SKETCH_SIZE = 14
WEEK, MONTH = 7, 28


def _users(sketches: Column) -> Column:
    merged = F.theta_sketch_estimate(F.theta_union_agg(sketches, SKETCH_SIZE))
    return F.coalesce(merged, F.lit(0)).cast("long")


class ActiveUsers:
    """The stored daily summaries under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = StoredTable(spark, root, "d date, batch int, users binary")

    def apply_deliveries(self, batch: int, new: DataFrame, delivered: DataFrame) -> bool:
        """Renew the summaries of the days that newly delivered events touch.

        delivered holds all deliveries so far, the new ones included. A corrected event may leave one
        day for another, so the days of all its versions are renewed. Batches are numbered upwards;
        False if this one was applied before.
        """
        if str(batch) in self.table.batches():
            return False
        day = F.to_date("event_at")
        touched = (delivered.join(new.select("event_id").distinct(), "event_id", "left_semi")
                   .filter("event_at is not null").select(day.alias("d")).distinct())
        # Every version of an event counts when its current one is looked for.
        events = staging.stg_events(delivered).filter("event_at is not null").select(day.alias("d"), "user_id")
        current = events.join(touched, "d", "left_semi").groupBy("d").agg(
            F.theta_sketch_agg("user_id", SKETCH_SIZE).alias("users"))
        # A day that lost its last event gets an empty summary.
        self.table.append(touched.join(current, "d", "left").select("d", F.lit(batch).alias("batch"), "users"), str(batch))
        self.table.pack()
        return True

    def days(self) -> DataFrame:
        """(d, users): the valid summary of each day with events."""
        newest = self.table.read().groupBy("d").agg(F.max_by("users", "batch").alias("users"))
        return newest.filter("users is not null")

    def between(self, first: dt.date, last: dt.date) -> int:
        """Different users active from the first to the last day, both included."""
        return self.days().filter(F.col("d").between(first, last)).agg(_users(F.col("users"))).first()[0]

    def rolling(self) -> DataFrame:
        """For each day with events, the users active in the 7 and 28 days that end with it."""
        days = self.days()
        ahead = F.explode(F.sequence(F.lit(0), F.lit(MONTH - 1))).alias("ahead")
        spread = days.select(F.col("d").alias("day"), "users", ahead).select(
            F.date_add("day", F.col("ahead")).alias("d"), "ahead", "users")
        return (spread.join(days.select("d"), "d", "left_semi").groupBy("d")
                .agg(_users(F.when(F.col("ahead") < WEEK, F.col("users"))).alias("active_7d"),
                     _users(F.col("users")).alias("active_28d")))


ROLLING_ACTIVE_USERS_SQL = with_staging("""WITH active AS (SELECT DISTINCT CAST(event_at AS DATE) AS d, user_id FROM stg_events WHERE event_at IS NOT NULL)
SELECT days.d, count(DISTINCT active.user_id) FILTER (active.d > days.d - 7) AS active_7d,
  count(DISTINCT active.user_id) AS active_28d
FROM (SELECT DISTINCT d FROM active) AS days JOIN active ON active.d BETWEEN days.d - 27 AND days.d
GROUP BY days.d""", "stg_events")
