"""Visits to the app: each user's events cut into sessions at longer pauses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.columns import count_where, is_exactly, micros_between, ntz_literal
from fundflow.operators.staging import with_staging

GAP = dt.timedelta(minutes=30)


def app_sessions(stg_events: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """One row per session; a pause longer than gap starts a new one.

    Time is cut into slots as long as the gap. A user's events in one slot always belong together, so
    they are counted before the shuffle, and only one row per user and slot is put in order. So a
    shared account with millions of events costs no more than its slots. Events without a time are
    left out; those without a user are taken as one user's.
    """
    micros = gap // dt.timedelta(microseconds=1)
    if micros <= 0:
        raise ValueError("gap must be longer than nothing")
    since = micros_between(ntz_literal(dt.datetime(1970, 1, 1)), F.col("event_at"))
    slots = (stg_events.filter("event_at is not null")
             .groupBy("user_id", (since - F.pmod(since, F.lit(micros))).alias("slot"))
             .agg(F.min("event_at").alias("first"), F.max("event_at").alias("last"), F.count(F.lit(1)).alias("events"),
                  count_where(is_exactly("event_type", "receipt_scan_started")).alias("scans_started"),
                  count_where(is_exactly("event_type", "receipt_scan_completed")).alias("scans_completed")))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = micros_between(F.lag("last").over(in_order), F.col("first"))
    starts = F.when(pause <= micros, 0).otherwise(1)
    return (slots.withColumn("starts", starts).withColumn("session", F.sum("starts").over(in_order))
            .groupBy("user_id", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 *[F.sum(c).alias(c) for c in ("events", "scans_started", "scans_completed")])
            .drop("session"))


APP_SESSIONS_SQL = with_staging("""
SELECT user_id, min(event_at) AS session_start, max(event_at) AS session_end, count(*) AS events,
  count(*) FILTER (event_type = 'receipt_scan_started') AS scans_started,
  count(*) FILTER (event_type = 'receipt_scan_completed') AS scans_completed
FROM (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_at) AS session
  FROM (SELECT *, CASE WHEN event_at - lag(event_at) OVER (PARTITION BY user_id ORDER BY event_at)
      <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
    FROM stg_events WHERE event_at IS NOT NULL))
GROUP BY user_id, session""", "stg_events")
