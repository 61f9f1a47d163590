"""Continuous ingestion of delivered app events and streaming daily counts.

Deliveries land as Parquet files in a folder; the stream reads them in arrival order.

De-duplication is a streaming aggregation per ``event_id`` that keeps the copy with the
smallest ``_ingested_at`` (so it is exact even when two copies arrive in one micro-batch) and
the first and last micro-batch timestamps that saw the key. In update mode every key touched
by a batch is emitted; those whose first and last batch timestamps agree are new and are
stored, the others are re-deliveries and are dropped. Batch timestamps are kept in the
checkpoint's offset log, so a batch replayed after a restart classifies its keys the same way,
and the batch sink (``fundflow.streaming.sink``) stores each batch once. Nothing is dropped
for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundflow.functions.columns import count_where, micros_between, utc_wall_clock
from fundflow.schemas import RAW_SCHEMAS
from fundflow.sources.workspace import join_path
from fundflow.streaming import sink

EVENT_COLUMNS = [f.name for f in RAW_SCHEMAS["app_events"].fields]


def event_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 50
                 ) -> DataFrame:
    return (spark.readStream.schema(RAW_SCHEMAS["app_events"])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))


def first_copies(events: DataFrame) -> DataFrame:
    """Per event id (streaming): its first delivered copy and the batches that saw it."""
    row = F.struct(*[F.col(c) for c in EVENT_COLUMNS])
    stamped = events.withColumn("__batch_ts", F.current_timestamp())
    return (stamped.groupBy("event_id")
            .agg(F.min_by(row, F.col("_ingested_at")).alias("first"),
                 F.min("__batch_ts").alias("__first_batch"),
                 F.max("__batch_ts").alias("__last_batch")))


def new_keys(batch: DataFrame) -> DataFrame:
    """Rows of an update-mode batch whose key no earlier batch had seen, as event rows."""
    return (batch.filter(F.col("__first_batch") == F.col("__last_batch"))
            .select("first.*"))


def start_event_ingest(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                       table_root: str, available_now: bool = True,
                       max_files_per_trigger: int = 50) -> StreamingQuery:
    """Start the ingest stream; the stored table holds one row per event id."""
    def store(batch: DataFrame, batch_id: int) -> None:
        sink.commit_batch(new_keys(batch), table_root, batch_id)

    writer = (first_copies(event_stream(spark, source_dir, max_files_per_trigger))
              .writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_ingested_events(spark: SparkSession, table_root: str) -> DataFrame:
    return sink.read_table(spark, table_root, RAW_SCHEMAS["app_events"])


DAILY_COUNTS = "d date, event_type string, cnt bigint"
PARTIAL_COUNTS = "d date, event_type string, cnt bigint, max_loaded timestamp_ntz"


def start_daily_activity(spark: SparkSession, source_dir: str, checkpoint_dir: str,
                         out_root: str, allowance_days: int = 7, available_now: bool = True,
                         max_files_per_trigger: int = 50) -> StreamingQuery:
    """Start the daily-counts stream.

    Each new event (first copy only) counts on the date of event_at when event_at and
    event_type are set and its first load time is at most event_at plus the allowance. Each
    batch stores its partial counts (with the latest load time it saw); a day is final, and
    written once to ``final``, when the latest load time seen passes the end of the day plus
    the allowance. The micro-batch itself is computed once, by the partial-count write.
    """
    counts_root = join_path(out_root, "partial")
    final_root = join_path(out_root, "final")
    late = F.lit(allowance_days * 86_400_000_000)

    def store(batch: DataFrame, batch_id: int) -> None:
        fresh = new_keys(batch)
        loaded = utc_wall_clock("_ingested_at")
        ok = (F.col("event_at").isNotNull() & F.col("event_type").isNotNull()
              & (micros_between("event_at", loaded) <= late))
        counts = (fresh.groupBy(F.to_date("event_at").alias("d"), "event_type")
                  .agg(count_where(ok).alias("cnt"), F.max(loaded).alias("max_loaded")))
        sink.commit_batch(counts, counts_root, batch_id)
        partial = sink.read_table(spark, counts_root, PARTIAL_COUNTS)
        horizon = partial.agg(F.max("max_loaded").alias("t")).first()["t"]
        if horizon is None:
            return
        done = sink.read_table(spark, final_root, DAILY_COUNTS).select("d").distinct()
        closing = (partial.filter((F.col("cnt") > 0) & F.col("d").isNotNull()
                                  & (F.date_add("d", allowance_days + 1)
                                     <= F.lit(horizon.date())))
                   .join(done, "d", "left_anti")
                   .groupBy("d", "event_type").agg(F.sum("cnt").cast("long").alias("cnt")))
        sink.commit_batch(closing, final_root, batch_id)

    writer = (first_copies(event_stream(spark, source_dir, max_files_per_trigger))
              .writeStream.outputMode("update").foreachBatch(store)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_activity_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Counts per (d, event_type) over everything counted so far, final or not."""
    return (sink.read_table(spark, join_path(out_root, "partial"), PARTIAL_COUNTS)
            .filter((F.col("cnt") > 0) & F.col("d").isNotNull())
            .groupBy("d", "event_type").agg(F.sum("cnt").cast("long").alias("cnt")))


def final_daily_activity(spark: SparkSession, out_root: str) -> DataFrame:
    """Days whose allowance has passed, each emitted once."""
    return sink.read_table(spark, join_path(out_root, "final"), DAILY_COUNTS)
