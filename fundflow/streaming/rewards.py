"""Approval of referral rewards as deliveries arrive: each referral is decided once.

Referrals, app events and purchases are read as one stream. A micro-batch takes all files that have
landed; the deliveries of the three tables up to one load time must land before the next trigger, in the
order of their load times. Within a batch every load time is judged on its own, so cutting the same rows
into other batches approves the same referrals at the same times.

A batch judges only referrals that its rows can affect and that were not approved before. What it stores
carries its number, so a batch replayed from the checkpoint after a stop adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundflow.operators.eligibility import first_eligible
from fundflow.plans.upkeep import STATE, ReferralDeliveries
from fundflow.schemas import RAW_SCHEMAS
from fundflow.sources.stored import StoredTable
from fundflow.sources.workspace import join_path

APPROVALS = "referral_id bigint, referrer_user_id bigint, referred_user_id bigint, approved_at timestamp"


class RewardDecisions(ReferralDeliveries):
    """The stored approvals and the delivered rows that later batches need, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.approvals = StoredTable(spark, join_path(root, "approvals"), APPROVALS)

    def apply_deliveries(self, batch: int, new: dict[str, DataFrame]) -> bool:
        """Approve the referrals that newly delivered rows make eligible; False if the batch was applied before."""
        if str(batch) in self.approvals.batches():
            return False
        self.keep(str(batch), new)
        undecided = self.affected(str(batch)).join(self.approvals.read(), "referral_id", "left_anti")
        self.approvals.append(first_eligible(*self.rows_of(undecided)), str(batch))
        for table in (*self.state.values(), self.approvals):
            table.pack()
        return True

    def read(self) -> DataFrame:
        """All approvals, with whether the referral is still eligible by everything delivered so far."""
        approved = self.approvals.read()
        now = self.compute(approved.select("referral_id")).select(
            "referral_id", F.col("eligible_referral").alias("still_eligible"))
        return approved.join(now, "referral_id", "left")


def start_reward_decisions(spark: SparkSession, source_dir: str, checkpoint_dir: str, table_root: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream over the folders referrals, app_events and purchases under source_dir."""
    tables = [spark.readStream.schema(RAW_SCHEMAS[name]).parquet(join_path(source_dir, name))
              .select(F.struct(*columns).alias(name)) for name, columns in STATE.items()]
    stream = tables[0]
    for table in tables[1:]:
        stream = stream.unionByName(table, allowMissingColumns=True)

    def decide(batch: DataFrame, batch_id: int) -> None:
        new = {name: batch.filter(F.col(name).isNotNull()).select(f"{name}.*") for name in STATE}
        RewardDecisions(batch.sparkSession, table_root).apply_deliveries(batch_id, new)

    writer = stream.writeStream.foreachBatch(decide).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
