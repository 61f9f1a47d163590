"""The stored referral fact, kept up to date by batches of deliveries.

A batch changes more referrals than it delivers: a late event moves a milestone, and a purchase of the
referred user may become the qualifying action. ``apply_deliveries`` finds the referrals that the new
rows can affect, computes only those anew, and appends the rows that differ from the stored ones.
Unaffected rows are neither read back nor rewritten.

What a later batch needs is stored beside the fact: delivered referrals, and of events and purchases
the columns that the fact uses. A corrected row may leave one referral or user for another, so all
stored versions of a delivered key count when affected referrals are looked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.functions.columns import count_where
from fundflow.operators import marts, staging
from fundflow.schemas import RAW_SCHEMAS
from fundflow.sources.stored import StoredTable
from fundflow.sources.workspace import join_path

STATE = {
    "referrals": [f.name for f in RAW_SCHEMAS["referrals"].fields],
    "app_events": ["event_id", "user_id", "event_type", "event_at", "referral_id", "_ingested_at"],
    "purchases": ["purchase_id", "user_id", "purchased_at", "_ingested_at"],
}
FACT = T.StructType([
    *[f for f in RAW_SCHEMAS["referrals"].fields if f.name != "_ingested_at"],
    *[T.StructField(c, T.TimestampNTZType()) for c in (
        "install_at", "referral_applied_at", "onboarding_completed_at", "school_linked_at", "first_purchase_at",
        "qualifying_action_at")],
    T.StructField("within_48h_window", T.BooleanType()), T.StructField("eligible_referral", T.BooleanType())])


class ReferralDeliveries:
    """Delivered rows that referrals depend on, stored under one folder, and which referrals a batch can change."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.state = {name: StoredTable(spark, join_path(root, name), T.StructType(
            [f for f in RAW_SCHEMAS[name].fields if f.name in columns])) for name, columns in STATE.items()}

    def keep(self, batch: str, new: dict[str, DataFrame]) -> None:
        """Store what later batches need. Of events, those count that carry a referral or once did."""
        events = new["app_events"].select(*STATE["app_events"])
        carrying = events.filter("referral_id is not null")
        known = self.state["app_events"].read().select("event_id").union(carrying.select("event_id"))
        lost = events.filter("referral_id is null").join(known, "event_id", "left_semi")
        self.state["app_events"].append(carrying.unionByName(lost), batch)
        for name in ("referrals", "purchases"):
            self.state[name].append(new[name].select(*STATE[name]), batch)

    def affected(self, batch: str) -> DataFrame:
        """Ids of the referrals that the rows of a batch can change (referral_id), written once."""
        rows = {name: table.read() for name, table in self.state.items()}
        new = {name: table.read(table.files(lambda e: e.batch == batch)) for name, table in self.state.items()}
        by_event = rows["app_events"].join(new["app_events"].select("event_id"), "event_id", "left_semi")
        buyers = rows["purchases"].join(new["purchases"].select("purchase_id"), "purchase_id", "left_semi")
        by_purchase = rows["referrals"].join(buyers.select(F.col("user_id").alias("referred_user_id")),
                                             "referred_user_id", "left_semi")
        ids = [df.select("referral_id") for df in (new["referrals"], by_event, by_purchase)]
        table = StoredTable(self.spark, join_path(self.root, "affected", batch), "referral_id bigint")
        table.replace(table.files(), ids[0].union(ids[1]).union(ids[2]).filter("referral_id is not null").distinct())
        return table.read()

    def rows_of(self, affected: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """All stored versions of the referrals, events and purchases that some referrals depend on."""
        referrals = self.state["referrals"].read().join(affected, "referral_id", "left_semi")
        events, purchases = self.state["app_events"].read(), self.state["purchases"].read()
        users = referrals.select(F.col("referred_user_id").alias("user_id")).filter("user_id is not null")
        return (referrals, _versions(events, "event_id", events.join(affected, "referral_id", "left_semi")),
                _versions(purchases, "purchase_id", purchases.join(users, "user_id", "left_semi")))

    def compute(self, affected: DataFrame) -> DataFrame:
        """The fact rows of some referrals from everything stored."""
        referrals, events, purchases = self.rows_of(affected)
        return marts.fct_referral(staging.stg_referrals(referrals), staging.current_rows(events, "event_id"),
                                  staging.current_rows(purchases, "purchase_id"))


class ReferralFact(ReferralDeliveries):
    """The stored referral fact and its state under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.changes = StoredTable(spark, join_path(root, "changes"), T.StructType([
            *FACT.fields, T.StructField("batch", T.IntegerType()), T.StructField("inserted", T.BooleanType())]))

    def read(self) -> DataFrame:
        """The fact as of the last batch: the newest stored row of every referral."""
        return staging.current_rows(self.changes.read(), "referral_id", "batch").select(*FACT.names)

    def log(self) -> DataFrame:
        """One row per batch: referrals inserted and updated, and the fact's rows after it."""
        batches = self.spark.createDataFrame([(int(b),) for b in self.changes.batches()], "batch int")
        counts = self.changes.read().groupBy("batch").agg(
            count_where(F.col("inserted")).alias("inserted"), count_where(~F.col("inserted")).alias("updated"))
        so_far = F.sum("inserted").over(Window.orderBy("batch"))
        return (batches.join(counts, "batch", "left").na.fill(0, ["inserted", "updated"])
                .select("batch", "inserted", "updated", so_far.alias("total_rows")))

    def apply_deliveries(self, batch: int, new: dict[str, DataFrame]) -> bool:
        """Bring the fact up to date with newly delivered referrals, app_events and purchases.

        Batches are numbered upwards in the order of their load times. False if the batch was applied
        before; one that stopped midway is simply applied again.
        """
        if str(batch) in self.changes.batches():
            return False
        self.keep(str(batch), new)
        affected = self.affected(str(batch))
        fact = self.compute(affected)
        stored = staging.current_rows(self.changes.read().join(affected, "referral_id", "left_semi"), "referral_id", "batch")
        before = stored.select(F.col("referral_id").alias("known"), F.struct(*FACT.names).alias("before"))
        differs = F.col("known").isNull() | ~F.struct(*FACT.names).eqNullSafe(F.col("before"))
        changed = (fact.join(before, fact["referral_id"] == before["known"], "left").filter(differs)
                   .select(*FACT.names, F.lit(batch).alias("batch"), F.col("known").isNull().alias("inserted")))
        self.changes.append(changed, str(batch))
        for table in (*self.state.values(), self.changes):
            table.pack()
        return True


def _versions(rows: DataFrame, key: str, some: DataFrame) -> DataFrame:
    """All versions of the keys that occur in some of the rows."""
    return rows.join(some.select(key), key, "left_semi")
