"""Suspected abuse rings, kept up to date by batches of deliveries.

Rings are the connected groups that ``operators.graph`` finds. A batch can join groups by new links, and
split or dissolve them when a device, e-mail address or referral was corrected. ``apply_deliveries``
finds the accounts whose group may differ and connects only those anew:

* accounts that the batch delivers, and both ends of every version of a referral that it delivers;
* accounts that now share a device or address with one of them;
* everybody who was in a group with any of these.

No link leads out of this set: a link that existed before lies within one former group, and a new one has
an end that the batch changed. Accounts whose group stayed the same keep their stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.functions.columns import normalized_email
from fundflow.operators import graph, staging
from fundflow.schemas import RAW_SCHEMAS
from fundflow.sources.stored import StoredTable
from fundflow.sources.workspace import checkpoint_root, join_path

STATE = {
    "app_users": ["user_id", "device_id", "email", "_ingested_at"],
    "referrals": ["referral_id", "referrer_user_id", "referred_user_id", "status", "_ingested_at"],
}
# A row for each account and batch that changed its group; ring_before is the ring that it was in until then.
GROUPS = "user_id bigint, group_id bigint, group_size bigint, batch int, ring_before bigint"


class Rings:
    """The stored groups of linked accounts and what later batches need, under one folder."""

    def __init__(self, spark: SparkSession, root: str, min_size: int = 3):
        checkpoint_root(spark)
        self.min_size = min_size
        self.state = {name: StoredTable(spark, join_path(root, name), T.StructType(
            [f for f in RAW_SCHEMAS[name].fields if f.name in columns])) for name, columns in STATE.items()}
        self.groups = StoredTable(spark, join_path(root, "groups"), GROUPS)

    def _ring(self):
        return F.when(F.col("group_size") >= self.min_size, F.col("group_id"))

    def read(self) -> DataFrame:
        """The rings as of the last batch: user_id, component_id and component_size."""
        return (staging.current_rows(self.groups.read(), "user_id", "batch").filter(self._ring().isNotNull())
                .select("user_id", F.col("group_id").alias("component_id"), F.col("group_size").alias("component_size")))

    def changes(self) -> DataFrame:
        """Every account that entered, left or changed its ring, by batch."""
        return (self.groups.read().withColumn("ring", self._ring()).filter(~F.col("ring").eqNullSafe(F.col("ring_before")))
                .select("batch", "user_id", F.col("ring_before").alias("old_component_id"),
                        F.col("ring").alias("new_component_id")))

    def apply_deliveries(self, batch: int, app_users: DataFrame, referrals: DataFrame) -> bool:
        """Bring the rings up to date with newly delivered rows.

        Batches are numbered upwards in the order of their load times. False if the batch was applied
        before; one that stopped midway is simply applied again.
        """
        if str(batch) in self.groups.batches():
            return False
        for name, new in (("app_users", app_users), ("referrals", referrals)):
            self.state[name].append(new.select(*STATE[name]), str(batch))
        users = staging.current_rows(self.state["app_users"].read(), "user_id")
        stored = staging.current_rows(self.groups.read(), "user_id", "batch")
        affected = self._affected(str(batch), users, stored).checkpoint()

        invitations = staging.current_rows(self.state["referrals"].read(), "referral_id")
        nodes, links = graph.link_edges(
            users.join(affected, "user_id", "left_semi"),
            invitations.join(affected.withColumnRenamed("user_id", "referrer_user_id"), "referrer_user_id", "left_semi"))
        found = graph.connected_components(nodes, links)
        sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
        # Accounts without links are groups of their own and need no row until they had one.
        now = (affected.join(found.join(sizes, "component").withColumnRenamed("node", "user_id"), "user_id", "left")
               .select("user_id", F.coalesce("component", "user_id").alias("now_id"),
                       F.coalesce("size", F.lit(1)).alias("now_size")))
        changed = (now.join(stored.withColumn("ring_before", self._ring()), "user_id", "left")
                   .filter((F.col("now_id") != F.coalesce("group_id", "user_id"))
                           | (F.col("now_size") != F.coalesce("group_size", F.lit(1)))))
        self.groups.append(changed.select("user_id", F.col("now_id").alias("group_id"), F.col("now_size").alias("group_size"),
                                          F.lit(batch).alias("batch"), "ring_before"), str(batch))
        for table in (*self.state.values(), self.groups):
            table.pack()
        return True

    def _affected(self, batch: str, users: DataFrame, stored: DataFrame) -> DataFrame:
        """Accounts whose group the rows of a batch can change (user_id)."""
        new = {name: table.read(table.files(lambda e: e.batch == batch)) for name, table in self.state.items()}
        versions = self.state["referrals"].read().join(new["referrals"].select("referral_id"), "referral_id", "left_semi")
        touched = (new["app_users"].select("user_id").union(versions.select("referrer_user_id"))
                   .union(versions.select("referred_user_id")).filter("user_id is not null").distinct().checkpoint())
        near = touched
        for key in (F.col("device_id"), normalized_email("email")):
            keyed = users.select("user_id", key.alias("key")).filter("key is not null")
            shared = keyed.join(touched, "user_id", "left_semi").select("key").distinct()
            near = near.union(keyed.join(shared, "key", "left_semi").select("user_id"))
        groups = stored.join(near, "user_id", "left_semi").select("group_id").distinct()
        return near.union(stored.join(groups, "group_id", "left_semi").select("user_id")).distinct()
