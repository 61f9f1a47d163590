"""Graph analytics on the referral network: referral trees and linked-account rings.

Both are iterative DataFrame jobs: each round is a join of the current frontier with the edge
list followed by an aggregate, and every round's state is checkpointed to the session's
shared checkpoint folder so lineage stays short and a lost executor only repeats one round.
The loop runs until nothing changes, so the number of rounds follows the graph's depth, not a
fixed cap.

Shared devices and e-mail addresses are turned into star edges to the smallest account of the
group, never into all pairs, so one emulator device shared by thousands of accounts adds one
edge per account. The hub of such a star is a hot join key; its rows are joined against a
broadcast of its one label row instead of being shuffled into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.columns import is_exactly, normalized_email
from fundflow.functions.joins import hot_keys, join_splitting_hot_keys
from fundflow.sources.workspace import checkpoint_root


def converted_edges(stg_referrals: DataFrame) -> DataFrame:
    """Distinct referrer -> referred edges of converted referrals, self-loops left out."""
    return (stg_referrals.filter(is_exactly("status", "converted")
                                 & F.col("referred_user_id").isNotNull()
                                 & F.col("referrer_user_id").isNotNull()
                                 & (F.col("referrer_user_id") != F.col("referred_user_id")))
            .select(F.col("referrer_user_id").alias("src"), F.col("referred_user_id").alias("dst"))
            .distinct())


def referral_chain_depth(stg_referrals: DataFrame) -> DataFrame:
    """Per root referrer: users reachable through converted referrals and the deepest level.

    Breadth-first search from every root at once. State rows are (root, user, depth); a user
    already reached from a root is not expanded again, so cycles end the search.
    """
    spark = stg_referrals.sparkSession
    checkpoint_root(spark)
    edges = converted_edges(stg_referrals).checkpoint()
    roots = (edges.select(F.col("src").alias("root")).distinct()
             .join(edges.select(F.col("dst").alias("root")).distinct(), "root", "left_anti"))
    out_edges = edges.select(F.col("src").alias("node"), "dst")
    busy = hot_keys(out_edges, ["node"]).checkpoint()
    visited = roots.select("root", F.col("root").alias("node"),
                           F.lit(0).alias("depth")).checkpoint()
    frontier = visited
    depth = 0
    while True:
        depth += 1
        step = (join_splitting_hot_keys(out_edges, frontier.select("node", "root"), ["node"],
                                        hot=busy)
                .select("root", F.col("dst").alias("node")).distinct()
                .join(visited.select("root", "node"), ["root", "node"], "left_anti")
                .withColumn("depth", F.lit(depth))
                .checkpoint())
        if step.isEmpty():
            break
        visited = visited.unionByName(step).checkpoint()
        frontier = step
    return (visited.filter(F.col("depth") > 0).groupBy(F.col("root").alias("root_user_id"))
            .agg(F.count(F.lit(1)).alias("descendants"),
                 F.max("depth").cast("int").alias("max_depth")))


def link_edges(stg_users: DataFrame, stg_referrals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, undirected edges) linking accounts by converted referral, device or e-mail."""
    conv = stg_referrals.filter(is_exactly("status", "converted")
                                & F.col("referred_user_id").isNotNull())
    ref_edges = conv.select(F.col("referrer_user_id").alias("a"),
                            F.col("referred_user_id").alias("b"))
    stars = []
    for key in (F.col("device_id"), normalized_email("email")):
        keyed = stg_users.select("user_id", key.alias("k")).filter(F.col("k").isNotNull())
        hub = keyed.groupBy("k").agg(F.min("user_id").alias("hub"))
        stars.append(join_splitting_hot_keys(keyed, hub, ["k"])
                     .select(F.col("user_id").alias("a"), F.col("hub").alias("b")))
    edges = ref_edges
    for s in stars:
        edges = edges.unionByName(s)
    edges = edges.filter(F.col("a").isNotNull() & F.col("b").isNotNull()
                         & (F.col("a") != F.col("b")))
    nodes = (stg_users.select(F.col("user_id").alias("node"))
             .unionByName(conv.select(F.col("referrer_user_id").alias("node")))
             .unionByName(conv.select(F.col("referred_user_id").alias("node")))
             .filter(F.col("node").isNotNull()).distinct())
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return nodes, both.distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node, component (smallest node id of its component), by min-label propagation.

    Each round every node takes the smallest label among itself and its neighbours, then
    jumps to its label's label, which halves long chains; rounds stop when no label changes.
    Messages from hub accounts (hot keys, found once before the loop) use a broadcast of the
    hubs' labels. The label-of-label lookup is keyed by labels, which every node of a large
    component shares: labels held by at least 1% of the nodes in the previous round are
    looked up in a broadcast of their (at most 100) rows. Any choice of hot labels gives the
    same result; the previous round's names those of the current round closely.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    edges = edges.withColumnRenamed("a", "node").checkpoint()
    hubs = hot_keys(edges, ["node"]).checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    n_nodes = labels.count()
    while True:
        msgs = (join_splitting_hot_keys(edges, labels, ["node"], hot=hubs)
                .select(F.col("b").alias("node"), "label", F.lit(None).cast("long").alias("old")))
        best = (labels.withColumn("old", F.col("label")).unionByName(msgs).groupBy("node")
                .agg(F.min("label").alias("label"), F.max("old").alias("old")))
        hop = best.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        hot_labels = hot_keys(labels, ["label"], total=n_nodes)
        new = (join_splitting_hot_keys(best, hop, ["label"], "left", hot=hot_labels,
                                       right_unique=True)
               .select("node", F.least("label", F.coalesce("label2", "label")).alias("label"), "old")
               .checkpoint())
        changed = new.filter(F.col("label") != F.col("old")).limit(1).count()
        labels = new.select("node", "label")
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def fraud_ring_components(stg_users: DataFrame, stg_referrals: DataFrame,
                          min_size: int = 3) -> DataFrame:
    nodes, edges = link_edges(stg_users, stg_referrals)
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comp.join(sizes.filter(F.col("component_size") >= min_size), "component")
            .select(F.col("node").alias("user_id"), F.col("component").alias("component_id"),
                    "component_size"))
