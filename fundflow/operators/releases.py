"""Comparison of two releases of the marts, for signing off the newer one."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.functions.columns import count_where

# What identifies a row of each mart in every release.
MART_KEYS = {
    "dim_school": ["school_id"],
    "dim_user": ["user_id"],
    "dim_product": ["product_id"],
    "fct_purchase": ["purchase_id"],
    "fct_referral": ["referral_id"],
    "fct_rewards": ["referral_id", "user_id", "reward_type", "awarded_at"],
}


def table_diff(old: DataFrame, new: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row per column outside the key: rows in each release, added, removed and changed rows.

    Rows are matched by their key, NULL with NULL, in one full join that is counted at once.
    """
    columns = [c for c in new.columns if c not in keys]
    before = old.select(F.struct(*keys).alias("key"), F.struct(*columns).alias("old"))
    after = new.select(F.struct(*keys).alias("key"), F.struct(*columns).alias("new"))
    matched = before.join(after, "key", "full")
    was, is_now = F.col("old").isNotNull(), F.col("new").isNotNull()
    changes = [count_where(was & is_now & ~F.col("old")[c].eqNullSafe(F.col("new")[c])) for c in columns]
    counts = matched.agg(
        count_where(was).alias("rows_old"), count_where(is_now).alias("rows_new"),
        count_where(~was).alias("added"), count_where(~is_now).alias("removed"),
        F.array(*changes).alias("changes"))
    return (counts.select("*", F.posexplode("changes").alias("at", "changed"))
            .select(F.lit(name).alias("table_name"),
                    F.get(F.array(*[F.lit(c) for c in columns]), F.col("at")).alias("column_name"),
                    "rows_old", "rows_new", "added", "removed", "changed"))


def release_diff(old: Callable[[str], DataFrame], new: Callable[[str], DataFrame]) -> DataFrame:
    """All marts of two releases compared; old and new give a release's mart by name."""
    return reduce(DataFrame.unionByName, (
        table_diff(old(name), new(name), keys, name) for name, keys in MART_KEYS.items()))
