"""Join helpers that keep shuffles bounded.

* ``small_side`` broadcasts a dimension only after checking its size in bytes; beyond the bound
  the join is left to Spark's shuffle join (and to AQE, which may still broadcast it).
* ``left_join_nonnull`` spreads rows whose join key is NULL over many shuffle partitions: in a
  left join they can match nothing, yet all of them would hash to one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension, in bytes, that is shipped to every executor instead of shuffled.
BROADCAST_MAX_BYTES = 64 << 20
# Number of shuffle keys over which rows with a NULL join key are spread.
NULL_KEY_SPREAD = 64


# Size checks already made in this process: (plan hash, input files, bound) -> [(plan, small)].
_checked: dict[tuple, list[tuple[DataFrame, bool]]] = {}


def _is_small(df: DataFrame, max_bytes: int) -> bool:
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_bytes)
    for seen, small in _checked.get(key, []):
        if seen.sameSemantics(df):
            return small
    # A row takes 8 bytes for itself and for each column, and the length of its texts.
    text = F.octet_length(F.concat_ws("", *[F.col(c).cast("string") for c in df.columns]))
    size = df.agg(F.sum(text + 8 * (1 + len(df.columns)))).first()[0] or 0
    small = size <= max_bytes
    _checked.setdefault(key, []).append((df, small))
    return small


def small_side(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """df with a broadcast hint if it has at most max_bytes bytes, else df unchanged.

    The size is one sum, added up where the rows are. The answer is kept for the same plan over
    the same input files, so queries that share a dimension check it once; new or changed files
    make a new check.
    """
    return F.broadcast(df) if _is_small(df, max_bytes) else df


def left_join_nonnull(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
                      right_keys: Sequence[str] | None = None,
                      spread: int = NULL_KEY_SPREAD) -> DataFrame:
    """Left join on equal keys in which rows with a NULL key do not pile up in one task.

    A NULL key matches nothing, yet hashing sends every such row to the same shuffle
    partition. The keys are joined together with a salt: 0 on the right and for left rows with
    a key, and 1..spread (a hash of the row, so retries give the same value) for left rows with
    a NULL key, which therefore spread over many partitions and still match nothing. The
    right's salt is written as a hash modulo 1, which Spark does not fold into a constant. As the
    keys stay plain columns, a join whose columns nobody reads is dropped from the plan.

    Output columns: all of left, then right's columns other than its keys. Right must have at
    most one row per key for the row count of left to be kept.
    """
    right_keys = list(right_keys or left_keys)
    left_keys = list(left_keys)
    extra = [c for c in right.columns if c not in right_keys]
    has_null = F.lit(False)
    for k in left_keys:
        has_null = has_null | F.col(k).isNull()
    salt = F.when(has_null, F.lit(1) + F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]),
                                              F.lit(spread))).otherwise(F.lit(0)).cast("int")
    salted = left.withColumn("__salt", salt)
    renamed = right.select(*[F.col(k).alias(f"__right_{i}") for i, k in enumerate(right_keys)], *extra) \
        .withColumn("__right_salt", F.pmod(F.xxhash64(*[F.col(f"__right_{i}") for i in range(len(right_keys))]),
                                           F.lit(1)).cast("int"))
    cond = salted["__salt"] == renamed["__right_salt"]
    for i, k in enumerate(left_keys):
        cond = cond & (salted[k] == renamed[f"__right_{i}"])
    return (salted.join(renamed, cond, "left")
            .select(*[salted[c] for c in left.columns], *[renamed[c] for c in extra]))


# A key is hot when it holds at least this share of a join side's rows, or so many times the rows
# of an average shuffle partition, whichever is less.
HOT_KEY_SHARE = 0.01
HOT_KEY_PARTITIONS = 5


def hot_share(spark: SparkSession) -> float:
    return min(HOT_KEY_SHARE, HOT_KEY_PARTITIONS / int(spark.conf.get("spark.sql.shuffle.partitions")))


def hot_keys(df: DataFrame, keys: Sequence[str], share: float | None = None,
             total: int | None = None) -> DataFrame:
    """Keys holding at least `share` of df's rows: at most 1/share of them, so the result is
    small by construction. Counted with map-side combine; NULL keys are left out. Pass the
    row count as `total` when it is already known."""
    total = df.count() if total is None else total
    threshold = max(2, int(total * (hot_share(df.sparkSession) if share is None else share)))
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    return (df.filter(not_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
            .filter(F.col("__n") >= threshold).select(*keys))


def join_splitting_hot_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                            how: str = "inner", hot: DataFrame | None = None,
                            share: float | None = None, total: int | None = None,
                            right_unique: bool = False) -> DataFrame:
    """Equi-join on keys where the left side may hold hot keys and the right side few rows
    per key (a dimension or an aggregate).

    Rows of hot keys are joined against a broadcast of the right side's rows for those keys,
    so no shuffle partition receives a hot key's rows; all other rows take the ordinary
    shuffle join. `hot` (from ``hot_keys``), or the left row count `total`, may be given when
    already known, for example in a loop. With `right_unique` (at most one right row per
    key) the right rows of the hot keys number at most the hot keys, so they are broadcast
    without a size check.
    """
    keys = list(keys)
    hot = F.broadcast(hot_keys(left, keys, share, total) if hot is None else hot)
    left_hot = left.join(hot, keys, "left_semi")
    left_cold = left.join(hot, keys, "left_anti")
    right_hot = right.join(hot, keys, "left_semi")
    right_hot = F.broadcast(right_hot) if right_unique else small_side(right_hot)
    return left_hot.join(right_hot, keys, how).unionByName(left_cold.join(right, keys, how))
