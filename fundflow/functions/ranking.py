"""Exact nearest-rank percentiles without gathering a group into one task.

The nearest-rank p-th percentile of n values is the value at rank ceil(p * n) in ascending
order. Spark's exact ``percentile`` buffers every distinct value of a group in one task, which
breaks when one group holds a large share of the data. Here the values are range-partitioned
on (group, value) and sorted inside each partition, so a large group spreads over many tasks;
per-partition counts (a table of partitions x groups) give each row its global rank, and only
the rows at the wanted ranks are kept.
"""

from __future__ import annotations

from fractions import Fraction
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.joins import small_side
from fundflow.sources.workspace import checkpoint_root


def nearest_rank_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                             percentiles: Mapping[str, float],
                             num_partitions: int | None = None) -> DataFrame:
    """One row per group: n and, for each name -> p, the nearest-rank percentile value.

    NULL values are ignored. The sorted values are checkpointed (to the session's shared
    checkpoint folder) so that counting and ranking see the same partitioning.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    g = list(group_cols)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(*g, F.col(value_col).alias("__v")).filter(F.col("__v").isNotNull())
    ordered = (values.repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in g],
                                         F.col("__v").asc())
               .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in g], "__v")
               .withColumn("__pid", F.spark_partition_id())
               .withColumn("__pos", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    stats = ordered.groupBy("__pid", *g).agg(F.count(F.lit(1)).alias("__cnt"),
                                             F.min("__pos").alias("__first"))
    w = Window.partitionBy(*[F.col(c) for c in g]).orderBy("__pid").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = Window.partitionBy(*[F.col(c) for c in g])
    stats = (stats.withColumn("__before", F.coalesce(F.sum("__cnt").over(w), F.lit(0)))
             .withColumn("__n", F.sum("__cnt").over(totals)))
    stats = stats.select("__pid", *[F.col(c).alias(f"__g{i}") for i, c in enumerate(g)],
                         "__first", "__before", "__n")
    cond = ordered["__pid"] == stats["__pid"]
    for i, c in enumerate(g):
        cond = cond & ordered[c].eqNullSafe(stats[f"__g{i}"])
    ranked = ordered.join(small_side(stats), cond, "inner").drop(stats["__pid"])
    ranked = ranked.withColumn("__rank", F.col("__before") + F.col("__pos") - F.col("__first")
                               + F.lit(1))
    targets = {name: _rank_of(p, F.col("__n")) for name, p in percentiles.items()}
    wanted = None
    for t in targets.values():
        c = F.col("__rank") == t
        wanted = c if wanted is None else wanted | c
    hits = ranked.filter(wanted)
    aggs = [F.max("__n").alias("n")]
    aggs += [F.max(F.when(F.col("__rank") == t, F.col("__v"))).alias(name)
             for name, t in targets.items()]
    return hits.groupBy(*g).agg(*aggs)


def _rank_of(p: float, n):
    """ceil(p * n), at least 1, in exact integer arithmetic (0.9 * 30 is 27, not 28)."""
    frac = Fraction(str(p)).limit_denominator(10**9)
    num, den = frac.numerator, frac.denominator
    return F.greatest(F.lit(1), ((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("long"))


def nearest_rank_index(p: float, n: int) -> int:
    """1-based rank of the nearest-rank p-th percentile of n values."""
    frac = Fraction(str(p)).limit_denominator(10**9)
    return max(1, -(-n * frac.numerator // frac.denominator))
