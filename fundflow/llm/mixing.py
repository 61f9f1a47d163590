"""Mixing sources to target weights, with whole documents and repeated epochs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.llm.tables import stored

# Sources are cut into 2**RANGE_BITS equal ranges of the random key.
RANGE_BITS = 12


def word_count(text: str | Column) -> Column:
    """Words of a text, split at ASCII white space. NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   repeats: float) -> DataFrame:
    """sizes (source, source_size) with each source's ``target``.

    Sources by code point, NULL last, take the weights in turn. They share `share` times all
    sizes by weight, but a target stops at `repeats` times its source's size, and the excess is
    shared anew among the others. With sources ordered by the level at which they stop, that
    level follows from running sums, so no loop is needed. One row a source.
    """
    names = Window.orderBy(F.asc_nulls_last("source"))
    stops = Window.orderBy("stop", F.asc_nulls_last("source"))
    turns = F.array(*[F.lit(float(w)) for w in weights])
    total = F.sum("source_size").over(Window.partitionBy())
    after = stops.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = stops.rowsBetween(Window.unboundedPreceding, -1)
    return (sizes
            .withColumn("weight", F.get(turns, (F.row_number().over(names) - 1) % len(weights)))
            .withColumn("most", F.col("source_size") * float(repeats))
            .withColumn("stop", F.col("most") / F.col("weight"))
            .withColumn("level", (total * float(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("level", F.max(F.when(F.col("stop") > F.col("level"), F.col("level")))
                        .over(Window.partitionBy()))
            .select("source", "source_size",
                    F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
                    .alias("target")))


def mix_sources(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                repeats: float = 2) -> DataFrame:
    """How often the mix takes each document, so that every source meets its target.

    Returns docs with ``mix``, a struct of size, source_size, target (of the source) and copies.

    Every document gets a random key, a hash of its id. A source is taken whole as often as its
    target allows, and then once more in key order up to the document at which the rest of the
    target is met to within half a document. Running sums are taken over ranges of the key, then
    within the one range where the cut falls, so even a source with most of the rows is never
    gathered, and only sizes are shuffled. The same input gives the same mix.

    A NULL source is a source of its own. Documents of size 0 are taken like their neighbours.
    Repeated rows of an id are taken alike.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("mix")), 1)
    sized = docs.select(F.col(source_col).alias("source"), size.alias("size"), key.alias("key"),
                        F.shiftright(key, 63 - RANGE_BITS).alias("range"))
    ranges = stored(sized.groupBy("source", "range").agg(F.sum("size").alias("size")), "ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    targets = (targets.withColumn("whole", F.coalesce(whole, F.lit(0)).cast("long"))
               .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))

    in_order = Window.partitionBy("source").orderBy("range")
    cut_range = (ranges.withColumn("upto", F.sum("size").over(in_order))
                 .withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source")))
                 .filter("upto - size < rest and rest <= upto")
                 .select("of", F.col("range").alias("at"), "rest", (F.col("upto") - F.col("size")).alias("before")))
    by_key = Window.partitionBy("source").orderBy("key")
    cut = (sized.join(cut_range, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
           .groupBy("source", "key").agg(F.sum("size").alias("size"), F.first("rest").alias("rest"),
                                         F.first("before").alias("before"), F.first("at").alias("at"))
           .withColumn("upto", F.col("before") + F.sum("size").over(by_key))
           .groupBy("source").agg(
               F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("rest"), F.col("key"))).alias("last"),
               F.first(F.shiftleft(F.col("at"), 63 - RANGE_BITS)).alias("first")))
    plan = stored(targets.join(cut.withColumnRenamed("source", "of"),
                               F.col("source").eqNullSafe(F.col("of")), "left")
                  .select(F.struct("source", "source_size", "target", "whole",
                                   F.coalesce("last", F.col("first") - 1, F.lit(-1)).alias("last")).alias("__plan")),
                  "mix-plan")
    more = (key <= F.col("__plan.last")).cast("long")
    return (docs.join(plan, F.col(source_col).eqNullSafe(F.col("__plan.source")))
            .select(*[docs[c] for c in docs.columns],
                    F.struct(size.alias("size"), F.col("__plan.source_size"), F.col("__plan.target"),
                             (F.col("__plan.whole") + F.coalesce(more, F.lit(0))).alias("copies")).alias("mix")))
