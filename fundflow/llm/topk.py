"""Exact top-k search by inner product with a uniform threshold in three phases."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.llm.tables import stored
from fundflow.llm.vectors import matrix

# Each vector is cut into so many slices, whose partial scores add up to the score.
SLICES = 2
# Candidates and queries that one group scores against each other, and queries at a time.
BLOCK_ROWS = 8192
QUERIES_AT_ONCE = 128


def _partial_scores(queries: np.ndarray, candidates: np.ndarray) -> list[np.ndarray]:
    """Integer scores of each slice (queries x candidates)."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0))
    # Floating point is exact, and much faster, as long as all sums stay below 2**53.
    kind = np.float64 if largest * queries.shape[1] < 2 ** 53 else np.int64
    cuts = np.linspace(0, queries.shape[1], SLICES + 1).astype(int)
    return [queries[:, a:b].astype(kind) @ candidates[:, a:b].astype(kind).T for a, b in zip(cuts, cuts[1:])]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _up_to(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20) -> DataFrame:
    """The k candidates with the highest inner product for each query, exactly.

    Both tables have vec_id and vector (integers, without NULLs; a shorter vector is filled up with
    zeros). Scores must fit a long. Returns query_id, rank from 1, vec_id and score; ties go to the
    smaller vec_id, and a query never finds rows of its own id. Repeated rows of a query id are
    answered once, repeated candidates each take a rank. With fewer than k candidates, all are
    returned. NULL ids take no part.

    1. Every block of candidates lists, for each query and slice of the vectors, the k best partial
       scores with their sums. The k-th best sum of all blocks is the query's safe cutoff.
    2. With the cutoff spread over the slices, a candidate that reaches its share in no slice cannot
       reach the cutoff. Each block keeps the others.
    3. Their full scores are worked out, and those that reach the cutoff are ranked.

    Blocks hold up to about BLOCK_ROWS queries and candidates, so no task grows with the input.
    """
    queries = queries.filter("vec_id is not null").dropDuplicates(["vec_id"])
    candidates = candidates.filter("vec_id is not null")
    rows = candidates.count() // BLOCK_ROWS + 1
    columns = queries.count() // BLOCK_ROWS + 1
    dealt = candidates.select(
        "vec_id", "vector", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(rows)).alias("row"),
        F.explode(_up_to(columns)).alias("column"))

    def asked(queries: DataFrame) -> DataFrame:
        return queries.withColumn("column", F.pmod(F.xxhash64("vec_id"), F.lit(columns))).withColumn(
            "row", F.explode(_up_to(rows)))

    def scored(queries: pa.Table, candidates: pa.Table) -> Iterator[tuple]:
        """(place of the query, ids, partial scores of each slice) without the query's own rows."""
        ids = candidates.column("vec_id").to_numpy()
        own = queries.column("vec_id").to_numpy()
        if not len(ids) or not len(own):
            return
        left, right = matrix(queries.column("vector")), matrix(candidates.column("vector"))
        width = max(left.shape[1], right.shape[1])
        left, right = matrix(queries.column("vector"), width), matrix(candidates.column("vector"), width)
        for at in range(0, len(own), QUERIES_AT_ONCE):
            slices = _partial_scores(left[at:at + QUERIES_AT_ONCE], right)
            for i in range(len(slices[0])):
                others = ids != own[at + i]
                yield at + i, ids[others], [x[i][others] for x in slices]

    def list_scores(key: tuple[pa.Scalar, ...], queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found, scores = [], []
        own = queries.column("vec_id").to_numpy()
        for i, ids, slices in scored(queries, candidates):
            total = sum(slices)
            places = np.unique(np.concatenate([_best(x, ids, k) for x in slices]))
            best = np.sort(total[places])[::-1][:k]
            found.append(np.full(len(best), own[i]))
            scores.append(best.astype(np.int64))
        return pa.table({"query_id": pa.array(np.concatenate(found or [[]]), pa.int64()),
                         "score": pa.array(np.concatenate(scores or [[]]), pa.int64())})

    def resolve(key: tuple[pa.Scalar, ...], queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        own, cutoffs = queries.column("vec_id").to_numpy(), queries.column("cutoff").to_pylist()
        for i, ids, slices in scored(queries, candidates):
            enough = np.ones(len(ids), dtype=bool)
            if cutoffs[i] is not None:
                enough = np.logical_or.reduce([x * SLICES >= cutoffs[i] for x in slices])
            total, ids = sum(x[enough] for x in slices), ids[enough]
            if cutoffs[i] is not None:
                total, ids = total[total >= cutoffs[i]], ids[total >= cutoffs[i]]
            places = _best(total, ids, k)
            found.append((np.full(len(places), own[i]), ids[places], total[places]))
        parts = [np.concatenate(x) for x in zip(*found)] or [[], [], []]
        return pa.table({name: pa.array(np.asarray(x).astype(np.int64)) for name, x in
                         zip(("query_id", "vec_id", "score"), parts)})

    blocks = dealt.groupBy("row", "column")
    listed = asked(queries).groupBy("row", "column").cogroup(blocks).applyInArrow(
        list_scores, "query_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"))
    cutoffs = (listed.withColumn("rank", F.row_number().over(by_score)).filter(F.col("rank") <= k)
               .groupBy("query_id").agg(F.min(F.when(F.col("rank") == k, F.col("score"))).alias("cutoff")))
    bounded = stored(queries.join(cutoffs, F.col("vec_id") == F.col("query_id"), "left")
                     .select("vec_id", "vector", "cutoff"), "cutoffs")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (asked(bounded).groupBy("row", "column").cogroup(blocks)
            .applyInArrow(resolve, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
