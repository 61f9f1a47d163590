"""Connected components of a distributed link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id that occurs in links (a, b), two long columns.

    ``component_id`` is the smallest id that links reach. Union-find as joins: each round hangs
    every id's larger neighbours, then its smaller ones, under its smallest neighbour, until only
    stars are left. A round only aggregates to a minimum (combined before the shuffle) and joins
    each link to one row, so a hub with millions of links is never gathered in one task.
    Links to oneself and NULL ids are left out.
    """
    edges = stored(_directed(links), "components")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
                edges.select("b", "b").distinct())
        seen = state
        edges = stored(_small_star(_large_star(edges)), "components")


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller id."""
    return links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang the larger neighbours of each id under its smallest neighbour or itself."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return _directed(both.filter("b > a").join(lowest, "a").select(
        F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each id and its smaller neighbours under the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(lowest, "a").filter("b <> low").select(
        F.col("b").alias("a"), F.col("low").alias("b"))
    return _directed(moved.union(lowest))


def lowest_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place that each of n places reaches over the pairs (a, b)."""
    low = np.arange(n)
    while True:
        new = low.copy()
        np.minimum.at(new, a, low[b])
        np.minimum.at(new, b, low[a])
        new = new[new]
        if (new == low).all():
            return low
        low = new
