"""Near-duplicate embeddings by product quantisation with an exact check."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.components import connected_components, lowest_reached
from fundflow.llm.tables import stored
from fundflow.llm.vectors import is_finite, matrix

# Vectors on which the index is fitted, at most, and passes of k-means over them.
SAMPLE = 16384
PASSES = 8
# Vectors for each coarse list, the number of lists, and how many of them each vector searches.
LIST_ROWS = 512
LISTS = (8, 1024)
PROBES = 8
# Parts of a vector that are coded by themselves, and codes for each part.
PARTS = 8
CODES = 256
# Rows of each side that one group compares, and searching rows at a time.
TILE_ROWS = 4096
ROWS_AT_ONCE = 512


def _centres(rows: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """k-means centres of the rows."""
    centres = rows[rng.choice(len(rows), min(n, len(rows)), replace=False)]
    for _ in range(PASSES):
        nearest = _nearest(rows, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)


@dataclass
class Quantiser:
    """Coarse centres, and for each part of a vector the codebook of what they leave over."""

    coarse: np.ndarray
    books: list[np.ndarray]

    @classmethod
    def fit(cls, rows: np.ndarray, lists: int) -> Quantiser:
        rng = np.random.default_rng(7)
        coarse = _centres(rows, lists, rng)
        left = rows - coarse[_nearest(rows, coarse)]
        return cls(coarse, [_centres(x, CODES, rng) for x in np.array_split(left, PARTS, axis=1)])

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's list, the lists that it searches, and its codes."""
        own = _nearest(rows, self.coarse)
        probes = min(PROBES, len(self.coarse))
        near = np.argpartition(-(rows @ self.coarse.T - (self.coarse ** 2).sum(axis=1) / 2), probes - 1, axis=1)
        parts = np.array_split(rows - self.coarse[own], PARTS, axis=1)
        codes = np.stack([_nearest(x, book) for x, book in zip(parts, self.books)], axis=1)
        return own, near[:, :probes], codes.astype(np.uint8)

    def estimates(self, rows: np.ndarray, member_list: int, codes: np.ndarray) -> np.ndarray:
        """Inner products of whole rows with coded members of one list, from lookup tables."""
        total = np.repeat((rows @ self.coarse[member_list])[:, None], len(codes), axis=1)
        for i, (part, book) in enumerate(zip(np.array_split(rows, PARTS, axis=1), self.books)):
            total += (part @ book.T)[:, codes[:, i]]
        return total


    def shortfalls(self, rows: np.ndarray, member_list: int, codes: np.ndarray, limit: float) -> np.ndarray:
        """How far the estimate for each coded member can be below a cosine of `limit` or more.

        With e for what the codes leave out of a member y, the estimate for x is x.e too low. That
        is y.e + (x - y).e, and x is at most sqrt(2 - 2 * limit) away from y.
        """
        coded = self.coarse[member_list] + np.concatenate(
            [book[codes[:, i]] for i, book in enumerate(self.books)], axis=1)
        lost = rows - coded
        reach = np.sqrt(max(0.0, 2 - 2 * limit))
        return (rows * lost).sum(axis=1) + reach * np.sqrt((lost ** 2).sum(axis=1)) + 1e-9


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def near_duplicate_vectors(rows: DataFrame, limit: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links between vectors of equal label whose cosine is at least `limit`.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that links reach, itself included) and ``kept``
    (id = component_id). A vector that is NULL or zero, or holds a NULL or non-finite component,
    and one without a label or an id, links with nothing. A shorter vector is filled up with zeros.

    1. Equal vectors of a label are one class with a count.
    2. The index is fitted on up to SAMPLE vectors chosen by hash. Every class is then filed under
       its nearest coarse list, with codes for what the list's centre leaves over, and searches its
       PROBES nearest lists.
    3. Lookup tables estimate cosines; what may reach the limit, given each vector's own
       quantisation error, is checked exactly, in double precision. Links below the limit are never returned; a link is missed only if neither vector
       searches the other's list.

    Links are counted and joined where they are found, so each group returns a row for each vector,
    not for each pair. Large lists are compared in tiles of TILE_ROWS rows.
    """
    columns = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
               F.col(label_col).cast("string").alias("label")]
    vectors = rows.select(*columns)
    usable = (is_finite("vector") & F.exists("vector", lambda x: x != 0)
              & F.col("label").isNotNull() & F.col("id").isNotNull())
    key = F.when(usable, F.xxhash64("label", "vector"))
    classes = stored(vectors.filter(usable).groupBy(F.xxhash64("label", "vector").alias("key")).agg(
        F.min("id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
        F.first("vector").alias("vector")), "vector-classes")

    n, width = classes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not n:
        return vectors.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                              F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sample = classes.orderBy(F.xxhash64("key")).limit(SAMPLE).select("vector").toArrow()
    index = Quantiser.fit(_unit(matrix(sample.column("vector"), width)),
                          min(max(n // LIST_ROWS, LISTS[0]), LISTS[1]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own, near, codes = index.encode(_unit(matrix(batch.column("vector"), width)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(own.astype(np.int32)), pa.array(near.tolist(), pa.list_(pa.int32())),
                     pa.array([x.tobytes() for x in codes], pa.binary())],
                    names=[*batch.schema.names, "list", "probes", "codes"])

    coded = stored(classes.select("rep", "copies", "label", "vector").mapInArrow(
        encode, "rep long, copies long, label string, vector array<double>, list int, probes array<int>, codes binary"),
        "coded")
    searching = coded.select(*[F.col(c).alias(c) for c in coded.columns], F.explode("probes").alias("at"))
    sizes = (coded.groupBy("label", F.col("list").alias("at")).agg(F.count(F.lit(1)).alias("members"))
             .join(searching.groupBy("label", "at").agg(F.count(F.lit(1)).alias("seekers")), ["label", "at"])
             .select("label", "at", *[F.ceil(F.col(c) / TILE_ROWS).alias(c) for c in ("members", "seekers")]))
    sizes = stored(sizes, "tiles")

    def tiled(side: DataFrame, own: str, other: str) -> DataFrame:
        def tile(count: Column) -> Column:
            return F.pmod(F.xxhash64("rep"), count)
        return (side.join(sizes, ["label", "at"]).withColumn(own, tile(F.col(own)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))))

    def compare(key: tuple[pa.Scalar, ...], members: pa.Table, seekers: pa.Table) -> pa.Table:
        found = []
        if len(members) and len(seekers):
            found = _compare(index, key[1].as_py(), members, seekers, width, limit)
        names = ("rep", "links", "group")
        parts = found or [np.empty(0, np.int64)] * 3
        return pa.table({n: pa.array(x.astype(np.int64)) for n, x in zip(names, parts)})

    tile = ["label", "at", "members", "seekers"]
    partial = stored(
        tiled(coded.withColumn("at", F.col("list")), "members", "seekers").groupBy(*tile)
        .cogroup(tiled(searching, "seekers", "members").groupBy(*tile))
        .applyInArrow(compare, "rep long, links long, group long"), "vector-links")
    groups = connected_components(partial.select(F.col("rep").alias("a"), F.col("group").alias("b")))
    counts = partial.groupBy("rep").agg(F.sum("links").alias("links"))
    placed = (classes.select("key", "rep", "copies").join(counts, "rep", "left")
              .join(groups.withColumnRenamed("id", "rep"), "rep", "left")
              .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "rep").alias("component")))
    component = F.coalesce("component", "id")
    return (vectors.select("id", key.alias("key")).join(placed, "key", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def _compare(index: Quantiser, at: int, members: pa.Table, seekers: pa.Table, width: int,
             limit: float) -> list[np.ndarray]:
    """For each linked vector of a tile: its id, the rows it links with, and a linked id.

    A pair whose vectors search each other's list is found from both sides, and counts on the side
    of the smaller id.
    """
    ids, seeking = members.column("rep").to_numpy(), seekers.column("rep").to_numpy()
    rows, others = _unit(matrix(members.column("vector"), width)), _unit(matrix(seekers.column("vector"), width))
    codes = np.frombuffer(b"".join(members.column("codes").to_pylist()), np.uint8).reshape(-1, PARTS)
    probes = matrix(members.column("probes"))
    home = seekers.column("list").to_numpy()
    least = limit - index.shortfalls(rows, at, codes, limit)
    pairs = []
    for start in range(0, len(seeking), ROWS_AT_ONCE):
        some = others[start:start + ROWS_AT_ONCE]
        s, m = np.nonzero(index.estimates(some, at, codes) >= least)
        s += start
        exact = np.concatenate([np.einsum("ij,ij->i", others[s[i:i + 65536]], rows[m[i:i + 65536]])
                                for i in range(0, len(s), 65536)] or [np.empty(0)])
        mutual = (probes[m] == home[s][:, None]).any(axis=1)
        counts = (exact >= limit) & (seeking[s] != ids[m]) & (~mutual | (seeking[s] < ids[m]))
        pairs.append((s[counts], m[counts]))
    s, m = (np.concatenate(x) for x in zip(*pairs))
    nodes, place = np.unique(np.concatenate((seeking[s], ids[m])), return_inverse=True)
    a, b = place[:len(s)], place[len(s):]
    links = np.zeros(len(nodes))
    np.add.at(links, a, members.column("copies").to_numpy()[m])
    np.add.at(links, b, seekers.column("copies").to_numpy()[s])
    return [nodes, links, nodes[lowest_reached(len(nodes), a, b)]]
