"""Near-duplicate documents by MinHash signatures, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.components import connected_components, lowest_reached
from fundflow.llm.hashing import BASE, mix, powers
from fundflow.llm.shingles import shingle_groups, shingle_sets
from fundflow.llm.tables import stored

# With 48 bands of 6 values, two documents of similarity 0.75 share no band once in 12,000 pairs.
BANDS = 48
ROWS = 6
# Steps in which each shingle proposes to one place of the signature.
SINGLE_STEPS = 16
# Texts in one tile of a cluster, and shingles by which two tiles are compared at a time.
TILE_ROWS = 256
SHINGLES_A_SLICE = 1 << 14


def signatures(shingles: np.ndarray, owner: np.ndarray, sets: int, size: int) -> np.ndarray:
    """MinHash signatures (sets x size) of many non-empty sets at once.

    shingles: hashes of all sets, one set after the other; owner: the index of each one's set. In each step every
    shingle proposes a random value to one random place, and values of later steps are larger. After
    SINGLE_STEPS steps it proposes to all places. The smallest proposal to a place wins, so two sets agree in a
    place with a probability of their similarity. A set stops as soon as all its places are filled, which
    takes about as many proposals for a short text as for one of a thousand words.
    """
    unfilled = np.iinfo(np.uint64).max
    best = np.full(sets * size, unfilled, dtype=np.uint64)
    counts = np.bincount(owner, minlength=sets)
    first = np.cumsum(counts) - counts
    open_shingles, open_owner = shingles, owner
    for j in range(SINGLE_STEPS):
        draw = mix(open_shingles + np.uint64((j + 1) * BASE % (1 << 64)))
        place = ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(best, open_owner * size + place, np.uint64(j << 32) | (draw >> np.uint64(32)))
        needed = (best.reshape(sets, size).max(axis=1) == unfilled)[open_owner]
        if not needed.any():
            return best.reshape(sets, size)
        open_shingles, open_owner = open_shingles[needed], open_owner[needed]
    left = np.flatnonzero(best == unfilled)
    own, place = np.divmod(left, size)
    number = counts[own]
    starts = np.cumsum(number) - number
    asked = shingles[np.arange(number.sum()) + np.repeat(first[own] - starts, number)]
    steps = (place + SINGLE_STEPS + 1).astype(np.uint64) * np.uint64(BASE)
    draw = mix(asked + np.repeat(steps, number)) >> np.uint64(32)
    best[left] = np.minimum.reduceat(draw, starts) | np.uint64(SINGLE_STEPS << 32)
    return best.reshape(sets, size)


def _sketches(width: int, bands: int, rows: int):
    """A function from batches of (id, text) to (id, n_shingles, set_key, bands)."""
    def sketch(ids: pa.Array, shingles: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
        full = np.flatnonzero(sizes)
        keys, whole = np.zeros((len(ids), bands), dtype=np.int64), np.zeros(len(ids), dtype=np.int64)
        if len(full):
            values = signatures(shingles, np.repeat(np.arange(len(full)), sizes[full]),
                                len(full), bands * rows).reshape(len(full), bands, rows)
            named = (values * powers(BASE, rows + 1)[1:]).sum(axis=2, dtype=np.uint64)
            keys[full] = mix(named + np.arange(bands, dtype=np.uint64)).view(np.int64)
            # Shingles are random numbers, so equal sums mean equal sets.
            whole[full] = mix(np.add.reduceat(shingles, (np.cumsum(sizes) - sizes)[full])).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes, pa.int64()), pa.array(whole, pa.int64(), mask=sizes == 0),
             pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * bands, pa.array(keys.ravel()))],
            names=["id", "n_shingles", "set_key", "bands"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for shingles, sizes in shingle_groups(batch.column(1), width):
                yield sketch(batch.column(0).slice(at, len(sizes)), shingles, sizes)
                at += len(sizes)
    return run


def _overlaps(width: int):
    """A function from batches of (a, b, text_a, text_b) to (a, b, shared, united)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a = batch.column(0).to_numpy()
            new = np.append(True, a[1:] != a[:-1])[:len(a)]
            ones = shingle_sets(batch.column(2).filter(pa.array(new)), width)
            counts, left = np.zeros((2, len(a)), dtype=np.int64), None
            for i, right in enumerate(shingle_sets(batch.column(3), width)):
                if new[i]:
                    left = next(ones)
                both = len(np.intersect1d(left, right, assume_unique=True))
                counts[:, i] = both, len(left) + len(right) - both
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts[0]), pa.array(counts[1])],
                names=["a", "b", "shared", "united"])
    return run


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least `percent` % similar."""
    both = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b"))
    return (both.mapInArrow(_overlaps(width), "a long, b long, shared long, united long")
            .filter(F.col("shared") * 100 >= F.col("united") * percent).select("a", "b"))


def _links_within(clusters: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compare all texts of each cluster (id, component_id); return links that join the same groups.

    A cluster is dealt into tiles of about TILE_ROWS texts. Each pair of tiles is one group, which
    returns at most a row for each of its texts.
    """
    tiles = clusters.groupBy("component_id").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("tiles"))
    own = F.pmod(F.xxhash64("id"), F.col("tiles"))
    dealt = (clusters.join(tiles, "component_id").join(texts, "id")
             .withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
             .select("component_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "id", "text"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        sets = list(shingle_sets(table.column("text"), width))
        shared = _shared_counts(sets)
        sizes = np.diag(shared)
        a, b = np.nonzero(shared * 100 >= (sizes[:, None] + sizes - shared) * percent)
        low = lowest_reached(len(ids), a, b)
        joined = low != np.arange(len(ids))
        return pa.table({"a": ids[joined], "b": ids[low[joined]]})

    return stored(dealt.groupBy("component_id", "low", "high").applyInArrow(compare, "a long, b long"), "links")


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets have in common, a slice of all shingles at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, place = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    shared = np.zeros((len(sets), len(sets)), dtype=np.int64)
    for first in range(0, int(place[-1]) + 1, SHINGLES_A_SLICE):
        a, b = np.searchsorted(place, (first, first + SHINGLES_A_SLICE))
        holds = np.zeros((len(sets), SHINGLES_A_SLICE), dtype=np.float32)
        holds[owner[a:b], place[a:b] - first] = 1
        shared += (holds @ holds.T).astype(np.int64)
    return shared


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents whose word shingles are at least `percent` % similar (Jaccard).

    Returns one row per input row: the id, ``n_shingles`` (distinct shingles), ``component_id``
    (the smallest id that links reach, itself included) and ``kept`` (id = component_id).

    1. Documents with equal shingle sets are one class, named by its smallest id.
    2. MinHash signatures of the classes are cut into bands. Classes that share a band are
       candidates. Each is compared with the smallest class of its band, on whole texts.
    3. Bands whose classes are still in different groups are then compared in full, in tiles, so no
       link is lost. Most groups of copies are complete before that, at one comparison a copy.
    4. Verified links are joined to groups by distributed union-find.

    A NULL or blank text has no shingles and links with nothing. A row without an id is returned
    with a NULL component and is kept. Repeated rows of an id are in the same group.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = stored(texts.mapInArrow(
        _sketches(width, BANDS, ROWS),
        "id long, n_shingles long, set_key long, bands array<long>"), "sketches")
    classes = sketched.filter("id is not null and set_key is not null").groupBy("set_key").agg(
        F.min("id").alias("rep"))
    banded = (sketched.join(classes.select(F.col("rep").alias("id")), "id")
              .select("id", F.explode("bands").alias("band")))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    met = stored(banded.join(shared.filter("first < last").select("band", "first"), "band"), "met")

    involved = met.select("id").distinct()
    whole = stored(texts.join(involved, "id").dropDuplicates(["id"]), "candidates")
    links = stored(_verified(
        met.filter("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))
        .distinct(), whole, width, percent), "links")

    group = connected_components(links)
    placed = met.join(group, "id", "left").select("band", "id", F.coalesce("component_id", "id").alias("group"))
    mixed = placed.groupBy("band").agg(F.min("id").alias("first"), F.min("group").alias("low"),
                                       F.max("group").alias("high")).filter("low < high")
    apart = connected_components(placed.join(mixed, "band").select(F.col("id").alias("a"), F.col("first").alias("b")))
    links = links.union(_links_within(apart, whole, width, percent))
    group = connected_components(links)

    grouped = (classes.join(group, classes["rep"] == group["id"], "left")
               .select("set_key", F.coalesce("component_id", "rep").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (sketched.join(grouped, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))
