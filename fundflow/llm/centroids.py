"""k-means over integer vectors in exact arithmetic, by dictionaries of subvectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.tables import stored
from fundflow.llm.vectors import matrix

# Vectors that share dictionaries. Places in a dictionary then fit in 16 bits.
SHARED_BY = 8192
# Neighbouring blocks of components become one while each entry still serves so many vectors.
LEAST_USES = 4
# Larger components could overflow the 64-bit sums of squared differences.
LARGEST = 1 << 27

ENCODED = "ids array<bigint>, widths array<int>, sizes array<int>, entries binary, codes binary"


def _dictionaries(vectors: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The different subvectors of each block of components, and each vector's place among them.

    Blocks start as single components. Two neighbours become one block as long as its dictionary
    stays small beside the number of vectors, so copies and regular data get long subvectors.
    """
    blocks = []
    for column in vectors.T:
        entries, codes = np.unique(column, return_inverse=True)
        blocks.append((entries[:, None], codes))
    most = len(vectors) // LEAST_USES
    merged = True
    while merged:
        merged, joined = False, []
        while blocks:
            left = blocks.pop(0)
            if blocks:
                both, first, codes = np.unique(left[1] * len(blocks[0][0]) + blocks[0][1],
                                               return_index=True, return_inverse=True)
                if len(both) <= most:
                    right = blocks.pop(0)
                    left = np.hstack([left[0][left[1][first]], right[0][right[1][first]]]), codes
                    merged = True
            joined.append(left)
        blocks = joined
    return [entries for entries, _ in blocks], [codes for _, codes in blocks]


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SHARED_BY):
            part = batch.slice(at, SHARED_BY)
            vectors = matrix(part.column(1))
            if np.abs(vectors).max(initial=0) > LARGEST:
                raise ValueError(f"components beyond {LARGEST} have no exact 64-bit distances")
            entries, codes = _dictionaries(vectors)
            yield pa.RecordBatch.from_pylist([{
                "ids": part.column(0).to_pylist(), "widths": [x.shape[1] for x in entries],
                "sizes": [len(x) for x in entries],
                "entries": b"".join(np.ascontiguousarray(x, dtype=np.int64).tobytes() for x in entries),
                "codes": np.array(codes, dtype=np.uint16).tobytes()}], schema=_ENCODED)


_ENCODED = pa.schema([("ids", pa.list_(pa.int64())), ("widths", pa.list_(pa.int32())), ("sizes", pa.list_(pa.int32())),
                      ("entries", pa.binary()), ("codes", pa.binary())])


def _decode(row: dict) -> tuple[list[np.ndarray], np.ndarray]:
    """The dictionaries of one encoded row, and the codes of its vectors, one line a block."""
    entries, at, data = [], 0, np.frombuffer(row["entries"], dtype=np.int64)
    for width, size in zip(row["widths"], row["sizes"]):
        entries.append(data[at:at + width * size].reshape(size, width))
        at += width * size
    return entries, np.frombuffer(row["codes"], dtype=np.uint16).reshape(len(entries), len(row["ids"]))


def _nearest(entries: list[np.ndarray], codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the smaller number of two as near, and its squared distance.

    The distance of each subvector to each centroid is worked out once; vectors add them up by code.
    """
    total, at = np.zeros((codes.shape[1], len(centroids)), dtype=np.int64), 0
    for subvectors, places in zip(entries, codes):
        own = centroids[:, at:at + subvectors.shape[1]]
        at += subvectors.shape[1]
        total += ((subvectors[:, None, :] - own) ** 2).sum(axis=2)[places]
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(len(total)), nearest]


def _sums(centroids: np.ndarray):
    """A function from encoded rows to the count and component sums of each centroid's vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), dtype=np.int64), np.zeros_like(centroids)
        for batch in batches:
            for row in batch.to_pylist():
                entries, codes = _decode(row)
                nearest, _ = _nearest(entries, codes, centroids)
                counts += np.bincount(nearest, minlength=len(centroids))
                at = 0
                for subvectors, places in zip(entries, codes):
                    uses = np.bincount(nearest * len(subvectors) + places, minlength=len(centroids) * len(subvectors))
                    sums[:, at:at + subvectors.shape[1]] += uses.reshape(len(centroids), -1) @ subvectors
                    at += subvectors.shape[1]
        for cluster in np.flatnonzero(counts):
            yield pa.RecordBatch.from_pylist([{"cluster": int(cluster), "n": int(counts[cluster]),
                                               "sums": sums[cluster].tolist()}], schema=_SUMS)
    return run


_SUMS = pa.schema([("cluster", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))])


def _moved(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the rounded-down mean of its vectors. One without vectors stays."""
    parts = encoded.mapInArrow(_sums(centroids), "cluster int, n bigint, sums array<bigint>")
    sums = F.array(*[F.sum(F.col("sums")[i]) for i in range(centroids.shape[1])])
    moved = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("n").alias("n"), sums.alias("sums")).collect():
        moved[row["cluster"]] = [total // row["n"] for total in row["sums"]]
    return moved


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                nearest, distance = _nearest(*_decode(row), centroids)
                yield pa.RecordBatch.from_arrays([pa.array(row["ids"], pa.int64()), pa.array(nearest, pa.int32()),
                                                  pa.array(distance, pa.int64())], names=["id", "cluster", "distance"])
    return run


def nearest_centroids(vectors: DataFrame, clusters: int = 8, rounds: int = 10, id_col: str = "vec_id",
                      vector_col: str = "vector", seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """k-means of integer vectors of one length: (vectors with their clusters, centroids).

    The first table has the id, ``cluster`` and ``distance`` (squared) of every row; the second has
    ``cluster`` and ``centroid`` of every cluster. The first centroids are the vectors with the
    smallest SHA-256 of "seed:id". Each round gives every vector to its nearest centroid (of equally
    near ones, the smaller number) and moves each centroid to the mean of its vectors, rounded down.
    All sums are exact, so the result depends neither on partitions nor on the order of rows.

    Vectors are stored once as codes: groups of vectors share dictionaries of their different
    subvectors. A round works out the distances of dictionary entries alone, and vectors add them up.
    Only the centroids and their sums pass through the driver.

    Rows without an id are assigned but never start a cluster. Repeated rows count each; if one of
    them starts a cluster, its copies may start others, which then stay where they are. With fewer vectors
    than `clusters` there are as many clusters as vectors with an id, and no rows if there are none.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    encoded = stored(rows.mapInArrow(_encode, ENCODED), "encoded")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.filter("id is not null").orderBy(draw, "vector").limit(clusters).collect()
    if not first:
        return (rows.limit(0).select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.col("id").alias("distance")),
                rows.limit(0).select(F.lit(0).alias("cluster"), F.col("vector").alias("centroid")))
    centroids = np.array([row["vector"] for row in first], dtype=np.int64)
    for _ in range(rounds):
        centroids = _moved(encoded, centroids)
    assigned = encoded.mapInArrow(_assigned(centroids), "id bigint, cluster int, distance bigint")
    found = vectors.sparkSession.createDataFrame(
        [(i, x.tolist()) for i, x in enumerate(centroids)], "cluster int, centroid array<bigint>")
    return assigned.withColumnRenamed("id", id_col), found
