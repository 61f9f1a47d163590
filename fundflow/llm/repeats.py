"""Removal of long passages that occur more than once, by sorted difference-cover samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.hashing import window_hashes

# A difference cover: any two numbers differ, modulo PERIOD, as two members of COVER do. So for
# any two places there is a shift below PERIOD that takes both to sampled places.
PERIOD = 133
COVER = np.array([0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109])
# Bytes of text handled in one group, and sorted names compared in one group.
BATCH_BYTES = 8 << 20
NAMES_AT_ONCE = 4_000_000
# What a document counts for besides its text.
ROW_BYTES = 64
# Bits dropped from the names of sampled tuples. They only nominate places to look at.
TUPLE_BITS_DROPPED = 16

REQUEST = "range int, batch long, names binary, count int"
REPLY = "batch long, step int, range int, found binary"


def _packed(names: np.ndarray) -> bytes:
    """Ascending 64-bit names as compressed byte planes of their differences."""
    steps = np.diff(names, prepend=np.uint64(0))
    return pa.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(),
                       codec="zstd", asbytes=True)


def _unpacked(packed: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, count * 8, codec="zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel())


class _Batch:
    """The texts of one group of documents, and what is known of their repeated passages."""

    def __init__(self, texts: pa.Table, width: int, ranges: int):
        self.ids = texts.column("id")
        parts = [(x or "").encode("utf-8", "surrogatepass") for x in texts.column("text").to_pylist()]
        self.lengths = np.array([len(x) for x in parts], dtype=np.int64)
        self.ends = np.cumsum(self.lengths)
        self.data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        self.width, self.ranges = width, ranges
        self.tuple_width = width - PERIOD + 1

    def _per_document(self, places: np.ndarray, room: int) -> np.ndarray:
        """places (ascending, within a document) in every document, if `room` bytes follow."""
        fits = np.searchsorted(places, self.lengths - room, "right")
        return np.concatenate([places[:n] + start for n, start in
                               zip(fits, self.ends - self.lengths)] or [places[:0]])

    def tuples(self) -> tuple[np.ndarray, np.ndarray]:
        """Sampled places and the names of the byte tuples that start there."""
        periods = int(self.lengths.max(initial=0)) // PERIOD + 1
        places = self._per_document(
            (np.arange(periods)[:, None] * PERIOD + COVER).ravel(), self.tuple_width)
        names = window_hashes(self.data, places, self.tuple_width)
        return places, names >> np.uint64(TUPLE_BITS_DROPPED) << np.uint64(TUPLE_BITS_DROPPED)

    def open_windows(self, found: dict) -> np.ndarray:
        """Starts of the windows that hold a sampled tuple which is repeated."""
        places, names = self.tuples()
        places = places[self.repeated(names, found)]
        change = np.zeros(len(self.data) + 1, dtype=np.int32)
        first = (self.ends - self.lengths)[np.searchsorted(self.ends, places, "right")]
        np.add.at(change, np.maximum(places - PERIOD + 1, first), 1)
        np.add.at(change, places + 1, -1)
        starts = np.flatnonzero(np.cumsum(change[:-1]) > 0)
        last = self.ends[np.searchsorted(self.ends, starts, "right")]
        return starts[starts + self.width <= last]

    def windows(self, places: np.ndarray) -> np.ndarray:
        return window_hashes(self.data, places, self.width)

    def covered(self, places: np.ndarray) -> np.ndarray:
        """Whether each byte lies in a window that starts at one of the places."""
        change = np.zeros(len(self.data) + 1, dtype=np.int32)
        np.add.at(change, places, 1)
        np.add.at(change, places + self.width, -1)
        return np.cumsum(change[:-1]) > 0

    def _range_of(self, names: np.ndarray) -> np.ndarray:
        return ((names >> np.uint64(32)) * np.uint64(self.ranges) >> np.uint64(32)).astype(np.int64)

    def requests(self, batch: int, names: np.ndarray) -> pa.Table:
        """The distinct names, sorted, cut into the ranges in which all batches are compared."""
        names = np.unique(names)
        cuts = np.searchsorted(self._range_of(names), np.arange(self.ranges + 1))
        full = [(r, names[a:b]) for r, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return pa.table({"range": pa.array([r for r, _ in full], pa.int32()),
                         "batch": pa.array([batch] * len(full), pa.int64()),
                         "names": pa.array([_packed(x) for _, x in full], pa.binary()),
                         "count": pa.array([len(x) for _, x in full], pa.int32())})

    def repeated(self, names: np.ndarray, found: dict) -> np.ndarray:
        """Whether each name occurs again, in this batch or (by the replies) in another."""
        distinct, inverse, counts = np.unique(names, return_inverse=True, return_counts=True)
        again = counts > 1
        cuts = np.searchsorted(self._range_of(distinct), np.arange(self.ranges + 1))
        for r, bits in found.items():
            a, b = cuts[r], cuts[r + 1]
            again[a:b] |= np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a).astype(bool)
        return again[inverse]


def _replies(step: int):
    """Compares the sorted names of one range from all batches; marks those in several."""
    def compare(table: pa.Table) -> pa.Table:
        asked = [_unpacked(n, c) for n, c in zip(table.column("names").to_pylist(),
                                                 table.column("count").to_pylist())]
        names = np.sort(np.concatenate(asked))
        several = np.unique(names[1:][names[1:] == names[:-1]])
        batches, found = [], []
        for batch, own in zip(table.column("batch").to_pylist(), asked):
            at = np.searchsorted(several, own)
            marks = several[np.minimum(at, len(several) - 1)] == own if len(several) else at < 0
            if marks.any():
                batches.append(batch)
                found.append(np.packbits(marks).tobytes())
        where = table.column("range")[0].as_py()
        return pa.table({"batch": pa.array(batches, pa.int64()),
                         "step": pa.array([step] * len(batches), pa.int32()),
                         "range": pa.array([where] * len(batches), pa.int32()),
                         "found": pa.array(found, pa.binary())})
    return compare


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = 200) -> DataFrame:
    """Remove every byte covered by a `width`-byte string that also starts anywhere else.

    Texts count as UTF-8 bytes. Strings never cross documents, may overlap, and are judged on
    the input. Returns one row per input row: the id, ``n_bytes``, ``removed`` (maximal removed
    runs as structs of start and end, end exclusive) and ``kept`` (the remaining bytes; a cut may
    fall inside a character). A NULL text counts as empty.

    1. Sort sampled tuples: tuples of width - 132 bytes are named at difference-cover places (a
       twelfth of all), and the sorted names of all documents are compared range by range.
    2. Merge the remaining places: any two equal windows hold equal tuples at two sampled places,
       so only windows that hold a repeated tuple are still open. They are named by their full
       width, sorted, and compared with their neighbours in turn.

    Names are 64-bit hashes: a window is taken for a repeat by mistake with a chance of (windows
    compared) / 2**64. Documents are handled in batches of about BATCH_BYTES. A batch sends each
    name once, however often it occurs there, and gets one bit back. Equal texts share a batch;
    if they are more than a batch holds, they are spread over several. Texts are shuffled once.
    """
    if width < PERIOD:
        raise ValueError(f"width must be at least {PERIOD}")
    texts = docs.select(F.col(id_col).alias("id"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
                        ).withColumn("content", F.xxhash64("text"))
    loads = texts.groupBy("content").agg(
        F.sum(F.octet_length("text") + ROW_BYTES).alias("load"))
    size = loads.agg(F.sum("load")).first()[0] or 0
    batches = size // BATCH_BYTES + 1
    ranges = size // NAMES_AT_ONCE + 1
    # At most size / BATCH_BYTES texts have so many copies: 16 bytes for each 8 MB of input.
    heavy = loads.filter(F.col("load") > BATCH_BYTES).select(
        "content", (F.col("load") / BATCH_BYTES + 1).cast("long").alias("parts"))
    part = F.coalesce(F.pmod(F.xxhash64("id"), F.col("parts")), F.lit(0))
    texts = (texts.join(F.broadcast(heavy), "content", "left")
             .select("id", "text", F.pmod(F.xxhash64("content", part), F.lit(batches)).alias("batch")))

    def found_in(replies: pa.Table) -> dict:
        found: dict = {1: {}, 2: {}}
        for step, r, bits in zip(*(replies.column(c).to_pylist() for c in ("step", "range", "found"))):
            found[step][r] = bits
        return found

    def ask_tuples(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        batch = _Batch(texts, width, ranges)
        return batch.requests(key[0].as_py(), batch.tuples()[1])

    def ask_windows(key: tuple[pa.Scalar, ...], texts: pa.Table,
                    replies: pa.Table) -> pa.Table:
        batch = _Batch(texts, width, ranges)
        places = batch.open_windows(found_in(replies)[1])
        return batch.requests(key[0].as_py(), batch.windows(places))

    def cut(key: tuple[pa.Scalar, ...], texts: pa.Table, replies: pa.Table) -> pa.Table:
        batch, found = _Batch(texts, width, ranges), found_in(replies)
        places = batch.open_windows(found[1])
        gone = batch.covered(places[batch.repeated(batch.windows(places), found[2])])
        kept, removed = [], []
        for start, end in zip(batch.ends - batch.lengths, batch.ends):
            own = gone[start:end]
            edges = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])).view(np.int8)))
            removed.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
            kept.append(batch.data[start:end][~own].tobytes())
        run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.table({"id": batch.ids, "n_bytes": pa.array(batch.lengths),
                         "removed": pa.array(removed, pa.list_(run)),
                         "kept": pa.array(kept, pa.binary())})

    def compared(requests: DataFrame, step: int) -> DataFrame:
        return requests.groupBy("range").applyInArrow(_replies(step), REPLY).repartition("batch")

    def with_texts(replies: DataFrame, func, schema: str) -> DataFrame:
        return texts.groupBy("batch").cogroup(replies.groupBy("batch")).applyInArrow(func, schema)

    replies = compared(texts.groupBy("batch").applyInArrow(ask_tuples, REQUEST), 1)
    replies = replies.union(compared(with_texts(replies, ask_windows, REQUEST), 2))
    id_type = docs.schema[id_col].dataType.simpleString()
    return with_texts(replies, cut, f"id {id_type}, n_bytes long, removed "
                      "array<struct<start: bigint, end: bigint>>, kept binary"
                      ).withColumnRenamed("id", id_col)
