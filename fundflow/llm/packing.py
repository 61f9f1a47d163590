"""Packing documents into training sequences of a fixed size."""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text packed in one group. Best fit leaves nothing to gain from larger groups.
GROUP_BYTES = 8 << 20
# What a document counts for besides its text.
ROW_BYTES = 256

BINS = ("bin_id string, size int, doc_ids array<bigint>, "
        "pieces array<struct<doc_id: bigint, source: string, start: bigint, size: int>>, text string")


class Bins:
    """Open bins in the order of the room they have left.

    Each carries a bitmap of its sources and one of its clusters of duplicates.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms: list[int] = []
        self.open: dict[int, dict[tuple[int, int], list[int]]] = {}
        self.items: list[list] = []

    def place(self, item, size: int, source: int, cluster: int) -> None:
        """Put an item into the tightest bin that has room and shares no bit with it.

        The search goes from the least sufficient room to the next larger one. Bins with equal
        room and equal bitmaps are alike, so they are looked at once.
        """
        for at in range(bisect_left(self.rooms, size), len(self.rooms)):
            room = self.rooms[at]
            alike = self.open[room]
            maps = next((m for m in alike if not (m[0] & source or m[1] & cluster)), None)
            if maps is not None:
                chosen = alike[maps].pop()
                if not alike[maps]:
                    del alike[maps]
                    if not alike:
                        del self.open[room], self.rooms[at]
                self.items[chosen].append(item)
                self._keep_open(chosen, room - size, (maps[0] | source, maps[1] | cluster))
                return
        self.items.append([item])
        self._keep_open(len(self.items) - 1, self.capacity - size, (source, cluster))

    def _keep_open(self, chosen: int, room: int, maps: tuple[int, int]) -> None:
        if room > 0:
            if room not in self.open:
                insort(self.rooms, room)
                self.open[room] = {}
            self.open[room].setdefault(maps, []).append(chosen)


def _bits(values: list) -> list[int]:
    """One bit for each value that occurs more than once, none for the others and for None."""
    seen: dict = {}
    for value in values:
        seen[value] = seen.get(value, 0) + 1
    places = {v: i for i, v in enumerate(v for v, n in seen.items() if n > 1 and v is not None)}
    return [1 << places[v] if v in places else 0 for v in values]


def pack_documents(docs: DataFrame, capacity: int = 2048, id_col: str = "doc_id",
                   text_col: str = "text", source_col: str = "source",
                   clusters: DataFrame | None = None) -> DataFrame:
    """Best-fit packing of whole texts into sequences of at most `capacity` words.

    No sequence holds two documents of one source, of equal text or of one cluster of duplicates.
    clusters has a row (id, cluster) for each document in a cluster; documents without one share sequences with
    any other. Documents longer than a sequence are
    cut into pieces between words; full pieces fill a sequence each. Every word of every document
    is packed once.

    Returns one row per sequence: ``bin_id``, ``size`` in words, ``doc_ids``, ``pieces`` (document,
    source, first word, words) and ``text``, the pieces joined by blank lines.

    Documents are dealt at random to groups of about GROUP_BYTES of text, which is the only time that
    texts move; the clusters of a group join it there. Within a group the
    largest pieces come first. Rows without words are left out, as there is nothing to pack. A NULL
    source shares sequences with any other. Repeated rows are packed each, in different sequences.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.col(source_col).cast("string").alias("source"), F.xxhash64(text_col).alias("content"))
    total = rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    groups = total // GROUP_BYTES + 1

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table, near: dict[int, int]) -> pa.Table:
        ids, sources = table.column("doc_id").to_pylist(), table.column("source").to_pylist()
        source_bits = _bits(sources)
        copies, alike = _bits(table.column("content").to_pylist()), _bits([near.get(i) for i in ids])
        shift = max(copies, default=0).bit_length()
        cluster_bits = [a | b << shift for a, b in zip(copies, alike)]
        pieces = []
        for row, text in enumerate(table.column("text")):
            for start, size, a, b in _pieces(text.as_py() or "", capacity):
                pieces.append((size, row, start, a, b))
        pieces.sort(key=lambda x: (-x[0], ids[x[1]] is None, ids[x[1]] or 0, x[2]))
        bins = Bins(capacity)
        for piece in pieces:
            bins.place(piece, piece[0], source_bits[piece[1]], cluster_bits[piece[1]])
        texts = table.column("text")
        return pa.Table.from_pylist([{
            "bin_id": f"{key[0].as_py()}-{i}", "size": sum(x[0] for x in items),
            "doc_ids": [ids[x[1]] for x in items],
            "pieces": [{"doc_id": ids[x[1]], "source": sources[x[1]], "start": x[2], "size": x[0]}
                       for x in items],
            "text": "\n\n".join(texts[x[1]].as_py()[x[3]:x[4]] for x in items),
        } for i, items in enumerate(bins.items)], schema=_SCHEMA)

    def alone(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return pack(key, table, {})

    def with_clusters(key: tuple[pa.Scalar, ...], table: pa.Table, own: pa.Table) -> pa.Table:
        return pack(key, table, dict(zip(own.column("id").to_pylist(), own.column("cluster").to_pylist())))

    def dealt(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(groups)).alias("group")

    # Rows without an id are dealt by their text.
    grouped = rows.select("*", dealt(F.coalesce("doc_id", "content"))).groupBy("group")
    if clusters is None:
        return grouped.applyInArrow(alone, BINS)
    own = clusters.select(F.col("id").cast("long").alias("id"), F.col("cluster").cast("long").alias("cluster"))
    return grouped.cogroup(own.select("*", dealt(F.col("id"))).groupBy("group")).applyInArrow(with_clusters, BINS)


_SCHEMA = pa.schema([
    ("bin_id", pa.string()), ("size", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("pieces", pa.list_(pa.struct([("doc_id", pa.int64()), ("source", pa.string()),
                                   ("start", pa.int64()), ("size", pa.int32())]))),
    ("text", pa.string())])


def _pieces(text: str, capacity: int):
    """Runs of up to `capacity` words: (first word, words, first character, end)."""
    words = text.split()
    if len(words) <= capacity:
        if words:
            yield 0, len(words), 0, len(text)
        return
    at = 0
    for start in range(0, len(words), capacity):
        own = words[start:start + capacity]
        first = at = text.index(own[0], at)
        for word in own:
            at = text.index(word, at) + len(word)
        yield start, len(own), first, at
