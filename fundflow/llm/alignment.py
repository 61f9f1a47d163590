"""Which tokens of two tokenizers stand for the same text, by inverted bitmaps of documents."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.functions.joins import hot_share, join_splitting_hot_keys
from fundflow.llm.tables import stored

# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text and documents whose bitmaps are built together, which bounds a task's memory.
BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 4096

ROWS = ("block bigint, place int, id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
        "pair bigint, plane int, documents int, words array<int>, bits array<bigint>")


class Vocabulary(NamedTuple):
    """A tokenizer: a text to its ids, and the bytes of every id with their number."""

    encode: Callable[[str], list[int]]
    tokens: list[bytes]
    lengths: np.ndarray


@lru_cache
def byte_vocabulary(path: str) -> Vocabulary:
    """A byte-level vocabulary from its rank file. A space is put before each text."""
    import tiktoken
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    coder = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return Vocabulary(lambda text: coder.encode_ordinary(" " + text), tokens,
                      np.array([len(x) for x in tokens], dtype=np.int64))


@lru_cache
def piece_vocabulary(path: str) -> Vocabulary:
    """A vocabulary of pieces with single bytes for what it lacks. It puts a space before each text."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
              for i, piece in ((i, model.id_to_piece(i)) for i in range(model.get_piece_size()))]
    return Vocabulary(model.encode, tokens,
                      np.array([len(x) for x in tokens], dtype=np.int64))


class _Side:
    """The tokens of one tokenizer in many texts, as places in the texts' joined bytes."""

    def __init__(self, ids: list[np.ndarray], vocabulary: Vocabulary):
        self.sizes = np.array([len(x) for x in ids], dtype=np.int64)
        self.ids = np.concatenate([np.empty(0, dtype=np.int64), *ids])
        lengths = vocabulary.lengths[self.ids]
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        self.owner = np.repeat(np.arange(len(ids)), self.sizes)


@lru_cache
def _written(n: int, last: str) -> np.ndarray:
    """Each of n ids in decimal with a comma, then each with the sign that ends its part of a group."""
    return np.array([f"{i}," for i in range(n)] + [f"{i}{last}" for i in range(n)], dtype=object)


def _links(a: _Side, b: _Side) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places in a and b whose tokens share a byte."""
    low = np.searchsorted(b.ends, a.starts, side="right")
    n = np.searchsorted(b.starts, a.ends, side="left") - low
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(np.arange(len(n)), n), np.repeat(low, n) + within


def _groups(a: _Side, b: _Side, sizes: tuple[int, int]) -> tuple[np.ndarray, list[str]]:
    """For each text its number of groups, and the groups in the form a1,a2|b1;a3|b2,b3."""
    at = np.searchsorted(b.ends, a.ends)
    last_a = b.ends[at] == a.ends
    last_b = np.zeros(len(b.ends), dtype=bool)
    last_b[at[last_a]] = True
    before_a = np.concatenate(([0], np.flatnonzero(last_b) + 1))[np.cumsum(last_a) - last_a]
    before_b = (np.flatnonzero(last_a) + 1)[np.cumsum(last_b) - last_b]
    signs = np.empty(len(a.ids) + len(b.ids), dtype=object)
    signs[np.arange(len(a.ids)) + before_a] = _written(sizes[0], "|")[a.ids + sizes[0] * last_a]
    signs[np.arange(len(b.ids)) + before_b] = _written(sizes[1], ";")[b.ids + sizes[1] * last_b]
    signs, ends = signs.tolist(), np.cumsum(a.sizes + b.sizes)
    return (np.bincount(a.owner[last_a], minlength=len(a.sizes)),
            ["".join(signs[end - n:end])[:-1] for end, n in zip(ends, a.sizes + b.sizes)])


def _bitmaps(pair: np.ndarray, place: np.ndarray, plane: int) -> dict[str, pa.Array]:
    """A compressed bitmap for each different pair (ascending): its 64-bit words that are not 0.

    Bit i of word w stands for the document with place 64 * w + i.
    """
    word = place >> 6
    first = np.flatnonzero(np.concatenate(([True], (np.diff(pair) != 0) | (np.diff(word) != 0))))
    bits = np.bitwise_or.reduceat(np.uint64(1) << (place & 63).astype(np.uint64), first)
    row = np.flatnonzero(np.concatenate(([True], np.diff(pair[first]) != 0)))
    ends = np.append(row, len(first)).astype(np.int32)
    return {"pair": pa.array(pair[first][row]), "plane": pa.array(np.full(len(row), plane, dtype=np.int32)),
            "documents": pa.array(np.add.reduceat(np.bitwise_count(bits).astype(np.int32), row)),
            "words": pa.ListArray.from_arrays(ends, pa.array(word[first].astype(np.int32))),
            "bits": pa.ListArray.from_arrays(ends, pa.array(bits.view(np.int64)))}


def _aligned(block: int, ids: list, texts: list[str], one: Vocabulary, other: Vocabulary) -> Iterator[pa.RecordBatch]:
    """The rows of a block of documents, then its bitmaps."""
    n_rows, whole, found = len(ids), [], ([], [])
    for place, text in enumerate(texts):
        data, coded = (" " + text).encode(), [v.encode(text) for v in (one, other)]
        if text and all(b"".join(map(v.tokens.__getitem__, x)) == data for v, x in zip((one, other), coded)):
            whole.append(place)
            for side, x in zip(found, coded):
                side.append(np.array(x, dtype=np.int32))
    a, b = _Side(found[0], one), _Side(found[1], other)
    counts, groups = np.zeros((4, n_rows), dtype=np.int64), [""] * n_rows
    if whole:
        left, right = _links(a, b)
        n_groups, written = _groups(a, b, (len(one.tokens), len(other.tokens)))
        owner = a.owner[left]
        counts[:, whole] = a.sizes, b.sizes, n_groups, np.bincount(owner, minlength=len(whole))
        for place, text in zip(whole, written):
            groups[place] = text
    yield _rows(n_rows, block, {
        "place": pa.array(np.arange(n_rows, dtype=np.int32)), "id": pa.array(ids, pa.int64()), "groups": pa.array(groups),
        **{name: pa.array(x) for name, x in zip(("n_a", "n_b", "n_groups", "n_links"), counts)}})
    if not whole:
        return
    key, times = np.unique((a.ids[left] * len(other.tokens) + b.ids[right]) * n_rows + np.array(whole)[owner],
                           return_counts=True)
    # Plane 0 holds the documents of a pair, plane k bit k - 1 of the number of further links there.
    further = times - 1
    for plane in range(int(further.max()).bit_length() + 1):
        held = key[(further >> plane - 1 & 1).astype(bool)] if plane else key
        if len(held):
            maps = _bitmaps(held // n_rows, held % n_rows, plane)
            yield _rows(len(maps["pair"]), block, maps)


def _rows(n: int, block: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    columns["block"] = pa.array(np.full(n, block))
    return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in _ROWS],
                                      schema=_ROWS)


_ROWS = pa.schema([
    ("block", pa.int64()), ("place", pa.int32()), ("id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()), ("pair", pa.int64()),
    ("plane", pa.int32()), ("documents", pa.int32()), ("words", pa.list_(pa.int32())), ("bits", pa.list_(pa.int64()))])


def _align(byte_path: str, piece_path: str):
    """A function from batches of (id, text) to the rows and bitmaps of blocks of documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, other = byte_vocabulary(byte_path), piece_vocabulary(piece_path)
        block = TaskContext.get().partitionId() << 32
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc.as_py())
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held >= BLOCK_BYTES or len(ids) >= BLOCK_ROWS:
                    yield from _aligned(block, ids, texts, one, other)
                    ids, texts, held, block = [], [], 0, block + 1
        if ids:
            yield from _aligned(block, ids, texts, one, other)
    return run


def _returned(maps: pa.Table, scores: pa.Table) -> pa.Table:
    """What the bitmaps of one block return to its documents: the sum of scores, and the best links."""
    scores = scores.sort_by("pair")
    pairs, score = scores.column("pair").to_numpy(), scores.column("score").to_numpy()
    best = scores.column("best").to_numpy().astype(np.int64)
    sums = np.zeros((2, BLOCK_ROWS), dtype=np.int64)
    for batch in maps.to_batches():
        sizes = batch.column("words").value_lengths().to_numpy()
        words, bits = (batch.column(c).flatten().to_numpy() for c in ("words", "bits"))
        at, bit = np.nonzero(np.unpackbits(np.ascontiguousarray(bits).view(np.uint8).reshape(-1, 8), axis=1,
                                           bitorder="little"))
        place, row = words[at].astype(np.int64) * 64 + bit, np.repeat(np.arange(len(sizes)), sizes)[at]
        # Plane 0 counts one link, plane k counts 2 ** (k - 1) further ones.
        links = 1 << np.maximum(batch.column("plane").to_numpy().astype(np.int64) - 1, 0)
        known = np.searchsorted(pairs, batch.column("pair").to_numpy())
        np.add.at(sums[0], place, (links * best[known])[row])
        np.add.at(sums[1], place, (links * score[known])[row])
    used = np.flatnonzero(sums[1])
    return pa.table({"block": pa.array(np.full(len(used), maps.column("block")[0].as_py())),
                     "place": pa.array(used.astype(np.int32)), "n_best": pa.array(sums[0][used]),
                     "count_sum": pa.array(sums[1][used])})


class Alignment(NamedTuple):
    """documents: what each text holds; pairs: how often two tokens stand for the same text."""

    documents: DataFrame
    pairs: DataFrame


def align_tokens(docs: DataFrame, byte_path: str | None = None, piece_path: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", returned: Callable[[Column], Column] = lambda groups: groups) -> Alignment:
    """Link the tokens of a byte-level vocabulary (A) and one of pieces (B) that share bytes of a text.

    The paths name the rank file and the piece model, on every machine. By default they are
    byte_bpe_50k.tiktoken and piece_bpe_32k.model in the folder that TOKENIZER_DIR names.

    ``documents`` has one row per input row: the id, ``n_a`` and ``n_b`` tokens, ``n_groups`` (the parts
    between bytes where tokens of both end), ``n_links`` (pairs of tokens that share a byte), ``groups``
    (token ids as a1,a2|b1;a3|b2,b3, or what `returned` makes of them), ``count_sum`` (over links, the
    documents that hold the same two ids linked) and ``n_best`` (links whose count is the highest of
    their A id). ``pairs`` has ``a``, ``b``, ``documents`` and ``links`` of every two ids linked anywhere.

    Each block of documents gives one compressed bitmap a pair, and further planes for pairs linked
    more than once in a document. Blocks hold different documents, so the bits of all blocks add up to
    the documents of a pair. The counts of a block's pairs then meet its bitmaps,
    which return them to its documents.

    A text that is NULL or empty, or that its tokens do not give back byte by byte, has no tokens: its
    counts are 0 and its groups empty. Repeated rows count each.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_path = byte_path or os.path.join(folder, "byte_bpe_50k.tiktoken")
    piece_path = piece_path or os.path.join(folder, "piece_bpe_32k.model")
    n_b = len(piece_vocabulary(piece_path).tokens)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    aligned = stored(rows.mapInArrow(_align(byte_path, piece_path), ROWS).withColumn("groups", returned(F.col("groups"))),
                     "alignment")
    maps = aligned.filter("pair is not null").select("block", "pair", "plane", "documents", "words", "bits")
    links = F.expr("shiftleft(1L, greatest(plane - 1, 0))") * F.col("documents")
    counts = stored(maps.groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("documents"))).alias("score"), F.sum(links).alias("links"),
        F.count(F.lit(1)).alias("maps")).withColumn("a", F.floor(F.col("pair") / n_b)), "pair-counts")
    # One row a token id, so it is no larger than the vocabulary.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("score").alias("highest")))
    scores = counts.join(highest, "a").select("pair", "score", (F.col("score") == F.col("highest")).alias("best"))
    total = counts.agg(F.sum("maps")).first()[0] or 0
    hot = counts.filter(F.col("maps") >= max(2, int(total * hot_share(docs.sparkSession)))).select("pair")
    held = maps.filter("plane = 0").select("block", "pair")
    scored = join_splitting_hot_keys(held, scores, ["pair"], hot=hot, right_unique=True)
    # New column ids, as both sides come from the same table.
    scored = scored.select(*[F.col(c).alias(c) for c in scored.columns])
    sums = maps.drop("documents").groupBy("block").cogroup(scored.groupBy("block")).applyInArrow(
        _returned, "block bigint, place int, n_best bigint, count_sum bigint")
    documents = aligned.filter("pair is null").join(sums, ["block", "place"], "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "groups",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")])
    return Alignment(documents, counts.select("a", (F.col("pair") % n_b).alias("b"), F.col("score").alias("documents"), "links"))
