"""Exact duplicates by deterministic block naming: every text gets one collision-free identity."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.functions.joins import hot_share, join_splitting_hot_keys
from fundflow.llm.tables import stored

# Characters of a text that are sorted and named as one.
BLOCK_CHARS = 4096


def one_space(text: str | Column) -> Column:
    """The text with each run of ASCII white space as one space. NULL counts as empty."""
    # Single spaces stay as they are, so they are not matched.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\t-\r]{2,}|[\t-\r]", " ")


def _blocks(text: str | Column, size: int) -> Column:
    """A text in blocks of `size` characters, the last one shorter. An empty text is one empty block."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}|^$"), F.lit(0))


def _key(block: Column, seed: int) -> Column:
    """128 bits that stand for a block wherever they name no second one."""
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def _numbered(counted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row a key (with n, the rows that hold it), sorted and numbered: its integer name."""
    return counted.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def _with_names(rows: DataFrame, total: int, names: DataFrame, keys: Sequence[str]) -> DataFrame:
    """rows, `total` in number, with the other columns of names, which has one row a key and n, the
    rows that hold it.

    Keys with a large share of the rows are looked up in a broadcast. At most 1 / share keys have one.
    """
    least = max(2, int(total * hot_share(rows.sparkSession)))
    hot = names.filter(F.col("n") >= least).select(*keys)
    return join_splitting_hot_keys(rows, names, keys, hot=hot, right_unique=True).drop("n")


def _names_a_round(sizes: DataFrame) -> list[int]:
    """How many names all documents have before each round, given their number of blocks (parts)."""
    most = sizes.agg(F.max("parts")).first()[0] or 1
    rounds = range((most - 1).bit_length() + 1)
    left = [F.when(F.col("parts") > (1 << k >> 1), F.ceil(F.col("parts") / (1 << k))) for k in rounds]
    return [n or 0 for n in sizes.agg(*[F.sum(x) for x in left]).first()]


def _name_blocks(blocks: DataFrame, seed: int) -> DataFrame | None:
    """a, b, n and name of every different block, or None if two blocks have the same key."""
    named = _numbered(blocks.groupBy("block").agg(F.count(F.lit(1)).alias("n")), ["block"])
    names = stored(named.select(_key(F.col("block"), seed).alias("key"), "n", "name").select("key.*", "n", "name"),
                   "block-names")
    clash = names.groupBy("a", "b").agg(F.count(F.lit(1)).alias("blocks")).filter("blocks > 1")
    return names if clash.isEmpty() else None


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     block_chars: int = BLOCK_CHARS,
                     returned: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Groups of documents whose texts are equal when runs of white space count as one space.

    Returns one row per input row: the id, ``keep_id`` (the smallest id of the group),
    ``group_size`` (its rows), ``kept`` (true for one row of each group) and ``text``, the text
    compared or what `returned` makes of it, for example its digest.

    1. Each text is cut into blocks of `block_chars`. The different blocks are sorted, and their places
       are their names. Texts move once, for this sort. Documents find the names by a 128-bit key,
       which is checked to stand for one block only; if it does not, other keys are taken.
    2. Neighbouring names form pairs, which are sorted and named in the same way, until each
       document is down to one name. A name and the rounds it took identify a text: names differ
       wherever contents do, whatever their hashes.

    A NULL text counts as empty, and empty texts equal each other. Rows without an id form groups as
    others do, but one of them is kept only where no row of the group has an id; keep_id is then
    NULL. Of repeated rows one is kept. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), one_space(F.col(text_col)).alias("text"))
    blocks = texts.select(F.explode(_blocks("text", block_chars)).alias("block"))
    for seed in count():
        names = _name_blocks(blocks, seed)
        if names is not None:
            break
    keys = F.transform(_blocks("text", block_chars), lambda block: _key(block, seed))
    rows = stored(texts.select(F.monotonically_increasing_id().alias("row"), "id", returned(F.col("text")).alias("text"),
                               keys.alias("keys")), "texts")

    parts = rows.select("row", F.size("keys").alias("parts"), F.posexplode("keys").alias("place", "key"))
    totals = _names_a_round(rows.select(F.size("keys").alias("parts")))
    parts = stored(_with_names(parts.select("row", "parts", "place", "key.*"), totals[0], names, ["a", "b"])
                   .select("row", "parts", "place", "name"), "names")
    identities = parts.filter("parts = 1").select("row", F.lit(0).alias("rounds"), "name")
    for rounds, total in enumerate(totals[1:], 1):
        even = F.col("place") % 2 == 0
        # A last name without a neighbour is paired with -1, which is no name.
        pairs = parts.filter("parts > 1").groupBy("row", F.floor(F.col("place") / 2).alias("place")).agg(
            F.max(F.when(even, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("right"),
            F.ceil(F.max("parts") / 2).alias("parts"))
        names = stored(_numbered(pairs.groupBy("left", "right").agg(F.count(F.lit(1)).alias("n")), ["left", "right"]),
                       "pair-names")
        parts = stored(_with_names(pairs, total, names, ["left", "right"]).select("row", "parts", "place", "name"),
                       "names")
        identities = identities.union(parts.filter("parts = 1").select("row", F.lit(rounds), "name"))

    named = stored(identities.join(rows.select("row", "id"), "row"), "identities")
    groups = stored(named.groupBy("rounds", "name").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("keep_id"),
        F.coalesce(F.min_by("row", "id"), F.min("row")).alias("keeper")).withColumn("group_size", F.col("n")), "groups")
    grouped = _with_names(named, rows.count(), groups, ["rounds", "name"])
    return rows.select("row", "text").join(grouped, "row").select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("row") == F.col("keeper")).alias("kept"), "text")
