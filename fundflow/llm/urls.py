"""Allow and block lists for URLs, as Bloom filter cascades that are exact for a whole corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.hashing import mix
from fundflow.llm.tables import stored

# Chance that a filter of a cascade lets a key through by mistake. The first filter's is lower, and lower still
# for so many keys that more than MOST_MISTAKEN of them would pass it.
FALSE_POSITIVES = 0.5
FIRST_FALSE_POSITIVES = 0.001
MOST_MISTAKEN = 1_000_000
# Listed keys that one cascade may hold. Its filters then stay below 64 MB.
MOST_KEYS = 20_000_000


def host_of(url: Column) -> Column:
    """From the first "://" up to "/", "?", "#" or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to "?", "#" or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


@dataclass
class Level:
    """One Bloom filter: words of 64 bits, and the number of bits looked up for a key."""

    words: np.ndarray
    lookups: int
    seed: int

    @classmethod
    def build(cls, keys: DataFrame, seed: int, chance: float) -> Level | None:
        """A filter of the given keys (a column key of hashes), or None if there are none."""
        n = keys.count()
        if not n:
            return None
        if n > MOST_KEYS:
            raise ValueError(f"{n} keys are more than the {MOST_KEYS} that a cascade holds")
        lookups = max(1, round(-math.log2(chance)))
        level = cls(np.zeros(math.ceil(n * lookups / math.log(2) / 64), dtype=np.uint64), lookups, seed)

        def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = np.unique(level.places(_hashes(batch.column(0))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places >> 6), pa.array(1 << (places & 63))], names=["word", "bit"])

        filled = (keys.mapInArrow(words, "word long, bit long").groupBy("word")
                  .agg(F.bit_or("bit").alias("bits")).toArrow())
        level.words[filled.column("word").to_numpy()] = _hashes(filled.column("bits"))
        return level

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The bits of each key, one row a lookup."""
        return np.stack([(mix(keys + np.uint64(self.seed * 64 + i + 1)) % np.uint64(len(self.words) * 64))
                         .astype(np.int64) for i in range(self.lookups)])

    def holds(self, keys: np.ndarray) -> np.ndarray:
        places = self.places(keys)
        return ((self.words[places >> 6] >> (places & 63).astype(np.uint64)) & np.uint64(1)).all(axis=0)


def _hashes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


@dataclass
class Cascade:
    """Filters that alternately hold listed keys and the keys wrongly let through before them."""

    levels: list[Level]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether keys of the corpus are listed: the first filter without a key decides."""
        listed = np.full(len(keys), len(self.levels) % 2 == 1)
        open_keys = np.arange(len(keys))
        for i, level in enumerate(self.levels):
            held = level.holds(keys[open_keys])
            listed[open_keys[~held]] = i % 2 == 1
            open_keys = open_keys[held]
        return listed


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that is exact for every key of the universe. Both have a column key, a 64-bit hash.

    The first filter holds the listed keys, the second all other keys of the universe that the
    first lets through, the third the listed keys that the second lets through, and so on until
    none is left. Each filter is only as large as the keys that still need it.
    """
    inside, outside = listed.distinct(), universe.join(listed, "key", "left_anti").distinct()
    levels: list[Level] = []
    first = min(FIRST_FALSE_POSITIVES, MOST_MISTAKEN / max(1, universe.count()))
    while True:
        level = Level.build(inside, len(levels), FALSE_POSITIVES if levels else first)
        if level is None:
            return Cascade(levels)
        levels.append(level)
        inside, outside = stored(outside.filter(_let_through(level)("key")), "false-positives"), inside


def _let_through(level: Level):
    @F.arrow_udf("boolean")
    def holds(keys: pa.Array) -> pa.Array:
        return pa.array(level.holds(_hashes(keys)))
    return holds


def _keys(host: Column, path: Column, labels: Sequence[int], lengths: Sequence[int]) -> Column:
    """What a rule for the URL could be: the host or parent domain of each number of labels that a rule
    has, with the start of the path of each length that one has.

    Longest first: by the length of both together, then by that of the host.
    """
    dots = F.length(host) - F.length(F.translate(host, ".", ""))
    domains = F.filter(F.array(*[F.when(dots >= n - 1, F.substring_index(host, ".", -n)) for n in labels]),
                       lambda x: x.isNotNull())
    starts = F.filter(F.array(*[F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths]),
                      lambda x: x.isNotNull())
    pairs = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.struct(
        (-F.length(d) - F.length(p)).alias("order"), (-F.length(d)).alias("host"), F.concat(d, p).alias("key")))))
    return F.transform(F.array_sort(pairs), lambda x: x["key"])


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """pages with ``judged``: host, path, rule and verdict of every URL.

    rules: (verdict "allow" or "block", host, start of the path). A rule fits its host and all
    subdomains if the path starts with the rule's. The longest decides; without one, the URL is in
    no list and the verdict is `otherwise`. A NULL URL, or one without "://", has an empty host and
    path. Repeated rows are judged alike.

    Both lists become filter cascades over all keys that URLs of the corpus can match, so pages are
    judged exactly, in the scan, without a join.
    """
    spark = pages.sparkSession
    labels, lengths = sorted({host.count(".") + 1 for _, host, _ in rules}), sorted({len(path) for _, _, path in rules})
    url = F.col(url_col)
    keys = _keys(host_of(url), path_of(url), labels, lengths) if lengths else F.array().cast("array<string>")
    marked = pages.select(*[pages[c] for c in pages.columns], keys.alias("__keys"))
    universe = stored(marked.select(F.explode(F.transform("__keys", lambda key: F.xxhash64(key))).alias("key")).distinct(),
                      "url-keys")
    allowed, blocked = (
        build_cascade(spark.createDataFrame([(host + path,) for v, host, path in rules if v == verdict],
                                            "rule string").select(F.xxhash64("rule").alias("key")), universe)
        for verdict in ("allow", "block"))

    @F.arrow_udf("struct<rule: string, verdict: string>")
    def first_listed(keys: pa.Array, hashes: pa.Array) -> pa.Array:
        flat, ends = _hashes(hashes.flatten()), np.cumsum(hashes.value_lengths().to_numpy(zero_copy_only=False))
        block = blocked.holds(flat)
        listed = np.flatnonzero(block | allowed.holds(flat))
        starts = np.concatenate(([0], ends[:-1]))[:len(ends)]
        first = np.append(listed, len(flat))[np.searchsorted(listed, starts)]
        none = first >= ends
        verdict = np.where(none, otherwise, np.where(np.append(block, False)[first], "block", "allow"))
        return pa.StructArray.from_arrays([keys.flatten().take(pa.array(first, mask=none)), pa.array(verdict, pa.string())],
                                          names=["rule", "verdict"])

    # Spark fails on Python functions that it has moved next to the lambdas of their arguments. It leaves one
    # where it is that uses a column twice and does not count as repeatable.
    judge = first_listed.asNondeterministic()
    found = marked.withColumn("__found", judge("__keys", F.transform("__keys", lambda key: F.xxhash64(key))))
    return found.select(*[found[c] for c in pages.columns], F.struct(
        host_of(url).alias("host"), path_of(url).alias("path"), F.col("__found.rule"), F.col("__found.verdict"))
        .alias("judged"))
