"""Language identification with one Bloom filter whose cells hold a bit for each language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundflow.llm.hashing import BASE, mix
from fundflow.llm.tables import stored

# Labelled texts from which each language is learned, at most, and n-grams kept for each.
SAMPLE = 2000
GRAMS = 8192
# Share of a language's sampled texts in which an n-gram must occur to count as contained.
LEAST_SHARE = 0.02
# Filter cells for each n-gram of a language, and cells looked up for each n-gram.
CELLS_PER_GRAM = 8
LOOKUPS = 2
# Characters worked on at a time, which bounds the memory that a very long text needs.
BLOCK = 1 << 19


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: is it a letter?"""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _grams(text: str) -> tuple[np.ndarray, int]:
    """Hashes of the 3-grams of a lower-cased text, other characters than letters counted as one
    blank; grams with fewer than two letters are left out. And the number of letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    codes = np.concatenate(([0], np.where(letter, codes, 0), [0])).astype(np.uint64)
    inner = np.concatenate(([0], letter, [0]))
    enough = inner[:-2] + inner[1:-1] + inner[2:] >= 2
    packed = (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
    return mix(packed[enough] + np.uint64(BASE)), int(letter.sum())


def _blocks(text: str | None) -> Iterator[str]:
    for at in range(0, len(text or ""), BLOCK):
        yield text[at:at + BLOCK]


@dataclass
class LanguageFilter:
    """cells: a bit mask of languages (64 to a plane) for each cell; rates: chance of a false hit."""

    languages: list[str]
    cells: np.ndarray
    rates: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(grams)
        most = max((len(x) for x in grams.values()), default=0)
        size = 1 << max(6, int(most * CELLS_PER_GRAM).bit_length())
        cells = np.zeros((len(languages) // 64 + 1, size), dtype=np.uint64)
        rates = np.zeros(len(languages))
        for i, language in enumerate(languages):
            filled = np.unique(cls._places(grams[language], size))
            cells[i // 64][filled] |= np.uint64(1 << i % 64)
            rates[i] = (len(filled) / size) ** LOOKUPS
        return cls(languages, cells, rates)

    @staticmethod
    def _places(grams: np.ndarray, size: int) -> np.ndarray:
        return np.stack([(grams >> np.uint64(32 * i)).astype(np.int64) & (size - 1)
                         for i in range(LOOKUPS)])

    def hits(self, grams: np.ndarray) -> np.ndarray:
        """For each language, how many of the n-grams its filter holds."""
        first, *others = self._places(grams, self.cells.shape[1])
        masks = self.cells[:, first]
        for places in others:
            masks &= self.cells[:, places]
        return np.array([np.count_nonzero(masks[i // 64] & np.uint64(1 << i % 64))
                         for i in range(len(self.languages))])

    def decide(self, text: str | None) -> tuple[str, float]:
        """The language that holds most of the text's n-grams, and the share that it holds.

        Hits are corrected for the filter's false positives. Ties go to the first name by code
        point. Text without letters is 'und' with score 0.
        """
        hits, seen, letters = np.zeros(len(self.languages)), 0, 0
        for block in _blocks(text):
            grams, own = _grams(block)
            hits, seen, letters = hits + self.hits(grams), seen + len(grams), letters + own
        if not letters or not self.languages:
            return "und", 0.0
        held = np.clip((hits - seen * self.rates) / (1 - self.rates), 0, None) / max(seen, 1)
        best = int(held.argmax())
        return self.languages[best], float(min(1.0, held[best]))


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    sample: int = SAMPLE) -> LanguageFilter:
    """Learn every language named in lang_col from up to `sample` of its texts, chosen by hash.

    Copies of a text count once, or else a large group of them could crowd out the other texts.
    Rows without a text or a label teach nothing. The driver gets at most GRAMS n-gram hashes for
    each language.
    """
    texts = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).filter(
        "lang is not null and text is not null")
    # Lets about twice the sample of each language through, so that no task gets all its texts.
    chance = stored(texts.groupBy("lang").agg(
        (2 * sample / F.count_distinct(F.xxhash64("text"))).alias("chance")), "languages")
    drawn = F.shiftrightunsigned(F.xxhash64("text"), 1) / float(1 << 63)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    texts = (texts.join(chance, "lang").filter(drawn < F.col("chance")).select("lang", "text").distinct()
             .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= sample))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                own = np.unique(np.concatenate(
                    [_grams(x)[0] for x in _blocks(text.as_py())] or [np.empty(0, np.uint64)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(own), pa.string()),
                     pa.array(own.view(np.int64))], names=["lang", "gram"])

    common = Window.partitionBy("lang").orderBy(F.desc("texts"), "gram")
    counted = texts.select("lang", "text").mapInArrow(grams, "lang string, gram long")
    kept = (counted.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("texts"))
            .withColumn("n", F.row_number().over(common)).filter(F.col("n") <= GRAMS)
            .withColumn("most", F.max("texts").over(Window.partitionBy("lang")))
            .filter(F.col("texts") >= F.col("most") * LEAST_SHARE)
            .groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect())
    return LanguageFilter.build(
        {r["lang"]: np.array(r["grams"], dtype=np.int64).view(np.uint64) for r in kept})


def language_of(learned: LanguageFilter, text: str | Column) -> Column:
    """A struct (lang, score) for each whole text."""
    @F.arrow_udf("struct<lang: string, score: double>")
    def decide(texts: pa.Array) -> pa.Array:
        found = [learned.decide(x.as_py()) for x in texts]
        return pa.StructArray.from_arrays(
            [pa.array([x for x, _ in found], pa.string()),
             pa.array([x for _, x in found], pa.float64())], names=["lang", "score"])
    return decide(text)
