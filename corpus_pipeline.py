"""A training corpus from raw documents: identify languages, drop near-duplicates, remove personal
data, mix the sources and pack the result into sequences.

Each stage is a function (spark, docs, root) that gets what the stage before it kept. ``run``
applies them all to the documents table under root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.language import language_of, learn_languages
from fundflow.llm.minhash import near_duplicates
from fundflow.llm.mixing import mix_sources, word_count
from fundflow.llm.packing import pack_documents
from fundflow.llm.privacy import sanitise
from fundflow.llm.tables import read_table, stored

# A text whose language holds fewer of its n-grams is in none of the languages known.
LEAST_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sets lang to the language found, and drops texts without letters or in no known language.

    Without any labelled text no language is known, and all rows stay as they are.
    """
    learned = learn_languages(docs)
    if not learned.languages:
        return docs
    found = docs.withColumn("__found", language_of(learned, "text"))
    known = found.filter((F.col("__found.lang") != "und") & (F.col("__found.score") >= LEAST_SCORE))
    return known.withColumn("lang", F.col("__found.lang")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of each group. Rows without an id are kept."""
    dropped = near_duplicates(docs).filter(~F.col("kept")).select("doc_id").distinct()
    left = docs.join(stored(dropped, "dropped"), "doc_id", "left_anti").select(*docs.columns)
    return left.filter("doc_id is not null").dropDuplicates(["doc_id"]).union(left.filter("doc_id is null"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data, and words that disclose it, by their kind in brackets."""
    clean = sanitise(docs).withColumn("text", F.col("privacy.text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats or leaves out documents, so that each source meets its share of the corpus."""
    mixed = mix_sources(docs, word_count("text"))
    copies = F.array_repeat(F.lit(0), F.col("mix.copies").cast("int"))
    return mixed.withColumn("__copy", F.explode(copies)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs all documents into sequences of at most 2048 words."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", remove_personal_data),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under root, each written before the next one reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, root)
