"""Corpus jobs over a folder of tables: one function (spark, root) for each operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.alignment import align_tokens
from fundflow.llm.centroids import nearest_centroids
from fundflow.llm.language import language_of, learn_languages
from fundflow.llm.minhash import near_duplicates
from fundflow.llm.mixing import mix_sources, word_count
from fundflow.llm.naming import exact_duplicates
from fundflow.llm.packing import pack_documents
from fundflow.llm.privacy import PATTERNS, joined, sanitise
from fundflow.llm.quantized import near_duplicate_vectors
from fundflow.llm.repeats import remove_repeats
from fundflow.llm.tables import read_table, stored
from fundflow.llm.topk import top_k
from fundflow.llm.urls import judge_urls
from fundflow.llm.vectors import is_finite

# Every so many vectors, one is a query.
QUERY_EVERY = 20
# (verdict, host, start of the path); the longest that fits a URL decides.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest integer inner product for every 20th vector."""
    vectors = read_table(spark, root, "embeddings").filter(is_finite("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, 20)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data or words that disclose it, and its clean text."""
    found = sanitise(read_table(spark, root, "documents"))
    base, counts = F.col("privacy.spans"), []
    for rank, kind in enumerate(PATTERNS):
        counts.append(_count_rank(rank).alias(f"n_{kind}"))
    return found.select(
        "doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat(base, F.col("privacy.terms")))).alias("spans"),
        F.col("privacy.text").alias("clean_text"))


def _count_rank(rank: int):
    return F.size(F.filter("privacy.spans", lambda x: x["rank"] == rank)).cast("long")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 words, near-duplicates kept apart."""
    docs = read_table(spark, root, "documents")
    # Only documents with near-duplicates have a cluster to keep apart.
    copies = stored(near_duplicates(docs).filter(~F.col("kept")).select(
        F.col("doc_id").alias("id"), F.col("component_id").alias("cluster")).distinct(), "copies")
    clusters = copies.union(copies.select("cluster", "cluster").distinct())
    return pack_documents(docs, clusters=clusters)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    learned = learn_languages(docs.filter(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        language_of(learned, "text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"), URL_RULES).select(
        "page_id", "judged.*")


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with at least 75 % of their five-word shingles in common."""
    return near_duplicates(read_table(spark, root, "documents"))


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equally labelled vectors with a cosine of at least 0.93."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    docs = read_table(spark, root, "documents")
    return mix_sources(docs, word_count("text")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 200-byte passages that occur more than once."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return remove_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in every document."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    aligned = align_tokens(read_table(spark, root, "documents"), returned=digest).documents
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.col("groups").alias("groups_sha256"))


def equal_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that differ in white space at most, and which one of each stays."""
    found = exact_duplicates(read_table(spark, root, "documents"), returned=lambda text: F.sha2(text, 256))
    return found.withColumnRenamed("text", "text_sha256")


def clustered_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of all vectors of 64 components, after ten rounds in exact arithmetic."""
    vectors = read_table(spark, root, "embeddings").filter(is_finite("embedding") & (F.size("embedding") == 64)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    assigned, centroids = nearest_centroids(vectors, clusters=8, rounds=10, seed=3)
    assigned = stored(assigned, "clusters")
    # A row a cluster, so eight at most.
    spread = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = F.lit(assigned.agg(F.sum("distance")).first()[0]).cast("long")
    described = spread.join(centroids, "cluster").select(
        "cluster", "cluster_inertia", total.alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
