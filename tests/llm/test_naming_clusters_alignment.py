"""Exact duplicates, centroid clusters and token alignment against brute force, odd rows included.

All texts are made up for the tests.
"""

import hashlib
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from fundflow.llm.alignment import align_tokens
from fundflow.llm.centroids import _dictionaries, nearest_centroids
from fundflow.llm.jobs import aligned_tokens, clustered_vectors, equal_documents
from fundflow.llm.naming import exact_duplicates
from fundflow.llm.tables import read_table

SCHEMA = "doc_id long, text string, row string, name string, n long, place int"
WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    base = [prose(rng, n) for n in (3, 20, 40, 41, 300)]
    spaced = base[4].replace(" ", "\n\t", 3)
    return [*base, *base[:4], spaced, spaced + " ", base[4][:-1], base[4][:64], base[4][:64] + base[4][:64], "", "", None,
            " ", "\t\n", "<|endoftext|> and </s>", "naïve  café 日本語 🙂🙂", "tab\there  two", "  lead", "x" * 500, "ﬁne ½"]


def saved(spark, tmp_path, name, rows, schema):
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("block_chars", [64, 4096])
def test_exact_duplicates_match_grouping(spark, texts, block_chars):
    rows = [(i, t, "a", "b", 1, 2) for i, t in enumerate(texts)]
    rows += [(None, texts[1], None, None, None, None), (None, "alone", None, None, None, None), (2, texts[2], "a", "b", 1, 2)]
    groups = {}
    for r in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or ""), []).append(r[0])
    lowest = {k: min((i for i in v if i is not None), default=None) for k, v in groups.items()}
    want = [(i, lowest[k], len(v), k) for k, v in groups.items() for i in v]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), block_chars=block_chars).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text) for r in got), key=str) == sorted(want, key=str)
    assert sorted(r.text for r in got if r.kept) == sorted(groups)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_exact_duplicates_keep_a_hot_text_whole(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.col("id").cast("string"))
                                    .otherwise(F.repeat(F.lit("copy "), 30)).alias("text"))
    got = exact_duplicates(docs, block_chars=32).filter("not kept").groupBy("keep_id", "group_size").count().collect()
    assert [tuple(r) for r in got] == [(0, 1000, 999)]


def test_equal_documents_returns_digests(spark, texts, tmp_path):
    root = saved(spark, tmp_path, "documents", [(i, t, "a", "b", 1, 2) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.text_sha256 for r in equal_documents(spark, root).collect()}
    assert got == {i: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()
                   for i, t in enumerate(texts)}


def plain_clusters(vectors, k, rounds, seed):
    starts = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centroids = [vectors[i] for i in starts]
    def assign():
        return {i: min((sum((x - c) ** 2 for x, c in zip(v, centre)), n) for n, centre in enumerate(centroids))
                for i, v in vectors.items()}
    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [vectors[i] for i, (_, c) in found.items() if c == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    return assign(), centroids


def test_clusters_match_plain_k_means(spark, tmp_path):
    rng = random.Random(4)
    points = {i: [rng.gauss(i % 5, 0.4) for _ in range(64)] for i in range(90)}
    points |= {i: points[3] for i in range(90, 130)}
    odd = [(200, None), (201, [1.0] * 63), (202, [float("nan")] * 64), (203, [None] * 64), (204, [math.inf] * 64), (205, [])]
    schema = "vec_id long, embedding array<float>, cluster int, id string"
    rows = [(i, v, 1, "x") for i, v in [*points.items(), *odd]]
    root = saved(spark, tmp_path, "embeddings", rows, schema)
    as_float = dict(read_table(spark, root, "embeddings").select("vec_id", "embedding").collect())
    whole = {i: [math.floor(x * 1024) for x in as_float[i]] for i in points}
    found, centroids = plain_clusters(whole, 8, 10, 3)
    got = clustered_vectors(spark, root).collect()
    assert {r.vec_id: (r.distance, r.cluster) for r in got} == found
    for r in got:
        assert r.cluster_inertia == sum(d for d, c in found.values() if c == r.cluster)
        assert r.inertia == sum(d for d, _ in found.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_clusters_of_few_or_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<bigint>")
    assert [df.count() for df in nearest_centroids(none)] == [0, 0]
    few = spark.createDataFrame([(1, [0, 0]), (1, [0, 0]), (None, [9, 9])], none.schema)
    assigned, centroids = nearest_centroids(few, rounds=2)
    assert assigned.count() == 3 and centroids.count() == 2


def test_dictionaries_give_vectors_back():
    import numpy as np
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-9, 9, (20, 12)), 8, axis=0)
    entries, codes = _dictionaries(vectors)
    assert len(entries) < 12 and max(map(len, entries)) <= len(vectors) // 4
    assert (np.hstack([e[c] for e, c in zip(entries, codes)]) == vectors).all()


def brute_alignment(texts):
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}

    def spans(ids, tokens):
        at, out = 0, []
        for i, token in zip(ids, tokens):
            out.append((at, at + len(token), i))
            at += len(token)
        return out

    found = []
    for text in texts:
        if not text:
            found.append(None)
            continue
        ids = one.encode(" " + text, add_special_tokens=False).ids
        tokens = [bytes(byte_of[c] for c in one.id_to_token(i)) for i in ids]
        pieces = other.encode(text)
        names = [other.id_to_piece(i) for i in pieces]
        data = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in names]
        if not b"".join(tokens) == b"".join(data) == (" " + text).encode():
            found.append(None)
            continue
        a, b = spans(ids, tokens), spans(pieces, data)
        cuts = sorted({x[1] for x in a} & {x[1] for x in b})
        groups = [("".join(",".join(str(x[2]) for x in side if low < x[1] <= high) + sign for side, sign in ((a, "|"), (b, ""))))
                  for low, high in zip([0, *cuts], cuts)]
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        found.append((len(a), len(b), groups, links))
    count = {}
    for x in found:
        for pair in set(x[3]) if x else ():
            count[pair] = count.get(pair, 0) + 1
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    rows = [(x[0], x[1], len(x[2]), len(x[3]), sum(count[p] == best[p[0]] for p in x[3]), sum(count[p] for p in x[3]),
             ";".join(x[2])) if x else (0, 0, 0, 0, 0, 0, "") for x in found]
    links = {}
    for x in found:
        for pair in x[3] if x else ():
            links[pair] = links.get(pair, 0) + 1
    return rows, {pair: (count[pair], links[pair]) for pair in count}


def test_alignment_matches_all_token_pairs(spark, texts, tmp_path):
    texts = [*texts, *[f"{t} amber amber amber" for t in texts if t]]
    rows = [(i, t, "a", "b", 1, 2) for i, t in enumerate(texts)]
    want, pairs = brute_alignment(texts)
    found = align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3))
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups)
           for r in found.documents.collect()}
    assert got == dict(enumerate(want))
    assert {(r.a, r.b): (r.documents, r.links) for r in found.pairs.collect()} == pairs
    digests = {r.doc_id: r.groups_sha256 for r in
               aligned_tokens(spark, saved(spark, tmp_path, "documents", rows, SCHEMA)).collect()}
    assert digests == {i: x[6] and hashlib.sha256(x[6].encode()).hexdigest() for i, x in enumerate(want)}


def test_empty_tables_give_no_rows(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(docs).count() == 0
    aligned = align_tokens(docs)
    assert aligned.documents.count() == 0 and aligned.pairs.count() == 0
