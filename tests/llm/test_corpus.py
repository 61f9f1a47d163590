"""Corpus operators against brute force, on small rows with odd ones among them.

All texts, addresses and numbers here are made up for the tests.
"""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fundflow.llm.components import connected_components
from fundflow.llm.jobs import packed_sequences
from fundflow.llm.language import language_of, learn_languages
from fundflow.llm.minhash import near_duplicates, signatures
from fundflow.llm.mixing import mix_sources, source_targets, word_count
from fundflow.llm.packing import pack_documents
from fundflow.llm.privacy import joined, sanitise
from fundflow.llm.quantized import Quantiser, _compare, _unit, near_duplicate_vectors
from fundflow.llm.quotes import link_quotes
from fundflow.llm.repeats import remove_repeats
from fundflow.llm.shingles import shingle_sets
from fundflow.llm.topk import top_k
from fundflow.llm.urls import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, id string, plan string"
WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh north ocean".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, blank, NULL and very long texts, and columns named like inner ones."""
    rng = random.Random(5)
    base = [prose(rng, 120) for _ in range(6)]
    near = [re.sub(r"\S+$", f"changed{i}", base[0]) for i in range(5)]
    texts = [*base, base[1], base[1].upper(), *near, "", " \n\t", None, "two words", "two  words", "é" * 300,
             prose(rng, 9000), base[2][100:500] + " x " + base[3][40:600]]
    rows = [(i, t, "xx", f"s{i % 3}" if i % 5 else None, None, 1, "a", "b") for i, t in enumerate(texts)]
    rows += [(3, texts[3], "xx", "s0", None, 1, "a", "b"), (None, base[4], None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reached(ids, links):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_near_duplicates_match_all_pairs(docs, nothing):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = {r.doc_id: shingles(r.text) for r in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = smallest_reached(sets, links)
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (
                len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)
    assert near_duplicates(nothing).count() == 0


def test_signatures_estimate_similarity():
    items = np.random.default_rng(1).integers(0, 2 ** 62, 900).astype(np.uint64)
    for a, b in ((items[:600], items[300:]), (items[:3], items[:3]), (items[:4], items[2:6])):
        found = signatures(np.concatenate((a, b)), np.repeat([0, 1], [len(a), len(b)]), 2, 288)
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        assert abs((found[0] == found[1]).mean() - true) < 0.12


def test_a_column_of_texts_is_cut_into_shingles_at_once():
    rng = random.Random(8)
    texts = [None, "", " \n", "One", "one", " one\ttwo ", "é É", "x" * 40_000 + " y", *(prose(rng, n) for n in range(1, 700)),
             "a b " * 90_000, None]
    column = pa.chunked_array([pa.array(["dropped", *texts[:300]]).slice(1), pa.array(texts[300:])])
    found = [x.tolist() for x in shingle_sets(column, 5)]
    assert [len(x) for x in found] == [len(shingles(t)) for t in texts]
    assert all(x == sorted(set(x)) for x in found)
    names = {}
    for text, own in zip(texts, found):
        assert names.setdefault(frozenset(shingles(text)), own) == own
    assert len({tuple(x) for x in names.values()}) == len(names)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_repeats_match_every_window(docs, nothing):
    rows = docs.collect()
    data = [(r.text or "").encode() for r in rows]
    seen = {}
    for d in data:
        for i in range(len(d) - 199):
            seen[d[i:i + 200]] = seen.get(d[i:i + 200], 0) + 1
    want = []
    for r, d in zip(rows, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = True
        want.append((str(r.doc_id), len(d), bytes(np.frombuffer(d, np.uint8)[~gone])))
    got = remove_repeats(docs).collect()
    assert sorted((str(r.doc_id), r.n_bytes, bytes(r.kept)) for r in got) == sorted(want)
    assert all(sum(x.end - x.start for x in r.removed) == r.n_bytes - len(r.kept) for r in got)
    assert remove_repeats(nothing).count() == 0


def test_language_on_held_out_texts(spark, nothing):
    rng = random.Random(2)
    spoken = {"aa": "ka ro mi ta lu".split(), "bb": "sch ung ein vor zeit".split()}
    rows = [(i, " ".join("".join(rng.choices(spoken[k], k=3)) for _ in range(30)), k)
            for i in range(120) for k in spoken] + [(900, None, "aa"), (901, "words", None)]
    data = spark.createDataFrame(rows, "n long, text string, lang string")
    learned = learn_languages(data.filter("n < 60 or n >= 900"))
    got = data.filter("n between 60 and 899").select("lang", language_of(learned, "text").alias("x")).collect()
    assert learned.languages == ["aa", "bb"] and all(r.lang == r.x.lang and 0 < r.x.score <= 1 for r in got)
    odd = spark.createDataFrame([(None,), ("",), ("12 + 3",)], "text string")
    assert {tuple(r.x) for r in odd.select(language_of(learned, "text").alias("x")).collect()} == {("und", 0.0)}
    assert learn_languages(nothing).decide("some text") == ("und", 0.0)


def test_copies_of_a_text_do_not_change_its_language(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("abcdefghij ", k=40)) for _ in range(60)]
    once, often = (learn_languages(spark.createDataFrame([(t, "aa") for t in x], "text string, lang string"))
                   for x in (texts, texts + texts[:1] * 900))
    assert np.array_equal(once.cells, often.cells)


def test_targets_match_sharing_in_rounds(spark):
    rng = random.Random(4)
    weights, share, repeats = (3, 1, 2), 1.5, 2
    for n in (1, 3, 17):
        sizes = [rng.choice([0, rng.randrange(1, 900), 40_000]) for _ in range(n)]
        names = [f"s{i:02d}" for i in range(n - 1)] + [None]
        target, free, left = [0.0] * n, set(range(n)), share * sum(sizes)
        while free:
            part = left / sum(weights[i % 3] for i in free)
            over = {i for i in free if part * weights[i % 3] > repeats * sizes[i]}
            for i in over or free:
                target[i] = repeats * sizes[i] if over else part * weights[i % 3]
            left -= sum(target[i] for i in over)
            free = free - over if over else set()
        got = source_targets(spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long"),
                             weights, share, repeats).collect()
        assert {r.source: r.target for r in got} == pytest.approx(dict(zip(names, target)))


def test_mix_meets_targets_and_repeats_itself(docs, nothing):
    got = mix_sources(docs, word_count("text")).select("source", "doc_id", "mix.*").collect()
    again = mix_sources(docs.repartition(7), word_count("text")).select("source", "doc_id", "mix.*").collect()
    assert sorted(map(str, got)) == sorted(map(str, again)) and len(got) == docs.count()
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1
        assert all(0 <= r.copies <= 2 for r in own)
    assert mix_sources(nothing, word_count("text")).count() == 0


def spans_of(text):
    found = []
    patterns = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
                ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), ("card", r"[0-9]([\x20-]?[0-9])+"),
                ("phone", r"\+[0-9][\x20().0-9-]+[0-9]")]
    for rank, (kind, pattern) in enumerate(patterns):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            twice = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
            if (kind == "ip" and max(map(int, m[0].split("."))) > 255
                    or kind == "phone" and not 9 <= len(digits) <= 15
                    or kind == "card" and (not 12 <= len(digits) <= 19 or sum(x - 9 * (x > 9) for x in twice) % 10)):
                continue
            found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x[2] for x in sorted(found))


def test_personal_data_matches_plain_search(spark, nothing):
    rng = random.Random(9)
    parts = ["a.b_c@d-e.fr", "a@b.c_x@d.e", "@", "+49 (30) 123-45.67", "4111 1111 1111 1111", "10.0.0.255",
             "1.2.3.256", "001.2.3.4.5", ".", "-", " ", "é😀", "_", "7", "+", "x", "5500-0000-0000-0004"]
    texts = ["".join(rng.choices(parts, k=12)) for _ in range(300)] + [None, "", "1 " * 20_000, "a" * 50_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "n long, text string")
    got = sanitise(rows).select("n", "text", joined("privacy.spans").alias("spans"), "privacy").collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.spans == spans_of(r.text)
        assert r.spans or r.privacy.text == r.text
    assert sanitise(nothing).count() == 0


def test_words_that_disclose_a_value_are_generalised(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 20)) for i in range(200)]
    rows += [(200 + i, f"{prose(rng, 8)} Zephyrine wrote from zeph@example.org to us") for i in range(8)]
    got = {r.n: r.privacy for r in sanitise(spark.createDataFrame(rows, "n long, text string")).collect()}
    assert all("Zephyrine" not in got[i].text and "[TERM]" in got[i].text and "[EMAIL]" in got[i].text
               for i in range(200, 208))
    assert all(got[i].text == rows[i][1] for i in range(200))


def test_words_that_disclose_a_value_seen_once_are_generalised(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 20)) for i in range(200)]
    rows.append((200, f"{prose(rng, 8)} Zephyrine: zeph@example.org or +49 30 1234567"))
    got = {r.n: r.privacy for r in sanitise(spark.createDataFrame(rows, "n long, text string")).collect()}
    assert "[TERM]: [EMAIL]" in got[200].text and "amber" not in {x.value for x in got[200].terms}
    assert all(got[i].text == rows[i][1] for i in range(200))


def test_copies_do_not_hide_disclosing_words(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 20)) for i in range(200)]
    rows += [(200 + i, f"{prose(rng, 8)} Zephyrine wrote from zeph@example.org to us") for i in range(6)]
    rows += [(300 + i, rows[200][1]) for i in range(1000)]
    got = sanitise(spark.createDataFrame(rows, "n long, text string")).filter("n >= 200").collect()
    assert len(got) == 1006 and all("Zephyrine" not in r.privacy.text for r in got)


def test_harmless_words_stay(spark):
    # Made-up texts: every document has words of its own, and some a contact that nobody shares.
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))
    rows = [(i, " ".join([word() for _ in range(30)] + [f"+49 30 {1000000 + i}", "q.r@example.org"][:i % 3])) for i in range(300)]
    changed = [word() for _ in range(40)]
    rows += [(300 + i, " ".join([*changed[:i], word(), *changed[i + 1:], "+49 40 7654321"])) for i in range(20)]
    got = sanitise(spark.createDataFrame(rows, "n long, text string"))
    assert got.filter(F.size("privacy.spans") > 0).count() == 220
    assert got.agg(F.sum(F.size("privacy.terms"))).first()[0] == 0


def test_a_text_with_many_addresses_ends_soon(spark):
    many = " ".join(f"word{i % 90} a{i}@b.example.org" for i in range(50_000))
    started = time.monotonic()
    row = sanitise(spark.createDataFrame([(many,)], "text string")).select(
        F.size("privacy.spans"), "privacy.text").first()
    assert row[0] == 50_000 and row[1] == re.sub(r"a[0-9]+@b.example.org", "[EMAIL]", many)
    assert time.monotonic() - started < 60


def test_packing_is_whole_and_keeps_conflicts_apart(docs, nothing):
    rows = {(r.doc_id, r.text): r for r in docs.collect()}
    packed = pack_documents(docs, capacity=300).collect()
    assert all(0 < r.size <= 300 and r.size == sum(p.size for p in r.pieces) for r in packed)
    words = sorted(w for r in packed for w in r.text.split())
    assert words == sorted(w for r in docs.collect() for w in (r.text or "").split())
    for r in packed:
        sources = [p.source for p in r.pieces if p.source is not None]
        assert len(sources) == len(set(sources))
        assert len(r.doc_ids) == len({t for d in r.doc_ids for i, t in rows if i == d})
    assert pack_documents(nothing).count() == 0


def test_packed_sequences_keep_near_duplicates_apart(spark, tmp_path):
    rng = random.Random(12)
    base = prose(rng, 60)
    rows = [(i, re.sub(r"\S+$", f"changed{i}", base), f"s{i}") for i in range(8)]
    rows += [(10 + i, prose(rng, 60), f"t{i}") for i in range(8)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    packed = packed_sequences(spark, str(tmp_path)).collect()
    assert sorted(d for r in packed for d in r.doc_ids) == [r[0] for r in rows]
    assert all(sum(d < 8 for d in r.doc_ids) <= 1 for r in packed)


def test_urls_match_the_longest_rule(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/")]
    urls = ["http://www.Example.com/en/1?x", "https://a.example.com/en/", "http://example.com", "x://b.net/es/a#c",
            "http://notexample.com/en/x", "http://net/es/", None, "", "no address", "http://", "http:///en/", "a://b://c/d"]
    pages = spark.createDataFrame([(u, "x", "y") for u in urls * 2], "url string, host string, rule string")
    for r in judge_urls(pages, rules).collect():
        rest = r.url.split("://", 1)[1] if "://" in (r.url or "") else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        fits = [(len(h + p), h + p, v) for v, h, p in rules
                if (host.lower() == h or host.lower().endswith("." + h)) and path.startswith(p)]
        assert tuple(r.judged) == (host.lower(), path, *(max(fits)[1:] if fits else (None, "allow")))
    assert judge_urls(pages.limit(0), rules).count() == 0
    whole = sorted((r.judged.verdict, str(r.judged.rule)) for r in judge_urls(pages, rules).collect())
    for i, column in enumerate(("verdict", "rule")):
        alone = judge_urls(pages, rules).select(f"judged.{column}")
        assert sorted(str(r[0]) for r in alone.collect()) == sorted(x[i] for x in whole)
    counts = dict(judge_urls(pages, rules).groupBy("judged.verdict").count().collect())
    blocked = judge_urls(pages, rules).filter("judged.verdict = 'block'").count()
    assert counts.get("block", 0) == blocked == sum(x[0] == "block" for x in whole)
    assert {r.judged.verdict for r in judge_urls(pages, []).collect()} == {"allow"}


def test_top_k_matches_all_scores(spark):
    rng = random.Random(8)
    rows = [(i, [rng.randrange(-9, 9) for _ in range(7)]) for i in range(60)] + [(70 + i, [3] * 7) for i in range(30)]
    rows += [(200, []), (201, [5])]
    data = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_k(data.filter("vec_id % 10 = 0"), data, 6).collect()
    want = []
    for q, v in rows:
        if q % 10 == 0:
            best = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows if i != q)[:6]
            want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert top_k(data.limit(0), data).count() == top_k(data, data.limit(0)).count() == 0


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(40, 16))
    rows = [(i, (base[i % 40] + rng.normal(size=16) * 0.1 * (i // 40)).tolist(), int(i % 40 % 3)) for i in range(160)]
    rows += [(500, rows[0][1], 0), (501, [0.0] * 16, 0), (502, None, 0), (503, [float("nan")] * 16, 0),
             (504, rows[1][1], None), (505, [None] * 16, 1)]
    got = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows if i <= 500}
    labels = {i: x for i, _, x in rows}
    links = [(a, b) for a in unit for b in unit if a < b and labels[a] == labels[b] and unit[a] @ unit[b] >= 0.93]
    counts = {i: sum(i in pair for pair in links) for i in labels}
    assert len(got) == len(rows) and all(r.n_links <= counts[r.vec_id] for r in got)
    assert sum(r.n_links for r in got) >= 0.9 * sum(counts.values())
    assert all((r.vec_id == r.component_id) == r.kept for r in got)
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(empty).count() == 0


def test_coarsely_coded_vectors_keep_all_links():
    rng = np.random.default_rng(6)
    index = Quantiser.fit(_unit(rng.normal(size=(20, 16))), 1)
    rows = _unit(np.repeat(rng.normal(size=(60, 16)), 3, axis=0) + rng.normal(size=(180, 16)) * 0.15)
    own, near, codes = index.encode(rows)
    table = pa.table({"rep": np.arange(180), "copies": np.ones(180, np.int64), "vector": rows.tolist(),
                      "list": own, "probes": near.tolist(), "codes": [x.tobytes() for x in codes]})
    nodes, links, _ = _compare(index, 0, table, table, 16, 0.93)
    want = (rows @ rows.T >= 0.93).sum(axis=1) - 1
    assert want.sum() > 100 and dict(zip(nodes, links)) == {i: n for i, n in enumerate(want) if n}


def test_quotes_rebuild_conversations(spark):
    rows = [(1, "Shall we meet?\nOn Monday?"), (9, "> Shall we meet?\n> On Monday?\nYes, at noon."),
            (4, "> > Shall we meet?\n> > On Monday?\n> Yes,  at NOON.\nFine."), (5, "> On Monday?\nRather Tuesday."),
            (6, "> nobody wrote this\nHello"), (7, None), (8, ""), (10, "> pong\nping"), (11, "> ping\npong")]
    got = {r.message_id: r.reply for r in link_quotes(
        spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: (r.parent_id, r.conversation_id, r.depth) for i, r in got.items()} == {
        1: (None, 1, 0), 9: (1, 1, 1), 4: (9, 1, 2), 5: (None, 5, 0) if got[5].parent_id is None else (1, 1, 1),
        6: (None, 6, 0), 7: (None, 7, 0), 8: (None, 8, 0), 10: (None, 10, 0), 11: (None, 11, 0)}
    assert got[5].parent_id == 1 and got[4].text == "Fine." and got[7].text is None


def test_partial_and_wrapped_quotes_find_their_message(spark):
    # Made-up messages. Message 1 shares its greeting with 2, which is the one quoted.
    rows = [(1, "Hello all.\nThe build is red."), (2, "Hello all.\nThe release is late. Who can help with the notes?\nThanks."),
            (3, "> [...]\n> The build is red.\nI will look."), (4, "> Hello all.\n> The release is\n> late. Who can help with\n> the notes?\nI can."),
            (5, "> Bob wrote:\n> I can.\nGreat.")]
    got = {r.message_id: r.reply for r in link_quotes(
        spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert {i: r.parent_id for i, r in got.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: 4}
    assert (got[5].conversation_id, got[5].depth) == (2, 2)


def test_pipeline_keeps_clean_documents(spark, docs, nothing, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and all(r.size <= 2048 for r in packed)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, nothing, str(tmp_path))
        assert out.count() == 0 and (name == "pack" or out.columns == docs.columns)
    languages = corpus_pipeline.identify_language(spark, docs, "")
    assert languages.count() == docs.filter(F.length(F.regexp_replace("text", r"\s", "")) > 0).count()


def test_pipeline_keeps_texts_when_no_language_is_known(spark, docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_language(spark, unlabelled, "").count() == docs.count()


def test_one_url_with_many_labels_is_judged(spark):
    url = "http://" + "a." * 8000 + "example.com/en/x"
    found = judge_urls(spark.createDataFrame([(url,)], "url string"), [("block", "example.com", "/en/")])
    assert found.select("judged.verdict", "judged.rule").collect() == [("block", "example.com/en/")]
