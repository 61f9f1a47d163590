"""Finding personal data, and the words that give it away, with Spark's own functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.tables import stored

# What each kind looks like. Possessive repeats and look-behinds only keep the search linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
# What every valid match of the kind holds: a quick look that spares most texts the full search.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"(?:[0-9][\x20-]?){11}[0-9]", "phone": r"\+[0-9]"}
TERM = r"\p{L}{3,}+"
# A term discloses a value if, in a text with the term, at most so many bits stay open about whether
# the value is there too. PRIOR texts with the term but not the value are assumed beyond those seen.
OPEN_BITS = 0.4
PRIOR = 0.5
# Texts that have over this share of their words in common are copies of one text.
COPIED = 0.5
# Letters by which a word and a name in an e-mail address are taken for the same.
NAME_LETTERS = 4

# Array places and characters that are worked on together, which keeps long texts near linear.
BLOCK = 256
CHUNK = 4096

SPAN = "struct<start: int, rank: int, end: int, value: string>"


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value worked out once however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """What combine makes of 0 and all values before each place."""
    def run(values: Column, start: Column) -> Column:
        return F.aggregate(values, F.array(start), lambda done, x: F.concat(
            done, F.array(combine(F.element_at(done, -1), x))))

    def joined_blocks(blocks: Column) -> Column:
        starts = run(F.transform(blocks, lambda x: F.aggregate(x, F.lit(0), combine)), F.lit(0))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(blocks)), lambda block, start: F.slice(
            run(block, start), 1, F.size(block))))

    return _with(values, lambda all_: _with(
        F.transform(F.sequence(F.lit(0), F.size(all_), F.lit(BLOCK)), lambda i: F.slice(all_, i + 1, BLOCK)),
        joined_blocks))


def matches(text: Column, pattern: str, rank: int) -> Column:
    """Leftmost non-overlapping matches as spans, in code points, end exclusive."""
    pattern = F.lit(pattern)
    # The text after the last match has no value.
    pairs = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1),
                       lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))

    def placed(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda x: x["gap"] + F.coalesce(F.length(x["value"]), F.lit(0)))
        return F.zip_with(pairs, _running(lengths, lambda a, b: a + b), lambda x, at: F.struct(
            (at + x["gap"]).alias("start"), F.lit(rank).alias("rank"),
            (at + x["gap"] + F.length(x["value"])).alias("end"), x["value"].alias("value")))

    return F.filter(_with(pairs, placed), lambda x: x["value"].isNotNull())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def worth(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * F.when(i % 2 == 1, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)
    singles = F.transform(F.sequence(F.lit(1), F.length(digits)),
                          lambda i: F.substr(F.reverse(digits), i, F.lit(1)))
    return F.aggregate(F.transform(singles, worth), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        part = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _checked(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda x: _valid(kind, x["value"]))


def personal_spans(text: Column) -> Column:
    """All e-mail addresses, IPv4 addresses, card and phone numbers of a text, by start and kind.

    Matches that fail their check (address parts over 255, Luhn, number of digits) are dropped.
    """
    text = F.coalesce(text, F.lit(""))
    found = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        spans = _checked(kind, matches(text, pattern, rank))
        found.append(F.when(text.rlike(SIGNS[kind]), spans).otherwise(
            F.array().cast(f"array<{SPAN}>")))
    return F.array_sort(F.concat(*found))


def joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(kinds, x["rank"]), x["start"], x["end"])), ",")


def masked(text: Column, spans: Column, blank: bool = False) -> Column:
    """The text with each span replaced by its kind in brackets, or by as many blanks.

    Spans are sorted by start. Overlapping ones become one, named for the first.
    """
    kinds = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def apart(spans: Column) -> Column:
        reached = _running(F.transform(spans, lambda x: x["end"]), lambda a, b: F.greatest(a, b))
        return F.filter(F.zip_with(spans, reached, lambda x, to: F.struct(
            F.greatest(x["start"], to).alias("start"), x["end"].alias("end"),
            F.when(x["start"] >= to, F.get(kinds, x["rank"])).otherwise("").alias("name"))),
            lambda x: x["start"] < x["end"])

    def replaced(chunk: Column, first: Column, spans: Column) -> Column:
        def step(done: Column, span: Column) -> Column:
            start, end = F.greatest(span["start"] - first, F.lit(0)), F.least(span["end"] - first, F.lit(CHUNK))
            name = F.repeat(F.lit(" "), end - start) if blank else F.when(
                span["start"] >= first, span["name"]).otherwise("")
            return F.struct(end.alias("at"), F.concat(
                done["text"], F.substr(chunk, done["at"] + 1, start - done["at"]), name).alias("text"))
        inside = F.filter(spans, lambda x: (x["end"] > first) & (x["start"] < first + CHUNK))
        return F.aggregate(inside, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), step,
                           lambda done: F.concat(done["text"], F.substr(chunk, done["at"] + 1, F.lit(CHUNK))))

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    whole = _with(apart(spans), lambda spans: F.array_join(
        F.transform(chunks, lambda chunk, i: replaced(chunk, i * CHUNK, spans)), ""))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _value_key(span: Column) -> Column:
    """One key for all spellings of a value."""
    value = F.lower(span["value"])
    plain = F.when(span["rank"] == KINDS.index("ip"), F.regexp_replace(value, r"(?<![0-9])0++(?=[0-9])", "")).when(
        span["rank"].isin(KINDS.index("card"), KINDS.index("phone")), _digits(value)).otherwise(value)
    return F.xxhash64(span["rank"], plain)


def _names(span: Column) -> Column:
    """How the names in an e-mail address begin."""
    words = F.regexp_extract_all(F.substring_index(F.lower(span["value"]), "@", 1),
                                 F.lit(rf"\p{{L}}{{{NAME_LETTERS},}}+"), F.lit(0))
    return F.when(span["rank"] == KINDS.index("email"), F.transform(words, _beginning)).otherwise(
        F.array().cast("array<string>"))


def _beginning(word: Column) -> Column:
    return F.substring(word, 1, NAME_LETTERS)


def find_personal_data(texts: DataFrame, open_bits: float = OPEN_BITS, prior: float = PRIOR) -> DataFrame:
    """(content, spans, terms) of each different text with personal data.

    texts has a text column without NULLs; content is the text's hash. spans are the personal data,
    terms the words outside them that give a value of this text away.

    If n(term) different texts hold a term and n(both) of them a value too, a text with the term
    leaves -log2(n(both) / (n(term) + prior)) bits open about the value. The term discloses the value
    if these are at most open_bits, at any size of the corpus. One text is too few to show this, and
    so are copies of one text with small changes, as there every rare word goes with the value.
    Then only words that begin like a name in the e-mail address are judged. For these the
    address itself counts as one more text with both.
    """
    text = F.col("text")
    found = texts.select("text", personal_spans(text).alias("spans")).filter(F.size("spans") > 0)
    words = matches(masked(text, F.col("spans"), blank=True), TERM, KINDS.index("term"))
    holders = stored(found.select(
        F.xxhash64("text").alias("content"), "spans",
        F.transform(words, lambda x: F.struct(F.xxhash64(F.lower(x["value"])).alias("term"), x.alias("span"))).alias("words"))
        .dropDuplicates(["content"]), "holders")

    # Values found in the same texts have the same scores, so they are judged as one.
    values = holders.select("content", F.explode("spans").alias("span")).select(
        "content", _value_key(F.col("span")).alias("value"), _names(F.col("span")).alias("names")).distinct()
    alike = stored(values.groupBy("value").agg(
        F.bit_xor(F.xxhash64("content")).alias("entity"), F.count(F.lit(1)).alias("n_value"),
        F.first("names").alias("names")), "values")
    within = stored(values.select("content", "value").join(alike, "value")
                    .select("content", "entity", "n_value").distinct(), "within")
    used = holders.select("content", F.explode("words").alias("word")).select(
        "content", "word.term", _beginning(F.lower("word.span.value")).alias("beginning")).distinct()
    both = stored(within.join(used, "content").groupBy("entity", "n_value", "term").agg(
        F.count(F.lit(1)).alias("n_both"), F.first("beginning").alias("beginning")), "both")
    in_common = F.when(F.col("n_both") >= 0.9 * F.col("n_value"), F.col("n_both")).otherwise(0)
    varied = both.groupBy("entity").agg((F.sum(in_common) <= COPIED * F.sum("n_both")).alias("varied"))

    # Counting hashes of words keeps this, the one pass over all words, small.
    keys = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), lambda x: F.xxhash64(F.lower(x))))
    everywhere = texts.distinct().select(F.explode(keys).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_term"))

    def discloses(more: int) -> Column:
        return -F.log2((F.col("n_both") + more) / (F.greatest("n_term", "n_both") + more + prior)) <= open_bits

    names = alike.select("entity", F.explode("names").alias("beginning")).distinct().withColumn("named", F.lit(True))
    telling = stored(both.join(everywhere, "term").filter(discloses(1))
                     .join(names, ["entity", "beginning"], "left").join(varied, "entity")
                     .filter((F.col("varied") & discloses(0)) | F.col("named")).select("entity", "term"), "telling")
    hidden = within.join(telling, "entity").select("content", "term").distinct()
    terms = (holders.select("content", F.explode("words").alias("word")).select("content", "word.*")
             .join(hidden, ["content", "term"]).groupBy("content").agg(F.array_sort(F.collect_list("span")).alias("terms")))
    return holders.select("content", "spans").join(terms, "content", "left").select(
        "content", "spans", F.coalesce("terms", F.array().cast(f"array<{SPAN}>")).alias("terms"))


def sanitise(docs: DataFrame, text_col: str = "text", open_bits: float = OPEN_BITS,
             prior: float = PRIOR) -> DataFrame:
    """docs with ``privacy``, a struct of spans (personal data), terms (disclosing words) and text.

    A term is only a finding in texts that hold a value it discloses, and outside all values. The
    new text has every finding replaced by its kind in brackets: a number or address is removed, a
    disclosing word generalised to "[TERM]". A NULL text has no findings and stays NULL. Texts
    without personal data are left as they are. Repeated rows are treated alike.
    """
    text = F.col(text_col)
    found = stored(find_personal_data(docs.filter(text.isNotNull()).select(text.alias("text")), open_bits, prior),
                   "personal_data").select(F.struct("*").alias("__found"))
    # Most texts show no sign of personal data and stay where they are.
    sign = F.coalesce(text.rlike("|".join(SIGNS.values())), F.lit(False))
    none = F.array().cast(f"array<{SPAN}>")
    holding = docs.filter(sign).join(found, F.xxhash64(text) == F.col("__found.content"), "left").select(
        *[docs[c] for c in docs.columns], F.coalesce("__found.spans", none).alias("__spans"),
        F.coalesce("__found.terms", none).alias("__terms"))
    marked = holding.union(docs.filter(~sign).select("*", none.alias("__spans"), none.alias("__terms")))
    every = F.array_sort(F.concat("__spans", "__terms"))
    return marked.select(*docs.columns, F.struct(
        F.col("__spans").alias("spans"), F.col("__terms").alias("terms"),
        masked(text, every).alias("text")).alias("privacy"))
