"""Conversations from messages that quote each other, with Spark's own functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.tables import stored

QUOTE_MARKS = r"^[\x20\t]*((?:>[\x20\t]?)+)"


def _lines(text: Column) -> Column:
    """Each line as a struct of its quote level and what follows the quote marks."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, QUOTE_MARKS, 1), r"[^>]", "")).alias("level"),
        F.regexp_replace(line, QUOTE_MARKS, "").alias("body")))


def _at_level(lines: Column, level: int) -> Column:
    return F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["body"])


def _normal(passage: Column) -> Column:
    """Lower case, with all white space as single blanks; NULL if nothing is left."""
    text = F.trim(F.regexp_replace(F.lower(F.array_join(passage, " ")), r"\s+", " "))
    return F.when(text != "", text)


def _pieces(lines: Column) -> Column:
    """The different normalised lines and sentences of a passage. Sentences outlast wrapped lines."""
    whole = F.regexp_replace(F.lower(F.array_join(lines, " ")), r"\s+", " ")
    pieces = F.transform(F.concat(lines, F.split(whole, r"(?<=[.!?]) ")), lambda x: _normal(F.array(x)))
    return F.array_distinct(F.filter(pieces, lambda x: x.isNotNull()))


def link_quotes(messages: DataFrame, id_col: str = "message_id", thread_col: str | None = None,
                text_col: str = "text") -> DataFrame:
    """messages with ``reply``: parent_id, conversation_id, depth and the text without quotes.

    Lines that start with ">" are quotes; each further ">" is one level deeper. The first level is
    what the parent wrote, the second what the parent quoted. Normalised passages are hashed and
    joined to what messages (of the same thread, if thread_col is given) wrote themselves:
    preferably to one that wrote the first level in answer to the second, then to one that wrote
    exactly the first level, then to the one that wrote most of its lines and sentences. A line
    counts for the smallest id that wrote it, and the smallest id wins among equals, so a passage
    that many messages share still gives each reply one parent.

    A conversation is named by the id of its first message, and (conversation_id, depth, id) is its
    reply order. A message without quotes, or whose quotes nobody wrote, starts a conversation, as
    does one whose parents lead back to itself. Ids must be unique; a NULL id has no parent and is
    no parent. A NULL text stays NULL, blank ones quote nothing.
    """
    text, thread = F.col(text_col), F.col(thread_col) if thread_col else F.lit(0)
    parsed = messages.select(F.col(id_col).alias("id"), F.coalesce(thread.cast("string"), F.lit("")).alias("thread"),
                             _lines(text).alias("lines")).filter("id is not null")
    parsed = parsed.select("id", "thread", *[_at_level("lines", i).alias(f"level{i}") for i in range(3)])
    own, first, second = (_normal(F.col(f"level{i}")) for i in range(3))

    def keys(passage: Column, answered: Column, lines: Column) -> Column:
        pieces = F.transform(_pieces(lines), lambda x: F.struct(F.lit(2).alias("rank"), F.xxhash64(x).alias("key")))
        return F.when(passage.isNotNull(), F.concat(F.array(
            F.struct(F.lit(0).alias("rank"), F.xxhash64(passage, answered).alias("key")),
            F.struct(F.lit(1).alias("rank"), F.xxhash64(passage).alias("key"))), pieces))

    written = (parsed.select("id", "thread", F.explode(keys(own, first, F.col("level0"))).alias("k"))
               .groupBy("thread", "k.rank", "k.key").agg(F.min("id").alias("parent")))
    quoted = parsed.select("id", "thread", F.explode(keys(first, second, F.col("level1"))).alias("k")).select(
        "id", "thread", "k.*")
    votes = (quoted.join(written, ["thread", "rank", "key"]).filter("parent <> id")
             .groupBy("id", "rank", "parent").agg(F.count(F.lit(1)).alias("votes")))
    parents = votes.groupBy("id").agg(F.min_by("parent", F.struct("rank", -F.col("votes"), "parent")).alias("parent"))
    placed = _roots(stored(parents, "parents")).select(F.struct("*").alias("__placed"))

    unquoted = F.trim(F.array_join(_at_level(_lines(text), 0), "\n"))
    return (messages.join(placed, F.col(id_col) == F.col("__placed.id"), "left")
            .select(*[messages[c] for c in messages.columns], F.struct(
                F.col("__placed.parent").alias("parent_id"),
                F.coalesce("__placed.root", id_col).alias("conversation_id"),
                F.coalesce("__placed.depth", F.lit(0)).alias("depth"),
                F.when(text.isNotNull(), unquoted).alias("text")).alias("reply")))


def _roots(parents: DataFrame) -> DataFrame:
    """(id, parent, root, depth) of every message with a parent, by doubling the steps taken.

    Messages whose parents lead into a circle are left out.
    """
    ahead = parents.select("id", "parent", F.col("parent").alias("root"), F.lit(1).alias("depth"))
    done, left = None, None
    while True:
        nexts = ahead.select(F.col("id").alias("at"), F.col("root").alias("beyond"), F.col("depth").alias("more"))
        if done is not None:
            nexts = nexts.union(done.select("id", "root", "depth"))
        step = stored(ahead.join(nexts, F.col("root") == F.col("at"), "left"), "roots")
        ended = step.filter("at is null").select("id", "parent", "root", "depth")
        done = ended if done is None else done.union(ended)
        ahead = step.filter("at is not null").select(
            "id", "parent", F.col("beyond").alias("root"), (F.col("depth") + F.col("more")).alias("depth"))
        now = ahead.count()
        if now == 0 or now == left:
            return done
        left = now
