"""How likely active users are to leave, learned from what users with like habits did before.

Users who were active in the last 28 days are described by how long ago that was, and by the number
of days with an event in the last 84. A model is a table of such cells with the share of users who then left. It is learned
28 days before the time that is scored, so it never sees what it predicts. Counting cells takes one
aggregate over any number of users, gives the same model every time, and its probabilities are
shares, so they are calibrated as long as habits keep their meaning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundflow.functions.columns import count_where, days_between, ntz_literal

WINDOW = dt.timedelta(days=28)
HISTORY = dt.timedelta(days=84)
# Days since the last event, and active days, from which each class begins.
RECENCY = (0, 1, 2, 3, 5, 7, 10, 14, 21)
ACTIVE_DAYS = (1, 2, 3, 4, 6, 8, 11, 15, 20, 27, 36)
# How many users the average of a class of active days, or of everyone, counts for in a cell's share.
PRIOR = 20
# One user in so many is not learned from but tells how good the model is.
HELD_OUT = 5


def _class_of(value, starts):
    return F.size(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= value)).cast("int")


def habits(events: DataFrame, at: dt.datetime) -> DataFrame:
    """user_id, recency and active_days (classes) of every user with an event in the 28 days before."""
    recent = events.filter((F.col("event_at") >= ntz_literal(at - HISTORY)) & (F.col("event_at") < ntz_literal(at))
                           & F.col("user_id").isNotNull())
    days = recent.groupBy("user_id", F.to_date("event_at").alias("day")).agg(F.max("event_at").alias("last"))
    return days.groupBy("user_id").agg(F.max("last").alias("last"), F.count(F.lit(1)).alias("days")).filter(
        F.col("last") >= ntz_literal(at - WINDOW)).select(
        "user_id", _class_of(days_between("last", ntz_literal(at)), RECENCY).alias("recency"),
        _class_of(F.col("days"), ACTIVE_DAYS).alias("active_days"))


def with_outcome(users: DataFrame, events: DataFrame, at: dt.datetime) -> DataFrame:
    """users with churned: whether they have no event in the 28 days from a time on."""
    later = events.filter((F.col("event_at") >= ntz_literal(at)) & (F.col("event_at") < ntz_literal(at + WINDOW)))
    later = later.select("user_id").distinct().withColumn("stayed", F.lit(True))
    return users.join(later, "user_id", "left").withColumn("churned", F.col("stayed").isNull()).drop("stayed")


def held_out(user_id: str = "user_id"):
    return F.pmod(F.xxhash64(user_id), F.lit(HELD_OUT)) == 0


def fit(users: DataFrame) -> DataFrame:
    """The model: recency, active_days and churn_probability of every cell, seen or not.

    users has the habits and outcome of the users to learn from. Shares of small cells lean towards that of
    their class of active days, and those of small classes towards the overall one.
    """
    cells = users.groupBy("recency", "active_days").agg(F.count(F.lit(1)).alias("n"),
                                                        count_where(F.col("churned")).alias("gone"))
    grid = users.sparkSession.createDataFrame(
        [(r, a) for r in range(1, len(RECENCY) + 1) for a in range(1, len(ACTIVE_DAYS) + 1)],
        "recency int, active_days int")
    # One row a cell of the grid, so both windows hold a fixed number of rows.
    cells = grid.join(cells, ["recency", "active_days"], "left").na.fill(0, ["n", "gone"])
    everyone, row = Window.partitionBy(), Window.partitionBy("active_days")
    overall = (F.sum("gone").over(everyone) + 1) / (F.sum("n").over(everyone) + 2)
    cells = cells.withColumn("overall", overall)
    cells = cells.withColumn("expected", (F.sum("gone").over(row) + PRIOR * F.col("overall"))
                             / (F.sum("n").over(row) + PRIOR))
    return cells.select("recency", "active_days",
                        ((F.col("gone") + PRIOR * F.col("expected")) / (F.col("n") + PRIOR)).alias("churn_probability"))


def score(users: DataFrame, model: DataFrame) -> DataFrame:
    """users with churn_probability. A model has one row a cell, so it is broadcast."""
    return users.join(F.broadcast(model), ["recency", "active_days"], "left")


def quality(scored: DataFrame) -> DataFrame:
    """One row: users, churned share, mean probability, and how often a churned user scores above one who stayed.

    The last counts ties half, and is NULL unless there are users of both kinds.
    """
    # One row a probability, of which a model has no more than cells.
    cells = scored.groupBy("churn_probability").agg(
        count_where(F.col("churned")).alias("gone"), count_where(~F.col("churned")).alias("stayed"))
    below = Window.orderBy("churn_probability").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("won", F.col("gone") * (F.coalesce(F.sum("stayed").over(below), F.lit(0))
                                                     + F.col("stayed") / 2))
    n, gone = F.sum(F.col("gone") + F.col("stayed")), F.sum("gone")
    return cells.agg(n.alias("users"), F.try_divide(gone, n).alias("churned_share"),
                     F.try_divide(F.sum(F.col("churn_probability") * (F.col("gone") + F.col("stayed"))), n)
                     .alias("mean_probability"),
                     F.try_divide(F.sum("won"), gone * F.sum("stayed")).alias("ranked_right"))
