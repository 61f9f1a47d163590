"""Searching all run logs for phrases by a stored index, which tells the logs that may hold them.

The index lists the runs in whose log each piece of up to three characters occurs, in lower case. A log
can only hold a phrase if it holds all of its pieces, so only such logs are read. Logs and index are
dealt to shelves, files of their own, by run and by piece; a search opens the shelves that it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.operators.runs import LOG_LINES_SQL, log_lines
from fundflow.sources.stored import StoredTable
from fundflow.sources.workspace import join_path

SHELVES = 16
LONGEST_PIECE = 3


def _pieces(text: Column, length: int) -> Column:
    """All runs of so many characters, overlapping ones too."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1))


def _shelf(key: str) -> Column:
    return F.pmod(F.crc32(F.col(key)), F.lit(SHELVES)).cast("int").alias("shelf")


class LogIndex:
    """The stored logs and their index under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.logs = StoredTable(spark, join_path(root, "logs"), "run_id string, log_text string, shelf int", "shelf")
        self.index = StoredTable(spark, join_path(root, "index"), "piece string, run_id string, shelf int", "shelf")

    def add(self, logs: DataFrame, batch: str) -> bool:
        """Index the logs (run_id, log_text) of new runs; False if the batch was added before.

        Logs indexed earlier are not read. A batch that stopped midway is simply added again.
        """
        lines = logs.select("run_id", F.explode(log_lines(F.col("log_text"))).alias("line"))
        text = F.lower("line")
        # Every line holds the empty piece, so that an empty phrase finds all lines.
        pieces = F.concat(F.array(F.lit("")), *[_pieces(text, n) for n in range(1, LONGEST_PIECE + 1)])
        self.logs.append(logs.select("run_id", "log_text", _shelf("run_id")), batch)
        return self.index.append(
            lines.select(F.explode(F.array_distinct(pieces)).alias("piece"), "run_id").distinct()
            .select("piece", "run_id", _shelf("piece")), batch)

    def _read(self, table: StoredTable, wanted: DataFrame) -> DataFrame:
        """The shelves of a table that occur in wanted, SHELVES at most."""
        shelves = {str(row[0]) for row in wanted.select("shelf").distinct().collect()}
        return table.read(table.files(lambda e: e.part in shelves))

    def candidates(self, phrases: Sequence[str]) -> DataFrame:
        """(phrase, run_id, shelf) of the logs that may hold a phrase."""
        asked = [(p, p.strip()) for p in dict.fromkeys(phrases)]
        needles = self.spark.createDataFrame(asked, "phrase string, needle string").withColumn("needle", F.lower("needle"))
        by_length = F.when(F.length("needle") == 0, F.array(F.lit("")))
        for n in range(1, LONGEST_PIECE):
            by_length = by_length.when(F.length("needle") == n, _pieces(F.col("needle"), n))
        pieces = F.array_distinct(by_length.otherwise(_pieces(F.col("needle"), LONGEST_PIECE)))
        wanted = needles.select("phrase", F.size(pieces).alias("n"), F.explode(pieces).alias("piece")).select(
            "phrase", "n", "piece", _shelf("piece"))
        held = self._read(self.index, wanted).select("piece", "run_id")
        return (held.join(wanted, "piece").groupBy("phrase", "n", "run_id")
                .agg(F.count_distinct("piece").alias("found")).filter("found = n")
                .select("phrase", "run_id", _shelf("run_id")))

    def history(self, phrases: Sequence[str]) -> DataFrame:
        """For each phrase: runs and lines that hold it, ignoring case, and its first and last run."""
        candidates = self.candidates(phrases)
        line, needle = F.lower("line"), F.lower(F.regexp_replace("phrase", r"(?U)^\s+|\s+$", ""))
        hits = (self._read(self.logs, candidates).select("run_id", "log_text").join(candidates, "run_id")
                .select("phrase", "run_id", F.explode(log_lines(F.col("log_text"))).alias("line"))
                .filter(line.contains(needle)).groupBy("phrase", "run_id").agg(F.count(F.lit(1)).alias("lines")))
        asked = self.spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
        return asked.join(hits, "phrase", "left").groupBy("phrase").agg(
            F.count("run_id").alias("runs"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
            F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"))


LOG_PHRASE_HISTORY_SQL = f"""
SELECT phrase, count(DISTINCT run_id) AS runs, count(run_id) AS lines,
  min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM (SELECT unnest(['exit code', 'SKIPPED', 'schéma', 'Traceback']) AS phrase)
LEFT JOIN ({LOG_LINES_SQL}) ON contains(lower(line), lower(phrase))
GROUP BY phrase"""
