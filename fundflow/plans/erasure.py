"""Erasing the personal data of inactive accounts from stored deliveries.

An account is due when nothing it did or was delivered with is recent. Its names, addresses and device
become NULL in every stored copy, and so does its address where others invited it. All rows stay, so
statistics do. Files without a due account are left alone.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions.columns import normalized_email, ntz_literal
from fundflow.functions.joins import left_join_nonnull
from fundflow.schemas import RAW_SCHEMAS
from fundflow.sources.stored import StoredTable
from fundflow.sources.workspace import join_path

# Columns with personal data, by table.
PERSONAL = {"app_users": ["first_name", "last_name", "email", "device_id"], "referrals": ["referred_email"]}


def inactive_accounts(app_users: DataFrame, purchases: DataFrame, app_events: DataFrame,
                      inactive_since: dt.datetime) -> DataFrame:
    """user_id of every account without a creation, purchase or event at or after a time."""
    since = ntz_literal(inactive_since)
    active = [df.filter(F.col(at) >= since).select("user_id") for df, at in (
        (app_users, "created_at"), (purchases, "purchased_at"), (app_events, "event_at"))]
    active = active[0].union(active[1]).union(active[2]).distinct()
    return app_users.filter("user_id is not null").select("user_id").distinct().join(active, "user_id", "left_anti")


class PersonalData:
    """Stored copies of delivered users and referrals, with a record of erased accounts."""

    def __init__(self, spark: SparkSession, root: str):
        self.tables = {name: StoredTable(spark, join_path(root, name), RAW_SCHEMAS[name]) for name in PERSONAL}
        self.due = StoredTable(spark, join_path(root, "due"), "user_id bigint")
        self.erased = StoredTable(spark, join_path(root, "erased"), "user_id bigint, inactive_since timestamp_ntz")

    def counts(self) -> DataFrame:
        """table_name, column_name, row_count and filled (values not NULL) of every personal column."""
        found = None
        for name, columns in PERSONAL.items():
            filled = F.array(*[F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled")) for c in columns])
            row = self.tables[name].read().agg(F.count(F.lit(1)).alias("row_count"), filled.alias("columns"))
            row = row.select(F.lit(name).alias("table_name"), "row_count", F.inline("columns"))
            found = row if found is None else found.unionByName(row)
        return found

    def erase(self, due: DataFrame, inactive_since: dt.datetime) -> dict[str, int]:
        """Erase the accounts in due (user_id); returns the number of files rewritten by table.

        Their ids are kept on record. The addresses of a due account are read from all stored users, so referrals are rewritten
        before users: a run that stops in between finds the same addresses when it is repeated.
        """
        self.due.replace(self.due.files(), due)
        due = self.due.read()
        new = due.join(self.erased.read(), "user_id", "left_anti")
        self.erased.replace([], new.withColumn("inactive_since", ntz_literal(inactive_since)))
        users = self.tables["app_users"].read()
        address = normalized_email("email")
        addresses = (users.join(due, "user_id", "left_semi").select(address.alias("address"))
                     .filter("address <> ''").distinct())
        return {
            "referrals": self._rewrite("referrals", {
                "referred_user_id": (F.col("referred_user_id"), due.withColumnRenamed("user_id", "key")),
                "address": (normalized_email("referred_email"), addresses.withColumnRenamed("address", "key"))}),
            "app_users": self._rewrite("app_users", {
                "user_id": (F.col("user_id"), due.withColumnRenamed("user_id", "key"))})}

    def _rewrite(self, name: str, rules: dict[str, tuple]) -> int:
        """Empty the personal columns of rows that a rule (value, table of keys) fits."""
        table, columns = self.tables[name], PERSONAL[name]
        filled = F.coalesce(*[F.col(c).cast("string") for c in columns]).isNotNull()
        if not table.files():
            return 0
        held = table.read().filter(filled).withColumn("file", F.col("_metadata.file_path"))
        hit = {unquote(row["file"]) for row in _marked(held, rules).filter("marked").select("file").distinct().collect()}
        files = table.files(lambda e: e.path in hit)
        if files:
            rows = _marked(table.read(files), rules)
            table.replace(files, rows.select(*[
                F.when(~F.col("marked"), F.col(c)).alias(c) if c in columns else F.col(c) for c in table.schema.names]))
        return len(files)


def _marked(rows: DataFrame, rules: dict[str, tuple]) -> DataFrame:
    """rows with marked: whether the value of any rule is among its keys. NULL is never."""
    marked = F.lit(False)
    for name, (value, keys) in rules.items():
        rows = left_join_nonnull(rows.withColumn(f"key_{name}", value), keys.withColumn(f"due_{name}", F.lit(True)),
                                 [f"key_{name}"], ["key"])
        marked = marked | F.coalesce(f"due_{name}", F.lit(False))
    return rows.withColumn("marked", marked)


def erasure_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """table_name, column_name, row_count, erased and kept, from counts before and after a run."""
    before = before.select("table_name", "column_name", F.col("filled").alias("was"))
    return after.join(F.broadcast(before), ["table_name", "column_name"]).select(
        "table_name", "column_name", "row_count", (F.col("was") - F.col("filled")).alias("erased"),
        F.col("filled").alias("kept"))


# Reference SQL (DuckDB) over the delivered tables, for accounts inactive since May 2024.
INACTIVE_ACCOUNT_ERASURE_SQL = """
WITH active AS (
  SELECT user_id FROM app_users WHERE created_at >= TIMESTAMP '2024-05-01'
  UNION SELECT user_id FROM purchases WHERE purchased_at >= TIMESTAMP '2024-05-01'
  UNION SELECT user_id FROM app_events WHERE event_at >= TIMESTAMP '2024-05-01'),
due AS (SELECT DISTINCT user_id FROM app_users ANTI JOIN active USING (user_id) WHERE user_id IS NOT NULL),
addresses AS (
  SELECT DISTINCT lower(trim(email)) AS address FROM app_users SEMI JOIN due USING (user_id) WHERE trim(email) <> ''),
users AS (SELECT *, ifnull(user_id IN (FROM due), false) AS gone FROM app_users),
invited AS (
  SELECT *, ifnull(referred_user_id IN (FROM due), false)
    OR ifnull(lower(trim(referred_email)) IN (FROM addresses), false) AS gone FROM referrals),
filled AS (
  SELECT 'app_users' AS table_name, 'first_name' AS column_name, first_name IS NOT NULL AS filled, gone FROM users
  UNION ALL SELECT 'app_users', 'last_name', last_name IS NOT NULL, gone FROM users
  UNION ALL SELECT 'app_users', 'email', email IS NOT NULL, gone FROM users
  UNION ALL SELECT 'app_users', 'device_id', device_id IS NOT NULL, gone FROM users
  UNION ALL SELECT 'referrals', 'referred_email', referred_email IS NOT NULL, gone FROM invited)
SELECT table_name, column_name, count(*) AS row_count, count(*) FILTER (filled AND gone) AS erased,
  count(*) FILTER (filled AND NOT gone) AS kept
FROM filled GROUP BY table_name, column_name"""
