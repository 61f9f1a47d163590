"""Slowly changing user dimension (type 2) from repeated user deliveries.

A version is a delivered row that differs from the user's previous delivery in any column but
``_ingested_at``; re-deliveries and unchanged copies are not versions. Versions of a user are
ordered by ``_ingested_at``: each is valid from its load time until the next version's.

Merging new deliveries touches only the users they mention: stored versions of those users
are re-derived together with the new rows, all other users' versions are carried over as they
are, so the closing of a replaced version is a by-product of re-deriving the user's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["user_id", "first_name", "last_name", "email", "school_id", "created_at",
                   "user_type", "is_verified", "device_id", "marketing_channel"]
OUTPUT_COLUMNS = ["user_id", "email", "school_id", "user_type", "is_verified", "device_id",
                  "marketing_channel", "created_at", "valid_from", "valid_to", "is_current"]


def profile_versions(deliveries: DataFrame) -> DataFrame:
    """Stored form of the dimension: profile columns, valid_from, valid_to, is_current."""
    w = Window.partitionBy("user_id").orderBy("_ingested_at")
    profile = F.struct(*[F.col(c) for c in PROFILE_COLUMNS if c != "user_id"])
    marked = deliveries.select(*PROFILE_COLUMNS, "_ingested_at").withColumn("__p", profile)
    prev = F.lag("__p").over(w)
    versions = marked.withColumn("__new", prev.isNull() | ~prev.eqNullSafe(F.col("__p"))) \
        .filter("__new")
    w2 = Window.partitionBy("user_id").orderBy("_ingested_at")
    return (versions.withColumn("valid_to", F.lead("_ingested_at").over(w2))
            .select(*PROFILE_COLUMNS, F.col("_ingested_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def scd2_merge(stored: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """The stored dimension after merging new deliveries."""
    if stored is None:
        return profile_versions(deliveries)
    touched = deliveries.select("user_id").distinct()
    untouched = stored.join(touched, "user_id", "left_anti")
    previous = (stored.join(touched, "user_id", "left_semi")
                .select(*PROFILE_COLUMNS, F.col("valid_from").alias("_ingested_at")))
    rebuilt = profile_versions(previous.unionByName(
        deliveries.select(*PROFILE_COLUMNS, "_ingested_at")))
    return untouched.unionByName(rebuilt)


def user_profile_scd2(stored_dimension: DataFrame) -> DataFrame:
    """The published columns of the dimension (names left out)."""
    return stored_dimension.select(*OUTPUT_COLUMNS)


_PROFILE = ("struct_pack(first_name, last_name, email, school_id, created_at, user_type, "
            "is_verified, device_id, marketing_channel)")

USER_PROFILE_SCD2_SQL = f"""
WITH m AS (SELECT *, {_PROFILE} AS cur,
             lag({_PROFILE}) OVER (PARTITION BY user_id ORDER BY _ingested_at) AS prev
           FROM app_users),
v AS (SELECT * FROM m WHERE prev IS NULL OR prev IS DISTINCT FROM cur)
SELECT user_id, email, school_id, user_type, is_verified, device_id, marketing_channel,
  created_at, _ingested_at AS valid_from,
  lead(_ingested_at) OVER (PARTITION BY user_id ORDER BY _ingested_at) AS valid_to,
  lead(_ingested_at) OVER (PARTITION BY user_id ORDER BY _ingested_at) IS NULL AS is_current
FROM v"""
