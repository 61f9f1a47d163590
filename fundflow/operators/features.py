"""Activation and retention drivers: which user and early-behaviour features go with success.

Features are what is known a week after signup: the profile, and what the account did in its first
seven days. The labels lie after that week, so no feature contains part of a label:

* activated: a completed receipt scan or a purchase in days 7 to 27 after signup;
* retained: an app open in days 28 to 55.

Members are the accounts whose first 56 days lie within the time that events cover. One logistic
regression per label weighs all features together, so that a feature gets no credit for what
another one explains.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.functions.columns import count_where

EARLY_DAYS = 7
RETENTION_FROM, RETENTION_TO = 28, 56
# The share of event times at either end that may be wrong and do not count as covered time.
STRAY_TIMES = 0.001
# Holds back the weights of values that few members have.
PENALTY = 0.01
# Each step of the fit is a pass over the members; beyond this, weights change in the third place.
TOLERANCE = 1e-4

PROFILE = ("user_type", "marketing_channel", "is_verified", "has_school", "has_device")
BEHAVIOUR = ("opens", "incentive_views", "scans_started", "scans_completed", "purchases")
FEATURES = (*PROFILE, *[f"{name}_first_week" for name in BEHAVIOUR])
LABELS = ("activated", "retained")


def _bucket(count: Column) -> Column:
    return F.when(count <= 2, F.when(count > 0, "1-2").otherwise("0")).when(count > 2, "3+").otherwise("0")


def _text(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit("(none)"))


def user_features(stg_users: DataFrame, stg_events: DataFrame, stg_purchases: DataFrame) -> DataFrame:
    """One row per user: ``observed``, the features and the two labels.

    Events and purchases are counted per user and day before they meet the users, so the join
    carries one row per active day. Users who signed up too early or too late have observed = false.
    """
    kind = F.col("event_type")
    events = (stg_events.filter("event_at is not null").groupBy("user_id", F.to_date("event_at").alias("day"))
              .agg(count_where(kind == "app_open").alias("opens"),
                   count_where(kind == "incentive_viewed").alias("incentive_views"),
                   count_where(kind == "receipt_scan_started").alias("scans_started"),
                   count_where(kind == "receipt_scan_completed").alias("scans_completed")))
    bought = (stg_purchases.groupBy("user_id", F.to_date("purchased_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("purchases")))
    daily = events.unionByName(bought, allowMissingColumns=True)

    opened = F.when(kind == "app_open", F.unix_date(F.to_date("event_at")))
    first, last = stg_events.agg(F.percentile_approx(opened, [STRAY_TIMES, 1 - STRAY_TIMES])).first()[0] or (0, 0)
    signup = F.unix_date(F.to_date("created_at"))
    users = stg_users.withColumn("signup", signup).withColumn(
        "observed", F.coalesce((signup >= first) & (signup + RETENTION_TO - 1 <= last), F.lit(False)))

    age = F.unix_date("day") - F.col("signup")
    early, later = age.between(0, EARLY_DAYS - 1), age.between(EARLY_DAYS, RETENTION_FROM - 1)
    did = F.coalesce("scans_completed", F.lit(0)) + F.coalesce("purchases", F.lit(0)) > 0
    weeks = daily.join(users.filter("observed").select("user_id", "signup"), "user_id").groupBy("user_id").agg(
        *[F.sum(F.when(early, F.col(name))).alias(name) for name in BEHAVIOUR],
        F.max(later & did).alias("activated"),
        F.max(age.between(RETENTION_FROM, RETENTION_TO - 1) & (F.coalesce("opens", F.lit(0)) > 0)).alias("retained"))
    return users.join(weeks, "user_id", "left").select(
        "user_id", "observed", _text(F.col("user_type")).alias("user_type"),
        _text(F.col("marketing_channel")).alias("marketing_channel"),
        _text(F.col("is_verified")).alias("is_verified"),
        F.col("school_id").isNotNull().cast("string").alias("has_school"),
        F.col("device_id").isNotNull().cast("string").alias("has_device"),
        *[_bucket(F.col(name)).alias(f"{name}_first_week") for name in BEHAVIOUR],
        *[F.coalesce(label, F.lit(False)).cast("double").alias(label) for label in LABELS])


def _weights(members: DataFrame) -> list[tuple[str, str, float, float]]:
    """(feature, value, activation weight, retention weight) from one regression per label."""
    indexed, coded = [f"{f}_index" for f in FEATURES], [f"{f}_code" for f in FEATURES]
    encoder = Pipeline(stages=[
        StringIndexer(inputCols=list(FEATURES), outputCols=indexed, stringOrderType="alphabetAsc"),
        OneHotEncoder(inputCols=indexed, outputCols=coded, dropLast=False),
        VectorAssembler(inputCols=coded, outputCol="features")]).fit(members)
    vectors = encoder.transform(members).select("features", *LABELS)
    fitted = [LogisticRegression(labelCol=label, regParam=PENALTY, standardization=False, tol=TOLERANCE).fit(vectors)
              .coefficients.toArray().tolist() for label in LABELS]
    names = [(f, value) for f, values in zip(FEATURES, encoder.stages[0].labelsArray) for value in values]
    return [(*name, *weights) for name, *weights in zip(names, *fitted)]


def activation_drivers(features: DataFrame) -> DataFrame:
    """Every feature value with its members, rates and weights, the strongest drivers first.

    A weight is the change in log-odds that goes with the value when all other features are equal.
    Users outside the observed time are one row, feature "(not observed)", without rates. The
    features have few values each, so the weights are a small table.
    """
    members = features.filter("observed")
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])
    rates = members.select(F.inline(pairs), *LABELS).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("users"), F.avg("activated").alias("activation_rate"),
        F.avg("retained").alias("retention_rate"))
    weights = features.sparkSession.createDataFrame(
        [] if members.isEmpty() else _weights(members),
        "feature string, value string, activation_weight double, retention_weight double")
    others = features.filter("not observed").agg(F.count(F.lit(1)).alias("users")).select(
        F.lit("(not observed)").alias("feature"), F.lit(None).cast("string").alias("value"), "users")
    strength = F.greatest(F.abs("activation_weight"), F.abs("retention_weight"))
    return (rates.join(weights, ["feature", "value"]).unionByName(others, allowMissingColumns=True)
            .orderBy(strength.desc_nulls_last(), "feature", "value"))
