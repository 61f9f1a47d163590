"""The nightly run: load, build staging and marts, test once, record, publish.

Steps, in order: ``load_raw`` (read the delivered tables with their declared schemas and write the
six staging tables), ``build_models`` (write the six marts from the written staging tables),
``record_schema`` (append the written tables' schemas to the schema history), ``run_tests`` (the 30
data tests on the written data) and ``publish`` (append the release row). A run ends at the first
step that fails; ``run_tests`` fails if any test does. Its manifest then tells each step's return
code and duration. Manifests and test results are kept in the warehouse as ``run_manifests`` and
``test_runs``, so the run reports (see ``fundflow.operators.runs``) work on them.

The tables of a step are written concurrently and committed together (see
``fundflow.sources.snapshots``), so a run stopped at any point is resumed by calling the run
again with the same run id: committed tables are reused, missing ones are written into a
fresh attempt folder, and the schema history and the
release log gain rows for the run at most once.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.functions.columns import count_where
from fundflow.operators import quality
from fundflow.plans.warehouse import Warehouse
from fundflow.schemas import MART_TABLES, RAW_SCHEMAS, STAGING_TABLES, TABLE_KEYS
from fundflow.sources import snapshots
from fundflow.sources.raw import raw_path
from fundflow.sources.workspace import join_path

# Tables written sorted by a time column inside each file, so that date-range filters skip
# Parquet row groups without an extra shuffle.
SORT_ON_WRITE = {"stg_events": "event_at", "stg_purchases": "purchased_at",
                 "fct_purchase": "purchase_date", "fct_referral": "sent_at",
                 "fct_rewards": "awarded_at"}

STEPS = ("load_raw", "build_models", "record_schema", "run_tests", "publish")

# The data tests of a nightly run: NULL and uniqueness checks on staging and mart keys plus
# the activity-window check. Names are kind_model_column.
NOT_NULL_TESTS = (
    ("stg_schools", "school_id"), ("stg_users", "user_id"), ("stg_users", "school_id"),
    ("stg_products", "product_id"), ("stg_purchases", "purchase_id"),
    ("stg_purchases", "user_id"), ("stg_purchases", "product_id"),
    ("stg_referrals", "referral_id"), ("stg_referrals", "referrer_user_id"),
    ("stg_events", "event_id"), ("stg_events", "user_id"),
)
UNIQUE_TESTS = (
    ("stg_schools", "school_id"), ("stg_users", "user_id"), ("stg_products", "product_id"),
    ("stg_purchases", "purchase_id"), ("stg_referrals", "referral_id"),
    ("stg_events", "event_id"),
)
MART_KEY_TESTS = tuple((m, TABLE_KEYS[m]) for m in MART_TABLES)
WINDOW_TEST = "events_in_window"


def all_test_names() -> list[str]:
    names = [f"not_null_{m}_{c}" for m, c in NOT_NULL_TESTS]
    names += [f"unique_{m}_{c}" for m, c in UNIQUE_TESTS]
    for m, c in MART_KEY_TESTS:
        names += [f"not_null_{m}_{c}", f"unique_{m}_{c}"]
    return names + [WINDOW_TEST]


def key_test_names(tables: Sequence[str] = tuple(TABLE_KEYS)) -> list[str]:
    """The tests on the keys of some tables (all by default), without the data-content checks.

    The ledger's reward_id is left out: it hashes (referral, user, type), so one award at two
    times, or an award without a referral, gives a repeated or NULL reward_id by design.
    """
    keys = {(m, TABLE_KEYS[m]) for m in tables if m != "fct_rewards"}
    return [n for n in all_test_names()
            if any(n in (f"not_null_{m}_{c}", f"unique_{m}_{c}") for m, c in keys)]


def _test_plan() -> dict[str, list[tuple[str, str, str]]]:
    """table -> [(test name, kind, column)]."""
    plan: dict[str, list] = {}
    for m, c in NOT_NULL_TESTS:
        plan.setdefault(m, []).append((f"not_null_{m}_{c}", "not_null", c))
    for m, c in UNIQUE_TESTS:
        plan.setdefault(m, []).append((f"unique_{m}_{c}", "unique", c))
    for m, c in MART_KEY_TESTS:
        plan.setdefault(m, []).append((f"not_null_{m}_{c}", "not_null", c))
        plan.setdefault(m, []).append((f"unique_{m}_{c}", "unique", c))
    return plan


def data_tests(tables: dict[str, DataFrame], names: Sequence[str] | None = None) -> DataFrame:
    """test_name, failures, status for the selected tests over the given (written) tables."""
    wanted = set(names) if names is not None else set(all_test_names())
    unknown = wanted - set(all_test_names())
    if unknown:
        raise ValueError(f"unknown tests: {sorted(unknown)}")
    parts = []
    for table, tests in _test_plan().items():
        tests = [t for t in tests if t[0] in wanted]
        if not tests:
            continue
        parts.append(quality.run_tests(tables[table], tests).withColumnRenamed("test", "test_name"))
    if WINDOW_TEST in wanted:
        w = quality.check_events_in_window(tables["stg_events"])
        parts.append(w.select(F.lit(WINDOW_TEST).alias("test_name"),
                              F.when(F.col("passed"), F.lit(0)).otherwise(F.lit(1))
                              .cast("long").alias("failures")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass"))
                          .otherwise(F.lit("fail")))


SCHEMA_HISTORY = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("position", T.IntegerType()), T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()), T.StructField("nullable", T.BooleanType())])


def schema_rows(spark: SparkSession, tables: dict[str, DataFrame], run_id: str) -> DataFrame:
    """One row per column of each table, from the schemas Spark reports for them."""
    rows = [(run_id, name, i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, SCHEMA_HISTORY)


def schema_history(spark: SparkSession, root: str) -> DataFrame:
    return snapshots._read_log(spark, join_path(root, "schema_history"), SCHEMA_HISTORY)


def record_schema(spark: SparkSession, root: str, tables: dict[str, DataFrame],
                  run_id: str) -> DataFrame:
    """Append the run's schema rows to the history, once per run; returns the run's rows."""
    history = schema_history(spark, root)
    if history.filter(F.col("run_id") == run_id).isEmpty():
        schema_rows(spark, tables, run_id).write.mode("append").parquet(
            join_path(root, "schema_history"))
    return schema_history(spark, root).filter(F.col("run_id") == run_id)


def records(spark: SparkSession, root: str, table: str) -> DataFrame:
    """What runs stored about themselves: run_manifests (one row per finished run) or test_runs."""
    return snapshots._read_log(spark, raw_path(root, table), RAW_SCHEMAS[table])


def _record(spark: SparkSession, root: str, table: str, row: dict) -> None:
    spark.createDataFrame([row], RAW_SCHEMAS[table]).write.mode("append").parquet(raw_path(root, table))


def _utc(seconds: float) -> str:
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).isoformat()


def record_tests(spark: SparkSession, root: str, run_id: str, tests: DataFrame) -> None:
    """Run the tests and store their results, one small row a run."""
    began = time.time()
    results = [dict(unique_id=f"test.fundflow.{t.test_name}", status=t.status, message=f"{t.failures} failures",
                    failures=min(t.failures, (1 << 31) - 1)) for t in tests.collect()]
    _record(spark, root, "test_runs", dict(run_id=run_id, invocation_id=run_id, generated_at=_utc(time.time()),
                                           elapsed_time=round(time.time() - began, 3), results=results))


def recorded_tests(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """test_name, failures and status of a run's stored tests. The message holds the full count."""
    stored = records(spark, root, "test_runs").filter(F.col("run_id") == run_id).select(F.inline("results"))
    return stored.select(F.substring_index("unique_id", ".", -1).alias("test_name"),
                         F.substring_index("message", " ", 1).cast("long").alias("failures"), "status")


def run_outcomes(manifests: DataFrame, test_runs: DataFrame, releases: DataFrame) -> DataFrame:
    """How each run ended: failed step, tests run and failed (NULL if none ran), released, current."""
    failed = F.filter("results", lambda r: r["status"] != "pass")
    tests = test_runs.select("run_id", F.size("results").alias("n_tests"), F.size(failed).alias("n_failed"))
    return (manifests.join(tests, "run_id", "left").join(releases, "run_id", "left")
            .select("run_id", "status", "failed_step", "n_tests", "n_failed",
                    F.col("release_seq").isNotNull().alias("released"),
                    F.coalesce("is_current", F.lit(False)).alias("is_current")))


class TestsFailed(RuntimeError):
    """At least one data test of the run failed, so it is not published."""

    __test__ = False


class RunStopped(RuntimeError):
    """The run was asked to stop after a step (see ``until_step``)."""


def _layout(name: str, df: DataFrame) -> DataFrame:
    col = SORT_ON_WRITE.get(name)
    return df.sortWithinPartitions(col) if col else df


def _read_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(p) for n, p in paths.items()}


def nightly_build_publish(spark: SparkSession, raw_root: str, warehouse_root: str,
                          run_id: str, tests: Sequence[str] | None = None,
                          until_step: str | None = None) -> DataFrame:
    """Run (or resume) the nightly build for run_id; returns the run's test results.

    ``tests`` selects the gating tests (all 30 by default); ``until_step`` stops the run after
    that step, leaving the rest for a later call with the same run id. A run that is finished,
    published or not, is left as it is. One that broke off with an error can be called again and
    then has a manifest for each attempt.
    """
    if until_step is not None and until_step not in STEPS:
        raise ValueError(f"unknown step {until_step}")
    ended = (F.col("status") == "success") | (F.col("failed_step") == "run_tests")
    if not records(spark, warehouse_root, "run_manifests").filter((F.col("run_id") == run_id) & ended).isEmpty():
        return recorded_tests(spark, warehouse_root, run_id)
    began, steps = time.time(), []

    @contextmanager
    def step(name: str):
        started, code = time.time(), 1
        try:
            yield
            code = 0
        finally:
            steps.append(dict(name=name, cmd=["nightly_build_publish", run_id, name], return_code=code,
                              duration_seconds=round(time.time() - started, 3)))
        if until_step == name:
            raise RunStopped(name)

    def write_manifest() -> None:
        failed = next((s["name"] for s in steps if s["return_code"]), None)
        _record(spark, warehouse_root, "run_manifests", dict(
            run_id=run_id, status="failed" if failed else "success", failed_step=failed, started_at_utc=_utc(began),
            ended_at_utc=_utc(time.time()), duration_seconds=round(time.time() - began, 3), steps=steps))

    try:
        _run_steps(spark, raw_root, warehouse_root, run_id, tests, step)
    except RunStopped:
        raise
    except TestsFailed:
        write_manifest()
    except Exception:
        write_manifest()
        raise
    else:
        write_manifest()
    return recorded_tests(spark, warehouse_root, run_id)


def _run_steps(spark: SparkSession, raw_root: str, warehouse_root: str, run_id: str,
               tests: Sequence[str] | None, step) -> None:
    done = snapshots.committed_tables(spark, warehouse_root, run_id)
    attempt = snapshots.new_attempt_path(warehouse_root, run_id)
    with step("load_raw"):
        wh = Warehouse(spark, raw_root)
        todo = {n: _layout(n, wh.table(n)) for n in STAGING_TABLES if n not in done}
        done.update(snapshots.write_tables(spark, warehouse_root, run_id, attempt, todo))
    with step("build_models"):
        built = Warehouse(spark, raw_root).use(_read_tables(spark, {n: done[n] for n in STAGING_TABLES}))
        todo = {n: _layout(n, built.table(n)) for n in MART_TABLES if n not in done}
        done.update(snapshots.write_tables(spark, warehouse_root, run_id, attempt, todo))
    written = _read_tables(spark, {n: done[n] for n in (*STAGING_TABLES, *MART_TABLES)})
    with step("record_schema"):
        record_schema(spark, warehouse_root, written, run_id)
    with step("run_tests"):
        if recorded_tests(spark, warehouse_root, run_id).isEmpty():
            record_tests(spark, warehouse_root, run_id, data_tests(written, tests))
        if not recorded_tests(spark, warehouse_root, run_id).filter("status <> 'pass'").isEmpty():
            raise TestsFailed(run_id)
    with step("publish"):
        if not snapshots.is_released(spark, warehouse_root, run_id):
            snapshots.append_release(spark, warehouse_root, run_id)


def run_tables(spark: SparkSession, warehouse_root: str, run_id: str) -> DataFrame:
    """table_name and row_count of every table committed for the run (Parquet row counts
    come from the file footers)."""
    parts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, path in snapshots.committed_tables(spark, warehouse_root, run_id).items()]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resume_run(spark: SparkSession, raw_root: str, warehouse_root: str, run_id: str,
               tests: Sequence[str] | None = None) -> DataFrame:
    """Finish a stopped run under its own run id and report the tables it holds."""
    nightly_build_publish(spark, raw_root, warehouse_root, run_id, tests)
    return run_tables(spark, warehouse_root, run_id)


def publish_runs(spark: SparkSession, raw_root: str, warehouse_root: str,
                 calls: Sequence[tuple[str, Sequence[str] | None]]) -> DataFrame:
    """Publish a sequence of runs (run_id, gating tests); returns the release log.

    A run id that is already released is refused and adds nothing; a run whose tests fail
    adds no release row and leaves the current snapshot as it was.
    """
    for run_id, tests in calls:
        if snapshots.is_released(spark, warehouse_root, run_id):
            continue
        nightly_build_publish(spark, raw_root, warehouse_root, run_id, tests)
    return snapshots.release_log(spark, warehouse_root)


def materialize_layers(spark: SparkSession, wh: Warehouse, database: str,
                       location: str | None = None) -> DataFrame:
    """Staging tables as temporary views, marts as stored tables replaced on every call.

    Returns name, layer and row_count of each object. The database is created at location
    when it does not exist yet.
    """
    if not spark.catalog.databaseExists(database):
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    parts = []
    for name in STAGING_TABLES:
        wh.table(name).createOrReplaceTempView(name)
        parts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("name"), F.lit("staging").alias("layer"),
                             "row_count"))
    for name in MART_TABLES:
        full = f"`{database}`.`{name}`"
        wh.table(name).write.mode("overwrite").format("parquet").saveAsTable(full)
        parts.append(spark.table(full).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("name"), F.lit("mart").alias("layer"),
                             "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
