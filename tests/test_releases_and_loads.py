"""Run alerts, release comparison, CSV loads and activation drivers on small made-up tables."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from fundflow.operators.features import activation_drivers, user_features
from fundflow.operators.releases import table_diff
from fundflow.operators.staging import stg_events, stg_purchases, stg_users
from fundflow.schemas import DOMAIN_KEYS, RAW_SCHEMAS
from fundflow.sources.csv import column_profile, csv_export, csv_read, load_csv_tables
from fundflow.sources.snapshots import write_table
from helpers import raw, sorted_rows


def test_table_diff_matches_null_keys_and_counts_changes_per_column(spark):
    schema = "k long, t string, a string, b double"
    old = spark.createDataFrame([(1, None, "x", 1.0), (2, "r", None, 2.0), (None, None, "n", None)], schema)
    new = spark.createDataFrame([(1, None, "x ", 1.0), (None, None, "n", 0.0), (3, "r", "z", 3.0), (4, "r", None, None)],
                                schema)
    assert sorted_rows(table_diff(old, new, ["k", "t"], "m")) == [
        ("m", "a", 3, 4, 2, 1, 1), ("m", "b", 3, 4, 2, 1, 1)]
    assert sorted_rows(table_diff(old.limit(0), new.limit(0), ["k", "t"], "m")) == [
        ("m", "a", 0, 0, 0, 0, 0), ("m", "b", 0, 0, 0, 0, 0)]


LOADED = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def test_csv_load_keeps_values_and_profiles_them(spark, tmp_path):
    school = dict(school_id=1, name=' a "b",\r\nc ', zip_code="01234", created_at=dt.datetime(2024, 1, 1, 0, 0, 0, 7))
    csv_export(raw(spark, "schools", [school, school]).drop("_ingested_at"), f"{tmp_path}/in/schools.csv")
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in
           load_csv_tables(spark, f"{tmp_path}/in", f"{tmp_path}/raw", LOADED).collect()}
    assert len(got) == sum(len(RAW_SCHEMAS[t].fields) for t in DOMAIN_KEYS)
    assert got["schools", "name"] == (2, 0, 1, 2 * len(school["name"]))
    assert got["schools", "city"] == (2, 2, 0, 0)
    assert got["schools", "created_at"] == (2, 0, 1, None)
    landed = spark.read.parquet(f"{tmp_path}/raw/schools.parquet").first()
    assert (landed.name, landed.zip_code, landed.created_at) == (school["name"], "01234", school["created_at"])


@pytest.mark.parametrize("line", [
    "school_id,title,address,city,state,zip_code,created_at\n1,a,b,c,d,e,2024-01-01T00:00:00.000000\n",
    "school_id,name,address,city,state,zip_code\n1,a,b,c,d,e\n",
    "school_id,name,address,city,state,zip_code,created_at\none,a,b,c,d,e,2024-01-01T00:00:00.000000\n"])
def test_csv_load_refuses_other_columns_and_types(spark, tmp_path, line):
    (tmp_path / "schools.csv").write_text(line)
    with pytest.raises(Exception, match="MALFORMED|CSV header|FAILED_READ_FILE"):
        load_csv_tables(spark, str(tmp_path), f"{tmp_path}/raw", LOADED)


def test_csv_files_stay_small_enough_for_one_task(spark, tmp_path):
    rows = spark.range(5000, numPartitions=1).selectExpr("id", "repeat('x', 100) AS name")
    assert csv_export(rows, str(tmp_path / "out"), file_bytes=100_000)
    sizes = [x.stat().st_size for x in (tmp_path / "out").glob("*.csv")]
    assert len(sizes) > 4 and max(sizes) <= 100_000
    assert sorted(csv_read(spark, str(tmp_path / "out"), rows.schema).collect()) == sorted(rows.collect())


def test_profile_holds_the_values_of_one_column_at_a_time(spark):
    rows = spark.createDataFrame([(1, "a", 0.5), (1, "A", None), (2, None, 0.5), (2, "é b", 1.0)], "k long, t string, d double")
    profile = column_profile(rows, "x")
    assert "Expand" not in profile._jdf.queryExecution().optimizedPlan().toString()
    assert sorted_rows(profile) == [("x", "d", 4, 1, 2, None), ("x", "k", 4, 0, 2, None), ("x", "t", 4, 1, 3, 5)]
    assert sorted_rows(column_profile(rows.limit(0), "x"))[2] == ("x", "t", 0, 0, 0, 0)


def test_run_tables_are_stored_packed(spark, tmp_path):
    path = write_table(str(tmp_path), "numbers", spark.range(100))
    files = list((tmp_path / "numbers").glob("*.parquet"))
    assert files and all(pq.ParquetFile(f).metadata.row_group(0).column(0).compression == "ZSTD" for f in files)
    assert spark.read.parquet(path).count() == 100


def test_strongest_activation_driver_comes_first(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    users = [dict(user_id=i, created_at=day(i % 20), user_type="teacher" if i % 2 else "parent",
                  marketing_channel="a" if i % 3 else "b") for i in range(120)]
    users.append(dict(user_id=500, created_at=day(-400), user_type="teacher"))
    events = [dict(event_id=i * 1000 + n, user_id=i, event_type="app_open", event_at=day(n))
              for i in (900, 901) for n in range(0, 100)]
    bought = [dict(purchase_id=i, user_id=i, purchased_at=day(i % 20 + 10)) for i in range(1, 120, 2)]
    # A purchase within the first week is a feature, not an activation.
    bought.append(dict(purchase_id=999, user_id=2, purchased_at=day(2)))
    rows = activation_drivers(user_features(
        stg_users(raw(spark, "app_users", users)), stg_events(raw(spark, "app_events", events)),
        stg_purchases(raw(spark, "purchases", bought)))).collect()
    assert {(r.feature, r.value) for r in rows[:2]} == {("user_type", "teacher"), ("user_type", "parent")}
    rates = {(r.feature, r.value): (r.users, r.activation_rate) for r in rows}
    assert rates["user_type", "teacher"] == (60, 1.0)
    assert rates["user_type", "parent"] == (60, 0.0)
    assert rates["purchases_first_week", "1-2"] == (1, 0.0)
    assert rates["(not observed)", None] == (1, None)
