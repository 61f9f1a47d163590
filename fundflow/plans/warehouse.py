"""The warehouse as lazy DataFrames: raw deliveries -> staging -> marts.

``Warehouse(spark, root)`` reads the raw tables under ``root`` with their declared schemas and
exposes every staging table and mart as a property. Nothing runs until a result is requested,
so each query plans only the tables it uses and Catalyst prunes columns down to the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fundflow.functions.joins import hot_keys
from fundflow.operators import marts, staging
from fundflow.schemas import DOMAIN_KEYS, MART_TABLES, STAGING_TABLES
from fundflow.sources import snapshots
from fundflow.sources.raw import read_raw


class Warehouse:
    def __init__(self, spark: SparkSession, root: str | None, strict: bool = True,
                 raw: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.strict = strict
        self._raw = dict(raw or {})
        self._stored: set[str] = set()

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw and self.root is None:
            raise LookupError(f"{table}: a published release holds no raw deliveries")
        if table not in self._raw:
            self._raw[table] = read_raw(self.spark, self.root, table, self.strict)
        return self._raw[table]

    # Staging
    @cached_property
    def stg_schools(self) -> DataFrame:
        return staging.stg_schools(self.raw("schools"))

    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.raw("app_users"))

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw("products"))

    @cached_property
    def stg_purchases(self) -> DataFrame:
        return staging.stg_purchases(self.raw("purchases"))

    @cached_property
    def stg_referrals(self) -> DataFrame:
        return staging.stg_referrals(self.raw("referrals"))

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stg_events(self.raw("app_events"))

    # Marts
    @cached_property
    def dim_school(self) -> DataFrame:
        return marts.dim_school(self.stg_schools)

    @cached_property
    def dim_product(self) -> DataFrame:
        return marts.dim_product(self.stg_products)

    @cached_property
    def dim_user(self) -> DataFrame:
        return marts.dim_user(self.stg_users, self.stg_schools)

    @cached_property
    def fct_purchase(self) -> DataFrame:
        hot = None
        if "stg_purchases" in self._stored:
            # Purchases read back from storage: finding the hot buyers costs a count and an
            # aggregate over one column, instead of rebuilding the current rows twice more.
            hot = hot_keys(self.stg_purchases, ["user_id"])
        return marts.fct_purchase(self.stg_purchases, self.stg_users, self.stg_products,
                                  hot_buyers=hot)

    @cached_property
    def fct_referral(self) -> DataFrame:
        return marts.fct_referral(self.stg_referrals, self.stg_events, self.stg_purchases)

    @cached_property
    def fct_rewards(self) -> DataFrame:
        return marts.fct_rewards(self.stg_events)

    def use(self, tables: dict[str, DataFrame]) -> "Warehouse":
        """Take the given staging tables or marts (for example written copies read back)
        instead of building them, so later tables are built from them."""
        for name, df in tables.items():
            self.__dict__[name] = df
            self._stored.add(name)
        return self

    def table(self, name: str) -> DataFrame:
        """A staging table or mart by name."""
        return getattr(self, name)

    @classmethod
    def from_published(cls, spark: SparkSession, raw_root: str,
                       warehouse_root: str) -> "Warehouse":
        """The current published snapshot's staging tables and marts, read from storage.

        Dashboards read these instead of rebuilding staging from raw deliveries, so their
        filters reach the Parquet scans (a filter cannot be moved below the current-row
        de-duplication of raw rows without changing which copy is current).
        """
        return cls.of_run(spark, warehouse_root, snapshots.current_run(spark, warehouse_root), raw_root)

    @classmethod
    def of_run(cls, spark: SparkSession, warehouse_root: str, run_id: str,
               raw_root: str | None = None) -> "Warehouse":
        """The stored staging tables and marts of a run. Without raw_root, nothing else can be read."""
        tables = {name: spark.read.parquet(path) for name, path in
                  snapshots.committed_tables(spark, warehouse_root, run_id).items()}
        return cls(spark, raw_root).use(tables)

    def resolve(self, dataset: str) -> DataFrame | None:
        """A dataset named in a contract: raw.NAME is a delivered table as delivered, other
        names are staging tables or marts; None when there is no such dataset."""
        if dataset.startswith("raw."):
            name = dataset[4:]
            return self.raw(name) if name in DOMAIN_KEYS else None
        if dataset in STAGING_TABLES or dataset in MART_TABLES:
            return self.table(dataset)
        return None
