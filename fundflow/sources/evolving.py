"""A table that grows with its deliveries: columns may appear, stay away or change their type.

Every delivered row is kept. A column joins the table with the first delivery that has it and keeps that
type. Values of a later delivery that cannot be read as it become NULL in the table and are set aside with
the key of their row. Files written before a column came are left as they are and read as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundflow.functions.columns import count_where
from fundflow.sources.stored import StoredTable
from fundflow.sources.workspace import join_path

COLUMNS = "delivery int, column_name string, change string, data_type string"
UNFIT = "delivery int, row_key string, column_name string, value string"
REPORT = "column_name string, first_delivery int, row_count bigint, null_count bigint, unfit_count bigint"


def read_as(name: str, delivered: T.DataType, wanted: T.DataType) -> Column:
    """A column in the wanted type; NULL where its value cannot be read so without loss."""
    value = F.col(f"`{name}`")
    read = value.try_cast(wanted)
    if isinstance(delivered, T.NumericType) and isinstance(wanted, T.NumericType):
        return F.when(read.try_cast(delivered) == value, read)
    return read


class GrowingTable:
    """Rows, column history and unfit values of a table, stored under one folder.

    `key` names the column that identifies rows among the unfit values; every delivery must have it.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        self.spark, self.root, self.key = spark, root, key
        self.history = StoredTable(spark, join_path(root, "columns"), COLUMNS)
        self.unfit = StoredTable(spark, join_path(root, "unfit"), UNFIT)

    def _added(self) -> list:
        return self.history.read().filter("change = 'added'").orderBy("delivery", "column_name").collect()

    def _rows(self) -> StoredTable:
        schema = T.StructType([T.StructField(r.column_name, T.DataType.fromDDL(r.data_type)) for r in self._added()])
        return StoredTable(self.spark, join_path(self.root, "rows"), schema)

    def read(self) -> DataFrame:
        """All rows loaded so far, with every column of the table."""
        return self._rows().read()

    def load(self, delivery: int, df: DataFrame) -> bool:
        """Add the rows of a delivery; False, with nothing changed, if it was loaded before.

        Deliveries are numbered upwards. Names that differ only in case are the same column.
        """
        if str(delivery) in self._rows().batches():
            return False
        known = {r.column_name.lower(): r for r in self._added() if r.delivery < delivery}
        changes, columns, unfit = [], [], []
        for field in df.schema.fields:
            column, kind = known.pop(field.name.lower(), None), field.dataType.simpleString()
            if column is None:
                changes.append((delivery, field.name, "added", kind))
                columns.append(F.col(f"`{field.name}`"))
            elif column.data_type == kind:
                columns.append(F.col(f"`{field.name}`").alias(column.column_name))
            else:
                changes.append((delivery, column.column_name, "retyped", kind))
                read = read_as(field.name, field.dataType, T.DataType.fromDDL(column.data_type))
                columns.append(read.alias(column.column_name))
                value = F.col(f"`{field.name}`")
                unfit.append(F.when(value.isNotNull() & read.isNull(), F.struct(
                    F.lit(column.column_name).alias("column_name"), value.cast("string").alias("value"))))
        changes += [(delivery, c.column_name, "lacked", c.data_type) for c in known.values()]
        self.history.append(self.spark.createDataFrame(changes, COLUMNS), str(delivery))
        if unfit:
            aside = df.select(F.lit(delivery).alias("delivery"), F.col(self.key).cast("string").alias("row_key"),
                              F.explode(F.array_compact(F.array(*unfit))).alias("found"))
            self.unfit.append(aside.select("delivery", "row_key", "found.*"), str(delivery))
        return self._rows().append(df.select(*columns), str(delivery))

    def report(self) -> DataFrame:
        """Per column: the first delivery that has it, and the table's rows, NULLs and unfit values."""
        rows, added = self.read(), self._added()
        # One pass over the rows; its one result row has an entry for each column.
        counts = [F.struct(F.lit(r.column_name).alias("column_name"), F.lit(r.delivery).alias("first_delivery"),
                           F.count(F.lit(1)).alias("row_count"),
                           count_where(F.col(f"`{r.column_name}`").isNull()).alias("null_count")) for r in added]
        if not counts:
            return self.spark.createDataFrame([], REPORT)
        unfit = self.unfit.read().groupBy("column_name").agg(F.count(F.lit(1)).alias("unfit_count"))
        return (rows.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))
                .join(unfit, "column_name", "left").na.fill(0, ["unfit_count"]))
