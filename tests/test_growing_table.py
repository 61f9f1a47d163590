"""A table whose deliveries gain, lack and retype columns. The rows are made up for the test."""

from fundflow.sources.evolving import GrowingTable
from tests.helpers import sorted_rows


def test_columns_come_stay_away_and_change_their_type(spark, tmp_path):
    table = GrowingTable(spark, str(tmp_path), "id")
    assert table.report().count() == table.read().count() == 0
    deliveries = [
        spark.createDataFrame([(1, 5), (1, 5), (2, None)], "id long, amount int"),
        spark.createDataFrame([("7", 3, "x"), ("7.5", 4, None), ("n/a", 5, "y"), (None, 6, "z")], "Amount string, id long, `a.b` string"),
        spark.createDataFrame([(8, 2.0), (9, 2.5), (10, 1e300)], "id long, amount double"),
        spark.createDataFrame([], "id long"),
    ]
    for number, rows in enumerate(deliveries, 1):
        assert table.load(number, rows)
        assert not GrowingTable(spark, str(tmp_path), "id").load(number, rows)
    assert sorted_rows(table.read().select("id", "amount", "`a.b`")) == sorted([
        (1, 5, None), (1, 5, None), (2, None, None), (3, 7, "x"), (4, None, None), (5, None, "y"), (6, None, "z"),
        (8, 2, None), (9, None, None), (10, None, None)], key=lambda r: tuple((x is None, str(x)) for x in r))
    assert sorted_rows(table.unfit.read()) == [(2, "4", "amount", "7.5"), (2, "5", "amount", "n/a"),
                                               (3, "10", "amount", "1.0E300"), (3, "9", "amount", "2.5")]
    assert sorted_rows(table.report()) == [("a.b", 2, 10, 7, 0), ("amount", 1, 10, 6, 4), ("id", 1, 10, 0, 0)]
    assert sorted_rows(table.history.read().filter("delivery > 1")) == [
        (2, "a.b", "added", "string"), (2, "amount", "retyped", "string"), (3, "a.b", "lacked", "string"),
        (3, "amount", "retyped", "double"), (4, "a.b", "lacked", "string"), (4, "amount", "lacked", "int")]
