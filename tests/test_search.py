"""Search over several tables, on rows made up for the test."""

from __future__ import annotations

from yardline.operators.search import _known_words, search_tables

SCHEMA = "id long, title string, note string"


def test_ranks_ties_and_repeated_rows(spark):
    searches = spark.createDataFrame([("Red  CAR!",), ("red car",), ("café 12",), ("absent red",), ("?!",), ("",), (None,)],
                                     "q string")
    cars = [(3, "red car", None), (1, "Car, red", None), (2, "red car", "very long note"), (4, "red", "bus"),
            (1, "Car, red", None), (5, None, None)]
    tables = {"cars": spark.createDataFrame(cars, SCHEMA),
              "notes": spark.createDataFrame([(9, "12 CAFÉ red", "café")], SCHEMA),
              "empty": spark.createDataFrame([], SCHEMA)}
    found = sorted(tuple(r) for r in search_tables(searches, tables, best=2).collect())
    assert found == [("café 12", "notes", 1, 9, 0.75, 1), ("red car", "cars", 1, 1, 1.0, 3), ("red car", "cars", 2, 3, 1.0, 3)]


def test_no_searches(spark):
    none = spark.createDataFrame([], "q string")
    assert search_tables(none, {"t": spark.createDataFrame([(1, "a", "b")], SCHEMA)}).count() == 0


def test_rows_are_not_dealt_out_by_word(spark):
    notes = spark.createDataFrame([(i, "common", str(i)) for i in range(9)], SCHEMA)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = _known_words({"notes": notes}, spark.createDataFrame([("common",)], "word string"))
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 9
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
