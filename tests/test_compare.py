"""Comparing versions of a table.  All rows are made up for the tests."""

from __future__ import annotations

import pytest

from yardline.operators.compare import compare_versions

SCHEMA = "id long, name string, place string, n decimal(5,2)"


@pytest.mark.parametrize("parts", [1, 1 << 16])
def test_changes_of_every_kind(spark, parts):
    old = spark.createDataFrame([(1, "a", None, None), (2, "", "x", None), (3, None, "x", None), (4, "b", "y", None), (5, "B ", "y", None)], SCHEMA)
    new = spark.createDataFrame([(1, None, "a", None), (2, None, "x", None), (3, None, "x", None), (5, "b ", "y", None), (6, "z", None, None)], SCHEMA)
    found = sorted((r.id, r.change, r.changed_columns) for r in compare_versions(old, new, "id", parts).collect())
    assert found == [(1, "changed", ["name", "place"]), (2, "changed", ["name"]), (4, "deleted", []), (5, "changed", ["name"]),
                     (6, "inserted", [])]
    assert compare_versions(old, old, "id", parts).count() == 0
    assert compare_versions(old.limit(0), old, "id", parts).count() == 5
