"""Inputs as they arrive: folders of part files, headers in any order, odd white space, missing references.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from yardline.functions.text import all_digits, strip_ws
from yardline.plans import stream_jobs
from yardline.streaming import views as sv

T0 = dt.datetime(2024, 5, 1)
VIEWS = [(i, i % 7, i % 3, T0 + dt.timedelta(hours=i), 5, "Direct") for i in range(40)]


def _write(spark, rows, path, parts):
    spark.createDataFrame(rows, sv.VIEW_SCHEMA).repartition(parts).write.mode("append").parquet(path)


def test_streams_read_a_table_of_many_files_and_resume(spark, scratch_dir):
    path = os.path.join(scratch_dir, "product_view_history.parquet")
    _write(spark, VIEWS, path, 4)
    assert stream_jobs.stream_view_ingest(spark, scratch_dir, files_per_batch=2).count() == 40
    assert {r.car_id: r.views for r in stream_jobs.stream_car_view_counts(spark, scratch_dir).collect()} == {
        0: 14, 1: 13, 2: 13}
    _write(spark, [VIEWS[39], (40, 1, 1, T0 + dt.timedelta(hours=40), 5, "Ad")], path, 1)
    ids = [r[0] for r in stream_jobs.stream_view_ingest(spark, scratch_dir).select("product_view_id").collect()]
    assert sorted(ids) == list(range(41))


def test_a_view_without_a_time_is_written_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "product_view_history.parquet")
    for _ in range(2):
        _write(spark, [(1, 1, 1, None, 5, "Direct"), (2, 1, 1, T0, 5, "Direct")], path, 1)
        ids = [r[0] for r in stream_jobs.stream_view_ingest(spark, scratch_dir).select("product_view_id").collect()]
        assert sorted(ids) == [1, 2]


def test_white_space_and_digits_are_exact(spark):
    row = spark.createDataFrame([("　 Port of Kobe\t ", "2010\n", "2010")], "a string, b string, c string")
    assert tuple(row.select(strip_ws(F.col("a")), all_digits(F.col("b")), all_digits(F.col("c"))).first()) == (
        "Port of Kobe", False, True)
