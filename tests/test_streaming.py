"""Streaming jobs: restarts, re-deliveries and late rows.

Views arrive as separate files; the job is stopped between files and
started again on the same checkpoint.  The view rows are made up for the
test.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from yardline.sources.store import TableStore
from yardline.streaming import views as sv

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def _view(i, customer, car, days=0.0, source="Direct"):
    return (i, customer, car, T0 + dt.timedelta(days=days), 30, source)


# Made-up arrivals: the second file re-delivers view 2 and brings view 5,
# which is exactly 21 days older than the newest view already seen.
FIRST = [_view(1, 10, 100), _view(2, 11, 100, 1), _view(3, 10, 101, 2)]
SECOND = [_view(2, 11, 100, 1), _view(4, 12, 101, 3), _view(5, 13, 102, -19)]
THIRD = [_view(6, 10, 100, 4), _view(3, 10, 101, 2), _view(7, 14, 102, 4.5)]


def _drop(spark, src, n, rows):
    spark.createDataFrame(rows, sv.VIEW_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"part{n}"))


def _all_rows():
    return {r[0]: r for r in FIRST + SECOND + THIRD}


def test_view_ingest_writes_each_view_once_across_restarts(spark, scratch_dir):
    src, out, ck = (os.path.join(scratch_dir, x) for x in ("in", "clean", "ck"))
    for n, rows in enumerate((FIRST, SECOND, THIRD), start=1):
        _drop(spark, src, n, rows)
        stream = sv.read_stream(spark, f"{src}/*", sv.VIEW_SCHEMA)
        sv.start_view_ingest(stream, out, ck).awaitTermination()
    got = spark.read.schema(sv.VIEW_SCHEMA).parquet(out).collect()
    ids = sorted(r.product_view_id for r in got)
    assert ids == sorted(_all_rows())
    assert len(ids) == len(set(ids))


def test_car_counts_and_daily_viewers_equal_batch_after_restarts(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    # Compacting after every other batch exercises snapshot plus newer changes.
    counts = sv.ServingTable(TableStore(spark, os.path.join(scratch_dir, "counts")), "c", ["car_id"], 2)
    daily = sv.ServingTable(TableStore(spark, os.path.join(scratch_dir, "daily")), "d", ["day_ts", "kind"], 2)
    for n, rows in enumerate((FIRST, SECOND, THIRD), start=1):
        _drop(spark, src, n, rows)
        s1 = sv.read_stream(spark, f"{src}/*", sv.VIEW_SCHEMA)
        sv.start_serving(sv.car_view_counts(s1), counts, os.path.join(scratch_dir, "ck1")).awaitTermination()
        s2 = sv.read_stream(spark, f"{src}/*", sv.VIEW_SCHEMA)
        sv.start_serving(sv.daily_view_facts(s2), daily, os.path.join(scratch_dir, "ck2")).awaitTermination()
    # A replayed batch appends the same values again and changes nothing.
    counts.append(counts.read(), 1)
    batch = spark.createDataFrame(list(_all_rows().values()), sv.VIEW_SCHEMA)
    want = {r.car_id: (r.views, r.last) for r in batch.groupBy("car_id").agg(
        F.count_distinct("product_view_id").alias("views"), F.max("view_timestamp").alias("last")).collect()}
    got = {r.car_id: (r.views, r.last_view_at) for r in counts.read().collect()}
    assert got == want
    want_daily = {r.day: (r.viewers, r.views) for r in batch.groupBy(F.to_date("view_timestamp").alias("day")).agg(
        F.count_distinct("customer_id").alias("viewers"), F.count_distinct("product_view_id").alias("views")).collect()}
    got_daily = {r.day: (r.viewers, r.views) for r in sv.daily_viewers_table(daily.read()).collect()}
    assert got_daily == want_daily


def _served(spark, scratch_dir, aggregate, keys, rows):
    """The served values, and how many rows of state the query wrote."""
    src = os.path.join(scratch_dir, "in")
    _drop(spark, src, 1, rows)
    table = sv.ServingTable(TableStore(spark, os.path.join(scratch_dir, "served")), "t", keys)
    query = sv.start_serving(aggregate(sv.read_stream(spark, f"{src}/*", sv.VIEW_SCHEMA)), table, os.path.join(scratch_dir, "ck"))
    query.awaitTermination()
    return table.read(), sum(o["numRowsUpdated"] for p in query.recentProgress for o in p["stateOperators"])


def test_state_of_a_day_does_not_have_a_row_for_each_view(spark, scratch_dir):
    rows = [_view(i, i % 700, i % 5) for i in range(1000)] * 2  # made up, each view twice
    served, written = _served(spark, scratch_dir, sv.daily_view_facts, ["day_ts", "kind"], rows)
    assert [(r.viewers, r.views) for r in sv.daily_viewers_table(served).collect()] == [(700, 1000)]
    assert written <= 2 * sv.PARTS


def test_state_of_cars_has_a_row_for_each_car(spark, scratch_dir):
    rows = [_view(i, i % 700, i % 5) for i in range(1000)] * 2  # made up, each view twice
    served, written = _served(spark, scratch_dir, sv.car_view_counts, ["car_id"], rows)
    assert sorted((r.car_id, r.views) for r in served.collect()) == [(car, 200) for car in range(5)]
    assert written == 5


def test_stream_funnel_matches_batch_funnel(spark, sf_mid):
    from yardline.plans import funnel_reports, stream_jobs
    got = sorted(tuple(r) for r in stream_jobs.stream_conversion_funnel(spark, sf_mid).collect())
    want = sorted(tuple(r) for r in funnel_reports.conversion_funnel(spark, sf_mid).collect())
    assert got == want
