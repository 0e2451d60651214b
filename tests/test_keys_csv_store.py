"""Dense ids, CSV scanning and export, versioned publishing and reruns."""

from __future__ import annotations

import os
import warnings

import pytest
from pyspark.sql import functions as F
from yardline.plans import ingest_jobs
from yardline.sources.store import TableStore
from yardline.sources.tables import Tables


def test_assign_car_ids_dense_above_stored(spark, sf_mid):
    out = ingest_jobs.assign_car_ids(spark, sf_mid)
    ids = sorted(r.car_id for r in out.collect())
    top = Tables(spark, sf_mid).car.agg(F.max("car_id")).first()[0]
    assert ids == list(range(top + 1, top + 1 + len(ids)))


FIELDS = ["a", "b", "c"]


def test_export_car_csv_round_trips_the_car_table(spark, sf_odd):
    cars = Tables(spark, sf_odd).car
    back = ingest_jobs.export_car_csv(spark, sf_odd)
    assert back.columns == cars.columns
    assert back.exceptAll(cars).count() == 0 and cars.exceptAll(back).count() == 0


def test_unpublished_run_stays_invisible_and_reload_inserts_nothing(spark, sf_mid, scratch_dir):
    t = Tables(spark, sf_mid)
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    feed = ingest_jobs.read_feed(spark, sf_mid)
    first = ingest_jobs.load_car_feed(feed, t.car, t.auction_supplier, store)
    report1 = store.read("car_feed_load_report").first()
    # A run that stops after writing part of its tables publishes nothing.
    run = store.begin()
    run.write("car", store.read("car").limit(3))
    assert store.latest() == first
    second = ingest_jobs.load_car_feed(feed, t.car, t.auction_supplier, store)
    report2 = store.read("car_feed_load_report", version=second).first()
    assert report2.inserted == 0
    assert report2.matched == report1.inserted + report1.matched
    assert (report2.rejected, report2.blank_rows) == (report1.rejected, report1.blank_rows)
    assert report1.attempted == report1.inserted + report1.matched + report1.rejected
    car1 = store.read("car", version=first)
    car2 = store.read("car", version=second)
    assert car1.exceptAll(car2).count() == 0 and car2.exceptAll(car1).count() == 0


def test_store_read_without_published_table_raises(spark, scratch_dir):
    with pytest.raises(KeyError):
        TableStore(spark, os.path.join(scratch_dir, "nothing")).read("car")


def test_second_export_replaces_the_visible_version(spark, sf_odd):
    from yardline.session import shared_dir
    store = TableStore(spark, f"{shared_dir(spark)}/yardline/exports/car_csv")
    first = ingest_jobs.export_car_csv(spark, sf_odd)
    v1 = store.latest()
    second = ingest_jobs.export_car_csv(spark, sf_odd)
    v2 = store.latest()
    assert v2 > v1
    assert second.exceptAll(first).count() == 0 and first.exceptAll(second).count() == 0


def test_store_writes_small_files(spark, scratch_dir):
    run = TableStore(spark, scratch_dir).begin()
    written = run.write("t", spark.range(5))
    assert all(f.endswith(".zstd.parquet") for f in written.inputFiles()) and written.count() == 5
