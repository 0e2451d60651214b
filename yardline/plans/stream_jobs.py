"""Streaming and approximate page-view jobs.

Each streaming job reads the stored tables of ``folder`` as streams, runs to
the end of the available input and returns the final serving table.  Progress
and state live in the session's shared folder, in one place for each job and
input, so the next run resumes where the last one left off.

``*_SQL`` constants state the final results in plain SQL (DuckDB dialect).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from yardline.operators import approx as ap
from yardline.operators.inventory import inventory_engagement
from yardline.plans.funnel_reports import CONVERSION_FUNNEL_SQL
from yardline.session import shared_dir
from yardline.sources.store import TableStore
from yardline.sources.tables import Tables, table_path
from yardline.streaming import views as sv

FILES_PER_BATCH = 1000
STATE_VERSION = "v2"


def _stream(spark: SparkSession, folder: str, name: str, schema, files_per_batch: int) -> DataFrame:
    """A stored table as a stream, whether it is one file or a folder of them.

    Only as a pattern, here of one alternative, may the path name a single file.
    """
    parent, _, table = table_path(folder, name).rpartition("/")
    return sv.read_stream(spark, f"{parent}/{{{table}}}", schema, files_per_batch)


def _views(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    return _stream(spark, folder, "product_view_history", sv.VIEW_SCHEMA, files_per_batch)


def job_store(spark: SparkSession, job: str, folder: str) -> TableStore:
    """The store that all runs of ``job`` over ``folder`` share, so that a run goes on where the last one stopped.

    Raise ``STATE_VERSION`` with any change that old progress can't be read by.
    """
    source = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return TableStore(spark, f"{shared_dir(spark)}/yardline/{job}/{source}-{STATE_VERSION}")


def stream_view_ingest(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    store = job_store(spark, "stream_view_ingest", folder)
    clean = f"{store.root}/clean_views"
    sv.start_view_ingest(_views(spark, folder, files_per_batch), clean, f"{store.root}/_checkpoint").awaitTermination()
    return spark.read.schema(sv.VIEW_SCHEMA).parquet(clean)


def _serve(spark: SparkSession, folder: str, aggregate: DataFrame, job: str, name: str,
           keys: list[str]) -> sv.ServingTable:
    store = job_store(spark, job, folder)
    table = sv.ServingTable(store, name, keys)
    sv.start_serving(aggregate, table, f"{store.root}/_checkpoint").awaitTermination()
    return table


def stream_car_view_counts(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    counts = sv.car_view_counts(_views(spark, folder, files_per_batch))
    table = _serve(spark, folder, counts, "stream_car_view_counts", "car_view_counts", ["car_id"])
    return table.read().select("car_id", "views", "last_view_at")


def stream_daily_viewers(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    facts = sv.daily_view_facts(_views(spark, folder, files_per_batch))
    table = _serve(spark, folder, facts, "stream_daily_viewers", "daily_view_facts", ["day_ts", "kind"])
    return sv.daily_viewers_table(table.read())


def stream_conversion_funnel(spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    cart_items = _stream(spark, folder, "cart_item", sv.CART_ITEM_SCHEMA, files_per_batch)
    orders = _stream(spark, folder, "purchase_order", sv.ORDER_SCHEMA, files_per_batch)
    members = sv.funnel_members(_views(spark, folder, files_per_batch), cart_items,
                                Tables(spark, folder).shopping_cart, orders)
    table = _serve(spark, folder, members, "stream_conversion_funnel", "funnel", ["stage_order"])
    return sv.funnel_table(spark, table.read())


def approx_daily_viewers(spark: SparkSession, folder: str) -> DataFrame:
    return ap.approx_daily_viewers(Tables(spark, folder).product_view_history)


def approx_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ap.approx_conversion_funnel(t.product_view_history, t.shopping_cart, t.cart_item, t.purchase_order)


def approx_view_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return ap.approx_view_threshold(inventory_engagement(Tables(spark, folder).car))


def approx_top_viewed_cars(spark: SparkSession, folder: str) -> DataFrame:
    return ap.top_viewed_cars(Tables(spark, folder).product_view_history)


STREAM_VIEW_INGEST_SQL = """
SELECT DISTINCT product_view_id, customer_id, car_id, view_timestamp, time_on_page_seconds, source
FROM product_view_history
"""

STREAM_CAR_VIEW_COUNTS_SQL = """
SELECT car_id, count(DISTINCT product_view_id) AS views, max(view_timestamp) AS last_view_at
FROM product_view_history GROUP BY car_id
"""

STREAM_DAILY_VIEWERS_SQL = """
SELECT CAST(view_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT customer_id) AS viewers,
       count(DISTINCT product_view_id) AS views
FROM product_view_history WHERE view_timestamp IS NOT NULL GROUP BY 1
"""

STREAM_CONVERSION_FUNNEL_SQL = CONVERSION_FUNNEL_SQL
