"""Scheduled refresh of every dashboard table, published together.

The refresh writes each table of the dashboard's tabs (sales, funnel,
inventory, customers, RFM, shipping) into one new version of a store and
publishes the version only after all are written, so the dashboard never
reads a mix of old and new tables.  Tables that feed others (RFM metrics,
available inventory, in-transit shipments) are written first and the
dependent tables are computed from the written copies, so no input plan runs
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.operators import customers as cu
from yardline.operators import funnel as fu
from yardline.operators import inventory as inv
from yardline.operators import sales as sa
from yardline.operators import shipping as sh
from yardline.session import shared_dir
from yardline.sources.store import TableStore
from yardline.sources.tables import Tables


def refresh_dashboard(spark: SparkSession, folder: str, store: TableStore) -> str:
    """Recompute all dashboard tables from ``folder`` and publish them as one version.

    Tables are written in three waves; the tables of a wave are independent
    and written by concurrent jobs, and later waves read earlier waves'
    written copies.
    """
    t = Tables(spark, folder)
    run = store.begin()
    first = {f"sales_by_{period}": sa.sales_by_period(t.purchase_order, t.order_item, period)
             for period in sa.PERIODS}
    first.update({
        "sales_by_make_model": sa.sales_by_make_model(t.order_item, t.car, t.purchase_order),
        "conversion_funnel": fu.conversion_funnel(t.product_view_history, t.shopping_cart, t.cart_item,
                                                  t.purchase_order),
        "top_abandoned_cars": fu.top_abandoned_cars(t.cart_item, t.car, t.order_item, t.purchase_order),
        "inventory_engagement": inv.inventory_engagement(t.car),
        "customers_by_country": cu.customers_by_country(t.buyer),
        "country_coverage": cu.country_coverage(t.buyer, t.geo_place),
        "rfm_metrics": cu.rfm_metrics(t.buyer, t.purchase_order),
        "shipping_status_counts": sh.shipping_status_counts(t.shipping_logistics),
        "carrier_performance": sh.carrier_performance(t.shipping_logistics),
        "in_transit_shipments": sh.in_transit_shipments(
            t.shipping_logistics, t.order_item, t.car, t.purchase_order, t.buyer, t.auction_supplier),
    })
    w1 = run.write_all(first)
    stock = w1["inventory_engagement"]
    w2 = run.write_all({
        "sales_hierarchy": sa.sales_hierarchy(w1["sales_by_make_model"]),
        "funnel_conversion_rates": fu.funnel_conversion_rates(w1["conversion_funnel"]),
        "inventory_kpis": inv.inventory_kpis(stock),
        "inventory_age_histogram": inv.inventory_age_histogram(spark, stock),
        "high_views_low_engagement": inv.high_views_low_engagement(stock),
        "hidden_gems": inv.hidden_gems(stock),
        "rfm_segments": cu.rfm_segments(w1["rfm_metrics"]),
        "geocode_in_transit": sh.geocode_in_transit(w1["in_transit_shipments"], t.geo_place),
    })
    run.write_all({
        "rfm_segment_counts": cu.rfm_segment_counts(w2["rfm_segments"]),
        "shipment_routes": sh.shipment_routes(w2["geocode_in_transit"]),
    })
    return run.publish({"job": "dashboard_refresh"})


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh into the shared dashboard store; one row per published table with its row count."""
    store = TableStore(spark, f"{shared_dir(spark)}/yardline/dashboard")
    version = refresh_dashboard(spark, folder, store)
    tables = [v for v in store.read_marker(version)["tables"]]
    counts = [store.read(name, version=version).agg(F.lit(name).alias("table_name"),
                                                    F.count(F.lit(1)).alias("rows")) for name in tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.withColumn("version", F.lit(version))
