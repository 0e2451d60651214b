"""Shipping reports.

Jobs take ``(spark, folder)``; ``*_SQL`` constants state each result in plain
SQL (DuckDB dialect) for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardline.operators import customers as cu
from yardline.operators import shipping as sh
from yardline.plans.customer_reports import STANDARDIZE_BUYER_COUNTRIES_SQL
from yardline.sources.tables import Tables


def shipping_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sh.shipping_status_counts(Tables(spark, folder).shipping_logistics)


def carrier_performance(spark: SparkSession, folder: str) -> DataFrame:
    return sh.carrier_performance(Tables(spark, folder).shipping_logistics)


def carrier_performance_by_destination(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    buyers = cu.with_standard_country(t.buyer.select("customer_id", "country"), t.geo_place)
    return sh.carrier_performance_by_destination(t.shipping_logistics, t.order_item, t.purchase_order, buyers)


def in_transit_shipments(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sh.in_transit_shipments(t.shipping_logistics, t.order_item, t.car, t.purchase_order, t.buyer,
                                   t.auction_supplier)


def normalize_shipment_locations(spark: SparkSession, folder: str) -> DataFrame:
    return sh.normalize_shipment_locations(Tables(spark, folder).shipping_logistics)


def geocode_in_transit(spark: SparkSession, folder: str) -> DataFrame:
    return sh.geocode_in_transit(in_transit_shipments(spark, folder), Tables(spark, folder).geo_place)


def shipment_routes(spark: SparkSession, folder: str) -> DataFrame:
    return sh.shipment_routes(geocode_in_transit(spark, folder))


def late_shipments(spark: SparkSession, folder: str) -> DataFrame:
    return sh.late_shipments(Tables(spark, folder).shipping_logistics)


SHIPPING_STATUS_COUNTS_SQL = """
SELECT delivery_status, count(*) AS shipments,
       count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM shipping_logistics) AS share
FROM shipping_logistics GROUP BY delivery_status
"""

_DELIVERED = ("delivery_status = 'delivered' AND ship_date IS NOT NULL AND actual_arrival_date IS NOT NULL")
_CARRIER_AGGS = """count(*) AS shipments, avg(CAST(shipping_cost_jpy AS DOUBLE)) AS average_cost_jpy,
       avg((epoch_us(actual_arrival_date) - epoch_us(ship_date)) / 86400000000.0) AS average_delivery_days"""

CARRIER_PERFORMANCE_SQL = f"""
SELECT shipping_company_name, {_CARRIER_AGGS}
FROM shipping_logistics WHERE {_DELIVERED} GROUP BY shipping_company_name
"""

CARRIER_PERFORMANCE_BY_DESTINATION_SQL = f"""
WITH s AS ({STANDARDIZE_BUYER_COUNTRIES_SQL})
SELECT sl.shipping_company_name, s.standard_country AS destination_country, {_CARRIER_AGGS}
FROM shipping_logistics sl JOIN order_item i ON i.order_item_id = sl.order_item_id
JOIN purchase_order o ON o.order_id = i.order_id
JOIN buyer b ON b.customer_id = o.customer_id
LEFT JOIN s ON s.raw_country = b.country
WHERE sl.{_DELIVERED}
GROUP BY ALL
"""

IN_TRANSIT_SHIPMENTS_SQL = """
SELECT sl.shipping_id, sl.tracking_number, sl.shipping_company_name, sl.ship_date, sl.estimated_arrival_date,
       sl.current_location, sl.shipping_cost_jpy, c.make, c.model, s.location AS origin_location,
       concat(coalesce(b.city, ''), ', ', coalesce(b.country, '')) AS destination_location
FROM shipping_logistics sl
JOIN order_item i ON i.order_item_id = sl.order_item_id
JOIN car c ON c.car_id = i.car_id
JOIN auction_supplier s ON s.supplier_id = c.supplier_id
JOIN purchase_order o ON o.order_id = i.order_id
JOIN buyer b ON b.customer_id = o.customer_id
WHERE sl.delivery_status = 'in_transit'
ORDER BY sl.estimated_arrival_date ASC NULLS LAST, sl.shipping_id
"""


def _normalize_sql(col: str) -> str:
    """Location normalization as a SQL expression over ``col``."""
    s = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    rest_t = f"regexp_replace(substr({s}, 15), '^\\s+|\\s+$', '', 'g')"
    rest_p = f"regexp_replace(substr({s}, 9), '^\\s+|\\s+$', '', 'g')"
    return (f"nullif(CASE WHEN lower({s}) LIKE 'in transit to %' AND length({s}) > 14 THEN {rest_t} "
            f"WHEN lower({s}) LIKE 'port of %' AND length({s}) > 8 THEN "
            f"CASE WHEN contains({rest_p}, 'Osaka') OR contains({rest_p}, 'Kyoto') "
            f"THEN {rest_p} || ', Japan' ELSE {rest_p} END "
            f"ELSE {s} END, '')")


NORMALIZE_SHIPMENT_LOCATIONS_SQL = f"""
SELECT current_location AS raw_location, {_normalize_sql('current_location')} AS place,
       count(*) AS shipments
FROM shipping_logistics GROUP BY current_location
"""

GEOCODE_IN_TRANSIT_SQL = f"""
WITH t AS ({IN_TRANSIT_SHIPMENTS_SQL}),
g AS (SELECT lower(place_name) AS k, latitude, longitude FROM geo_place)
SELECT t.shipping_id, go.latitude AS origin_lat, go.longitude AS origin_lon,
       gd.latitude AS destination_lat, gd.longitude AS destination_lon,
       gc.latitude AS current_lat, gc.longitude AS current_lon
FROM t
LEFT JOIN g go ON go.k = lower({_normalize_sql('t.origin_location')})
LEFT JOIN g gd ON gd.k = lower({_normalize_sql('t.destination_location')})
LEFT JOIN g gc ON gc.k = lower({_normalize_sql('t.current_location')})
"""

SHIPMENT_ROUTES_SQL = f"""
WITH g AS ({GEOCODE_IN_TRANSIT_SQL})
SELECT shipping_id, 'planned' AS kind, origin_lat AS from_lat, origin_lon AS from_lon,
       destination_lat AS to_lat, destination_lon AS to_lon FROM g
WHERE origin_lat IS NOT NULL AND origin_lon IS NOT NULL
  AND destination_lat IS NOT NULL AND destination_lon IS NOT NULL
UNION ALL
SELECT shipping_id, 'travelled', origin_lat, origin_lon, current_lat, current_lon FROM g
WHERE origin_lat IS NOT NULL AND origin_lon IS NOT NULL AND current_lat IS NOT NULL AND current_lon IS NOT NULL
UNION ALL
SELECT shipping_id, 'origin', origin_lat, origin_lon, NULL, NULL FROM g
WHERE origin_lat IS NOT NULL AND origin_lon IS NOT NULL
UNION ALL
SELECT shipping_id, 'destination', destination_lat, destination_lon, NULL, NULL FROM g
WHERE destination_lat IS NOT NULL AND destination_lon IS NOT NULL
UNION ALL
SELECT shipping_id, 'current', current_lat, current_lon, NULL, NULL FROM g
WHERE current_lat IS NOT NULL AND current_lon IS NOT NULL
"""

LATE_SHIPMENTS_SQL = """
SELECT shipping_id, shipping_company_name, delivery_status, estimated_arrival_date, actual_arrival_date,
       CAST(floor((epoch_us(coalesce(actual_arrival_date, TIMESTAMPTZ '2025-01-01 00:00:00+00'))
                   - epoch_us(estimated_arrival_date)) / 86400000000.0) AS BIGINT) AS days_late
FROM shipping_logistics
WHERE estimated_arrival_date IS NOT NULL
  AND (actual_arrival_date > estimated_arrival_date
       OR (actual_arrival_date IS NULL AND delivery_status IN ('in_transit', 'delayed')
           AND estimated_arrival_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'))
"""
