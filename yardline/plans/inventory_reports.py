"""Inventory reports over available stock.

Jobs take ``(spark, folder)``; ``*_SQL`` constants state each result in plain
SQL (DuckDB dialect) for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardline.operators import inventory as inv
from yardline.sources.tables import Tables


def inventory_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return inv.inventory_engagement(Tables(spark, folder).car)


def inventory_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return inv.inventory_kpis(inventory_engagement(spark, folder))


def inventory_aging_by_make(spark: SparkSession, folder: str) -> DataFrame:
    return inv.inventory_aging_by_make(inventory_engagement(spark, folder))


def inventory_age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return inv.inventory_age_histogram(spark, inventory_engagement(spark, folder))


def high_views_low_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return inv.high_views_low_engagement(inventory_engagement(spark, folder))


def hidden_gems(spark: SparkSession, folder: str) -> DataFrame:
    return inv.hidden_gems(inventory_engagement(spark, folder))


def stock_history_by_day(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return inv.stock_history_by_day(t.car, t.order_item, t.purchase_order)


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    return inv.table_preview(Tables(spark, folder).car, "car_id")


INVENTORY_ENGAGEMENT_SQL = """
SELECT car_id, make, model, year, view_count, add_to_cart_count, add_to_wishlist_count,
       current_listing_price_jpy, date_added_to_inventory,
       add_to_cart_count + add_to_wishlist_count AS engagement_score,
       CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(date_added_to_inventory))
                  / 86400000000.0) AS BIGINT) AS inventory_age_days
FROM car WHERE status = 'available'
"""

INVENTORY_KPIS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS available_cars,
       CAST(coalesce(sum(current_listing_price_jpy), 0) AS DECIMAL(25,2)) AS total_listing_value_jpy,
       avg(inventory_age_days) AS mean_age_days
FROM ({INVENTORY_ENGAGEMENT_SQL}) e
"""

INVENTORY_AGING_BY_MAKE_SQL = f"""
SELECT make, CAST(count(*) AS BIGINT) AS available_cars,
       CAST(sum(current_listing_price_jpy) AS DECIMAL(25,2)) AS total_listing_value_jpy,
       avg(inventory_age_days) AS mean_age_days, max(inventory_age_days) AS max_age_days
FROM ({INVENTORY_ENGAGEMENT_SQL}) e GROUP BY make
"""

INVENTORY_AGE_HISTOGRAM_SQL = f"""
WITH a AS (SELECT inventory_age_days AS a FROM ({INVENTORY_ENGAGEMENT_SQL}) e
           WHERE inventory_age_days IS NOT NULL),
r AS (SELECT min(a) AS lo, max(a) AS hi, count(*) AS n FROM a),
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 21) t(b), r WHERE r.hi > r.lo
         UNION ALL SELECT 1 FROM r WHERE r.hi = r.lo),
counts AS (SELECT CASE WHEN r.hi = r.lo THEN 1
                       ELSE least(CAST((20 * (a.a - r.lo)) // (r.hi - r.lo) AS INTEGER) + 1, 20) END AS bin,
                  count(*) AS cars
           FROM a, r GROUP BY 1)
SELECT bins.bin,
       CAST(r.lo AS DOUBLE) + (bins.bin - 1) * CAST(r.hi - r.lo AS DOUBLE) / CASE WHEN r.hi = r.lo THEN 1 ELSE 20 END
         AS bin_start,
       CAST(r.lo AS DOUBLE) + CASE WHEN r.hi = r.lo THEN 0 ELSE bins.bin * CAST(r.hi - r.lo AS DOUBLE) / 20 END
         AS bin_end,
       CAST(coalesce(counts.cars, 0) AS BIGINT) AS cars
FROM bins CROSS JOIN r LEFT JOIN counts ON counts.bin = bins.bin
"""

_VIEWED_SQL = f"SELECT * FROM ({INVENTORY_ENGAGEMENT_SQL}) e WHERE view_count > 0"
_LIST = "car_id, make, model, year, view_count, engagement_score, inventory_age_days"

HIGH_VIEWS_LOW_ENGAGEMENT_SQL = f"""
WITH p AS ({_VIEWED_SQL}), q AS (SELECT quantile_cont(view_count, 0.75) AS q FROM p)
SELECT {_LIST} FROM p, q WHERE view_count >= q.q AND engagement_score < 1
"""

HIDDEN_GEMS_SQL = f"""
WITH p AS ({_VIEWED_SQL}), q AS (SELECT quantile_cont(view_count, 0.75) AS q FROM p)
SELECT {_LIST} FROM p, q WHERE view_count < q.q AND engagement_score >= 1
"""

TABLE_PREVIEW_SQL = """
SELECT * FROM car ORDER BY car_id LIMIT 100
"""

STOCK_HISTORY_BY_DAY_SQL = """
WITH s AS (
  SELECT c.car_id, c.make, c.current_listing_price_jpy AS price, c.status,
         CAST(c.date_added_to_inventory AT TIME ZONE 'UTC' AS DATE) AS came,
         (SELECT CAST(min(o.order_date) AT TIME ZONE 'UTC' AS DATE) FROM order_item i JOIN purchase_order o USING (order_id)
          WHERE i.car_id = c.car_id AND o.order_date >= c.date_added_to_inventory
            AND o.order_status NOT IN ('cancelled', 'pending_confirmation')) AS went
  FROM car c WHERE c.date_added_to_inventory IS NOT NULL),
k AS (SELECT * FROM s WHERE went IS NOT NULL OR status <> 'sold'),
d AS (SELECT make, CAST(unnest(generate_series(min(came), DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day
      FROM k GROUP BY make)
SELECT d.make, d.day, count(*) FILTER (WHERE came = day) AS cars_added, count(*) FILTER (WHERE went = day) AS cars_sold,
       count(*) FILTER (WHERE went IS NULL OR went > day) AS cars_in_stock,
       CAST(coalesce(sum(price) FILTER (WHERE went IS NULL OR went > day), 0) AS DECIMAL(25,2)) AS stock_value_jpy
FROM d JOIN k ON k.make = d.make AND k.came <= d.day GROUP BY d.make, d.day
"""
