"""Funnel and abandoned-cart reports.

Jobs take ``(spark, folder)``; ``*_SQL`` constants state each result in plain
SQL (DuckDB dialect) for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.operators import customers as cu
from yardline.operators import funnel as fu
from yardline.plans.customer_reports import STANDARDIZE_BUYER_COUNTRIES_SQL
from yardline.sources.tables import Tables


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fu.conversion_funnel(t.product_view_history, t.shopping_cart, t.cart_item, t.purchase_order)


def funnel_conversion_rates(spark: SparkSession, folder: str) -> DataFrame:
    return fu.funnel_conversion_rates(conversion_funnel(spark, folder))


def funnel_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fu.funnel_by_month(t.product_view_history, t.shopping_cart, t.cart_item, t.purchase_order)


def funnel_by_country(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    members = fu.stage_members(t.product_view_history, t.shopping_cart, t.cart_item, t.purchase_order)
    typed = fu.funnel_by_group(members, t.buyer.select("customer_id", "country"), "country")
    # Only the few counts per country as typed meet the standard names.
    counts = cu.with_standard_country(typed, t.geo_place, spellings=t.buyer.select("country"))
    return counts.groupBy(F.col("standard_country").alias("country")).agg(
        *[F.sum(c).alias(c) for c in ("viewers", "cart_adders", "purchasers")])


def top_abandoned_cars(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fu.top_abandoned_cars(t.cart_item, t.car, t.order_item, t.purchase_order)


def abandoned_cars_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fu.abandoned_cars_by_supplier(t.cart_item, t.car, t.order_item, t.purchase_order,
                                         t.auction_supplier)


def car_engagement_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fu.car_engagement_summary(t.car, t.product_view_history, t.cart_item, t.order_item,
                                     t.purchase_order)


def cart_to_order_lag(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return fu.cart_to_order_lag(t.cart_item, t.shopping_cart, t.order_item, t.purchase_order, t.car)


_VALID = "order_status NOT IN ('cancelled', 'pending_confirmation')"

CONVERSION_FUNNEL_SQL = f"""
SELECT 1 AS stage_order, 'Unique Product Viewers' AS stage,
       (SELECT count(DISTINCT customer_id) FROM product_view_history) AS customers
UNION ALL
SELECT 2, 'Added to Cart',
       (SELECT count(DISTINCT sc.customer_id) FROM shopping_cart sc JOIN cart_item ci ON ci.cart_id = sc.cart_id)
UNION ALL
SELECT 3, 'Placed Order', (SELECT count(DISTINCT customer_id) FROM purchase_order WHERE {_VALID})
"""

FUNNEL_CONVERSION_RATES_SQL = f"""
SELECT stage_order, stage, customers,
       CAST(customers AS DOUBLE) / nullif(lag(customers) OVER (ORDER BY stage_order), 0) AS share_of_previous
FROM ({CONVERSION_FUNNEL_SQL}) f
"""

FUNNEL_BY_MONTH_SQL = f"""
WITH m AS (
  SELECT CAST(date_trunc('month', view_timestamp AT TIME ZONE 'UTC') AS DATE) AS month, 1 AS s, customer_id
  FROM product_view_history
  UNION ALL
  SELECT CAST(date_trunc('month', ci.added_date AT TIME ZONE 'UTC') AS DATE), 2, sc.customer_id
  FROM cart_item ci JOIN shopping_cart sc ON sc.cart_id = ci.cart_id
  UNION ALL
  SELECT CAST(date_trunc('month', order_date AT TIME ZONE 'UTC') AS DATE), 3, customer_id
  FROM purchase_order WHERE {_VALID})
SELECT month,
       count(DISTINCT customer_id) FILTER (WHERE s = 1) AS viewers,
       count(DISTINCT customer_id) FILTER (WHERE s = 2) AS cart_adders,
       count(DISTINCT customer_id) FILTER (WHERE s = 3) AS purchasers
FROM m WHERE month IS NOT NULL GROUP BY month
"""

FUNNEL_BY_COUNTRY_SQL = f"""
WITH s AS ({STANDARDIZE_BUYER_COUNTRIES_SQL}),
members AS (
  SELECT DISTINCT 1 AS st, customer_id FROM product_view_history
  UNION ALL
  SELECT DISTINCT 2, sc.customer_id FROM shopping_cart sc JOIN cart_item ci ON ci.cart_id = sc.cart_id
  UNION ALL
  SELECT DISTINCT 3, customer_id FROM purchase_order WHERE {_VALID}),
geo AS (SELECT b.customer_id, s.standard_country FROM buyer b LEFT JOIN s ON s.raw_country = b.country)
SELECT g.standard_country AS country,
       count(DISTINCT m.customer_id) FILTER (WHERE st = 1) AS viewers,
       count(DISTINCT m.customer_id) FILTER (WHERE st = 2) AS cart_adders,
       count(DISTINCT m.customer_id) FILTER (WHERE st = 3) AS purchasers
FROM members m LEFT JOIN geo g ON g.customer_id = m.customer_id
GROUP BY g.standard_country
"""

_ABANDONED_SQL = f"""
SELECT ci.car_id, count(*) AS times_added_to_cart
FROM cart_item ci
WHERE ci.car_id IN (SELECT car_id FROM car)
  AND ci.car_id NOT IN (SELECT i.car_id FROM order_item i JOIN purchase_order o ON o.order_id = i.order_id
                        WHERE o.{_VALID})
GROUP BY ci.car_id
"""

TOP_ABANDONED_CARS_SQL = f"""
SELECT c.car_id, c.make, c.model, c.year, c.current_listing_price_jpy,
       CAST(a.times_added_to_cart AS BIGINT) AS times_added_to_cart
FROM ({_ABANDONED_SQL}) a JOIN car c ON c.car_id = a.car_id
ORDER BY a.times_added_to_cart DESC, c.car_id LIMIT 10
"""

ABANDONED_CARS_BY_SUPPLIER_SQL = f"""
SELECT c.supplier_id, s.supplier_name, CAST(count(*) AS BIGINT) AS abandoned_cars,
       CAST(sum(a.times_added_to_cart) AS BIGINT) AS cart_adds
FROM ({_ABANDONED_SQL}) a JOIN car c ON c.car_id = a.car_id
LEFT JOIN auction_supplier s ON s.supplier_id = c.supplier_id
GROUP BY c.supplier_id, s.supplier_name
"""

CAR_ENGAGEMENT_SUMMARY_SQL = f"""
SELECT c.car_id,
  CAST((SELECT count(DISTINCT product_view_id) FROM product_view_history v WHERE v.car_id = c.car_id) AS BIGINT)
    AS views,
  CAST((SELECT count(DISTINCT customer_id) FROM product_view_history v WHERE v.car_id = c.car_id) AS BIGINT)
    AS viewers,
  CAST((SELECT count(*) FROM cart_item ci WHERE ci.car_id = c.car_id) AS BIGINT) AS cart_adds,
  CAST((SELECT count(DISTINCT i.order_id) FROM order_item i JOIN purchase_order o ON o.order_id = i.order_id
        WHERE i.car_id = c.car_id AND o.{_VALID}) AS BIGINT) AS valid_orders
FROM car c
"""

CART_TO_ORDER_LAG_SQL = f"""
WITH adds AS (
  SELECT ci.cart_item_id, ci.car_id, ci.added_date, sc.customer_id
  FROM cart_item ci JOIN shopping_cart sc ON sc.cart_id = ci.cart_id WHERE ci.added_date IS NOT NULL),
bought AS (
  SELECT DISTINCT o.customer_id, i.car_id, o.order_date
  FROM order_item i JOIN purchase_order o ON o.order_id = i.order_id
  WHERE o.{_VALID} AND o.order_date IS NOT NULL),
firsts AS (
  SELECT a.cart_item_id, a.car_id, a.added_date, min(b.order_date) AS ordered_at
  FROM adds a JOIN bought b ON b.customer_id = a.customer_id AND b.car_id = a.car_id
  WHERE b.order_date >= a.added_date
  GROUP BY a.cart_item_id, a.car_id, a.added_date)
SELECT c.make, count(*) AS cart_adds_ordered,
       quantile_cont(floor((epoch_us(f.ordered_at) - epoch_us(f.added_date)) / 86400000000.0), 0.5)
         AS median_days_to_order
FROM firsts f JOIN car c ON c.car_id = f.car_id
GROUP BY c.make
"""
