"""Sales reports: revenue by period, by make and model, the make/model
hierarchy, the order-total check, revenue per RFM segment and the
performance of each auction supplier as a source of stock that sells.

Jobs take ``(spark, folder)``; ``*_SQL`` constants state each result in plain
SQL (DuckDB dialect) for testing.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yardline.operators import customers as cu
from yardline.operators import sales as sa
from yardline.plans.customer_reports import RFM_SEGMENTS_SQL
from yardline.plans.ingest_jobs import fresh_store
from yardline.sources.tables import Tables


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sa.sales_by_period(t.purchase_order, t.order_item, "month")


def sales_by_week(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sa.sales_by_period(t.purchase_order, t.order_item, "week")


def sales_by_day(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sa.sales_by_period(t.purchase_order, t.order_item, "day")


def sales_by_make_model(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sa.sales_by_make_model(t.order_item, t.car, t.purchase_order)


def sales_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    return sa.sales_hierarchy(sales_by_make_model(spark, folder))


def order_revenue_check(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sa.order_revenue_check(t.purchase_order, t.order_item)


def segment_revenue_by_make(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    segments = cu.rfm_segments(cu.rfm_metrics(t.buyer, t.purchase_order))
    return sa.segment_revenue_by_make(t.order_item, t.car, t.purchase_order, segments)


def supplier_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sa.supplier_performance(t.car, t.order_item, t.purchase_order, t.auction_supplier)


def _sales_by_period_sql(period_expr: str) -> str:
    return f"""
SELECT {period_expr} AS order_period,
       CAST(sum(o.total_amount_jpy) AS DECIMAL(25,2)) AS total_revenue,
       CAST(sum(o.total_amount_jpy) FILTER (WHERE i.rn = 1) AS DECIMAL(25,2)) AS order_revenue,
       CAST(count(*) AS BIGINT) AS cars_sold
FROM purchase_order o
JOIN (SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY order_item_id) AS rn
      FROM order_item) i ON i.order_id = o.order_id
WHERE o.order_status <> 'cancelled'
GROUP BY 1
"""


def employee_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sa.employee_sales(Tables(spark, folder).purchase_order)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare payments with orders; payments of unknown orders are set aside in a table of their own."""
    t = Tables(spark, folder)
    run = fresh_store(spark, "payment_reconciliation").begin()
    run.write("payments_without_order", t.payment_transaction.join(t.purchase_order, "order_id", "left_anti"))
    report = run.write("payment_reconciliation", sa.payment_reconciliation(t.purchase_order, t.payment_transaction))
    run.publish({"job": "payment_reconciliation"})
    return report


FIRST_MONTH, MONTHS = date(2021, 1, 1), 48


def sales_for_any_span(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, distinct and returning customers of every span of months from 2021 to 2024, ready to be picked from."""
    t = Tables(spark, folder)
    return sa.sales_by_span(sa.span_gains(t.purchase_order, t.order_item, FIRST_MONTH, MONTHS), FIRST_MONTH, MONTHS)



SALES_BY_MONTH_SQL = _sales_by_period_sql(
    "CAST(date_trunc('month', o.order_date AT TIME ZONE 'UTC') AS DATE)")
SALES_BY_WEEK_SQL = _sales_by_period_sql(
    "CAST(date_trunc('week', o.order_date AT TIME ZONE 'UTC') AS DATE)")
SALES_BY_DAY_SQL = _sales_by_period_sql("CAST(o.order_date AT TIME ZONE 'UTC' AS DATE)")

SALES_BY_MAKE_MODEL_SQL = """
SELECT c.make, c.model, CAST(count(*) AS BIGINT) AS units_sold,
       CAST(sum(i.unit_price_jpy) AS DECIMAL(25,2)) AS total_revenue_jpy
FROM order_item i JOIN car c ON c.car_id = i.car_id
JOIN purchase_order o ON o.order_id = i.order_id
WHERE o.order_status <> 'cancelled'
GROUP BY c.make, c.model
"""

SALES_HIERARCHY_SQL = f"""
WITH m AS ({SALES_BY_MAKE_MODEL_SQL})
SELECT 'all' AS level, NULL AS make, NULL AS model,
       CAST(coalesce(sum(units_sold), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(total_revenue_jpy), 0) AS DECIMAL(25,2)) AS total_revenue_jpy FROM m
UNION ALL
SELECT 'make', make, NULL, CAST(sum(units_sold) AS BIGINT), CAST(sum(total_revenue_jpy) AS DECIMAL(25,2))
FROM m GROUP BY make
UNION ALL
SELECT 'model', make, model, units_sold, total_revenue_jpy FROM m
"""

ORDER_REVENUE_CHECK_SQL = """
WITH i AS (SELECT order_id, count(*) AS item_rows, sum(unit_price_jpy) AS items_total
           FROM order_item GROUP BY order_id)
SELECT o.order_id, o.total_amount_jpy,
       CAST(coalesce(i.item_rows, 0) AS BIGINT) AS item_rows,
       CAST(coalesce(i.items_total, 0) AS DECIMAL(25,2)) AS items_total_jpy,
       CAST(o.total_amount_jpy - coalesce(i.items_total, 0) AS DECIMAL(26,2)) AS difference_jpy,
       CAST(CASE WHEN o.order_status <> 'cancelled' THEN coalesce(i.item_rows, 0) ELSE 0 END AS BIGINT)
         AS counted_in_sales
FROM purchase_order o LEFT JOIN i ON i.order_id = o.order_id
"""

SEGMENT_REVENUE_BY_MAKE_SQL = f"""
WITH seg AS ({RFM_SEGMENTS_SQL})
SELECT seg.rfm_segment, c.make, CAST(count(*) AS BIGINT) AS units_sold,
       CAST(sum(i.unit_price_jpy) AS DECIMAL(25,2)) AS total_revenue_jpy
FROM order_item i JOIN car c ON c.car_id = i.car_id
JOIN purchase_order o ON o.order_id = i.order_id AND o.order_status <> 'cancelled'
JOIN seg ON seg.customer_id = o.customer_id
GROUP BY seg.rfm_segment, c.make
"""

SUPPLIER_PERFORMANCE_SQL = """
WITH per_car AS (
  SELECT i.car_id, sum(i.unit_price_jpy) AS revenue, min(o.order_date) AS first_order_at
  FROM order_item i JOIN purchase_order o ON o.order_id = i.order_id
  WHERE o.order_status NOT IN ('cancelled', 'pending_confirmation')
  GROUP BY i.car_id),
per_supplier AS (
  SELECT c.supplier_id, count(*) AS cars_listed, count(p.revenue) AS cars_sold,
         sum(p.revenue) AS item_revenue_jpy,
         avg((epoch_us(p.first_order_at) - epoch_us(c.date_added_to_inventory)) / 86400000000.0)
           AS mean_days_to_order
  FROM car c LEFT JOIN per_car p ON p.car_id = c.car_id
  GROUP BY c.supplier_id)
SELECT s.supplier_id, s.supplier_name, CAST(coalesce(p.cars_listed, 0) AS BIGINT) AS cars_listed,
       CAST(coalesce(p.cars_sold, 0) AS BIGINT) AS cars_sold,
       CAST(coalesce(p.item_revenue_jpy, 0) AS DECIMAL(25,2)) AS item_revenue_jpy,
       CAST(p.mean_days_to_order AS DOUBLE) AS mean_days_to_order
FROM auction_supplier s LEFT JOIN per_supplier p ON p.supplier_id = s.supplier_id
"""

EMPLOYEE_SALES_SQL = """
SELECT managed_by_employee_id AS employee_id, count(*) AS orders,
       count(*) FILTER (WHERE order_status = 'cancelled') AS cancelled_orders,
       count(DISTINCT customer_id) FILTER (WHERE order_status <> 'cancelled') AS customers,
       CAST(coalesce(sum(total_amount_jpy) FILTER (WHERE order_status <> 'cancelled'), 0) AS DECIMAL(25,2)) AS revenue_jpy
FROM purchase_order GROUP BY managed_by_employee_id
"""

PAYMENT_RECONCILIATION_SQL = """
WITH r AS (
  SELECT *, payment_gateway_ref_id IS NOT NULL AND row_number() OVER (
           PARTITION BY order_id, payment_gateway_ref_id
           ORDER BY transaction_id, amount_jpy, transaction_status) > 1 AS again
  FROM payment_transaction),
p AS (
  SELECT order_id, count(*) FILTER (WHERE again) AS double_booked,
         coalesce(sum(amount_jpy) FILTER (WHERE transaction_status = 'completed' AND NOT again), 0) AS paid,
         coalesce(sum(amount_jpy) FILTER (WHERE transaction_status = 'refunded' AND NOT again), 0) AS refunded,
         list(transaction_status) FILTER (WHERE NOT again) AS states
  FROM r GROUP BY order_id),
d AS (
  SELECT o.order_id, o.total_amount_jpy, CAST(coalesce(paid, 0) AS DECIMAL(25,2)) AS paid_jpy,
         CAST(coalesce(refunded, 0) AS DECIMAL(25,2)) AS refunded_jpy,
         CAST(o.total_amount_jpy - coalesce(paid, 0) AS DECIMAL(26,2)) AS balance_jpy,
         coalesce(double_booked, 0) AS double_booked, o.payment_status,
         CASE WHEN list_contains(states, 'completed') AND o.total_amount_jpy <= paid THEN 'paid'
              WHEN list_contains(states, 'completed') THEN 'partially_paid'
              WHEN list_contains(states, 'refunded') THEN 'refunded'
              WHEN list_contains(states, 'pending') THEN 'pending'
              WHEN list_contains(states, 'failed') THEN 'failed' ELSE 'pending' END AS derived_status
  FROM purchase_order o LEFT JOIN p USING (order_id))
SELECT *, coalesce(derived_status = payment_status, false) AS agrees FROM d
"""

SALES_FOR_ANY_SPAN_SQL = """
WITH months AS (SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS m),
cars AS (SELECT order_id, count(*) AS n FROM order_item GROUP BY order_id),
kept AS (
  SELECT o.customer_id, o.total_amount_jpy, cars.n, CAST(date_trunc('month', o.order_date AT TIME ZONE 'UTC') AS DATE) AS m
  FROM purchase_order o JOIN cars USING (order_id) WHERE o.order_status <> 'cancelled' AND o.order_date IS NOT NULL),
buyers AS (
  SELECT a.m AS first_month, b.m AS last_month, k.customer_id, count(k.m) AS orders, sum(k.n) AS cars_sold,
         sum(k.total_amount_jpy) AS revenue
  FROM months a JOIN months b ON a.m <= b.m LEFT JOIN kept k ON k.m BETWEEN a.m AND b.m GROUP BY ALL)
SELECT first_month, last_month, CAST(sum(orders) AS BIGINT) AS orders, CAST(coalesce(sum(cars_sold), 0) AS BIGINT) AS cars_sold,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(25,2)) AS order_revenue_jpy, count(customer_id) AS customers,
       count(*) FILTER (customer_id IS NOT NULL AND orders > 1) AS returning_customers
FROM buyers GROUP BY first_month, last_month
"""
