"""Reports on how customers browse and search.

Jobs take ``(spark, folder)``; ``*_SQL`` constants state each result in plain
SQL (DuckDB dialect) for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardline.operators import browsing as br
from yardline.operators.search import search_tables
from yardline.sources.tables import Tables


def browsing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return br.browsing_sessions(t.product_view_history, t.search_history)


def order_source_attribution(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return br.order_source_attribution(t.product_view_history, t.purchase_order)


def search_demand(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return br.search_demand(t.search_history, t.car)


def models_viewed_together(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return br.models_viewed_together(t.product_view_history, t.car)


SEARCHED_TABLES = ("buyer", "car", "purchase_order", "order_item", "payment_transaction", "shipping_logistics",
                   "wishlist_item", "review", "product_view_history", "auction_supplier")
NOT_SEARCHED = ("password_hash", "photos_url")


def search_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    """What customers searched for, looked up in the text of all tables and in the years of cars."""
    t = Tables(spark, folder)

    def searched(name: str) -> DataFrame:
        table = getattr(t, name)
        texts = [c for c, kind in table.dtypes if kind == "string" and c not in NOT_SEARCHED]
        return table.select(table.columns[0], *texts, *(["year"] if name == "car" else []))

    return search_tables(t.search_history.select("search_query"), {name: searched(name) for name in SEARCHED_TABLES})


BROWSING_SESSIONS_SQL = """
WITH e AS (
  SELECT customer_id, car_id, view_timestamp AS ts, 1 AS v
  FROM (SELECT DISTINCT product_view_id, customer_id, car_id, view_timestamp FROM product_view_history)
  UNION ALL
  SELECT customer_id, NULL, search_timestamp, 0 FROM search_history),
d AS (SELECT * FROM e WHERE ts IS NOT NULL AND customer_id IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY customer_id ORDER BY ts) AS before FROM d),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR ts - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY customer_id ORDER BY ts) AS n FROM g)
SELECT customer_id, min(ts) AS session_start, max(ts) AS session_end, CAST(sum(v) AS BIGINT) AS views,
       CAST(sum(1 - v) AS BIGINT) AS searches, count(DISTINCT car_id) AS cars_viewed
FROM s GROUP BY customer_id, n
"""

_SPACE = r"\s\x0B\x85\p{Z}"

ORDER_SOURCE_ATTRIBUTION_SQL = rf"""
WITH v AS (
  SELECT product_view_id, customer_id, view_timestamp,
         coalesce(nullif(lower(regexp_replace(source, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')), ''), 'unknown') AS source
  FROM product_view_history),
o AS (
  SELECT order_id, customer_id, total_amount_jpy, coalesce((
    SELECT v.source FROM v WHERE v.customer_id = p.customer_id AND v.view_timestamp <= p.order_date
    ORDER BY v.view_timestamp DESC, v.product_view_id DESC, v.source DESC LIMIT 1), '(no view)') AS source
  FROM purchase_order p WHERE order_status <> 'cancelled')
SELECT source, CAST(coalesce(views, 0) AS BIGINT) AS views, CAST(coalesce(orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(customers, 0) AS BIGINT) AS customers,
       CAST(coalesce(revenue, 0) AS DECIMAL(25,2)) AS order_revenue_jpy
FROM (SELECT source, count(DISTINCT product_view_id) AS views FROM v GROUP BY source) a
FULL JOIN (SELECT source, count(*) AS orders, count(DISTINCT customer_id) AS customers,
                  sum(total_amount_jpy) AS revenue FROM o GROUP BY source) b USING (source)
"""

SEARCH_DEMAND_SQL = rf"""
WITH q AS (
  SELECT array_to_string(regexp_extract_all(lower(search_query), '[^{_SPACE}]+'), ' ') AS query, customer_id,
         result_count FROM search_history),
d AS (SELECT query, count(*) AS searches, count(DISTINCT customer_id) AS customers,
             count(*) FILTER (WHERE result_count = 0) AS zero_result_searches
      FROM q WHERE query <> '' GROUP BY query),
c AS (SELECT regexp_extract_all(lower(concat_ws(' ', make, model, color, year)), '[^{_SPACE}]+') AS w
      FROM car WHERE status = 'available')
SELECT d.*, (SELECT count(*) FROM c WHERE list_has_all(c.w, string_split(d.query, ' '))) AS cars_available FROM d
"""

MODELS_VIEWED_TOGETHER_SQL = """
WITH s AS (SELECT DISTINCT v.customer_id, c.make, c.model FROM product_view_history v JOIN car c USING (car_id)),
m AS (SELECT make, model, count(customer_id) AS n FROM s GROUP BY make, model),
p AS (SELECT a.make AS make_a, a.model AS model_a, b.make AS make_b, b.model AS model_b, count(*) AS viewers_both
      FROM s a JOIN s b ON a.customer_id = b.customer_id AND (a.make < b.make OR a.make = b.make AND a.model < b.model)
      GROUP BY ALL)
SELECT make_a, model_a, make_b, model_b, a.n AS viewers_a, b.n AS viewers_b, viewers_both,
       CAST(viewers_both AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM s) / (a.n * b.n) AS lift
FROM p JOIN m a ON a.make = make_a AND a.model = model_a JOIN m b ON b.make = make_b AND b.model = model_b
"""

SEARCH_ALL_TABLES_SQL = r"""
WITH texts AS (
  SELECT 'buyer' AS table_name, customer_id AS row_id, concat_ws(' ', first_name, last_name, email, phone_number,
    address_line1, address_line2, city, state_province, postal_code, country, preferred_contact_method) AS t FROM buyer
  UNION SELECT 'car', car_id, concat_ws(' ', vin, chassis_code, make, model, color, steering_side, description,
    status, auction_lot_number, year) FROM car
  UNION SELECT 'purchase_order', order_id, concat_ws(' ', order_status, payment_status, currency) FROM purchase_order
  UNION SELECT 'order_item', order_item_id, concat_ws(' ', item_status, customs_documentation_status) FROM order_item
  UNION SELECT 'payment_transaction', transaction_id,
    concat_ws(' ', payment_method, transaction_status, payment_gateway_ref_id) FROM payment_transaction
  UNION SELECT 'shipping_logistics', shipping_id, concat_ws(' ', shipping_company_name, tracking_number,
    current_location, delivery_status, container_id) FROM shipping_logistics
  UNION SELECT 'wishlist_item', wishlist_item_id, notification_preference FROM wishlist_item
  UNION SELECT 'review', review_id, comment FROM review
  UNION SELECT 'product_view_history', product_view_id, source FROM product_view_history
  UNION SELECT 'auction_supplier', supplier_id,
    concat_ws(' ', supplier_name, contact_person, phone_number, email, website, location) FROM auction_supplier),
r AS (SELECT table_name, row_id, regexp_extract_all(lower(t), '[\p{L}\p{M}\p{Nd}]+') AS w FROM texts),
q AS (SELECT DISTINCT regexp_extract_all(lower(search_query), '[\p{L}\p{M}\p{Nd}]+') AS terms FROM search_history),
h AS (SELECT array_to_string(terms, ' ') AS query, table_name, row_id,
             len(list_filter(w, lambda x: list_contains(terms, x))) / len(w) AS score
      FROM q JOIN r ON list_has_all(w, terms) WHERE len(terms) > 0)
SELECT query, table_name, CAST(row_number() OVER best AS INTEGER) AS rank, row_id, score,
       count(*) OVER (PARTITION BY query, table_name) AS hits
FROM h WINDOW best AS (PARTITION BY query, table_name ORDER BY score DESC, row_id)
QUALIFY rank <= 10
"""
