"""Customer reports: RFM metrics and segments, buyer countries.

Each job takes ``(spark, folder)``, reads the stored tables of ``folder`` and
returns a lazy DataFrame.  The ``*_SQL`` constants state the same result in
plain SQL over the same tables (DuckDB dialect) and serve as tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.operators import customers as cu
from yardline.sources.tables import Tables


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cu.rfm_metrics(t.buyer, t.purchase_order)


def rfm_metrics_all_buyers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cu.rfm_metrics(t.buyer, t.purchase_order, keep_all_buyers=True)


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return cu.rfm_segments(rfm_metrics(spark, folder))


def rfm_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cu.rfm_segment_counts(rfm_segments(spark, folder))


def rfm_segments_by_country(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    segs = rfm_segments(spark, folder)
    typed = (segs.join(t.buyer.select("customer_id", "country"), "customer_id")
             .groupBy("country", "rfm_segment").agg(F.count(F.lit(1)).alias("n")))
    # Only the few counts per country as typed meet the standard names.
    counts = cu.with_standard_country(typed, t.geo_place, spellings=t.buyer.select("country"))
    return (counts.groupBy(F.col("standard_country").alias("country"), "rfm_segment")
            .agg(F.sum("n").alias("customers")))


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return cu.customers_by_country(Tables(spark, folder).buyer)


def standardize_buyer_countries(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cu.standardize_buyer_countries(t.buyer, t.geo_place)


def country_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cu.country_coverage(t.buyer, t.geo_place)


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cu.repeat_purchase_rate(t.buyer, t.purchase_order)


def segment_moves_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cu.segment_moves(t.buyer, t.purchase_order, first="2021-02-01", last="2025-01-01")


RFM_METRICS_SQL = """
WITH agg AS (
  SELECT customer_id,
         count(*) AS all_orders,
         count(*) FILTER (WHERE order_status <> 'cancelled') AS kept_orders,
         count(*) FILTER (WHERE order_status <> 'cancelled' AND order_date IS NOT NULL) AS frequency,
         sum(total_amount_jpy) FILTER (WHERE order_status <> 'cancelled') AS monetary_value,
         max(order_date) FILTER (WHERE order_status <> 'cancelled') AS last_order_at
  FROM purchase_order GROUP BY customer_id)
SELECT b.customer_id, b.first_name, b.last_name,
       CAST(CASE WHEN a.last_order_at IS NULL THEN NULL
            ELSE greatest(0, DATE '2025-01-01' - CAST(a.last_order_at AT TIME ZONE 'UTC' AS DATE)) END AS INTEGER)
         AS recency_days,
       CAST(coalesce(a.frequency, 0) AS BIGINT) AS frequency,
       CAST(coalesce(a.monetary_value, 0) AS DECIMAL(25,2)) AS monetary_value
FROM buyer b LEFT JOIN agg a USING (customer_id)
WHERE NOT (coalesce(a.all_orders, 0) > 0 AND a.kept_orders = 0)
"""

RFM_METRICS_ALL_BUYERS_SQL = RFM_METRICS_SQL.replace(
    "WHERE NOT (coalesce(a.all_orders, 0) > 0 AND a.kept_orders = 0)", "")

_SEGMENT_CASE = """
CASE WHEN frequency = 0 THEN 'Prospects (No Purchase)'
     WHEN recency_days <= 15 AND frequency >= 4 AND monetary_value >= 20000000 THEN 'True Champions'
     WHEN recency_days <= 30 AND frequency >= 3 AND monetary_value >= 5000000 THEN 'Loyal Customers'
     WHEN recency_days <= 45 AND monetary_value >= 1000000 THEN 'Recent Promising'
     WHEN recency_days <= 60 AND frequency >= 2 AND monetary_value >= 500000 THEN 'Potential Loyalists'
     WHEN recency_days <= 60 AND frequency = 1 THEN 'New Customers'
     WHEN recency_days <= 90 THEN 'Active but Infrequent'
     WHEN recency_days <= 120 THEN 'Needs Attention'
     WHEN recency_days <= 180 THEN 'At Risk'
     WHEN recency_days <= 365 THEN 'Hibernating'
     WHEN recency_days > 365 THEN 'Lost'
     ELSE 'Undefined Segment' END"""

RFM_SEGMENTS_SQL = f"""
SELECT customer_id, recency_days, frequency, monetary_value, {_SEGMENT_CASE} AS rfm_segment
FROM ({RFM_METRICS_SQL}) m
"""

RFM_SEGMENT_COUNTS_SQL = f"""
SELECT rfm_segment, count(*) AS customers FROM ({RFM_SEGMENTS_SQL}) s GROUP BY rfm_segment
"""

CUSTOMERS_BY_COUNTRY_SQL = """
SELECT country, count(*) AS number_of_customers FROM buyer
WHERE country IS NOT NULL AND country <> '' GROUP BY country
"""

# Country standardization stated directly: every distinct value against every
# listed country, which is fine for a test over small tables.
STANDARDIZE_BUYER_COUNTRIES_SQL = r"""
WITH raw AS (
  SELECT country AS raw_country, count(*) AS buyers,
         lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) AS t
  FROM buyer GROUP BY country),
countries AS (SELECT place_name AS name, lower(place_name) AS k FROM geo_place WHERE place_kind = 'country'),
aliases AS (SELECT place_name AS alias, standard_name AS target FROM geo_place WHERE place_kind = 'alias'),
cands AS (
  SELECT r.raw_country, 1 AS rule, 0 AS dist, a.target AS name
  FROM raw r JOIN aliases a ON r.raw_country = a.alias
  UNION ALL
  SELECT r.raw_country, 2, 0, c.name FROM raw r JOIN countries c ON r.t = c.k
  UNION ALL
  SELECT r.raw_country, 3, levenshtein(r.t, c.k), c.name FROM raw r, countries c
  WHERE length(r.t) >= 4 AND (contains(c.k, r.t) OR contains(r.t, c.k))
  UNION ALL
  SELECT r.raw_country, 4, levenshtein(r.t, c.k), c.name FROM raw r, countries c
  WHERE r.t <> '' AND levenshtein(r.t, c.k) <= 2),
best AS (SELECT raw_country, arg_min(name, (rule, dist, name)) AS name FROM cands GROUP BY raw_country)
SELECT r.raw_country,
       CASE WHEN r.raw_country IS NULL OR r.t = '' THEN NULL ELSE coalesce(b.name, r.raw_country) END
         AS standard_country,
       r.buyers
FROM raw r LEFT JOIN best b ON r.raw_country = b.raw_country
"""

COUNTRY_COVERAGE_SQL = f"""
WITH s AS ({STANDARDIZE_BUYER_COUNTRIES_SQL})
SELECT g.place_name AS country, CAST(coalesce(sum(s.buyers), 0) AS BIGINT) AS number_of_customers
FROM geo_place g LEFT JOIN s ON s.standard_country = g.place_name
WHERE g.place_kind = 'country' GROUP BY g.place_name
"""

RFM_SEGMENTS_BY_COUNTRY_SQL = f"""
WITH s AS ({STANDARDIZE_BUYER_COUNTRIES_SQL}), seg AS ({RFM_SEGMENTS_SQL})
SELECT s.standard_country AS country, seg.rfm_segment, count(*) AS customers
FROM seg JOIN buyer b USING (customer_id)
LEFT JOIN s ON b.country = s.raw_country
GROUP BY ALL
"""

REPEAT_PURCHASE_RATE_SQL = """
WITH n AS (SELECT customer_id, count(*) AS n FROM purchase_order WHERE order_status <> 'cancelled'
           GROUP BY customer_id)
SELECT CAST(date_trunc('month', b.registration_date AT TIME ZONE 'UTC') AS DATE) AS cohort_month,
       count(*) AS buyers, count(*) FILTER (WHERE coalesce(n.n, 0) >= 2) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE coalesce(n.n, 0) >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM buyer b LEFT JOIN n ON n.customer_id = b.customer_id
GROUP BY 1
"""

SEGMENT_MOVES_BY_MONTH_SQL = f"""
WITH c AS (SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)) AS DATE) AS cut_off),
m AS (SELECT c.cut_off, o.customer_id, count(*) AS frequency, coalesce(sum(o.total_amount_jpy), 0) AS monetary_value,
             c.cut_off - CAST(max(o.order_date) AT TIME ZONE 'UTC' AS DATE) AS recency_days
      FROM c JOIN purchase_order o ON o.order_date < CAST(c.cut_off AS TIMESTAMP) AT TIME ZONE 'UTC'
      WHERE o.order_status <> 'cancelled' AND o.customer_id IN (SELECT customer_id FROM buyer)
      GROUP BY c.cut_off, o.customer_id),
s AS (SELECT cut_off, customer_id, {_SEGMENT_CASE} AS segment FROM m)
SELECT s.cut_off, coalesce(p.segment, '(none)') AS from_segment, s.segment AS to_segment, count(*) AS customers
FROM s LEFT JOIN s p ON p.customer_id = s.customer_id AND p.cut_off = s.cut_off - INTERVAL 1 MONTH
WHERE s.cut_off >= DATE '2021-02-01' GROUP BY ALL
"""
