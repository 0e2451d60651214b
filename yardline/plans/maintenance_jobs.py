"""Maintenance jobs: cascading deletes, date masking, counter refreshes and
the orphan-reference report.  Changed tables are published as new versions
of a fresh :class:`TableStore`; the stored input tables are never modified.

Jobs take ``(spark, folder)``; ``*_SQL`` constants state results in plain SQL
(DuckDB dialect) for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.operators import maintenance as mt
from yardline.operators import masking
from yardline.plans.ingest_jobs import fresh_store
from yardline.sources.store import TableStore
from yardline.sources.tables import Tables

SEED = 42
REFERENCE_TABLES = ("buyer", "car", "purchase_order", "order_item", "shipping_logistics", "shopping_cart",
                    "cart_item", "review", "product_view_history", "auction_supplier")
ALL_TABLES = (*REFERENCE_TABLES, "payment_transaction", "wishlist", "wishlist_item", "search_history")


def shop_tables(spark: SparkSession, folder: str, names=ALL_TABLES) -> dict[str, DataFrame]:
    t = Tables(spark, folder)
    return {name: getattr(t, name) for name in names}


def orphan_reference_report(spark: SparkSession, folder: str) -> DataFrame:
    return mt.orphan_reference_report(shop_tables(spark, folder, REFERENCE_TABLES))


def _row_counts(tables: dict[str, DataFrame], names) -> DataFrame:
    parts = [tables[n].agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("rows")) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


BUYER_DELETE_TABLES = ("buyer", "shopping_cart", "cart_item", "review", "product_view_history", "purchase_order")


def propagate_buyer_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Delete long-inactive buyers without orders, cascading to their rows."""
    tables = shop_tables(spark, folder)
    keys = mt.inactive_buyers_without_orders(tables["buyer"], tables["purchase_order"])
    result = mt.propagate_deletes(tables, "buyer", keys)
    after = dict(tables)
    if not any(b.limit(1).count() for b in result.blocked.values()):
        run = fresh_store(spark, "buyer_deletes").begin()
        for name in result.changed:
            after[name] = run.write(name, result.tables[name])
        run.publish({"job": "buyer_deletes"})
    before = _row_counts(tables, BUYER_DELETE_TABLES).withColumnRenamed("rows", "rows_before")
    now = _row_counts(after, BUYER_DELETE_TABLES).withColumnRenamed("rows", "rows_after")
    return before.join(now, "table_name").select("table_name", "rows_before", "rows_after")


def delete_old_sold_cars(tables: dict[str, DataFrame], store: TableStore) -> tuple[DataFrame, str]:
    """Publish the blocking order items and, only when nothing blocks, the cascaded tables."""
    keys = mt.old_sold_cars(tables["car"])
    result = mt.propagate_deletes(tables, "car", keys)
    blocked = result.blocked["order_item.car_id"].select(
        F.col("key").alias("car_id"), F.col("rows").alias("order_item_rows"))
    run = store.begin()
    blocked = run.write("blocked_cars", blocked)
    if blocked.limit(1).count() == 0:
        run.write_all({name: result.tables[name] for name in result.changed})
    return blocked, run.publish({"job": "car_deletes"})


def propagate_car_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Try to delete old sold cars; publish the cascade only when no order item blocks it."""
    blocked, _ = delete_old_sold_cars(shop_tables(spark, folder), fresh_store(spark, "car_deletes"))
    return blocked


def publish_mended(tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Publish tables in which every reference holds, beside the rows set aside; returns the report."""
    result = mt.mend_references(tables)
    run = store.begin()
    aside = {f"{name}_set_aside": rows for name, rows in result.set_aside.items()}
    written = run.write_all({**result.tables, **aside, "dangling_references": result.report})
    run.publish({"job": "mend_references"})
    return written["dangling_references"]


def mend_dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside rows whose parent is missing, and whatever depends on them, over all tables."""
    return publish_mended(shop_tables(spark, folder), fresh_store(spark, "mended_references"))


MASK_COLUMNS = ("order_id", "customer_id", "order_date", "total_amount_jpy", "order_status")


def mask_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    orders = Tables(spark, folder).purchase_order
    masked = mt.mask_dates(orders, "order_id", "order_date", SEED)
    run = fresh_store(spark, "mask_order_dates").begin()
    out = run.write("purchase_order", masked)
    run.publish({"job": "mask_order_dates", "seed": SEED})
    return out.select(*MASK_COLUMNS)


HISTORY_TABLES = ("buyer", "purchase_order", "payment_transaction", "order_item", "shipping_logistics", "shopping_cart",
                  "cart_item", "wishlist", "wishlist_item", "review", "product_view_history", "search_history")


def mask_customer_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a copy of all customer tables in which each customer's times are shifted by the same days."""
    masked, times = masking.mask_histories(shop_tables(spark, folder, HISTORY_TABLES), SEED)
    run = fresh_store(spark, "masked_histories").begin()
    written = run.write_all({**masked, "masked_times": times})
    run.publish({"job": "mask_customer_histories"})  # the seed stays secret
    return written["masked_times"]


def jitter_inventory_dates(spark: SparkSession, folder: str) -> DataFrame:
    cars = Tables(spark, folder).car
    moved = mt.jitter_dates(cars, "car_id", "date_added_to_inventory", SEED)
    run = fresh_store(spark, "jitter_inventory_dates").begin()
    run.write("car", moved)
    run.publish({"job": "jitter_inventory_dates", "seed": SEED})
    # The shift depends on the row alone, so old and new dates need no join.
    dates = cars.select("car_id", F.col("date_added_to_inventory").alias("old_date_added"), "date_added_to_inventory")
    return mt.jitter_dates(dates, "car_id", "date_added_to_inventory", SEED)


def refresh_buyer_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    totals = mt.buyer_totals(t.buyer, t.purchase_order)
    run = fresh_store(spark, "refresh_buyer_totals").begin()
    buyers = run.write("buyer", mt.merge_columns(t.buyer, totals, "customer_id"))
    run.publish({"job": "refresh_buyer_totals"})
    return buyers.select(*totals.columns)


def refresh_car_counters(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    counters = mt.car_counters(t.car, t.product_view_history, t.cart_item)
    run = fresh_store(spark, "refresh_car_counters").begin()
    cars = run.write("car", mt.merge_columns(t.car, counters, "car_id"))
    run.publish({"job": "refresh_car_counters"})
    return cars.select(*counters.columns)


# Table -> its column in the report of merged buyers.
BUYER_CHILDREN = {"purchase_order": "orders", "shopping_cart": "carts", "wishlist": "wishlists", "review": "reviews",
                  "search_history": "searches", "product_view_history": "views"}


def merge_buyers(tables: dict[str, DataFrame], store: TableStore) -> str:
    """Publish all tables with duplicate accounts merged, and ``merged_buyers`` with what moved."""
    run = store.begin()
    merged = run.write("merged_accounts", mt.duplicate_buyers(tables["buyer"]))
    report = merged
    for name, out in BUYER_CHILDREN.items():
        moved = mt.rows_per_merged_buyer(tables[name], merged, out,
                                         "product_view_id" if name == "product_view_history" else None)
        report = report.join(moved, "customer_id", "left")
    run.write_all({
        "buyer": tables["buyer"].join(merged, "customer_id", "left_anti").select(*tables["buyer"].columns),
        **{name: mt.moved_to_survivor(tables[name], merged) for name in BUYER_CHILDREN},
        "merged_buyers": report.fillna(0, list(BUYER_CHILDREN.values()))})
    return run.publish({"job": "merge_buyers"})


def merge_duplicate_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Merge buyers who registered again, and move everything they did to the account that stays."""
    t = Tables(spark, folder)
    store = fresh_store(spark, "merge_buyers")
    version = merge_buyers({name: getattr(t, name) for name in ("buyer", *BUYER_CHILDREN)}, store)
    return store.read("merged_buyers", version=version)


ORPHAN_REFERENCE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{r.child}.{r.column}' AS child, '{r.parent}.{r.parent_key}' AS parent,
       count(*) AS orphan_rows, count(DISTINCT {r.column}) AS orphan_keys
FROM {r.child} WHERE {r.column} IS NOT NULL
  AND {r.column} NOT IN (SELECT {r.parent_key} FROM {r.parent} WHERE {r.parent_key} IS NOT NULL)"""
    for r in mt.REFERENCES if {r.child, r.parent} <= {*REFERENCE_TABLES})


def _mended_sql() -> str:
    """Parents first: the rows of each table whose references all hold, and then every value that names no such row."""
    chain = ("purchase_order", "shopping_cart", "wishlist", "order_item")
    holds = {name: [r for r in mt.REFERENCES if r.child == name and r.on_delete != mt.SET_NULL] for name in ALL_TABLES}

    def kept(ref: mt.Reference) -> str:
        return f"(SELECT {ref.parent_key} FROM {'kept_' if ref.parent in chain else ''}{ref.parent})"

    steps = [f"kept_{name} AS (SELECT * FROM {name} WHERE " + " AND ".join(
        f"({r.column} IS NULL OR {r.column} IN {kept(r)})" for r in holds[name]) + ")" for name in chain]
    found = [f"SELECT DISTINCT '{r.child}' AS table_name, {mt.PRIMARY_KEYS[r.child]} AS row_id, '{r.column}' AS column_name, "
             f"{r.column} AS missing_id, '{'cleared' if r.on_delete == mt.SET_NULL else 'set aside'}' AS action "
             f"FROM {r.child} WHERE {r.column} IS NOT NULL AND {r.column} NOT IN {kept(r)}" for r in mt.REFERENCES]
    return f"WITH {', '.join(steps)} " + " UNION ALL ".join(found)


MEND_DANGLING_REFERENCES_SQL = _mended_sql()

PROPAGATE_BUYER_DELETES_SQL = """
WITH gone AS (
  SELECT customer_id FROM buyer
  WHERE last_activity_date < TIMESTAMPTZ '2023-01-01 00:00:00+00'
    AND customer_id NOT IN (SELECT customer_id FROM purchase_order)),
carts_gone AS (SELECT cart_id FROM shopping_cart WHERE customer_id IN (SELECT customer_id FROM gone))
SELECT 'buyer' AS table_name, (SELECT count(*) FROM buyer) AS rows_before,
       (SELECT count(*) FROM buyer WHERE customer_id NOT IN (SELECT customer_id FROM gone)) AS rows_after
UNION ALL
SELECT 'shopping_cart', (SELECT count(*) FROM shopping_cart),
       (SELECT count(*) FROM shopping_cart WHERE customer_id NOT IN (SELECT customer_id FROM gone))
UNION ALL
SELECT 'cart_item', (SELECT count(*) FROM cart_item),
       (SELECT count(*) FROM cart_item WHERE cart_id NOT IN (SELECT cart_id FROM carts_gone))
UNION ALL
SELECT 'review', (SELECT count(*) FROM review),
       (SELECT count(*) FROM review WHERE customer_id NOT IN (SELECT customer_id FROM gone))
UNION ALL
SELECT 'product_view_history', (SELECT count(*) FROM product_view_history),
       (SELECT count(*) FROM product_view_history WHERE customer_id NOT IN (SELECT customer_id FROM gone))
UNION ALL
SELECT 'purchase_order', (SELECT count(*) FROM purchase_order), (SELECT count(*) FROM purchase_order)
"""

PROPAGATE_CAR_DELETES_SQL = """
SELECT i.car_id, count(*) AS order_item_rows
FROM order_item i
WHERE i.car_id IN (SELECT car_id FROM car WHERE status = 'sold'
                   AND date_added_to_inventory < TIMESTAMPTZ '2022-01-01 00:00:00+00')
GROUP BY i.car_id
"""

_HASH_SQL = "CAST('0x' || substr(md5(CAST({key} AS VARCHAR) || ':42'), 1, 15) AS BIGINT)"

MASK_ORDER_DATES_SQL = f"""
SELECT order_id, customer_id,
       TIMESTAMPTZ '2023-01-02 00:00:00+00' + to_seconds({_HASH_SQL.format(key='order_id')} % (729 * 86400))
         AS order_date,
       total_amount_jpy, order_status
FROM purchase_order
"""

_TIMES = {
    "buyer": ("registration_date", "last_login_date", "last_activity_date"), "purchase_order": ("order_date",),
    "payment_transaction": ("payment_date",), "shipping_logistics": ("ship_date", "estimated_arrival_date", "actual_arrival_date"),
    "shopping_cart": ("created_date", "last_updated_date"), "cart_item": ("added_date",),
    "wishlist": ("created_date", "last_updated_date"), "wishlist_item": ("added_date",), "review": ("review_date",),
    "product_view_history": ("view_timestamp",), "search_history": ("search_timestamp",)}
_WAYS = {
    "payment_transaction": "LEFT JOIN purchase_order o USING (order_id)", "cart_item": "LEFT JOIN shopping_cart o USING (cart_id)",
    "wishlist_item": "LEFT JOIN wishlist o USING (wishlist_id)",
    "shipping_logistics": "LEFT JOIN order_item i USING (order_item_id) LEFT JOIN purchase_order o ON o.order_id = i.order_id"}

MASK_CUSTOMER_HISTORIES_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{name}' AS table_name, t.{mt.PRIMARY_KEYS[name]} AS row_id, '{time}' AS column_name, t.{time} + to_days(CAST("
    f"{_HASH_SQL.format(key='o.customer_id' if name in _WAYS else 't.customer_id')} % 361 - 180 AS INTEGER)) AS masked_at "
    f"FROM {name} t {_WAYS.get(name, '')} WHERE t.{time} IS NOT NULL"
    for name, times in _TIMES.items() for time in times)

JITTER_INVENTORY_DATES_SQL = f"""
SELECT car_id, date_added_to_inventory AS old_date_added,
       CASE WHEN date_added_to_inventory IS NOT NULL THEN
         least(date_added_to_inventory + to_days(CAST({_HASH_SQL.format(key='car_id')} % 361 - 180 AS INTEGER)),
               TIMESTAMPTZ '2025-01-01 00:00:00+00') END AS date_added_to_inventory
FROM car
"""

REFRESH_BUYER_TOTALS_SQL = """
SELECT b.customer_id, CAST(count(o.order_id) AS INTEGER) AS total_orders_count,
       CAST(coalesce(sum(o.total_amount_jpy), 0) AS DECIMAL(25,2)) AS total_spent_jpy
FROM buyer b LEFT JOIN purchase_order o ON o.customer_id = b.customer_id AND o.order_status <> 'cancelled'
GROUP BY b.customer_id
"""

REFRESH_CAR_COUNTERS_SQL = """
SELECT c.car_id,
       CAST((SELECT count(DISTINCT v.product_view_id) FROM product_view_history v WHERE v.car_id = c.car_id)
            AS INTEGER) AS view_count,
       CAST((SELECT count(*) FROM cart_item ci WHERE ci.car_id = c.car_id) AS INTEGER) AS add_to_cart_count,
       c.add_to_wishlist_count
FROM car c
"""

MERGE_DUPLICATE_BUYERS_SQL = r"""
WITH e AS (SELECT customer_id, lower(regexp_replace(email, '^[\s\x0B\x85\p{Z}]+|[\s\x0B\x85\p{Z}]+$', '', 'g')) AS a
           FROM buyer),
m AS (SELECT e.customer_id, s.survivor_id
      FROM e JOIN (SELECT a, min(customer_id) AS survivor_id FROM e WHERE a <> '' GROUP BY a) s USING (a)
      WHERE e.customer_id <> s.survivor_id)
SELECT m.customer_id, m.survivor_id,
       (SELECT count(*) FROM purchase_order x WHERE x.customer_id = m.customer_id) AS orders,
       (SELECT count(*) FROM shopping_cart x WHERE x.customer_id = m.customer_id) AS carts,
       (SELECT count(*) FROM wishlist x WHERE x.customer_id = m.customer_id) AS wishlists,
       (SELECT count(*) FROM review x WHERE x.customer_id = m.customer_id) AS reviews,
       (SELECT count(*) FROM search_history x WHERE x.customer_id = m.customer_id) AS searches,
       (SELECT count(DISTINCT product_view_id) FROM product_view_history x WHERE x.customer_id = m.customer_id) AS views
FROM m
"""
