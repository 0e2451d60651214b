"""Figures refreshed by batch: rows in any order, repeated views, repeated and stopped batches.

All rows are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

from yardline.operators.refresh import read_figures, refresh_figures
from yardline.sources.store import TableStore

SCHEMAS = {
    "product_view_history": "product_view_id long, customer_id long", "shopping_cart": "cart_id long, customer_id long",
    "cart_item": "cart_item_id long, cart_id long", "order_item": "order_item_id long, order_id long",
    "purchase_order": "order_id long, customer_id long, order_status string, total_amount_jpy decimal(15,2)",
    "shipping_logistics": "shipping_id long, delivery_status string"}


def batch(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}


def figures(store):
    return [tuple(r) for r in read_figures(store).orderBy("batch").collect()]


def test_rows_count_once_their_partner_is_there(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/figures")
    first = batch(spark, product_view_history=[(1, 7), (1, 7), (2, 8)], cart_item=[(1, 50), (2, 50)], order_item=[(1, 90), (2, 90)],
                  shipping_logistics=[(1, "delivered"), (2, "Delivered")])
    refresh_figures(store, 1, first)
    want = [(1, 2, 0, 0, 0, Decimal("0.00"), 1)]
    assert figures(store) == want
    second = batch(spark, product_view_history=[(1, 7), (3, 9)], shopping_cart=[(50, 7), (51, 8)],
                   purchase_order=[(90, 7, "shipped", Decimal(100)), (91, 8, "pending_confirmation", Decimal(5)), (92, 9, "cancelled", Decimal(1))])
    run = store.begin()  # a refresh that stops midway leaves such a folder
    run.add("funnel_members", spark.createDataFrame([(1, 99)], "stage int, customer_id long"))
    for _ in range(2):
        refresh_figures(store, 2, second)
    want.append((2, 3, 1, 1, 2, Decimal("100.00"), 1))
    assert figures(store) == want
    refresh_figures(store, 3, batch(spark, order_item=[(3, 90), (4, 91), (5, 92)], cart_item=[(3, 51), (4, 50)]))
    want.append((3, 3, 2, 1, 4, Decimal("105.00"), 1))
    assert figures(store) == want
    refresh_figures(store, 4, batch(spark))
    assert figures(store) == [*want, (4, *want[-1][1:])]


def test_a_refresh_reads_no_stored_views(spark, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/figures")
    refresh_figures(store, 1, batch(spark, product_view_history=[(i, 7) for i in range(500)]))
    assert store.read("funnel_members").count() == 1
