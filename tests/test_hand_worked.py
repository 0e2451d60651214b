"""Reports and loads on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime, timezone
from decimal import Decimal

from yardline.operators import browsing as br
from yardline.operators import inventory as inv
from yardline.operators import maintenance as mt
from yardline.operators import sales as sa
from yardline.plans.maintenance_jobs import merge_buyers
from yardline.sources.store import TableStore

VIEWS = "product_view_id long, customer_id long, car_id long, view_timestamp timestamp, source string"
SEARCHES = "search_id long, customer_id long, search_query string, search_timestamp timestamp, result_count int"
ORDERS = "order_id long, customer_id long, order_date timestamp, total_amount_jpy decimal(15,2), order_status string"
ITEMS = "order_id long, car_id long, unit_price_jpy decimal(15,2)"


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_order_of_two_items_counts_twice_in_total_revenue_only(spark):
    orders = spark.createDataFrame([(1, 7, at("2024-03-05 10:00"), Decimal(100), "completed"),
                                    (2, 7, at("2024-03-06 10:00"), Decimal(50), "cancelled")], ORDERS)
    items = spark.createDataFrame([(1, 1, Decimal(60)), (1, 2, Decimal(40)), (2, 3, Decimal(50))], ITEMS)
    assert rows(sa.sales_by_period(orders, items), "order_period") == [
        (date(2024, 3, 1), Decimal(200), Decimal(100), 2)]


def test_visit_spans_midnight_and_a_pause_of_exactly_thirty_minutes(spark):
    views = spark.createDataFrame([
        (1, 7, 1, at("2024-01-01 23:50"), "a"), (1, 7, 1, at("2024-01-01 23:50"), "a"),
        (2, 7, 1, at("2024-01-02 00:20"), "a"), (3, 7, 2, at("2024-01-02 00:50:01"), "a"), (4, 7, 2, None, "a")], VIEWS)
    searches = spark.createDataFrame([(1, 7, "x", at("2024-01-02 00:10"), 1)], SEARCHES)
    got = br.browsing_sessions(views, searches).selectExpr(
        "customer_id", "string(session_start)", "string(session_end)", "views", "searches", "cars_viewed")
    assert rows(got, "session_start") == [
        (7, "2024-01-01 23:50:00", "2024-01-02 00:20:00", 2, 1, 1),
        (7, "2024-01-02 00:50:01", "2024-01-02 00:50:01", 1, 0, 1)]


def test_order_is_credited_to_the_last_view_before_it(spark):
    views = spark.createDataFrame([
        (1, 7, 1, at("2024-01-01 10:00"), " Email　"), (2, 7, 1, at("2024-01-05 10:00"), "ads"),
        (3, 7, 1, at("2024-01-05 10:00"), None), (4, 8, 1, at("2024-02-01 10:00"), "ads")], VIEWS)
    orders = spark.createDataFrame([
        (1, 7, at("2024-01-03 09:00"), Decimal(10), "completed"), (2, 7, at("2024-01-05 10:00"), Decimal(20), "shipped"),
        (3, 8, at("2024-01-31 10:00"), Decimal(30), "shipped"), (4, 7, None, Decimal(40), "shipped"),
        (5, 7, at("2024-01-06 10:00"), Decimal(50), "cancelled")], ORDERS)
    assert rows(br.order_source_attribution(views, orders), "source") == [
        ("(no view)", 0, 2, 2, Decimal(70)), ("ads", 2, 0, 0, Decimal(0)),
        ("email", 1, 1, 1, Decimal(10)), ("unknown", 1, 1, 1, Decimal(20))]


def test_search_needs_all_words_of_a_car(spark):
    searches = spark.createDataFrame([
        (1, 7, " Red  TOYOTA", None, 0), (2, 8, "red toyota", None, None), (3, 8, "toyota tank", None, 0),
        (4, 8, " \t", None, 0)], SEARCHES)
    cars = spark.createDataFrame([
        (1, "Toyota", "Yaris", "Red", 2010, "available"), (2, "Toyota", "Yaris", None, 2010, "available"),
        (3, "Toyota", "Red Line", "Blue", 2011, "available"), (4, "Toyota", "Yaris", "Red", 2010, "sold")],
        "car_id long, make string, model string, color string, year int, status string")
    assert rows(br.search_demand(searches, cars), "query") == [("red toyota", 2, 2, 1, 2), ("toyota tank", 1, 1, 1, 0)]


def test_stock_drops_with_the_first_valid_order_after_arrival(spark):
    cars = spark.createDataFrame([
        (1, "A", "sold", at("2024-12-28 10:00"), Decimal(5)), (2, "A", "available", at("2024-12-30 10:00"), Decimal(7)),
        (3, "A", "sold", at("2024-12-01 10:00"), Decimal(9)), (4, "B", "available", None, Decimal(9))],
        "car_id long, make string, status string, date_added_to_inventory timestamp, "
        "current_listing_price_jpy decimal(15,2)")
    orders = spark.createDataFrame([
        (1, 7, at("2024-12-27 10:00"), Decimal(1), "completed"), (2, 7, at("2024-12-30 12:00"), Decimal(1), "shipped"),
        (3, 7, at("2024-12-31 12:00"), Decimal(1), "shipped")], ORDERS)
    items = spark.createDataFrame([(1, 1, Decimal(1)), (2, 1, Decimal(1)), (3, 1, Decimal(1))], ITEMS)
    assert rows(inv.stock_history_by_day(cars, items, orders), "day") == [
        ("A", date(2024, 12, 28), 1, 0, 1, Decimal(5)), ("A", date(2024, 12, 29), 0, 0, 1, Decimal(5)),
        ("A", date(2024, 12, 30), 1, 1, 1, Decimal(7)), ("A", date(2024, 12, 31), 0, 0, 1, Decimal(7))]


def test_payment_booked_twice_counts_once(spark):
    orders = spark.createDataFrame([(1, Decimal(100), "paid"), (2, Decimal(100), "paid")],
                                   "order_id long, total_amount_jpy decimal(15,2), payment_status string")
    payments = spark.createDataFrame([
        (1, 1, Decimal(60), "completed", "r"), (2, 1, Decimal(60), "completed", "r"), (3, 1, Decimal(40), "completed", None)],
        "transaction_id long, order_id long, amount_jpy decimal(15,2), transaction_status string, "
        "payment_gateway_ref_id string")
    assert rows(sa.payment_reconciliation(orders, payments), "order_id") == [
        (1, Decimal(100), Decimal(100), Decimal(0), Decimal(0), 1, "paid", "paid", True),
        (2, Decimal(100), Decimal(0), Decimal(0), Decimal(100), 0, "paid", "pending", False)]


def test_merged_account_hands_over_its_rows_and_a_second_merge_finds_none(spark, scratch_dir):
    buyers = spark.createDataFrame([(1, "a@x.example"), (2, " A@X.example\t"), (3, None), (4, None)],
                                   "customer_id long, email string")
    children = spark.createDataFrame([(1, 2), (2, 3), (3, 9)], "product_view_id long, customer_id long")
    tables = {"buyer": buyers, **{name: children for name in (
        "purchase_order", "shopping_cart", "wishlist", "review", "search_history", "product_view_history")}}
    store = TableStore(spark, f"{scratch_dir}/shop")
    merge_buyers(tables, store)
    assert rows(store.read("merged_buyers"), "customer_id") == [(2, 1, 1, 1, 1, 1, 1, 1)]
    assert rows(store.read("review"), "product_view_id") == [(1, 1), (2, 3), (3, 9)]
    assert mt.duplicate_buyers(store.read("buyer")).count() == 0
