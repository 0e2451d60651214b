"""Sales reports over orders and their items.

Items are aggregated per order (or per car) *before* they meet the order or
car tables, so each join sees one row per key instead of one per item, and
the hot keys of the item table collapse in the map-side partial aggregate.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.functions.domains import FUNNEL_EXCLUDED, SALES_EXCLUDED, kept_order, money_zero

PERIODS = ("day", "week", "month")
SPAN_FIGURES = {"orders": "bigint", "cars_sold": "bigint", "order_revenue_jpy": "decimal(25,2)", "customers": "bigint",
                "returning_customers": "bigint"}


def period_start(ts: Column, period: str) -> Column:
    """First day of the UTC day, Monday-based week or month holding ``ts``.

    An unknown period means month, as in the dashboard.
    """
    if period == "day":
        return F.to_date(ts)
    if period == "week":
        return F.to_date(F.date_trunc("week", ts))
    return F.to_date(F.date_trunc("month", ts))


def items_per_order(items: DataFrame) -> DataFrame:
    """``order_id, item_rows, items_total_jpy`` (repeated pairs counted)."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_rows"),
        F.sum("unit_price_jpy").alias("items_total_jpy"))


def sales_by_period(orders: DataFrame, items: DataFrame, period: str = "month",
                    excluded=SALES_EXCLUDED) -> DataFrame:
    """Revenue and cars sold per period for kept orders with items.

    ``total_revenue`` counts an order's total once per item row, as the
    dashboard's join does; ``order_revenue`` counts it once per order.
    """
    kept = orders.filter(kept_order(F.col("order_status"), excluded)).select(
        "order_id", "order_date", "total_amount_jpy")
    per_order = kept.join(items_per_order(items), "order_id")
    return (per_order.groupBy(period_start(F.col("order_date"), period).alias("order_period"))
            .agg(F.sum(F.col("total_amount_jpy") * F.col("item_rows")).cast("decimal(25,2)").alias("total_revenue"),
                 F.sum("total_amount_jpy").cast("decimal(25,2)").alias("order_revenue"),
                 F.sum("item_rows").cast("bigint").alias("cars_sold")))


def sold_items_per_car(orders: DataFrame, items: DataFrame, excluded=SALES_EXCLUDED) -> DataFrame:
    """Per car_id: item rows and unit-price revenue over kept orders."""
    kept_ids = orders.filter(kept_order(F.col("order_status"), excluded)).select("order_id")
    return (items.join(kept_ids, "order_id", "left_semi")
            .groupBy("car_id").agg(F.count(F.lit(1)).alias("units_sold"),
                                   F.sum("unit_price_jpy").alias("total_revenue_jpy")))


def sales_by_make_model(items: DataFrame, cars: DataFrame, orders: DataFrame,
                        excluded=SALES_EXCLUDED) -> DataFrame:
    per_car = sold_items_per_car(orders, items, excluded)
    return (per_car.join(cars.select("car_id", "make", "model"), "car_id")
            .groupBy("make", "model")
            .agg(F.sum("units_sold").cast("bigint").alias("units_sold"),
                 F.sum("total_revenue_jpy").cast("decimal(25,2)").alias("total_revenue_jpy")))


def sales_hierarchy(by_make_model: DataFrame) -> DataFrame:
    """All cars, per make and per (make, model) with true sums at every level."""
    levels = (by_make_model.rollup("make", "model")
              .agg(F.sum("units_sold").alias("units_sold"),
                   F.sum("total_revenue_jpy").alias("total_revenue_jpy"),
                   F.grouping_id().alias("gid"))
              .filter(F.col("gid") < 3)
              .select(F.when(F.col("gid") == 0, F.lit("model")).otherwise(F.lit("make")).alias("level"),
                      "make", "model", "units_sold", "total_revenue_jpy"))
    everything = by_make_model.agg(
        F.lit("all").alias("level"), F.lit(None).cast("string").alias("make"),
        F.lit(None).cast("string").alias("model"),
        F.coalesce(F.sum("units_sold"), F.lit(0)).alias("units_sold"),
        F.coalesce(F.sum("total_revenue_jpy"), money_zero()).alias("total_revenue_jpy"))
    return levels.unionByName(everything).select(
        "level", "make", "model", F.col("units_sold").cast("bigint").alias("units_sold"),
        F.col("total_revenue_jpy").cast("decimal(25,2)").alias("total_revenue_jpy"))


def order_revenue_check(orders: DataFrame, items: DataFrame, excluded=SALES_EXCLUDED) -> DataFrame:
    """Entered order total against its items, and how often sales counts it."""
    per_order = items_per_order(items)
    rows = F.coalesce(F.col("item_rows"), F.lit(0)).cast("bigint")
    items_total = F.coalesce(F.col("items_total_jpy"), money_zero()).cast("decimal(25,2)")
    return orders.select("order_id", "total_amount_jpy", "order_status").join(per_order, "order_id", "left").select(
        "order_id", "total_amount_jpy", rows.alias("item_rows"), items_total.alias("items_total_jpy"),
        (F.col("total_amount_jpy") - items_total).cast("decimal(26,2)").alias("difference_jpy"),
        F.when(kept_order(F.col("order_status"), excluded), rows).otherwise(F.lit(0)).cast("bigint")
        .alias("counted_in_sales"))


def segment_revenue_by_make(items: DataFrame, cars: DataFrame, orders: DataFrame,
                            segments: DataFrame, excluded=SALES_EXCLUDED) -> DataFrame:
    """Units and item revenue per (RFM segment, make) over kept orders."""
    kept = orders.filter(kept_order(F.col("order_status"), excluded)).select("order_id", "customer_id")
    per_order_car = items.groupBy("order_id", "car_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("unit_price_jpy").alias("revenue"))
    seg = segments.select("customer_id", "rfm_segment")
    return (per_order_car.join(kept, "order_id")
            .join(seg, "customer_id")
            .join(cars.select("car_id", "make"), "car_id")
            .groupBy("rfm_segment", "make")
            .agg(F.sum("n").cast("bigint").alias("units_sold"),
                 F.sum("revenue").cast("decimal(25,2)").alias("total_revenue_jpy")))


def supplier_performance(cars: DataFrame, items: DataFrame, orders: DataFrame, suppliers: DataFrame,
                         excluded=FUNNEL_EXCLUDED) -> DataFrame:
    """Per auction supplier: cars listed, cars sold, item revenue and days to the first sale.

    A car is sold when an item of a valid order (not cancelled or waiting for
    confirmation) holds it.  Items are summed per car before meeting the car
    table; days run from the car's inventory date to its first valid order.
    Every supplier appears, with zeros when it has no cars.
    """
    valid = orders.filter(kept_order(F.col("order_status"), excluded)).select("order_id", "order_date")
    per_car = (items.select("order_id", "car_id", "unit_price_jpy").join(valid, "order_id")
               .groupBy("car_id").agg(F.sum("unit_price_jpy").alias("revenue"),
                                      F.min("order_date").alias("first_order_at")))
    days = (F.unix_micros("first_order_at") - F.unix_micros("date_added_to_inventory")) / F.lit(86_400e6)
    per_supplier = (cars.select("car_id", "supplier_id", "date_added_to_inventory")
                    .join(per_car, "car_id", "left")
                    .groupBy("supplier_id")
                    .agg(F.count(F.lit(1)).alias("cars_listed"),
                         F.count("revenue").alias("cars_sold"),
                         F.sum("revenue").alias("item_revenue_jpy"),
                         F.avg(days).alias("mean_days_to_order")))
    return suppliers.select("supplier_id", "supplier_name").join(per_supplier, "supplier_id", "left").select(
        "supplier_id", "supplier_name",
        F.coalesce(F.col("cars_listed"), F.lit(0)).cast("bigint").alias("cars_listed"),
        F.coalesce(F.col("cars_sold"), F.lit(0)).cast("bigint").alias("cars_sold"),
        F.coalesce(F.col("item_revenue_jpy"), money_zero()).cast("decimal(25,2)").alias("item_revenue_jpy"),
        F.col("mean_days_to_order").cast("double").alias("mean_days_to_order"))


def employee_sales(orders: DataFrame, excluded=SALES_EXCLUDED) -> DataFrame:
    """Per managing employee (NULL: unassigned): all orders, cancelled ones, and customers and revenue of the rest."""
    kept = kept_order(F.col("order_status"), excluded)
    return orders.groupBy(F.col("managed_by_employee_id").alias("employee_id")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(~kept).alias("cancelled_orders"),
        F.count_distinct(F.when(kept, F.col("customer_id"))).alias("customers"),
        F.coalesce(F.sum(F.when(kept, F.col("total_amount_jpy"))), money_zero()).cast("decimal(25,2)")
        .alias("revenue_jpy"))


def counted_payments(payments: DataFrame) -> DataFrame:
    """Payments with each gateway reference of an order once, its lowest id; ``repeats`` counts the others.

    Payments without a reference are never repeats and need no grouping.
    """
    fields = ["transaction_id", "amount_jpy", "transaction_status"]
    booked = (payments.where("payment_gateway_ref_id IS NOT NULL").groupBy("order_id", "payment_gateway_ref_id")
              .agg(F.min(F.struct(*fields)).alias("first"), (F.count(F.lit(1)) - 1).alias("repeats")))
    single = payments.where("payment_gateway_ref_id IS NULL")
    return booked.select("order_id", "first.*", "repeats").unionByName(
        single.select("order_id", *fields, F.lit(0).cast("bigint").alias("repeats")))


def payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: money paid and refunded, what is still due, and whether the stored payment status fits."""
    status = F.col("transaction_status")

    def total(of: str) -> Column:
        return F.sum(F.when(status == of, F.col("amount_jpy"))).alias(of)

    def any_is(of: str) -> Column:
        return F.coalesce(F.col(f"has_{of}"), F.lit(False))

    per_order = counted_payments(payments).groupBy("order_id").agg(
        total("completed"), total("refunded"), F.sum("repeats").alias("repeats"),
        *[F.bool_or(status == s).alias(f"has_{s}") for s in ("completed", "refunded", "pending", "failed")])
    paid = F.coalesce("completed", money_zero()).cast("decimal(25,2)")
    derived = (F.when(any_is("completed") & (F.col("balance_jpy") <= 0), "paid")
               .when(any_is("completed"), "partially_paid").when(any_is("refunded"), "refunded")
               .when(any_is("pending"), "pending").when(any_is("failed"), "failed").otherwise("pending"))
    return (orders.select("order_id", "total_amount_jpy", "payment_status").join(per_order, "order_id", "left")
            .withColumn("balance_jpy", (F.col("total_amount_jpy") - paid).cast("decimal(26,2)"))
            .withColumn("derived_status", derived)
            .select("order_id", "total_amount_jpy", paid.alias("paid_jpy"),
                    F.coalesce("refunded", money_zero()).cast("decimal(25,2)").alias("refunded_jpy"), "balance_jpy",
                    F.coalesce("repeats", F.lit(0)).cast("bigint").alias("double_booked"), "payment_status",
                    "derived_status", F.coalesce(F.col("derived_status") == F.col("payment_status"), F.lit(False))
                    .alias("agrees")))


def span_gains(orders: DataFrame, items: DataFrame, first: date, months: int, excluded=SALES_EXCLUDED) -> DataFrame:
    """What each month adds to the spans that start in each month: ``start, month`` and a sum for every figure.

    Customers can't be added up over months, but a customer is new to a span in
    the month ``m`` if the month of their order before it lies ahead of the
    span's start.  So each customer's months count for the starts between two of
    them, and the result has a row for each pair of months, however many orders
    there are.  Months are numbered from ``first``.
    """
    number = F.year("order_date") * 12 + F.month("order_date") - (first.year * 12 + first.month)
    kept = orders.filter(kept_order(F.col("order_status"), excluded)).select(
        "order_id", "customer_id", "total_amount_jpy", number.alias("month"))
    # One row for each customer and month, so even the largest customer has few.
    active = (kept.where(F.col("month").between(0, months - 1)).join(items_per_order(items), "order_id")
              .groupBy("customer_id", "month").agg(
                  F.count("*").alias("orders"), F.sum("item_rows").alias("cars_sold"),
                  F.sum("total_amount_jpy").cast("decimal(25,2)").alias("order_revenue_jpy")))
    earlier = Window.partitionBy("customer_id").orderBy("month")
    known = active.where("customer_id is not null").select(
        "month", "orders", F.lag("month", 1, -1).over(earlier).alias("last"), F.lag("month", 2, -1).over(earlier).alias("before"),
        F.lag("orders", 1, 0).over(earlier).alias("last_orders"))
    twice = (F.col("orders") > 1).cast("int").alias("returning_customers")
    parts = [  # each counts for the starts after ``low`` up to ``high``
        active.select("month", F.lit(-1).alias("low"), F.col("month").alias("high"), "orders", "cars_sold", "order_revenue_jpy"),
        known.select("month", F.col("last").alias("low"), F.col("month").alias("high"), F.lit(1).alias("customers"), twice),
        known.where("last_orders = 1").select("month", F.col("before").alias("low"), F.col("last").alias("high"),
                                              F.lit(1).alias("returning_customers"))]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = [F.sum(name).alias(name) for name in SPAN_FIGURES]
    return together.groupBy("month", "low", "high").agg(*sums).withColumn(
        "start", F.explode(F.sequence(F.col("low") + 1, F.col("high")))).groupBy("start", "month").agg(*sums)


def sales_by_span(gains: DataFrame, first: date, months: int) -> DataFrame:
    """Figures of every span of whole months, from the stored or fresh result of :func:`span_gains`."""
    numbers = gains.sparkSession.range(months).select(F.col("id").cast("int").alias("start"))
    spans = numbers.select("start", F.explode(F.sequence("start", F.lit(months - 1))).alias("month"))
    so_far = Window.partitionBy("start").orderBy("month")
    totals = [F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast(kind).alias(name) for name, kind in SPAN_FIGURES.items()]
    return spans.join(gains, ["start", "month"], "left").select(
        F.add_months(F.lit(first), F.col("start")).alias("first_month"),
        F.add_months(F.lit(first), F.col("month")).alias("last_month"), *totals)
