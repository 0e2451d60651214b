"""Conversion funnel and abandoned-cart reports.

The three stages are counted on their own, not nested: viewers of any car,
owners of a cart holding at least one item, and customers with an order that
is neither cancelled nor waiting for confirmation.  Distinct customers are
found with grouped aggregates whose partial step runs before the shuffle, so
a customer holding a large share of the page views costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardline.functions.domains import FUNNEL_EXCLUDED, kept_order

STAGES = ((1, "Unique Product Viewers"), (2, "Added to Cart"), (3, "Placed Order"))


def viewer_ids(views: DataFrame) -> DataFrame:
    return views.select("customer_id").distinct()


def cart_adder_ids(carts: DataFrame, cart_items: DataFrame) -> DataFrame:
    filled = cart_items.select("cart_id").distinct()
    return carts.join(filled, "cart_id", "left_semi").select("customer_id").distinct()


def purchaser_ids(orders: DataFrame, excluded=FUNNEL_EXCLUDED) -> DataFrame:
    return orders.filter(kept_order(F.col("order_status"), excluded)).select("customer_id").distinct()


def stage_members(views: DataFrame, carts: DataFrame, cart_items: DataFrame,
                  orders: DataFrame, excluded=FUNNEL_EXCLUDED) -> DataFrame:
    """``stage_order, customer_id``: one row per member of each stage."""
    return (viewer_ids(views).select(F.lit(1).alias("stage_order"), "customer_id")
            .unionByName(cart_adder_ids(carts, cart_items).select(F.lit(2).alias("stage_order"), "customer_id"))
            .unionByName(purchaser_ids(orders, excluded).select(F.lit(3).alias("stage_order"), "customer_id")))


def _stage_frame(df: DataFrame) -> DataFrame:
    names = F.create_map(*[x for order, name in STAGES for x in (F.lit(order), F.lit(name))])
    return df.select(F.col("stage_order").cast("int").alias("stage_order"),
                     names[F.col("stage_order")].alias("stage"), "customers")


def conversion_funnel(views, carts, cart_items, orders, excluded=FUNNEL_EXCLUDED) -> DataFrame:
    """Three rows: distinct customers per stage (0 when empty)."""
    counts = [
        viewer_ids(views).agg(F.lit(1).alias("stage_order"), F.count(F.lit(1)).alias("customers")),
        cart_adder_ids(carts, cart_items).agg(F.lit(2).alias("stage_order"), F.count(F.lit(1)).alias("customers")),
        purchaser_ids(orders, excluded).agg(F.lit(3).alias("stage_order"), F.count(F.lit(1)).alias("customers")),
    ]
    out = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return _stage_frame(out)


def funnel_conversion_rates(funnel: DataFrame) -> DataFrame:
    """Each stage as a share of the previous stage; the frame has three rows."""
    prev = F.lag("customers").over(Window.orderBy("stage_order"))
    return funnel.select("stage_order", "stage", "customers",
                         F.try_divide(F.col("customers").cast("double"),
                                      F.nullif(prev, F.lit(0)).cast("double")).alias("share_of_previous"))


def funnel_by_month(views, carts, cart_items, orders, excluded=FUNNEL_EXCLUDED) -> DataFrame:
    """Distinct customers per stage per UTC calendar month of the activity."""
    def month(c):
        return F.to_date(F.date_trunc("month", c))

    v = views.select(month(F.col("view_timestamp")).alias("month"), F.lit(1).alias("s"), "customer_id")
    # One row per (cart, month) before meeting the carts: a very large cart costs one row per task.
    cart_months = cart_items.select("cart_id", month(F.col("added_date")).alias("month")).distinct()
    c = (cart_months.join(carts.select("cart_id", "customer_id"), "cart_id")
         .select("month", F.lit(2).alias("s"), "customer_id"))
    o = (orders.filter(kept_order(F.col("order_status"), excluded))
         .select(month(F.col("order_date")).alias("month"), F.lit(3).alias("s"), "customer_id"))
    members = v.unionByName(c).unionByName(o).filter(F.col("month").isNotNull()).distinct()
    return members.groupBy("month").agg(
        F.count_if(F.col("s") == 1).alias("viewers"),
        F.count_if(F.col("s") == 2).alias("cart_adders"),
        F.count_if(F.col("s") == 3).alias("purchasers"))


def funnel_by_group(members: DataFrame, customer_group: DataFrame, group_col: str) -> DataFrame:
    """Stage counts per group; ``customer_group`` maps customer_id to ``group_col``."""
    flags = members.groupBy("customer_id").agg(
        F.max((F.col("stage_order") == 1).cast("int")).alias("v"),
        F.max((F.col("stage_order") == 2).cast("int")).alias("c"),
        F.max((F.col("stage_order") == 3).cast("int")).alias("p"))
    return (flags.join(customer_group, "customer_id", "left")
            .groupBy(group_col)
            .agg(F.sum("v").cast("bigint").alias("viewers"),
                 F.sum("c").cast("bigint").alias("cart_adders"),
                 F.sum("p").cast("bigint").alias("purchasers")))


def sold_car_ids(items: DataFrame, orders: DataFrame, excluded=FUNNEL_EXCLUDED) -> DataFrame:
    valid = orders.filter(kept_order(F.col("order_status"), excluded)).select("order_id")
    return items.join(valid, "order_id", "left_semi").select("car_id").distinct()


def abandoned_cars(cart_items: DataFrame, cars: DataFrame, items: DataFrame, orders: DataFrame,
                   excluded=FUNNEL_EXCLUDED) -> DataFrame:
    """``car_id, times_added_to_cart`` for carted cars in no valid order."""
    carted = cart_items.groupBy("car_id").agg(F.count(F.lit(1)).alias("times_added_to_cart"))
    return (carted.join(cars.select("car_id"), "car_id", "left_semi")
            .join(sold_car_ids(items, orders, excluded), "car_id", "left_anti"))


def top_abandoned_cars(cart_items, cars, items, orders, k: int = 10, excluded=FUNNEL_EXCLUDED) -> DataFrame:
    top = (abandoned_cars(cart_items, cars, items, orders, excluded)
           .orderBy(F.col("times_added_to_cart").desc(), F.col("car_id").asc()).limit(k))
    cols = cars.select("car_id", "make", "model", "year", "current_listing_price_jpy")
    return top.join(cols, "car_id").select(
        "car_id", "make", "model", "year", "current_listing_price_jpy", "times_added_to_cart")


def abandoned_cars_by_supplier(cart_items, cars, items, orders, suppliers,
                               excluded=FUNNEL_EXCLUDED) -> DataFrame:
    cand = abandoned_cars(cart_items, cars, items, orders, excluded)
    per_supplier = (cand.join(cars.select("car_id", "supplier_id"), "car_id")
                    .groupBy("supplier_id")
                    .agg(F.count(F.lit(1)).alias("abandoned_cars"),
                         F.sum("times_added_to_cart").cast("bigint").alias("cart_adds")))
    names = suppliers.select("supplier_id", "supplier_name")
    return per_supplier.join(names, "supplier_id", "left").select(
        "supplier_id", "supplier_name", "abandoned_cars", "cart_adds")


def car_engagement_summary(cars, views, cart_items, items, orders, excluded=FUNNEL_EXCLUDED) -> DataFrame:
    """Per car: distinct views and viewers, cart rows, distinct valid orders."""
    v = views.groupBy("car_id").agg(F.count_distinct("product_view_id").alias("views"),
                                    F.count_distinct("customer_id").alias("viewers"))
    c = cart_items.groupBy("car_id").agg(F.count(F.lit(1)).alias("cart_adds"))
    valid = orders.filter(kept_order(F.col("order_status"), excluded)).select("order_id")
    o = (items.join(valid, "order_id", "left_semi").groupBy("car_id")
         .agg(F.count_distinct("order_id").alias("valid_orders")))
    out = cars.select("car_id").join(v, "car_id", "left").join(c, "car_id", "left").join(o, "car_id", "left")
    return out.select("car_id", *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x)
                                  for x in ("views", "viewers", "cart_adds", "valid_orders")])


def cart_to_order_lag(cart_items: DataFrame, carts: DataFrame, items: DataFrame, orders: DataFrame,
                      cars: DataFrame, excluded=FUNNEL_EXCLUDED) -> DataFrame:
    """Per car make: cart adds later ordered, and the median whole days from add to order.

    For each dated cart add, the order is the earliest valid order of the
    same car by the cart's owner at or after the add.  Orders are reduced to
    one row per (customer, car, order date) before the join, and lags are
    whole days, so the exact median keeps one counter per distinct day.
    """
    adds = (cart_items.filter(F.col("added_date").isNotNull()).select("cart_item_id", "cart_id", "car_id", "added_date")
            .join(carts.select("cart_id", "customer_id"), "cart_id"))
    valid = orders.filter(kept_order(F.col("order_status"), excluded) & F.col("order_date").isNotNull()).select(
        "order_id", "customer_id", "order_date")
    bought = items.select("order_id", "car_id").join(valid, "order_id").select(
        "customer_id", "car_id", "order_date").distinct()
    first = (adds.join(bought, ["customer_id", "car_id"])
             .filter(F.col("order_date") >= F.col("added_date"))
             .groupBy("cart_item_id", "car_id", "added_date").agg(F.min("order_date").alias("ordered_at")))
    lags = first.select("car_id", F.floor((F.unix_micros("ordered_at") - F.unix_micros("added_date"))
                                          / F.lit(86_400e6)).cast("bigint").alias("lag_days"))
    return (lags.join(cars.select("car_id", "make"), "car_id")
            .groupBy("make")
            .agg(F.count(F.lit(1)).alias("cart_adds_ordered"),
                 F.percentile(F.col("lag_days"), F.lit(0.5)).cast("double").alias("median_days_to_order")))
