"""Keep dashboard figures current as rows arrive in batches.

A refresh reads the batch and what earlier ones left behind: one key per
customer of each funnel stage, per cart, per filled cart, per order and per
order with items.  It never reads the history of page views or shipments.
Figures of two tables change by the new rows of either side matched with all
rows of the other, so it doesn't matter which of two related rows comes first.

Every batch is one published run.  A stopped batch leaves nothing visible, and a
batch that was published before is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.functions.domains import SALES_EXCLUDED, kept_order
from yardline.operators.funnel import purchaser_ids, viewer_ids
from yardline.sources.store import TableStore

STAGE_FIGURES = ("viewers", "cart_customers", "order_customers")
FIGURES = {**dict.fromkeys(STAGE_FIGURES, "bigint"), "cars_sold": "bigint", "order_revenue_jpy": "decimal(25,2)",
           "delivered": "bigint"}
STATE = {  # what a refresh keeps for later ones
    "funnel_members": "stage int, customer_id bigint",
    "carts": "cart_id bigint, customer_id bigint",
    "filled_carts": "cart_id bigint",
    "sold_orders": "order_id bigint, total_amount_jpy decimal(15,2)",
    "ordered_cars": "order_id bigint, cars bigint",
    "figures": "batch int, " + ", ".join(f"{name} {kind}" for name, kind in FIGURES.items()),
}


def read_figures(store: TableStore) -> DataFrame:
    """One row for each batch: its figures over all rows up to it."""
    return _held(store, "figures")


def _held(store: TableStore, name: str) -> DataFrame:
    return store.read(name, default=store.spark.createDataFrame([], STATE[name]))


def _matched(new: DataFrame, other_old: DataFrame, old: DataFrame, other_new: DataFrame, key: str) -> DataFrame:
    """The rows that a join on ``key`` gains when both sides grow."""
    return new.join(other_old.union(other_new), key).unionByName(old.join(other_new, key))


def refresh_figures(store: TableStore, batch: int, arrived: dict[str, DataFrame]) -> None:
    """Publish the figures of ``batch``, given the rows of each table that came with it.

    Batches are numbered upwards.  Page views may arrive again at any time; rows
    of other tables arrive once.
    """
    last = store.latest()
    if last and store.read_marker(last)["batch"] >= batch:
        return
    held = {name: _held(store, name) for name in STATE}
    run = store.begin()

    def add(name: str, rows: DataFrame) -> DataFrame:
        return run.add(name, rows.select(*held[name].columns))

    carts = add("carts", arrived["shopping_cart"])
    filled = add("filled_carts", arrived["cart_item"].select("cart_id").distinct().join(held["filled_carts"], "cart_id", "left_anti"))
    kept = kept_order(F.col("order_status"), SALES_EXCLUDED)
    orders = add("sold_orders", arrived["purchase_order"].where(kept))
    cars = add("ordered_cars", arrived["order_item"].groupBy("order_id").agg(F.count("*").alias("cars")))

    stages = (viewer_ids(arrived["product_view_history"]),
              _matched(carts, held["filled_carts"], held["carts"], filled, "cart_id").select("customer_id").distinct(),
              purchaser_ids(arrived["purchase_order"]))
    seen = stages[0].select(F.lit(1).alias("stage"), "customer_id")
    for number, members in enumerate(stages[1:], 2):
        seen = seen.union(members.select(F.lit(number), "customer_id"))
    members = add("funnel_members", seen.join(held["funnel_members"], ["stage", "customer_id"], "left_anti"))

    sold = _matched(orders, held["ordered_cars"], held["sold_orders"], cars, "order_id")
    # An order's total counts with its first cars.
    counted = held["sold_orders"].join(held["ordered_cars"].select("order_id").distinct(), "order_id", "left_semi")
    first = sold.select("order_id", "total_amount_jpy").distinct().join(counted, "order_id", "left_anti")
    changes = [
        held["figures"].orderBy(F.desc("batch")).limit(1).drop("batch"),
        members.agg(*[F.count_if(F.col("stage") == i).alias(name) for i, name in enumerate(STAGE_FIGURES, 1)]),
        sold.agg(F.sum("cars").alias("cars_sold")),
        first.agg(F.sum("total_amount_jpy").alias("order_revenue_jpy")),
        arrived["shipping_logistics"].agg(F.count_if(F.col("delivery_status") == "delivered").alias("delivered")),
    ]
    together = changes[0]
    for change in changes[1:]:
        together = together.unionByName(change, allowMissingColumns=True)
    figures = together.agg(*[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in FIGURES.items()])
    add("figures", figures.withColumn("batch", F.lit(batch)))
    run.publish({"job": "refresh_figures", "batch": batch})
