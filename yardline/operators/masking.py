"""Hide when customers did things, and keep each history in order.

Every customer gets one shift of whole days, fixed by the customer's id and a
secret seed, and all times in their rows move by it.  So the time between any
two events of a customer stays as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.operators.maintenance import PRIMARY_KEYS, seeded_hash

CUSTOMER = "customer_id"
DAYS = 180  # the largest shift either way
LEADS_TO = {  # for tables that don't name the customer: the column that leads there, and the table it names
    "cart_item": ("cart_id", "shopping_cart"), "wishlist_item": ("wishlist_id", "wishlist"),
    "order_item": ("order_id", "purchase_order"), "payment_transaction": ("order_id", "purchase_order"),
    "shipping_logistics": ("order_item_id", "order_item"),
}


def _owners(tables: dict[str, DataFrame], name: str) -> DataFrame:
    """``_id, _customer`` for the rows of a table, where the way to the customer is whole."""
    rows = tables[name]
    if name not in LEADS_TO:
        return rows.select(F.col(PRIMARY_KEYS[name]).alias("_id"), F.col(CUSTOMER).alias("_customer"))
    column, parent = LEADS_TO[name]
    rows = rows.select(F.col(PRIMARY_KEYS[name]).alias("_row"), F.col(column).alias("_id"))
    return rows.join(_owners(tables, parent), "_id").select(F.col("_row").alias("_id"), "_customer")


def _shifted(tables: dict[str, DataFrame], name: str, seed: int) -> DataFrame:
    """The table with ``_shift``, an interval, or NULL where a row on the way to the customer is missing."""
    rows, customer = tables[name], F.col(CUSTOMER)
    if name in LEADS_TO:
        column, parent = LEADS_TO[name]
        rows = rows.join(_owners(tables, parent), F.col(column) == F.col("_id"), "left").drop("_id")
        customer = F.col("_customer")
    days = (seeded_hash(customer, seed) % (2 * DAYS + 1) - DAYS).cast("int")
    return rows.withColumn("_shift", F.make_dt_interval(days)).drop("_customer")


def mask_histories(tables: dict[str, DataFrame], seed: int) -> tuple[dict[str, DataFrame], DataFrame]:
    """Masked copies of all ``tables``, and ``table_name, row_id, column_name, masked_at`` for every time in them.

    Times become NULL where it can't be told whose they are; NULL times stay so.
    Customers need no row of their own to be shifted.
    """
    masked, times = {}, []
    for name, rows in tables.items():
        moved = _shifted(tables, name, seed)
        columns = [c for c, kind in rows.dtypes if kind == "timestamp"]
        masked[name] = moved.withColumns({c: F.col(c) + F.col("_shift") for c in columns}).select(*rows.columns)
        # Repeated rows are dropped before the names are added, which would take most of the memory.
        times += [moved.where(F.col(c).isNotNull()).select(
            F.col(PRIMARY_KEYS[name]).alias("row_id"), (F.col(c) + F.col("_shift")).alias("masked_at")).distinct().select(
            F.lit(name).alias("table_name"), "row_id", F.lit(c).alias("column_name"), "masked_at") for c in columns]
    return masked, reduce(DataFrame.union, times)
