"""Reading the shop's stored tables.

Each table is Parquet, one dataset per table name inside a folder.  Reads are
lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardline.session import pin_utc

SHOP_TABLES = (
    "buyer", "car", "purchase_order", "order_item", "shipping_logistics",
    "shopping_cart", "cart_item", "review", "product_view_history", "car_feed",
    "auction_supplier", "geo_place", "payment_transaction", "wishlist", "wishlist_item", "search_history",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table by name from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, d).car``.

    Stored times are UTC and the reports cut days, weeks and months in UTC,
    so the session's time zone is pinned to UTC.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        pin_utc(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        # DataFrames are immutable plans, so one read per table serves every use.
        df = read_table(self.spark, self.folder, name)
        setattr(self, name, df)
        return df
