"""Inventory reports over available stock.

Scalars that a report needs before it can filter (age range, view
percentile) are computed as one-row aggregates and read back as numbers; they
are single values, not table-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardline.functions.dates import DEFAULT_AS_OF, ts_lit, whole_days
from yardline.functions.domains import FUNNEL_EXCLUDED, kept_order, money_zero

ENGAGEMENT_COLUMNS = ("car_id", "make", "model", "year", "view_count", "add_to_cart_count",
                      "add_to_wishlist_count", "current_listing_price_jpy", "date_added_to_inventory")


def inventory_engagement(cars: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Available cars with engagement score and whole days in stock at as_of."""
    return cars.filter(F.col("status") == "available").select(
        *ENGAGEMENT_COLUMNS,
        (F.col("add_to_cart_count") + F.col("add_to_wishlist_count")).alias("engagement_score"),
        whole_days(ts_lit(as_of), F.col("date_added_to_inventory")).alias("inventory_age_days"))


def inventory_kpis(engagement: DataFrame) -> DataFrame:
    return engagement.agg(
        F.count(F.lit(1)).alias("available_cars"),
        F.coalesce(F.sum("current_listing_price_jpy"), F.lit(0).cast("decimal(25,2)"))
        .cast("decimal(25,2)").alias("total_listing_value_jpy"),
        F.avg("inventory_age_days").cast("double").alias("mean_age_days"))


def inventory_aging_by_make(engagement: DataFrame) -> DataFrame:
    return engagement.groupBy("make").agg(
        F.count(F.lit(1)).alias("available_cars"),
        F.sum("current_listing_price_jpy").cast("decimal(25,2)").alias("total_listing_value_jpy"),
        F.avg("inventory_age_days").cast("double").alias("mean_age_days"),
        F.max("inventory_age_days").cast("bigint").alias("max_age_days"))


HISTOGRAM_SCHEMA = T.StructType([
    T.StructField("bin", T.IntegerType()), T.StructField("bin_start", T.DoubleType()),
    T.StructField("bin_end", T.DoubleType()), T.StructField("cars", T.LongType())])


def inventory_age_histogram(spark: SparkSession, engagement: DataFrame, bins: int = 20) -> DataFrame:
    """Cars per equal-width age bin between the youngest and oldest car.

    Bin of age a is floor(bins * (a - m) / (M - m)) + 1 in exact integer
    arithmetic, the oldest car going to the last bin.  Empty bins show 0.
    """
    ages = engagement.select(F.col("inventory_age_days").alias("a")).filter(F.col("a").isNotNull())
    lo, hi = ages.agg(F.min("a"), F.max("a")).first()
    if lo is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    if lo == hi:
        return ages.agg(F.lit(1).alias("bin"), F.lit(float(lo)).alias("bin_start"),
                        F.lit(float(hi)).alias("bin_end"), F.count(F.lit(1)).alias("cars"))
    width = hi - lo
    bin_of = F.least(F.expr(f"div({bins} * (a - {lo}), {width})") + 1, F.lit(bins)).cast("int")
    counts = ages.groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("cars"))
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return frame.join(counts, "bin", "left").select(
        "bin",
        (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(width) / F.lit(float(bins))).alias("bin_start"),
        (F.lit(float(lo)) + F.col("bin") * F.lit(width) / F.lit(float(bins))).alias("bin_end"),
        F.coalesce(F.col("cars"), F.lit(0)).cast("bigint").alias("cars"))


def viewed_population(engagement: DataFrame) -> DataFrame:
    return engagement.filter(F.col("view_count") > 0)


def view_percentile(population: DataFrame, q: float = 0.75):
    """Exact q-th percentile of view_count with linear interpolation.

    Spark's exact percentile keeps a count per distinct value, which is
    small for view counters.
    """
    return population.agg(F.percentile(F.col("view_count"), F.lit(q))).first()[0]


_LIST_COLUMNS = ("car_id", "make", "model", "year", "view_count", "engagement_score", "inventory_age_days")


def high_views_low_engagement(engagement: DataFrame, q: float = 0.75) -> DataFrame:
    pop = viewed_population(engagement)
    threshold = view_percentile(pop, q)
    if threshold is None:
        return pop.select(*_LIST_COLUMNS).limit(0)
    return pop.filter((F.col("view_count") >= F.lit(threshold)) & (F.col("engagement_score") < 1)).select(
        *_LIST_COLUMNS)


def hidden_gems(engagement: DataFrame, q: float = 0.75) -> DataFrame:
    pop = viewed_population(engagement)
    threshold = view_percentile(pop, q)
    if threshold is None:
        return pop.select(*_LIST_COLUMNS).limit(0)
    return pop.filter((F.col("view_count") < F.lit(threshold)) & (F.col("engagement_score") >= 1)).select(
        *_LIST_COLUMNS)


def table_preview(df: DataFrame, key: str, n: int = 100) -> DataFrame:
    """The n rows with the smallest key, so the preview is repeatable."""
    return df.orderBy(F.col(key).asc()).limit(n)


def stock_history_by_day(cars: DataFrame, items: DataFrame, orders: DataFrame, as_of: str = DEFAULT_AS_OF,
                         excluded=FUNNEL_EXCLUDED) -> DataFrame:
    """Cars of each make in stock at the end of each day before ``as_of``, and their listing value.

    A car leaves with its first valid order at or after its arrival.  Cars
    without an arrival date, or marked sold without such an order, are left
    out.  Movements are summed per make and day before days are filled in.
    """
    arrived = cars.where("date_added_to_inventory IS NOT NULL").select(
        "car_id", "make", "status", "date_added_to_inventory", F.col("current_listing_price_jpy").alias("price"))
    valid = orders.filter(kept_order(F.col("order_status"), excluded)).select("order_id", "order_date")
    sold = (items.select("order_id", "car_id").join(valid, "order_id")
            .join(arrived.select("car_id", "date_added_to_inventory"), "car_id")
            .where("order_date >= date_added_to_inventory").groupBy("car_id").agg(F.min("order_date").alias("sold_at")))
    stock = arrived.join(sold, "car_id", "left").where("sold_at IS NOT NULL OR status != 'sold'")
    moves = (stock.select("make", F.to_date("date_added_to_inventory").alias("day"), F.lit(1).alias("added"),
                          F.lit(0).alias("sold"), "price")
             .unionByName(stock.where("sold_at IS NOT NULL").select(
                 "make", F.to_date("sold_at").alias("day"), F.lit(0).alias("added"), F.lit(1).alias("sold"),
                 (-F.col("price")).alias("price")))
             .groupBy("make", "day").agg(*[F.sum(c).alias(c) for c in ("added", "sold", "price")]))
    last_day = F.date_sub(F.to_date(ts_lit(as_of)), 1)
    days = (moves.groupBy("make").agg(F.min("day").alias("first_day")).where(F.col("first_day") <= last_day)
            .select("make", F.explode(F.sequence("first_day", last_day)).alias("day")))
    so_far = Window.partitionBy("make").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    added, gone = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("added", "sold"))
    return days.join(moves, ["make", "day"], "left").select(
        "make", "day", added.alias("cars_added"), gone.alias("cars_sold"),
        F.sum(added - gone).over(so_far).alias("cars_in_stock"),
        F.coalesce(F.sum("price").over(so_far), money_zero()).cast("decimal(25,2)").alias("stock_value_jpy"))
