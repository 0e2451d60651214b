"""How customers browse: visits, the channels behind orders, search demand and
models that the same people look at.

Some customers have a large share of all page views.  Anything that must look
back in time is therefore split by customer and day first; only one short row
per customer and day (or per visit) is then put in order across days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.functions.domains import SALES_EXCLUDED, kept_order, money_zero
from yardline.functions.text import strip_ws

NO_VIEW, UNKNOWN_SOURCE = "(no view)", "unknown"


def browsing_sessions(views: DataFrame, searches: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a customer's dated events, none more than ``gap_minutes`` after the one before.

    Visits are first cut within each day; those parts are then joined across
    midnight, so no task holds all events of one customer.
    """
    seen = views.select("product_view_id", "customer_id", "car_id", F.col("view_timestamp").alias("at")).distinct()
    events = seen.select("customer_id", "car_id", "at", F.lit(1).alias("view")).unionByName(
        searches.select("customer_id", F.lit(None).cast("bigint").alias("car_id"),
                        F.col("search_timestamp").alias("at"), F.lit(0).alias("view"))).where(
        "at IS NOT NULL AND customer_id IS NOT NULL")

    def starts(at: Column, before: Column) -> Column:
        pause = F.unix_micros(at) - F.unix_micros(before)
        return F.when(before.isNull() | (pause > gap_minutes * 60_000_000), at)

    in_day = Window.partitionBy("customer_id", "day").orderBy("at")
    parts = (events.withColumn("day", F.to_date("at"))
             .withColumn("start", starts(F.col("at"), F.lag("at").over(in_day)))
             .withColumn("part", F.last("start", ignorenulls=True).over(
                 in_day.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy("customer_id", "part", "car_id")
             .agg(F.max("at").alias("until"), F.sum("view").alias("views"), F.sum(1 - F.col("view")).alias("searches")))
    by_part = Window.partitionBy("customer_id").orderBy("part")
    visits = (parts.groupBy("customer_id", "part").agg(F.max("until").alias("until"))
              .withColumn("start", starts(F.col("part"), F.lag("until").over(by_part)))
              .select("customer_id", "part", F.last("start", ignorenulls=True).over(
                  by_part.rowsBetween(Window.unboundedPreceding, 0)).alias("session_start")))
    return (parts.join(visits, ["customer_id", "part"]).groupBy("customer_id", "session_start")
            .agg(F.max("until").alias("session_end"), F.sum("views").alias("views"),
                 F.sum("searches").alias("searches"), F.count_distinct("car_id").alias("cars_viewed")))


def source_name(source: Column) -> Column:
    """A traffic source in lower case without white space around it; 'unknown' if nothing is left."""
    return F.coalesce(F.nullif(F.lower(strip_ws(source)), F.lit("")), F.lit(UNKNOWN_SOURCE))


def credited_orders(views: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders with the ``source`` of their customer's last page view at or before the order date.

    The last view of the same day comes from that day's events alone, an
    earlier one from the last view of each day.
    """
    last = F.struct("view_timestamp", "product_view_id", source_name(F.col("source")).alias("source"))
    viewed = views.where("view_timestamp IS NOT NULL").select(
        "customer_id", F.col("view_timestamp").alias("at"), last.alias("view"))
    placed = orders.select("customer_id", F.col("order_date").alias("at"), "order_id", "total_amount_jpy")
    events = viewed.unionByName(placed, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    # At one moment views come before orders, the highest view last.
    so_far = Window.partitionBy("customer_id", "day").orderBy(
        "at", F.col("view").isNull(), "view").rowsBetween(Window.unboundedPreceding, 0)
    same_day = events.withColumn("view", F.last("view", ignorenulls=True).over(so_far)).where("order_id IS NOT NULL")
    earlier_days = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = events.where("day IS NOT NULL").groupBy("customer_id", "day").agg(F.max("view").alias("view")).select(
        "customer_id", "day", F.last("view", ignorenulls=True).over(earlier_days).alias("earlier_view"))
    return same_day.join(earlier, ["customer_id", "day"], "left").select(
        "order_id", "customer_id", "total_amount_jpy",
        F.coalesce("view.source", "earlier_view.source", F.lit(NO_VIEW)).alias("source"))


def order_source_attribution(views: DataFrame, orders: DataFrame, excluded=SALES_EXCLUDED) -> DataFrame:
    """Per source: its page views, and the kept orders credited to it with their customers and revenue."""
    clicks = views.groupBy(source_name(F.col("source")).alias("source")).agg(
        F.count_distinct("product_view_id").alias("views"))
    credit = credited_orders(views, orders.filter(kept_order(F.col("order_status"), excluded))).groupBy("source").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.sum("total_amount_jpy").alias("revenue"))
    return clicks.join(credit, "source", "full").select(
        "source", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("views", "orders", "customers")],
        F.coalesce("revenue", money_zero()).cast("decimal(25,2)").alias("order_revenue_jpy"))


def words(text: Column) -> Column:
    """Runs of characters without white space of any kind, in lower case; NULL has none."""
    return F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(r"(?U)(\S+)"))


def search_demand(searches: DataFrame, cars: DataFrame) -> DataFrame:
    """Per search text: how often and by whom it was searched, and the available cars that have all its words.

    Cars with the same words are counted together first.  A query meets only
    the sets that hold its rarest word, not those that share any word.
    """
    demand = (searches.withColumn("query", F.array_join(words(F.col("search_query")), " ")).where("query != ''")
              .groupBy("query").agg(F.count(F.lit(1)).alias("searches"),
                                    F.count_distinct("customer_id").alias("customers"),
                                    F.count_if(F.col("result_count") == 0).alias("zero_result_searches")))
    stock = (cars.where("status = 'available'")
             .select(F.array_sort(F.array_distinct(F.concat(*[words(F.col(c)) for c in (
                 "make", "model", "color", "year")]))).alias("car_words"))
             .groupBy("car_words").agg(F.count(F.lit(1)).alias("cars")))
    by_word = stock.select("car_words", "cars", F.explode("car_words").alias("word"))
    spread = by_word.groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    asked = demand.select("query", F.array_distinct(F.split("query", " ")).alias("query_words"))
    rarest = (asked.select("query", F.size("query_words").alias("n"), F.explode("query_words").alias("word"))
              .join(spread, "word").groupBy("query", "n")
              .agg(F.count(F.lit(1)).alias("known"), F.min(F.struct("sets", "word")).alias("rarest"))
              .where("known = n").select("query", "rarest.word"))
    found = (rarest.join(by_word, "word")
             .where(F.size(F.array_except(F.split("query", " "), "car_words")) == 0)
             .groupBy("query").agg(F.sum("cars").alias("cars_available")))
    return demand.join(found, "query", "left").withColumn(
        "cars_available", F.coalesce("cars_available", F.lit(0)).cast("bigint"))


def models_viewed_together(views: DataFrame, cars: DataFrame) -> DataFrame:
    """Per pair of models with a common viewer: viewers of each and of both, and the lift over chance.

    A customer counts once per model, so one who views everything brings at
    most one row per model to the join, however many views they have.
    """
    seen = (views.select("customer_id", "car_id").distinct()
            .join(cars.select("car_id", F.struct("make", "model").alias("model")), "car_id")
            .select("customer_id", "model").distinct())
    viewers = seen.groupBy("model").agg(F.count("customer_id").alias("viewers"))
    everyone = seen.agg(F.count_distinct("customer_id")).first()[0]
    both = (seen.withColumnRenamed("model", "a").join(seen.withColumnRenamed("model", "b"), "customer_id")
            .where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("viewers_both")))
    return (both.join(viewers.select(F.col("model").alias("a"), F.col("viewers").alias("viewers_a")), "a")
            .join(viewers.select(F.col("model").alias("b"), F.col("viewers").alias("viewers_b")), "b")
            .select(F.col("a.make").alias("make_a"), F.col("a.model").alias("model_a"),
                    F.col("b.make").alias("make_b"), F.col("b.model").alias("model_b"),
                    "viewers_a", "viewers_b", "viewers_both",
                    (F.col("viewers_both").cast("double") * everyone
                     / (F.col("viewers_a").cast("double") * F.col("viewers_b"))).alias("lift")))
