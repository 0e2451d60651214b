"""Approximate summaries with bounded memory per task.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``, Apache
DataSketches): a sketch starts as an exact list of hashed values and turns
into a fixed-size register array only when it grows, so small groups are
counted exactly, partial sketches shuffle small, and a sketch never
exceeds 2^lgK registers whatever the data volume.  Quantiles use the sketch
behind ``percentile_approx``, whose rank error is at most n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.operators import funnel as fu
from yardline.operators.inventory import viewed_population

# log2 of the register count.  14 gives a relative standard error near
# 0.8% (the per-day bound is 5%); 16 gives about 0.4%, so the funnel's 2%
# bound is about five standard errors.
DAILY_LG_K = 14
FUNNEL_LG_K = 16
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_daily_viewers(views: DataFrame, lg_k: int = DAILY_LG_K) -> DataFrame:
    """Distinct viewers per UTC day of view time, estimated with one sketch per day."""
    return (views.filter(F.col("view_timestamp").isNotNull())
            .groupBy(F.to_date("view_timestamp").alias("day"))
            .agg(approx_distinct("customer_id", lg_k).cast("double").alias("viewers_estimate")))


def approx_conversion_funnel(views, carts, cart_items, orders, lg_k: int = FUNNEL_LG_K) -> DataFrame:
    """Three stage counts estimated with sketches instead of exact distincts."""
    carted = carts.join(cart_items.select("cart_id"), "cart_id", "left_semi")
    valid = orders.filter(~F.col("order_status").isin(*fu.FUNNEL_EXCLUDED))
    parts = [
        views.agg(F.lit(1).alias("stage_order"), approx_distinct("customer_id", lg_k).alias("c")),
        carted.agg(F.lit(2).alias("stage_order"), approx_distinct("customer_id", lg_k).alias("c")),
        valid.agg(F.lit(3).alias("stage_order"), approx_distinct("customer_id", lg_k).alias("c")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    names = F.create_map(*[x for order, name in fu.STAGES for x in (F.lit(order), F.lit(name))])
    return out.select(F.col("stage_order").cast("int").alias("stage_order"), names[F.col("stage_order")].alias("stage"),
                      F.coalesce(F.col("c"), F.lit(0)).cast("double").alias("customers_estimate"))


def approx_view_threshold(engagement: DataFrame, q: float = 0.75,
                          accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Population size and an approximate q-quantile of view_count among viewed available cars."""
    pop = viewed_population(engagement)
    return pop.agg(F.count(F.lit(1)).alias("population"),
                   F.percentile_approx("view_count", q, accuracy).cast("int").alias("view_threshold"))


def top_viewed_cars(views: DataFrame, k: int = 20) -> DataFrame:
    """The k cars with most distinct views.

    Re-delivered views are removed by grouping on (car_id, product_view_id),
    whose partial aggregate runs before the shuffle; the per-car counters are
    then summed map-side, so a heavily viewed car costs one counter per task.
    The counts are exact, which meets any error bound.
    """
    pairs = views.select("car_id", "product_view_id").distinct()
    counts = pairs.groupBy("car_id").agg(F.count(F.lit(1)).alias("views_estimate"))
    return counts.orderBy(F.col("views_estimate").desc(), F.col("car_id")).limit(k)
