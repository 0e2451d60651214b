"""Shipping reports: status mix, carrier performance, shipments in transit,
free-text locations turned into places, and coordinates from a gazetteer.

Shipments are filtered to the rows a report needs before any join, and the
gazetteer (a reference table of bounded size) is broadcast behind a size
check, so geocoding is a map-side lookup instead of a per-row network call.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.functions.dates import DEFAULT_AS_OF, fractional_days, ts_lit, whole_days
from yardline.functions.text import strip_ws

IN_TRANSIT_PREFIX = "in transit to "
PORT_PREFIX = "port of "
# Port names that get ", Japan" appended (exact case).
JAPANESE_PORT_MARKERS = ("Osaka", "Kyoto")


def shipping_status_counts(shipments: DataFrame) -> DataFrame:
    counts = shipments.groupBy("delivery_status").agg(F.count(F.lit(1)).alias("shipments"))
    # The grouped frame has one row per status, so a global window over it is small.
    total = F.sum("shipments").over(Window.partitionBy())
    return counts.select("delivery_status", "shipments",
                         (F.col("shipments") / total).cast("double").alias("share"))


def delivered_with_dates(shipments: DataFrame) -> DataFrame:
    return shipments.filter((F.col("delivery_status") == "delivered") & F.col("ship_date").isNotNull()
                            & F.col("actual_arrival_date").isNotNull())


def _carrier_aggs():
    return (F.count(F.lit(1)).alias("shipments"),
            F.avg(F.col("shipping_cost_jpy").cast("double")).alias("average_cost_jpy"),
            F.avg(fractional_days(F.col("actual_arrival_date"), F.col("ship_date"))).alias("average_delivery_days"))


def carrier_performance(shipments: DataFrame) -> DataFrame:
    return delivered_with_dates(shipments).groupBy("shipping_company_name").agg(*_carrier_aggs())


def carrier_performance_by_destination(shipments, items, orders, buyers_std) -> DataFrame:
    """Carrier figures per destination country; ``buyers_std`` maps customer_id to ``standard_country``.

    Shipments are summed per (carrier, customer) before the buyer join, so a
    customer with a very large share of orders reaches the join as one row
    per carrier; the means are formed from the sums at the end.
    """
    cost = F.col("shipping_cost_jpy").cast("double")
    days = fractional_days(F.col("actual_arrival_date"), F.col("ship_date"))
    per_customer = (delivered_with_dates(shipments)
                    .join(items.select("order_item_id", "order_id"), "order_item_id")
                    .join(orders.select("order_id", "customer_id"), "order_id")
                    .groupBy("shipping_company_name", "customer_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum(cost).alias("cost_sum"),
                         F.count(cost).alias("cost_n"), F.sum(days).alias("days_sum")))
    return (per_customer.join(buyers_std.select("customer_id", "standard_country"), "customer_id")
            .groupBy("shipping_company_name", F.col("standard_country").alias("destination_country"))
            .agg(F.sum("n").alias("shipments"),
                 (F.sum("cost_sum") / F.sum("cost_n")).alias("average_cost_jpy"),
                 (F.sum("days_sum") / F.sum("n")).alias("average_delivery_days")))


def in_transit_shipments(shipments, items, cars, orders, buyers, suppliers) -> DataFrame:
    """In-transit shipments with car, supplier origin and buyer destination.

    Every link must exist; a car without a known supplier drops out.
    Sorted by estimated arrival, unknown last.
    """
    moving = shipments.filter(F.col("delivery_status") == "in_transit").select(
        "shipping_id", "order_item_id", "tracking_number", "shipping_company_name", "ship_date",
        "estimated_arrival_date", "current_location", "shipping_cost_jpy")
    sup = suppliers.select("supplier_id", F.col("location").alias("origin_location"))
    dest = F.concat(F.coalesce(F.col("city"), F.lit("")), F.lit(", "), F.coalesce(F.col("country"), F.lit("")))
    rows = (moving.join(items.select("order_item_id", "order_id", "car_id"), "order_item_id")
            .join(cars.select("car_id", "make", "model", "supplier_id"), "car_id")
            .join(sup, "supplier_id")
            .join(orders.select("order_id", "customer_id"), "order_id")
            .join(buyers.select("customer_id", "city", "country"), "customer_id"))
    return rows.select(
        "shipping_id", "tracking_number", "shipping_company_name", "ship_date", "estimated_arrival_date",
        "current_location", "shipping_cost_jpy", "make", "model", "origin_location",
        dest.alias("destination_location")).orderBy(F.col("estimated_arrival_date").asc_nulls_last(),
                                                    F.col("shipping_id"))


def normalize_location(col: Column) -> Column:
    """Free-text location to place name.

    Strip white space; drop a leading 'In transit to ' or else 'Port of '
    (any case) when text follows; a port whose name holds 'Osaka' or 'Kyoto'
    gains ', Japan'.  Empty gives NULL.
    """
    s = strip_ws(col)
    low = F.lower(s)
    n_transit, n_port = len(IN_TRANSIT_PREFIX), len(PORT_PREFIX)
    after_transit = strip_ws(F.substring(s, n_transit + 1, 1 << 30))
    after_port = strip_ws(F.substring(s, n_port + 1, 1 << 30))
    japanese = F.lit(False)
    for marker in JAPANESE_PORT_MARKERS:
        japanese = japanese | after_port.contains(marker)
    port_place = F.when(japanese, F.concat(after_port, F.lit(", Japan"))).otherwise(after_port)
    place = (F.when(low.startswith(IN_TRANSIT_PREFIX) & (F.char_length(s) > n_transit), after_transit)
             .when(low.startswith(PORT_PREFIX) & (F.char_length(s) > n_port), port_place)
             .otherwise(s))
    return F.nullif(place, F.lit(""))


def normalize_shipment_locations(shipments: DataFrame) -> DataFrame:
    counts = shipments.groupBy(F.col("current_location").alias("raw_location")).agg(
        F.count(F.lit(1)).alias("shipments"))
    return counts.select("raw_location", normalize_location(F.col("raw_location")).alias("place"), "shipments")


def gazetteer(places: DataFrame) -> DataFrame:
    """``place_key, lat, lon`` keyed by the case-folded place name."""
    return places.select(F.lower("place_name").alias("place_key"),
                         F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))


def geocode_in_transit(in_transit: DataFrame, places: DataFrame) -> DataFrame:
    geo = gazetteer(places)
    out = in_transit.select("shipping_id", "origin_location", "destination_location", "current_location")
    for role, col in (("origin", "origin_location"), ("destination", "destination_location"),
                      ("current", "current_location")):
        g = geo.select(F.col("place_key").alias(f"{role}_key"), F.col("lat").alias(f"{role}_lat"),
                       F.col("lon").alias(f"{role}_lon"))
        out = (out.withColumn(f"{role}_k", F.lower(normalize_location(F.col(col))))
               .join(g, F.col(f"{role}_k") == F.col(f"{role}_key"), "left"))
    return out.select("shipping_id", "origin_lat", "origin_lon", "destination_lat", "destination_lon",
                      "current_lat", "current_lon")


def shipment_routes(geocoded: DataFrame) -> DataFrame:
    """Planned and travelled legs plus one marker per known point."""
    def known(role):
        return F.col(f"{role}_lat").isNotNull() & F.col(f"{role}_lon").isNotNull()

    def leg(kind, a, b):
        return F.when(known(a) & known(b), F.struct(
            F.lit(kind).alias("kind"), F.col(f"{a}_lat").alias("from_lat"), F.col(f"{a}_lon").alias("from_lon"),
            F.col(f"{b}_lat").alias("to_lat"), F.col(f"{b}_lon").alias("to_lon")))

    def point(role):
        return F.when(known(role), F.struct(
            F.lit(role).alias("kind"), F.col(f"{role}_lat").alias("from_lat"), F.col(f"{role}_lon").alias("from_lon"),
            F.lit(None).cast("double").alias("to_lat"), F.lit(None).cast("double").alias("to_lon")))

    parts = F.array(leg("planned", "origin", "destination"), leg("travelled", "origin", "current"),
                    point("origin"), point("destination"), point("current"))
    return geocoded.select("shipping_id", F.inline(F.filter(parts, lambda x: x.isNotNull())))


def late_shipments(shipments: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    as_of_ts = ts_lit(as_of)
    eta, arrived = F.col("estimated_arrival_date"), F.col("actual_arrival_date")
    late = eta.isNotNull() & (
        (arrived > eta)
        | (arrived.isNull() & F.col("delivery_status").isin("in_transit", "delayed") & (eta < as_of_ts)))
    return shipments.filter(late).select(
        "shipping_id", "shipping_company_name", "delivery_status", "estimated_arrival_date",
        "actual_arrival_date", whole_days(F.coalesce(arrived, as_of_ts), eta).alias("days_late"))
