"""Small hand-built inputs for the rules that are easiest to get wrong.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from yardline.operators import customers as cu
from yardline.operators import feed as fd
from yardline.operators import inventory as inv
from yardline.operators import shipping as sh

UTC = dt.timezone.utc
AS_OF = dt.datetime(2025, 1, 1, tzinfo=UTC)


def _days_ago(n, hour=12):
    return (AS_OF - dt.timedelta(days=n)).replace(hour=hour)


BUYERS = "customer_id long, first_name string, last_name string"
ORDERS = "order_id long, customer_id long, order_date timestamp, total_amount_jpy decimal(15,2), order_status string"


def test_rfm_boundaries_and_status_rules(spark):
    buyers = spark.createDataFrame([(i, f"F{i}", f"L{i}") for i in range(1, 12)], BUYERS)
    o = []

    def add(cust, days, amount, status="completed"):
        o.append((len(o) + 1, cust, None if days is None else _days_ago(days), amount, status))

    for _ in range(4):
        add(1, 15, 5_000_000)            # R=15 F=4 M=20M: True Champions
    for _ in range(4):
        add(2, 16, 5_000_000)            # R=16 fails champions; F>=3, M>=5M, R<=30: Loyal Customers
    add(3, 45, 1_000_000)                # Recent Promising
    add(4, 60, 100)                      # New Customers (F = 1)
    add(5, 366, 100)                     # Lost
    add(6, 365, 100)                     # Hibernating
    add(7, 10, 100, "cancelled")         # only cancelled orders: left out by default
    add(8, -30, 100)                     # future order: recency 0
    add(9, None, 700)                    # undated kept order: counts in M, not in F
    add(10, 3, 100, "Cancelled")         # other spellings count as kept
    add(999, 1, 100)                     # unknown customer: ignored
    orders = spark.createDataFrame([(a, b, c, dt_dec(d), e) for a, b, c, d, e in o], ORDERS)
    seg = {r.customer_id: r for r in cu.rfm_segments(cu.rfm_metrics(buyers, orders)).collect()}
    assert seg[1].rfm_segment == "True Champions"
    assert seg[2].rfm_segment == "Loyal Customers"
    assert seg[3].rfm_segment == "Recent Promising"
    assert seg[4].rfm_segment == "New Customers"
    assert seg[5].rfm_segment == "Lost" and seg[5].recency_days == 366
    assert seg[6].rfm_segment == "Hibernating"
    assert 7 not in seg
    assert seg[8].recency_days == 0
    assert (seg[9].recency_days, seg[9].frequency, float(seg[9].monetary_value)) == (None, 0, 700.0)
    assert seg[9].rfm_segment == "Prospects (No Purchase)"
    assert seg[10].frequency == 1
    assert seg[11].rfm_segment == "Prospects (No Purchase)" and seg[11].frequency == 0
    assert 999 not in seg
    everyone = {r.customer_id: r for r in cu.rfm_metrics(buyers, orders, keep_all_buyers=True).collect()}
    assert (everyone[7].recency_days, everyone[7].frequency, float(everyone[7].monetary_value)) == (None, 0, 0.0)


def dt_dec(x):
    import decimal
    return decimal.Decimal(x).quantize(decimal.Decimal("0.01"))


@pytest.mark.parametrize("raw,place", [
    ("  Port of Osaka ", "Osaka, Japan"),
    ("Port of Kyoto", "Kyoto, Japan"),
    ("PORT OF OSAKA", "OSAKA"),
    ("port of kobe", "kobe"),
    ("Port of Osaka Bay", "Osaka Bay, Japan"),
    ("In transit to Kingston", "Kingston"),
    ("in transit to   Mombasa\t", "Mombasa"),
    ("In transit to ", "In transit to"),
    ("\tAt sea", "At sea"),
    ("Warehouse Chiba", "Warehouse Chiba"),
    ("", None),
    (" \t ", None),
    (None, None),
])
def test_location_normalization(spark, raw, place):
    df = spark.createDataFrame([(raw,)], "loc string")
    assert df.select(sh.normalize_location(F.col("loc"))).first()[0] == place


def _ages(spark, ages):
    rows = [(i, AS_OF - dt.timedelta(days=a)) for i, a in enumerate(ages)]
    return (spark.createDataFrame(rows, "car_id long, d timestamp")
            .select(F.lit(None).cast("long").alias("x"),
                    F.floor((F.unix_micros(F.lit(AS_OF)) - F.unix_micros("d")) / 86400e6).cast("bigint")
                    .alias("inventory_age_days")))


def test_histogram_edges(spark):
    assert inv.inventory_age_histogram(spark, _ages(spark, [])).count() == 0
    one = inv.inventory_age_histogram(spark, _ages(spark, [7, 7, 7])).collect()
    assert [(r.bin, r.bin_start, r.bin_end, r.cars) for r in one] == [(1, 7.0, 7.0, 3)]
    rows = inv.inventory_age_histogram(spark, _ages(spark, list(range(0, 21)) + [20])).orderBy("bin").collect()
    assert len(rows) == 20 and sum(r.cars for r in rows) == 22
    assert rows[-1].cars == 3 and rows[-1].bin_end == 20.0   # ages 19, 20 and 20
    assert rows[0].bin_start == 0.0 and rows[0].cars == 1


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _brute_force(value, countries, aliases):
    if value is None or value.strip() == "":
        return None
    if value in aliases:
        return aliases[value]
    t = value.strip().lower()
    rules = [
        [c for c in countries if c.lower() == t],
        [c for c in countries if len(t) >= 4 and (t in c.lower() or c.lower() in t)],
        [c for c in countries if _lev(t, c.lower()) <= 2],
    ]
    for cands in rules:
        if cands:
            return min(cands, key=lambda c: (_lev(t, c.lower()), c))
    return value


def test_country_rules_match_a_brute_force_version(spark, sf_small):
    places = spark.read.parquet(f"{sf_small}/geo_place.parquet")
    countries = [r.place_name for r in places.filter("place_kind = 'country'").collect()]
    aliases = {r.place_name: r.standard_name for r in places.filter("place_kind = 'alias'").collect()}
    made_up = ["USA", "usa", " japan ", "JAPAN", "Kenia", "Tanzania", "Nippon", "   ", "", None, "UK ",
               "Great Britain", "Korea", "congo", "Ugnada", "New Zealand\t", "Zambia Republic", "Fij", "ab"]
    buyers = spark.createDataFrame([(v,) for v in made_up], "country string")
    got = {r.raw_country: r.standard_country for r in cu.standardize_countries(buyers, places).collect()}
    for v in made_up:
        assert got[v] == _brute_force(v, countries, aliases), v


FEED_ROW = dict(vin="JT123456789012345", chassis_code="KDH200", make="Toyota", model="Hiace", year="2010",
                color="White", engine_type_id="2", transmission_type_id="1", drivetrain_type_id="1",
                steering_side="RHD", mileage_km="1000", condition_id="3", current_listing_price_jpy="1000000",
                photos_url="", description="a, \"b\"\nc", status="available", auction_lot_number="L1",
                supplier_id="2", view_count="1", add_to_cart_count="0", add_to_wishlist="0")


def _feed(spark, rows):
    data = []
    for i, changes in enumerate(rows, 1):
        row = dict(FEED_ROW, **changes)
        data.append(("f.csv", i, *[row[f] for f in fd.FEED_FIELDS]))
    return spark.createDataFrame(data, fd.FEED_SCHEMA)


def test_feed_load_outcomes_and_reasons(spark, sf_small):
    cars = spark.read.parquet(f"{sf_small}/car.parquet").select(*fd.CAR_COLUMNS)
    suppliers = spark.read.parquet(f"{sf_small}/auction_supplier.parquet")
    stored_vin = cars.orderBy("car_id").first().vin
    blank = {f: "" for f in fd.FEED_FIELDS}
    rows = [
        {},                                                       # 1 inserted
        {"vin": "X" * 18, "current_listing_price_jpy": "ask"},    # 2 rejected: length and type
        {"year": "19xx", "status": "Available"},                  # 3 rejected: type and domain
        {"supplier_id": "ACME", "engine_type_id": "9"},           # 4 rejected: supplier text; 9 only nulls
        {"vin": stored_vin},                                      # 5 matched: stored VIN
        {},                                                       # 6 matched: same VIN as row 1
        blank,                                                    # 7 blank
        {"vin": "JT000000000000001", "supplier_id": "999",        # 8 inserted, supplier NULL,
         "current_listing_price_jpy": "12.345", "make": ""},      #   but make is required: rejected
        {"vin": "JT000000000000002", "supplier_id": "0007", "current_listing_price_jpy": "12.345"},  # 9
    ]
    out = {r.source_row: r for r in fd.classify_feed(_feed(spark, rows), cars, suppliers).collect()}
    assert [out[i].outcome for i in range(1, 10)] == [
        "inserted", "rejected", "rejected", "rejected", "matched", "matched", "blank", "rejected", "inserted"]
    assert out[2].reasons == ["length:vin", "type:current_listing_price_jpy"]
    assert out[3].reasons == ["domain:status", "type:year"]
    assert out[4].reasons == ["type:supplier_id"]
    assert out[8].reasons == ["not_null:make"]
    top = cars.agg(F.max("car_id")).first()[0]
    assert (out[1]._new_car_id, out[9]._new_car_id) == (top + 1, top + 2)
    ins = {r.source_row: r for r in fd.inserted_cars(fd.classify_feed(_feed(spark, rows), cars, suppliers)).collect()}
    assert str(ins[9].current_listing_price_jpy) == "12.35" and ins[9].supplier_id == 7
    assert ins[1].description == "a, \"b\"\nc" and ins[1].photos_url is None


VIEWS = "product_view_id long, customer_id long, car_id long, view_timestamp timestamp"
CARTS = "cart_id long, customer_id long"
CART_ITEMS = "cart_item_id long, cart_id long, car_id long, added_date timestamp"
ITEMS = "order_item_id long, order_id long, car_id long, unit_price_jpy decimal(15,2)"
CARS = ("car_id long, make string, model string, year int, current_listing_price_jpy decimal(15,2), "
        "status string, view_count int, add_to_cart_count int, add_to_wishlist_count int, "
        "date_added_to_inventory timestamp")


def test_empty_inputs_give_zero_rows_where_promised(spark):
    from yardline.operators import funnel as fu
    from yardline.operators import sales as sa
    empty = {name: spark.createDataFrame([], schema) for name, schema in
             (("views", VIEWS), ("carts", CARTS), ("cart_items", CART_ITEMS), ("items", ITEMS), ("orders", ORDERS),
              ("cars", CARS))}
    funnel = fu.conversion_funnel(empty["views"], empty["carts"], empty["cart_items"], empty["orders"]).collect()
    assert [(r.stage_order, r.customers) for r in sorted(funnel)] == [(1, 0), (2, 0), (3, 0)]
    rates = fu.funnel_conversion_rates(fu.conversion_funnel(
        empty["views"], empty["carts"], empty["cart_items"], empty["orders"])).collect()
    assert all(r.share_of_previous is None for r in rates)
    hierarchy = sa.sales_hierarchy(sa.sales_by_make_model(empty["items"], empty["cars"], empty["orders"])).collect()
    assert [(r.level, r.make, r.units_sold, float(r.total_revenue_jpy)) for r in hierarchy] == [("all", None, 0, 0.0)]
    kpis = inv.inventory_kpis(inv.inventory_engagement(empty["cars"])).first()
    assert (kpis.available_cars, float(kpis.total_listing_value_jpy), kpis.mean_age_days) == (0, 0.0, None)
    assert fu.top_abandoned_cars(empty["cart_items"], empty["cars"], empty["items"], empty["orders"]).count() == 0


def test_top_abandoned_cars_breaks_ties_by_car_id(spark):
    from yardline.operators import funnel as fu
    # Made-up carts: twelve cars added twice each, car 99 three times, car 5 also sold.
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    adds = [(i * 10 + k, 1, car, t0) for i, car in enumerate([*range(1, 13), 99]) for k in range(2)]
    adds.append((999, 1, 99, t0))
    cars = spark.createDataFrame(
        [(c, "Make", "M", 2000, dt_dec(1), "available", 0, 0, 0, t0) for c in [*range(1, 13), 99]], CARS)
    orders = spark.createDataFrame([(1, 7, t0, dt_dec(1), "completed")], ORDERS)
    items = spark.createDataFrame([(1, 1, 5, dt_dec(1))], ITEMS)
    top = fu.top_abandoned_cars(spark.createDataFrame(adds, CART_ITEMS), cars, items, orders).collect()
    ranked = sorted(top, key=lambda r: (-r.times_added_to_cart, r.car_id))
    assert [r.car_id for r in ranked] == [99, 1, 2, 3, 4, 6, 7, 8, 9, 10]
