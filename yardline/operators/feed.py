"""The auction listing feed and its load into the car table.

Feed rows are all text, identified by ``(source_file, source_row)``.  The
load maps fields to car columns, drops wholly blank records, resolves the
positional supplier reference, casts with explicit patterns (so a bad value
tags the row instead of aborting the job under ANSI casts), checks required
fields, the VIN length and the status domain, skips VINs already stored or
seen on an earlier valid row, and numbers new cars densely above the stored
ids.  Every step is a column expression, a grouped aggregate or an
equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardline.functions.dates import DEFAULT_AS_OF, ts_lit
from yardline.functions.domains import CAR_STATUS
from yardline.functions.text import all_digits
from yardline.operators.keys import assign_dense_ids, first_rows, max_key
from yardline.operators.validate import domain_checks, length_checks, reasons

ROW_KEY = ["source_file", "source_row"]

# The feed's 21 fields, in file order.
FEED_FIELDS = (
    "vin", "chassis_code", "make", "model", "year", "color", "engine_type_id", "transmission_type_id",
    "drivetrain_type_id", "steering_side", "mileage_km", "condition_id", "current_listing_price_jpy",
    "photos_url", "description", "status", "auction_lot_number", "supplier_id", "view_count",
    "add_to_cart_count", "add_to_wishlist")

# Feed field -> car column, where the names differ.
RENAMED = {"add_to_wishlist": "add_to_wishlist_count"}

# The car table's columns, in table order.
CAR_COLUMNS = (
    "car_id", "vin", "chassis_code", "make", "model", "year", "color", "engine_type_id",
    "transmission_type_id", "drivetrain_type_id", "steering_side", "mileage_km", "condition_id",
    "current_listing_price_jpy", "photos_url", "description", "status", "date_added_to_inventory",
    "auction_lot_number", "supplier_id", "view_count", "add_to_cart_count", "add_to_wishlist_count")

FEED_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("source_row", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in FEED_FIELDS])

INT_COLUMNS = ("year", "mileage_km", "view_count", "add_to_cart_count", "add_to_wishlist_count")
PRICE_COLUMN = "current_listing_price_jpy"
PRICE_TYPE = "decimal(15,2)"
# Lookup columns and the number of rows in their parent files.
LOOKUP_ROWS = {"engine_type_id": 5, "transmission_type_id": 4, "drivetrain_type_id": 4, "condition_id": 5}
REQUIRED = ("vin", "chassis_code", "make", "model", "year", "steering_side", PRICE_COLUMN, "status")
LENGTHS = {"vin": 17, "chassis_code": 50, "make": 100, "model": 100, "color": 50, "steering_side": 10,
           "auction_lot_number": 100}
VIN_LENGTH = {"vin": 17}

_INT_PATTERN = r"^-?[0-9]+\z"
_DECIMAL_PATTERN = r"^-?[0-9]+([.][0-9]+)?\z"


def car_name(field: str) -> str:
    return RENAMED.get(field, field)


def map_feed_columns(feed: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Rename fields to car columns; '' becomes NULL; absent columns are NULL text.

    With ``keep_raw`` the unchanged text of every field stays as ``raw_<field>``
    and the blank-record flag as ``_blank``.
    """
    mapped = [F.nullif(F.col(f), F.lit("")).alias(car_name(f)) for f in FEED_FIELDS]
    extra = []
    if keep_raw:
        extra = [*[F.col(f).alias(f"raw_{f}") for f in FEED_FIELDS], blank_record(feed).alias("_blank")]
    return feed.select(*ROW_KEY, *mapped, F.lit(None).cast("string").alias("date_added_to_inventory"), *extra)


def blank_record(feed: DataFrame) -> Column:
    """All 21 fields NULL, or all exactly ''.  A mix of the two is not blank."""
    all_null = F.lit(True)
    all_empty = F.lit(True)
    for f in FEED_FIELDS:
        all_null = all_null & F.col(f).isNull()
        all_empty = all_empty & F.coalesce(F.col(f) == "", F.lit(False))
    return all_null | all_empty


def drop_blank_feed_rows(feed: DataFrame) -> DataFrame:
    return feed.filter(~blank_record(feed))


def _typed_int(name: str) -> Column:
    return F.when(F.col(name).rlike(_INT_PATTERN), F.expr(f"try_cast(`{name}` AS int)"))


def _typed_price(name: str) -> Column:
    # Casting text to decimal rounds half up; more than 13 integer digits gives NULL.
    return F.when(F.col(name).rlike(_DECIMAL_PATTERN), F.expr(f"try_cast(`{name}` AS {PRICE_TYPE})"))


def _typed_numbers() -> dict[str, Column]:
    typed = {c: _typed_int(c) for c in INT_COLUMNS}
    typed[PRICE_COLUMN] = _typed_price(PRICE_COLUMN)
    return typed


def type_errors() -> Column:
    """Sorted numeric columns of a mapped feed row whose non-NULL text will not cast."""
    return reasons([(F.col(c).isNotNull() & e.isNull(), c) for c, e in _typed_numbers().items()])


def coerce_feed_types(mapped: DataFrame) -> DataFrame:
    """Typed numeric columns plus ``type_errors``."""
    typed = _typed_numbers()
    order = ("year", "mileage_km", PRICE_COLUMN, "view_count", "add_to_cart_count", "add_to_wishlist_count")
    return mapped.select(*ROW_KEY, *[typed[c].alias(c) for c in order], type_errors().alias("type_errors"))


def apply_feed_defaults(mapped: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Columns the feed does not carry take their declared defaults.

    Only ``date_added_to_inventory`` is absent from the feed; it becomes
    as_of.  Carried columns keep NULL for a blank, even where the table
    declares a default.
    """
    return mapped.withColumn("date_added_to_inventory", ts_lit(as_of))


def constraint_violations() -> Column:
    """Not-null, length and status-domain violations of a mapped feed row."""
    return reasons([*[(F.col(c).isNull(), f"not_null:{c}") for c in REQUIRED], *length_checks(LENGTHS),
                    *domain_checks({"status": CAR_STATUS})])


def check_feed_constraints(mapped: DataFrame) -> DataFrame:
    return mapped.select(*ROW_KEY, constraint_violations().alias("violations"))


def _digits_or_blank(name: str) -> Column:
    c = F.col(name)
    return c.isNull() | all_digits(c)


def _lookup_value(name: str, rows: int) -> Column:
    k = F.when(all_digits(F.col(name)), F.expr(f"try_cast(`{name}` AS decimal(38,0))"))
    return F.when(k.between(1, rows), k.cast("bigint"))


def supplier_positions(suppliers: DataFrame) -> DataFrame:
    """``position, supplier_id`` for a stored supplier table, whose row k is supplier_id k."""
    return suppliers.select(F.col("supplier_id").alias("position"), "supplier_id").distinct()


def typed_feed(mapped: DataFrame, positions: DataFrame) -> DataFrame:
    """Mapped feed with car-typed columns and ingest ``reasons``.

    Supplier references are row numbers of the supplier file; ``positions``
    maps a row number to its supplier_id, and a number naming no supplier
    gives NULL.
    """
    sup = positions.select(F.col("position").alias("_sup_row"), F.col("supplier_id").alias("_sup_id"))
    sup_pos = F.when(all_digits(F.col("supplier_id")), F.expr("try_cast(supplier_id AS bigint)"))
    df = mapped.withColumn("_sup_pos", sup_pos).join(sup, F.col("_sup_pos") == F.col("_sup_row"), "left")
    typed = {c: _typed_int(c) for c in INT_COLUMNS}
    typed[PRICE_COLUMN] = _typed_price(PRICE_COLUMN)
    type_checks = [(F.col(c).isNotNull() & e.isNull(), f"type:{c}") for c, e in typed.items()]
    type_checks += [(~_digits_or_blank(c), f"type:{c}") for c in (*LOOKUP_ROWS, "supplier_id")]
    checks = [*type_checks, *[(F.col(c).isNull(), f"not_null:{c}") for c in REQUIRED],
              *length_checks(VIN_LENGTH), *domain_checks({"status": CAR_STATUS})]
    return df.select(
        "*",
        *[e.alias(f"_t_{c}") for c, e in typed.items()],
        *[_lookup_value(c, n).alias(f"_t_{c}") for c, n in LOOKUP_ROWS.items()],
        F.col("_sup_id").alias("_t_supplier_id"),
        reasons(checks).alias("reasons"),
    ).drop("_sup_pos", "_sup_row", "_sup_id")


def classify_feed(feed: DataFrame, cars: DataFrame, suppliers: DataFrame,
                  as_of: str = DEFAULT_AS_OF, positions: DataFrame | None = None) -> DataFrame:
    """One row per feed row with ``outcome`` blank / rejected / matched / inserted.

    Valid rows are taken in (source_file, source_row) order: a VIN already
    stored, or on an earlier valid row, is matched; the rest are inserted
    with car_id = max stored id + 1, 2, ...  Typed car columns are prefixed
    ``_t_``; raw feed fields are kept.  ``positions`` maps supplier row
    numbers to ids when they differ from the stored supplier ids.
    """
    if positions is None:
        positions = supplier_positions(suppliers)
    typed = typed_feed(map_feed_columns(feed, keep_raw=True), positions)
    valid = F.size("reasons") == 0
    candidates = typed.filter(~F.col("_blank") & valid)
    firsts = first_rows(candidates, "vin", ROW_KEY).select(
        "vin", F.col("first.source_file").alias("_first_file"), F.col("first.source_row").alias("_first_row"))
    stored_vins = cars.select(F.col("vin")).distinct().withColumn("_stored", F.lit(True))
    news = (firsts.join(stored_vins, "vin", "left_anti")
            .select(F.col("_first_file").alias("source_file"), F.col("_first_row").alias("source_row")))
    start = max_key(cars, "car_id")
    new_ids = assign_dense_ids(news, ROW_KEY, start, out="_new_car_id")
    out = typed.join(new_ids, ROW_KEY, "left")
    outcome = (F.when(F.col("_blank"), F.lit("blank"))
               .when(~valid, F.lit("rejected"))
               .when(F.col("_new_car_id").isNotNull(), F.lit("inserted"))
               .otherwise(F.lit("matched")))
    return out.withColumn("outcome", outcome)


def inserted_cars(classified: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Inserted rows as car rows, with their feed position."""
    typed_names = {*INT_COLUMNS, PRICE_COLUMN, *LOOKUP_ROWS, "supplier_id"}
    cols = []
    for c in CAR_COLUMNS:
        if c == "car_id":
            cols.append(F.col("_new_car_id").alias("car_id"))
        elif c == "date_added_to_inventory":
            cols.append(ts_lit(as_of).alias(c))
        elif c in typed_names:
            cols.append(F.col(f"_t_{c}").alias(c))
        else:
            cols.append(F.col(c))
    return classified.filter(F.col("outcome") == "inserted").select(*ROW_KEY, *cols)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """Rejected rows with their raw values and every reason."""
    return classified.filter(F.col("outcome") == "rejected").select(
        *ROW_KEY, F.col("raw_vin").alias("vin_raw"), F.col("raw_status").alias("status_raw"),
        F.col(f"raw_{PRICE_COLUMN}").alias("price_raw"), F.col("raw_supplier_id").alias("supplier_raw"),
        "reasons")


def quarantine_with_all_raw(classified: DataFrame) -> DataFrame:
    """Rejected rows with every raw field, for the stored quarantine table."""
    return classified.filter(F.col("outcome") == "rejected").select(
        *ROW_KEY, *[F.col(f"raw_{f}").alias(f) for f in FEED_FIELDS], "reasons")


def load_report(classified: DataFrame, table: str = "car") -> DataFrame:
    """attempted = inserted + matched + rejected; blank rows are counted apart."""
    o = F.col("outcome")
    return classified.agg(
        F.lit(table).alias("table_name"),
        F.count_if(o == "blank").alias("blank_rows"),
        F.count_if(o != "blank").alias("attempted"),
        F.count_if(o == "inserted").alias("inserted"),
        F.count_if(o == "matched").alias("matched"),
        F.count_if(o == "rejected").alias("rejected"))


def dedupe_feed_vins(feed: DataFrame, cars: DataFrame) -> DataFrame:
    """Clean feed rows marked stored / first / repeat by VIN (exact match)."""
    mapped = map_feed_columns(feed, keep_raw=True)
    refs_ok = F.lit(True)
    for c in (*LOOKUP_ROWS, "supplier_id"):
        refs_ok = refs_ok & _digits_or_blank(c)
    clean = (mapped.filter(~F.col("_blank") & (F.size(constraint_violations()) == 0)
                           & (F.size(type_errors()) == 0) & refs_ok)
             .select(*ROW_KEY, "vin"))
    stored = cars.select("vin").distinct().withColumn("_stored", F.lit(True))
    firsts = first_rows(clean, "vin", ROW_KEY)
    out = clean.join(stored, "vin", "left").join(firsts, "vin", "left")
    is_first = (F.col("first.source_file") == F.col("source_file")) & (F.col("first.source_row") == F.col("source_row"))
    outcome = (F.when(F.col("_stored").isNotNull(), F.lit("stored"))
               .when(is_first, F.lit("first")).otherwise(F.lit("repeat")))
    stored_row = F.col("_stored").isNotNull()
    return out.select(
        *ROW_KEY, "vin", outcome.alias("outcome"),
        F.when(~stored_row, F.col("first.source_file")).alias("winner_source_file"),
        F.when(~stored_row, F.col("first.source_row")).alias("winner_source_row"))


def assign_car_ids(feed: DataFrame, cars: DataFrame) -> DataFrame:
    """Every feed row numbered above the stored ids in (source_file, source_row) order."""
    start = max_key(cars, "car_id")
    return assign_dense_ids(feed.select(*ROW_KEY), ROW_KEY, start, out="car_id")


def car_key_map(feed: DataFrame, cars: DataFrame) -> DataFrame:
    """Each feed row with a VIN mapped to the stored id or the id its VIN will get."""
    rows = feed.filter(F.col("vin").isNotNull() & (F.col("vin") != "")).select(*ROW_KEY, "vin")
    stored = cars.groupBy("vin").agg(F.min("car_id").alias("_stored_id"))
    firsts = first_rows(rows, "vin", ROW_KEY)
    new_vins = firsts.join(stored, "vin", "left_anti").select(
        "vin", F.col("first.source_file").alias("source_file"), F.col("first.source_row").alias("source_row"))
    new_ids = assign_dense_ids(new_vins, ROW_KEY, max_key(cars, "car_id"), out="_new_id").select("vin", "_new_id")
    out = rows.join(stored, "vin", "left").join(new_ids, "vin", "left").join(firsts, "vin")
    is_first = (F.col("first.source_file") == F.col("source_file")) & (F.col("first.source_row") == F.col("source_row"))
    return out.select(
        *ROW_KEY, F.coalesce(F.col("_stored_id"), F.col("_new_id")).alias("car_id"),
        (F.col("_stored_id").isNull() & is_first).alias("is_new"))


def resolve_supplier_positions(feed: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Positional supplier references (row k of the supplier file is supplier_id k) as ids."""
    ref = F.col("supplier_id")
    sup = suppliers.select(F.col("supplier_id").alias("_sup_id")).distinct()
    pos = F.when(all_digits(ref), F.expr("try_cast(supplier_id AS bigint)"))
    joined = feed.select(*ROW_KEY, "supplier_id").withColumn("_pos", pos).join(
        sup, F.col("_pos") == F.col("_sup_id"), "left")
    value = (F.when(ref.isNull() | (ref == ""), F.lit(None).cast("string"))
             .when(all_digits(ref), F.col("_sup_id").cast("string"))
             .otherwise(ref))
    return joined.select(*ROW_KEY, ref.alias("supplier_ref"), value.alias("supplier_id_resolved"))


def repair_supplier_refs(feed: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Rewrite supplier references to stored ids by position or by exact name.

    Returns the feed with ``supplier_id`` rewritten plus ``ref`` and
    ``status`` (blank, resolved, unresolved).
    """
    ref = F.col("supplier_id")
    ids = suppliers.select(F.col("supplier_id").alias("_by_pos")).distinct()
    names = suppliers.groupBy(F.col("supplier_name").alias("_name")).agg(F.min("supplier_id").alias("_by_name"))
    pos = F.when(all_digits(ref), F.expr("try_cast(supplier_id AS bigint)"))
    joined = (feed.withColumn("_pos", pos)
              .join(ids, F.col("_pos") == F.col("_by_pos"), "left")
              .join(names, (~all_digits(ref)) & (ref == F.col("_name")), "left"))
    resolved = F.when(all_digits(ref), F.col("_by_pos")).otherwise(F.col("_by_name"))
    status = (F.when(ref.isNull() | (ref == ""), F.lit("blank"))
              .when(resolved.isNotNull(), F.lit("resolved")).otherwise(F.lit("unresolved")))
    out = joined.withColumn("ref", ref).withColumn("status", status).withColumn(
        "supplier_id", F.when(status == "resolved", resolved.cast("string")).otherwise(ref))
    return out.drop("_pos", "_by_pos", "_name", "_by_name")
