"""Ingest jobs: the car-feed load, its quarantine and report, feed cleaning
steps, row validation with quarantine, review appends and CSV export.

Jobs take ``(spark, folder)`` and read the stored tables of ``folder``.  Jobs
that publish tables write to a fresh :class:`TableStore` under the session's
shared folder, so every call starts from the given tables and a rerun never
sees a half-written result.  ``*_SQL`` constants state results in plain SQL
(DuckDB dialect) where a query can be stated that way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.functions.dates import DEFAULT_AS_OF, ts_lit
from yardline.operators import feed as fd
from yardline.operators import validate as va
from yardline.operators.keys import assign_dense_ids, max_key
from yardline.session import pin_utc, shared_dir
from yardline.sources.csv_files import read_csv, write_csv
from yardline.sources.store import ADDED, TableStore
from yardline.sources.tables import Tables, table_path


def fresh_store(spark: SparkSession, job: str) -> TableStore:
    """A new, empty store for one job run under the shared folder."""
    return TableStore(spark, f"{shared_dir(spark)}/yardline/{job}/{uuid.uuid4().hex}")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The auction feed with its declared all-text schema."""
    pin_utc(spark)
    return spark.read.schema(fd.FEED_SCHEMA).parquet(table_path(folder, "car_feed"))


# ---------------------------------------------------------------------------
# Car-feed load
# ---------------------------------------------------------------------------


def load_car_feed(feed: DataFrame, base_cars: DataFrame, suppliers: DataFrame, store: TableStore,
                  as_of: str = DEFAULT_AS_OF) -> str:
    """Load the feed into the car table of ``store`` and publish a new version.

    The stored car table is the latest published version, or ``base_cars``
    when nothing was published yet.  The classified feed is written once and
    every output derives from the written copy.  The version holds the new
    car table (stored plus inserted rows), the inserted rows with their feed
    position, the quarantine and the load report; it becomes visible only
    when all are written.
    """
    cars = store.read("car", default=base_cars).select(*fd.CAR_COLUMNS)
    run = store.begin()
    classified = run.write("car_feed_classified", fd.classify_feed(feed, cars, suppliers, as_of))
    inserted = fd.inserted_cars(classified, as_of)
    run.write_all({
        "car_feed_inserted": inserted,
        "car": cars.unionByName(inserted.drop(*fd.ROW_KEY)),
        "car_feed_quarantine": fd.quarantine_with_all_raw(classified),
        "car_feed_load_report": fd.load_report(classified),
    })
    return run.publish({"job": "car_feed_load"})


def _feed_load(spark: SparkSession, folder: str, runs: int = 1) -> tuple[TableStore, str]:
    t = Tables(spark, folder)
    store = fresh_store(spark, "car_feed_load")
    feed = read_feed(spark, folder)
    version = None
    for _ in range(runs):
        version = load_car_feed(feed, t.car, t.auction_supplier, store)
    return store, version


def ingest_car_listings(spark: SparkSession, folder: str) -> DataFrame:
    store, version = _feed_load(spark, folder)
    return store.read("car_feed_inserted", version=version)


def car_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    store, version = _feed_load(spark, folder)
    q = store.read("car_feed_quarantine", version=version)
    return q.select(*fd.ROW_KEY, F.col("vin").alias("vin_raw"), F.col("status").alias("status_raw"),
                    F.col(fd.PRICE_COLUMN).alias("price_raw"), F.col("supplier_id").alias("supplier_raw"),
                    "reasons")


def car_feed_load_report(spark: SparkSession, folder: str) -> DataFrame:
    store, version = _feed_load(spark, folder)
    return store.read("car_feed_load_report", version=version)


def reload_car_feed_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Second load of the same feed over the first load's published table."""
    store, version = _feed_load(spark, folder, runs=2)
    return store.read("car_feed_load_report", version=version)


# ---------------------------------------------------------------------------
# Feed cleaning steps
# ---------------------------------------------------------------------------


def map_feed_columns(spark: SparkSession, folder: str) -> DataFrame:
    mapped = fd.map_feed_columns(read_feed(spark, folder))
    return mapped.select(*fd.ROW_KEY, "vin", "status", "supplier_id", fd.PRICE_COLUMN, "add_to_wishlist_count",
                         "date_added_to_inventory")


def drop_blank_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return fd.drop_blank_feed_rows(read_feed(spark, folder)).select(*fd.ROW_KEY, "vin", "status")


def coerce_feed_types(spark: SparkSession, folder: str) -> DataFrame:
    return fd.coerce_feed_types(fd.map_feed_columns(read_feed(spark, folder)))


def apply_feed_defaults(spark: SparkSession, folder: str) -> DataFrame:
    out = fd.apply_feed_defaults(fd.map_feed_columns(read_feed(spark, folder)))
    return out.select(*fd.ROW_KEY, "steering_side", "status", "view_count", "date_added_to_inventory")


def check_feed_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return fd.check_feed_constraints(fd.map_feed_columns(read_feed(spark, folder)))


def dedupe_feed_vins(spark: SparkSession, folder: str) -> DataFrame:
    return fd.dedupe_feed_vins(read_feed(spark, folder), Tables(spark, folder).car)


def assign_car_ids(spark: SparkSession, folder: str) -> DataFrame:
    return fd.assign_car_ids(read_feed(spark, folder), Tables(spark, folder).car)


def car_key_map(spark: SparkSession, folder: str) -> DataFrame:
    return fd.car_key_map(read_feed(spark, folder), Tables(spark, folder).car)


def resolve_supplier_positions(spark: SparkSession, folder: str) -> DataFrame:
    return fd.resolve_supplier_positions(read_feed(spark, folder), Tables(spark, folder).auction_supplier)


def repair_feed_supplier_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite supplier references, write the repaired feed as CSV, report each row."""
    repaired = fd.repair_supplier_refs(read_feed(spark, folder), Tables(spark, folder).auction_supplier)
    store = fresh_store(spark, "feed_supplier_repair")
    run = store.begin()
    report = run.write("repair_report", repaired.select(*fd.ROW_KEY, "ref", F.col("supplier_id").alias(
        "supplier_id_out"), "status"))
    # One folder per source file; range partitioning keeps record order across part files
    # and splits a large file over several tasks.
    ordered = (repaired.repartitionByRange(*fd.ROW_KEY).sortWithinPartitions(*fd.ROW_KEY)
               .select("source_file", *fd.FEED_FIELDS))
    write_csv(ordered, f"{run.path}/repaired_feed", partition_by="source_file")
    run.publish({"job": "feed_supplier_repair"})
    return report


def check_car_supplier_refs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    cars = t.car.filter(F.col("supplier_id").isNotNull()).select("car_id", "supplier_id")
    return cars.join(t.auction_supplier.select("supplier_id"), "supplier_id", "left_anti").select(
        "car_id", "supplier_id")


# ---------------------------------------------------------------------------
# Row validation with quarantine
# ---------------------------------------------------------------------------


def _validate_and_publish(spark: SparkSession, job: str, table: DataFrame, verdicts: DataFrame,
                          key: str, winner: str) -> DataFrame:
    """Write verdicts, accepted rows and the quarantine (rejected and duplicate rows)."""
    store = fresh_store(spark, job)
    run = store.begin()
    tagged = run.write("verdicts", verdicts.select(key, "verdict", "reasons", winner))
    rows = table.join(tagged, key)
    run.write_all({"accepted": rows.filter(F.col("verdict") == va.ACCEPTED).select(*table.columns),
                   "quarantine": rows.filter(F.col("verdict") != va.ACCEPTED)})
    run.publish({"job": job})
    return tagged


def validate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    verdicts = va.validate_reviews(t.review, t.buyer, t.car)
    return _validate_and_publish(spark, "validate_reviews", t.review, verdicts, "review_id", "winner_review_id")


def validate_order_items(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    verdicts = va.validate_order_items(t.order_item, t.purchase_order, t.car)
    return _validate_and_publish(spark, "validate_order_items", t.order_item, verdicts, "order_item_id",
                                 "winner_order_item_id")


def validate_shipments(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    verdicts = va.validate_shipments(t.shipping_logistics, t.order_item)
    return _validate_and_publish(spark, "validate_shipments", t.shipping_logistics, verdicts, "shipping_id",
                                 "winner_shipping_id")


def validate_buyers(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    verdicts = va.validate_buyers(t.buyer)
    return _validate_and_publish(spark, "validate_buyers", t.buyer, verdicts, "customer_id", "winner_customer_id")


def review_summary_by_make_model(spark: SparkSession, folder: str) -> DataFrame:
    """Approved reviews that pass validation, per make and model."""
    t = Tables(spark, folder)
    ok = (va.validate_reviews(t.review, t.buyer, t.car)
          .filter((F.col("verdict") == va.ACCEPTED) & F.coalesce(F.col("is_approved"), F.lit(False))))
    per_car = ok.groupBy("car_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    return (per_car.join(t.car.select("car_id", "make", "model"), "car_id")
            .groupBy("make", "model")
            .agg(F.sum("n").alias("reviews"), (F.sum("s") / F.sum("n")).cast("double").alias("mean_rating")))


# ---------------------------------------------------------------------------
# Appending a review batch
# ---------------------------------------------------------------------------

REVIEW_COLUMNS = ("review_id", "customer_id", "car_id", "rating", "comment", "review_date", "is_approved")


def append_reviews(stored: DataFrame, batch: DataFrame, buyers: DataFrame, cars: DataFrame) -> DataFrame:
    """Classify batch rows (``source_review_id`` orders them) for appending.

    Returns the batch with ``reasons``, ``outcome`` (rejected, skipped,
    inserted) and, for inserted rows, the new ``review_id`` above the stored
    maximum in batch order.
    """
    df = va.with_parent_flag(batch, "customer_id", buyers, "customer_id", "_has_buyer")
    df = va.with_parent_flag(df, "car_id", cars, "car_id", "_has_car")
    checks = [(~F.col("rating").between(1, 5), "check:rating"),
              va.fk_check("customer_id", "_has_buyer"), va.fk_check("car_id", "_has_car")]
    tagged = df.withColumn("reasons", va.reasons(checks)).drop("_has_buyer", "_has_car")
    valid = tagged.filter(F.size("reasons") == 0)
    pairs = ["customer_id", "car_id"]
    fresh = valid.join(stored.select(*pairs).distinct(), pairs, "left_anti")
    winners = valid.groupBy(*pairs).agg(F.min("source_review_id").alias("source_review_id"))
    winners = winners.join(fresh.select("source_review_id"), "source_review_id", "left_semi")
    numbered = assign_dense_ids(winners.select("source_review_id"), ["source_review_id"],
                                max_key(stored, "review_id"), out="review_id")
    out = tagged.join(numbered, "source_review_id", "left")
    outcome = (F.when(F.size("reasons") > 0, F.lit("rejected"))
               .when(F.col("review_id").isNotNull(), F.lit("inserted")).otherwise(F.lit("skipped")))
    return out.withColumn("outcome", outcome)


def split_review_batch(reviews: DataFrame, cutoff: str = "2024-07-01 00:00:00") -> tuple[DataFrame, DataFrame]:
    """Stored part (reviewed before ``cutoff`` or undated) and the batch of later reviews."""
    before = F.col("review_date").isNull() | (F.col("review_date") < ts_lit(cutoff))
    stored = reviews.filter(before)
    batch = reviews.filter(~before).withColumnRenamed("review_id", "source_review_id")
    return stored, batch


def append_review_batch(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    stored, batch = split_review_batch(t.review)
    store = fresh_store(spark, "append_review_batch")
    run = store.begin()
    classified = run.write("classified_batch", append_reviews(stored, batch, t.buyer, t.car))
    inserted = classified.filter(F.col("outcome") == "inserted").select(*REVIEW_COLUMNS, "source_review_id")
    o = F.col("outcome")
    run.write_all({
        "review" + ADDED: inserted.drop("source_review_id"),
        "quarantine": classified.filter(F.col("outcome") == "rejected"),
        "report": classified.agg(
            F.count(F.lit(1)).alias("attempted"), F.count_if(o == "inserted").alias("inserted"),
            F.count_if(o == "skipped").alias("skipped"), F.count_if(o == "rejected").alias("rejected")),
    })
    run.publish({"job": "append_review_batch"})
    return inserted


# ---------------------------------------------------------------------------
# CSV export
# ---------------------------------------------------------------------------


def export_table_csv(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Publish ``df`` as a new CSV version under ``root`` and return it read back typed.

    Each export is a new version; readers take the latest, so a second
    export replaces the first without deleting it.
    """
    store = TableStore(spark, root)
    run = store.begin()
    path = f"{run.path}/{name}"
    write_csv(df, path)
    run.tables.append(name)
    run.publish({"format": "csv"})
    return read_csv(spark, path, df.schema)


def export_car_csv(spark: SparkSession, folder: str) -> DataFrame:
    cars = Tables(spark, folder).car.select(*fd.CAR_COLUMNS)
    return export_table_csv(spark, cars, f"{shared_dir(spark)}/yardline/exports/car_csv", "car")


# ---------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------

CHECK_CAR_SUPPLIER_REFS_SQL = """
SELECT car_id, supplier_id FROM car
WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM auction_supplier)
"""

_FEED_FIELDS_SQL = ", ".join(fd.FEED_FIELDS)

ASSIGN_CAR_IDS_SQL = """
SELECT source_file, source_row,
       (SELECT coalesce(max(car_id), 0) FROM car) + row_number() OVER (ORDER BY source_file, source_row) AS car_id
FROM car_feed
"""

RESOLVE_SUPPLIER_POSITIONS_SQL = """
SELECT f.source_file, f.source_row, f.supplier_id AS supplier_ref,
       CASE WHEN f.supplier_id IS NULL OR f.supplier_id = '' THEN NULL
            WHEN regexp_full_match(f.supplier_id, '[0-9]+') THEN CAST(s.supplier_id AS VARCHAR)
            ELSE f.supplier_id END AS supplier_id_resolved
FROM car_feed f
LEFT JOIN auction_supplier s ON regexp_full_match(f.supplier_id, '[0-9]+')
     AND s.supplier_id = TRY_CAST(f.supplier_id AS BIGINT)
"""

REPAIR_FEED_SUPPLIER_REFS_SQL = """
WITH byname AS (SELECT supplier_name, min(supplier_id) AS sid FROM auction_supplier GROUP BY supplier_name),
r AS (
  SELECT f.source_file, f.source_row, f.supplier_id AS ref,
         CASE WHEN regexp_full_match(f.supplier_id, '[0-9]+') THEN s.supplier_id ELSE n.sid END AS resolved
  FROM car_feed f
  LEFT JOIN auction_supplier s ON regexp_full_match(f.supplier_id, '[0-9]+')
       AND s.supplier_id = TRY_CAST(f.supplier_id AS BIGINT)
  LEFT JOIN byname n ON NOT regexp_full_match(f.supplier_id, '[0-9]+') AND n.supplier_name = f.supplier_id)
SELECT source_file, source_row, ref,
       CASE WHEN resolved IS NOT NULL AND ref <> '' THEN CAST(resolved AS VARCHAR) ELSE ref END AS supplier_id_out,
       CASE WHEN ref IS NULL OR ref = '' THEN 'blank' WHEN resolved IS NOT NULL THEN 'resolved'
            ELSE 'unresolved' END AS status
FROM r
"""

CAR_KEY_MAP_SQL = """
WITH rows AS (SELECT source_file, source_row, vin FROM car_feed WHERE vin IS NOT NULL AND vin <> ''),
stored AS (SELECT vin, min(car_id) AS sid FROM car GROUP BY vin),
firsts AS (SELECT vin, arg_min(source_file, (source_file, source_row)) AS ff,
                  arg_min(source_row, (source_file, source_row)) AS fr FROM rows GROUP BY vin),
news AS (SELECT f.vin, (SELECT coalesce(max(car_id), 0) FROM car)
                + row_number() OVER (ORDER BY f.ff, f.fr) AS nid
         FROM firsts f WHERE f.vin NOT IN (SELECT vin FROM stored))
SELECT r.source_file, r.source_row, coalesce(s.sid, n.nid) AS car_id,
       (s.sid IS NULL AND r.source_file = f.ff AND r.source_row = f.fr) AS is_new
FROM rows r JOIN firsts f USING (vin) LEFT JOIN stored s USING (vin) LEFT JOIN news n USING (vin)
"""

VALIDATE_REVIEWS_SQL = """
WITH t AS (
  SELECT r.*, list_sort(list_filter([
           CASE WHEN r.rating NOT BETWEEN 1 AND 5 THEN 'check:rating' END,
           CASE WHEN b.customer_id IS NULL THEN 'fk:customer_id' END,
           CASE WHEN c.car_id IS NULL THEN 'fk:car_id' END], lambda x: x IS NOT NULL)) AS reasons
  FROM review r
  LEFT JOIN (SELECT DISTINCT customer_id FROM buyer) b ON b.customer_id = r.customer_id
  LEFT JOIN (SELECT DISTINCT car_id FROM car) c ON c.car_id = r.car_id),
w AS (SELECT customer_id, car_id, min(review_id) AS winner FROM t WHERE len(reasons) = 0 GROUP BY ALL)
SELECT t.review_id,
       CASE WHEN len(t.reasons) > 0 THEN 'rejected' WHEN w.winner = t.review_id THEN 'accepted'
            ELSE 'duplicate' END AS verdict,
       t.reasons,
       CASE WHEN len(t.reasons) = 0 AND w.winner <> t.review_id THEN w.winner END AS winner_review_id
FROM t LEFT JOIN w ON w.customer_id = t.customer_id AND w.car_id = t.car_id
"""

VALIDATE_ORDER_ITEMS_SQL = """
WITH t AS (
  SELECT i.*, list_sort(list_filter([
           CASE WHEN o.order_id IS NULL THEN 'fk:order_id' END,
           CASE WHEN c.car_id IS NULL THEN 'fk:car_id' END,
           CASE WHEN i.item_status NOT IN ('allocated', 'out_of_stock', 'cancelled')
                THEN 'domain:item_status' END,
           CASE WHEN i.customs_documentation_status NOT IN ('pending', 'in_progress', 'completed',
                'requires_attention') THEN 'domain:customs_documentation_status' END], lambda x: x IS NOT NULL))
           AS reasons
  FROM order_item i
  LEFT JOIN (SELECT DISTINCT order_id FROM purchase_order) o ON o.order_id = i.order_id
  LEFT JOIN (SELECT DISTINCT car_id FROM car) c ON c.car_id = i.car_id),
w AS (SELECT order_id, car_id, min(order_item_id) AS winner FROM t WHERE len(reasons) = 0 GROUP BY ALL)
SELECT t.order_item_id,
       CASE WHEN len(t.reasons) > 0 THEN 'rejected' WHEN w.winner = t.order_item_id THEN 'accepted'
            ELSE 'duplicate' END AS verdict,
       t.reasons,
       CASE WHEN len(t.reasons) = 0 AND w.winner <> t.order_item_id THEN w.winner END AS winner_order_item_id
FROM t LEFT JOIN w ON w.order_id = t.order_id AND w.car_id = t.car_id
"""

VALIDATE_SHIPMENTS_SQL = """
WITH t AS (
  SELECT s.*, list_sort(list_filter([
           CASE WHEN s.delivery_status NOT IN ('in_transit', 'delayed', 'delivered', 'pending_pickup', 'returned')
                THEN 'domain:delivery_status' END,
           CASE WHEN length(s.shipping_company_name) > 255 THEN 'length:shipping_company_name' END,
           CASE WHEN length(s.tracking_number) > 255 THEN 'length:tracking_number' END,
           CASE WHEN length(s.current_location) > 255 THEN 'length:current_location' END,
           CASE WHEN length(s.container_id) > 100 THEN 'length:container_id' END,
           CASE WHEN i.order_item_id IS NULL THEN 'fk:order_item_id' END], lambda x: x IS NOT NULL)) AS reasons
  FROM shipping_logistics s
  LEFT JOIN (SELECT DISTINCT order_item_id FROM order_item) i ON i.order_item_id = s.order_item_id),
w AS (SELECT tracking_number, min(shipping_id) AS winner FROM t
      WHERE len(reasons) = 0 AND tracking_number IS NOT NULL GROUP BY ALL)
SELECT t.shipping_id,
       CASE WHEN len(t.reasons) > 0 THEN 'rejected'
            WHEN w.winner IS NULL OR w.winner = t.shipping_id THEN 'accepted' ELSE 'duplicate' END AS verdict,
       t.reasons,
       CASE WHEN len(t.reasons) = 0 AND w.winner <> t.shipping_id THEN w.winner END AS winner_shipping_id
FROM t LEFT JOIN w ON w.tracking_number = t.tracking_number
"""

_BUYER_LENGTH_CHECKS = ",\n".join(
    f"CASE WHEN length({c}) > {n} THEN 'length:{c}' END" for c, n in va.BUYER_LENGTHS.items())
_BUYER_NULL_CHECKS = ",\n".join(f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in va.BUYER_REQUIRED)

VALIDATE_BUYERS_SQL = f"""
WITH t AS (
  SELECT b.*, list_sort(list_filter([{_BUYER_NULL_CHECKS}, {_BUYER_LENGTH_CHECKS}], lambda x: x IS NOT NULL))
           AS reasons
  FROM buyer b),
w AS (SELECT email, min(customer_id) AS winner FROM t WHERE len(reasons) = 0 GROUP BY ALL)
SELECT t.customer_id,
       CASE WHEN len(t.reasons) > 0 THEN 'rejected' WHEN w.winner = t.customer_id THEN 'accepted'
            ELSE 'duplicate' END AS verdict,
       t.reasons,
       CASE WHEN len(t.reasons) = 0 AND w.winner <> t.customer_id THEN w.winner END AS winner_customer_id
FROM t LEFT JOIN w ON w.email = t.email
"""

REVIEW_SUMMARY_BY_MAKE_MODEL_SQL = f"""
WITH v AS ({VALIDATE_REVIEWS_SQL})
SELECT c.make, c.model, count(*) AS reviews, avg(r.rating) AS mean_rating
FROM review r JOIN v USING (review_id) JOIN car c ON c.car_id = r.car_id
WHERE v.verdict = 'accepted' AND r.is_approved
GROUP BY c.make, c.model
"""

APPEND_REVIEW_BATCH_SQL = """
WITH stored AS (SELECT * FROM review WHERE review_date IS NULL OR review_date < TIMESTAMPTZ '2024-07-01 00:00:00+00'),
batch AS (SELECT * FROM review WHERE review_date >= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
valid AS (
  SELECT b.* FROM batch b
  WHERE b.rating BETWEEN 1 AND 5
    AND b.customer_id IN (SELECT customer_id FROM buyer) AND b.car_id IN (SELECT car_id FROM car)),
firsts AS (SELECT customer_id, car_id, min(review_id) AS first_id FROM valid GROUP BY ALL),
ins AS (
  SELECT v.* FROM valid v JOIN firsts f ON f.first_id = v.review_id
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.customer_id = v.customer_id AND s.car_id = v.car_id))
SELECT (SELECT coalesce(max(review_id), 0) FROM stored) + row_number() OVER (ORDER BY review_id) AS review_id,
       customer_id, car_id, rating, comment, review_date, is_approved, review_id AS source_review_id
FROM ins
"""


def _feed_sql_parts() -> dict[str, str]:
    """SQL fragments over ``car_feed`` rows: mapped fields, types and checks."""
    mapped = ", ".join(f"nullif({f}, '') AS {fd.car_name(f)}" for f in fd.FEED_FIELDS)
    raw = ", ".join(f"{f} AS raw_{f}" for f in fd.FEED_FIELDS)
    all_null = " AND ".join(f"{f} IS NULL" for f in fd.FEED_FIELDS)
    all_empty = " AND ".join(f"coalesce({f} = '', false)" for f in fd.FEED_FIELDS)
    ints = {c: f"CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"
            for c in fd.INT_COLUMNS}
    price = (f"CASE WHEN regexp_full_match({fd.PRICE_COLUMN}, '-?[0-9]+([.][0-9]+)?') "
             f"THEN TRY_CAST({fd.PRICE_COLUMN} AS DECIMAL(15,2)) END")
    typed = {**ints, fd.PRICE_COLUMN: price}
    lookups = {c: (f"CASE WHEN regexp_full_match({c}, '[0-9]+') AND TRY_CAST({c} AS DECIMAL(38,0)) "
                   f"BETWEEN 1 AND {n} THEN CAST({c} AS BIGINT) END") for c, n in fd.LOOKUP_ROWS.items()}
    type_fail = [f"CASE WHEN {c} IS NOT NULL AND ({e}) IS NULL THEN 'type:{c}' END" for c, e in typed.items()]
    ref_fail = [f"CASE WHEN {c} IS NOT NULL AND NOT regexp_full_match({c}, '[0-9]+') THEN 'type:{c}' END"
                for c in (*fd.LOOKUP_ROWS, "supplier_id")]
    not_null = [f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in fd.REQUIRED]
    status = ("CASE WHEN status IS NOT NULL AND status NOT IN ("
              + ", ".join(f"'{s}'" for s in fd.CAR_STATUS) + ") THEN 'domain:status' END")
    lengths = [f"CASE WHEN length({c}) > {n} THEN 'length:{c}' END" for c, n in fd.LENGTHS.items()]

    def listed(parts):
        return "list_sort(list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL))"

    return {
        "mapped": mapped, "raw": raw, "blank": f"(({all_null}) OR ({all_empty}))",
        "typed": ", ".join(f"{e} AS t_{c}" for c, e in typed.items()),
        "lookups": ", ".join(f"{e} AS t_{c}" for c, e in lookups.items()),
        "ingest_reasons": listed(type_fail + ref_fail + not_null
                                 + ["CASE WHEN length(vin) > 17 THEN 'length:vin' END", status]),
        "violations": listed(not_null + lengths + [status]),
        "type_errors": listed([f"CASE WHEN {c} IS NOT NULL AND ({e}) IS NULL THEN '{c}' END"
                               for c, e in typed.items()]),
        "refs_ok": " AND ".join(f"({c} IS NULL OR regexp_full_match({c}, '[0-9]+'))"
                                for c in (*fd.LOOKUP_ROWS, "supplier_id")),
    }


_P = _feed_sql_parts()

_MAPPED_FEED_SQL = f"""
SELECT source_file, source_row, {_P['mapped']}, {_P['raw']}, {_P['blank']} AS is_blank FROM car_feed
"""

MAP_FEED_COLUMNS_SQL = f"""
SELECT source_file, source_row, vin, status, supplier_id, current_listing_price_jpy, add_to_wishlist_count,
       CAST(NULL AS VARCHAR) AS date_added_to_inventory
FROM ({_MAPPED_FEED_SQL}) m
"""

DROP_BLANK_FEED_ROWS_SQL = f"""
SELECT source_file, source_row, vin, status FROM car_feed WHERE NOT {_P['blank']}
"""

COERCE_FEED_TYPES_SQL = f"""
SELECT source_file, source_row, t_year AS year, t_mileage_km AS mileage_km,
       t_current_listing_price_jpy AS current_listing_price_jpy, t_view_count AS view_count,
       t_add_to_cart_count AS add_to_cart_count, t_add_to_wishlist_count AS add_to_wishlist_count, type_errors
FROM (SELECT source_file, source_row, {_P['typed']}, {_P['type_errors']} AS type_errors
      FROM ({_MAPPED_FEED_SQL}) m) t
"""

APPLY_FEED_DEFAULTS_SQL = f"""
SELECT source_file, source_row, steering_side, status, view_count,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS date_added_to_inventory
FROM ({_MAPPED_FEED_SQL}) m
"""

CHECK_FEED_CONSTRAINTS_SQL = f"""
SELECT source_file, source_row, {_P['violations']} AS violations FROM ({_MAPPED_FEED_SQL}) m
"""

DEDUPE_FEED_VINS_SQL = f"""
WITH clean AS (
  SELECT source_file, source_row, vin FROM ({_MAPPED_FEED_SQL}) m
  WHERE NOT is_blank AND len({_P['violations']}) = 0 AND len({_P['type_errors']}) = 0 AND {_P['refs_ok']}),
firsts AS (SELECT vin, arg_min(source_file, (source_file, source_row)) AS ff,
                  arg_min(source_row, (source_file, source_row)) AS fr FROM clean GROUP BY vin)
SELECT c.source_file, c.source_row, c.vin,
       CASE WHEN c.vin IN (SELECT vin FROM car) THEN 'stored'
            WHEN c.source_file = f.ff AND c.source_row = f.fr THEN 'first' ELSE 'repeat' END AS outcome,
       CASE WHEN c.vin NOT IN (SELECT vin FROM car) THEN f.ff END AS winner_source_file,
       CASE WHEN c.vin NOT IN (SELECT vin FROM car) THEN f.fr END AS winner_source_row
FROM clean c JOIN firsts f USING (vin)
"""

_CLASSIFIED_FEED_SQL = f"""
WITH m AS ({_MAPPED_FEED_SQL}),
t AS (
  SELECT m.*, {_P['typed']}, {_P['lookups']}, s.sup_id AS t_supplier_id,
         {_P['ingest_reasons']} AS reasons
  FROM m LEFT JOIN (SELECT supplier_id AS sup_id FROM auction_supplier) s
    ON regexp_full_match(m.supplier_id, '[0-9]+') AND s.sup_id = TRY_CAST(m.supplier_id AS BIGINT)),
valid AS (SELECT * FROM t WHERE NOT is_blank AND len(reasons) = 0),
firsts AS (SELECT vin, arg_min(source_file, (source_file, source_row)) AS ff,
                  arg_min(source_row, (source_file, source_row)) AS fr FROM valid GROUP BY vin),
news AS (SELECT ff AS source_file, fr AS source_row,
                (SELECT coalesce(max(car_id), 0) FROM car) + row_number() OVER (ORDER BY ff, fr) AS new_car_id
         FROM firsts WHERE vin NOT IN (SELECT vin FROM car))
SELECT t.*, news.new_car_id,
       CASE WHEN t.is_blank THEN 'blank' WHEN len(t.reasons) > 0 THEN 'rejected'
            WHEN news.new_car_id IS NOT NULL THEN 'inserted' ELSE 'matched' END AS outcome
FROM t LEFT JOIN news USING (source_file, source_row)
"""

INGEST_CAR_LISTINGS_SQL = f"""
SELECT source_file, source_row, new_car_id AS car_id, vin, chassis_code, make, model, t_year AS year, color,
       t_engine_type_id AS engine_type_id, t_transmission_type_id AS transmission_type_id,
       t_drivetrain_type_id AS drivetrain_type_id, steering_side, t_mileage_km AS mileage_km,
       t_condition_id AS condition_id, t_current_listing_price_jpy AS current_listing_price_jpy, photos_url,
       description, status, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS date_added_to_inventory, auction_lot_number,
       t_supplier_id AS supplier_id, t_view_count AS view_count, t_add_to_cart_count AS add_to_cart_count,
       t_add_to_wishlist_count AS add_to_wishlist_count
FROM ({_CLASSIFIED_FEED_SQL}) c WHERE outcome = 'inserted'
"""

CAR_FEED_QUARANTINE_SQL = f"""
SELECT source_file, source_row, raw_vin AS vin_raw, raw_status AS status_raw,
       raw_current_listing_price_jpy AS price_raw, raw_supplier_id AS supplier_raw, reasons
FROM ({_CLASSIFIED_FEED_SQL}) c WHERE outcome = 'rejected'
"""

CAR_FEED_LOAD_REPORT_SQL = f"""
SELECT 'car' AS table_name, count(*) FILTER (WHERE outcome = 'blank') AS blank_rows,
       count(*) FILTER (WHERE outcome <> 'blank') AS attempted,
       count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
       count(*) FILTER (WHERE outcome = 'matched') AS matched,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected
FROM ({_CLASSIFIED_FEED_SQL}) c
"""

RELOAD_CAR_FEED_AFTER_STOP_SQL = f"""
SELECT table_name, blank_rows, attempted, 0 AS inserted, inserted + matched AS matched, rejected
FROM ({CAR_FEED_LOAD_REPORT_SQL}) r
"""
