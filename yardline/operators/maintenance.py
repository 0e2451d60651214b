"""Table maintenance: referential integrity, cascading deletes, date masking
and recomputed counters.

The shop's references are declared once in :data:`REFERENCES` with their
on-delete action.  Deletes spread over that graph as sets of keys: each step
finds the children of the keys that the step before added, until there are no
new ones, so references in a circle or along several paths need no special
care.  Then every table is filtered once for each of its references.  A restrict
reports the blocking child rows, and a set-null clears the reference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.functions.dates import DEFAULT_AS_OF, ts_lit
from yardline.functions.domains import SALES_EXCLUDED, kept_order
from yardline.functions.text import strip_ws
from yardline.session import checkpointed

CASCADE, RESTRICT, SET_NULL = "cascade", "restrict", "set_null"


@dataclass(frozen=True)
class Reference:
    child: str
    column: str
    parent: str
    parent_key: str
    on_delete: str


# Declared references between the stored shop tables, with their delete action.
REFERENCES = (
    Reference("car", "supplier_id", "auction_supplier", "supplier_id", SET_NULL),
    Reference("purchase_order", "customer_id", "buyer", "customer_id", RESTRICT),
    Reference("shopping_cart", "customer_id", "buyer", "customer_id", CASCADE),
    Reference("review", "customer_id", "buyer", "customer_id", CASCADE),
    Reference("product_view_history", "customer_id", "buyer", "customer_id", CASCADE),
    Reference("order_item", "car_id", "car", "car_id", RESTRICT),
    Reference("cart_item", "car_id", "car", "car_id", CASCADE),
    Reference("review", "car_id", "car", "car_id", CASCADE),
    Reference("product_view_history", "car_id", "car", "car_id", CASCADE),
    Reference("order_item", "order_id", "purchase_order", "order_id", CASCADE),
    Reference("shipping_logistics", "order_item_id", "order_item", "order_item_id", CASCADE),
    Reference("cart_item", "cart_id", "shopping_cart", "cart_id", CASCADE),
    Reference("search_history", "customer_id", "buyer", "customer_id", CASCADE),
    Reference("wishlist", "customer_id", "buyer", "customer_id", CASCADE),
    Reference("wishlist_item", "wishlist_id", "wishlist", "wishlist_id", CASCADE),
    Reference("wishlist_item", "car_id", "car", "car_id", CASCADE),
    Reference("payment_transaction", "order_id", "purchase_order", "order_id", CASCADE),
)

PRIMARY_KEYS = {
    "buyer": "customer_id", "car": "car_id", "purchase_order": "order_id", "order_item": "order_item_id",
    "shipping_logistics": "shipping_id", "shopping_cart": "cart_id", "cart_item": "cart_item_id",
    "review": "review_id", "product_view_history": "product_view_id", "auction_supplier": "supplier_id",
    "search_history": "search_id", "wishlist": "wishlist_id", "wishlist_item": "wishlist_item_id",
    "payment_transaction": "transaction_id",
}


def orphan_reference_report(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Per reference between ``tables``: child rows (and distinct values) whose non-NULL value has no parent."""
    parts = []
    for ref in (r for r in references if r.child in tables and r.parent in tables):
        child = tables[ref.child].select(F.col(ref.column).alias("_v")).filter(F.col("_v").isNotNull())
        # One row per value, so that a value with many rows is no burden to the join.
        child = child.groupBy("_v").agg(F.count(F.lit(1)).alias("n"))
        parent = tables[ref.parent].select(F.col(ref.parent_key).alias("_v"))
        orphans = child.join(parent, "_v", "left_anti")
        parts.append(orphans.agg(
            F.lit(f"{ref.child}.{ref.column}").alias("child"),
            F.lit(f"{ref.parent}.{ref.parent_key}").alias("parent"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.count(F.lit(1)).alias("orphan_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class DeleteResult:
    tables: dict[str, DataFrame]
    changed: list[str]
    blocked: dict[str, DataFrame]


def _keys(rows: DataFrame, column: str) -> DataFrame:
    return rows.select(F.col(column).alias("_k"))


def _naming(rows: DataFrame, column: str, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` whose ``column`` is, or with ``left_anti`` isn't, among ``keys``."""
    return rows.join(keys, rows[column] == keys["_k"], how)


def cascade(tables: dict[str, DataFrame], start: dict[str, DataFrame], references=REFERENCES,
            keys: dict[str, str] = PRIMARY_KEYS) -> dict[str, DataFrame]:
    """All keys that go if those of ``start`` (``_k`` by table) do, for tables that others refer to.

    Tables without children are left out: their rows follow from the keys of their parents.
    """
    parents = {r.parent for r in references}
    gone = {name: checkpointed(found.distinct()) for name, found in start.items()}
    new = dict(gone)
    while new:
        found: dict[str, DataFrame] = {}
        for ref in references:
            if ref.on_delete == CASCADE and ref.parent in new and ref.child in parents:
                hit = _keys(_naming(tables[ref.child], ref.column, new[ref.parent]), keys[ref.child])
                found[ref.child] = found[ref.child].union(hit) if ref.child in found else hit
        new = {}
        for name, hit in found.items():
            hit = hit.distinct()
            hit = checkpointed(hit.join(gone[name], "_k", "left_anti") if name in gone else hit)
            if not hit.isEmpty():
                new[name] = hit
                gone[name] = gone[name].union(hit) if name in gone else hit
    return gone


def propagate_deletes(tables: dict[str, DataFrame], table: str, keys: DataFrame, references=REFERENCES,
                      primary_keys: dict[str, str] = PRIMARY_KEYS) -> DeleteResult:
    """Delete ``keys`` (one column, the table's primary key) from ``table``.

    Returns every table after the delete, the changed table names and, per
    restricting reference, ``key, rows`` of child rows that block the delete.
    The caller decides whether any block stops the delete.  Rows that named no
    parent before stay.
    """
    references = [r for r in references if r.child in tables and r.parent in tables]
    gone = cascade(tables, {table: _keys(keys, keys.columns[0])}, references, primary_keys)
    current, changed, blocked = dict(tables), [], {}
    for name, rows in tables.items():
        if name in gone:
            rows = _naming(rows, primary_keys[name], gone[name], "left_anti")
        hit = [r for r in references if r.child == name and r.parent in gone]
        for ref in hit:
            if ref.on_delete == RESTRICT:
                blocked[f"{name}.{ref.column}"] = _naming(tables[name], ref.column, gone[ref.parent]).groupBy(
                    F.col(ref.column).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
            elif ref.on_delete == SET_NULL:
                rows = _cleared(rows, ref.column, gone[ref.parent])
            elif name not in gone:
                rows = _naming(rows, ref.column, gone[ref.parent], "left_anti")
        if name in gone or any(r.on_delete != RESTRICT for r in hit):
            current[name] = rows
            changed.append(name)
    return DeleteResult(current, changed, blocked)


def _cleared(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``rows`` with NULL for each value of ``column`` that is among ``keys``."""
    flagged = keys.withColumn("_gone", F.lit(True))
    return rows.join(flagged, rows[column] == flagged["_k"], "left").withColumn(
        column, F.when(F.col("_gone").isNull(), F.col(column))).drop("_k", "_gone")


@dataclass
class MendResult:
    tables: dict[str, DataFrame]
    set_aside: dict[str, DataFrame]
    report: DataFrame


def mend_references(tables: dict[str, DataFrame], references=REFERENCES,
                    primary_keys: dict[str, str] = PRIMARY_KEYS) -> MendResult:
    """Leave only references that hold: a row that names a missing parent is set aside, and so are all that depend on it.

    References that a delete would set to NULL are cleared instead, and their
    rows stay.  ``report`` has a row for each dangling reference: ``table_name,
    row_id, column_name, missing_id, action``.
    """
    references = [r for r in references if r.child in tables and r.parent in tables]
    missing = {}
    for ref in references:  # values, not rows: a value that many rows share costs one row a task
        named = _keys(tables[ref.child], ref.column).where("_k is not null").distinct()
        missing[ref] = checkpointed(named.join(_keys(tables[ref.parent], ref.parent_key), "_k", "left_anti"))
    parents, start = {r.parent for r in references}, {}
    for ref in references:
        if ref.child in parents and ref.on_delete != SET_NULL:
            hit = _keys(_naming(tables[ref.child], ref.column, missing[ref]), primary_keys[ref.child])
            start[ref.child] = start[ref.child].union(hit) if ref.child in start else hit
    spreading = [Reference(r.child, r.column, r.parent, r.parent_key, SET_NULL if r.on_delete == SET_NULL else CASCADE)
                 for r in references]
    gone = cascade(tables, start, spreading, primary_keys)
    kept, aside, parts = dict(tables), {}, []
    for ref in references:
        lost = missing[ref].union(gone[ref.parent]) if ref.parent in gone else missing[ref]
        named = _naming(tables[ref.child].select(F.col(primary_keys[ref.child]).alias("row_id"), F.col(ref.column)), ref.column, lost)
        cleared = ref.on_delete == SET_NULL
        parts.append(named.distinct().select(
            F.lit(ref.child).alias("table_name"), "row_id", F.lit(ref.column).alias("column_name"),
            F.col(ref.column).alias("missing_id"), F.lit("cleared" if cleared else "set aside").alias("action")))
        if cleared:
            kept[ref.child] = _cleared(kept[ref.child], ref.column, lost)
            continue
        rows = _naming(tables[ref.child], ref.column, lost)  # as they were stored
        for other in aside.get(ref.child, []):
            rows = _naming(rows, other[0], other[1], "left_anti")  # each row once
        aside.setdefault(ref.child, []).append((ref.column, lost, rows))
        kept[ref.child] = _naming(kept[ref.child], ref.column, lost, "left_anti")
    report = parts[0]
    for part in parts[1:]:
        report = report.union(part)
    together = {}
    for name, pieces in aside.items():
        together[name] = pieces[0][2]
        for piece in pieces[1:]:
            together[name] = together[name].union(piece[2])
    return MendResult({name: kept[name] for name in {r.child for r in references}}, together, report)


def inactive_buyers_without_orders(buyers: DataFrame, orders: DataFrame,
                                   before: str = "2023-01-01 00:00:00") -> DataFrame:
    stale = buyers.filter(F.col("last_activity_date") < ts_lit(before))
    return stale.join(orders.select("customer_id"), "customer_id", "left_anti").select("customer_id")


def old_sold_cars(cars: DataFrame, before: str = "2022-01-01 00:00:00") -> DataFrame:
    return cars.filter((F.col("status") == "sold")
                       & (F.col("date_added_to_inventory") < ts_lit(before))).select("car_id")


# ---------------------------------------------------------------------------
# Repeatable pseudo-random dates
# ---------------------------------------------------------------------------


def seeded_hash(key: F.Column, seed: int) -> F.Column:
    """A non-negative 60-bit number from md5 of 'key:seed'; the same in any engine."""
    digest = F.md5(F.concat(key.cast("string"), F.lit(f":{seed}")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


MASK_FIRST_DAY_BEFORE = 730
MASK_LAST_DAY_BEFORE = 2


def masked_timestamp(key: F.Column, seed: int, as_of: str = DEFAULT_AS_OF) -> F.Column:
    """A whole second in the days 730 to 2 before as_of's date, inclusive."""
    start = F.date_sub(F.to_date(ts_lit(as_of)), MASK_FIRST_DAY_BEFORE)
    span = (MASK_FIRST_DAY_BEFORE - MASK_LAST_DAY_BEFORE + 1) * 86_400
    seconds = F.pmod(seeded_hash(key, seed), F.lit(span))
    return F.timestamp_seconds(F.unix_timestamp(start.cast("timestamp")) + seconds)


def mask_dates(df: DataFrame, key: str, col: str, seed: int, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Replace ``col`` on every row, NULL included, by :func:`masked_timestamp`."""
    return df.withColumn(col, masked_timestamp(F.col(key), seed, as_of))


def jitter_dates(df: DataFrame, key: str, col: str, seed: int, as_of: str = DEFAULT_AS_OF,
                 days: int = 180) -> DataFrame:
    """Shift ``col`` by a repeatable whole number of days in [-days, days], never past as_of.

    NULL stays NULL (``least`` would skip it, hence the guard).
    """
    shift = (F.pmod(seeded_hash(F.col(key), seed), F.lit(2 * days + 1)) - days).cast("int")
    moved = F.least(F.timestamp_add("DAY", shift, F.col(col)), ts_lit(as_of))
    return df.withColumn(col, F.when(F.col(col).isNotNull(), moved))


# ---------------------------------------------------------------------------
# Recomputed totals and counters
# ---------------------------------------------------------------------------


def buyer_totals(buyers: DataFrame, orders: DataFrame, excluded=SALES_EXCLUDED) -> DataFrame:
    per = (orders.filter(kept_order(F.col("order_status"), excluded)).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount_jpy").alias("s")))
    return buyers.select("customer_id").join(per, "customer_id", "left").select(
        "customer_id", F.coalesce(F.col("n"), F.lit(0)).cast("int").alias("total_orders_count"),
        F.coalesce(F.col("s"), F.lit(0)).cast("decimal(25,2)").alias("total_spent_jpy"))


def car_counters(cars: DataFrame, views: DataFrame, cart_items: DataFrame) -> DataFrame:
    v = views.groupBy("car_id").agg(F.count_distinct("product_view_id").alias("v"))
    c = cart_items.groupBy("car_id").agg(F.count(F.lit(1)).alias("c"))
    return (cars.select("car_id", "add_to_wishlist_count").join(v, "car_id", "left").join(c, "car_id", "left")
            .select("car_id", F.coalesce(F.col("v"), F.lit(0)).cast("int").alias("view_count"),
                    F.coalesce(F.col("c"), F.lit(0)).cast("int").alias("add_to_cart_count"),
                    "add_to_wishlist_count"))


def merge_columns(table: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Overwrite the columns of ``updates`` in ``table`` by ``key``, keeping column order.

    A wider type of the new values widens the column.
    """
    cols = [c for c in updates.columns if c != key]
    renamed = updates.select(key, *[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = table.join(renamed, key, "left")
    out = [F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in cols else F.col(c)
           for c in table.columns]
    return joined.select(*out)


# ---------------------------------------------------------------------------
# Merging accounts
# ---------------------------------------------------------------------------


def duplicate_buyers(buyers: DataFrame) -> DataFrame:
    """``customer_id, survivor_id`` of buyers who share an e-mail address with an older account.

    Case and white space around an address don't matter; blank ones match nothing.
    """
    keyed = buyers.select("customer_id", F.lower(strip_ws(F.col("email"))).alias("address")).where("address != ''")
    oldest = keyed.groupBy("address").agg(F.min("customer_id").alias("survivor_id"), F.count(F.lit(1)).alias("n"))
    return keyed.join(oldest.where("n > 1"), "address").where("customer_id != survivor_id").select(
        "customer_id", "survivor_id")


def moved_to_survivor(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with ``customer_id`` replaced by the account that stays; all else as it was."""
    return rows.join(merged, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("survivor_id", "customer_id")).select(*rows.columns)


def rows_per_merged_buyer(rows: DataFrame, merged: DataFrame, out: str, distinct: str | None = None) -> DataFrame:
    """How many ``rows`` (or values of ``distinct``) name each merged buyer, as ``customer_id, out``."""
    count = F.count_distinct(distinct) if distinct else F.count(F.lit(1))
    return rows.join(merged, "customer_id", "left_semi").groupBy("customer_id").agg(count.alias(out))
