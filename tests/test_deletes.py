"""Cascading deletes leave no row pointing at a deleted parent, and touch nothing else."""

from __future__ import annotations

from pyspark.sql import functions as F

from yardline.operators import maintenance as mt
from yardline.plans.maintenance_jobs import shop_tables


def test_buyer_delete_cascade_leaves_no_dangling_rows(spark, sf_mid):
    tables = shop_tables(spark, sf_mid)
    gone = mt.inactive_buyers_without_orders(tables["buyer"], tables["purchase_order"])
    result = mt.propagate_deletes(tables, "buyer", gone)
    after = result.tables
    assert not any(b.limit(1).count() for b in result.blocked.values())
    gone_ids = gone.select(F.col("customer_id").alias("k"))
    removed_carts = tables["shopping_cart"].join(gone, "customer_id", "left_semi").select(F.col("cart_id").alias("k"))
    for name in ("shopping_cart", "review", "product_view_history", "wishlist", "search_history"):
        assert after[name].join(gone_ids, after[name]["customer_id"] == gone_ids["k"], "left_semi").count() == 0
    assert after["cart_item"].join(removed_carts, after["cart_item"]["cart_id"] == removed_carts["k"],
                                   "left_semi").count() == 0
    # Rows that referenced no buyer before the delete are untouched.
    buyers = tables["buyer"].select("customer_id")
    orphans_before = tables["review"].join(buyers, "customer_id", "left_anti")
    assert orphans_before.exceptAll(after["review"]).count() == 0
    assert after["purchase_order"].count() == tables["purchase_order"].count()
    assert after["buyer"].count() == tables["buyer"].count() - gone.count()


def test_blocked_car_delete_changes_no_table(spark, sf_mid, scratch_dir):
    from yardline.plans.maintenance_jobs import delete_old_sold_cars
    from yardline.sources.store import TableStore
    tables = shop_tables(spark, sf_mid)
    store = TableStore(spark, f"{scratch_dir}/cars")
    blocked, version = delete_old_sold_cars(tables, store)
    written = store.read_marker(version)["tables"]
    if blocked.count() > 0:
        assert written == ["blocked_cars"]
    else:
        assert "car" in written
        assert store.read("car", version=version).count() < tables["car"].count()


# Staff have managers, who are staff; a task names a member of staff and a project, and projects name their lead.
STAFF = (mt.Reference("staff", "manager", "staff", "id", mt.CASCADE), mt.Reference("project", "lead", "staff", "id", mt.CASCADE),
         mt.Reference("task", "staff", "staff", "id", mt.CASCADE), mt.Reference("task", "project", "project", "id", mt.CASCADE),
         mt.Reference("desk", "staff", "staff", "id", mt.SET_NULL))
STAFF_KEYS = {name: "id" for name in ("staff", "project", "task", "desk")}


def staff_tables(spark):
    """Made-up rows with references in a circle (5, 6) and along two paths (tasks)."""
    return {
        "staff": spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, None), (5, 6), (6, 5), (7, 99), (8, 7)], "id long, manager long"),
        "project": spark.createDataFrame([(10, 3), (11, 4), (12, 8)], "id long, lead long"),
        "task": spark.createDataFrame([(20, 4, 10), (21, 4, 11), (22, 3, 10), (23, None, 11), (24, 4, 98), (25, 97, 12)],
                                      "id long, staff long, project long"),
        "desk": spark.createDataFrame([(30, 2), (31, 4), (32, 7), (33, None)], "id long, staff long"),
    }


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_deletes_follow_circles_and_several_paths(spark):
    tables = staff_tables(spark)
    result = mt.propagate_deletes(tables, "staff", spark.createDataFrame([(1,), (5,)], "id long"), STAFF, STAFF_KEYS)
    assert rows(result.tables["staff"].select("id")) == [(4,), (7,), (8,)]
    assert rows(result.tables["project"]) == [(11, 4), (12, 8)]
    assert rows(result.tables["task"].select("id")) == [(21,), (23,), (24,), (25,)]
    assert rows(result.tables["desk"]) == [(30, None), (31, 4), (32, 7), (33, None)]
    assert set(result.changed) == {"staff", "project", "task", "desk"} and not result.blocked


def test_mending_sets_aside_all_that_depends_on_a_missing_row(spark):
    tables = staff_tables(spark)
    result = mt.mend_references(tables, STAFF, STAFF_KEYS)
    assert rows(result.report) == sorted([
        ("staff", 7, "manager", 99, "set aside"), ("staff", 8, "manager", 7, "set aside"),
        ("project", 12, "lead", 8, "set aside"), ("task", 24, "project", 98, "set aside"),
        ("task", 25, "staff", 97, "set aside"), ("task", 25, "project", 12, "set aside"),
        ("desk", 32, "staff", 7, "cleared")], key=str)
    for name in ("staff", "project", "task"):
        assert rows(result.tables[name].union(result.set_aside[name])) == rows(tables[name])
    assert rows(result.tables["desk"]) == [(30, 2), (31, 4), (32, None), (33, None)]
    assert mt.mend_references(result.tables, STAFF, STAFF_KEYS).report.count() == 0


def test_published_tables_hold_every_reference(spark, sf_odd, scratch_dir):
    from yardline.plans.maintenance_jobs import publish_mended
    from yardline.sources.store import TableStore
    tables, store = shop_tables(spark, sf_odd), TableStore(spark, f"{scratch_dir}/mended")
    assert publish_mended(tables, store).count() > 0
    mended = {name: store.read(name, default=rows) for name, rows in tables.items()}
    assert mt.mend_references(mended).report.count() == 0
    assert store.read("review").union(store.read("review_set_aside")).exceptAll(tables["review"]).count() == 0
