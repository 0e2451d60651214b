"""Plan shape: no Python on table rows, no all-pairs joins, results independent of partitioning."""

from __future__ import annotations

import pytest

from yardline.plans import customer_reports, funnel_reports, inventory_reports, sales_reports, shipping_reports
from yardline.plans import ingest_jobs, stream_jobs

REPORT_MODULES = (customer_reports, sales_reports, funnel_reports, inventory_reports, shipping_reports)
# Jobs whose whole plan is built lazily (the publishing jobs read back what they wrote).
LAZY_JOBS = sorted(
    (m.__name__.rsplit(".", 1)[1], name) for m in REPORT_MODULES for name in vars(m)
    if name.upper() + "_SQL" in vars(m) and callable(vars(m)[name])) + [
    ("ingest_jobs", n) for n in ("map_feed_columns", "coerce_feed_types", "check_feed_constraints",
                                 "dedupe_feed_vins", "assign_car_ids", "car_key_map", "resolve_supplier_positions",
                                 "check_car_supplier_refs", "review_summary_by_make_model")] + [
    ("stream_jobs", n) for n in ("approx_daily_viewers", "approx_conversion_funnel", "approx_view_threshold",
                                 "approx_top_viewed_cars")]
MODULES = {m.__name__.rsplit(".", 1)[1]: m for m in (*REPORT_MODULES, ingest_jobs, stream_jobs)}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("module,name", LAZY_JOBS)
def test_plan_has_no_python_rows_or_all_pairs_join(spark, sf_mid, module, name):
    df = getattr(MODULES[module], name)(spark, sf_mid)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan], plan[:2000]


@pytest.mark.parametrize("name", ["rfm_segments", "sales_by_week", "funnel_by_country", "car_key_map",
                                  "dedupe_feed_vins", "standardize_buyer_countries", "approx_top_viewed_cars"])
def test_results_do_not_depend_on_shuffle_partitions(spark, sf_mid, name):
    module = next(m for m in MODULES.values() if hasattr(m, name))
    job = getattr(module, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "5", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(map(repr, job(spark, sf_mid).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
