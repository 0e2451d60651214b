"""Approximate summaries against exact answers computed with plain aggregates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from yardline.operators.inventory import inventory_engagement, viewed_population
from yardline.plans import funnel_reports, stream_jobs
from yardline.sources.tables import Tables


@pytest.mark.parametrize("folder_fixture", ["sf_mid", "sf_odd"])
def test_daily_viewers_within_bounds(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    views = Tables(spark, folder).product_view_history.filter(F.col("view_timestamp").isNotNull())
    exact = {r.day: r.n for r in views.groupBy(F.to_date("view_timestamp").alias("day")).agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    est = {r.day: r.viewers_estimate for r in stream_jobs.approx_daily_viewers(spark, folder).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        if n <= 100:
            assert abs(est[day] - n) <= 1, (day, n, est[day])
        else:
            assert abs(est[day] - n) <= 0.05 * n, (day, n, est[day])


def test_funnel_estimates_within_two_percent(spark, sf_mid):
    exact = {r.stage_order: r.customers for r in funnel_reports.conversion_funnel(spark, sf_mid).collect()}
    est = {r.stage_order: r.customers_estimate for r in stream_jobs.approx_conversion_funnel(spark, sf_mid).collect()}
    for stage, n in exact.items():
        assert abs(est[stage] - n) <= 0.02 * max(n, 1)


def test_view_threshold_rank_within_one_percent(spark, sf_mid):
    pop = viewed_population(inventory_engagement(Tables(spark, sf_mid).car))
    values = sorted(r.view_count for r in pop.collect())
    n = len(values)
    row = stream_jobs.approx_view_threshold(spark, sf_mid).first()
    assert row.population == n
    ranks = [i + 1 for i, v in enumerate(values) if v == row.view_threshold]
    assert ranks and min(abs(r - 0.75 * n) for r in ranks) <= 0.01 * n


def test_top_viewed_cars_error_bounds(spark, sf_mid):
    views = Tables(spark, sf_mid).product_view_history
    true = {r.car_id: r.n for r in views.groupBy("car_id").agg(F.count_distinct("product_view_id").alias("n")).collect()}
    total = views.select("product_view_id").distinct().count()
    got = {r.car_id: r.views_estimate for r in stream_jobs.approx_top_viewed_cars(spark, sf_mid).collect()}
    assert len(got) == min(20, len(true))
    twentieth = sorted(true.values(), reverse=True)[len(got) - 1]
    for car, est in got.items():
        assert abs(est - true[car]) <= 0.001 * total
        assert true[car] >= twentieth - 0.002 * total
    for car, n in true.items():
        if n > twentieth + 0.002 * total:
            assert car in got
