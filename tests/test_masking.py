"""Masked histories keep their order and intervals.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from yardline.operators.masking import mask_histories

AT = datetime(2024, 3, 1, 10)


def tables(spark):
    return {
        "purchase_order": spark.createDataFrame([(i, i % 40, AT) for i in range(80)] + [(99, 1, None)],
                                                "order_id long, customer_id long, order_date timestamp"),
        "order_item": spark.createDataFrame([(i, i) for i in range(80)] + [(200, 12345)], "order_item_id long, order_id long"),
        "shipping_logistics": spark.createDataFrame(
            [(i, i, AT + timedelta(days=3), "kept") for i in range(80)] + [(300, 200, AT, "lost"), (301, 999, AT, "lost")],
            "shipping_id long, order_item_id long, ship_date timestamp, note string"),
    }


def test_intervals_stay_and_lost_rows_have_no_time(spark):
    masked, times = mask_histories(tables(spark), 1)
    orders = {r.order_id: r for r in masked["purchase_order"].collect()}
    ships = {r.shipping_id: r for r in masked["shipping_logistics"].collect()}
    assert all(ships[i].ship_date - orders[i].order_date == timedelta(days=3) for i in range(80))
    assert all(orders[i].order_date == orders[i + 40].order_date for i in range(40))
    assert orders[99].order_date is None and ships[300].ship_date is None and ships[301].note == "lost"
    shifts = {(orders[i].order_date - AT).days for i in range(40)}
    assert len(shifts) > 25 and all(-180 <= days <= 180 for days in shifts)
    assert times.count() == 80 + 82 and times.where("masked_at is null").count() == 2


def test_another_seed_gives_other_shifts(spark):
    first, second = (mask_histories(tables(spark), seed)[1] for seed in (1, 2))
    assert first.exceptAll(mask_histories(tables(spark), 1)[1]).count() == 0
    assert first.join(second, ["table_name", "row_id", "column_name", "masked_at"]).count() < 10


def test_repeated_times_are_dropped_by_table(spark):
    rows = tables(spark)
    times = mask_histories({name: df.union(df) for name, df in rows.items()}, 1)[1]
    assert times.count() == mask_histories(rows, 1)[1].count()
    # One step over all tables would hold their names for every row.
    assert times._jdf.queryExecution().optimizedPlan().toString().startswith("Union")
