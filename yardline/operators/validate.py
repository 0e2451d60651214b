"""Set-based constraint checks.

Each check tags rows with reason codes instead of failing an insert, so one
bad row never stops a batch.  Codes are ``not_null:COL``, ``length:COL``,
``domain:COL``, ``check:COL``, ``fk:COL`` and ``type:COL``; a row's reasons
are a sorted, distinct array.

Uniqueness follows row-by-row insert semantics in one pass: rows with
reasons never claim a key, and among the rest the lowest id (or earliest
position) per key wins.  Winners come from a grouped ``min``, whose partial
aggregate collapses a hot key before the shuffle; NULL keys never clash and
bypass the grouping.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.functions.domains import (CUSTOMS_DOCUMENTATION_STATUS, DELIVERY_STATUS, ORDER_ITEM_STATUS)

ACCEPTED, REJECTED, DUPLICATE = "accepted", "rejected", "duplicate"


def reasons(checks: Iterable[tuple[Column, str]]) -> Column:
    """Sorted distinct codes of the checks whose condition is true."""
    tagged = [F.when(cond, F.lit(code)) for cond, code in checks]
    if not tagged:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*tagged))))


def not_null_checks(cols: Iterable[str]) -> list[tuple[Column, str]]:
    return [(F.col(c).isNull(), f"not_null:{c}") for c in cols]


def length_checks(limits: dict[str, int]) -> list[tuple[Column, str]]:
    return [(F.char_length(F.col(c)) > n, f"length:{c}") for c, n in limits.items()]


def domain_checks(domains: dict[str, tuple]) -> list[tuple[Column, str]]:
    return [(F.col(c).isNotNull() & ~F.col(c).isin(*dom), f"domain:{c}") for c, dom in domains.items()]


def with_parent_flag(df: DataFrame, col: str, parent: DataFrame, parent_col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the non-NULL ``col`` value has a parent row."""
    keys = parent.select(F.col(parent_col).alias(f"_{flag}_key")).distinct().withColumn(f"_{flag}_hit", F.lit(True))
    joined = df.join(keys, df[col] == keys[f"_{flag}_key"], "left")
    return joined.withColumn(flag, F.coalesce(F.col(f"_{flag}_hit"), F.lit(False))).drop(
        f"_{flag}_key", f"_{flag}_hit")


def fk_check(col: str, flag: str) -> tuple[Column, str]:
    return (F.col(col).isNotNull() & ~F.col(flag), f"fk:{col}")


def first_wins(checked: DataFrame, key_cols: list[str], id_col: str, winner_col: str,
               reasons_col: str = "reasons") -> DataFrame:
    """Verdict per row: rejected if it has reasons; else the lowest ``id_col``
    per key is accepted and the others are duplicates naming the winner.
    A key with a NULL part never clashes.
    """
    has_null = F.lit(False)
    for c in key_cols:
        has_null = has_null | F.col(c).isNull()
    # Rows that can't clash differ in ``_apart``, so they don't meet in one task.
    checked = checked.withColumn("_apart", F.when(has_null, F.xxhash64(id_col)).otherwise(F.lit(0)))
    clean = checked.filter(~has_null & (F.size(reasons_col) == 0))
    winners = clean.groupBy(*key_cols, "_apart").agg(F.min(id_col).alias("_winner"))
    out = checked.join(winners, [*key_cols, "_apart"], "left")
    verdict = (F.when(F.size(reasons_col) > 0, F.lit(REJECTED))
               .when(F.col("_winner").isNull() | (F.col("_winner") == F.col(id_col)), F.lit(ACCEPTED))
               .otherwise(F.lit(DUPLICATE)))
    return (out.withColumn("verdict", verdict)
            .withColumn(winner_col, F.when(F.col("verdict") == DUPLICATE, F.col("_winner")))
            .drop("_winner", "_apart"))


def validate_reviews(reviews: DataFrame, buyers: DataFrame, cars: DataFrame) -> DataFrame:
    """Review rows tagged: rating 1..5 (NULL passes), known buyer and car, one per pair."""
    df = with_parent_flag(reviews, "customer_id", buyers, "customer_id", "_has_buyer")
    df = with_parent_flag(df, "car_id", cars, "car_id", "_has_car")
    checks = [(~F.col("rating").between(1, 5), "check:rating"),
              fk_check("customer_id", "_has_buyer"), fk_check("car_id", "_has_car")]
    tagged = df.withColumn("reasons", reasons(checks)).drop("_has_buyer", "_has_car")
    return first_wins(tagged, ["customer_id", "car_id"], "review_id", "winner_review_id")


def validate_order_items(items: DataFrame, orders: DataFrame, cars: DataFrame) -> DataFrame:
    df = with_parent_flag(items, "order_id", orders, "order_id", "_has_order")
    df = with_parent_flag(df, "car_id", cars, "car_id", "_has_car")
    checks = [fk_check("order_id", "_has_order"), fk_check("car_id", "_has_car"),
              *domain_checks({"item_status": ORDER_ITEM_STATUS,
                              "customs_documentation_status": CUSTOMS_DOCUMENTATION_STATUS})]
    tagged = df.withColumn("reasons", reasons(checks)).drop("_has_order", "_has_car")
    return first_wins(tagged, ["order_id", "car_id"], "order_item_id", "winner_order_item_id")


SHIPMENT_LENGTHS = {"shipping_company_name": 255, "tracking_number": 255, "current_location": 255,
                    "container_id": 100}


def validate_shipments(shipments: DataFrame, items: DataFrame) -> DataFrame:
    df = with_parent_flag(shipments, "order_item_id", items, "order_item_id", "_has_item")
    checks = [*domain_checks({"delivery_status": DELIVERY_STATUS}), *length_checks(SHIPMENT_LENGTHS),
              fk_check("order_item_id", "_has_item")]
    tagged = df.withColumn("reasons", reasons(checks)).drop("_has_item")
    return first_wins(tagged, ["tracking_number"], "shipping_id", "winner_shipping_id")


BUYER_REQUIRED = ("first_name", "last_name", "email", "password_hash")
BUYER_LENGTHS = {"first_name": 100, "last_name": 100, "city": 100, "state_province": 100, "country": 100,
                 "email": 255, "password_hash": 255, "address_line1": 255, "address_line2": 255,
                 "phone_number": 50, "postal_code": 20}


def validate_buyers(buyers: DataFrame) -> DataFrame:
    checks = [*not_null_checks(BUYER_REQUIRED), *length_checks(BUYER_LENGTHS)]
    tagged = buyers.withColumn("reasons", reasons(checks))
    return first_wins(tagged, ["email"], "customer_id", "winner_customer_id")
