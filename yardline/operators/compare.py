"""Tell what changed between two versions of a table.

Rows are dealt into parts by a hash of their key, and each version gives a digest
for every part.  Only rows in parts whose digests differ meet in a join; all
others are equal and are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 1 << 16
DIGESTS = ("_count", "_first", "_second")


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts))


def part_digests(rows: DataFrame, key: str, parts: int = PARTS) -> DataFrame:
    """``_part`` and digests of 128 bits over all rows in it, in any order."""
    values = [x for c in rows.columns for x in (F.col(c), F.col(c).isNull())]  # a NULL leaves a hash as it was
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).alias(name) for seed, name in enumerate(DIGESTS[1:])]
    return rows.groupBy(_part(key, parts).alias("_part")).agg(F.count("*").alias("_count"), *sums)


def compare_versions(old: DataFrame, new: DataFrame, key: str, parts: int = PARTS) -> DataFrame:
    """``key, change, changed_columns`` for each row that was inserted, deleted or changed.

    Keys are unique.  Values compare exactly and NULL equals NULL.
    ``changed_columns`` is in the order of the table, and empty unless both
    versions have the row.
    """
    digests = [part_digests(rows, key, parts) for rows in (old, new)]
    equal = digests[0].join(digests[1], ["_part", *DIGESTS], "left_semi").select("_part")
    all_parts = digests[0].select("_part").union(digests[1].select("_part")).distinct()
    differ = all_parts.join(equal, "_part", "left_anti")

    def open_rows(rows: DataFrame, side: str) -> DataFrame:
        rows = rows.withColumn("_part", _part(key, parts)).join(differ, "_part", "left_semi")
        return rows.select(F.col(key).alias(f"_{side}_key"), F.struct(*[c for c in new.columns if c != key]).alias(side))

    both = open_rows(old, "old").join(open_rows(new, "new"), F.col("_old_key") == F.col("_new_key"), "full")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c))
                                        for c in new.columns if c != key]))
    change = (F.when(F.col("_old_key").isNull(), "inserted").when(F.col("_new_key").isNull(), "deleted")
              .when(F.size("_changed") > 0, "changed"))
    return both.withColumn("_changed", changed).select(
        F.coalesce("_new_key", "_old_key").alias(key), change.alias("change"),
        F.when(change == "changed", F.col("_changed")).otherwise(F.array().cast("array<string>")).alias("changed_columns")
    ).where("change is not null")
