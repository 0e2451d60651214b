"""Find records of one person whose details differ.

Records meet only where they share a detail that few people have.  Each pair is
then described by how well its details agree, and expectation-maximisation over
the counts of these descriptions learns how much every agreement says, without
any labelled pair.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardline.functions.text import strip_ws
from yardline.session import checkpointed

CROWD = 50  # records that share a detail and are all compared with each other
DETAILS = ("phone", "address", "city", "postal_code", "country")
NAMES = (0.01, 0.04, 0.95)  # how often none, one and both names agree between records of one person
LEVELS = {"names": 3, **{name: 2 for name in DETAILS}}  # from disagreement to agreement; NULL where one side lacks it


def person_details(buyers: DataFrame) -> DataFrame:
    """``id`` and the details of each buyer without case, padding or punctuation; empty ones are NULL."""
    def plain(column: str, drop: str = r"(?U)[\p{P}\s]+") -> Column:
        text = F.regexp_replace(F.lower(strip_ws(F.col(column))), drop, " " if drop.startswith("(?U)") else "")
        return F.nullif(F.trim(text), F.lit(""))

    return buyers.select(
        F.col("customer_id").alias("id"), plain("first_name").alias("first"), plain("last_name").alias("last"),
        plain("phone_number", r"[^0-9]+").alias("phone"), plain("address_line1").alias("address"),
        plain("city").alias("city"), plain("postal_code").alias("postal_code"), plain("country").alias("country"))


def candidate_pairs(people: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``id_a, id_b`` of records that share a phone, an address, or both names and a postal code.

    Where more than ``crowd`` records share one, they must share a name as well,
    and where even that holds for a crowd, each is compared with the lowest id
    in it, so that the number of pairs never grows with the square of a crowd.
    """
    names = F.array_join(F.array_sort(F.array("first", "last")), " ")
    whole = F.when(F.col("first").isNotNull() & F.col("last").isNotNull(), F.concat_ws("|", F.lit("n"), names, "postal_code"))
    keys = F.array_compact(F.array(F.concat(F.lit("p|"), "phone"), F.concat(F.lit("a|"), "address"),
                                   F.when(F.col("postal_code").isNotNull(), whole)))
    keyed = people.select("id", F.array_distinct(F.array_compact(F.array("first", "last"))).alias("names"),
                          F.explode(keys).alias("key"))

    def sized(keyed: DataFrame) -> DataFrame:
        sizes = keyed.groupBy("key").agg(F.count("*").alias("size"), F.min("id").alias("lowest")).where("size > 1")
        return keyed.join(sizes, "key")

    def together(keyed: DataFrame) -> DataFrame:
        few = keyed.where(F.col("size") <= crowd).select("key", "id")
        return few.toDF("key", "id_a").join(few.toDF("key", "id_b"), "key").where("id_a < id_b").select("id_a", "id_b")

    first = sized(keyed)
    second = sized(first.where(F.col("size") > crowd).select(
        "id", F.explode("names").alias("name"), "key").select("id", F.concat_ws("|", "key", "name").alias("key")))
    crowds = second.where((F.col("size") > crowd) & (F.col("id") > F.col("lowest"))).select("lowest", "id")
    return together(first).union(together(second)).union(crowds).distinct()


def compared(pairs: DataFrame, people: DataFrame) -> DataFrame:
    """``pairs`` with a level of agreement for each of ``LEVELS``.

    Names agree fully (2) if both are equal but for one letter, in either order,
    and in part (1) if one is.
    """
    a, b = (people.select(*[F.col(c).alias(f"{c}_{side}") for c in people.columns]) for side in "ab")
    both = pairs.join(a, "id_a").join(b, "id_b")

    def close(x: str, y: str) -> Column:
        return F.coalesce(F.levenshtein(F.col(x), F.col(y), 1) >= 0, F.lit(False)).cast("int")

    known = F.coalesce("first_a", "last_a").isNotNull() & F.coalesce("first_b", "last_b").isNotNull()
    agree = F.greatest(close("first_a", "first_b") + close("last_a", "last_b"),
                       close("first_a", "last_b") + close("last_a", "first_b"))
    return both.select("id_a", "id_b", F.when(known, agree).alias("names"),
                       *[(F.col(f"{c}_a") == F.col(f"{c}_b")).cast("int").alias(c) for c in DETAILS])


def _chance_pairs(people: DataFrame) -> DataFrame:
    """About as many pairs as there are records, each of two that chance brings together."""
    slots = F.lit(max(people.count(), 1))
    a, b = (people.select(F.col("id").alias(f"id_{side}"), F.pmod(F.xxhash64(F.lit(side), "id"), slots).alias("slot"))
            for side in "ab")
    return a.join(b, "slot").where("id_a != id_b").select("id_a", "id_b")


def learn_weights(levels: np.ndarray, counts: np.ndarray, chance: np.ndarray, by_chance: np.ndarray,
                  rounds: int = 1000) -> np.ndarray:
    """The probability that each description (a row of ``levels``, -1 for unknown) is of one person.

    ``chance`` and ``by_chance`` describe pairs of records taken at random.  They
    serve as a few pairs known to be of different people, so that the estimate
    also holds where nearly all candidates are of one person.  The first guess goes
    by names, and how often one person's names agree is given, not learned, as
    families share everything else.
    """
    sizes = list(LEVELS.values())

    def rates(rows: np.ndarray, weights: np.ndarray, prior: list[np.ndarray]) -> list[np.ndarray]:
        seen = [np.bincount(rows[rows[:, i] >= 0, i], weights[rows[:, i] >= 0], size) + prior[i]
                for i, size in enumerate(sizes)]
        return [s / s.sum() for s in seen]

    def fit(share: float, rate: list[np.ndarray]) -> np.ndarray:
        return np.log(share) + sum(np.where(levels[:, i] >= 0, np.log(r)[levels[:, i]], 0) for i, r in enumerate(rate))

    different = rates(chance, by_chance, [np.full(size, 0.5) for size in sizes])
    same = [np.array(NAMES), *[np.array([0.1, 0.9])] * len(DETAILS)]
    priors, belief = (same, different), np.where(levels[:, 0] == 2, 0.9, 0.1)
    for _ in range(rounds):
        share = float((belief @ counts + 1) / (counts.sum() + 2))
        same = [priors[0][0], *rates(levels, belief * counts, priors[0])[1:]]
        different = rates(levels, (1 - belief) * counts, priors[1])
        gap = np.clip(fit(1 - share, different) - fit(share, same), -700, 700)
        before, belief = belief, 1 / (1 + np.exp(gap))
        if np.abs(belief - before).max(initial=0) < 1e-9:
            break
    return belief


def link_records(buyers: DataFrame, least: float = 0.9, crowd: int = CROWD) -> DataFrame:
    """``id_a, id_b, probability``: pairs of buyers that are one person with a probability of ``least`` or more.

    Only details are compared, never ids.  Buyers without a phone, an address and
    a postal code are never linked.
    """
    people = checkpointed(person_details(buyers))
    pairs = checkpointed(compared(candidate_pairs(people, crowd), people))

    def described(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
        # At most 4 * 3 ** 5 descriptions, however many pairs there are.
        rows = df.groupBy(*[F.coalesce(c, F.lit(-1)).alias(c) for c in LEVELS]).count().collect()
        table = np.array([tuple(r) for r in rows], np.int64).reshape(-1, len(LEVELS) + 1)
        return table[:, :-1], table[:, -1].astype(float)

    levels, counts = described(pairs)
    belief = learn_weights(levels, counts, *described(compared(_chance_pairs(people), people)))
    schema = ", ".join(f"{c}_ int" for c in LEVELS) + ", probability double"
    weights = buyers.sparkSession.createDataFrame([(*map(int, row), float(p)) for row, p in zip(levels, belief)], schema)
    same = [F.coalesce(c, F.lit(-1)) == F.col(f"{c}_") for c in LEVELS]
    return pairs.join(F.broadcast(weights), same).where(F.col("probability") >= least).select("id_a", "id_b", "probability")
