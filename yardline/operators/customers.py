"""Customer analytics: RFM metrics and segments, and buyer countries.

RFM (recency, frequency, monetary value) aggregates orders per customer once,
with a map-side partial aggregate, and only then joins the buyer table, so the
order table is never joined row by row to buyers.

Country standardization matches the *distinct* typed country values, never the
buyer rows, against the country list and joins the result back.  Candidates
are found with one equi-join on tagged keys (the value, shared substrings,
shared deletion variants) and then verified, so no step pairs every value
with every country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.functions.dates import DEFAULT_AS_OF, ts_lit
from yardline.functions.domains import SALES_EXCLUDED, kept_order, money_zero
from yardline.functions.text import strip_ws

# ---------------------------------------------------------------------------
# RFM
# ---------------------------------------------------------------------------


def order_rfm_aggregates(orders: DataFrame, excluded=SALES_EXCLUDED) -> DataFrame:
    """Per customer_id: all orders, kept orders, dated kept orders, spend, last date."""
    kept = kept_order(F.col("order_status"), excluded)
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("all_orders"),
        F.count_if(kept).alias("kept_orders"),
        F.count_if(kept & F.col("order_date").isNotNull()).alias("frequency"),
        F.sum(F.when(kept, F.col("total_amount_jpy"))).alias("monetary_value"),
        F.max(F.when(kept, F.col("order_date"))).alias("last_order_at"),
    )


def rfm_metrics(buyers: DataFrame, orders: DataFrame, as_of: str = DEFAULT_AS_OF,
                keep_all_buyers: bool = False, excluded=SALES_EXCLUDED) -> DataFrame:
    """Recency, frequency and monetary value per buyer over kept orders.

    recency_days is calendar days from the last kept order's date to as_of's
    date, at least 0; frequency counts kept orders with a date; monetary_value
    sums the kept orders' totals.  Buyers whose orders are all excluded are
    dropped, as the dashboard does, unless ``keep_all_buyers`` treats them as
    prospects.  Orders of unknown customers never reach the output.
    """
    agg = order_rfm_aggregates(orders, excluded)
    joined = buyers.select("customer_id", "first_name", "last_name").join(agg, "customer_id", "left")
    if not keep_all_buyers:
        all_excluded = (F.col("all_orders") > 0) & (F.col("kept_orders") == 0)
        joined = joined.filter(~F.coalesce(all_excluded, F.lit(False)))
    as_of_date = F.to_date(ts_lit(as_of))
    recency = F.greatest(F.lit(0), F.datediff(as_of_date, F.to_date("last_order_at")))
    return joined.select(
        "customer_id", "first_name", "last_name",
        F.when(F.col("last_order_at").isNotNull(), recency).cast("int").alias("recency_days"),
        F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint").alias("frequency"),
        F.coalesce(F.col("monetary_value"), money_zero()).cast("decimal(25,2)").alias("monetary_value"),
    )


# Default segment rules, first match wins: (name, recency max, frequency min,
# monetary min, exact frequency).  None means "no condition".
RFM_RULES = (
    ("True Champions", 15, 4, 20_000_000, None),
    ("Loyal Customers", 30, 3, 5_000_000, None),
    ("Recent Promising", 45, None, 1_000_000, None),
    ("Potential Loyalists", 60, 2, 500_000, None),
    ("New Customers", 60, None, None, 1),
    ("Active but Infrequent", 90, None, None, None),
    ("Needs Attention", 120, None, None, None),
    ("At Risk", 180, None, None, None),
    ("Hibernating", 365, None, None, None),
)
PROSPECTS = "Prospects (No Purchase)"
LOST = "Lost"
UNDEFINED = "Undefined Segment"
NO_SEGMENT = "(none)"


def rfm_segment_expr(r: Column, f: Column, m: Column, rules=RFM_RULES) -> Column:
    """One CASE chain implementing the segment rules; no Python per row."""
    expr = F.when(f == 0, F.lit(PROSPECTS))
    for name, r_max, f_min, m_min, f_eq in rules:
        cond = r <= r_max
        if f_min is not None:
            cond = cond & (f >= f_min)
        if m_min is not None:
            cond = cond & (m >= m_min)
        if f_eq is not None:
            cond = cond & (f == f_eq)
        expr = expr.when(cond, F.lit(name))
    last_r = rules[-1][1]
    return expr.when(r > last_r, F.lit(LOST)).otherwise(F.lit(UNDEFINED))


def rfm_segments(metrics: DataFrame) -> DataFrame:
    """Attach rfm_segment to each row of :func:`rfm_metrics`."""
    seg = rfm_segment_expr(F.col("recency_days"), F.col("frequency"), F.col("monetary_value"))
    return metrics.select("customer_id", "recency_days", "frequency", "monetary_value",
                          seg.alias("rfm_segment"))


def rfm_segment_counts(segments: DataFrame) -> DataFrame:
    return segments.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_moves(buyers: DataFrame, orders: DataFrame, first: str, last: str, excluded=SALES_EXCLUDED) -> DataFrame:
    """``cut_off, from_segment, to_segment, customers``: moves between segments up to the first day of each month.

    A buyer's segment at a cut-off comes from the kept, dated orders before it;
    without any, there is none yet.  One pass over the orders serves all months
    from ``first`` to ``last``: they are summed by buyer and month, running totals
    give the figures at each cut-off, and all of it keeps one dealing by buyer.
    """
    start, end = F.add_months(F.lit(first).cast("date"), -1), F.lit(last).cast("date")
    counted_from = F.greatest(start, F.add_months(F.trunc("order_date", "month"), 1))
    kept = orders.where(kept_order(F.col("order_status"), excluded) & F.col("order_date").isNotNull())
    months = (kept.withColumn("since", counted_from).where(F.col("since") <= end)
              .join(buyers.select("customer_id"), "customer_id", "left_semi")
              .groupBy("customer_id", "since")
              .agg(F.count("*").alias("n"), F.sum("total_amount_jpy").alias("spent"), F.max("order_date").alias("latest")))
    by_month = Window.partitionBy("customer_id").orderBy("since")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("since").over(by_month), -1), end)
    figures = months.select("customer_id", "since", until.alias("until"), F.sum("n").over(so_far).alias("n"),
                            F.coalesce(F.sum("spent").over(so_far), money_zero()).alias("spent"),
                            F.max("latest").over(so_far).alias("latest"))
    each = figures.select("*", F.explode(F.sequence("since", "until", F.expr("interval 1 month"))).alias("cut_off"))
    segment = rfm_segment_expr(F.datediff("cut_off", F.to_date("latest")), F.col("n"), F.col("spent"))
    segments = each.select("customer_id", "cut_off", segment.alias("to_segment"))
    before = F.lag("to_segment", 1, NO_SEGMENT).over(Window.partitionBy("customer_id").orderBy("cut_off"))
    return (segments.withColumn("from_segment", before).where(F.col("cut_off") > start)
            .groupBy("cut_off", "from_segment", "to_segment").agg(F.count("*").alias("customers")))


# ---------------------------------------------------------------------------
# Countries
# ---------------------------------------------------------------------------


def customers_by_country(buyers: DataFrame) -> DataFrame:
    """Buyers per country exactly as typed, without NULL or ''."""
    return (buyers.filter(F.col("country").isNotNull() & (F.col("country") != ""))
            .groupBy("country").agg(F.count(F.lit(1)).alias("number_of_customers")))


def country_list(places: DataFrame) -> DataFrame:
    """Standard country names from the gazetteer."""
    return places.filter(F.col("place_kind") == "country").select(F.col("place_name").alias("name"))


def _substrings(text: str, max_len: str) -> Column:
    """All substrings of ``text`` no longer than ``max_len`` (SQL expressions)."""
    return F.expr(
        f"array_distinct(flatten(transform(sequence(1, char_length({text})), i -> "
        f"transform(sequence(1, least({max_len}, char_length({text}) - i + 1)), "
        f"l -> substring({text}, i, l)))))")


def _deletion_variants(text: str) -> Column:
    """The text with 0, 1 or 2 characters deleted (SQL expression over a non-empty text).

    Two texts within edit distance 2 always share such a variant, so an
    equi-join on variants finds every close pair without comparing all pairs.
    """
    n = f"char_length({text})"
    one = f"transform(sequence(1, {n}), i -> concat(substring({text}, 1, i - 1), substring({text}, i + 1)))"
    two = (f"flatten(transform(sequence(1, {n}), i -> if(i < {n}, transform(sequence(i + 1, {n}), "
           f"j -> concat(substring({text}, 1, i - 1), substring({text}, i + 1, j - i - 1), "
           f"substring({text}, j + 1))), array())))")
    return F.expr(f"array_distinct(concat(array({text}), {one}, {two}))")


def standardize_countries(values: DataFrame, places: DataFrame, col: str = "country") -> DataFrame:
    """Map each distinct value of ``col`` to a standard country name.

    Rules, first that applies: NULL or blank gives NULL; an exact alias gives
    its target; a country equal to the trimmed, case-folded value t; when t
    has at least 4 characters, countries containing t or contained in t;
    countries within edit distance 2 of t.  Within a rule the smallest edit
    distance wins, then the first name in code-point order.  Otherwise the
    value is kept unchanged.  Returns ``raw_country, standard_country``.

    Every rule is one equi-join key: each distinct value emits tagged probe
    keys (itself, t, t's substrings, t's deletion variants) and the country
    list emits the matching tagged targets, so one join of the probes with
    the small target table finds all candidates, which are then verified.
    """
    raw = values.select(F.col(col).alias("raw_country")).distinct().withColumn(
        "t", F.lower(strip_ws(F.col("raw_country"))))
    countries = country_list(places).withColumn("key", F.lower("name"))
    max_len = countries.agg(F.max(F.char_length("key"))).first()[0] or 0

    def tagged(tag: str, keys: Column) -> Column:
        return F.transform(keys, lambda k: F.struct(F.lit(tag).alias("tag"), k.alias("k")))

    t = F.col("t")
    n = F.char_length(t)
    none = F.array().cast("array<struct<tag:string,k:string>>")
    probes = F.when(F.col("raw_country").isNull() | (t == ""), none).otherwise(F.concat(
        tagged("alias", F.array(F.col("raw_country"))),
        tagged("exact", F.array(t)),
        F.when(n >= 4, tagged("in_country", F.array(t))).otherwise(none),
        F.when(n >= 4, tagged("in_text", _substrings("t", str(max_len)))).otherwise(none),
        F.when(n <= max_len + 2, tagged("fuzzy", _deletion_variants("t"))).otherwise(none)))
    probe_rows = raw.select("raw_country", "t", F.explode(probes).alias("p")).select(
        "raw_country", "t", F.col("p.tag").alias("tag"), F.col("p.k").alias("k"))

    aliases = places.filter(F.col("place_kind") == "alias").select(
        F.lit("alias").alias("tag"), F.col("place_name").alias("k"), F.col("standard_name").alias("name"),
        F.lower("standard_name").alias("key"))
    targets = (
        aliases
        .unionByName(countries.select(F.lit("exact").alias("tag"), F.col("key").alias("k"), "name", "key"))
        .unionByName(countries.select(F.lit("in_country").alias("tag"),
                                      F.explode(_substrings("key", "char_length(key)")).alias("k"), "name", "key"))
        .unionByName(countries.select(F.lit("in_text").alias("tag"), F.col("key").alias("k"), "name", "key"))
        .unionByName(countries.select(F.lit("fuzzy").alias("tag"), F.explode(_deletion_variants("key")).alias("k"),
                                      "name", "key")))

    rule = (F.when(F.col("tag") == "alias", 1).when(F.col("tag") == "exact", 2)
            .when(F.col("tag").isin("in_country", "in_text"), 3).otherwise(4))
    dist = F.when(F.col("tag").isin("alias", "exact"), F.lit(0)).otherwise(F.levenshtein("t", "key"))
    best = (probe_rows.join(targets, ["tag", "k"])
            .select("raw_country", rule.alias("rule"), dist.alias("dist"), "name")
            .filter((F.col("rule") < 4) | (F.col("dist") <= 2))
            .groupBy("raw_country").agg(F.min(F.struct("rule", "dist", "name")).alias("best")))
    blank = F.col("raw_country").isNull() | (t == "")
    return raw.join(best, "raw_country", "left").select(
        "raw_country",
        F.when(blank, F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("best.name"), F.col("raw_country"))).alias("standard_country"))


def standardize_buyer_countries(buyers: DataFrame, places: DataFrame) -> DataFrame:
    counts = buyers.groupBy(F.col("country").alias("raw_country")).agg(F.count(F.lit(1)).alias("buyers"))
    mapping = standardize_countries(counts, places, "raw_country")
    return counts.join(mapping, counts.raw_country.eqNullSafe(mapping.raw_country), "left").select(
        counts.raw_country, mapping.standard_country, counts.buyers)


def with_standard_country(df: DataFrame, places: DataFrame, col: str = "country",
                          out: str = "standard_country", spellings: DataFrame | None = None) -> DataFrame:
    """Add ``out`` holding the standardized value of ``col`` (NULL stays NULL).

    ``spellings`` holds all values of ``col``, where those are cheaper to get than from ``df``.
    """
    mapping = standardize_countries(df.select(col) if spellings is None else spellings, places, col)
    mapping = mapping.select(F.col("raw_country").alias("_raw"), F.col("standard_country").alias(out))
    return df.join(mapping, df[col] == mapping["_raw"], "left").drop("_raw")


def country_coverage(buyers: DataFrame, places: DataFrame) -> DataFrame:
    """Buyers per listed country, 0 where there are none."""
    per_raw = standardize_buyer_countries(buyers, places)
    per_std = per_raw.groupBy("standard_country").agg(F.sum("buyers").alias("n"))
    countries = country_list(places)
    return countries.join(per_std, countries.name == per_std.standard_country, "left").select(
        F.col("name").alias("country"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("number_of_customers"))


def repeat_purchase_rate(buyers: DataFrame, orders: DataFrame, excluded=SALES_EXCLUDED) -> DataFrame:
    """Per registration month: buyers, buyers with two or more kept orders, and their share.

    Orders are counted per customer before meeting the buyer table; buyers
    without a registration date form the NULL cohort.
    """
    per_customer = (orders.filter(kept_order(F.col("order_status"), excluded))
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    cohort = F.to_date(F.date_trunc("month", F.col("registration_date"))).alias("cohort_month")
    return (buyers.select("customer_id", "registration_date").join(per_customer, "customer_id", "left")
            .groupBy(cohort)
            .agg(F.count(F.lit(1)).alias("buyers"),
                 F.count_if(F.coalesce(F.col("n"), F.lit(0)) >= 2).alias("repeat_buyers"))
            .withColumn("repeat_rate", (F.col("repeat_buyers") / F.col("buyers")).cast("double")))
