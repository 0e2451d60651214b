"""Search the text of many tables at once.

Rows that hold the same words of any search are alike to every search, so they
are folded into one pattern, and searches meet patterns rather than rows.  A
search looks only at patterns with its rarest word and checks the others there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.session import checkpointed

WORD = r"[\p{L}\p{M}\p{Nd}]+"
PATTERN = ["table_name", "total", "bag"]


def words(text: Column) -> Column:
    """Runs of letters, combining marks and decimal digits, in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _known_words(tables: dict[str, DataFrame], vocabulary: DataFrame) -> DataFrame:
    """``table_name, row_id, total, bag``: each row's words that the vocabulary has, sorted and joined."""
    rows = reduce(DataFrame.union, [
        table.select(F.lit(name).alias("table_name"), F.col(table.columns[0]).alias("row_id"),
                     words(F.concat_ws(" ", *table.columns[1:])).alias("words"))
        for name, table in tables.items()])
    placed = rows.select("table_name", "row_id", F.size("words").alias("total"), F.xxhash64("words").alias("text"),
                         F.posexplode("words").alias("place", "word"))
    # Rows stay where they are, as a common word has more of them than one task can take.
    # A set of places counts a row that is stored twice once.
    found = placed.join(F.broadcast(vocabulary), "word").groupBy("table_name", "row_id", "total", "text").agg(
        F.collect_set(F.struct("word", "place")).alias("found"))
    return found.select("table_name", "row_id", "total",
                        F.array_join(F.array_sort(F.col("found.word")), " ").alias("bag"))


def search_tables(searches: DataFrame, tables: dict[str, DataFrame], best: int = 10) -> DataFrame:
    """``query, table_name, rank, row_id, score, hits``: each search's ``best`` rows in each table.

    ``searches`` has one column of texts; texts with the same words in the same
    order are one query, and those without words are none.  A table's first
    column is its id and all others are searched.  A hit has every word of the
    query.  ``score`` is the share of the row's words that are the query's; ties
    go to the lower id.  ``hits`` counts all hits of the query in the table.
    Rows equal in id and text are one row.
    """
    query = F.array_join(words(F.col(searches.columns[0])), " ")
    queries = searches.select(query.alias("query")).where("query != ''").distinct()
    wanted = queries.select("query", F.array_distinct(F.split("query", " ")).alias("wanted"))
    terms = wanted.select("query", "wanted", F.explode("wanted").alias("word"))

    rows = checkpointed(_known_words(tables, terms.select("word").distinct()))
    patterns = rows.groupBy(*PATTERN).agg(F.count("*").alias("rows"), F.min("row_id").alias("first"))
    holders = patterns.select("*", F.explode(F.array_distinct(F.split("bag", " "))).alias("word"))
    spread = holders.groupBy("word").agg(F.count("*").alias("holders"))
    # A query with a word that no row has finds nothing.
    rarest = terms.join(spread, "word", "left").groupBy("query", "wanted").agg(
        F.min_by("word", F.struct(F.coalesce("holders", F.lit(0)), "word")).alias("word"))

    has = F.split("bag", " ")
    shared = F.size(F.filter(has, lambda word: F.array_contains("wanted", word)))
    hits = rarest.join(holders, "word").where(F.size(F.array_except("wanted", has)) == 0).select(
        "query", *PATTERN, "rows", "first", (shared / F.col("total")).alias("score"))
    counts = hits.groupBy("query", "table_name").agg(F.sum("rows").alias("hits"))

    def top(df: DataFrame, keys: list[str], *order: str | Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("rank", rank).where(F.col("rank") <= best)

    # The best rows lie in the best patterns, of which each gives its lowest ids.
    leading = top(hits, ["query", "table_name"], F.desc("score"), "first").select("query", *PATTERN, "score")
    lowest = top(rows, PATTERN, "row_id").drop("rank")
    ranked = top(leading.join(lowest, PATTERN), ["query", "table_name"], F.desc("score"), "row_id")
    return ranked.join(counts, ["query", "table_name"]).select(
        "query", "table_name", "rank", "row_id", "score", "hits")
