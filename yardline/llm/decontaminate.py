"""Find benchmark passages in training documents with a positional inverted index.

The index lists where each benchmark term stands in the documents: a posting
for each place.  A passage occurs where the lists of its terms, each moved back
by the term's place in the passage, have a start in common.  Lists are
intersected from the rarest term on, so common words only have to confirm the
few starts that are left.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.llm.common import ROW, numbered, stored

WINDOW = 10
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # ASCII other than letters and digits
END = ""  # the term that ends each document


def words(text: str) -> Column:
    """ASCII letters and digits and all other characters make words; null has none."""
    return F.coalesce(F.array_remove(F.split(text, _BETWEEN), ""), F.array().cast("array<string>"))


def _term(word: str) -> Column:
    """A-Z in lower case, and no other letter changed."""
    plain = F.octet_length(word) == F.char_length(word)
    return F.when(plain, F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def term_positions(texts: DataFrame, id_col: str, text_col: str, end: bool = False) -> DataFrame:
    """``id, place, term`` for each word; with ``end``, a last row for each text tells its length."""
    found = words(text_col)
    found = F.array_append(found, F.lit(END)) if end else found
    return texts.select(F.col(id_col).alias("id"), F.posexplode(found).alias("place", "word")).select(
        "id", "place", _term("word").alias("term"))


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored postings ``term, id, place`` of the given ``terms``, and of the end of each document.

    No two rows of ``docs`` may have the same id.
    """
    wanted = stored(terms.select("term").union(docs.sparkSession.sql(f"select '{END}'")).distinct(), "terms")
    return stored(term_positions(docs, id_col, text_col, end=True).join(wanted, "term"), "postings")


def passage_windows(places: DataFrame, width: int = WINDOW) -> DataFrame:
    """Every run of ``width`` words of an item, a shorter item being one: ``item, first, size, offset, term``."""
    size = F.count("*").over(Window.partitionBy("id"))
    starts = F.sequence(F.greatest(F.lit(0), F.col("place") - width + 1),
                        F.least(F.col("place"), F.greatest(F.lit(0), F.col("n") - width).cast("int")))
    return places.withColumn("n", size).select(
        F.col("id").alias("item"), F.least("n", F.lit(width)).cast("int").alias("size"), "place", "term",
        F.explode(starts).alias("first")).select("item", "first", "size", (F.col("place") - F.col("first")).alias("offset"), "term")


def find_windows(index: DataFrame, windows: DataFrame) -> DataFrame:
    """``id, start, size, item`` wherever all terms of a window follow each other in a document."""
    counts = index.where(F.col("term") != END).groupBy("term").agg(F.count("*").alias("n"))
    window = ["item", "first"]
    rarest = Window.partitionBy(*window).orderBy("n", "offset")
    listed = windows.join(counts, "term").withColumn("rank", F.row_number().over(rarest)).withColumn(
        "known", F.count("*").over(Window.partitionBy(*window)))
    # A window with a term that no document has occurs nowhere.
    listed = stored(listed.where("known = size").drop("known", "n"), "windows")

    def starts(rank: int) -> DataFrame:
        terms = listed.where(F.col("rank") == rank).select("term", "offset", "size", *window)
        return index.join(terms, "term").select("id", (F.col("place") - F.col("offset")).alias("start"), "size", *window)

    place = ["id", "start", "size", *window]
    left = starts(1)
    left = stored(left.where("size = 1").union(left.where("size > 1").join(starts(2), place).select(*left.columns)),
                  "candidates")
    rest = left.where("size > 2").join(listed.where("rank > 2").drop("size"), window).withColumn(
        "place", F.col("start") + F.col("offset"))
    # Stored, so that the planner knows how few ids these are before it would deal out the whole index.
    few = index.join(stored(left.select("id").distinct(), "candidate-ids"), "id", "left_semi")
    whole = rest.join(few, ["id", "place", "term"]).groupBy(*place).count().where("count = size - 2")
    return left.where("size <= 2").union(whole.select(*left.columns)).select("id", "start", "size", "item")


def find_near(index: DataFrame, pairs: DataFrame, within: int) -> DataFrame:
    """``left, right, id, place`` where a document has the two terms of a pair at most ``within`` words apart.

    ``place`` is that of the left term.  Each posting of a left term asks for
    the right one at every distance, so the join stays one on equal keys.
    """
    first = index.join(pairs.select(F.col("left").alias("term"), "right").distinct(), "term")
    away = F.explode(F.sequence(F.col("place") - within, F.col("place") + within))
    asked = first.select(F.col("term").alias("left"), F.col("right").alias("term"), "id",
                         F.col("place").alias("from"), away.alias("place")).where(F.col("place") != F.col("from"))
    return asked.join(index, ["term", "id", "place"]).select(
        "left", F.col("term").alias("right"), "id", F.col("from").alias("place")).distinct()


def search_rows(docs: DataFrame, benchmark: DataFrame, row_col: str = ROW, text_col: str = "text",
                item_col: str = "item_id", item_text_col: str = "text", width: int = WINDOW) -> DataFrame:
    """``row_col, n_words, n_hit, items`` for each row of ``docs``, told by a ``row_col`` that is unique and not null.

    ``n_hit`` counts words inside any occurrence of ``width`` consecutive words
    of a benchmark item, and ``items`` lists the items they come from.  Null
    texts have no words.  Items may share an id, each text being looked for;
    those without one count in ``n_hit`` but can't be listed.
    """
    passage = F.struct(F.col(item_col).alias("item"), F.xxhash64(item_text_col).alias("text")).alias("id")
    items = term_positions(benchmark.select(passage, item_text_col), "id", item_text_col).distinct()
    index = build_index(docs, items, row_col, text_col)
    found = stored(find_windows(index, passage_windows(items, width)), "hits")
    places = F.explode(F.sequence("start", F.col("start") + F.col("size") - 1)).alias("place")
    hits = found.select("id", "start", "size").distinct().select("id", places).distinct().groupBy("id").agg(
        F.count("*").alias("n_hit"))
    items = found.groupBy("id").agg(F.collect_set("item.item").alias("items"))
    lengths = index.where(F.col("term") == END).select("id", F.col("place").cast("long").alias("n_words"))
    return lengths.join(hits.join(items, "id"), "id", "left").select(
        F.col("id").alias(row_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", width: int = WINDOW) -> DataFrame:
    """``id_col, n_words, n_hit, items`` for each document, counted as in :func:`search_rows`.

    A document is told by its id: rows that repeat one are read as one document,
    which has each of their different texts once.  Each row without an id is a
    document of its own.
    """
    rows = numbered(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "texts")
    found = search_rows(rows, benchmark, ROW, "text", item_col, item_text_col, width)
    document = ["id", "alone"]
    alone = F.when(F.col("id").isNull(), F.col(ROW)).alias("alone")
    texts = rows.select("id", alone, ROW, F.xxhash64("text").alias("text")).join(found, ROW).groupBy(
        *document, "text").agg(*[F.first(c).alias(c) for c in ("n_words", "n_hit", "items")])
    return texts.groupBy(*document).agg(
        F.sum("n_words").alias("n_words"), F.sum("n_hit").alias("n_hit"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")).select(
        F.col("id").alias(id_col), "n_words", "n_hit", "items")
