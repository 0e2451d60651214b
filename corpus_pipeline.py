"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage
before it kept.  Stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.common import free_name, numbered, pick_rows, stored
from yardline.llm.decontaminate import search_rows
from yardline.llm.languages import UNKNOWN, identify_languages, learn_languages, with_letters
from yardline.llm.packing import pack_documents
from yardline.llm.secrets import redact_secrets
from yardline.llm.simhash import near_duplicate_groups
from yardline.llm.tokens import default_tokenizer
from yardline.sources.tables import read_table


BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Whole texts travel to Python and back in these stages, so a batch holds fewer of them than of short rows."""
    spark.conf.set(BATCH, min(rows, int(spark.conf.get(BATCH)) or rows))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to each text's language; texts without one (null, or no letters) go.

    Where no document has a label to learn from, the others stay as they are.
    """
    short_batches(spark)
    model = learn_languages(docs)
    if not model.languages:
        return with_letters(docs)
    spoken = identify_languages(docs, model, keep=docs.columns, out="_spoken")
    return spoken.where(F.col("_spoken.language") != UNKNOWN).withColumn("lang", F.col("_spoken.language")).select(
        *docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, if any has one.

    Rows are told apart by their place, so different texts stay even where they share an id or have none.
    """
    row = free_name(docs)
    rows = numbered(docs, "rows", row)
    groups = near_duplicate_groups(rows, row).join(rows.select(row, "doc_id"), row)
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first"))
    return pick_rows(rows, first.select(f"first.{row}"), row).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold ten words in a row of a benchmark item go."""
    row = free_name(docs)
    rows = numbered(docs, "rows", row)
    found = search_rows(rows, read_table(spark, folder, "benchmark"), row).where("n_hit > 0")
    return pick_rows(rows, found, row, keep=False).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in texts by their kind, and count characters anew."""
    clean = redact_secrets(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each piece of each document its place in the training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret redaction", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each from the stored result of the one before."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
