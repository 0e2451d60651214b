"""Corpus jobs over stored tables: each applies one operator to a whole table and returns a digest of its result.

Digests let two runs, or a run and another implementation, be compared without
moving texts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yardline.llm.chat import format_conversations, read_turns, unescape
from yardline.llm.collocations import mine_collocations
from yardline.llm.common import map_batches, new_folder
from yardline.llm.decontaminate import find_contamination
from yardline.llm.languages import identify_languages, learn_languages
from yardline.llm.minhash import shingle_duplicate_groups
from yardline.llm.neighbours import nearest_neighbours
from yardline.llm.packing import pack_documents
from yardline.llm.periodic import collapse_runs
from yardline.llm.repeats import remove_repeats
from yardline.llm.secrets import find_secrets
from yardline.llm.simhash import near_duplicate_groups
from yardline.llm.tokens import default_tokenizer, read_token_files, write_token_files
from yardline.llm.warc import read_archives, write_archives
from yardline.sources.tables import read_table

BASE_KINDS = ("assign", "access", "hex")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many of each basic kind, and where all of them are."""
    found = find_secrets(read_table(spark, folder, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the first document of its group of near duplicates."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def shingle_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts that share most of their four-word shingles, and whether it is the one to keep."""
    groups = shingle_duplicate_groups(read_table(spark, folder, "documents"), width=4)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to Parquet files, and list what the files hold."""
    docs = read_table(spark, folder, "documents")
    path = new_folder(docs, "tokens")
    write_token_files(docs, default_tokenizer(), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer())


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), 5)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, and list the records that the archives hold."""
    pages = read_table(spark, folder, "pages")
    archives = write_archives(pages, new_folder(pages, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, and say what can be read back from each formatted text and its loss mask."""
    def work():
        def digest(conv_id, text: str, loss: list[dict]) -> dict:
            turns = read_turns(text)
            learnt = "".join(unescape(text[s["start"]:s["end"]]) for s in loss)
            told = "".join(f"{role}\n{said}\n" for role, said in turns)
            return {"conv_id": conv_id, "n_turns": len(turns), "turns_sha256": sha256(told), "loss_chars": len(learnt),
                    "loss_sha256": sha256(learnt), "formatted_chars": len(text)}

        def step(batch: pa.RecordBatch):
            yield pa.RecordBatch.from_pylist([digest(*(x.as_py() for x in row)) for row in zip(*batch.columns)], schema)
        return step

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return map_batches(format_conversations(turns), from_arrow_schema(schema), work)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language from labelled documents, a quarter of which are held out from learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("spoken.language").alias("lang_pred"),
        F.col("spoken.score").alias("score"),
        F.array_join(F.transform("spoken.shares", lambda s: F.concat_ws(":", s["language"], F.round(s["share"], 3))),
                     ",").alias("languages"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and which items it comes from."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of what it keeps."""
    kept = remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language among all documents."""
    return mine_collocations(read_table(spark, folder, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How many periodic runs each text has, the longest of them, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("_longest", longest).select(
        "*", F.col("_longest.length").alias("length"), (-F.col("_longest.col2")).alias("start"),
        (-F.col("_longest.col3")).alias("period"))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "start", "length", "period",
                        F.call_function("div", F.lit(1000) * F.col("length"), F.col("period")).alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
