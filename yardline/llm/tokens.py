"""Turn texts into token ids, and keep them in Parquet files made for selective reads."""

from __future__ import annotations

import json
import os
import struct
import zlib

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from yardline.llm.common import field, map_batches

END_ID = 1
CACHED = 700_000  # words whose ids a task remembers

# Normalizer and pre-tokenizer steps under which words separated by white space are encoded on their own.
_NORMALIZERS = {"NFC", "Replace", "Lowercase"}
_SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space to Python, but not to the tokenizer


class _Cache(dict):
    def __init__(self, make) -> None:
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.make(key)
        return value


class Encoder:
    """Encodes as the tokenizer does, but each different word only once.

    This holds for byte-level BPE that lower-cases and drops white space.  Other
    tokenizers, and texts with special tokens or rare separators, are encoded
    whole.
    """

    def __init__(self, source: str, cached: int = CACHED) -> None:
        self.cached = cached
        self.tokenizer = Tokenizer.from_str(source)
        conf = json.loads(source)
        self.special = [t["content"] for t in conf["added_tokens"]]
        steps = [s["type"] for s in (conf.get("normalizer") or {}).get("normalizers", [])]
        cuts = (conf.get("pre_tokenizer") or {}).get("pretokenizers", [])
        self.by_word = (conf["model"]["type"] == "BPE" and set(steps) == _NORMALIZERS
                        and [c["type"] for c in cuts] == ["Split", "ByteLevel"] and cuts[0]["invert"])
        if self.by_word:
            self.split = regex.compile(cuts[0]["pattern"]["Regex"]).findall
            self.letters = _byte_letters()
        self.words = _Cache(self._word)

    def _word(self, word: str) -> bytes:
        if not word.isascii() and max(word) >= "ɐ":  # it may compose, or have special cases
            return self._whole(word)
        if (low := word.lower()) != word:
            return self.words[low]
        if word.isalpha() or (parts := self.split(word)) == [word]:
            return self._part(word)
        return b"".join(map(self.words.__getitem__, parts))

    def _part(self, part: str) -> bytes:
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(self.letters)
        ids = [t.id for t in self.tokenizer.model.tokenize(part)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """Little-endian 32-bit ids; none for a null text."""
        if not text:
            return b""
        if not self.by_word or any(s in text for s in self.special) or any(s in text for s in _SEPARATORS):
            return self._whole(text)
        if len(self.words) > self.cached:
            self.words.clear()
        if text.isascii():
            text = text.lower()
        return b"".join(map(self.words.__getitem__, text.split()))


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself, or the next free one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(0x100 + i) for i, b in enumerate(others)}


def tokenizer_source(path: str) -> str:
    """The tokenizer's JSON text, which travels with the job, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


_ENCODERS: dict[int, Encoder] = {}


def encoder(source: str, cached: int = CACHED) -> Encoder:
    """One encoder per Python process and tokenizer, which remembers up to ``cached`` words."""
    key = zlib.crc32(source.encode())
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(source)
    _ENCODERS[key].cached = cached
    return _ENCODERS[key]


def write_token_files(docs: DataFrame, tokenizer: str, path: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = END_ID, row_group_bytes: int = 16 << 20) -> None:
    """Write ``id_col, n_tokens, tokens`` as Parquet in ascending order of ``id_col`` over all files.

    Token ids are dictionary-encoded and counts delta-encoded; row groups have a
    set size and every page is indexed, so a reader can fetch counts alone, or
    the tokens of a few documents.  Each document ends with ``end_id``, which is
    all that a null or empty one has.  Null ids come first; rows that repeat an
    id are ordered by text.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_source(tokenizer))
    end = struct.pack("<I", end_id)

    def work():
        encode = encoder(source.value).encode

        def step(batch: pa.RecordBatch):
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                ids = [np.frombuffer(encode(x.as_py()) + end, "<i4") for x in part.column(1)]
                counts = np.array([len(x) for x in ids], np.int64)
                at = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
                tokens = pa.ListArray.from_arrays(at, pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts), tokens], ["id", "n_tokens", "tokens"])
        return step

    schema = T.StructType([field(docs, id_col, "id"), T.StructField("n_tokens", T.LongType()),
                           T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    (map_batches(ordered, schema, work).withColumnRenamed("id", id_col).write
     .option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary#n_tokens", "false")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.row.count.limit", 1000)
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files hold: id, ``n_tokens``, ``ids_crc32``, and ``start``, the ids in all documents before each one.

    Only counts are shuffled: one row for each file gives the ids before it, and
    a running total within the file gives the rest.
    """
    stored_rows = spark.read.parquet(path).select("*", F.col("_metadata.file_name").alias("_file"),
                                                  F.col("_metadata.row_index").alias("_row"))
    rows = token_checksums(stored_rows)
    def before(window):
        return F.coalesce(F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    files = stored_rows.groupBy("_file").agg(F.sum("n_tokens").alias("n_tokens"))
    # Part numbers may outgrow their zero padding, so shorter names come first.
    files = files.select("_file", before(Window.orderBy(F.length("_file"), "_file")).alias("_before"))
    within = rows.withColumn("start", before(Window.partitionBy("_file").orderBy("_row")))
    return within.join(files, "_file").withColumn("start", F.col("start") + F.col("_before")).drop(
        "_file", "_row", "_before")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, over the ids as little-endian unsigned 32-bit integers."""
    at = tokens.columns.index("tokens")

    def work():
        def step(batch: pa.RecordBatch):
            lists = batch.column(at)
            ids, cuts = np.asarray(lists.values).astype("<u4", copy=False), lists.offsets.to_numpy()
            sums = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64())
            columns = [sums if i == at else c for i, c in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema])
        return step

    schema = T.StructType([T.StructField("ids_crc32", T.LongType()) if f.name == "tokens" else f for f in tokens.schema])
    return map_batches(tokens, schema, work)


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
