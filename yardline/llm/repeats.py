"""Remove passages that an earlier document already has.

Documents are packed into blocks of bounded size, which every later step reads.
First all blocks recompress their texts (see :mod:`yardline.llm.recompress`) and
learn which symbols more than one document has: a passage around any other
symbol can't repeat.  What is left is verified window by window, by asking for
the smallest id of the documents that hold exactly these words.

Both questions are asked in the same way.  A block sends each key once, sorted
into buckets by hash, so a key that most documents share costs one entry per
block; a bucket answers each block in the order of its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardline.llm.common import stored
from yardline.llm.recompress import mix, recompress

WIDTH = 13
PRIME = np.uint64(0x9E3779B185EBCA87)
ROUNDS = 3
BLOCK_BYTES = 2 << 20
BUCKET_WORDS = 2 << 20

Keys = tuple[np.ndarray, np.ndarray]  # a key for each place, and the id of the document there


def _blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``block, n_words, data``: documents as compressed Arrow data, about BLOCK_BYTES of text in each."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = np.cumsum([len(x.as_buffer()) if x.is_valid else 0 for x in batch.column(1)]) // BLOCK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=options) as writer:
                    writer.write_batch(part)
                words = sum(len(x.as_buffer()) for x in part.column(1) if x.is_valid) // 5
                yield pa.RecordBatch.from_pydict({"block": [number], "n_words": [words],
                                                  "data": [sink.getvalue().to_pybytes()]})
                number += 1

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return stored(rows.mapInArrow(pack, "block long, n_words long, data binary"), "blocks")


def _documents(data: bytes) -> Iterator[tuple[int | None, list[bytes], np.ndarray]]:
    """The id, words and names of words of each document in a block."""
    for ids, texts in (b.columns for b in pa.ipc.open_stream(data)):
        for id_, text in zip(ids, texts):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
            yield id_.as_py(), words, np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _windows(names: np.ndarray, width: int) -> np.ndarray:
    """A name for each ``width`` words in a row."""
    count = max(0, len(names) - width + 1)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total *= PRIME
        total += names[i:i + count]
    return mix(total)


def _may_repeat(names: np.ndarray, shared: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Which windows hold no symbol that only this document has."""
    count = max(0, len(names) - width + 1)
    symbols = recompress(names, ROUNDS)
    first, last = np.maximum(symbols.high - width, 0), np.minimum(symbols.low, count - 1)
    own = (first <= last) & (symbols.high - symbols.low <= width) & ~shared(symbols.names)
    change = np.bincount(first[own], minlength=count + 1) - np.bincount(last[own] + 1, minlength=count + 1)
    return np.cumsum(change)[:count] == 0


def _once(parts: list[Keys]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each key once, in order, with the smallest and largest id that has it."""
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    keys, ids = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.empty(0, int)
    if not len(starts):
        return keys, ids, ids
    return keys[starts], np.minimum.reduceat(ids, starts), np.maximum.reduceat(ids, starts)


def _questions(block: int, parts: list[Keys], buckets: int) -> Iterator[pa.RecordBatch]:
    """The block's keys by bucket: equal ranges of the hash, so all buckets in a row are in the order of keys."""
    keys, low, high = _once(parts)
    bounds = np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)
    cuts = [*np.searchsorted(keys, bounds), len(keys)]
    rows = [(i, block, keys[a:b].tobytes(), low[a:b].tobytes(), np.packbits(low[a:b] != high[a:b]).tobytes())
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    names = ("bucket", "block", "keys", "low", "several")
    kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    columns = list(zip(*rows)) or [()] * len(names)
    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _answers(bucket: pa.Table) -> pa.Table:
    """For each block: which of its keys more than one document has, and the smallest id for those."""
    keys = [np.frombuffer(x.as_py(), np.uint64) for x in bucket["keys"]]
    low = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in bucket["low"]])
    several = np.concatenate([np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(k)).astype(bool)
                              for x, k in zip(bucket["several"], keys)])
    cuts = np.cumsum([0, *map(len, keys)])
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1]))
    sizes = np.diff(np.append(starts, len(keys)))
    least, most = (f.reduceat(low[order], starts) for f in (np.minimum, np.maximum))
    shared = (least != most) | np.logical_or.reduceat(several[order], starts)
    first, found = np.empty(len(keys), np.int64), np.empty(len(keys), bool)
    first[order], found[order] = np.repeat(least, sizes), np.repeat(shared, sizes)
    spans = list(zip(cuts, cuts[1:]))
    return pa.table({"bucket": bucket["bucket"], "block": bucket["block"],
                     "keys": pa.array([keys[a:b][found[a:b]].tobytes() for a, b in spans], pa.binary()),
                     "low": pa.array([first[a:b][found[a:b]].tobytes() for a, b in spans], pa.binary())})


class _Shared:
    """What a block has been told: the keys that several documents have, and the smallest id of each."""

    def __init__(self, answers: pa.Table) -> None:
        answers = answers.sort_by("bucket")
        self.keys = np.frombuffer(b"".join(answers["keys"].to_pylist()), np.uint64)
        self.low = np.frombuffer(b"".join(answers["low"].to_pylist()), np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        return self.first(keys) != np.iinfo(np.int64).max

    def first(self, keys: np.ndarray) -> np.ndarray:
        """The smallest id for each key, the largest integer for a key that one document has."""
        none = np.iinfo(np.int64).max
        at = np.searchsorted(self.keys, keys)
        known = np.append(self.keys, np.uint64(0))[at] == keys
        return np.where(known & (at < len(self.keys)), np.append(self.low, none)[at], none)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """``id_col, n_words, n_removed, text`` for each document, ``text`` being its remaining words with one space between.

    Words end at ASCII white space.  A word goes if it lies in ``width`` words in
    a row that also start in a document with a smaller id.  Null and empty texts
    have no words.  Documents without an id lose nothing and count for no other;
    rows that repeat an id take nothing from each other.
    """
    blocks = _blocks(docs, id_col, text_col)
    buckets = max(1, -(-int(blocks.agg(F.sum("n_words")).first()[0] or 0) // BUCKET_WORDS))
    question = "bucket long, block long, keys binary, low binary, several binary"
    answer = "bucket long, block long, keys binary, low binary"

    def ask_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data in ((b.as_py(), d.as_py()) for batch in batches for b, d in zip(*batch.columns)):
            names = ((id_, np.unique(recompress(n, ROUNDS).names)) for id_, _, n in _documents(data)
                     if id_ is not None and len(n) >= width)
            yield from _questions(block, [(n, np.full(len(n), id_)) for id_, n in names], buckets)

    def ask_windows(block: pa.Table, answers: pa.Table) -> pa.Table:
        shared, parts = _Shared(answers), []
        for id_, _, names in _documents(block["data"][0].as_py()):
            if id_ is not None and len(names) >= width:
                keys = _windows(names, width)[_may_repeat(names, shared, width)]
                parts.append((keys, np.full(len(keys), id_)))
        return pa.Table.from_batches(_questions(block["block"][0].as_py(), parts, buckets))

    def remove(block: pa.Table, answers: pa.Table) -> pa.Table:
        shared, rows = _Shared(answers), []
        for id_, words, names in _documents(block["data"][0].as_py()):
            gone = np.zeros(len(words) + 1, np.int64)
            if id_ is not None and len(words) >= width:
                starts = np.flatnonzero(shared.first(_windows(names, width)) < id_)
                np.add.at(gone, starts, 1)
                np.add.at(gone, starts + width, -1)
            kept = np.cumsum(gone)[:-1] == 0
            text = b" ".join([w for w, k in zip(words, kept.tolist()) if k])
            rows.append((id_, len(words), len(words) - int(kept.sum()), text.decode("utf-8", "surrogatepass")))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["id", "n_words", "n_removed", "text"])

    def answered(questions: DataFrame) -> DataFrame:
        return questions.groupBy("bucket").applyInArrow(_answers, answer).groupBy("block")

    by_block = blocks.select("block", "data").groupBy("block")
    symbols = answered(blocks.select("block", "data").mapInArrow(ask_symbols, question))
    windows = answered(stored(by_block.cogroup(symbols).applyInArrow(ask_windows, question), "windows"))
    return by_block.cogroup(windows).applyInArrow(
        remove, "id long, n_words long, n_removed long, text string").withColumnRenamed("id", id_col)
