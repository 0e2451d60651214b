"""Pack documents into training sequences of a fixed length with little padding.

This is the cutting-stock problem: sequences are the stock, and the lengths of
the pieces are what to cut from it.  A linear program over patterns (how many
pieces of each length class share a sequence) is solved by column generation:
the prices of the current solution tell, by a knapsack over the classes, which
new pattern would save most.  Only the histogram of lengths reaches the driver,
and its size does not depend on the number of documents.
"""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardline.llm.common import field, map_batches, stored
from yardline.llm.tokens import END_ID, encoder, tokenizer_source

LENGTH = 2048
CACHED = 200_000  # words whose ids a task remembers; in a pipeline, processes hold other stages' data as well
CLASSES = 128  # piece lengths are told apart to LENGTH / CLASSES tokens


def cut_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, id_col: str = "doc_id",
                  text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode each document, end it with ``end_id``, and cut it every ``length`` tokens.

    A row for each piece: ``id_col, start, length, ids_crc32, doc_tokens``.  A
    null or empty text is the end token alone.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_source(tokenizer))
    end = struct.pack("<I", end_id)

    def work():
        encode = encoder(source.value, CACHED).encode

        def step(batch: pa.RecordBatch):
            which, start, size, sums, total = [], [], [], [], []
            for i, text in enumerate(batch.column(1)):
                ids = encode(text.as_py()) + end
                for at in range(0, len(ids), 4 * length):
                    piece = ids[at:at + 4 * length]
                    which.append(i)
                    start.append(at // 4)
                    size.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
                    total.append(len(ids) // 4)
            numbers = [pa.array(x, pa.int64()) for x in (start, size, sums, total)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(which, pa.int64())), *numbers],
                                             [f.name for f in schema])
        return step

    schema = T.StructType([field(docs, id_col, "id")] + [
        T.StructField(n, T.LongType()) for n in ("start", "length", "ids_crc32", "doc_tokens")])
    return map_batches(docs.select(id_col, text_col), schema, work).withColumnRenamed("id", id_col)


def best_pattern(prices: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The knapsack: the most valuable pieces that fit in ``room``, by value for each free room."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    fits = np.searchsorted(sizes, np.arange(room + 1), "right")  # sizes ascend
    for free in range(1, room + 1):
        value[free] = value[free - 1]
        if fits[free]:
            worth = value[free - sizes[:fits[free]]] + prices[:fits[free]]
            top = worth.argmax()
            if worth[top] > value[free] + 1e-12:
                value[free], last[free] = worth[top], top
    pattern, free = np.zeros(len(sizes), int), room
    while free > 0:
        if last[free] < 0:
            free -= 1
        else:
            pattern[last[free]] += 1
            free -= sizes[last[free]]
    return value[room], pattern


def plan_patterns(counts: dict[int, int], room: int = CLASSES, rounds: int = 3000) -> list[tuple[dict[int, int], int]]:
    """Patterns and how many sequences use each, so that every piece has exactly one place.

    ``counts`` holds the number of pieces by class, a class being the room that
    they take.  The linear program's solution is rounded down, and the few
    pieces left over are placed one by one, the largest first.
    """
    sizes = np.array(sorted(s for s, n in counts.items() if n), int)
    if not len(sizes):
        return []
    need = np.array([counts[int(s)] for s in sizes], float)
    basis, inverse = np.diag(room // sizes).astype(float), np.diag(1 / (room // sizes))
    # Sums by einsum: a multithreaded linear algebra library can lock up in a process that has forked.
    times = partial(np.einsum, "ij,j->i")
    for i in range(1, rounds):
        if i % 100 == 0:  # take out the rounding errors that the updates below add
            inverse = 2 * inverse - np.einsum("ij,jk->ik", inverse, np.einsum("ij,jk->ik", basis, inverse))
        worth, pattern = best_pattern(inverse.sum(0), sizes, room)
        if worth <= 1 + 1e-7:
            break
        use, change = np.maximum(times(inverse, need), 0), times(inverse, pattern)
        grows = change > 1e-9
        out = int(np.where(grows, use / np.where(grows, change, 1), np.inf).argmin())
        basis[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    left, plan = need.astype(int), []
    for column, uses in zip(basis.T.astype(int), times(inverse, need)):
        uses = min([int(uses + 1e-6), *(left[column > 0] // column[column > 0])])
        if uses > 0:
            left = left - uses * column
            plan.append(({int(s): int(n) for s, n in zip(sizes, column) if n}, int(uses)))
    return plan + [(dict(p), 1) for p in _one_by_one(sizes, left, room)]


def _one_by_one(sizes: np.ndarray, left: np.ndarray, room: int) -> list[Counter]:
    """Each piece goes to the fullest sequence that has room for it."""
    packed: list[Counter] = []
    by_room: dict[int, list[int]] = {}
    for size, count in zip(sizes[::-1].tolist(), left[::-1].tolist()):
        for _ in range(count):
            free = next((r for r in range(size, room) if by_room.get(r)), None)
            if free is None:
                packed.append(Counter())
                at, free = len(packed) - 1, room
            else:
                at = by_room[free].pop()
            packed[at][size] += 1
            by_room.setdefault(free - size, []).append(at)
    return packed


def pack_pieces(pieces: DataFrame, length: int = LENGTH, classes: int = CLASSES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces, whose ``length`` column is 1 to ``length``.

    ``pieces`` must come from files, as a piece's rank in its length class is its
    place in them.  Ranks and patterns together say where each piece goes, so
    only one small table of patterns is joined.  Equal rows each get a place.
    """
    spark, unit = pieces.sparkSession, -(-length // classes)
    rows = pieces.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"),
                         F.ceil(F.col("length") / unit).cast("int").alias("_class"))
    files = stored(rows.groupBy("_file", "_class").agg(F.count("*").alias("_n")), "piece-counts")
    counts = {r[0]: r[1] for r in files.groupBy("_class").agg(F.sum("_n")).collect()}
    slots, taken, first = [], Counter(), 0
    for pattern, times in plan_patterns(counts, -(-length // unit)):
        for size, each in pattern.items():
            slots.append((size, taken[size], taken[size] + each * times, each, first))
            taken[size] += each * times
        first += times
    slots = spark.createDataFrame(slots, "_class int, _from long, _to long, _each long, _first long")
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("_class").orderBy("_file").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    files = files.select("_file", "_class", before.alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_file", "_class").orderBy("_row")) - 1
    ranked = rows.withColumn("_rank", rank).join(files, ["_file", "_class"]).withColumn(
        "_rank", F.col("_rank") + F.col("_before"))
    # The number of slots depends on the number of classes alone.
    placed = ranked.join(F.broadcast(slots), "_class").where("_rank >= _from and _rank < _to").withColumn(
        "sequence_id", F.expr("_first + (_rank - _from) div _each"))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("_class"), "_rank").rowsBetween(
        Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0))).select(
        *pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, **columns) -> DataFrame:
    """Cut documents into pieces and give each a sequence and an offset there; see the two steps."""
    return pack_pieces(stored(cut_documents(docs, tokenizer, length, **columns), "pieces"), length)
