"""Near duplicates by SimHash fingerprints, searched with BK-trees.

Two fingerprints that differ in at most two bits agree in at least two of four
16-bit quarters.  So every distinct fingerprint goes to six shards, one for each
pair of quarters, and any two that should be linked meet in one of them.  Each
shard has a BK-tree: a node's children are keyed by their bit distance to it,
and a search follows only the keys within the radius.  Trees stay in the tasks
that build them, as their number grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardline.llm.common import field, map_batches, stored
from yardline.llm.components import connected_components

RADIUS = 2
SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at a time


def fingerprint(text: str | None, width: int) -> int:
    """Majority of each bit over the hashes of all ``width``-word shingles, as a signed integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count, ones = max(1, len(words) - width + 1), np.zeros(64, np.int64)
    for at in range(0, count, BLOCK):
        part = words[at:min(at + BLOCK, count) + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """``id_col, fingerprint`` for each row.

    Words end at ASCII white space and A-Z count as a-z.  A text of fewer than
    ``width`` words is one shingle; one without words, or null, has fingerprint 0.
    """
    def work():
        def step(batch: pa.RecordBatch):
            found = pa.array([fingerprint(x.as_py(), width) for x in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "fingerprint"])
        return step

    schema = T.StructType([field(docs, id_col, "id"), T.StructField("fingerprint", T.LongType())])
    return map_batches(docs.select(id_col, text_col), schema, work).withColumnRenamed("id", id_col)


class BkTree:
    """Fingerprints by bit distance; a node is (fingerprint, number, children by distance)."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def add(self, print_: int, number: int) -> None:
        if self.root is None:
            self.root = (print_, number, {})
            return
        children = self.root[2]
        away = (self.root[0] ^ print_).bit_count()
        while away in children:
            node = children[away]
            away, children = (node[0] ^ print_).bit_count(), node[2]
        children[away] = (print_, number, {})

    def near(self, print_: int, radius: int) -> Iterator[int]:
        todo = [self.root] if self.root else []
        while todo:
            other, number, children = todo.pop()
            away = (other ^ print_).bit_count()
            if away <= radius:
                yield number
            for key in range(away - radius, away + radius + 1):
                if key in children:
                    todo.append(children[key])


def shard_links(prints: list[int], radius: int) -> list[tuple[int, int]]:
    """Positions of linked fingerprints, as few links as hold each group together."""
    parent, tree, links = list(range(len(prints))), BkTree(), []

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for i, print_ in enumerate(prints):
        for j in tree.near(print_, radius):
            if top(i) != top(j):
                parent[top(i)] = top(j)
                links.append((i, j))
        tree.add(print_, i)
    return links


def _shards(prints: DataFrame, radius: int) -> DataFrame:
    """A row for each fingerprint and choice of equal parts: with ``radius`` + 2 parts, two of them are equal."""
    parts = radius + 2
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [((1 << cuts[i + 1]) - (1 << cuts[i])) | ((1 << cuts[j + 1]) - (1 << cuts[j]))
             for i, j in combinations(range(parts), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")))
                     for i, m in enumerate(signed)])
    return prints.select(F.explode(keys).alias("shard"), "fingerprint", "first")


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` between the ``first`` ids of distinct fingerprints within ``radius`` bits.

    They join exactly the groups that all such pairs would join.
    """
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by shard; the last shard of a batch may go on in the next one.
        left = pa.table({c: pa.array([], pa.int64()) for c in ("shard", "fingerprint", "first")})
        for batch in batches:
            rows = pa.concat_tables([left, pa.Table.from_batches([batch]).cast(left.schema)])
            shard = rows["shard"].to_numpy()
            cut = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0
            left = rows.slice(cut).combine_chunks()
            yield _linked(rows.slice(0, cut), radius)
        yield _linked(left, radius)

    sharded = _shards(prints, radius).repartition("shard").sortWithinPartitions("shard", "first")
    return sharded.mapInArrow(links, "a long, b long")


def _linked(rows: pa.Table, radius: int) -> pa.RecordBatch:
    shard, prints, first = (rows[c].to_numpy() for c in ("shard", "fingerprint", "first"))
    edges = np.flatnonzero(np.diff(shard)) + 1
    starts, ends = np.append(0, edges), np.append(edges, len(shard))
    prints = prints.view(np.uint64)
    a, b = [], []
    for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
        for i, j in shard_links(prints[start:end].tolist(), radius):
            a.append(first[start + i])
            b.append(first[start + j])
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3,
                          radius: int = RADIUS) -> DataFrame:
    """``id_col, fingerprint, component_id`` for each row of ``docs``.

    Documents link where their fingerprints differ in at most ``radius`` bits,
    and ``component_id`` is the smallest id that links lead to, the own one
    included.  Ids are integers.  A row with a null id has a fingerprint but a
    null component, and links nothing; rows that repeat an id each keep a row.
    """
    prints = stored(fingerprints(docs, id_col, text_col, width), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min(id_col).cast("long").alias("first")).where("first is not null")
    roots = connected_components(near_links(firsts, radius))
    named = firsts.join(roots, F.col("first") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("root", "first").alias("root"))
    return prints.join(named, F.col("fingerprint") == F.col("print"), "left").select(
        id_col, "fingerprint", F.when(F.col(id_col).isNotNull(), F.col("root")).alias("component_id"))
