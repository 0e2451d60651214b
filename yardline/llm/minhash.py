"""Near duplicates by the overlap of their word shingles, found with MinHash.

Every text has many minima, one for each of a family of universal hash
functions over its shingles.  Texts that agree in all minima of a band meet in
a bucket.  There the first text is compared with the others: bits of all minima
rule out most unlike pairs, and whole shingle sets confirm the rest.  Links make
groups, and where a bucket still holds several groups, its texts outside the
first text's group are compared with all its texts, in blocks.  So every pair
that shares a bucket is either known to be in one group or compared, yet no
bucket is expanded into pairs.

At a similarity of 0.8 two texts miss all 32 buckets once in 20 million times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from yardline.llm.common import field, map_batches, stored
from yardline.llm.components import connected_components

BANDS, ROWS = 32, 4
MINIMA = BANDS * ROWS
UNLIKE = 31  # of 128 bits; texts of similarity 0.8 differ in 13 on average, and in over 31 once in 2 million times
BLOCK = 256  # shingle sets that a task holds at a time
STEP = 512  # shingles hashed at a time
SEED = 42
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words; a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(width, len(words))
    count = len(words) - size + 1
    found = np.full(count, size, np.uint64)
    for i in range(size):
        found = found * FACTOR + hashes[i:i + count]
    return np.unique(found)


class Minima:
    """The smallest value of ``a * x + b`` modulo 2**64 over a set, for each ``a`` and ``b`` of a family."""

    def __init__(self) -> None:
        draw = np.random.default_rng(SEED)
        self.a = draw.integers(0, 1 << 63, (MINIMA, 1), np.uint64) * np.uint64(2) + np.uint64(1)
        self.b = draw.integers(0, 1 << 63, (MINIMA, 1), np.uint64)

    def __call__(self, found: np.ndarray) -> np.ndarray:
        least = np.full(MINIMA, (1 << 64) - 1, np.uint64)
        for at in range(0, len(found), STEP):
            values = self.a * found[at:at + STEP]
            values += self.b
            np.minimum(least, values.min(1), out=least)
        return least


def signatures(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """For each row: ``id``, ``n_shingles``, a ``digest`` of the shingle set, its band ``keys`` and ``bits`` of its minima."""
    def work():
        minima, band = Minima(), np.arange(BANDS, dtype=np.uint64)

        def step(batch: pa.RecordBatch):
            sizes, digests, keys, bits = [], [], [], []
            for text in batch.column(1):
                found = shingles(text.as_py(), width)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                if not len(found):
                    keys.append(np.empty(0, np.int64))
                    bits.append(np.zeros(2, np.int64))
                    continue
                least = minima(found)
                key = band
                for part in least.reshape(BANDS, ROWS).T:
                    key = (key ^ part) * FACTOR
                    key ^= key >> np.uint64(32)
                keys.append(key.view(np.int64))
                bits.append(np.packbits((least >> np.uint64(40)).astype(np.uint8) & 1).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), *(pa.array(x) for x in np.array(bits, np.int64).reshape(-1, 2).T)],
                ["id", "n_shingles", "digest", "keys", "bits_0", "bits_1"])
        return step

    longs = [T.StructField(name, T.LongType()) for name in ("bits_0", "bits_1")]
    schema = T.StructType([field(docs, id_col, "id"), T.StructField("n_shingles", T.LongType()),
                           T.StructField("digest", T.BinaryType()), T.StructField("keys", T.ArrayType(T.LongType())),
                           *longs])
    return map_batches(docs.select(id_col, text_col), schema, work)


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """``key, node, pivot`` for every text in a bucket that others are in too; ``pivot`` is the first of them."""
    rows = classes.select(F.explode("keys").alias("key"), "node", "bits_0", "bits_1")
    shared = rows.groupBy("key").agg(F.min(F.struct("node", "bits_0", "bits_1")).alias("p"), F.count("*").alias("n"))
    unlike = sum((F.bit_count(F.col(b).bitwiseXOR(F.col(f"p.{b}"))) for b in ("bits_0", "bits_1")), F.lit(0))
    return rows.hint("merge").join(shared.where("n > 1"), "key").select(
        "key", "node", F.col("p.node").alias("pivot"), (unlike <= UNLIKE).alias("like"))


def _shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node, block, shingles``: the sets of all ``nodes``, those with one ``home`` in the same blocks."""
    def work():
        def step(batch: pa.RecordBatch):
            for row in range(len(batch)):  # one at a time, as texts may be long
                found = shingles(batch.column(2)[row].as_py(), width).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1), batch.column(1).slice(row, 1), pa.array([found], pa.binary())],
                    ["node", "home", "shingles"])
        return step

    # The merge hint makes texts move alike at every size, rather than from some number of nodes on.
    texts = docs.hint("merge").join(nodes, "node").select("node", "home", "text")
    sets = map_batches(texts, "node long, home long, shingles binary", work)
    ordered = sets.repartitionByRange("home", "node").sortWithinPartitions("home", "node")
    return ordered.select("node", F.floor(F.monotonically_increasing_id() / BLOCK).alias("block"), "shingles")


class _Block:
    """Finds the sets that a set overlaps in at least a given share of their union."""

    def __init__(self, nodes: list[int], sets: list[bytes]) -> None:
        sets = [np.frombuffer(s, np.uint64) for s in sets]
        self.nodes, self.sizes = np.array(nodes, np.int64), np.array([len(s) for s in sets], np.int64)
        values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(values, kind="stable")
        self.owners, (self.values, self.starts) = owners[order], np.unique(values[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(values))
        self.groups = np.arange(len(sets))

    def new_links(self, found: np.ndarray, percent: int) -> np.ndarray:
        """One node of each group of sets that ``found`` is like, which then are one group.

        So a block has no more links than sets and questions, however many are alike.
        """
        alike = self.like(found, percent)
        groups, first = np.unique(self.groups[alike], return_index=True)
        if len(groups) > 1:
            self.groups[np.isin(self.groups, groups)] = groups[0]
        return self.nodes[alike[first]]

    def like(self, found: np.ndarray, percent: int) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.values, found), len(self.values) - 1)
        at = at[self.values[at] == found]
        lengths = self.ends[at] - self.starts[at]
        places = np.repeat(self.starts[at] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        both = np.bincount(self.owners[places], minlength=len(self.nodes))
        return np.flatnonzero(100 * both >= percent * (self.sizes + len(found) - both))


def _links(asked: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join each node ``asked`` about to all like sets of the ``block`` it is compared with."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, nodes, held, block = None, [], [], None
        for batch in batches:
            a, b = [], []
            for number, question, node, found in zip(*(c.to_pylist() for c in batch.columns)):
                if number != at:
                    at, nodes, held, block = number, [], [], None
                if not question:
                    nodes.append(node)
                    held.append(found)
                    continue
                block = block or _Block(nodes, held)
                others = block.new_links(np.frombuffer(found, np.uint64), percent)
                a += [node] * len(others)
                b += others.tolist()
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    questions = asked.hint("merge").join(sets.select("node", "shingles"), "node").select(
        "block", F.lit(True).alias("question"), "node", "shingles")
    rows = sets.select("block", F.lit(False).alias("question"), "node", "shingles").unionByName(questions)
    dealt = rows.repartition("block").sortWithinPartitions("block", "question")
    return dealt.mapInArrow(compare, "a long, b long").where("a != b")


def shingle_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                             percent: int = 80) -> DataFrame:
    """``id_col, n_shingles, component_id`` for each row of ``docs``.

    A text's set holds its distinct runs of ``width`` words, with A-Z as a-z and
    words ending at ASCII white space; a shorter text is one run.  Texts link
    where their sets share at least ``percent`` of their union, and
    ``component_id`` is the smallest id that links lead to, the own one
    included.  Ids are integers.  A text without words, or null, links with
    nothing.  A row with a null id has a null component and links nothing; rows
    that repeat an id count as one document with several texts.
    """
    prints = stored(signatures(docs, id_col, text_col, width), "signatures")
    known = prints.where("n_shingles > 0 and id is not null")
    classes = stored(known.groupBy("digest", "keys", "bits_0", "bits_1").agg(F.min("id").cast("long").alias("node")),
                     "shingle-classes")
    buckets = stored(_shared_buckets(classes), "shared-buckets")
    homes = buckets.groupBy("node").agg(F.min("pivot").alias("home"))
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    sets = stored(_shingle_sets(texts, homes, width), "shingle-sets")

    near = buckets.where("like and node != pivot").select("node", "pivot").distinct()
    pivots = near.join(sets.select("node", "block"), "node").select(F.col("pivot").alias("node"), "block").distinct()
    same = known.select("digest", F.col("id").cast("long").alias("a")).join(classes.select("digest", "node"), "digest")
    links = stored(_links(pivots, sets, percent).union(same.where("a != node").select("a", "node").distinct()), "pivot-links")
    roots = stored(connected_components(links), "pivot-groups")

    placed = sets.select("node", "block").distinct().join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    grouped = buckets.select("key", "node").join(placed, "node")
    mixed = grouped.groupBy("key").agg(
        F.min(F.struct("node", "root")).alias("first"), F.min("root").alias("low"), F.max("root").alias("high"),
        F.count("*").alias("n"), F.collect_set("block").alias("blocks"))
    mixed = mixed.where("low < high and n > 2").select(  # two texts have been compared already
        F.col("key").alias("mixed"), F.col("first.root").alias("main"), "blocks")
    apart = grouped.join(mixed, (F.col("key") == F.col("mixed")) & (F.col("root") != F.col("main")))
    # A text meets much the same blocks in many buckets.
    asked = apart.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("blocks")).select(
        "node", F.explode("blocks").alias("block"))
    more = stored(_links(asked, sets, percent), "more-links")
    whole = roots if more.isEmpty() else connected_components(roots.select("node", "root").toDF("a", "b").union(more))
    return prints.select(F.col("id").alias(id_col), "n_shingles").join(
        whole, F.col(id_col) == F.col("node"), "left").select(
        id_col, "n_shingles", F.coalesce("root", F.col(id_col).cast("long")).alias("component_id"))
