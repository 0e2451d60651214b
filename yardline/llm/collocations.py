"""Mine collocations: phrases of two to five words that occur together more often than their parts suggest.

Frequent words get ids by falling frequency.  Pairs of successive ids are counted
in tiles of the id square: the few tiles of frequent words are dense and counted
at direct addresses, all others as sorted coordinates.  Frequent pairs get ids
in the same way, and pairs of successive pair ids are the phrases of three
words, and so on.  As a phrase is never more frequent than its parts, no frequent
one is missed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.llm.common import stored

UNKNOWN = "und"
LONGEST = 5  # words
PART = 1 << 21  # ids that are sent to the tasks at a time
TEXTS = 500  # read at a time
SIDE = 1024  # ids along a tile
DENSE_ROWS = 16  # tiles in each direction that may be dense
DENSE = SIDE * SIDE // 16  # pairs from which a tile is counted at direct addresses
HELD = 1 << 22  # pairs that a task gathers before it counts them
BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r", b"." * 10)


def _words(texts: list[str | None]) -> list[bytes]:
    """Words in order, with ``.`` between pieces."""
    whole = "\n".join(t or "" for t in texts).encode("utf-8", "surrogatepass")
    return whole.lower().translate(BREAKS).replace(b".", b" . ").split()


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[str | None]]]:
    for part in (batch.slice(i, TEXTS) for i in range(0, len(batch), TEXTS)):
        texts: dict[str, list] = {}
        for language, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
            texts.setdefault(language, []).append(text)
        yield from texts.items()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, word, n``; the row without a word counts all words."""
    counts: dict[str, Counter] = {}

    def told() -> Iterator[pa.RecordBatch]:
        for language, found in counts.items():
            found.pop(b".", None)
            words = [None, *found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(words)), pa.array(words, pa.binary()).cast(pa.string()),
                 pa.array([found.total(), *found.values()], pa.int64())], ["lang", "word", "n"])
        counts.clear()

    for batch in batches:
        for language, texts in _by_language(batch):
            counts.setdefault(language, Counter()).update(_words(texts))
        if sum(map(len, counts.values())) > HELD // 4:
            yield from told()
    yield from told()


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, as ``left << 32 | right``, and how often each occurs."""
    rows, columns = left // SIDE, right // SIDE
    tile = np.where((rows < DENSE_ROWS) & (columns < DENSE_ROWS), rows * DENSE_ROWS + columns, DENSE_ROWS**2)
    sizes = np.bincount(tile, minlength=DENSE_ROWS**2 + 1)
    dense = np.flatnonzero(sizes[:-1] >= DENSE)
    sparse = ~np.isin(tile, dense)
    codes = left[sparse].astype(np.int64)
    codes <<= 32
    codes |= right[sparse]
    pairs, counts = np.unique(codes, return_counts=True)
    pairs, counts = [pairs], [counts]
    for number in dense.tolist():
        here = tile == number
        cells = np.bincount(left[here] % SIDE * SIDE + right[here] % SIDE)
        found = np.flatnonzero(cells)
        row, column = divmod(number, DENSE_ROWS)
        pairs.append(row * SIDE + found // SIDE << 32 | column * SIDE + found % SIDE)
        counts.append(cells[found])
    return np.concatenate(pairs), np.concatenate(counts)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows in one array, and where each row starts and ends, in bytes."""
    cuts = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[cuts[0]:cuts[-1]].view("<u4"), cuts - cuts[0]


def _count_successors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``head, tail, n`` for successive ids."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def told() -> pa.RecordBatch:
        pairs, counts = count_pairs(*(np.concatenate(x) for x in zip(*held)))
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(counts)],
                                          ["head", "tail", "n"])

    for batch in batches:
        if len(batch):
            ids = _flat(batch.column(0))[0]
            both = np.flatnonzero((ids[1:] > 0) & (ids[:-1] > 0))
            held.append((ids[both], ids[both + 1]))
            if sum(len(x) for x, _ in held) > HELD:
                yield told()
    if held:
        yield told()


def _word_ids(part: pa.Table) -> Callable[[pa.RecordBatch], pa.Array]:
    known: dict[str, dict[bytes, int]] = {}
    for language, word, number in zip(*(part[c].to_pylist() for c in ("lang", "phrase", "id"))):
        known.setdefault(language, {})[word.encode()] = number

    def find(batch: pa.RecordBatch) -> pa.Array:
        rows = []
        for language, text in zip(batch.column(0), batch.column(1)):
            words = _words([text.as_py()])
            words.append(b".")  # pairs end with the text
            rows.append(np.fromiter(map(known.get(language.as_py(), {}).get, words, repeat(0)), "<u4", len(words)).tobytes())
        return pa.array(rows, pa.binary())
    return find


def _pair_ids(part: pa.Table) -> Callable[[pa.RecordBatch], pa.Array]:
    pairs = part["head"].to_numpy() << 32 | part["tail"].to_numpy()
    order = np.argsort(pairs)
    pairs, numbers = np.append(pairs[order], -1), np.append(part["id"].to_numpy()[order], 0)

    def find(batch: pa.RecordBatch) -> pa.Array:
        ids, cuts = _flat(batch.column(0))
        found = np.zeros(len(ids), "<u4")
        both = np.flatnonzero((ids[1:] > 0) & (ids[:-1] > 0))
        asked = ids[both].astype(np.int64) << 32 | ids[both + 1]
        at = np.searchsorted(pairs[:-1], asked)
        found[both] = np.where(pairs[at] == asked, numbers[at], 0)
        return pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(found)])
    return find


def _with_ids(rows: DataFrame, known: DataFrame, columns: list[str], look_up: Callable) -> DataFrame:
    """``ids`` for the words or pairs of ids in each of ``rows``, 0 for infrequent ones.

    The tasks get at most PART ids at a time: more of them take more passes, and
    each pass fills in what it knows.
    """
    last = known.agg(F.max("id")).first()[0] or 0
    if last >= 1 << 32:
        raise ValueError(f"{last} frequent phrases of one length; ids have 32 bits")
    rows = rows.withColumn("ids", F.lit(None).cast("binary"))
    for start in range(0, max(last, 1), PART):
        final = start + PART >= last
        part = known.where(F.col("id").between(start + 1, start + PART)).select("id", *columns).toArrow()
        sent = rows.sparkSession.sparkContext.broadcast(part)

        def fill(batches: Iterator[pa.RecordBatch], sent=sent, final=final) -> Iterator[pa.RecordBatch]:
            find = look_up(sent.value)
            for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, len(b), TEXTS)):
                found, before = find(batch), batch.column(batch.num_columns - 1)
                if before.null_count == 0:
                    ids, cuts = _flat(found)
                    found = pa.Array.from_buffers(pa.binary(), len(batch), [
                        None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(np.maximum(ids, _flat(before)[0]))])
                kept = [] if final else batch.columns[:-1]
                yield pa.RecordBatch.from_arrays([*kept, found], ["ids"] if final else batch.schema.names)
        rows = stored(rows.mapInArrow(fill, "ids binary" if final else rows.schema), "phrase-ids")
    return rows


def _ranked(found: DataFrame, ties: list[str]) -> DataFrame:
    """``found``, stored, with ids from 1 by falling ``n``."""
    rows = stored(found.orderBy(F.desc("n"), *ties).withColumn("_at", F.monotonically_increasing_id()), "frequent")
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each sorted part
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_size")).select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return rows.join(sizes, part == F.col("_part")).withColumn(
        "id", F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1) + 1).drop("_at", "_part", "_before")


def _longer(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Phrases made of two overlapping ``known`` ones; ``fronts`` and ``backs`` count their first and last words by number."""
    heads = known.select(F.col("id").alias("head"), "lang", F.col("phrase").alias("_front"), "fronts")
    tails = known.select(F.col("id").alias("tail"), F.col("last").alias("last"), "backs")
    return pairs.join(heads, "head").join(tails, "tail").select(
        "lang", F.concat_ws(" ", "_front", "last").alias("phrase"), "last", "n", "head", "tail",
        F.concat("fronts", F.array("n")).alias("fronts"), F.concat("backs", F.array("n")).alias("backs"))


def _scored(phrases: DataFrame, words: int) -> DataFrame:
    """``phrases`` with their lowest-scoring cut, of equal ones the first: ``score, cut, l, r``.

    Products may pass 64 bits, so they are decimals.
    """
    def wide(x: Column) -> Column:
        return x.cast("decimal(19,0)")

    def cut(k: int) -> Column:
        left, right = F.col("fronts")[k - 1], F.col("backs")[words - k - 1]
        whole = F.lit(1000).cast("decimal(4,0)") * wide(F.col("n")) * wide(F.col("total"))
        return F.struct(F.call_function("div", whole, wide(left) * wide(right)).alias("score"), F.lit(k).alias("cut"),
                        left.alias("l"), right.alias("r"))

    cuts = [cut(k) for k in range(1, words)]
    return phrases.withColumn("_cut", F.least(*cuts) if len(cuts) > 1 else cuts[0]).select("*", "_cut.*")


def mine_collocations(docs: DataFrame, language_col: str = "lang", text_col: str = "text", least: int = 100,
                      top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words end at spaces and tabs, and phrases of two to LONGEST words at
    punctuation and line ends as well; A-Z count as a-z.  ``a`` counts the
    phrase, which occurs at least ``least`` times, ``n`` all words of the
    language, and ``l`` and ``r`` the two parts of the cut at which
    1000 * a * n / (l * r), rounded down, is lowest.  A phrase that occurs only
    within one longer phrase is left out.  Ties rank by ``a`` and then by phrase.
    Texts without a language count as UNKNOWN; null and empty texts have no
    words, and every row of a repeated document counts.
    """
    texts = docs.select(F.coalesce(F.col(language_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    counts = texts.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = stored(counts.where(F.col("word").isNull() | (F.col("n") >= least)), "word-counts")
    totals = counts.where("word is null").select("lang", F.col("n").alias("total"))
    words = counts.where("word is not null").select("lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n",
                                                    F.array("n").alias("fronts"), F.array("n").alias("backs"))
    known = stored(_ranked(words, ["lang", "phrase"]), "phrases")
    rows = _with_ids(texts, known, ["lang", "phrase"], _word_ids)
    found = []
    for length in range(2, LONGEST + 1):
        pairs = rows.mapInArrow(_count_successors, "head long, tail long, n long").groupBy("head", "tail").agg(F.sum("n").alias("n"))
        longer = stored(_ranked(_longer(pairs.where(F.col("n") >= least), known), ["lang", "phrase"]), "phrases")
        if length > 2:
            found[-1] = _without_parts(found[-1], longer)
        found.append(_scored(longer.join(totals, "lang"), length))
        if length < LONGEST:
            rows, known = _with_ids(rows.toDF("parts"), longer, ["head", "tail"], _pair_ids), longer
    columns = ["lang", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score"]
    phrases = found[0].select(*columns)
    for more in found[1:]:
        phrases = phrases.union(more.select(*columns))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _without_parts(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Drop phrases that are as frequent as one that is a word longer.

    If a phrase is as frequent as a much longer one around it, so are those between them.
    """
    parts = longer.select(F.explode(F.array("head", "tail")).alias("id"), "n").distinct()
    return phrases.join(parts, ["id", "n"], "left_anti")
