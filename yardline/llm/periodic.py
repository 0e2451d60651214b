"""Find and collapse stretches of text that repeat with a fixed period, such as loops and pasted lines.

A run needs at least four periods, so each of its words occurs four times within
it.  Words that occur less often in a segment of a text can't be in a run there:
they split the segment, and its parts are counted again until no word is too
rare.  Ordinary prose falls apart within a few steps.  What survives is scanned
lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from yardline.llm.common import field, map_batches

PERIODS = 4  # that a run has at least
LEAST = 6  # words that a run has at least


class Run(NamedTuple):
    start: int
    length: int
    period: int


def segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of the parts of ``words`` in which each word occurs at least PERIODS times."""
    todo = [(0, len(words))]
    while todo:
        start, end = todo.pop()
        if end - start < LEAST:
            continue
        _, codes, counts = np.unique(words[start:end], return_inverse=True, return_counts=True)
        cuts = np.flatnonzero(counts[codes] < PERIODS)
        if not len(cuts):
            yield start, end
            continue
        edges = np.concatenate(([-1], cuts, [end - start]))
        long = np.flatnonzero(np.diff(edges) > LEAST)
        todo += zip((start + edges[long] + 1).tolist(), (start + edges[long + 1]).tolist())


def lag_scan(words: np.ndarray) -> list[Run]:
    """All runs of ``words``, by rising period.

    A run of period ``q`` has equal words at four successive multiples of ``q``,
    so each lag needs a look at every ``q``-th word only.
    """
    known: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # by period: starts and ends, both rising

    def inside(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether stretches of period ``lag`` lie in runs whose period divides it, and so belong to these."""
        found = np.zeros(len(starts), bool)
        for froms, tos in (pair for period, pair in known.items() if lag % period == 0):
            at = np.searchsorted(froms, starts, "right") - 1
            found |= (at >= 0) & (ends <= tos[at])
        return found

    for lag in range(1, len(words) // PERIODS + 1):
        marks = words[::lag]
        same = marks[1:] == marks[:-1]
        hits = np.flatnonzero(same[2:] & same[1:-1] & same[:-2]) * lag
        if len(hits):
            hits = hits[~inside(hits, hits + 3 * lag + 1)]
        found, done = [], 0
        for at in hits.tolist():
            if at >= done:
                start, end = _stretch(words, at, lag)
                done = end - lag + 1
                if end - start >= max(LEAST, PERIODS * lag):
                    found.append((start, end))
        if found:
            starts, ends = np.array(found).T
            new = ~inside(starts, ends)
            if new.any():
                known[lag] = starts[new], ends[new]
    return [Run(start, end - start, period) for period, pair in known.items() for start, end in np.transpose(pair).tolist()]


def _stretch(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``lag`` apart are equal."""
    start, end, step = at, at + lag, 64
    while end < len(words):
        part = words[end:end + step]
        differ = np.flatnonzero(part != words[end - lag:end - lag + len(part)])
        if len(differ):
            end += int(differ[0])
            break
        end, step = end + len(part), 2 * step
    step = 64
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + lag:start + lag])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, 2 * step
    return start, end


def find_runs(words: list) -> list[Run]:
    """Every run among ``words``, by start and then period."""
    codes: dict = {}
    numbers = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    return sorted((Run(start + r.start, r.length, r.period) for start, end in segments(numbers)
                   for r in lag_scan(numbers[start:end])), key=lambda r: (r.start, r.period))


def collapsed(words: list, runs: list[Run]) -> list:
    """``words`` with only the first period of each run."""
    kept = np.ones(len(words), bool)
    for run in runs:
        kept[run.start + run.period:run.start + run.length] = False
    return [w for w, keep in zip(words, kept) if keep] if runs else words


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, runs, text`` for each row: all periodic runs, and the text with one period of each.

    A run is a longest stretch of words in which words ``period`` apart are equal,
    with at least four periods and six words; ``period`` is its smallest one, and
    ``start`` counts words from 0.  Words end at ASCII white space and are joined
    by single spaces.  Null and empty texts have no runs and become empty; every
    row stays, null and repeated ids included.
    """
    def work():
        def step(batch: pa.RecordBatch):
            for part in (batch.slice(i, 200) for i in range(0, len(batch), 200)):
                runs, texts = [], []
                for text in part.column(1):
                    words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                    found = find_runs(words)
                    runs.append([r._asdict() for r in found])
                    texts.append(b" ".join(collapsed(words, found)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(runs, kind), pa.array(texts, pa.binary()).cast(pa.string())], ["id", "runs", "text"])
        return step

    kind = pa.list_(pa.struct([(name, pa.int64()) for name in Run._fields]))
    run = T.StructType([T.StructField(name, T.LongType()) for name in Run._fields])
    schema = T.StructType([field(docs, id_col, "id"), T.StructField("runs", T.ArrayType(run)), T.StructField("text", T.StringType())])
    return map_batches(docs.select(id_col, text_col), schema, work).withColumnsRenamed({"id": id_col, "text": text_col})
