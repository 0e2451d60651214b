"""Find credentials in texts with one automaton for all rules.

Every rule's pattern goes into a single deterministic automaton, which reads
each text once, byte by byte, however many rules there are.  Where it reports
a match, small automata of that rule alone find where the match begins (reading
backwards) and how far it reaches.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from yardline.llm.automaton import Automaton
from yardline.llm.common import field, map_batches


class Rule(NamedTuple):
    """A match is ``head`` and then as many characters of the set ``body`` as follow.

    It counts if the body has ``least`` characters or more; a shorter one is
    passed over, and the search goes on behind it.
    """

    kind: str
    head: str
    body: str
    least: int


# Each kind with the form its credentials have.
RULES = (
    Rule("assign", r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
                   r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?""",
         r"[A-Za-z0-9+/_.=-]", 12),
    Rule("access", r"AKIA", r"[A-Z0-9]", 14),
    Rule("hex", r"", r"[0-9a-f]", 16),
    Rule("github", r"gh[opsu]_", r"[A-Za-z0-9]", 36),
    Rule("slack", r"xox[abps]-", r"[A-Za-z0-9-]", 20),
)

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                  T.StructField("end", T.LongType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class Scanner:
    """Finds the leftmost, longest, non-overlapping matches of each rule."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = rules
        # A rule without a head could begin anywhere, so only a body of full length is worth a report.
        self.all = Automaton([r.head + r.body + ("" if r.head else f"{{{r.least}}}") for r in rules], anywhere=True)
        self.whole = [Automaton([f"{r.head}{r.body}+"], backwards=True) for r in rules]
        self.heads = [Automaton([r.head]) for r in rules]
        self.bodies = [Automaton([f"{r.body}*"]) for r in rules]

    def find(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) in bytes, in order."""
        table, state, first = self.all.table, self.all.start, self.all.first_match
        found, past = [], [0] * len(self.rules)
        for at, byte in enumerate(data, 1):
            state = table[state + byte]
            if state >= first:
                for i in self.all.matched[state]:
                    if at > past[i]:
                        self._reach(data, i, at, past, found)
        return sorted(found)

    def _reach(self, data: bytes, i: int, at: int, past: list[int], found: list) -> None:
        back = self.whole[i].longest(data[j] for j in range(at - 1, past[i] - 1, -1))
        if back < 0:
            return  # it would overlap the match before
        start = at - back
        body = start + self.heads[i].longest(data[j] for j in range(start, len(data)))
        past[i] = body + self.bodies[i].longest(data[j] for j in range(body, len(data)))
        if past[i] - body >= self.rules[i].least:
            found.append((start, i, past[i]))

    def spans(self, text: str | None) -> list[dict]:
        """Matches in code points, by start and then in the order of the rules."""
        data = (text or "").encode("utf-8", "surrogatepass")
        found, place = self.find(data), {0: 0}
        if found and len(data) != len(text):
            last = 0
            for cut in sorted({x for start, _, end in found for x in (start, end)}):
                place[cut] = place[last] + len(data[last:cut].decode("utf-8", "surrogatepass"))
                last = cut
        return [{"kind": self.rules[i].kind, "start": place.get(s, s), "end": place.get(e, e)} for s, i, e in found]


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: its id and ``secrets``, an array of (kind, start, end).

    Positions count code points; ``end`` is exclusive.  A null or empty text has
    an empty array.  Rows are read one by one, so repeated or null ids each keep
    their row; other columns are not read, whatever their names.
    """
    rules = tuple(rules)

    def work():
        scan = scanner(rules)

        def step(batch: pa.RecordBatch):
            found = [scan.spans(x.as_py()) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _ARROW_SPANS)], ["id", "secrets"])
        return step

    schema = T.StructType([field(docs, id_col, "id"), T.StructField("secrets", SPANS)])
    return map_batches(docs.select(id_col, text_col), schema, work).withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """The same rows and columns, with each secret in the text replaced by its kind, as in ``[hex]``.

    Overlapping secrets become one replacement named after the first.  A null
    text stays null.
    """
    rules = tuple(rules)

    def clean(text: str | None, scan: Scanner) -> str | None:
        parts, last = [], 0
        for span in scan.spans(text):
            if span["start"] >= last:
                parts += [text[last:span["start"]], f"[{span['kind']}]"]
            last = max(last, span["end"])
        return "".join([*parts, text[last:]]) if parts else text

    at = docs.columns.index(text_col)

    def work():
        scan = scanner(rules)

        def step(batch: pa.RecordBatch):
            texts = pa.array([clean(x.as_py(), scan) for x in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)
        return step

    schema = T.StructType([field(docs, c) for c in docs.columns])
    return map_batches(docs, schema, work)
