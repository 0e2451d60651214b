"""Deterministic byte automata built from regular expressions.

A pattern is turned into a nondeterministic automaton, made deterministic by
subset construction, minimised by partition refinement, and stored as one flat
transition array: ``table[state + byte]`` is the next state, where states are
multiples of 256.  States in which a pattern has just matched come last, so a
scanner needs one comparison per byte to notice a match.

Patterns may use literals, sets, ranges, groups, alternatives and repeats over
ASCII characters.  They match bytes, so any other character ends a match.
"""

from __future__ import annotations

from collections import defaultdict
from re import _constants as op
from re import _parser


class _Nfa:
    def __init__(self) -> None:
        self.free: list[list[int]] = []          # moves that read nothing
        self.moves: list[list[tuple[frozenset, int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, items, start: int, backwards: bool) -> int:
        """Append the parsed pattern after ``start``; returns the state behind it."""
        for kind, value in (reversed(items) if backwards else items):
            if kind in (op.LITERAL, op.IN):
                end = self.state()
                self.moves[start].append((_bytes(kind, value), end))
            elif kind is op.SUBPATTERN:
                end = self.add(list(value[-1]), start, backwards)
            elif kind is op.BRANCH:
                end = self.state()
                for choice in value[1]:
                    self.free[self.add(list(choice), start, backwards)].append(end)
            elif kind is op.MAX_REPEAT:
                end = self._repeat(*value, start, backwards)
            else:
                raise ValueError(f"patterns may not use {kind}")
            start = end
        return start

    def _repeat(self, least: int, most, part, start: int, backwards: bool) -> int:
        part = list(part)
        for _ in range(least):
            start = self.add(part, start, backwards)
        end = self.state()
        self.free[start].append(end)
        if most is op.MAXREPEAT:
            self.free[self.add(part, end, backwards)].append(end)
            return end
        for _ in range(most - least):
            start = self.add(part, start, backwards)
            self.free[start].append(end)
        return end

    def closure(self, states) -> frozenset:
        found, todo = set(states), list(states)
        while todo:
            for nxt in self.free[todo.pop()]:
                if nxt not in found:
                    found.add(nxt)
                    todo.append(nxt)
        return frozenset(found)


def _bytes(kind, value) -> frozenset:
    if kind is op.LITERAL:
        return frozenset([value])
    found: set[int] = set()
    for part, what in value:
        if part is op.LITERAL:
            found.add(what)
        elif part is op.RANGE:
            found.update(range(what[0], what[1] + 1))
        else:
            raise ValueError(f"sets may not use {part}")
    return frozenset(found)


class Automaton:
    """``patterns[i]`` matches whenever ``i`` is in ``matched[state]``.

    ``anywhere`` lets a match begin at any byte; otherwise it begins at the
    first.  ``backwards`` reads the text from its end.
    """

    def __init__(self, patterns: list[str], anywhere: bool = False, backwards: bool = False) -> None:
        nfa, ends = _Nfa(), {}
        first = nfa.state()
        for i, pattern in enumerate(patterns):
            begin = nfa.state()
            nfa.free[first].append(begin)
            ends[nfa.add(list(_parser.parse(pattern)), begin, backwards)] = i
        if anywhere:
            nfa.moves[first].append((frozenset(range(256)), first))
        rows, marks = self._subsets(nfa, first, ends)
        self._lay_out(*self._minimise(rows, marks))

    @staticmethod
    def _subsets(nfa: _Nfa, first: int, ends: dict[int, int]) -> tuple[list[list[int]], list[tuple]]:
        start = nfa.closure([first])
        number, todo, rows, marks = {start: 0}, [start], [], []
        while todo:
            states = todo.pop(0)
            marks.append(tuple(sorted(ends[s] for s in states if s in ends)))
            reach = defaultdict(set)
            for s in states:
                for chars, target in nfa.moves[s]:
                    for byte in chars:
                        reach[byte].add(target)
            row, closed = [], {}
            for byte in range(256):
                targets = frozenset(reach.get(byte, ()))
                if targets not in closed:
                    closed[targets] = nfa.closure(targets)
                nxt = closed[targets]
                if nxt not in number:
                    number[nxt] = len(number)
                    todo.append(nxt)
                row.append(number[nxt])
            rows.append(row)
        return rows, marks

    @staticmethod
    def _minimise(rows: list[list[int]], marks: list[tuple]) -> tuple[list[list[int]], list[tuple]]:
        """Merge states that no text can tell apart."""
        names = {m: i for i, m in enumerate(dict.fromkeys(marks))}
        group, count = [names[m] for m in marks], len(names)
        while True:
            keys = [(group[s], *[group[t] for t in row]) for s, row in enumerate(rows)]
            names = {k: i for i, k in enumerate(dict.fromkeys(keys))}
            group = [names[k] for k in keys]
            if len(names) == count:
                break
            count = len(names)
        one = {g: s for s, g in reversed(list(enumerate(group)))}
        return [[group[t] for t in rows[one[g]]] for g in range(count)], [marks[one[g]] for g in range(count)]

    def _lay_out(self, rows: list[list[int]], marks: list[tuple]) -> None:
        order = sorted(range(len(rows)), key=lambda s: bool(marks[s]))
        at = {s: 256 * i for i, s in enumerate(order)}
        self.table = [at[t] for s in order for t in rows[s]]
        self.start = at[0]
        self.matched = {at[s]: marks[s] for s in order if marks[s]}
        self.first_match = min(self.matched, default=256 * len(rows))

    def longest(self, data) -> int:
        """Length of the longest match at the beginning of ``data``, -1 if none."""
        state, table, first = self.start, self.table, self.first_match
        best = 0 if state >= first else -1
        dead = self._dead()
        for i, byte in enumerate(data, 1):
            state = table[state + byte]
            if state >= first:
                best = i
            elif state == dead:
                break
        return best

    def _dead(self) -> int:
        """The state that no byte leaves and that matches nothing, -1 if there is none."""
        if not hasattr(self, "_stuck"):
            self._stuck = next((s for s in range(0, self.first_match, 256)
                                if all(t == s for t in self.table[s:s + 256])), -1)
        return self._stuck
