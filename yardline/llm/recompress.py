"""Shorten word sequences so that equal stretches get equal symbols.

First each run of equal words gets one name.  Each round then names every pair
whose first symbol falls on the left and second on the right side of a random
split of all symbols.  Names are 64-bit hashes of what they stand for, so tasks agree on
them without asking each other.  A symbol also carries the stretch of words that
decided where it begins and ends: wherever the same words stand again, the same
symbol does.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    x = (x ^ x >> np.uint64(30)) * _B
    x = (x ^ x >> np.uint64(27)) * _C
    return x ^ x >> np.uint64(31)


class Symbols(NamedTuple):
    """Names, and the words [low, high) on which each symbol and its bounds depend."""

    names: np.ndarray
    low: np.ndarray
    high: np.ndarray


def name_runs(symbols: Symbols) -> Symbols:
    """One symbol for each run; where it ends depends on the next symbol to either side."""
    names = symbols.names
    first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
    after = np.append(first[1:], len(names))
    length = (after - first).astype(np.uint64)
    return Symbols(np.where(length > 1, mix(names[first] + length * _A), names[first]),
                   np.append(symbols.low[0] - 1, symbols.low)[first], np.append(symbols.high, symbols.high[-1] + 1)[after])


def name_pairs(symbols: Symbols, round_: int) -> Symbols:
    """One symbol for each pair of a left and a right one.

    A pair's bounds depend on nothing else; a single left symbol also depends on
    the next one, and a single right symbol on the one before.
    """
    names, low, high = symbols
    salt = np.uint64(0x632BE59BD9B4E019 * (round_ + 1) % (1 << 64))
    right = (mix(names ^ salt) >> np.uint64(63)).astype(bool)
    opens = np.append(~right[:-1] & right[1:], False)
    first = np.flatnonzero(~np.append(False, opens[:-1]))
    pair, right = opens[first], right[first]
    second = np.minimum(first + 1, len(names) - 1)
    return Symbols(np.where(pair, mix(names[first] * _A + names[second]), names[first]),
                   np.where(right, np.append(low[0] - 1, low)[first], low[first]),
                   np.where(right, high[first], np.append(high, high[-1] + 1)[first + 1]))


def recompress(words: np.ndarray, rounds: int) -> Symbols:
    """Symbols of one sequence after ``rounds`` rounds; ``words`` are 64-bit names."""
    place = np.arange(len(words), dtype=np.int64)
    symbols = Symbols(words, place, place + 1)
    if len(words):
        symbols = name_runs(symbols)
        for i in range(rounds):
            symbols = name_pairs(symbols, i)
    return symbols
