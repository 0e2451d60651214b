"""Shingle duplicates, collocations and periodic runs against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from yardline.llm import collocations, jobs, minhash, periodic

TEXT = "doc_id long, text string"
ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (5, "é" * 50_000 + " x")]


# -- shingle duplicates ------------------------------------------------------
def expected_groups(rows, width, percent):
    sets = []
    for doc, text in rows:
        words = (text or "").lower().split()
        size = min(width, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())
    root = {doc: doc for doc, _ in rows}
    changed = True
    while changed:
        changed = False
        for (a, _), x in zip(rows, sets):
            for (b, _), y in zip(rows, sets):
                if x and 100 * len(x & y) >= percent * len(x | y) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return {doc: (len(x), root[doc]) for (doc, _), x in zip(rows, sets)}


def test_shingle_groups_equal_all_pairs(spark):
    """Copies with more and more edits: many pairs lie close to the limit, on either side."""
    choose = random.Random(1)
    rows = [(900, None), (901, " "), (902, "one two"), (903, "One\ttwo"), (904, "one two three")]
    for family in range(4):
        base = [f"w{choose.randrange(5000)}" for _ in range(150)]
        for copy in range(40):
            words = list(base)
            for _ in range(copy // 6):
                words[choose.randrange(len(words))] = choose.choice(["x", "y", f"w{choose.randrange(5000)}"])
            rows.append((family + 4 * choose.randrange(100) + 1000 * copy, " ".join(words)))
    found = minhash.shingle_duplicate_groups(spark.createDataFrame(rows, TEXT), width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(rows, 4, 80)


def test_shingle_groups_of_odd_rows(spark):
    docs = spark.createDataFrame([(*r, 0, "kept") for r in [*ODD, (9, "A b c d e f")]], TEXT + ", node long, id string")
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in minhash.shingle_duplicate_groups(docs).collect())
    assert found == [(0, 2, None), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 2, 4), (4, 2, 4), (5, 1, 5), (9, 2, 4)]
    assert minhash.shingle_duplicate_groups(docs.limit(0)).count() == 0


def test_minima_estimate_similarity():
    both, minima = np.arange(1, 4001, dtype=np.uint64) * minhash.FACTOR, minhash.Minima()
    same = [np.mean(minima(both[i:i + 900]) == minima(both[i + 100:i + 1000])) for i in range(0, 3000, 1000)]
    assert abs(np.mean(same) - 0.8) < 0.08


# -- collocations ------------------------------------------------------------
def expected_collocations(rows, least, top):
    counts, total, out = defaultdict(Counter), Counter(), []
    for language, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").lower()):
            words = re.findall(r"[^ \t]+", piece)
            total[language or "und"] += len(words)
            for k in range(1, 6):
                counts[language or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for language, found in counts.items():
        known = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and known[p[i:j]] <= a}
        scored = []
        for phrase in known.keys() - inner:
            cuts = [(1000 * found[phrase] * total[language] // (found[phrase[:k]] * found[phrase[k:]]), k)
                    for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -found[phrase], " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out += [(language, rank, p.decode(), -a, left, right, total[language], -s)
                for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("part", [collocations.PART, 5])
def test_collocations_equal_a_count_of_all_phrases(spark, monkeypatch, part):
    """The second case sends ids to the tasks in many parts."""
    monkeypatch.setattr(collocations, "PART", part)
    choose = random.Random(2)
    parts = ["new york city", "New York", "the", "of the", "é", "a", ",", ".", "\n", "ice\tcream van", "z"]
    rows = [(choose.choice(["en", "fr", None]), " ".join(choose.choices(parts, k=choose.randint(0, 40)))) for _ in range(90)]
    rows += [("en", None), (None, ""), ("xx", "...")]
    found = collocations.mine_collocations(spark.createDataFrame(rows, "lang string, text string"), least=12, top=15).collect()
    assert sorted(map(tuple, found)) == expected_collocations(rows, 12, 15)


def test_collocations_of_an_empty_table(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string, n long")).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    draw = np.random.default_rng(3)
    left, right = ((draw.pareto(1, 400_000) * 3).astype(np.int64) % 40_000 + 1 for _ in range(2))
    pairs, counts = collocations.count_pairs(left, right)
    assert dict(zip(pairs.tolist(), counts.tolist())) == Counter((left << 32 | right).tolist())


# -- periodic runs -----------------------------------------------------------
def expected_runs(words):
    runs = []
    for lag in range(1, len(words) // 4 + 1):
        at = 0
        while at + lag < len(words):
            start = at
            while at + lag < len(words) and words[at] == words[at + lag]:
                at += 1
            length = at + lag - start
            if length >= max(6, 4 * lag) and not any(words[start:start + length - p] == words[start + p:start + length]
                                                     for p in range(1, lag)):
                runs.append((start, length, lag))
            at += 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def looping_texts(count):
    choose = random.Random(4)
    for _ in range(count):
        words = []
        for _ in range(choose.randint(0, 5)):
            loop = [choose.choice("abcd") for _ in range(choose.randint(1, 6))]
            words += (loop * 8)[:choose.randint(1, 40)]
        yield words


def test_runs_equal_a_scan_of_every_lag():
    for words in looping_texts(4000):
        assert [tuple(r) for r in periodic.find_runs(words)] == expected_runs(words), words


def test_run_digests_and_odd_texts(spark):
    rows = [(i, " ".join(words)) for i, words in enumerate(looping_texts(200), 10)] + ODD
    found = {r.doc_id: r for r in jobs.run_digests(spark.createDataFrame(rows, TEXT)).collect()}
    for doc, text in rows:
        words = (text or "").split()
        runs = expected_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert tuple(found[doc]) == (doc, len(runs), start, length, period, 1000 * length // period if runs else None,
                                     hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())
    assert jobs.run_digests(spark.createDataFrame([], TEXT)).count() == 0


def test_long_loops_are_scanned_quickly():
    assert periodic.find_runs(["a"] * 100_000) == [(0, 100_000, 1)]
    assert len(periodic.find_runs((list("aaaab") * 5 + ["c"]) * 400)) == 401
