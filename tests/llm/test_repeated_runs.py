"""Runs of repeated words against brute force, and their folding on odd rows.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from ordercast.llm import queries, repeated_runs

SCHEMA = "doc_id long, text string, id string, runs int, folded string"


def brute_force(words) -> list[tuple[int, int, int]]:
    """Maximal stretches of three periods or more, by trying every period at every place."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            if j - i >= 2 * period:
                found.setdefault((i, j + period), period)
            i = max(j, i + 1)
    return sorted(((a, b, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def nested(draw: random.Random, depth: int) -> list[int]:
    if not depth or draw.random() < .2:
        return [draw.randrange(3) for _ in range(draw.randint(1, 6))]
    out = []
    for _ in range(draw.randint(1, 3)):
        part = nested(draw, depth - 1)
        out += part * draw.choice([1, 1, 2, 3, 4, 7]) + part[:draw.randrange(len(part))]
    return out


def test_runs_equal_brute_force():
    draw = random.Random(3)
    for _ in range(400):
        words = nested(draw, 4)[:300]
        assert [tuple(r) for r in repeated_runs.repeated_runs(np.array(words), len(words)).tolist()] == brute_force(words)


def test_long_periods_and_many_runs():
    words = np.arange(60_000) % 20_000
    assert repeated_runs.repeated_runs(words, len(words)).tolist() == [[0, 60_000, 20_000]]
    assert repeated_runs.repeated_runs(words[:-1], len(words)).tolist() == []
    assert repeated_runs.repeated_runs(np.zeros(50_000, np.int64), 50_000).tolist() == [[0, 50_000, 1]]


def test_folding(spark):
    menu = "home news about contact " * 8
    rows = [(1, "Start here. " + menu + "and end"), (2, None), (3, ""), (4, " \t\n "), (5, "a " * 23), (6, "a " * 24), (6, "a " * 24),
            (7, "A a " * 12), (None, menu), (8, "x y " * 30), (9, " ".join(map(str, range(30_000))) + " z" * 40)]
    docs = spark.createDataFrame([(i, t, "a", 1, "b") for i, t in rows], SCHEMA)
    got = {(r.doc_id, r.n_words): ([tuple(x) for x in r.runs], r.folded) for r in repeated_runs.fold_repeats(docs).collect()}
    assert got[1, 36] == ([(2, 32, 4)], "Start here. home news about contact and end")
    assert got[2, 0] == got[3, 0] == got[4, 0] == ([], "")
    assert got[5, 23] == ([], " ".join("a" * 23)) and got[6, 24] == ([(0, 24, 1)], "a") and got[7, 24] == ([(0, 24, 2)], "A a")
    assert got[None, 32][0] == [(0, 32, 4)] and got[8, 30] == ([(0, 30, 1)], "x y")
    assert got[9, 30_040][0] == [(30_000, 40, 1)]
    assert repeated_runs.fold_repeats(docs.where("false")).collect() == []
    assert repeated_runs.fold_repeats(docs).count() == len(rows)


def test_strongest_run(spark):
    text = "a b " * 13 + "x " + "c " * 26 + "y " + "d " * 26
    row = queries.repeated_run_digests(spark.createDataFrame([(1, text, "a", 1, "b")], SCHEMA)).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 27, 26, 1, 26_000)
