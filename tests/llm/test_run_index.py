"""Matches through the run-compressed index against plain search, on made-up texts that are much alike."""

from __future__ import annotations

import random

import numpy as np

from ordercast.llm import repeated_strings
from ordercast.llm.run_index import RunIndex, strings_seen_before

RANDOM = random.Random(7)


def alike(n_groups: int, most: int) -> tuple[list[bytes], np.ndarray]:
    """Cuts of one text per group with a few bytes changed; some are empty, some equal."""
    texts, group = [], []
    for g in range(n_groups):
        base = bytes(RANDOM.choices(b"ab\x00c", k=40))
        for _ in range(RANDOM.randint(1, most)):
            text = bytearray(base[RANDOM.randint(0, 10):RANDOM.randint(8, 40)])
            for _ in range(RANDOM.randint(0, 3) if text else 0):
                text[RANDOM.randrange(len(text))] = RANDOM.choice(b"abz")
            texts.append(bytes(text))
            group.append(g)
    return texts, np.array(group)


def test_match_lengths_equal_plain_search():
    for _ in range(60):
        texts, group = alike(3, 9)
        asked, shelf = [bytes(RANDOM.choices(b"abcy\x00", k=RANDOM.randint(0, 14))) for _ in range(6)], np.arange(6) % 3
        found, starts = RunIndex(texts, group).match_lengths(asked, shelf)
        for text, own, start in zip(asked, shelf, starts):
            known = [t for t, g in zip(texts, group) if g == own]
            for p in range(len(text)):
                longest = max(n for n in range(len(text) - p + 1) if any(text[p:p + n] in t for t in known))
                assert found[start + p] == longest


def test_strings_seen_before_equal_plain_search():
    for _ in range(60):
        texts, group = alike(4, 20)
        length, known = RANDOM.randint(3, 15), set()
        got = strings_seen_before(texts, group, length)
        for text, own, seen in zip(texts, group, got):
            strings = [(own, text[k:k + length]) for k in range(len(text) - length + 1)]
            assert seen.tolist() == [s in known for s in strings]
            known.update(strings)
    assert strings_seen_before([], np.zeros(0, int), 5) == []


def test_large_groups_of_surroundings_are_split(spark, monkeypatch):
    """Two hundred texts share a passage between different words; comparisons take three texts from either side."""
    monkeypatch.setattr(repeated_strings, "PART", 3)
    passage = "".join(RANDOM.choices("abcdef ", k=130))
    texts = [(i, "".join(RANDOM.choices("ghijk", k=60)) + passage[i % 20:] + "".join(RANDOM.choices("lmnop", k=60))) for i in range(200)]
    seen, want = set(), {}
    for i, text in texts:
        gone = np.zeros(len(text), bool)
        strings = [text[k:k + 100] for k in range(len(text) - 99)]
        for k, string in enumerate(strings):
            gone[k:k + 100] |= string in seen
        seen.update(strings)
        want[i] = "".join(c for c, g in zip(text, gone) if not g)
    got = repeated_strings.drop_repeated_strings(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in got} == want
