"""Runs of words that repeat themselves: stretches of a text with a short period, found and folded to one period.

A run repeats its first words at least a few times over.  Candidates come from string synchronising
sets: at each dyadic scale, positions are chosen by hashes of the words around them, so equal surroundings
are always chosen alike, and two nearby positions with equal surroundings propose their distance as a period.
No position can be chosen where the text has a much shorter period; those regions are the runs of earlier scales.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ordercast.llm.tables import column

CHUNK = 1 << 19  # words examined together; a longer text is examined whole
FIRST_SCALE = 4  # runs with a period below twice this are found by comparing neighbours
NEVER = np.uint64(2 ** 64 - 1)
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1402024253)


def repeated_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs of at least three periods as rows (start, end, smallest period), in order of start and period.

    ``words`` holds numbers that tell words apart.  ``longest`` bounds the length of a run.
    """
    runs = [_short_periods(words)]
    scale, hashes, digests = FIRST_SCALE, _mix(words.astype(np.uint64)), None
    for step in (1, 2):
        hashes = _paired(hashes, step)
    while 6 * scale <= min(longest, len(words)):
        starts, periods = _proposals(hashes, scale, np.concatenate(runs))
        if len(starts):
            digests = digests or [_prefix_digests(words, p, b) for p, b in zip(PRIMES, BASES)]
            runs.append(_verified(words, _extended(digests, starts, periods)))
        hashes, scale = _paired(hashes, scale), 2 * scale
    every = np.concatenate(runs)
    every = every[np.lexsort((every[:, 2], every[:, 1], every[:, 0]))]
    smallest = np.append(True, (every[1:, :2] != every[:-1, :2]).any(1))[:len(every)]  # multiples of a period span the same run
    every = every[smallest]
    return every[np.lexsort((every[:, 2], every[:, 0]))]


def _short_periods(words: np.ndarray) -> np.ndarray:
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(2 * FIRST_SCALE, len(words))):
        same = np.concatenate([[0], words[period:] == words[:-period], [0]]).astype(np.int8)
        edges = np.flatnonzero(np.diff(same))
        start, end = edges[::2], edges[1::2] + period
        long = end - start >= 3 * period
        found.append(np.column_stack([start[long], end[long], np.full(long.sum(), period)]))
    return np.concatenate(found)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads each number over all 64 bits."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _paired(hashes: np.ndarray, scale: int) -> np.ndarray:
    """Hashes of twice as many words, from those of ``scale`` words at each position."""
    return _mix(hashes[:-scale] * np.uint64(3) + hashes[scale:])


def _proposals(hashes: np.ndarray, scale: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a position and a period from 2 to 4 times ``scale`` for which the words at both ends agree."""
    keys = hashes.copy()
    dense = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    inside = np.zeros(len(keys) + 1, np.int64)
    np.add.at(inside, dense[:, 0], 1)
    np.add.at(inside, dense[:, 1] - scale + 1, -1)
    keys[np.cumsum(inside)[:-1] > 0] = NEVER

    lowest, width = keys, 1
    while width < scale:
        lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
    lowest = np.minimum(lowest[:-1], lowest[1:])
    chosen = np.flatnonzero(((lowest == keys[:-scale]) | (lowest == keys[scale:])) & (lowest != NEVER))
    around = _paired(hashes, scale)[chosen]
    order = np.argsort(around, kind="stable")
    around, chosen = around[order], chosen[order]
    starts, periods = [], []
    # Equal surroundings lie more than a third of the scale apart, or they would have so short a period.
    for ahead in range(1, 13):
        distance = chosen[ahead:] - chosen[:-ahead]
        good = (around[ahead:] == around[:-ahead]) & (distance >= 2 * scale) & (distance < 4 * scale)
        starts.append(chosen[:-ahead][good])
        periods.append(distance[good])
    return np.concatenate(starts), np.concatenate(periods)


def _prefix_digests(words: np.ndarray, prime: int, base: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sums of the first words times rising powers, and the powers: equal stretches have equal sums but for a power."""
    p = np.uint64(prime)
    powers = np.ones(len(words) + 1, np.uint64)
    done = 1
    while done < len(powers):
        more = min(done, len(powers) - done)
        powers[done:done + more] = powers[:more] * np.uint64(pow(base, done, prime)) % p
        done += more
    return np.append(np.uint64(0), np.cumsum(_mix(words.astype(np.uint64)) % p * powers[:-1] % p) % p), powers, prime


def _extended(digests: list[tuple], start: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The longest stretch around each position in which words one period apart agree."""
    size = len(digests[0][0]) - 1

    def same(a: np.ndarray, length: np.ndarray) -> np.ndarray:
        equal = np.ones(len(a), bool)
        for sums, powers, prime in digests:
            p, b = np.uint64(prime), a + period
            here, there = (sums[a + length] + p - sums[a]) % p, (sums[b + length] + p - sums[b]) % p
            equal &= here * powers[period] % p == there
        return equal

    ahead, back = np.zeros_like(start), np.zeros_like(start)
    for step in (1 << k for k in reversed(range(size.bit_length()))):
        longer = np.where(start + period + ahead + step <= size, ahead + step, ahead)
        ahead = np.where(same(start, longer), longer, ahead)
        longer = np.where(start - back - step >= 0, back + step, back)
        back = np.where(same(start - longer, longer), longer, back)
    found = np.column_stack([start - back, start + period + ahead, period])
    return np.unique(found[found[:, 1] - found[:, 0] >= 3 * period], axis=0)


def _verified(words: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The runs whose words really agree."""
    return runs[[np.array_equal(words[a:b - q], words[a + q:b]) for a, b, q in runs.tolist()]] if len(runs) else runs


def fold_repeats(docs: DataFrame, min_words: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's runs of repeated words, and its text with each run folded.

    A run is a stretch of at least three times its smallest period and ``min_words`` words that cannot be
    extended.  Words are separated by ASCII white space and compared exactly.  Returns ``id_col``, ``n_words``,
    ``runs`` (array of ``start``, ``length`` and ``period`` in words, in order of start and period) and ``folded``,
    the text's words joined by single spaces without those that lie in a run after its first period.
    Null and empty texts have no words, no runs and an empty ``folded``.  Each row is treated on its own.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, words in _chunks(batch[1]):
                runs, texts = _fold(words, min_words)
                yield pa.RecordBatch.from_arrays(
                    [batch[0].take(pa.array(rows)), pa.array(map(len, words), pa.int64()), pa.array(runs, pa.list_(run)), pa.array(texts, pa.string())],
                    names=["id", "n_words", "runs", "folded"])

    source = docs.select(column(docs, id_col).alias("id"), column(docs, text_col).cast("binary").alias("text"))
    found = source.mapInArrow(folded, f"id {source.schema['id'].dataType.simpleString()}, n_words long, "
                                      "runs array<struct<start: long, length: long, period: long>>, folded string")
    return found.withColumnRenamed("id", id_col)


def _chunks(texts: pa.Array) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """Row numbers and words of whole texts of similar length, about ``CHUNK`` words together."""
    sizes = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts])
    rows, words, total = [], [], 0
    for row in np.argsort(sizes, kind="stable").tolist():
        rows.append(row)
        words.append((texts[row].as_py() or b"").split())
        total += len(words[-1])
        if total >= CHUNK:
            yield rows, words
            rows, words, total = [], [], 0
    if rows:
        yield rows, words


def _fold(texts: list[list[bytes]], min_words: int) -> tuple[list[list[dict]], list[bytes]]:
    sizes = np.array([len(t) for t in texts])
    numbers: dict[bytes, int] = {}
    # Texts stand one after another, each behind a number of its own that nothing can repeat.
    joined = np.zeros(sizes.sum() + len(texts), np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    joined[starts - 1] = -1 - np.arange(len(texts))
    place = np.ones(len(joined), bool)
    place[starts - 1] = False
    joined[place] = [numbers.setdefault(w, len(numbers)) for t in texts for w in t]
    runs = repeated_runs(joined, int(sizes.max(initial=0)))
    runs = runs[runs[:, 1] - runs[:, 0] >= min_words]
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1

    found: list[list[dict]] = [[] for _ in texts]
    gone: dict[int, np.ndarray] = {}
    for text, start, end, period in zip(owner.tolist(), (runs[:, 0] - starts[owner]).tolist(), (runs[:, 1] - starts[owner]).tolist(), runs[:, 2].tolist()):
        found[text].append({"start": start, "length": end - start, "period": period})
        gone.setdefault(text, np.zeros(len(texts[text]), bool))[start + period:end] = True
    return found, [b" ".join(compress(t, (~gone[k]).tolist()) if k in gone else t) for k, t in enumerate(texts)]
