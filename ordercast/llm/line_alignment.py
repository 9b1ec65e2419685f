"""Copied blocks of lines: documents that share enough words in a row are aligned, and the later one loses what both have."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ordercast.llm.tables import column, fresh_name, stored, with_result

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit numbers


def patience_blocks(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Common blocks of two sequences by patience diff, as (start in a, start in b, length).

    Items that occur once on either side are matched in their longest common order; blocks
    grow from there over equal neighbours, and the gaps between are treated in the same way.
    Blocks come in order and never overlap.
    """
    matched: list[tuple[int, int]] = []
    ranges = [(0, len(a), 0, len(b))]
    while ranges:
        a0, a1, b0, b1 = ranges.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        counts = Counter(a[a0:a1])
        once = {x: i for i, x in enumerate(a[a0:a1], a0) if counts[x] == 1}
        counts = Counter(b[b0:b1])
        pairs = [(once[x], j) for j, x in enumerate(b[b0:b1], b0) if counts[x] == 1 and x in once]
        if not pairs:
            continue
        for i, j in reversed(_longest_increasing(pairs)):
            ranges.append((i, a1, j, b1))  # starts with the matched pair itself
            a1, b1 = i, j
        ranges.append((a0, a1, b0, b1))
    blocks: list[list[int]] = []
    for i, j in sorted(matched):
        if blocks and blocks[-1][0] + blocks[-1][2] == i and blocks[-1][1] + blocks[-1][2] == j:
            blocks[-1][2] += 1
        else:
            blocks.append([i, j, 1])
    return [tuple(x) for x in blocks]


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs``, which rise in their second item, that also rises in the first."""
    tops: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for k, (i, _) in enumerate(pairs):
        at = bisect_left(tops, i)
        tops[at:at + 1] = [i]
        last[at:at + 1] = [k]
        before.append(last[at - 1] if at else -1)
    out, k = [], last[-1]
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


def copied_lines(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines of each document that lie in a block copied from an earlier document.

    Lines are compared in lower case with single spaces, and blank lines do not count.  From every line,
    the fewest lines forwards and backwards that hold ``min_words`` words are a lead, so each copied block
    of that many words consists of leads.  Every document is aligned with the first document (smallest id) of
    each of its leads, however many have it, and common blocks with at least ``min_words`` words count.

    Returns ``id_col`` and ``lines``, the sorted numbers (from 0) of such lines and the blank ones
    after them, only for documents that have some.  Null and empty texts have none and rows without an id are
    ignored.  Rows that repeat an id are taken as one document, with any one of their texts.
    """
    source = docs.select(column(docs, id_col).alias("id"), F.split(column(docs, text_col), "\n").alias("raw"))
    tidy = F.transform("raw", lambda x: F.btrim(F.regexp_replace(F.lower(x), r"\s+", " ")))
    source = source.where("id is not null and raw is not null").select("id", tidy.alias("form"))
    lines = stored(source.select(
        "id", F.transform("form", lambda x: F.xxhash64(x)).alias("digests"),
        F.transform("form", lambda x: F.when(x == "", 0).otherwise(F.size(F.split(x, " ")))).alias("words"))
        .dropDuplicates(["id"]), "lines")

    @F.pandas_udf("array<long>")
    def leads_of(digests: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([np.unique(_leads(d[n > 0], n[n > 0], min_words)[2]) for d, n in zip(digests, words)])

    leads = lines.select("id", F.explode(leads_of("digests", "words")).alias("lead"))
    first = leads.groupBy("lead").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("lead", "first")
    first = stored(first, "leads")  # apart, so that Spark can split the join where one lead is everywhere
    pairs = leads.join(first, "lead").where("id != first").select("id", "first").distinct()

    @F.pandas_udf("array<int>")
    def aligned(earlier: pd.Series, earlier_words: pd.Series, later: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series([_in_blocks(*x, min_words) for x in zip(earlier, earlier_words, later, words)])

    earlier = lines.select(F.col("id").alias("first"), F.col("digests").alias("earlier"), F.col("words").alias("earlier_words"))
    both = pairs.join(earlier, "first").join(lines, "id")
    found = both.select("id", F.explode(aligned("earlier", "earlier_words", "digests", "words")).alias("line"))
    return found.groupBy(F.col("id").alias(id_col)).agg(F.sort_array(F.collect_set("line")).alias("lines"))


def _runs(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the shortest runs of lines with ``min_words`` words that begin or end at each line."""
    total = np.append(0, np.cumsum(words))
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.searchsorted(total, total[1:] - min_words, "right") - 1
    ahead, back = np.flatnonzero(ends < len(total)), np.flatnonzero(starts >= 0)
    return np.append(ahead, starts[back]), np.append(ends[ahead], back + 1)


def _leads(digests: np.ndarray, words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs, and for each a number that tells its content wherever it stands."""
    starts, ends = _runs(words, min_words)
    rising, falling = (np.cumprod(np.append(np.uint64(1), np.full(len(digests), x, np.uint64))) for x in (BASE, pow(BASE, -1, 1 << 64)))
    total = np.append(np.uint64(0), np.cumsum(digests.view(np.uint64) * rising[:-1]))
    return starts, ends, ((total[ends] - total[starts]) * falling[starts]).view(np.int64)


def _in_blocks(earlier: np.ndarray, earlier_words: np.ndarray, later: np.ndarray, words: np.ndarray, min_words: int) -> list[int]:
    """Numbers of the lines of ``later`` in blocks aligned with ``earlier``, with the blank lines after them.

    One alignment keeps the order of both documents, so blocks in another order or repeated are left over.
    What is left is aligned again until no shared run of lines with ``min_words`` words remains.  A run that was
    aligned once counts wherever it stands.
    """
    at = np.flatnonzero(words)
    bounds = [0, *at[1:].tolist(), len(words)]
    earlier, earlier_words, later, words = earlier[earlier_words > 0], earlier_words[earlier_words > 0], later[at], words[at]
    first_starts, first_ends, first_leads = _leads(earlier, earlier_words, min_words)
    starts, ends, leads = _leads(later, words, min_words)
    left, found = np.isin(leads, first_leads), np.zeros(len(leads), bool)
    while left.any():
        there = np.isin(first_leads, leads[left])
        blocks = patience_blocks(_only(earlier, first_starts[there], first_ends[there], -1), _only(later, starts[left], ends[left], 0))
        block_end = np.zeros(len(later), np.int64)
        for _, j, n in blocks:
            block_end[j:j + n] = j + n
        aligned = left & np.isin(leads, leads[left & (ends <= block_end[starts])])
        if 2 * aligned.sum() < left.sum():  # little order in common: the runs that are left are aligned one by one
            place = dict(zip(first_leads[there].tolist(), zip(first_starts[there].tolist(), first_ends[there].tolist())))
            rest = np.flatnonzero(left)
            single, which = np.unique(leads[rest], return_index=True)
            same = [patience_blocks(earlier[slice(*place[lead])].tolist(), later[starts[k]:ends[k]].tolist()) == [(0, 0, ends[k] - starts[k])]
                    for lead, k in zip(single.tolist(), rest[which].tolist())]
            found |= left & np.isin(leads, single[same])
            break
        found |= aligned
        left &= ~aligned
    return sorted({k for a, b in zip(starts[found].tolist(), ends[found].tolist()) for k in range(bounds[a], bounds[b])})


def _only(digests: np.ndarray, starts: np.ndarray, ends: np.ndarray, mark: int) -> list:
    """The lines inside the given runs; every other line becomes something that equals nothing on the other side."""
    change = np.zeros(len(digests) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return [x if inside else (mark, k) for k, (x, inside) in enumerate(zip(digests.tolist(), np.cumsum(change)[:-1].tolist()))]


def drop_copied_lines(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text",
                      lines_col: str | None = None) -> DataFrame:
    """``docs`` without the lines that ``copied_lines`` finds.

    All rows and columns stay, a text may become empty; ``lines_col``, if given, adds the numbers
    of the removed lines (empty where nothing went).
    """
    name = fresh_name(docs, "lines")
    marked = with_result(docs, copied_lines(docs, min_words, id_col, text_col), id_col, "lines", name)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([_without(t, s) if t is not None and s is not None else None for t, s in zip(texts, removed)],
                         dtype=object)

    text, removed = column(docs, text_col), F.col(name)
    touched = F.when(removed.isNotNull(), text)  # other texts do not pass through Python
    out = [F.when(removed.isNotNull(), cut(touched, removed)).otherwise(text).alias(c) if c == text_col else column(docs, c)
           for c in docs.columns]
    if lines_col:
        out.append(F.coalesce(removed, F.array().cast("array<int>")).alias(lines_col))
    return marked.select(*out)


def _without(text: str, lines) -> str:
    gone = set(lines.tolist())
    return "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
