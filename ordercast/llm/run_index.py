"""Matches between short, repetitive texts through a run-compressed Burrows-Wheeler transform.

Texts that share a passage have long runs of one symbol in their transform.  The index keeps a row per run:
where it starts, where its symbol leads, and which text positions its two ends stand for.  Other texts stream
over it from their last byte to their first, all at once, and learn at each byte how long a match starts there.
"""

from __future__ import annotations

import numpy as np

END = 255  # ends each text; UTF-8 has no such byte


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts, each with its end mark, in one array; where each starts; and its length."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(part for text in texts for part in (text, b"\xff")), np.uint8)
    return data, np.cumsum(sizes + 1) - sizes - 1, sizes


def _suffix_order(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, shelf: np.ndarray) -> np.ndarray:
    """Positions of ``data`` by shelf, then by the bytes up to the text's end, then by text."""
    n = len(data)
    text = np.repeat(np.arange(len(starts)), sizes + 1)
    left = (starts + sizes)[text] - np.arange(n)  # bytes before the end mark
    padded = np.append(data, np.full(8, END, np.uint8))
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | np.where(left > k, padded[k:k + n], np.uint8(END))
    ranks = np.unique(key, return_inverse=True)[1]
    ranks = (shelf[text] * (int(ranks.max()) + 1) + ranks) * (len(starts) + 1) + np.where(left < 8, text + 1, 0)
    ranks, done = np.unique(ranks, return_inverse=True)[1], 8
    while (distinct := int(ranks.max()) + 1) < n:
        # A suffix that ends within the bytes compared is alone in its rank, so what follows it does not matter.
        parts = 3 if distinct < 1 << 21 else 2  # ranks that fit in one number
        key = ranks
        for k in range(1, parts):
            key = key * distinct + np.append(ranks[k * done:], np.zeros(min(n, k * done), np.int64))
        ranks, done = np.unique(key, return_inverse=True)[1], done * parts
    order = np.empty(n, np.int64)
    order[ranks] = np.arange(n)
    return order


class RunIndex:
    """Run-compressed transform of texts on numbered shelves; a search sees one shelf only."""

    def __init__(self, texts: list[bytes], shelf: np.ndarray):
        self.data, starts, sizes = _joined(texts)
        order = _suffix_order(self.data, starts, sizes, shelf)
        before = np.append(END, self.data[:-1])  # the end mark of the text before stands for a text's own
        symbol = np.repeat(shelf, sizes + 1)[order] * 256 + before[order]
        first = np.flatnonzero(np.diff(symbol, prepend=-1))
        last = np.append(first[1:], len(order)) - 1
        by_symbol = np.argsort(symbol[first], kind="stable")
        self.rows = len(order)
        self.first, self.last = first[by_symbol], last[by_symbol]
        self.symbol = symbol[self.first]
        self.at_first, self.at_last = order[self.first], order[self.last]  # text positions of the ends of each run
        lengths = self.last - self.first + 1
        self.leads_to = np.cumsum(lengths) - lengths  # the row of the first suffix that starts with the run's symbol
        self.keys = self.symbol * self.rows + self.first

    def match_lengths(self, texts: list[bytes], shelf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each byte of ``texts`` the longest match that starts there, in one array; and where each text starts in it."""
        data, starts, sizes = _joined(texts)
        found = np.zeros(len(data), np.int64)
        width = int(sizes.max(initial=0)) + 1
        ours = np.lib.stride_tricks.sliding_window_view(np.append(data, np.full(width, END, np.uint8)), width)
        theirs = np.lib.stride_tricks.sliding_window_view(np.append(self.data, np.full(width, END, np.uint8)), width)
        row, length = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        by_size = np.argsort(-sizes, kind="stable")
        for step in range(1, width):
            live = by_size[:np.searchsorted(-sizes[by_size], -step, "right")]
            at = starts[live] + sizes[live] - step
            symbol = shelf[live] * 256 + data[at]
            run = np.searchsorted(self.keys, symbol * self.rows + row[live], "right") - 1
            up = (run >= 0) & (self.symbol[run] == symbol)  # a run of this symbol starts at or above the row
            inside = up & (self.last[run] >= row[live])
            next_row = self.leads_to[run] + row[live] - self.first[run]
            matched = length[live]
            jump = np.flatnonzero(~inside)
            if len(jump):
                # The best continuation is the nearest end of a run of this symbol, above or below.
                below = np.minimum(run[jump] + 1, len(self.symbol) - 1)
                down = (self.symbol[below] == symbol[jump]) & (below > run[jump])
                rest = ours[at[jump] + 1]
                above_length = np.where(up[jump], self._common(rest, theirs, self.at_last[run[jump]]), -1)
                below_length = np.where(down, self._common(rest, theirs, self.at_first[below]), -1)
                upper = above_length >= below_length
                best = np.maximum(above_length, below_length)
                to = np.where(upper, self.leads_to[run[jump]] + self.last[run[jump]] - self.first[run[jump]], self.leads_to[below])
                next_row[jump] = np.where(best < 0, row[live[jump]], to)
                matched[jump] = np.where(best < 0, -1, np.minimum(matched[jump], best))
            row[live], length[live] = next_row, matched + 1
            found[at] = matched + 1
        return found, starts

    @staticmethod
    def _common(rest: np.ndarray, theirs: np.ndarray, at: np.ndarray) -> np.ndarray:
        differs = rest != theirs[at]
        return np.where(differs.any(axis=1), differs.argmax(axis=1), rest.shape[1])


def strings_seen_before(texts: list[bytes], group: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text, whether the string of ``length`` bytes at each start is in an earlier text of its group.

    Texts of a group lie together, in order.  Neighbouring blocks of one, two, four and more texts meet: the first
    block is indexed and the second streams over it.  A text that brings no new string takes no further part.
    """
    seen = [np.zeros(max(0, len(text) - length + 1), bool) for text in texts]
    new_group = np.diff(group, prepend=group[:1] - 1) != 0
    shelf_of_group = np.cumsum(new_group) - 1
    block = np.arange(len(texts)) - np.flatnonzero(new_group)[shelf_of_group] if len(texts) else np.zeros(0, np.int64)
    live = np.flatnonzero([len(s) > 0 for s in seen])
    while len(live) and block[live].max() > 0:
        later = block[live] % 2 == 1
        pair = np.unique(shelf_of_group[live] * len(texts) + block[live] // 2, return_inverse=True)[1]
        both = (np.bincount(pair, later) > 0) & (np.bincount(pair, ~later) > 0)
        known, asked = both[pair] & ~later, both[pair] & later
        if asked.any():
            index = RunIndex([texts[i] for i in live[known]], pair[known])
            found, starts = index.match_lengths([texts[i] for i in live[asked]], pair[asked])
            for i, start in zip(live[asked].tolist(), starts.tolist()):
                seen[i] |= found[start:start + len(seen[i])] >= length
        live = live[[not seen[i].all() for i in live.tolist()]]
        block = block // 2
    return seen
