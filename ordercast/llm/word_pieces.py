"""Token counts by greedy longest match, in one pass over each word and without building the pieces.

The vocabulary is a trie with failure links.  When no longer match is possible at a node, its
link leads to the node for what remains after the pieces that end there have been taken, and the node
stores how many pieces those are.  So each character is read once, however long the pieces are.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ordercast.llm.tables import column

LONGEST = 40  # characters of a remembered word: text without spaces is one long word that hardly comes again
REMEMBERED = 400_000  # words whose counts a task keeps
LETTERS = 0x110000


class PieceCounter:
    """Counts the pieces of words over a vocabulary.

    ``first`` holds pieces that may start a word, ``inner`` those that may follow.  The longest
    piece wins at each place.  A word that cannot be covered in this way counts 0.
    """

    def __init__(self, first: Iterable[str], inner: Iterable[str]):
        self.next: dict[int, int] = {}  # node * LETTERS + character -> node
        self.link = [-1, -1]  # node 0 starts a word, node 1 stands after a piece
        self.popped = [0, 0]
        ends = {self._add(0, piece) for piece in first if piece} | {self._add(1, piece) for piece in inner if piece}
        below: dict[int, list[tuple[int, int]]] = {}
        for key, node in self.next.items():
            below.setdefault(key // LETTERS, []).append((key % LETTERS, node))
        queue = deque([0, 1])
        while queue:
            parent = queue.popleft()
            for letter, node in below.get(parent, ()):
                if node in ends:
                    self.link[node], self.popped[node] = 1, 1
                else:
                    at, n = self.link[parent], self.popped[parent]
                    while at >= 0 and at * LETTERS + letter not in self.next:
                        n += self.popped[at]
                        at = self.link[at]
                    if at >= 0:
                        self.link[node], self.popped[node] = self.next[at * LETTERS + letter], n
                queue.append(node)
        self.known: dict[str, int] = {}

    def _add(self, node: int, piece: str) -> int:
        for letter in piece:
            key = node * LETTERS + ord(letter)
            if key not in self.next:
                self.next[key] = len(self.link)
                self.link.append(-1)
                self.popped.append(0)
            node = self.next[key]
        return node

    def count(self, word: str) -> int:
        after, link, popped = self.next, self.link, self.popped
        node = n = 0
        for letter in map(ord, word):
            while (found := after.get(node * LETTERS + letter)) is None:
                n += popped[node]
                node = link[node]
                if node < 0:
                    return 0
            node = found
        while node != 1:
            n += popped[node]
            node = link[node]
            if node < 0:
                return 0
        return n

    def totals(self, text: str | None) -> tuple[int, int, int]:
        """Words, pieces and unknown words of a text; an unknown word is one piece."""
        words = (text or "").split()
        known = self.known
        counts = list(map(known.get, words))
        if None in counts:
            for k, n in enumerate(counts):
                if n is None:
                    counts[k] = self.count(words[k])
                    if len(words[k]) <= LONGEST:
                        known[words[k]] = counts[k]
            if len(known) > REMEMBERED:
                known.clear()
        unknown = counts.count(0)
        return len(words), sum(counts) + unknown, unknown


def read_pieces(path: str) -> tuple[list[str], list[str]]:
    """Pieces that start a word and pieces that follow, from a sentencepiece model file.

    The model marks the start of a word with U+2581.  Control, unknown and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    normal = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [x[1:] for x in normal if x[0] == "▁"], [x for x in normal if x[0] != "▁"]


def count_word_pieces(docs: DataFrame, first: Iterable[str], inner: Iterable[str], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """How many tokens a greedy word-piece tokenizer makes of each text.

    Words stand between white space.  Returns one row per input row: ``id_col``, ``n_words``,
    ``n_tokens`` and ``n_unknown`` (words the vocabulary cannot cover, one token each).  Null,
    empty and blank texts have no words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(first, inner))  # as large as the vocabulary

    @F.pandas_udf("n_words long, n_tokens long, n_unknown long")
    def totals(texts: pd.Series) -> pd.DataFrame:
        count = shared.value.totals
        return pd.DataFrame([count(t) for t in texts], columns=["n_words", "n_tokens", "n_unknown"], dtype="int64")

    found = docs.select(column(docs, id_col).alias("id"), totals(column(docs, text_col)).alias("counts"))
    return found.select(F.col("id").alias(id_col), "counts.*")
