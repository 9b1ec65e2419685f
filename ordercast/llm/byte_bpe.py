"""Byte-level BPE: texts to token ids and back, by the tokenizers library over Arrow batches."""

from __future__ import annotations

import base64
import json
import re
import struct
from codecs import charmap_decode
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

# How GPT-2 style vocabularies split a text before merging.
GPT2_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

GAP = re.compile(r"(?<=\S)(?= \S)")
MARKS = ".,;:!?"  # one of these after letters is a match of its own
REMEMBERED = 300_000  # words whose ids a task keeps
LONGEST = 40  # characters of such a word: text without spaces is one long word that hardly comes again


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the characters from 256 on, in order.
    """
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


def model_from_ranks(ranks: str) -> str:
    """The BPE model (JSON, as in a tokenizers file) that merges by the ranks of a .tiktoken file.

    Such a file lists tokens with their ranks, not the pairs that make them.  Every split of a
    token into two other tokens is a possible merge, tried in order of the token's rank.
    """
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    shown = byte_characters()

    def name(token: bytes) -> str:
        return "".join(shown[b] for b in token)

    merges = [[name(token[:k]), name(token[k:])] for token in sorted(tokens, key=tokens.get)
              for k in range(1, len(token)) if token[:k] in tokens and token[k:] in tokens]
    return json.dumps({"vocab": {name(token): rank for token, rank in tokens.items()}, "merges": merges})


def model_from_tokenizer(definition: str) -> str:
    """The BPE model of a byte-level tokenizers file (JSON)."""
    return json.dumps(json.loads(definition)["model"])


class WordIds(dict):
    """Ids of words as little-endian unsigned 32-bit numbers, worked out when first asked for.

    A key is a word that follows a space, a line feed and the word after it, or a space and a
    word that follows none.  A word with a mark at its end is put together from the two, so that
    only the word is worked out and remembered.
    """

    def __init__(self, model: str, pattern: str):
        import regex
        from tokenizers.models import BPE

        parts = json.loads(model)
        self.tokenize = BPE(parts["vocab"], [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parts["merges"]],
                            ignore_merges=True).tokenize
        self.split = regex.compile(pattern).findall
        self.shown = "".join(byte_characters())
        self.marks = {mark: self.encode([mark]) for mark in MARKS}

    def encode(self, matches: list[str]) -> bytes:
        """The ids of matches of the split pattern, each merged by itself."""
        ids = [token.id for match in matches
               for token in self.tokenize(charmap_decode(match.encode("utf-8", "replace"), "strict", self.shown)[0])]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, key: str) -> bytes:
        if key[-1] in self.marks and key[:-1].isalpha():
            return self[key[:-1]] + self.marks[key[-1]]
        text = key if key[0] == "\n" else key[1:] if key[0] == " " else " " + key
        found = self.encode([text] if key.isalpha() else self.split(text))
        if len(key) <= LONGEST:
            self[key] = found
        return found


class ByteBpe:
    """Encodes texts word by word and remembers the ids of words already seen.

    A space between two characters that are not white space always starts a new match of the
    split pattern, so the words around it can be encoded apart.
    """

    def __init__(self, model: str, pattern: str = GPT2_PATTERN):
        self.model, self.pattern = model, pattern
        value = {c: b for b, c in enumerate(byte_characters())}
        vocab = json.loads(model)["vocab"]
        self.bytes = [b""] * (1 + max(vocab.values()))
        for token, i in vocab.items():
            self.bytes[i] = bytes(value[c] for c in token)

    @cached_property
    def words(self) -> WordIds:
        """Made when a text is first encoded: a worker that only decodes needs no merges."""
        return WordIds(self.model, self.pattern)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers; none for null."""
        if not text:
            return b""
        plain = text.replace("\n", " \n")
        if "  " in plain or "\n " in plain or plain[0] == " " or plain[-1] in " \n" or not text.replace("\n", "").isprintable():
            first, *rest = GAP.split(text)
            keys = [" " + first, *(word[1:] for word in rest)]
        else:  # each space or line feed stands between two words
            keys = plain.split(" ")
            keys[0] = " " + keys[0]
        out = b"".join(map(self.words.__getitem__, keys))
        if len(self.words) > REMEMBERED:
            self.words.clear()
        return out

    def decode(self, ids) -> bytes:
        """The bytes of a list of ids.  Tokens may split a character, so bytes are joined before anything reads them as text."""
        return b"".join(map(self.bytes.__getitem__, ids))

    def offsets(self, text: str, ids) -> np.ndarray:
        """Where each token starts, in characters; a token that begins inside a character starts at that character."""
        lengths = np.fromiter((len(self.bytes[i]) for i in ids), np.int64, len(ids))
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(text.encode("utf-8"), np.uint8)
        return (np.cumsum((data & 0xC0) != 0x80) - 1)[starts]


@lru_cache(maxsize=2)
def byte_bpe(model: str) -> ByteBpe:
    """One encoder for each model and Python worker."""
    return ByteBpe(model)


def read_text(path: str) -> str:
    """A vocabulary file, read on the driver; its content travels to the tasks with the code."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column, model: str) -> Column:
    """The token ids of each text (array of int; empty for a null or empty text).

    Spark repeats a deterministic function for each column that is made from its result.  This one is
    declared nondeterministic, although it is not, so that each text is encoded once.
    """
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        bpe = byte_bpe(model)
        found, ends = bytearray(), [0]
        for text in texts:
            found += bpe.encode(text.as_py())
            ends.append(len(found) // 4)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(found, "<i4")))

    return ids.asNondeterministic()(text)


def decode(ids: Column, model: str) -> Column:
    """The bytes that each array of ids stands for (binary; null for null)."""
    @F.arrow_udf("binary")
    def data(arrays: pa.Array) -> pa.Array:
        bpe = byte_bpe(model)
        found, ends = bytearray(), [0]
        for x in _lists(arrays):
            found += bpe.decode(x or ())
            ends.append(len(found))
        valid = arrays.is_valid().buffers()[1]
        return pa.Array.from_buffers(pa.binary(), len(arrays), [valid, pa.array(ends, pa.int32()).buffers()[1], pa.py_buffer(found)])

    return data(ids)


def token_starts(text: Column, ids: Column, model: str) -> Column:
    """The character at which each token of a text starts (array of int; null where either is null)."""
    @F.arrow_udf("array<int>")
    def starts(texts: pa.Array, arrays: pa.Array) -> pa.Array:
        bpe = byte_bpe(model)
        return pa.array([None if t is None or x is None else bpe.offsets(t, x).tolist()
                         for t, x in zip(texts.to_pylist(), _lists(arrays))], pa.list_(pa.int32()))

    return starts(text, ids)


def _lists(arrays: pa.Array):
    for x in arrays:
        yield x.values.to_numpy().tolist() if x.is_valid else None
