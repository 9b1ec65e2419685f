"""Byte strings of a fixed length that occur again anywhere in the corpus.

Every string has an anchor, a short substring chosen by content alone, so equal strings have
equal anchors at the same place.  Documents send only their anchors through the cluster.  Where
an anchor occurs again with the same surroundings, everything around it is a repeat.  Where the
surroundings differ, as at the ends of a copied passage, the first text of each kind is
fetched.  These short texts are much alike, so a run-compressed index of the earlier ones stays small;
the later ones stream over it, and their long matches are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ordercast.llm.run_index import strings_seen_before
from ordercast.llm.tables import column, stored

GRAM = 40  # bytes of an anchor
PART = 20_000  # texts around one anchor that one comparison takes from either side
TOGETHER = 4 << 20  # bytes of surroundings compared at a time
BLOCK = 1 << 20  # bytes of a text worked on at a time
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(11).integers(1, 2**63, 256).astype(np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class Digests:
    """64-bit digests of any substrings of a block of bytes, from sums of weighted bytes."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        self.inverse = _powers(pow(BASE, -1, 2**64), BLOCK + 4096)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_byte_values()[data] * _powers(BASE, BLOCK + 4096)[:n - 1], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """Digests of all substrings of ``length`` bytes, by their start."""
        x = self.sums[length:] - self.sums[:-length]
        return _mixed(x * self.inverse[:len(x)])

    def some(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of a block of at least ``length`` bytes.

    Every string of ``length`` bytes has one: its ``GRAM`` bytes with the smallest digest, the first on a tie.
    Equal strings so have equal anchors at the same place.  Returns for each run of strings with one anchor the
    anchor's digest, the first string's start, the number of strings, and a digest of all bytes they cover.
    """
    digests = Digests(data)
    grams = digests.every(GRAM)
    low = (grams & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(grams), dtype=np.uint64)
    window, done = length - GRAM + 1, 1
    while done < window:
        step = min(done, window - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    at = (low & np.uint64(0xFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.diff(at, prepend=-1))
    n = np.diff(starts, append=len(at))
    return grams[at[starts]], starts, n, digests.some(starts, starts + n - 1 + length)


def later_strings(texts: list[bytes], group: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """Runs of strings of ``length`` bytes that an earlier text of the same group has too.

    Yields the text's number, the start of the first string and the end of the last.
    """
    for i, seen in enumerate(strings_seen_before(texts, group, length)):
        edges = np.flatnonzero(np.diff(seen, prepend=False, append=False))
        for start, end in edges.reshape(-1, 2).tolist():
            yield i, start, end + length - 1


def repeated_strings(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Stretches of each text covered by strings of ``length`` bytes that also start earlier.

    Earlier means in a text with a smaller id, or before in the same text; strings may overlap and never
    cross texts.  Returns ``id``, ``start`` and ``end`` (offsets in the UTF-8 bytes); stretches of one text may
    overlap.  Texts that are null, shorter than ``length`` or without an id have none.  ``length`` is at least 41.
    """
    if length <= GRAM:
        raise ValueError(f"length must be over {GRAM}")
    source = docs.select(column(docs, id_col).cast("long").alias("id"), column(docs, text_col).cast("binary").alias("data"))
    source = source.where(f"id is not null and octet_length(data) >= {length}")

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for doc, text in zip(batch[0].to_pylist(), batch[1]):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for block in range(0, len(data) - length + 1, BLOCK):
                    digest, start, n, whole = anchors(data[block:block + BLOCK + length - 1], length)
                    parts.append((digest.view(np.int64), whole.view(np.int64), np.full(len(n), doc), start + block, n))
                if len(parts) >= 5000:
                    yield _anchor_rows(parts)
                    parts = []
            if parts:
                yield _anchor_rows(parts)

    found = source.mapInArrow(anchored, "anchor long, whole long, id long, start int, n int")
    shared = found.groupBy("anchor").agg(F.count("*").alias("times"), (F.min("whole") != F.max("whole")).alias("mixed")).where("times > 1")
    shared = stored(shared.select("anchor", "mixed"), "shared-anchors")  # apart, so that Spark can split the join where one anchor is everywhere
    found = stored(found.join(shared, "anchor"), "anchors")
    place = F.struct("id", "start")
    first = found.groupBy("anchor", "whole").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.max("mixed").alias("mixed"), F.min("n").alias("n"))
    first = stored(first.where("mixed or first != last"), "first-anchors")
    whole = (found.join(first.where("first != last").select("anchor", "whole", "first"), ["anchor", "whole"]).where(place > F.col("first"))
             .select("id", "start", (F.col("start") + F.col("n") + (length - 1)).alias("end")))
    return whole.union(_partly(source, first.where("mixed").select("anchor", "first.*", "n"), length))


def _anchor_rows(parts: list[tuple]) -> pa.RecordBatch:
    columns = [np.concatenate(x) for x in zip(*parts)]
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(x).cast(t) for x, t in zip(columns, types)], names=["anchor", "whole", "id", "start", "n"])


def _partly(source: DataFrame, first: DataFrame, length: int) -> DataFrame:
    """Strings that surroundings of one anchor share although they differ as a whole."""
    wanted = first.groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("wanted"))
    texts = source.join(wanted, "id").select("id", "data", F.explode("wanted").alias("x")).select(
        "id", "x.anchor", "x.start", F.expr(f"substring(data, x.start + 1, x.n + {length - 1})").alias("text"))
    texts = stored(texts, "surroundings")
    parts = texts.groupBy("anchor").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id", "start"), F.col("parts")).cast("int")
    dealt = texts.join(parts, "anchor").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select(F.xxhash64("anchor", F.least("part", "other"), F.greatest("part", "other")).alias("comparison"), "id", "start", "text")

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches, "comparison"):
            rows = rows.drop_duplicates(["comparison", "id", "start"]).sort_values(["comparison", "id", "start"])
            found = later_strings(rows["text"].to_list(), rows["comparison"].to_numpy(), length)
            runs = pd.DataFrame(found, columns=["row", "start", "end"], dtype="int64")
            base = rows["start"].to_numpy()[runs["row"]]
            yield pd.DataFrame({"id": rows["id"].to_numpy()[runs["row"]], "start": runs["start"] + base, "end": runs["end"] + base})

    return dealt.repartition("comparison").sortWithinPartitions("comparison").mapInPandas(compared, "id long, start int, end int")


def _whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``key``, about ``TOGETHER`` bytes of text at a time, no group ever split."""
    kept: list[pd.DataFrame] = []
    size = 0
    for batch in batches:
        if not len(batch):
            continue
        kept.append(batch)
        size += int(batch["text"].map(len).sum())
        if size >= TOGETHER:
            rows = pd.concat(kept)
            open_group = rows[key] == rows[key].iloc[-1]
            if not open_group.all():
                yield rows[~open_group]
                rows = rows[open_group]
            kept, size = [rows], int(rows["text"].map(len).sum())
    if kept:
        yield pd.concat(kept)


def drop_repeated_strings(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of each text without the stretches of ``repeated_strings``.

    Returns one row per input row: ``id_col``, ``n_bytes``, ``spans`` (removed stretches in order, with ``start`` and
    ``end`` in bytes, none touching another) and ``kept`` (binary: the remaining bytes; a cut may
    split a character).  A null text counts as empty.
    """
    found = repeated_strings(docs, length, id_col, text_col).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("found"))
    source = docs.select(column(docs, id_col).alias("own_id"), F.coalesce(column(docs, text_col).cast("binary"), F.lit(b"")).alias("data"))

    @F.pandas_udf("array<struct<start: int, end: int>>")
    def merged(found: pd.Series) -> pd.Series:
        return found.map(_merged)

    joined = source.join(found.select("id", merged("found").alias("spans")), F.col("own_id") == F.col("id"), "left")

    @F.pandas_udf("binary")
    def cut(data: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if s is None else _without(d, s) for d, s in zip(data, spans)], dtype=object)

    touched = F.when(F.col("spans").isNotNull(), F.col("data"))  # other texts do not pass through Python
    return joined.select(F.col("own_id").alias(id_col), F.octet_length("data").cast("long").alias("n_bytes"),
                         F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>")).alias("spans"),
                         F.coalesce(cut(touched, F.col("spans")), F.col("data")).alias("kept"))


def _merged(spans) -> list[dict]:
    out: list[dict] = []
    for span in spans:
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append({"start": span["start"], "end": span["end"]})
    return out


def _without(data: bytes, spans) -> bytes:
    kept, at = [], 0
    for span in spans:
        kept.append(data[at:span["start"]])
        at = span["end"]
    return b"".join(kept) + data[at:]
