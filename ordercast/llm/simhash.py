"""Near-duplicate documents by SimHash fingerprints and Hamming balls.

Two fingerprints that differ in at most ``2 h`` bits have a common point within ``h`` bits of
both.  So every distinct fingerprint sends itself to all points of its ball of radius ``h``,
and fingerprints that meet at a point are within ``2 h`` bits of each other.  A point can
receive only as many distinct fingerprints as a ball holds (65 for ``h = 1``), whatever the
number of copies, so no group is ever large.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from ordercast.llm.components import components
from ordercast.llm.tables import column, stored

CHUNK = 1 << 15


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    Words are runs without ASCII white space, with A to Z in lower case.  Shingles count as
    often as they occur.  Fewer words than a shingle form one; a text without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(42))
    ones = np.zeros(64, np.int64)
    while (part := np.fromiter(islice(hashes, CHUNK), np.uint64)).size:
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def ball(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits set, as signed integers."""
    masks = [sum(1 << b for b in bits) for k in range(radius + 1) for bits in combinations(range(64), k)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def simhash_groups(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Each document's fingerprint and near-duplicate group.

    Returns ``id_col``, ``fingerprint`` (long) and ``component_id``: the smallest id reachable
    over links between fingerprints that differ in at most ``max_distance`` bits (an even
    number).  Null texts and texts without words have fingerprint 0 and are linked like any
    other.  Repeated rows give repeated rows; a null id never names a group unless the group has no other.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be even: points half-way between two fingerprints are compared")

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    marked = stored(docs.select(column(docs, id_col).alias("id"), fingerprints(column(docs, text_col)).alias("fingerprint")),
                    "fingerprints")
    classes = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = components(_links(classes.select("fingerprint"), max_distance))
    named = classes.join(groups, classes["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    named = stored(named, "fingerprint-groups")
    first = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(first, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def _links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links that connect all distinct fingerprints within ``max_distance`` bits.

    All fingerprints that meet at a point are linked with each other, so linking each with the
    smallest one there connects them all.
    """
    masks = F.explode(F.array(*map(F.lit, ball(max_distance // 2))).cast("array<long>"))
    points = fingerprints.select("fingerprint", masks.alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("point"))
    met = points.withColumn("lowest", F.min("fingerprint").over(Window.partitionBy("point")))
    return (met.where("fingerprint != lowest").select("fingerprint", "lowest").distinct()
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("lowest"))) <= max_distance))


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_distance: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with only the first document (smallest id) of each near-duplicate group; rows without an id stay."""
    groups = simhash_groups(docs, shingle, max_distance, id_col, text_col)
    later = groups.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("later_id")).distinct()
    return docs.join(later, column(docs, id_col) == later["later_id"], "left_anti")
