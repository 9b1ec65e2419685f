"""Near-duplicate embeddings by cross-polytope hashing.

A vector is turned by pseudo-random rotations (signs and a fast Hadamard transform, three
times) and hashed to the coordinate axis nearest to it, sign included.  Three such axes make a
bucket; besides its own bucket each vector also looks into the next likely ones.  Vectors
that meet in a bucket are compared by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ordercast.llm.components import components
from ordercast.llm.tables import column, stored

TABLES = 6  # independent hash tables
AXES = 3  # nearest axes that make a bucket
PROBES = 4  # buckets per table: a vector's own, then the next likely ones
BLOCK = 512  # vectors of one bucket that one comparison takes from either side


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, size = x.shape
    step = 1
    while step < size:
        pairs = x.reshape(n, size // (2 * step), 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        step *= 2
    return x


def buckets(vectors: np.ndarray, seed: int = 7) -> np.ndarray:
    """The ``TABLES * PROBES`` buckets of each row, those of one table side by side, its own first."""
    n, dim = vectors.shape
    size = max(2, 1 << (dim - 1).bit_length())
    padded = np.zeros((n, size))
    padded[:, :dim] = vectors
    random = np.random.default_rng(seed)
    out = np.empty((n, TABLES, PROBES), np.int64)
    rows = np.arange(n)
    weights = (2 * size) ** np.arange(AXES)
    switched = np.arange(2 ** AXES)[:, None] >> np.arange(AXES) & 1  # every choice of axes that take the second nearest
    for table in range(TABLES):
        axes, gaps = np.empty((2, n, AXES), np.int64), np.empty((n, AXES))
        for k in range(AXES):
            x = padded
            for _ in range(3):
                x = hadamard(x * random.choice([-1.0, 1.0], size)) / np.sqrt(size)
            length = np.abs(x)
            best = length.argmax(axis=1)
            gaps[:, k] = length[rows, best]
            length[rows, best] = -1
            second = length.argmax(axis=1)
            gaps[:, k] -= length[rows, second]
            axes[:, :, k] = [2 * i + (x[rows, i] < 0) for i in (best, second)]
        # The smaller the gaps to the second nearest axes, the likelier a near vector has those.
        likely = np.argsort(gaps ** 2 @ switched.T, axis=1, kind="stable")[:, :PROBES]
        for probe in range(PROBES):
            out[:, table, probe] = np.where(switched[likely[:, probe]], axes[1], axes[0]) @ weights
    return out.reshape(n, -1)


def linked(ids: np.ndarray, x: np.ndarray, parts: np.ndarray, own: np.ndarray, table: int, bucket: int,
           threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of one comparison with a cosine of at least ``threshold``, as two index arrays.

    Vectors may meet in several buckets.  A pair belongs to the first table where one's own
    bucket is among the other's, and there to the smallest such bucket; anywhere else it is left out.
    """
    i, j = np.nonzero(np.triu(x @ x.T >= threshold, 1))
    if parts.min() != parts.max():  # pairs within a part are compared elsewhere
        keep = parts[i] != parts[j]
        i, j = i[keep], j[keep]
    a, b = own[i].reshape(-1, TABLES, PROBES), own[j].reshape(-1, TABLES, PROBES)
    none = np.iinfo(np.int64).max
    meets = np.minimum(np.where((a[:, :, :1] == b).any(axis=2), a[:, :, 0], none),
                       np.where((b[:, :, :1] == a).any(axis=2), b[:, :, 0], none))
    keep = ((meets[:, :table] == none).all(axis=1)) & (meets[:, table] == bucket)
    return i[keep], j[keep]


def _smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows, sorted by id, the first row reachable over the pairs."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        if (new == root).all():
            return root
        root = new


def similar_embeddings(vectors: DataFrame, threshold: float = 0.98, id_col: str = "vec_id",
                       vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Near-duplicate vectors among those with the same label.

    Returns one row per id: ``id_col``, ``n_links`` (other vectors with a cosine of at least
    ``threshold``), ``component_id`` (smallest id reachable over such links) and ``kept``
    (whether that is its own id).  Vectors that are null, zero or hold null or non-finite
    components, and those without a label, link with nothing.  Rows without an id are left
    out; rows that repeat an id count once.

    Equal vectors are compared once, as a class.  A bucket with many different vectors is
    dealt out in blocks, and each pair of blocks is compared by one task as a matrix product
    that gives counts, not pairs.  Hashing may miss a link: with the default tables the chance
    for a cosine of 0.98 is well under one in a hundred.
    """
    rows = vectors.select(column(vectors, id_col).alias("id"), column(vectors, label_col).alias("label"),
                          column(vectors, vector_col).cast("array<double>").alias("vector"))
    rows = rows.where("id is not null").dropDuplicates(["id"])
    usable = ("label is not null and size(vector) > 0 and exists(vector, v -> v != 0) and "
              "forall(vector, v -> v is not null and not isnan(v) and abs(v) < double('infinity'))")
    same = F.when(F.coalesce(F.expr(usable), F.lit(False)), F.struct(
        F.xxhash64("label", "vector").alias("a"), F.xxhash64(F.lit(1), "label", "vector").alias("b")))
    rows = stored(rows.select("id", "label", "vector", same.alias("same")), "vectors")
    classes = (rows.where("same is not null").groupBy("same")
               .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("label").alias("label"),
                    F.first("vector").alias("vector")))
    classes = stored(classes.select("*", _bucket_column("vector").alias("buckets")), "vector-classes")

    found = stored(_compared(_comparisons(classes), threshold), "vector-links")
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.where("id != linked").select("id", "linked"))
    result = (classes.select("same", "id", "copies").join(links, "id", "left")
              .join(groups, F.col("id") == groups["node"], "left")
              .select("same", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    out = rows.select("id", "same").join(result, "same", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (component == F.col("id")).alias("kept"))


def _bucket_column(name: str):
    @F.pandas_udf("array<long>")
    def hashed(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        sizes = vectors.map(len)
        for size in sizes.unique():
            at = np.flatnonzero(sizes == size)
            x = np.stack(vectors.iloc[at].to_list())
            for k, row in zip(at, buckets(_unit(x))):
                out.iat[k] = row
        return out

    return hashed(name)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _comparisons(classes: DataFrame) -> DataFrame:
    """One row for each vector in each comparison it takes part in.

    Buckets are first counted by id alone, so that vectors travel only to buckets where they
    meet another; a bucket of ``n`` vectors has ``n / BLOCK`` parts, and each pair of parts is a comparison.
    """
    slots = classes.select("id", "label", F.size("vector").alias("dim"), F.posexplode("buckets").alias("slot", "bucket")).select(
        "id", "label", "dim", F.expr(f"slot div {PROBES}").cast("int").alias("table"), "bucket",
        (F.col("slot") % PROBES == 0).alias("own"))
    place = ["label", "dim", "table", "bucket"]
    shared = (slots.groupBy(*place).agg(F.count("*").alias("n"), F.max("own").alias("has_own")).where("n > 1 and has_own")
              .withColumn("n_parts", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n", "has_own"))
    part = F.pmod(F.xxhash64("id"), F.col("n_parts")).cast("int")
    dealt = slots.join(shared, place).withColumn("part", part).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
    dealt = dealt.select("id", "table", "bucket", "part", F.xxhash64(*place, F.least("part", "other"),
                                                                     F.greatest("part", "other")).alias("comparison"))
    return dealt.join(classes.select("id", "copies", "vector", "buckets"), "id")


def _compared(comparisons: DataFrame, threshold: float) -> DataFrame:
    """For each comparison and vector: how many vectors it links with, and the smallest one it reaches."""
    def compare(group: pa.Table) -> pa.Table | None:
        group = group.sort_by("id")
        ids, copies, parts = (group[c].to_numpy() for c in ("id", "copies", "part"))
        x, own = (np.stack(group[c].to_numpy()) for c in ("vector", "buckets"))
        i, j = linked(ids, _unit(x), parts, own, group["table"][0].as_py(), group["bucket"][0].as_py(), threshold)
        if not len(i):
            return None
        n_links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        some = n_links > 0
        return pa.table({"id": ids[some], "linked": ids[_smallest_linked(len(ids), i, j)][some],
                         "n_links": n_links[some].astype(np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches, "comparison"):
            if group.num_rows > 1 and (out := compare(group)) is not None:
                yield from out.to_batches()

    return (comparisons.repartition("comparison").sortWithinPartitions("comparison")
            .mapInArrow(run, "id long, linked long, n_links long"))


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of the consecutive rows that share a value of ``key``, across batches."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if rest and rest[-1][key][0] != batch[key][start]:
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(start, end - start))
    if rest:
        yield pa.Table.from_batches(rest)
