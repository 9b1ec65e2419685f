"""Whitening of embeddings from the exact characteristic polynomial of their scatter matrix.

Vector entries are counted in whole steps, so sums, products and the scatter matrix are integers.
Its characteristic polynomial is found modulo many primes, one small task each, and put together by Chinese
remaindering.  The polynomial gives every eigenvalue to as many digits as wanted and tells equal ones from close
ones; components follow by inverse iteration in long decimals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ordercast.llm.tables import column

LARGEST = 1e12  # entries of more steps count as not finite
BITS = 200      # places of an eigenvalue, counted from the largest one
DIGITS = 80     # of the decimals in which components are solved


@dataclass(frozen=True)
class Whitening:
    """Moments of the distinct vectors and their leading components, largest variance first."""

    n: int
    sums: list[int]           # per dimension, in steps
    variances: np.ndarray     # along each component, in steps squared
    explained: np.ndarray     # share of the total variance
    components: np.ndarray    # one unit vector a row
    identity_error: float     # how far the covariance of the whitened vectors is from the identity


def steps(vector: Column, per_unit: int) -> Column:
    """The vector's entries rounded down to whole steps; null unless all of them are finite numbers."""
    scaled = F.transform(vector, lambda x: x.cast("double") * per_unit)
    fine = F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))  # NaN is above every number
    return F.when(fine, F.transform(scaled, lambda x: F.floor(x)))


def fit_whitening(vectors: DataFrame, count: int) -> Whitening | None:
    """Moments and up to ``count`` components of the distinct vectors in the one column of ``vectors``.

    Vectors are arrays of whole numbers of one length, none null.  Components without any variance are left
    out.  None without vectors.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = _matrix(batch[0])
            if len(x):
                part = _cross_products(np.hstack([np.ones((len(x), 1), np.int64), x]))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(map(Decimal, total[i, j]), pa.decimal128(38, 0))],
                                             names=["i", "j", "part"])

    # The driver gets one number for each pair of dimensions, however many vectors there are.
    parts = vectors.distinct().mapInArrow(products, "i int, j int, part decimal(38,0)")
    cells = parts.groupBy("i", "j").agg(F.sum("part").alias("total")).collect()
    if not cells:
        return None
    size = max(c["j"] for c in cells) + 1
    moments = np.zeros((size, size), object)
    for c in cells:
        moments[c["i"], c["j"]] = moments[c["j"], c["i"]] = int(c["total"])
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)  # n squared times the covariance

    spark = vectors.sparkSession
    total = sum(np.diag(scatter))
    roots = largest_roots(characteristic_polynomial(spark, scatter), total, count) if total else []
    found = _components(spark, scatter, roots)[:count]
    values = [root for root, times in roots for _ in range(times)][:len(found)]
    covariance = np.array(scatter / (n * n), np.float64)
    variances = np.array([float(v / (n * n)) for v in values])
    whitened = found / np.sqrt(variances)[:, None]
    error = float(np.abs(whitened @ covariance @ whitened.T - np.eye(len(found))).max(initial=0))
    return Whitening(n, list(sums), variances, np.array([float(v / total) for v in values]), found, error)


def _matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def _cross_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` exactly, as Python integers."""
    top = max(int(np.abs(x).max()), 1)
    rows = 2 ** 53 // top ** 2  # so many products add up without rounding in double precision
    if rows == 0:
        return x.astype(object).T @ x.astype(object)
    blocks = (x[k:k + rows].astype(np.float64) for k in range(0, len(x), rows))
    return sum((b.T @ b).astype(np.int64).astype(object) for b in blocks)


def primes_below(limit: int, bits: float) -> list[int]:
    """The largest primes below ``limit`` (at most 2**31) whose product has more than ``bits`` bits."""
    sieve = np.ones(math.isqrt(limit) + 1, bool)
    sieve[:2] = False
    for p in range(2, math.isqrt(len(sieve)) + 1):
        if sieve[p]:
            sieve[p * p::p] = False
    small, found = np.flatnonzero(sieve), []
    candidate = limit - 1
    while bits >= 0:
        if (candidate % small[small < candidate]).all():
            found.append(candidate)
            bits -= math.log2(candidate)
        candidate -= 1
    return found


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), highest power first, of a matrix of integers without negative eigenvalues.

    Such a polynomial has alternating signs, and no coefficient exceeds that of (x - trace / size) ** size,
    which tells how many primes determine it.
    """
    size, trace = len(matrix), int(sum(np.diag(matrix)))
    mean = trace // size + 1
    bound = max(math.comb(size, k) * mean ** k for k in range(size + 1))
    primes = primes_below(1 << 31, bound.bit_length() + 1)

    @F.pandas_udf("array<long>")
    def remainders(primes: pd.Series) -> pd.Series:
        return pd.Series([polynomial_modulo(np.array(matrix % p, np.int64), p) for p in primes.tolist()])

    rows = _spread(spark, [(p,) for p in primes], "prime long").select("prime", remainders("prime").alias("r")).collect()
    product = math.prod(primes)
    totals = [0] * (size + 1)
    for row in rows:
        others = product // row["prime"]
        unit = others * pow(others, -1, row["prime"])
        totals = [t + unit * r for t, r in zip(totals, row["r"])]
    return [t % product if k % 2 == 0 else -(-t % product) for k, t in enumerate(totals)]


def polynomial_modulo(a: np.ndarray, p: int) -> np.ndarray:
    """Characteristic polynomial, highest power first, modulo a prime below 2**31, by reduction to Hessenberg form."""
    a, size = a.copy(), len(a)
    for k in range(size - 2):
        rows = np.flatnonzero(a[k + 1:, k])
        if not len(rows):
            continue
        pivot = k + 1 + rows[0]
        a[[k + 1, pivot]] = a[[pivot, k + 1]]
        a[:, [k + 1, pivot]] = a[:, [pivot, k + 1]]
        factors = a[k + 2:, k] * pow(int(a[k + 1, k]), -1, p) % p
        a[k + 2:] = (a[k + 2:] - factors[:, None] * a[k + 1] % p) % p
        a[:, k + 1] = (a[:, k + 1] + (a[:, k + 2:] * factors % p).sum(1)) % p
    found = np.zeros((size + 1, size + 1), np.int64)  # row k: the polynomial of the leading k rows, lowest power first
    found[0, 0] = 1
    for k in range(size):
        below, weights = 1, np.zeros(k + 1, np.int64)
        for i in range(k, -1, -1):
            weights[i] = int(a[i, k]) * below % p
            below = below * int(a[i, i - 1]) % p
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[:k + 1] % p).sum(0)) % p
    return found[size, ::-1]


def largest_roots(polynomial: list[int], limit: int, count: int) -> list[tuple[Decimal, int]]:
    """The largest positive roots, falling, with how often each occurs, until there are ``count``.

    All roots must be real and at most ``limit``.  Then the sign changes among the coefficients of p(x + a)
    are exactly the number of roots above ``a``, so intervals are halved until each holds one root, which the
    polynomial's sign pins down.  Roots that differ by less than 2**-BITS of ``limit`` count as equal.
    """
    shift = max(BITS - limit.bit_length(), 0)
    scaled = [c << shift * k for k, c in enumerate(polynomial)]  # its roots are 2**shift times larger
    found: list[tuple[Decimal, int]] = []
    above_zero, top = _roots_above(scaled, 0), limit << shift
    open_intervals = [(0, top, above_zero, 0)]  # low, high, and the roots above each
    with localcontext(prec=DIGITS):
        while open_intervals and sum(times for _, times in found) < count:
            low, high, above_low, above_high = open_intervals.pop()
            inside = above_low - above_high
            if inside == 1:
                low, high = _narrow(scaled, low, high, above_high), None
            elif inside and high - low > 1:
                middle = (low + high) // 2
                above = _roots_above(scaled, middle)
                open_intervals += [(low, middle, above_low, above), (middle, high, above, above_high)]
                continue
            if inside:
                found.append((Decimal(low if high is None else high) / (1 << shift), inside))
    return found


def _roots_above(polynomial: list[int], a: int) -> int:
    shifted = list(polynomial)
    for end in range(len(shifted), 1, -1) if a else ():
        for k in range(1, end):
            shifted[k] += a * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def _narrow(polynomial: list[int], low: int, high: int, above_high: int) -> int:
    """The one root between ``low`` and ``high``, rounded up."""
    while high - low > 1:
        middle, value = (low + high) // 2, 0
        for c in polynomial:
            value = value * middle + c
        if value == 0:
            return middle
        if (value > 0) == (above_high % 2 == 0):
            high = middle
        else:
            low = middle
    return high


def _components(spark: SparkSession, matrix: np.ndarray, roots: list[tuple[Decimal, int]]) -> np.ndarray:
    """Unit eigenvectors for each root, as many as it occurs, one a row and in order."""
    @F.pandas_udf("array<array<double>>")
    def solved(roots: pd.Series, times: pd.Series) -> pd.Series:
        return pd.Series([null_space(matrix, Decimal(r), n) for r, n in zip(roots, times)])

    if not roots:
        return np.zeros((0, len(matrix)))
    rows = _spread(spark, [(k, str(r), n) for k, (r, n) in enumerate(roots)], "k int, root string, times int")
    found = {r["k"]: r["vectors"] for r in rows.select("k", solved("root", "times").alias("vectors")).collect()}
    return np.array([v for k in range(len(roots)) for v in found[k]])


def null_space(matrix: np.ndarray, root: Decimal, times: int) -> list[list[float]]:
    """``times`` orthogonal unit vectors that ``matrix - root`` maps to zero, by inverse iteration in long decimals."""
    with localcontext(prec=DIGITS):
        size = len(matrix)
        a = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
        tiny = sum(abs(np.diag(a))) * Decimal(10) ** (5 - DIGITS)
        a[np.diag_indices(size)] -= root
        order = np.arange(size)
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
            if abs(a[k, k]) < tiny:
                a[k, k] = tiny
            a[k + 1:, k] /= a[k, k]
            a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
        random = np.random.default_rng(0)
        found: list[np.ndarray] = []
        for _ in range(times):
            v = np.array([Decimal(int(x)) for x in random.integers(1, 1000, size)], object)
            for _ in range(3):
                v = v[order]
                for k in range(size):
                    v[k] -= a[k, :k] @ v[:k] if k else 0
                for k in range(size - 1, -1, -1):
                    v[k] = (v[k] - (a[k, k + 1:] @ v[k + 1:] if k + 1 < size else 0)) / a[k, k]
                v /= max(abs(v))
                for other in found:
                    v = v - other * (other @ v)
                v /= (v @ v).sqrt()
            found.append(v)
        return [[float(x) for x in v] for v in found]


def _spread(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of costly rows over as many tasks as can run at once."""
    return spark.createDataFrame(rows, schema).repartition(min(len(rows), spark.sparkContext.defaultParallelism))


def whiten(docs: DataFrame, count: int = 16, per_unit: int = 64, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector in terms of the leading components of all distinct vectors, scaled to variance 1.

    Entries are rounded down to steps of 1 / ``per_unit``.  Rows are left out if their vector is null, holds an
    entry that is null, not finite or of ``LARGEST`` steps and more, or has another length than most
    vectors (the longer one if two lengths are equally frequent).  Repeated vectors count once in the fit.

    Returns ``id_col``, ``n`` (distinct vectors), ``deviation`` (the squared distance of n times the vector from the
    sum of all, in steps; decimal(38,0), null beyond that), ``whitened`` (array, one number for each component),
    ``explained`` (the share of the variance that each component has) and ``identity_error``.  There are fewer
    than ``count`` components if the vectors vary in fewer directions, and none if all are equal.
    """
    rows = docs.select(column(docs, id_col).alias("id"), steps(column(docs, vector_col), per_unit).alias("x")).where("x is not null and size(x) > 0")
    usual = rows.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    rows = rows.where(F.size("x") == (usual["size"] if usual else 0))
    fit = fit_whitening(rows.select("x"), count) if usual else None
    out = "deviation decimal(38,0), whitened array<double>"
    if fit is None:
        empty = rows.where("false").select("id", F.lit(0).cast("long").alias("n"), F.lit(None).cast("decimal(38,0)").alias("deviation"),
                                           F.array().cast("array<double>").alias("whitened"), F.array().cast("array<double>").alias("explained"),
                                           F.lit(0.0).alias("identity_error"))
        return empty.withColumnRenamed("id", id_col)
    projection = fit.components / np.sqrt(fit.variances)[:, None]

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean = np.array([s / fit.n for s in fit.sums])
        for batch in batches:
            x = _matrix(batch[1])
            if len(x):
                values = (x - mean) @ projection.T
                flat = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]) if values.size else pa.array([[]] * len(x))
                yield pa.RecordBatch.from_arrays([batch[0], pa.array(_deviations(x, fit.n, fit.sums), pa.decimal128(38, 0)),
                                                  flat.cast(pa.list_(pa.float64()))], names=["id", "deviation", "whitened"])

    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(projected, f"id {id_type}, {out}")
    explained = F.array(*[F.lit(float(e)) for e in fit.explained]).cast("array<double>")
    return found.select(F.col("id").alias(id_col), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                        explained.alias("explained"), F.lit(fit.identity_error).alias("identity_error"))


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[Decimal | None]:
    """Exact squared distances of ``n * x`` from ``sums``."""
    reach = n * int(np.abs(x).max()) + max(map(abs, sums))
    small = reach ** 2 * x.shape[1] < 2 ** 63
    away = n * x - np.array(sums, np.int64) if small else n * x.astype(object) - np.array(sums, object)
    return [Decimal(d) if abs(d) < 10 ** 38 else None for d in (away * away).sum(1).tolist()]
