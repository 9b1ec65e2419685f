"""Text quality learned from preferences: of two texts, which one would a reader rather keep?"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import add, eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, functions as F

from ordercast.llm.tables import column, stored

ACCEPTED = 0.7  # the score that a text must reach
RARE_IN_GROUP = 50  # documents of the rarer label that a group of compared documents has on average, at least


@dataclass(frozen=True)
class QualityModel:
    """A Bradley-Terry model: a text beats another with the logistic probability of their weighted feature difference."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; texts at the cut get exactly ``ACCEPTED``."""
        ahead = (features - self.mean) / self.spread @ self.weights - self.cut
        return 1 / (1 + (1 - ACCEPTED) / ACCEPTED * np.exp(-np.clip(ahead, -500, 500)))


def text_features(text: str | None) -> np.ndarray:
    """What a text is made of, whatever its language: shares of the byte values, and how often words repeat.

    A null text counts as an empty one.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n, kinds = max(len(words), 1), len(set(words))
    shares = np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) / max(len(data), 1))
    return np.append(shares, [np.log(n), kinds / n, np.log(kinds or 1) / np.log(n + 1), sum(map(eq, words, words[1:])) / n, len(data) / n / 10])


def fit_quality(docs: DataFrame, labels: DataFrame, good: Column, id_col: str = "doc_id", text_col: str = "text",
                pairs: int = 40_000, ridge: float = 1e-3, group: int = 500) -> QualityModel:
    """Learn from all labelled documents.

    ``labels`` has ``id_col`` and whatever ``good``, a boolean column, is made of.  Rows without an id, a label
    or a document are ignored, and repeated rows count once; of texts that share an id, one counts, always the same.

    Documents meet in groups of about ``group`` of the more frequent label.  There each of them is compared with
    documents of the other label, at least four if there are as many, and more where all groups together would give
    fewer than ``pairs`` comparisons.  Documents of a rare label join several groups, so that no group lacks them.  The
    weights make the good text win (logistic loss on feature differences, with a ridge penalty).  The cut is the
    quantile of all learned texts' scores at the share of bad labels.  Without documents of both labels every text
    gets the score ``ACCEPTED``.
    """
    features = F.arrow_udf(_packed_features, "binary")
    texts = docs.select(column(docs, id_col).alias("id"), column(docs, text_col).alias("text")).where("id is not null")
    marked = labels.select(column(labels, id_col).alias("id"), good.alias("good")).where("good is not null").distinct()
    marked = stored(marked.join(texts.select("id"), "id", "left_semi"), "labels")
    counts = {label: 0 for label in (True, False)} | {r["good"]: r["n"] for r in marked.groupBy("good").agg(F.count("*").alias("n")).collect()}
    if min(counts.values()) == 0:
        width = len(text_features(None))
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)

    rare = counts[True] <= counts[False]  # the label with fewer documents
    groups = -(-counts[not rare] // group)
    copies = min(groups, -(-RARE_IN_GROUP * groups // counts[rare]))
    first = F.pmod(F.xxhash64("id"), F.lit(groups))
    places = F.transform(F.sequence(F.lit(0), F.when(F.col("good") == rare, copies - 1).otherwise(0)), lambda k: (first + k) % groups)
    # Features are made where the texts are read: they are smaller than the texts, which are not shuffled.
    known = texts.select("id", features("text").alias("features")).join(marked, "id").groupBy("id", "good").agg(F.min("features").alias("features"))
    sides = [F.sort_array(F.collect_list(F.when(F.col("good") == label, F.col("features")))).alias(name) for label, name in ((True, "good"), (False, "bad"))]
    met = stored(known.select("good", "features", F.explode(places).alias("place")).groupBy("place").agg(*sides), "comparisons")
    sets = met.select("good", "bad").rdd.map(lambda row: {True: _unpacked(row["good"]), False: _unpacked(row["bad"])})

    # Each document of the rare label is there ``copies`` times, so the others weigh as much.
    weight = {rare: 1, not rare: copies}
    total = copies * sum(counts.values())
    mean = sets.map(lambda x: sum(weight[k] * x[k].sum(0) for k in x)).treeReduce(add) / total
    spread = np.sqrt(sets.map(lambda x: sum(weight[k] * ((x[k] - mean) ** 2).sum(0) for k in x)).treeReduce(add) / total) + 1e-3
    rivals = max(4, -(-pairs // counts[not rare]))
    weights = _preference_weights(sets.map(lambda x: _differences(x[True], x[False], rivals) / spread), ridge)
    scores = sets.map(lambda x: {k: (x[k] - mean) / spread @ weights for k in x})
    return QualityModel(mean, spread, weights, _cut(scores, weight, copies * counts[False]))


def _differences(good: np.ndarray, bad: np.ndarray, rivals: int) -> np.ndarray:
    """Good texts' features minus bad ones': each text of the longer side with ``rivals`` of the other, or with all."""
    long, short = max(len(good), len(bad)), min(len(good), len(bad))
    one = np.tile(np.arange(long), min(rivals, short))
    other = (one + np.repeat(np.arange(min(rivals, short)), long)) % max(short, 1)
    return good[one] - bad[other] if len(good) >= len(bad) else good[other] - bad[one]


def _preference_weights(ahead: np.ndarray | RDD, ridge: float) -> np.ndarray:
    """Weights by Newton's method from feature differences, each the better text's minus the worse one's.

    ``ahead`` is one matrix or a distributed collection of them, of which only sums reach the driver.
    """
    def total(measure):
        return measure(ahead) if isinstance(ahead, np.ndarray) else ahead.map(measure).treeReduce(add)

    n, width = total(len), ahead.shape[1] if isinstance(ahead, np.ndarray) else ahead.first().shape[1]
    weights = np.zeros(width)
    for _ in range(50):
        sums = total(partial(_slope_and_bend, weights=weights)) / n
        slope, bend = sums[0] - ridge * weights, sums[1:] + ridge * np.eye(width)
        step = np.linalg.solve(bend, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _slope_and_bend(ahead: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """First row: the slope of the log likelihood, summed over the comparisons; the others: its negative curvature."""
    lost = 1 / (1 + np.exp(np.clip(ahead @ weights, -500, 500)))
    return np.vstack([ahead.T @ lost, (ahead * (lost * (1 - lost))[:, None]).T @ ahead])


def _cut(scores: RDD, weight: dict[bool, int], below: int) -> float:
    """The middle between the neighbouring scores that have a weight of ``below`` up to them and the rest above.

    Counts per range of scores tell where to look closer, so the scores stay where they are.
    """
    def ends(x):
        values = np.concatenate([*x.values()])
        return np.array([values.min(), values.max()])

    low, high = scores.map(ends).reduce(lambda a, b: np.array([min(a[0], b[0]), max(a[1], b[1])]))
    for _ in range(6):  # a thousandth of the range each time, until it is as narrow as numbers get
        edges = np.linspace(low, high, 1001)
        upto = scores.map(lambda x: sum(weight[k] * np.searchsorted(np.sort(x[k]), edges, "right") for k in x)).treeReduce(add)
        at = int(np.searchsorted(upto, below))  # the first edge with enough scores up to it
        low, high = edges[max(at - 1, 0)], edges[at]
        if low >= high:
            break

    def neighbours(x):
        values = np.concatenate([*x.values()])
        return np.array([values[values <= high].max(initial=-np.inf), -values[values > high].min(initial=np.inf)])

    last, following = scores.map(neighbours).treeReduce(np.maximum) * [1, -1]
    return float((last + following) / 2) if np.isfinite(following) else float(last)


def _packed_features(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(t).astype(np.float32).tobytes() for t in texts.to_pylist()], pa.binary())


def _unpacked(rows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), -1 if rows else len(text_features(None))).astype(np.float64)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text in ``score_col``, a name that must be free.

    Null and empty texts are scored alike; equal texts get equal scores.
    """
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = (texts.iloc[k:k + 1000] for k in range(0, len(texts), 1000))
            yield pd.Series(np.concatenate([model.score(np.array([text_features(t) for t in part])) for part in parts] or [np.zeros(0)]))

    return docs.select(*[column(docs, c) for c in docs.columns], scores(column(docs, text_col)).alias(score_col))
