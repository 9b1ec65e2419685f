"""Language of a document: text statistics weighed with what its page, its address and its host say."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ordercast.llm.tables import column, stored

SLOTS = 1 << 16  # hashed byte triples that the text model tells apart

# Country suffixes of addresses and the language most sites there use.
SUFFIX_LANGUAGES = {
    "de": "de", "at": "de", "fr": "fr", "es": "es", "mx": "es", "ar": "es", "co": "es", "cl": "es", "pe": "es",
    "uk": "en", "us": "en", "au": "en", "nz": "en", "ie": "en", "it": "it", "pt": "pt", "br": "pt", "nl": "nl",
    "pl": "pl", "se": "sv", "ru": "ru", "jp": "ja", "cn": "zh",
}


def _slots(text: str | None) -> Iterator[np.ndarray]:
    """Hashed byte triples of a text in lower case, some at a time; white space and digits count as a space."""
    data = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-8", "replace"), np.uint8)
    data = np.where(data < 65, 32, data).astype(np.uint32)
    for start in range(0, len(data) - 2, 1 << 16):
        x = data[start:start + (1 << 16) + 2]
        yield ((x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(2654435761)) >> np.uint32(16)


def fit_text_model(docs: DataFrame, sample: int = 4000, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "lang", most_languages: int = 500) -> tuple[list[str], np.ndarray]:
    """Languages and the log probabilities of byte triples in each, from about ``sample`` rows of each language.

    A language with fewer rows gives all of them, so none is missing however rare it is.  The rows
    are those with the smallest hash of id and text, so the same ones on every run.
    Counts are summed on the executors; the driver gets one row of at most ``SLOTS`` counts per language, and
    more than ``most_languages`` labels are refused, since such a column holds something else.
    """
    rows = docs.select(F.xxhash64(column(docs, id_col), column(docs, text_col)).alias("h"), column(docs, label_col).alias("label"),
                       column(docs, text_col).alias("text")).where("label is not null and text is not null")
    sizes = stored(rows.groupBy("label").agg(F.count("*").alias("n")), "languages")
    if sizes.count() > most_languages:
        raise ValueError(f"{label_col} has more than {most_languages} values; it does not name languages")
    below = (2 * sample / F.col("n") - 1) * 2.0**63
    rows = rows.join(F.broadcast(sizes), "label").where((F.col("n") <= sample) | (F.col("h") < below)).select("label", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                counts = total.setdefault(label, np.zeros(SLOTS, np.int64))
                for slots in _slots(text):
                    counts += np.bincount(slots, minlength=SLOTS)
        for label, counts in total.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"label": [label] * len(at), "slot": at, "n": counts[at]})

    summed = rows.mapInArrow(counted, "label string, slot long, n long").groupBy("label", "slot").agg(F.sum("n").alias("n"))
    found = summed.groupBy("label").agg(F.collect_list("slot").alias("slots"), F.collect_list("n").alias("counts")).orderBy("label").toPandas()
    languages = found["label"].tolist()
    table = np.full((SLOTS, max(1, len(languages))), 0.1)
    for k, (slots, counts) in enumerate(zip(found["slots"], found["counts"])):
        table[slots, k] += counts
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32)


def identify_language(docs: DataFrame, model: tuple[list[str], np.ndarray], declared: Column | None = None,
                      suffix: Column | None = None, host: Column | None = None, id_col: str = "doc_id",
                      text_col: str = "text", trust: float = 0.9, smoothing: float = 10.0,
                      min_probability: float = 0.5) -> DataFrame:
    """The most probable language of each document, by Bayes' rule over all evidence.

    ``declared`` is the language that the markup names (only its first part counts: ``en`` of
    ``en-GB``), ``suffix`` the last part of the address and ``host`` its host name.  A declared
    language or a country suffix is right with probability ``trust``; null or unknown values say
    nothing.  The prior of a host is the mean of what the texts of its other documents
    say, drawn towards that of its domain (last two parts of the name) and this towards all
    documents, by ``smoothing`` documents each.

    Returns one row per input row: ``id_col``, ``language``, ``probability``,
    ``text_language`` (by the text alone) and ``accepted``: whether the text has a letter and the
    probability reaches ``min_probability``.  Without any model language, ``language`` is null.
    """
    languages, table = model
    n = len(languages)
    if not n:
        return docs.select(column(docs, id_col).alias(id_col), F.lit(None).cast("string").alias("language"),
                           F.lit(0.0).alias("probability"), F.lit(None).cast("string").alias("text_language"),
                           F.lit(False).alias("accepted"))
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("array<double>")
    def likelihoods(texts: pd.Series) -> pd.Series:
        logs = shared.value
        out = []
        for text in texts:
            total, size = np.zeros(n), 0
            for slots in _slots(text):
                total += logs[slots].sum(axis=0, dtype=np.float64)
                size += len(slots)
            out.append((total - total.max()) / max(1, size) ** 0.5)  # triples overlap and repeat, so they are worth less than their number
        return pd.Series(out)

    none = F.lit(None).cast("string")
    text = column(docs, text_col)
    rows = docs.select(
        column(docs, id_col).alias("id"), likelihoods(text).alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("letters"),
        F.lower(F.split(declared if declared is not None else none, "[-_]")[0]).alias("declared"),
        F.lower(suffix if suffix is not None else none).alias("suffix"),
        F.coalesce(F.lower(host if host is not None else none), F.lit("")).alias("host"))
    rows = stored(rows, "text-languages")

    by_suffix = F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair])
    rows = rows.select("id", "letters", "host", F.substring_index("host", ".", -2).alias("domain"), "text",
                       _normal(F.col("text")).alias("own"), "declared", by_suffix[F.col("suffix")].alias("suffix"))
    sums = [F.sum(F.col("own")[i]).alias(f"s{i}") for i in range(n)]
    hosts = rows.groupBy("host", "domain").agg(F.count("*").alias("n"), *sums)
    again = [F.sum(f"s{i}").alias(f"s{i}") for i in range(n)]
    domains = hosts.groupBy("domain").agg(F.sum("n").alias("n"), *again)
    everything = domains.agg(F.sum("n").alias("n"), *again)  # one row
    top = everything.select(F.array(*[(F.col(f"s{i}") + 1) / (F.col("n") + n) for i in range(n)]).alias("top"))
    domains = domains.crossJoin(F.broadcast(top)).select("domain", F.array(*[
        (F.col(f"s{i}") + smoothing * F.col("top")[i]) / (F.col("n") + smoothing) for i in range(n)]).alias("near"))
    priors = hosts.join(domains, "domain").select(F.col("host").alias("of"), "n", F.array(*[
        F.col(f"s{i}") + smoothing * F.col("near")[i] for i in range(n)]).alias("mass"))

    def says(name: str, i: int) -> Column:
        right = F.when(F.col(name) == languages[i], log(trust)).otherwise(log((1 - trust) / max(1, n - 1)))
        return F.when(F.col(name).isin(languages), right).otherwise(0.0)

    # A document's own share is taken out of its host's prior.
    score = F.array(*[F.col("text")[i] + says("declared", i) + says("suffix", i)
                      + F.log(F.greatest((F.col("mass")[i] - F.col("own")[i]) / (F.col("n") - 1 + smoothing), F.lit(1e-9))) for i in range(n)])
    judged = rows.join(priors, F.col("host") == F.col("of")).select("id", "letters", "text", score.alias("score"))
    names = F.array(*map(F.lit, languages))
    judged = judged.select("id", "letters", "text", "score", F.array_max(_normal(F.col("score"))).alias("probability"))
    return judged.select(
        F.col("id").alias(id_col), _best("score", names).alias("language"), "probability", _best("text", names).alias("text_language"),
        (F.col("letters") & (F.col("probability") >= min_probability)).alias("accepted"))


def _normal(logs: Column) -> Column:
    """Log weights as probabilities."""
    weights = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(weights, lambda x: x / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def _best(scores: str, names: Column) -> Column:
    return F.get(names, F.array_position(scores, F.array_max(scores)).cast("int") - 1)
