"""Repeated passages: sentences hashed, grouped over all documents, and cut from all but the first place."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ordercast.llm.tables import column, fresh_name, stored, with_result

# A sentence ends with its closing marks or its line, and the white space after them.
UNIT = re.compile(r"[^\n.!?]*(?:[.!?]+(?:\s+|$)|[.!?]+|\n\s*|$)")


def units(text: str) -> Iterator[tuple[int, int, str]]:
    """Sentences and lines of a text: start and end (in characters, gapless) and the
    normalised form: lower case, one space between words.  Those without a word have an empty form."""
    start = 0
    for match in UNIT.finditer(text):
        end = match.end()
        if end == start or text[end - 1] in ".!?" and end < len(text):
            continue  # marks inside a word, as in 3.5, end nothing
        yield start, end, " ".join(text[start:end].lower().split())
        start = end
    if start < len(text):
        yield start, len(text), " ".join(text[start:].lower().split())


def repeated_passages(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of each document that occur earlier.

    A sentence (or line, where that ends first) is repeated if the same one, compared without
    regard to case and spacing, stands in a document with a smaller id or earlier in the same
    document.  Neighbouring repeated sentences make a passage; it counts when it has at least
    ``min_words`` words.

    Returns ``id_col`` and ``spans``, an array of ``start`` and ``end`` offsets in characters of
    the original text, only for documents with such passages.  Null and empty texts have
    none, and rows without an id are ignored; rows that repeat an id are one document.
    """
    import xxhash

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                for number, (start, end, form) in enumerate(units(text)):
                    digest = xxhash.xxh64_intdigest(form.encode("utf-8", "surrogatepass"))
                    rows.append((doc, number, start, end, form.count(" ") + 1 if form else 0, digest - (1 << 63)))
                if len(rows) > 20_000:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

    source = docs.select(column(docs, id_col).cast("long").alias("id"), column(docs, text_col).alias("text"))
    found = stored(source.where("id is not null and text != ''").mapInArrow(
        hashed, "id long, number int, start int, end int, words int, digest long"), "sentences")
    place = F.struct("id", "start")
    first = found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    first = stored(first.select("digest", "first"), "repeated-sentences")  # apart, so that Spark can split the join where one sentence is everywhere
    later = (found.join(first, "digest").where((place > F.col("first")))
             .groupBy("id").agg(F.sort_array(F.collect_set(F.struct("number", "start", "end", "words"))).alias("units")))

    @F.pandas_udf("array<struct<start: int, end: int>>")
    def joined(found: pd.Series) -> pd.Series:
        return found.map(lambda rows: merge(rows, min_words))

    return later.select(F.col("id").alias(id_col), joined("units").alias("spans")).where("size(spans) > 0")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)],
                                      names=["id", "number", "start", "end", "words", "digest"])


def merge(rows, min_words: int) -> list[dict]:
    """Passages of at least ``min_words`` words made of neighbouring units, which come in order."""
    out, previous, words = [], None, 0
    for row in rows:
        if previous == row["number"] - 1:
            out[-1]["end"] = row["end"]
        else:
            if out and words < min_words:
                out.pop()
            out.append({"start": row["start"], "end": row["end"]})
            words = 0
        words += row["words"]
        previous = row["number"]
    if out and words < min_words:
        out.pop()
    return out


def drop_repeated_passages(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text",
                           spans_col: str | None = None) -> DataFrame:
    """``docs`` with repeated passages cut from the text, all but their first occurrence.

    All rows and columns stay; ``spans_col``, if given, adds the removed spans as offsets in the
    original text (empty where nothing went).
    """
    name = fresh_name(docs, "spans")
    spans = repeated_passages(docs, min_words, id_col, text_col)
    marked = with_result(docs, spans, id_col, "spans", name)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([_without(t, s) if t is not None and s is not None else None for t, s in zip(texts, removed)],
                         dtype=object)

    text, removed = column(docs, text_col), F.col(name)
    touched = F.when(removed.isNotNull(), text)  # other texts do not pass through Python
    out = [F.when(removed.isNotNull(), cut(touched, removed)).otherwise(text).alias(c) if c == text_col else column(docs, c)
           for c in docs.columns]
    if spans_col:
        out.append(F.coalesce(removed, F.array().cast("array<struct<start: int, end: int>>")).alias(spans_col))
    return marked.select(*out)


def _without(text: str, spans) -> str:
    kept, at = [], 0
    for span in spans:
        kept.append(text[at:span["start"]])
        at = span["end"]
    return "".join(kept) + text[at:]
