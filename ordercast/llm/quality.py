"""Quality rules: shape of a text, and lines that too many documents of one host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ordercast.llm.tables import column, stored

SPACE = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"


def _words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def _n_repeated(marks: str) -> Column:
    """Words in three-word windows that occur at least twice.

    ``marks`` holds each window's hash and position, sorted, so equal windows stand side by side.
    The positions of repeated ones, sorted again, cover three words each, less what the next covers too.
    """
    at = F.filter(marks, lambda x, i: (x["h"] == F.get(marks, i - 1)["h"]) | (x["h"] == F.get(marks, i + 1)["h"]))
    return F.sort_array(F.transform(at, lambda x: x["i"]))


def text_shape(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Counts for each document, and its lines as hashes with their words.

    ``word_chars``: characters in words; ``n_symbols``: characters of ``#*$%&|<>``;
    ``n_dup_lines``: lines with a word that equal an earlier one; ``n_repeat_words``: words in
    three-word windows found twice or more.  A null text counts as one without words.
    """
    text = F.coalesce(column(docs, text_col), F.lit(""))
    base = docs.select(column(docs, id_col).alias("id"), column(docs, host_col).alias("host"), text.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    base = base.select(
        "id", "host", _words(F.col("text")).alias("words"), lines.alias("lines"),
        F.length(F.translate("text", SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"))
    # Windows are hashed from shifted copies of the words, so no step looks a word up by its place.
    n = F.size("words")
    windows = F.arrays_zip(F.col("words").alias("a"), F.slice("words", F.lit(2), F.greatest(n - 1, F.lit(0))).alias("b"),
                           F.slice("words", F.lit(3), F.greatest(n - 2, F.lit(0))).alias("c"))
    base = base.select("id", "host", "word_chars", "n_symbols", n.cast("long").alias("n_words"), "lines",
                       F.slice(windows, F.lit(1), F.greatest(n - 2, F.lit(0))).alias("windows"))
    tidy = F.transform("lines", lambda x: F.struct(
        F.xxhash64(F.btrim(F.regexp_replace(F.regexp_replace(F.lower(x), "[0-9]+", "0"), r"\s+", " "))).alias("line"),
        F.size(F.split(F.btrim(x, F.lit(SPACE)), "[ \\t-\\r]+")).alias("words")))
    base = base.select(
        "id", "host", "word_chars", "n_symbols", "n_words", tidy.alias("lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(F.transform("windows", lambda x, i: F.struct(F.xxhash64(x["a"], x["b"], x["c"]).alias("h"), i.alias("i")))).alias("marks"))
    base = base.withColumn("at", _n_repeated("marks")).drop("marks")
    covered = F.aggregate("at", F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda s, i: F.struct(
        (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")), lambda s: s["n"])
    return base.withColumn("n_repeat_words", covered.cast("long")).drop("at")


def quality_rules(docs: DataFrame, max_share: float = 0.01, min_docs: int = 20, max_docs: int = 1000, min_left: float = 0.5,
                  id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Judge every document by its shape and by what remains without its host's common lines.

    Lines are compared in lower case, with single spaces and any number read as 0.  A line is
    common when over ``max_share`` of its host's documents, and more than ``min_docs``, have it, or when more than
    ``max_docs`` have it, however large the host is; all but the first of them (smallest id) lose it.  A document fails the base rules with under 50 words or with over
    half its words in repeated three-word windows, and is rejected when less than
    ``min_left`` of its words remain.

    Returns one row per input row: ``id_col``, the counts of ``text_shape``, ``n_common_words``
    (words in removed lines), ``base_failed`` and ``kept``.  A null host is a host of its own.  Rows
    without an id are judged by the base rules alone.
    """
    shape = stored(text_shape(docs, id_col, text_col, host_col), "text-shape")
    hosts = shape.groupBy("host").agg(F.count_distinct("id").alias("n_host"))
    lines = shape.where("id is not null").select("id", "host", F.explode("lines").alias("x")).select("id", "host", "x.*")
    lines = lines.groupBy("id", "host", "line").agg(F.sum("words").alias("words"))
    common = (lines.groupBy("host", "line").agg(F.count("*").alias("n"), F.min("id").alias("first")).where(F.col("n") > min_docs)
              .join(hosts.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
              .where(F.col("n") > F.least(max_share * F.col("n_host"), F.lit(max_docs))).select(F.col("host").alias("of"), F.col("line").alias("common"), "first"))
    lost = (lines.join(common, (F.col("line") == F.col("common")) & F.col("host").eqNullSafe(F.col("of"))).where("id != first")
            .groupBy(F.col("id").alias("lost_id")).agg(F.sum("words").alias("lost")))
    judged = shape.join(lost, F.col("id") == F.col("lost_id"), "left").withColumn("lost", F.coalesce("lost", F.lit(0)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.col("lost").cast("long").alias("n_common_words"), failed.alias("base_failed"),
        (~failed & (F.col("n_words") - F.col("lost") >= min_left * F.col("n_words"))).alias("kept"))
