"""Ready-to-run jobs ``(spark, base_dir) -> DataFrame`` that apply the text operators to whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ordercast.llm import (byte_bpe, embeddings, language, line_alignment, packing, pairwise_quality, passages, quality,
                           repeated_runs, repeated_strings, simhash, whitening, word_pieces)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def aligned_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the line blocks that an earlier document has too, and the numbers of the lines removed."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return line_alignment.drop_copied_lines(docs, lines_col="removed_lines")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape counts, words in lines common to a host, and the verdict for every document."""
    return quality.quality_rules(_table(spark, base_dir, "documents"))


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(_table(spark, base_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def word_piece_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    first, inner = word_pieces.read_pieces(_vocabulary("piece_bpe_32k.model", tokenizer_dir))
    return word_pieces.count_word_pieces(_table(spark, base_dir, "documents"), first, inner)


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document from its text, its declared language and its source."""
    docs = _table(spark, base_dir, "documents")
    return language.identify_language(docs, language.fit_text_model(docs), declared=F.col("lang"), host=F.col("source"))


def page_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every web page from its text, markup, address suffix and host.

    The text model is fitted on labelled documents; tags, scripts and styles are cut before it reads a page.
    """
    pages = _table(spark, base_dir, "pages")
    plain = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    host = F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1)
    pages = pages.select("page_id", plain.alias("text"), host.alias("host"),
                         F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([A-Za-z-]+)""", 1).alias("declared"))
    model = language.fit_text_model(_table(spark, base_dir, "documents"))
    return language.identify_language(pages, model, declared=F.col("declared"), suffix=F.substring_index("host", ".", -1),
                                      host=F.col("host"), id_col="page_id")


def embedding_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding among those with its label."""
    return embeddings.similar_embeddings(_table(spark, base_dir, "embeddings"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token pieces placed in sequences of 1,024 tokens."""
    model = byte_bpe.model_from_tokenizer(byte_bpe.read_text(_vocabulary("byte_bpe_50k.json", tokenizer_dir)))
    return packing.pack_documents(_table(spark, base_dir, "documents"), model)


def token_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    model = byte_bpe.model_from_ranks(byte_bpe.read_text(_vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir)))
    docs = _table(spark, base_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), model).alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2(byte_bpe.decode(F.col("ids"), model), 256).alias("decoded_sha256"))


def passage_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without passages that occur earlier, and where in the original text those were."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return passages.drop_repeated_passages(docs, spans_col="removed_spans")


def repeated_string_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes of every document covered by 100-byte strings that also start earlier, and a digest of the rest."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    cut = repeated_strings.drop_repeated_strings(docs, length=100)
    return cut.select("doc_id", "n_bytes", F.coalesce(F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)"), F.lit(0)).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding along the 16 leading components of all distinct ones, one row for each component."""
    rows = whitening.whiten(_table(spark, base_dir, "embeddings"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "of")
    return rows.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", each).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "of.whitened", "of.explained", "identity_error")


def repeated_run_digests(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each document, the strongest of them, and digests of all runs and of the folded text."""
    stronger = "aggregate(runs, runs[0], (a, b) -> if(b.length * a.period > a.length * b.period, b, a))"
    rows = repeated_runs.fold_repeats(docs).withColumn("best", F.when(F.size("runs") > 0, F.expr(stronger)))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return rows.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                       F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                       F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("folded", 256).alias("collapsed_sha256"))


def preferred_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document as the labels mark it; a quarter of the labels is held out to test the scores."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = pairwise_quality.fit_quality(docs, labels.where(~held_out), F.col("quality") == 1)
    scored = pairwise_quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= pairwise_quality.ACCEPTED).cast("int").alias("predicted"))
