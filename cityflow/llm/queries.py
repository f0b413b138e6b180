"""The text operators applied to the tables of a data folder: ``fn(spark, data_dir) -> DataFrame``.

Every job reads whole tables (``documents.parquet``, ``labels.parquet``) and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.llm import exact_dedup, mixing, pieces, quality_rules, repeated_passages, secret_scan, similar_sets, token_counts, toxicity


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_token_counts(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Tokens of each document and of each of its lines, for budgeting and truncation."""
    ranks = token_counts.read_ranks(ranks_file or tokenizer_file("byte_bpe_50k.tiktoken"))
    counted = _table(spark, data_dir, "documents").select("doc_id", token_counts.count_by_line(F.col("text"), ranks).alias("lines"))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x.n_tokens)
    return counted.select("doc_id", total.alias("n_tokens"), "lines")


def repeated_passage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages of 50 or more words that other documents have too."""
    return repeated_passages.find_passages(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the fifth of labels held out."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.learn(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.plan_mix(_table(spark, data_dir, "documents"))


def piece_ids(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to the same text."""
    model = pieces.read_model(model_file or tokenizer_file("piece_bpe_32k.model"))
    encoded = pieces.encode_rows(_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    same = pieces.decode(F.col("ids"), model) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", same.alias("round_trip"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the quality rules keep it."""
    judged = quality_rules.judge(_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"), "rejected_by")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the one that stays of those with the same text but for white space."""
    return exact_dedup.find_copies(_table(spark, data_dir, "documents")).drop("row_key")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, plain and encoded, with a digest of the plain ones."""
    found = _table(spark, data_dir, "documents").select("doc_id", secret_scan.secrets(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: s.layer == 0)
    count = lambda kind: F.size(F.filter("found", lambda s: (s.layer == 0) & (s.kind == kind))).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    digest: Column = F.sha2(joined(plain).cast("binary"), 256)
    return found.select("doc_id", *map(count, secret_scan.KINDS), digest.alias("base_sha256"), joined(F.col("found")).alias("spans"), F.size("found").alias("n_spans"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share three quarters of their five-word shingles."""
    return similar_sets.find_similar(_table(spark, data_dir, "documents")).drop("row_key")
