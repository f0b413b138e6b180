"""Prepare a training corpus: filter, deduplicate, mix and encode the documents of a data folder.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps; its result is written as
Parquet and read again as the next stage's input. All stages but the last return the columns of
the documents table; the last adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityflow.llm import exact_dedup, mixing, pieces, quality_rules, similar_sets
from cityflow.llm.queries import tokenizer_file
from cityflow.session import stage_once


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts keep one."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of similar documents keep one."""
    return similar_sets.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document may come twice."""
    return mixing.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    return pieces.encode_rows(docs, pieces.read_model(tokenizer_file("piece_bpe_32k.model")), together=1 << 20)


STAGES = [
    ("quality rules", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage_once(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
