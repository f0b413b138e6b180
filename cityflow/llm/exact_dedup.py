"""Exact deduplication of texts with a Bloom filter over all text hashes.

The first pass marks hashes that may occur more than once. In the second only those rows shuffle
to be grouped; every other row is known to be alone and passes straight through. What moves is an
id, a length and a digest, never a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.llm import bloom
from cityflow.llm import text as T
from cityflow.session import stage_once


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document with the document that stands for its text.

    Texts are equal when they are identical without white space; null counts as empty. Of equal
    texts the longest original stays, then the smallest doc_id. Returns doc_id, keep_id,
    group_size, kept, text_sha256 and row_key. An empty table gives an empty result.
    """
    text = T.or_empty(F.col("text"))
    digests = stage_once(
        docs.select(
            "doc_id",
            F.char_length(text).alias("length"),
            F.sha2(T.without(text, T.SPACES).cast("binary"), 256).alias("text_sha256"),
            T.row_key().alias("row_key"),
        ),
        "digests",
    )
    hashed = digests.withColumn("h", F.xxhash64("text_sha256"))
    marked = hashed.withColumn("maybe", bloom.maybe_in(bloom.fill(hashed.select("h"), repeated=True), F.col("h")))
    single = marked.where("not maybe").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256", "row_key")
    several = marked.where("maybe")
    groups = stage_once(
        several.groupBy("text_sha256").agg(
            F.min(F.struct(-F.col("length"), F.col("doc_id"))).getField("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        ),
        "copies",
    )  # written, so that the join below can split a text that very many rows share
    grouped = several.join(groups, "text_sha256").select(*single.columns)
    return single.unionByName(grouped).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "row_key")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with their columns unchanged; of rows that repeat id and text one stays."""
    found = stage_once(find_copies(docs).select("row_key", "kept"), "found")
    return bloom.drop_keys(docs, T.row_key(), found.select("row_key"), found.where("not kept").select("row_key"))
