"""Continuous ingest of landed response files into raw envelope tables.

Each micro-batch of newly landed files is decoded and validated; accepted envelopes go to the raw
tables (one per feed, partitioned by ingest date) and rejects to a reject table. Each batch is
written to partitions of its own batch id with overwrite, so a batch replayed after a failure replaces
its own earlier output instead of appending it twice; the checkpointed file source lists every
path once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cityflow.sources import landing as L
from cityflow.sources.raw import is_folder


def raw_folder(root: str) -> str:
    return f"{root}/raw"


def rejects_folder(root: str) -> str:
    return f"{root}/rejects"


def ingest_batch(listing: DataFrame, root: str, batch_id: int) -> None:
    """Classify one batch of landed files and write its envelopes and rejects under ``batch_id``."""
    classified = L.classify(listing).persist()
    try:
        envelopes = L.require_envelope_fields(L.accepted_envelopes(classified))
        out = L.by_feed_and_date(envelopes).withColumn("batch", F.lit(batch_id).cast("long"))
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("feed", "ingest_date", "batch").parquet(raw_folder(root))
        L.rejected_files(classified).write.mode("overwrite").parquet(f"{rejects_folder(root)}/batch={batch_id}")
    finally:
        classified.unpersist()


def stream_ingest(
    listing_stream: DataFrame,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stream that lands each micro-batch of new files as raw envelopes and rejects."""

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, root, batch_id)

    writer = listing_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_envelopes(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Envelopes appended so far (optionally of one feed tag): path, source, ingested_at, raw_data."""
    schema = "path string, source string, ingested_at timestamp, raw_data string"
    if not is_folder(spark, raw_folder(root)):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(raw_folder(root))
    if source:
        df = df.where(F.col("source") == source)
    return df.select("path", "source", "ingested_at", "raw_data")


def rejected(spark: SparkSession, root: str) -> DataFrame:
    """Rejected files recorded so far: path, feed, reason, length."""
    schema = "path string, feed string, reason string, length bigint"
    if not is_folder(spark, rejects_folder(root)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(rejects_folder(root)).select("path", "feed", "reason", "length")
