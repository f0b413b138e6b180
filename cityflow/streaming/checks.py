"""Reporting broken payload shapes as pulls arrive.

The three raw tables are read as one stream (a union of three file streams); each micro-batch's
shape failures are written under its batch id with overwrite, so a replayed batch replaces its own
output. The report is the distinct rows over all batches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cityflow.plans import quality as Q
from cityflow.sources.raw import is_folder


def stream_payload_checks(
    raw_streams: Mapping[str, DataFrame],
    root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stream checking each arriving envelope against its feed's payload shape rules.

    ``raw_streams`` maps a feed tag to that feed's raw stream; the envelope's own tag selects the
    shapes it is checked against.
    """
    streams = list(raw_streams.values())
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    tags = list(raw_streams)

    def each(batch: DataFrame, batch_id: int) -> None:
        raws = {tag: batch.where(batch.source == tag) for tag in tags}
        problems = Q.payload_shape_checks(raws)
        problems.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    writer = union.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def reported_problems(spark: SparkSession, root: str) -> DataFrame:
    """Distinct shape failures reported so far."""
    schema = "ingested_at timestamp, source string, path string, problem string"
    if not is_folder(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select("ingested_at", "source", "path", "problem").dropDuplicates()
