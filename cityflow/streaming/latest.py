"""Keeping the latest version of every record, and the facts built on it, current as pulls arrive.

Raw envelope rows arrive as a stream in any order and batch sizes. Each micro-batch is flattened
and merged into the feed's current table (``cityflow.operators.merge``); the facts are rebuilt
for the partitions the batch changed and published together with it. There is no watermark and
no lateness cut-off: a late pull is merged like any other, and loses to newer versions already
stored. Progress is checkpointed; a replayed batch merges to the same result, so a restart
neither loses nor double counts rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cityflow.operators.merge import MergeSpec, current_rows, merge_batch
from cityflow.plans import staging as S
from cityflow.plans import warehouse as W
from cityflow.sources import tables

TRANSIT_SCHEMA = StructType(
    [
        StructField("trip_id", StringType()),
        StructField("route_id", StringType()),
        StructField("stop_id", StringType()),
        StructField("arrival_delay_seconds", LongType()),
        StructField("departure_delay_seconds", LongType()),
        StructField("recorded_at", TimestampType()),
        StructField("ingested_at", TimestampType()),
    ]
)
WEATHER_SCHEMA = StructType(
    [
        StructField("recorded_at", TimestampType()),
        StructField("temperature_c", DoubleType()),
        StructField("precipitation_mm", DoubleType()),
        StructField("wind_speed_kmh", DoubleType()),
        StructField("humidity_pct", DoubleType()),
        StructField("ingested_at", TimestampType()),
    ]
)
INCIDENT_SCHEMA = StructType(
    [
        StructField("service_request_id", StringType()),
        StructField("requested_datetime", TimestampType()),
        StructField("status", StringType()),
        StructField("service_name", StringType()),
        StructField("agency_responsible", StringType()),
        StructField("address", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("neighborhood", StringType()),
        StructField("source", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)
TRANSIT_FACT_SCHEMA = StructType(
    [
        StructField("date_hour", TimestampType()),
        StructField("route_id", StringType()),
        StructField("avg_delay_seconds", DoubleType()),
        StructField("max_delay_seconds", LongType()),
        StructField("trip_count", LongType()),
        StructField("stop_update_count", LongType()),
        StructField("on_time_pct", DoubleType()),
    ]
)
INCIDENT_FACT_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("neighborhood", StringType()),
        StructField("service_name", StringType()),
        StructField("incident_count", LongType()),
        StructField("avg_resolution_hours", DoubleType()),
        StructField("open_count", LongType()),
        StructField("closed_count", LongType()),
    ]
)

# Current tables partition by UTC date: transit and weather by that of the report or forecast hour,
# which is part of the key, incidents by that of the request, which a newer version may correct.
SPECS = {
    "transit": MergeSpec(
        "stg_transit", S.TRANSIT_COLUMNS, S.TRANSIT_KEY, S.TRANSIT_TIES, TRANSIT_SCHEMA,
        lambda: F.to_date("recorded_at"),
    ),
    "weather": MergeSpec(
        "stg_weather", S.WEATHER_COLUMNS, S.WEATHER_KEY, S.WEATHER_TIES, WEATHER_SCHEMA,
        lambda: F.to_date("recorded_at"),
    ),
    "incidents": MergeSpec(
        "stg_incidents", S.INCIDENT_COLUMNS, S.INCIDENT_KEY, S.INCIDENT_TIES, INCIDENT_SCHEMA,
        lambda: F.to_date("requested_datetime"), moves=True,
    ),
}

FLATTEN = {
    "transit": S.flatten_transit,
    "weather": S.flatten_weather,
    "incidents": S.flatten_incidents,
}


def _write_by(df: DataFrame, folder: str, key) -> dict[str, str]:
    return tables.write_partitions(df.withColumn("_p", key), folder, "_p")


def transit_fact_builder() -> Callable:
    """Rebuild the hourly route fact for the report dates a batch touched (same partitions)."""

    def build(spark: SparkSession, fresh: DataFrame, old: DataFrame, folder: str) -> dict[str, str]:
        fact = W.fact_transit_performance(fresh)
        written = _write_by(fact, folder, F.to_date("date_hour"))
        touched = [r.p for r in fresh.select(SPECS["transit"].partition().cast("string").alias("p")).distinct().collect()]
        touched = [p if p is not None else tables.NULL_PARTITION for p in touched]
        return {p: written.get(p, "") for p in set(touched) | set(written)}

    return build


FACT_COUNTS = ["incident_count", "open_count", "closed_count"]
FACT_KEY = ["date", "neighborhood", "service_name"]


def incident_fact_builder(root: str) -> Callable:
    """Update the daily request fact by the change a batch made to the current requests.

    The fact's measures are counts, so they are maintained exactly by deltas: the fact of the
    versions a batch added minus the fact of the versions they replaced, added to the stored fact
    rows of the request dates involved. Only those date partitions are rewritten, and the current
    request table is never rescanned.
    """
    fact_table = "fact_incident_trends"

    def signed(df: DataFrame, sign: int) -> DataFrame:
        fact = W.fact_incident_trends(df)
        return fact.select(*FACT_KEY, *[(F.col(c) * sign).alias(c) for c in FACT_COUNTS])

    def build(spark: SparkSession, fresh: DataFrame, old: DataFrame, folder: str) -> dict[str, str]:
        delta = signed(fresh.exceptAll(old), 1).unionByName(signed(old.exceptAll(fresh), -1))
        day = F.coalesce(F.col("date").cast("string"), F.lit(tables.NULL_PARTITION))
        dates = sorted(r.d for r in delta.select(day.alias("d")).distinct().collect())
        if not dates:
            return {}
        manifest = tables.current_manifest(spark, root).get(fact_table, {})
        folders = [manifest[d] for d in dates if manifest.get(d)]
        prior = (
            spark.read.schema(INCIDENT_FACT_SCHEMA).parquet(*folders).select(*FACT_KEY, *FACT_COUNTS)
            if folders
            else spark.createDataFrame([], INCIDENT_FACT_SCHEMA).select(*FACT_KEY, *FACT_COUNTS)
        )
        merged = prior.unionByName(delta).groupBy(*FACT_KEY).agg(*[F.sum(c).alias(c) for c in FACT_COUNTS])
        merged = merged.where(F.col("incident_count") > 0).select(
            *FACT_KEY[:3],
            "incident_count",
            F.lit(None).cast("double").alias("avg_resolution_hours"),
            "open_count",
            "closed_count",
        )
        written = _write_by(merged, folder, F.col("date").cast("string"))
        return {d: written.get(d, "") for d in dates}

    return build


def merge_staged(spark: SparkSession, root: str, feed: str, staged: DataFrame, facts: bool = False) -> list[str]:
    """Merge one batch of already flattened rows of ``feed`` into the current table under ``root``."""
    derived = None
    if facts and feed == "transit":
        derived = {"fact_transit_performance": transit_fact_builder()}
    elif facts and feed == "incidents":
        derived = {"fact_incident_trends": incident_fact_builder(root)}
    return merge_batch(spark, root, SPECS[feed], staged, derived)


def merge_pulls(spark: SparkSession, root: str, feed: str, raw_batch: DataFrame, facts: bool = False) -> list[str]:
    """Merge one batch of raw envelope rows of ``feed`` into the current table under ``root``."""
    return merge_staged(spark, root, feed, FLATTEN[feed](raw_batch), facts)


def current_table(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """The current latest-version table of ``feed``."""
    spec = SPECS[feed]
    return current_rows(spark, root, spec).select(*spec.columns)


def current_fact(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """The maintained fact of ``feed`` (transit: hourly route punctuality; incidents: daily trends)."""
    if feed == "transit":
        return tables.read_published(spark, root, "fact_transit_performance", TRANSIT_FACT_SCHEMA)
    return tables.read_published(spark, root, "fact_incident_trends", INCIDENT_FACT_SCHEMA)


def stream_latest(
    raw_stream: DataFrame,
    root: str,
    checkpoint: str,
    feed: str,
    facts: bool = False,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a stream that merges each micro-batch of ``feed`` envelopes into its current table."""

    def each(batch: DataFrame, epoch_id: int) -> None:
        merge_pulls(batch.sparkSession, root, feed, batch, facts)

    writer = raw_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
