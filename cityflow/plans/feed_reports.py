"""Reports on the stored envelopes themselves: duplicates, volumes, cadence gaps, coverage, and
incident pull sizes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.functions import json as J
from cityflow.functions import time as T
from cityflow.operators.sequence import next_value, with_date_bucket
from cityflow.operators.spine import time_spine
from cityflow.sources.raw import INCIDENTS_SOURCE, TRANSIT_SOURCE, WEATHER_SOURCE, payload_key, spread_payloads

# Polling cadence and grace period per feed tag, in minutes.
FEED_CADENCE_MINUTES = {
    WEATHER_SOURCE: (15, 5),
    TRANSIT_SOURCE: (15, 5),
    INCIDENTS_SOURCE: (24 * 60, 2 * 60),
}

# Default day range of the coverage report.
COVERAGE_START = dt.date(2026, 3, 1)
COVERAGE_END = dt.date(2026, 3, 23)

# Record cap of one incident pull.
INCIDENT_PULL_LIMIT = 50_000


def _digested(raw: DataFrame) -> DataFrame:
    """Envelope metadata with the payload replaced by its SHA-256 (32 bytes) and byte length,
    computed map-side, so shuffles carry digests instead of payloads."""
    return raw.select(
        "ingested_at",
        "source",
        payload_key().alias("payload_sha256"),
        F.octet_length("raw_data").cast("bigint").alias("payload_bytes"),
    )


def duplicate_envelopes(raw: DataFrame) -> DataFrame:
    """Payload texts stored in more than one envelope row: repeated inserts, retries, replays.

    Grouped on the payload's SHA-256, so the shuffle carries digests instead of payloads.
    """
    grouped = _digested(raw).groupBy("source", "payload_sha256").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("ingested_at").alias("ingest_times"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    grouped = grouped.where(F.col("copies") > 1)
    return grouped.select(
        "source",
        F.lower(F.hex("payload_sha256")).alias("payload_sha256"),
        "copies",
        "ingest_times",
        "first_ingested_at",
        "last_ingested_at",
    )


def pull_size_daily(raw: DataFrame) -> DataFrame:
    """Daily stored responses per feed: rows, distinct payloads and UTF-8 bytes."""
    return (
        _digested(raw)
        .groupBy("source", T.utc_date("ingested_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("envelope_rows"),
            F.count_distinct("payload_sha256").alias("distinct_payloads"),
            F.sum("payload_bytes").alias("total_bytes"),
            F.max("payload_bytes").alias("max_bytes"),
        )
    )


def pull_cadence_gaps(raw: DataFrame, cadence: Mapping[str, tuple[int, int]] = FEED_CADENCE_MINUTES) -> DataFrame:
    """Gaps between consecutive distinct pull times of a feed longer than its cadence plus grace."""
    times = raw.select("source", "ingested_at").where(F.col("ingested_at").isNotNull()).distinct()
    pairs = next_value(with_date_bucket(times, "ingested_at"), "ingested_at", "gap_end", groups=["source"])
    limits = F.create_map(*[x for tag, (c, g) in cadence.items() for x in (F.lit(tag), F.array(F.lit(c), F.lit(g)))])
    minutes = (F.unix_micros("gap_end") - F.unix_micros("ingested_at")) / F.lit(60_000_000.0)
    cad = limits[F.col("source")][0]
    grace = limits[F.col("source")][1]
    gaps = pairs.where(F.col("gap_end").isNotNull() & cad.isNotNull()).select(
        "source",
        F.col("ingested_at").alias("gap_start"),
        "gap_end",
        minutes.alias("gap_minutes"),
        cad.alias("_cadence"),
        grace.alias("_grace"),
    )
    gaps = gaps.where(F.col("gap_minutes") > F.col("_cadence") + F.col("_grace"))
    return gaps.select(
        "source",
        "gap_start",
        "gap_end",
        "gap_minutes",
        (F.floor(F.col("gap_minutes") / F.col("_cadence")) - 1).cast("bigint").alias("missed_polls"),
    )


def _count_by_date(df: DataFrame, ts: str, name: str) -> DataFrame:
    return df.groupBy(T.utc_date(ts).alias("date")).agg(F.count(F.lit(1)).alias(name))


def _pulls_by_date(raw: DataFrame, name: str) -> DataFrame:
    env = _digested(raw).select(T.utc_date("ingested_at").alias("date"), "ingested_at", "payload_sha256")
    return env.groupBy("date").agg(F.count_distinct("ingested_at", "payload_sha256").alias(name))


def daily_feed_coverage(
    spark: SparkSession,
    weather: DataFrame,
    transit: DataFrame,
    incidents: DataFrame,
    weather_raw: DataFrame,
    transit_raw: DataFrame,
    incidents_raw: DataFrame,
    start: dt.date = COVERAGE_START,
    end: dt.date = COVERAGE_END,
) -> DataFrame:
    """Per calendar day in [start, end], how much each feed delivered; 0 where nothing came.

    Each input is reduced to one row per date before the joins, so every join is between
    day-level tables.
    """
    days = time_spine(
        spark,
        dt.datetime.combine(start, dt.time(), dt.timezone.utc),
        dt.datetime.combine(end, dt.time(), dt.timezone.utc),
        86_400,
        name="_day",
    ).select(F.to_date("_day").alias("date"))
    parts = [
        _count_by_date(weather, "recorded_at", "weather_hours"),
        _count_by_date(transit, "recorded_at", "transit_updates"),
        _count_by_date(incidents, "requested_datetime", "incident_requests"),
        _pulls_by_date(weather_raw, "weather_pulls"),
        _pulls_by_date(transit_raw, "transit_pulls"),
        _pulls_by_date(incidents_raw, "incident_pulls"),
    ]
    out = days
    for part in parts:
        out = out.join(part, "date", "left")
    names = ["weather_hours", "transit_updates", "incident_requests", "weather_pulls", "transit_pulls", "incident_pulls"]
    return out.select("date", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def incident_pull_audit(raw: DataFrame, limit: int = INCIDENT_PULL_LIMIT) -> DataFrame:
    """Records per distinct incident pull, flagging empty pulls and pulls exactly at the cap."""
    env = spread_payloads(raw).select(
        "ingested_at",
        "source",
        payload_key().alias("payload_sha256"),
        J.array(J.parse("raw_data"), "$").alias("_records"),
    )
    env = env.select(
        "ingested_at",
        "source",
        "payload_sha256",
        F.when(F.col("_records").isNotNull(), F.size("_records")).cast("bigint").alias("record_count"),
    )
    env = env.dropDuplicates(["ingested_at", "source", "payload_sha256"])
    n = F.col("record_count")
    return env.select(
        "ingested_at",
        "source",
        "record_count",
        F.when(n.isNotNull(), n == 0).alias("is_empty"),
        F.when(n.isNotNull(), n == limit).alias("maybe_truncated"),
    )
