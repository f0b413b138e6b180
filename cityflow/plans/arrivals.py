"""When trips reach their stops: spacing between trips, and running times from stop to stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cityflow.operators.sequence import gaps
from cityflow.plans.staging import flatten_transit
from cityflow.session import stage_once

STRETCH_SECONDS = 3600  # arrivals at one stop are ordered hour by hour
ARRIVAL_KEY = ["route_id", "stop_id", "start_date", "trip_id"]


def trip_arrivals(raw: DataFrame) -> DataFrame:
    """One arrival time per route, stop, start date and trip; a missing start date is one of its own.

    The newest report counts, then the newest pull, then the earliest time. Updates without trip,
    route, stop or arrival time are left out. Repeated envelopes change nothing.
    """
    updates = flatten_transit(raw, arrivals=True).dropna(subset=["route_id", "stop_id", "trip_id", "arrival_time"])
    newest = F.struct(F.coalesce(-F.unix_micros("recorded_at"), F.lit(2**63 - 1)), -F.unix_micros("ingested_at"), F.col("arrival_time").alias("arrival_time"))
    return updates.groupBy(*ARRIVAL_KEY).agg(F.min(newest).getField("arrival_time").alias("arrival_time"))


def route_headway_regularity(raw: DataFrame) -> DataFrame:
    """Per route and stop, how evenly its trips are spaced: 0 variation means a steady headway.

    Headways are the seconds between consecutive arrivals of one start date.
    """
    arrivals = stage_once(trip_arrivals(raw), "arrivals")
    headways = gaps(arrivals, "arrival_time", ["route_id", "stop_id", "start_date"], STRETCH_SECONDS)
    stop = ["route_id", "stop_id"]
    spread = headways.groupBy(*stop).agg(
        F.count("*").alias("headway_count"),
        F.avg("gap").alias("avg_headway_seconds"),
        F.max("gap").alias("max_headway_seconds"),
        F.stddev_pop("gap").alias("deviation"),
    )
    counted = arrivals.groupBy(*stop).agg(F.count("*").alias("arrival_count")).join(spread, stop, "left")
    mean = F.col("avg_headway_seconds")
    return counted.select(
        *stop,
        "arrival_count",
        F.coalesce("headway_count", F.lit(0)).alias("headway_count"),
        "avg_headway_seconds",
        "max_headway_seconds",
        F.when(mean > 0, F.col("deviation") / mean).alias("headway_variation"),
    )


def segment_running_times(raw: DataFrame) -> DataFrame:
    """Per route and pair of stops that follow one another on a trip, how long the run takes.

    The median is exact; what it keeps grows with the number of different durations, not of runs.
    """
    trip = Window.partitionBy("route_id", "start_date", "trip_id").orderBy("arrival_time", "stop_id")
    previous = lambda c: F.lag(c).over(trip)
    runs = trip_arrivals(raw).select("route_id", previous("stop_id").alias("from_stop_id"), F.col("stop_id").alias("to_stop_id"), (F.col("arrival_time") - previous("arrival_time")).alias("seconds"))
    return runs.where(F.col("from_stop_id").isNotNull()).groupBy("route_id", "from_stop_id", "to_stop_id").agg(
        F.count("*").alias("run_count"), F.avg("seconds").alias("avg_seconds"), F.median("seconds").alias("median_seconds"), F.max("seconds").alias("max_seconds")
    )
