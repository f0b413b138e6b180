"""Warehouse models: calendar, route, stop and neighborhood dimensions and two facts.

Every model is a DataFrame -> DataFrame function over the staging outputs. Facts are keyed by
their grain; NULL group keys are kept as their own groups (the quality suite reports them).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityflow.functions import measures as M
from cityflow.functions import time as T
from cityflow.operators.latest import most_frequent
from cityflow.operators.spine import time_spine

# Default calendar bounds: hourly from 2024-01-01 00:00 to 2026-12-31 23:00 inclusive.
CALENDAR_START = dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
CALENDAR_END = dt.datetime(2026, 12, 31, 23, 0, tzinfo=dt.timezone.utc)

DIM_DATE_COLUMNS = [
    "date_hour",
    "date",
    "hour",
    "day_of_week",
    "day_of_week_num",
    "is_weekend",
    "month",
    "year",
    "is_rush_hour",
]


def dim_date(spark: SparkSession, start: dt.datetime = CALENDAR_START, end: dt.datetime = CALENDAR_END) -> DataFrame:
    """Hourly calendar between two instants, inclusive: date parts, day name, weekend and rush-hour flags."""
    hours = time_spine(spark, start, end, 3600, name="date_hour")
    return hours.select(
        "date_hour",
        T.utc_date("date_hour").alias("date"),
        F.hour("date_hour").cast("bigint").alias("hour"),
        T.day_name("date_hour").alias("day_of_week"),
        T.iso_day_number("date_hour").alias("day_of_week_num"),
        T.is_weekend("date_hour").alias("is_weekend"),
        F.month("date_hour").cast("bigint").alias("month"),
        F.year("date_hour").cast("bigint").alias("year"),
        T.is_rush_hour("date_hour").alias("is_rush_hour"),
    )


def calendar_for_join(
    spark: SparkSession, start: dt.datetime = CALENDAR_START, end: dt.datetime = CALENDAR_END
) -> DataFrame:
    """The calendar as a side of a join; adaptive execution broadcasts it by its measured size."""
    return dim_date(spark, start, end)


def dim_route(transit: DataFrame) -> DataFrame:
    """Each observed route with its first and last report time."""
    return (
        transit.where(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(F.min("recorded_at").alias("first_seen"), F.max("recorded_at").alias("last_seen"))
    )


def dim_stop(transit: DataFrame) -> DataFrame:
    """Each observed stop with its most frequently observed route and first and last report time.

    One aggregation pass: the lifetime covers all the stop's rows whatever their route, and the
    route is the most common non-NULL one (ties to the smallest), NULL if the stop has none.
    """
    return (
        transit.where(F.col("stop_id").isNotNull())
        .groupBy("stop_id")
        .agg(
            most_frequent("route_id").alias("route_id"),
            F.min("recorded_at").alias("first_seen"),
            F.max("recorded_at").alias("last_seen"),
        )
    )


def dim_neighborhood(incidents: DataFrame) -> DataFrame:
    """Per neighborhood (exact text): mean coordinates over known values and the request count."""
    return (
        incidents.where(F.col("neighborhood").isNotNull())
        .groupBy("neighborhood")
        .agg(
            F.avg("latitude").alias("avg_latitude"),
            F.avg("longitude").alias("avg_longitude"),
            F.count(F.lit(1)).alias("incident_count"),
        )
    )


def fact_transit_performance(transit: DataFrame) -> DataFrame:
    """Hourly punctuality per route over stop updates with a known arrival delay."""
    p = M.punctuality("arrival_delay_seconds")
    return (
        transit.where(F.col("arrival_delay_seconds").isNotNull())
        .groupBy(T.hour_floor("recorded_at").alias("date_hour"), "route_id")
        .agg(
            p["avg_delay_seconds"].alias("avg_delay_seconds"),
            p["max_delay_seconds"].alias("max_delay_seconds"),
            F.count_distinct("trip_id").alias("trip_count"),
            p["stop_update_count"].alias("stop_update_count"),
            p["on_time_pct"].alias("on_time_pct"),
        )
    )


def fact_incident_trends(incidents: DataFrame) -> DataFrame:
    """Daily request counts per neighborhood and service, with open and closed counts."""
    return (
        incidents.where(F.col("neighborhood").isNotNull())
        .groupBy(T.utc_date("requested_datetime").alias("date"), "neighborhood", "service_name")
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            F.lit(None).cast("double").alias("avg_resolution_hours"),
            F.count_if(M.is_open("status")).alias("open_count"),
            F.count_if(M.is_closed("status")).alias("closed_count"),
        )
    )


def warehouse_models(
    spark: SparkSession, transit: DataFrame, weather: DataFrame, incidents: DataFrame
) -> dict[str, DataFrame]:
    """The three staging models and six warehouse models, by name, over staged inputs."""
    return {
        "stg_weather": weather,
        "stg_transit": transit,
        "stg_incidents": incidents,
        "dim_date": dim_date(spark),
        "dim_route": dim_route(transit),
        "dim_stop": dim_stop(transit),
        "dim_neighborhood": dim_neighborhood(incidents),
        "fact_transit_performance": fact_transit_performance(transit),
        "fact_incident_trends": fact_incident_trends(incidents),
    }


WAREHOUSE_TABLES = [
    "dim_date",
    "dim_route",
    "dim_stop",
    "dim_neighborhood",
    "fact_transit_performance",
    "fact_incident_trends",
]
