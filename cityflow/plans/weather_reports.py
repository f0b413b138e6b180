"""Weather reports: daily summaries, forecast revisions and errors, pull completeness, and
weather next to transit punctuality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.functions import json as J
from cityflow.functions import measures as M
from cityflow.functions import time as T
from cityflow.plans.staging import WEATHER_MEASURES, WEATHER_TIES
from cityflow.sources.raw import payload_key, spread_payloads


def weather_daily_summary(weather: DataFrame) -> DataFrame:
    """Daily weather from the latest forecast of each hour; every aggregate skips NULLs."""
    return weather.groupBy(T.utc_date("recorded_at").alias("date")).agg(
        F.count(F.lit(1)).alias("hour_count"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.sum("precipitation_mm").alias("total_precipitation_mm"),
        F.max("wind_speed_kmh").alias("max_wind_speed_kmh"),
        F.avg("humidity_pct").alias("avg_humidity_pct"),
    )


def weather_hourly_transit(network_hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Each hour of network punctuality next to that hour's latest forecast (NULL when none).

    The weather side has one row per forecast hour; adaptive execution broadcasts it when its
    measured size is small and keeps a shuffle join otherwise.
    """
    w = weather.select(
        F.col("recorded_at").alias("date_hour"), "temperature_c", "precipitation_mm", "wind_speed_kmh", "humidity_pct"
    )
    joined = network_hourly.select("date_hour", "stop_update_count", "avg_delay_seconds", "on_time_pct").join(
        w, "date_hour", "left"
    )
    return joined.select(
        "date_hour",
        "stop_update_count",
        "avg_delay_seconds",
        "on_time_pct",
        "temperature_c",
        "precipitation_mm",
        "wind_speed_kmh",
        "humidity_pct",
    )


def precipitation_punctuality(transit: DataFrame, weather: DataFrame) -> DataFrame:
    """Each route's punctuality in wet hours (precipitation > 0) against dry hours (= 0).

    Stop updates are summed per route and hour before the weather joins, so a busy hour brings one
    row per route to the join.
    """
    delay = F.col("arrival_delay_seconds")
    rows = transit.where(delay.isNotNull() & F.col("route_id").isNotNull() & F.col("recorded_at").isNotNull())
    hourly = rows.groupBy("route_id", T.hour_floor("recorded_at").alias("_hour")).agg(
        F.count(F.lit(1)).alias("_updates"), F.sum(delay).alias("_delay"), F.count_if(M.on_time(delay)).alias("_on_time")
    )
    wx = weather.where(F.col("precipitation_mm").isNotNull()).select(
        F.col("recorded_at").alias("_hour"),
        F.when(F.col("precipitation_mm") > 0, "wet").when(F.col("precipitation_mm") == 0, "dry").alias("condition"),
    ).where(F.col("condition").isNotNull())
    updates = F.sum("_updates")
    return hourly.join(wx, "_hour", "inner").groupBy("route_id", "condition").agg(
        updates.alias("stop_update_count"),
        (F.sum("_delay") / updates).alias("avg_delay_seconds"),
        M.percent_2dp(F.sum("_on_time"), updates).alias("on_time_pct"),
    )


def _stg_order_key() -> Column:
    parts = [F.col("ingested_at").isNull(), -F.unix_micros("ingested_at")]
    for c in WEATHER_TIES:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def forecast_revision_spread(vintages: DataFrame) -> DataFrame:
    """How the temperature forecast of each hour moved across pulls, first to latest."""
    first_key = F.struct(
        F.col("ingested_at").isNull(), F.col("ingested_at"), F.col("temperature_c").isNull(), F.col("temperature_c")
    )
    return vintages.groupBy("recorded_at").agg(
        F.count_distinct("ingested_at").alias("pull_count"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        (F.max("temperature_c") - F.min("temperature_c")).alias("temperature_range"),
        F.min_by("temperature_c", first_key).alias("first_temperature_c"),
        F.min_by("temperature_c", _stg_order_key()).alias("latest_temperature_c"),
    )


def forecast_error_by_lead(vintages: DataFrame) -> DataFrame:
    """Temperature forecast error by lead day against the latest forecast of the same hour.

    The latest forecast per hour is an aggregate (partially combined map-side, so an hour with
    very many vintages costs no more than others), joined back on the hour; the per-hour table has
    one row per forecast hour, so adaptive execution can broadcast it when it is small.
    """
    latest = vintages.groupBy("recorded_at").agg(F.min_by("temperature_c", _stg_order_key()).alias("_latest"))
    rows = vintages.where(F.col("temperature_c").isNotNull()).join(
        latest.where(F.col("_latest").isNotNull()), "recorded_at"
    )
    rows = rows.select(
        F.floor(F.col("lead_hours") / 24).cast("bigint").alias("lead_day"),
        F.abs(F.col("temperature_c") - F.col("_latest")).alias("_err"),
    )
    return rows.groupBy("lead_day").agg(
        F.count(F.lit(1)).alias("forecast_count"),
        F.avg("_err").alias("mean_abs_error"),
        F.max("_err").alias("max_abs_error"),
    )


def _is_missing(e: Column) -> Column:
    return e.isNull() | F.is_variant_null(e)


def weather_pull_completeness(raw: DataFrame) -> DataFrame:
    """Per distinct weather pull: hours, null times, short or long arrays and missing values.

    Computed per envelope with array functions; the forecast arrays are not exploded.
    """
    env = spread_payloads(raw).select(
        "ingested_at", payload_key().alias("payload_sha256"), J.parse("raw_data").alias("v")
    )
    names = list(WEATHER_MEASURES)
    arrays = env.select(
        "ingested_at",
        "payload_sha256",
        J.array("v", "$.hourly.time").alias("time"),
        *[J.array("v", p).alias(n) for n, p in WEATHER_MEASURES.items()],
    )
    hours = F.coalesce(F.size("time"), F.lit(0))

    def length(n: str) -> Column:
        return F.coalesce(F.size(n), F.lit(0))

    short = sum(
        (F.when((hours > 0) & (F.col(n).isNull() | (length(n) < hours)), 1).otherwise(0) for n in names), F.lit(0)
    )
    long_ = sum((F.when(length(n) > hours, 1).otherwise(0) for n in names), F.lit(0))
    missing_per_position = F.transform(
        F.coalesce(F.col("time"), F.array().cast("array<variant>")),
        lambda t, i: F.when(
            _is_missing(t), F.lit(0)
        ).otherwise(sum((F.when(_is_missing(F.get(F.col(n), i)), 1).otherwise(0) for n in names), F.lit(0))),
    )
    out = arrays.select(
        "ingested_at",
        "payload_sha256",
        hours.cast("bigint").alias("hour_count"),
        F.size(F.filter(F.coalesce(F.col("time"), F.array().cast("array<variant>")), lambda t: F.is_variant_null(t)))
        .cast("bigint")
        .alias("null_time_count"),
        short.cast("bigint").alias("short_array_count"),
        long_.cast("bigint").alias("long_array_count"),
        F.aggregate(missing_per_position, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("null_value_count"),
    )
    return out.dropDuplicates(["ingested_at", "payload_sha256"]).drop("payload_sha256")


def weather_feed_lag(raw: DataFrame) -> DataFrame:
    """Freshness of each distinct weather pull: the observation time of its current conditions,
    how far storage lagged behind it, and the span of forecast hours it carries.

    ``current_weather.time`` and the forecast times are read leniently (text that is not
    'YYYY-MM-DDTHH:MM' gives NULL), since this report must describe broken pulls too.
    """
    env = spread_payloads(raw).select(
        "ingested_at", payload_key().alias("payload_sha256"), J.parse("raw_data").alias("v")
    )
    times = J.array("v", "$.hourly.time")
    parsed = F.transform(times, lambda t: F.try_to_timestamp(J.text(t), F.lit("yyyy-MM-dd'T'HH:mm")))
    out = env.select(
        "ingested_at",
        "payload_sha256",
        F.try_to_timestamp(J.text("v", "$.current_weather.time"), F.lit("yyyy-MM-dd'T'HH:mm")).alias("current_weather_time"),
        parsed.alias("_hours"),
    )
    out = out.select(
        "ingested_at",
        "payload_sha256",
        "current_weather_time",
        ((F.unix_micros("ingested_at") - F.unix_micros("current_weather_time")) / F.lit(60_000_000.0)).alias("lag_minutes"),
        F.array_min("_hours").alias("first_forecast_hour"),
        F.array_max("_hours").alias("last_forecast_hour"),
        F.coalesce(F.size("_hours"), F.lit(0)).cast("bigint").alias("hour_count"),
    )
    return out.dropDuplicates(["ingested_at", "payload_sha256"]).drop("payload_sha256")
