"""Transit punctuality and feed reports over staged and versioned stop updates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cityflow.functions import json as J
from cityflow.functions import measures as M
from cityflow.functions import time as T
from cityflow.operators.latest import most_frequent
from cityflow.operators.ranking import rank_within, top_n
from cityflow.operators.rolling import trailing
from cityflow.operators.sequence import prior_max, with_date_bucket
from cityflow.plans import warehouse as W
from cityflow.plans.staging import TRANSIT_KEY, TRANSIT_TIES
from cityflow.session import stage_once
from cityflow.sources.raw import payload_key, spread_payloads

# Precision of the approximate distinct counts, chosen so the stated error bounds (5% per hourly
# route group, 3% per day) sit several deviations out. The hourly sketches hold up to
# 2^HOURLY_TRIP_LOG_SIZE counters, a relative standard deviation of 0.8%.
HOURLY_TRIP_LOG_SIZE = 14
DAILY_TRIP_RSD = 0.005
# Rank accuracy of the approximate percentiles: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def _with_delay(transit: DataFrame, *also: str) -> DataFrame:
    cond = F.col("arrival_delay_seconds").isNotNull()
    for c in also:
        cond = cond & F.col(c).isNotNull()
    return transit.where(cond)


def network_hourly_punctuality(transit: DataFrame) -> DataFrame:
    """Whole-network punctuality per hour, counted over stop updates (not averaged over routes)."""
    p = M.punctuality()
    return (
        _with_delay(transit, "recorded_at")
        .groupBy(T.hour_floor("recorded_at").alias("date_hour"))
        .agg(
            p["stop_update_count"].alias("stop_update_count"),
            F.count_distinct("trip_id").alias("trip_count"),
            F.count_distinct("route_id").alias("route_count"),
            p["avg_delay_seconds"].alias("avg_delay_seconds"),
            p["on_time_pct"].alias("on_time_pct"),
        )
    )


def stop_hourly_punctuality(transit: DataFrame) -> DataFrame:
    """Hourly punctuality per stop across routes; NULL stop and NULL hour form their own groups."""
    p = M.punctuality()
    return (
        _with_delay(transit)
        .groupBy(T.hour_floor("recorded_at").alias("date_hour"), "stop_id")
        .agg(
            p["stop_update_count"].alias("stop_update_count"),
            F.count_distinct("route_id").alias("route_count"),
            F.count_distinct("trip_id").alias("trip_count"),
            p["avg_delay_seconds"].alias("avg_delay_seconds"),
            p["max_delay_seconds"].alias("max_delay_seconds"),
            p["on_time_pct"].alias("on_time_pct"),
        )
    )


def stop_performance(transit: DataFrame) -> DataFrame:
    """Punctuality per stop across all routes and times."""
    p = M.punctuality()
    return (
        _with_delay(transit, "stop_id")
        .groupBy("stop_id")
        .agg(
            p["stop_update_count"].alias("stop_update_count"),
            F.count_distinct("trip_id").alias("trip_count"),
            F.count_distinct("route_id").alias("route_count"),
            p["avg_delay_seconds"].alias("avg_delay_seconds"),
            p["max_delay_seconds"].alias("max_delay_seconds"),
            p["on_time_pct"].alias("on_time_pct"),
        )
    )


def route_daily_performance(transit: DataFrame) -> DataFrame:
    """Daily punctuality per route, with early (< -60 s) and late (> 300 s) counts."""
    p = M.punctuality()
    delay = F.col("arrival_delay_seconds")
    return (
        _with_delay(transit, "route_id", "recorded_at")
        .groupBy(T.utc_date("recorded_at").alias("date"), "route_id")
        .agg(
            p["stop_update_count"].alias("stop_update_count"),
            F.count_distinct("trip_id").alias("trip_count"),
            p["avg_delay_seconds"].alias("avg_delay_seconds"),
            p["max_delay_seconds"].alias("max_delay_seconds"),
            F.count_if(delay < M.ON_TIME_EARLY_SECONDS).alias("early_count"),
            F.count_if(delay > M.ON_TIME_LATE_SECONDS).alias("late_count"),
            p["on_time_pct"].alias("on_time_pct"),
        )
    )


def _calendar_hours(transit: DataFrame, calendar: DataFrame) -> DataFrame:
    """Stop updates matched to the calendar row of their UTC hour (inner: hours outside it drop)."""
    rows = transit.withColumn("date_hour", T.hour_floor("recorded_at"))
    return rows.join(calendar, "date_hour", "inner")


def route_rush_hour_punctuality(transit: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each route's punctuality in rush hours against other hours, by the calendar's flag."""
    p = M.punctuality()
    rows = _calendar_hours(_with_delay(transit, "route_id", "recorded_at"), calendar.select("date_hour", "is_rush_hour"))
    return rows.groupBy("route_id", "is_rush_hour").agg(
        p["stop_update_count"].alias("stop_update_count"),
        p["avg_delay_seconds"].alias("avg_delay_seconds"),
        p["on_time_pct"].alias("on_time_pct"),
    )


def transit_weekday_hour_profile(transit: DataFrame, calendar: DataFrame) -> DataFrame:
    """Network punctuality by ISO day of week and UTC hour of day, through the calendar."""
    p = M.punctuality()
    cal = calendar.select("date_hour", "day_of_week_num", "hour", "day_of_week")
    rows = _calendar_hours(_with_delay(transit, "recorded_at"), cal)
    # The day name follows from the day number, so grouping by it adds no groups.
    return rows.groupBy("day_of_week_num", "hour", "day_of_week").agg(
        p["stop_update_count"].alias("stop_update_count"),
        p["avg_delay_seconds"].alias("avg_delay_seconds"),
        p["on_time_pct"].alias("on_time_pct"),
    )


def route_on_time_rolling_7day(transit: DataFrame) -> DataFrame:
    """Per route and day, the on-time percentage over the trailing seven calendar days."""
    daily = (
        _with_delay(transit, "route_id", "recorded_at")
        .groupBy("route_id", T.utc_date("recorded_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("daily_update_count"),
            F.count_if(M.on_time("arrival_delay_seconds")).alias("_on_time"),
        )
    )
    rolled = daily.select(
        "route_id",
        "date",
        "daily_update_count",
        trailing(F.sum("daily_update_count"), ["route_id"]).alias("rolling_7day_update_count"),
        trailing(F.sum("_on_time"), ["route_id"]).alias("_rolling_on_time"),
    )
    return rolled.select(
        "route_id",
        "date",
        "daily_update_count",
        "rolling_7day_update_count",
        M.percent_2dp(F.col("_rolling_on_time"), F.col("rolling_7day_update_count")).alias("rolling_7day_on_time_pct"),
    )


def top_delayed_routes_daily(transit: DataFrame, k: int = 5, min_updates: int = 20) -> DataFrame:
    """Per day, the ``k`` routes with the highest mean delay among routes with ``min_updates`` updates."""
    groups = (
        _with_delay(transit, "route_id", "recorded_at")
        .groupBy(T.utc_date("recorded_at").alias("date"), "route_id")
        .agg(
            M.exact_mean("arrival_delay_seconds").alias("avg_delay_seconds"),
            F.count(F.lit(1)).alias("stop_update_count"),
        )
        .where(F.col("stop_update_count") >= min_updates)
    )
    ranked = top_n(groups, ["date"], [F.col("avg_delay_seconds").desc(), F.col("route_id").asc()], k)
    return ranked.select("date", "rank", "route_id", "avg_delay_seconds", "stop_update_count")


def route_stop_counts(transit: DataFrame) -> DataFrame:
    """Observations of each route at each stop, with the route's rank within its stop."""
    counts = (
        transit.where(F.col("stop_id").isNotNull() & F.col("route_id").isNotNull())
        .groupBy("stop_id", "route_id")
        .agg(F.count(F.lit(1)).alias("observation_count"))
    )
    ranked = rank_within(
        counts, ["stop_id"], [F.col("observation_count").desc(), F.col("route_id").asc()], name="route_rank"
    )
    return ranked.select("stop_id", "route_id", "observation_count", "route_rank")


def stop_route_ties(route_counts: DataFrame) -> DataFrame:
    """Stops whose highest observation count is shared by two or more routes."""
    w = Window.partitionBy("stop_id")
    top = route_counts.withColumn("_best", F.max("observation_count").over(w)).where(
        F.col("observation_count") == F.col("_best")
    )
    tied = top.groupBy("stop_id").agg(
        F.max("observation_count").alias("observation_count"),
        F.array_sort(F.collect_list("route_id")).alias("tied_routes"),
    )
    tied = tied.where(F.size("tied_routes") >= 2)
    return tied.select("stop_id", "observation_count", "tied_routes", F.col("tied_routes")[0].alias("chosen_route"))


def trip_summary(transit: DataFrame) -> DataFrame:
    """One row per trip: its most frequent route, reporting span, stops and delays."""
    delay = F.col("arrival_delay_seconds")
    return transit.groupBy("trip_id").agg(
        most_frequent("route_id").alias("route_id"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("stop_id").alias("stop_count"),
        F.count(delay).alias("delay_count"),
        M.exact_mean(delay).alias("avg_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )


def approx_trip_counts(transit: DataFrame, log_size: int = HOURLY_TRIP_LOG_SIZE) -> DataFrame:
    """The punctuality fact's groups with an approximate distinct-trip count (HyperLogLog).

    A sketch grows with the trips in it, so the many small hourly groups stay cheap to shuffle.
    """
    return (
        _with_delay(transit)
        .groupBy(T.hour_floor("recorded_at").alias("date_hour"), "route_id")
        .agg(
            F.count(F.lit(1)).alias("stop_update_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("trip_id", log_size)).alias("_approx"),
        )
        .select("date_hour", "route_id", "stop_update_count", F.least("_approx", "stop_update_count").alias("approx_trip_count"))
    )


def approx_daily_active_trips(transit: DataFrame, rsd: float = DAILY_TRIP_RSD) -> DataFrame:
    """Approximate distinct trips reporting per UTC day, with the exact stop-update count."""
    return (
        transit.where(F.col("recorded_at").isNotNull())
        .groupBy(T.utc_date("recorded_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("stop_update_count"),
            F.approx_count_distinct("trip_id", rsd).alias("approx_trip_count"),
        )
    )


def route_delay_percentiles(transit: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 95th percentile arrival delay per route (rank error n / accuracy)."""
    q = F.percentile_approx("arrival_delay_seconds", [0.5, 0.9, 0.95], accuracy)
    return (
        _with_delay(transit, "route_id")
        .groupBy("route_id")
        .agg(F.count(F.lit(1)).alias("stop_update_count"), q.alias("_q"))
        .select(
            "route_id",
            "stop_update_count",
            F.col("_q")[0].alias("p50_delay_seconds"),
            F.col("_q")[1].alias("p90_delay_seconds"),
            F.col("_q")[2].alias("p95_delay_seconds"),
        )
    )


def _stg_order_key() -> F.Column:
    """Sort key under which the staging winner of a key sorts first (newest pull, then ties)."""
    parts = [F.col("ingested_at").isNull(), -F.unix_micros("ingested_at")]
    for c in TRANSIT_TIES:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def transit_corrections(versions: DataFrame) -> DataFrame:
    """Stop updates whose arrival delay changed between pulls under the same report time.

    ``latest_delay`` is the staging winner's delay, found in the same aggregation pass by taking
    the value that sorts first under the staging order, instead of joining back to staging.
    """
    delay = F.col("arrival_delay_seconds")
    grouped = versions.groupBy(*TRANSIT_KEY).agg(
        F.count_distinct("ingested_at").alias("version_count"),
        F.count_distinct(delay).alias("distinct_delays"),
        F.min(delay).alias("min_delay"),
        F.max(delay).alias("max_delay"),
        F.min_by(delay, _stg_order_key()).alias("latest_delay"),
    )
    return grouped.where(F.col("distinct_delays") >= 2).select(
        "trip_id", "stop_id", "recorded_at", "version_count", "distinct_delays", "min_delay", "max_delay", "latest_delay"
    )


def transit_envelopes(raw: DataFrame) -> DataFrame:
    """Per transit envelope: ingest time, payload digest and parsed payload."""
    return spread_payloads(raw).select(
        "ingested_at", payload_key().alias("payload_sha256"), J.parse("raw_data").alias("v")
    )


def transit_feed_lag(raw: DataFrame) -> DataFrame:
    """Freshness of each distinct transit pull: header time, lag, entity and stop-update counts.

    Computed per envelope with array functions over the parsed entities, so nothing is exploded.
    """
    env = transit_envelopes(raw)
    env = env.select(
        "ingested_at",
        "payload_sha256",
        F.timestamp_seconds(J.lenient_bigint("v", "$.Header.Timestamp")).alias("header_time"),
        J.array("v", "$.Entities").alias("entities"),
    ).where(F.col("entities").isNotNull())
    objects = F.filter("entities", lambda e: J.is_object(e))
    stus = F.transform(objects, lambda e: F.coalesce(F.size(J.array(e, "$.TripUpdate.StopTimeUpdates")), F.lit(0)))
    reports = F.transform(objects, lambda e: J.lenient_bigint(e, "$.TripUpdate.Timestamp"))
    out = env.select(
        "ingested_at",
        "payload_sha256",
        "header_time",
        T.seconds_between_floor("ingested_at", "header_time").alias("lag_seconds"),
        F.size("entities").cast("bigint").alias("entity_count"),
        F.size(objects).cast("bigint").alias("object_entity_count"),
        F.aggregate(stus, F.lit(0).cast("bigint"), lambda acc, n: acc + n).alias("stop_update_count"),
        F.timestamp_seconds(F.array_min(reports)).alias("oldest_report_time"),
        F.timestamp_seconds(F.array_max(reports)).alias("newest_report_time"),
    )
    return out.dropDuplicates(["ingested_at", "payload_sha256"]).drop("payload_sha256")


def transit_stale_snapshots(raw: DataFrame) -> DataFrame:
    """Distinct transit pulls whose header time is not newer than one stored strictly earlier.

    The running maximum over earlier ingest times is computed per day plus a carry from earlier
    days (see ``prior_max``), so no step orders all pulls in one task.
    """
    env = transit_envelopes(raw).select(
        "ingested_at",
        "payload_sha256",
        F.timestamp_seconds(J.lenient_bigint("v", "$.Header.Timestamp")).alias("header_time"),
    )
    # Both sides of the join below read these few columns; written once, the payloads are parsed once.
    env = stage_once(env, "pull-headers").where(F.col("header_time").isNotNull()).dropDuplicates(["ingested_at", "payload_sha256"])
    per_instant = env.groupBy("ingested_at").agg(F.max("header_time").alias("_instant_max"))
    prior = prior_max(with_date_bucket(per_instant, "ingested_at"), "ingested_at", "_instant_max", "prior_max_header_time")
    rows = env.join(prior.select("ingested_at", "prior_max_header_time"), "ingested_at")
    rows = rows.where(F.col("header_time") <= F.col("prior_max_header_time"))
    return rows.select(
        "ingested_at",
        "header_time",
        "prior_max_header_time",
        (F.unix_seconds("prior_max_header_time") - F.unix_seconds("header_time")).alias("staleness_seconds"),
    )


def calendar(spark: SparkSession, start: dt.datetime = W.CALENDAR_START, end: dt.datetime = W.CALENDAR_END) -> DataFrame:
    return W.calendar_for_join(spark, start, end)
