"""Service-request reports: backlogs, trends, coordinate quality and status histories."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.functions import measures as M
from cityflow.functions import time as T
from cityflow.operators.extract import bounded_extract, lookback
from cityflow.operators.nearest import nearest_earlier
from cityflow.operators.ranking import top_n
from cityflow.operators.rolling import trailing
from cityflow.plans.staging import INCIDENT_COLUMNS, INCIDENT_TIES
from cityflow.operators.latest import latest_by

# Daily extract defaults: run time, lookback and record cap of one pull.
PULL_AS_OF = dt.datetime(2026, 3, 10, 2, 0, 0, tzinfo=dt.timezone.utc)
PULL_LOOKBACK_HOURS = 24
PULL_LIMIT = 50_000


def _status_counts(status: str = "status") -> list[Column]:
    return [
        F.count(F.lit(1)).alias("request_count"),
        F.count_if(M.is_open(status)).alias("open_count"),
        F.count_if(M.is_closed(status)).alias("closed_count"),
        F.count_if(F.col(status).isNull()).alias("unknown_count"),
    ]


def _oldest_open() -> Column:
    return F.min(F.when(M.is_open("status"), F.col("requested_datetime"))).alias("oldest_open_requested_at")


def agency_open_backlog(incidents: DataFrame) -> DataFrame:
    """Current open, closed and unknown-status requests per responsible agency (NULL included)."""
    return incidents.groupBy("agency_responsible").agg(
        *_status_counts(),
        F.count_distinct("service_name").alias("service_count"),
        _oldest_open(),
    )


def neighborhood_open_backlog(incidents: DataFrame) -> DataFrame:
    """Current open, closed and unknown-status requests per neighborhood (NULL included)."""
    return incidents.groupBy("neighborhood").agg(*_status_counts(), _oldest_open())


def incident_coordinate_quality(incidents: DataFrame) -> DataFrame:
    """Share of requests per neighborhood (NULL included) that carry both coordinates."""
    lat, lon = F.col("latitude"), F.col("longitude")
    located = F.count_if(lat.isNotNull() & lon.isNotNull())
    total = F.count(F.lit(1))
    return incidents.groupBy("neighborhood").agg(
        total.alias("request_count"),
        F.count_if(lat.isNull()).alias("missing_latitude"),
        F.count_if(lon.isNull()).alias("missing_longitude"),
        located.alias("located_count"),
        M.percent_2dp(located, total).alias("located_pct"),
    )


def nfc(text: Column | str) -> Column:
    """Unicode normalization form NFC (composed accents), as an Arrow-batched pandas UDF.

    Spark has no built-in Unicode normalization. The UDF is created on use, so importing the
    library needs no active session, and its body is self-contained, so Python workers need not
    import this package.
    """

    def normalize(texts: pd.Series) -> pd.Series:
        import unicodedata

        return texts.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)

    return F.pandas_udf(normalize, "string")(text)


def neighborhood_name_variants(incidents: DataFrame) -> DataFrame:
    """Neighborhood texts that differ only in Unicode composition.

    Names are counted first, so normalization runs once per distinct name, not once per request.
    """
    names = (
        incidents.where(F.col("neighborhood").isNotNull())
        .groupBy("neighborhood")
        .agg(F.count(F.lit(1)).alias("request_count"))
        .withColumn("normalized", nfc("neighborhood"))
    )
    w = Window.partitionBy("normalized")
    out = names.withColumn("variant_count", F.count(F.lit(1)).over(w)).where(F.col("variant_count") > 1)
    return out.select("neighborhood", "normalized", "request_count", "variant_count")


def neighborhood_rolling_7day(incidents: DataFrame) -> DataFrame:
    """Daily request counts per neighborhood with a trailing seven-day total."""
    daily = (
        incidents.where(F.col("neighborhood").isNotNull())
        .groupBy("neighborhood", T.utc_date("requested_datetime").alias("date"))
        .agg(F.count(F.lit(1)).alias("daily_count"))
    )
    return daily.select(
        "neighborhood",
        "date",
        "daily_count",
        trailing(F.sum("daily_count"), ["neighborhood"]).alias("rolling_7day_count"),
    )


def neighborhood_top_services(incidents: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most requested services per neighborhood, ties by service name."""
    counts = (
        incidents.where(F.col("neighborhood").isNotNull() & F.col("service_name").isNotNull())
        .groupBy("neighborhood", "service_name")
        .agg(F.count(F.lit(1)).alias("request_count"))
    )
    ranked = top_n(counts, ["neighborhood"], [F.col("request_count").desc(), F.col("service_name").asc()], n)
    return ranked.select("neighborhood", "rank", "service_name", "request_count")


def incident_weekday_weekend(incidents: DataFrame, calendar: DataFrame) -> DataFrame:
    """Requests per neighborhood on weekdays against weekends, through the calendar's hour-0 rows."""
    days = calendar.where(F.col("hour") == 0).select(F.col("date").alias("_date"), "is_weekend")
    rows = incidents.where(F.col("neighborhood").isNotNull()).select(
        "neighborhood", T.utc_date("requested_datetime").alias("_date")
    )
    joined = rows.join(days, "_date", "inner")
    grouped = joined.groupBy("neighborhood", "is_weekend").agg(
        F.count(F.lit(1)).alias("incident_count"),
        F.count_distinct("_date").alias("active_days"),
    )
    return grouped.withColumn("avg_per_active_day", F.col("incident_count") / F.col("active_days"))


def incident_daily_pull(
    incidents: DataFrame,
    as_of: dt.datetime = PULL_AS_OF,
    hours: int = PULL_LOOKBACK_HOURS,
    limit: int = PULL_LIMIT,
) -> DataFrame:
    """Requests made within ``hours`` before ``as_of``, the first ``limit`` in id order."""
    recent = lookback(incidents, "requested_datetime", as_of, hours)
    return bounded_extract(recent, [F.col("service_request_id").asc()], limit).select(*INCIDENT_COLUMNS)


def _stg_order_key() -> Column:
    """Sort key under which the staging winner of a request sorts first."""
    parts = [F.col("ingested_at").isNull(), -F.unix_micros("ingested_at")]
    for c in INCIDENT_TIES:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def incident_status_history(versions: DataFrame) -> DataFrame:
    """Per request: versions seen, when, first and latest status, and when first seen closed.

    The latest status is the staging winner's, taken in the same aggregation by the staging order.
    """
    first_key = F.struct(
        F.col("ingested_at").isNull(), F.col("ingested_at"), F.col("status").isNull(), F.col("status")
    )
    return versions.groupBy("service_request_id").agg(
        F.count(F.lit(1)).alias("version_count"),
        F.count_distinct("ingested_at").alias("pull_count"),
        F.min("ingested_at").alias("first_seen_at"),
        F.max("ingested_at").alias("last_seen_at"),
        F.min_by("status", first_key).alias("first_status"),
        F.min_by("status", _stg_order_key()).alias("last_status"),
        F.min(F.when(M.is_closed("status"), F.col("ingested_at"))).alias("first_closed_seen_at"),
    )


def incident_closure_lag(versions: DataFrame) -> DataFrame:
    """Hours from request to the first pull that saw it closed, per neighborhood and service.

    Each request's current neighborhood, service and request time (the staging winner's) and its
    first closed sighting come from one aggregation over the version history; no join.
    """
    current = F.min_by(
        F.struct("neighborhood", "service_name", "requested_datetime"), _stg_order_key()
    )
    per_request = versions.groupBy("service_request_id").agg(
        current.alias("_cur"),
        F.min(F.when(M.is_closed("status"), F.col("ingested_at"))).alias("first_closed_seen_at"),
    )
    rows = per_request.select(
        F.col("_cur.neighborhood").alias("neighborhood"),
        F.col("_cur.service_name").alias("service_name"),
        T.hours_between("first_closed_seen_at", "_cur.requested_datetime").alias("_hours"),
        "first_closed_seen_at",
    ).where(F.col("neighborhood").isNotNull() & F.col("service_name").isNotNull())
    return rows.groupBy("neighborhood", "service_name").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count("first_closed_seen_at").alias("closed_seen_count"),
        F.avg("_hours").alias("avg_hours_to_closed_seen"),
        F.max("_hours").alias("max_hours_to_closed_seen"),
    )


def incident_agency_resolution_sla(versions: DataFrame, pulls: DataFrame, hours: int = 72) -> DataFrame:
    """Share of requests per agency and service that a pull saw closed within ``hours`` of the request.

    Only requests whose window ended by the latest of ``pulls`` (raw envelopes) are judged; the
    others still have time. Missing agencies and services form groups of their own.
    """
    current = F.min_by(F.struct("agency_responsible", "service_name", "requested_datetime"), _stg_order_key())
    closed_at = F.min(F.when(M.is_closed("status"), F.col("ingested_at")))
    per_request = versions.groupBy("service_request_id").agg(current.alias("_cur"), closed_at.alias("_closed_at"))
    window_end = F.col("_cur.requested_datetime") + F.make_dt_interval(hours=F.lit(hours))
    due = window_end <= pulls.agg(F.max("ingested_at")).scalar()
    met = due & (F.col("_closed_at") <= window_end)
    counted = per_request.groupBy("_cur.agency_responsible", "_cur.service_name").agg(
        F.count(F.lit(1)).alias("request_count"), F.count_if(due).alias("due_count"), F.count_if(met).alias("met_count")
    )
    return counted.withColumn("met_share", F.try_divide(F.col("met_count").cast("double"), F.col("due_count")))


def incident_scd2(versions: DataFrame) -> DataFrame:
    """Status history of each request as validity intervals, one row per run of an unchanged status."""
    per_pull = latest_by(versions, ["service_request_id", "ingested_at"], ties=INCIDENT_TIES)
    w = Window.partitionBy("service_request_id").orderBy("ingested_at")
    prev = F.lag("status").over(w)
    first = F.row_number().over(w) == 1
    marked = per_pull.select(
        "service_request_id",
        "ingested_at",
        "status",
        F.when(first | ~F.col("status").eqNullSafe(prev), 1).otherwise(0).alias("_starts"),
    )
    runs = marked.where(F.col("_starts") == 1).select(
        "service_request_id", F.col("ingested_at").alias("valid_from"), "status"
    )
    nxt = Window.partitionBy("service_request_id").orderBy("valid_from")
    runs = runs.withColumn("valid_to", F.lead("valid_from").over(nxt))
    return runs.select("service_request_id", "valid_from", "status", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def incident_reopened(scd2: DataFrame) -> DataFrame:
    """Requests seen closed and later seen with a known, non-closed status again."""
    current = scd2.where("is_current").select("service_request_id", F.col("status").alias("current_status"))
    known = scd2.where(F.col("status").isNotNull())
    w = Window.partitionBy("service_request_id").orderBy("valid_from")
    closed = M.is_closed("status")
    marked = known.select(
        "service_request_id",
        "valid_from",
        closed.alias("_closed"),
        F.lag(closed).over(w).alias("_prev_closed"),
    )
    reopen = ~F.col("_closed") & F.coalesce(F.col("_prev_closed"), F.lit(False))
    per_request = marked.groupBy("service_request_id").agg(
        F.min(F.when(F.col("_closed"), F.col("valid_from"))).alias("closed_at"),
        F.min(F.when(reopen, F.col("valid_from"))).alias("reopened_at"),
        F.count_if(reopen).alias("reopen_count"),
    )
    out = per_request.where(F.col("reopen_count") > 0).join(current, "service_request_id", "left")
    return out.select("service_request_id", "closed_at", "reopened_at", "reopen_count", "current_status")


def incident_id_repeats(versions: DataFrame) -> DataFrame:
    """Requests seen in two or more records across pulls, with the distinct statuses they carried."""
    grouped = versions.groupBy("service_request_id").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_distinct("ingested_at").alias("pull_count"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    )
    return grouped.where(F.col("record_count") >= 2)


def incident_resolution_hours(versions: DataFrame) -> DataFrame:
    """Hours from request to resolution per neighborhood and service, from the update time of the
    first version seen closed (the record's own ``updated_datetime``, not the pull time).

    ``versions`` must carry ``updated_datetime`` (``flatten_incidents(raw, updates=True)``).
    Each request's current neighborhood, service and request time (the staging winner's) and its
    first closed version come from one aggregation over the version history.
    """
    current = F.min_by(F.struct("neighborhood", "service_name", "requested_datetime"), _stg_order_key())
    closed = M.is_closed("status")
    first_closed_key = F.struct(
        ~F.coalesce(closed, F.lit(False)),
        F.col("ingested_at").isNull(),
        F.col("ingested_at"),
        F.col("updated_datetime").isNull(),
        F.col("updated_datetime"),
    )
    per_request = versions.groupBy("service_request_id").agg(
        current.alias("_cur"),
        F.min_by(F.when(closed, F.col("updated_datetime")), first_closed_key).alias("_resolved_at"),
    )
    rows = per_request.select(
        F.col("_cur.neighborhood").alias("neighborhood"),
        F.col("_cur.service_name").alias("service_name"),
        T.hours_between("_resolved_at", "_cur.requested_datetime").alias("_hours"),
    ).where(F.col("neighborhood").isNotNull() & F.col("service_name").isNotNull())
    return rows.groupBy("neighborhood", "service_name").agg(
        F.count(F.lit(1)).alias("request_count"),
        F.count("_hours").alias("resolved_count"),
        F.avg("_hours").alias("avg_resolution_hours"),
        F.max("_hours").alias("max_resolution_hours"),
    )


REPEAT_WINDOW_HOURS = 24


def incident_nearest_repeat(incidents: DataFrame, hours: int = REPEAT_WINDOW_HOURS) -> DataFrame:
    """For each request the nearest one for the same service made shortly before: the likeliest
    earlier report of the same problem.

    Requests without a service, a request time or coordinates on the globe take no part.
    """
    located = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    known = incidents.where(F.col("service_name").isNotNull() & F.col("requested_datetime").isNotNull() & located)
    near = nearest_earlier(known, "service_request_id", ["service_name"], "requested_datetime", "latitude", "longitude", hours * 3600)
    return near.select(F.col("id").alias("service_request_id"), F.col("near_id").alias("nearest_request_id"), "distance_m", (F.col("apart_us") / 3_600_000_000).alias("hours_apart"))
