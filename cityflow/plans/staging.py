"""Staging models: raw envelopes -> one typed row per record, latest pull wins.

Each feed has a ``flatten_*`` step (typed rows of every pull, shared by batch, streaming and the
version-history reports) and a ``stg_*`` model that keeps the newest version per key.

Version histories count each distinct envelope once. Rather than shuffling whole payloads to
drop exact duplicates, a flattened row carries its envelope's SHA-256 digest and element
positions, and duplicates are dropped on that narrow identity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions import json as J
from cityflow.functions import time as T
from cityflow.operators.flatten import explode_json, zip_json_arrays
from cityflow.operators.latest import latest_by
from cityflow.sources.raw import payload_key, spread_payloads

# Text formats of the feeds' timestamps (UTC, no zone).
WEATHER_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"
INCIDENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]"

TRANSIT_COLUMNS = [
    "trip_id",
    "route_id",
    "stop_id",
    "arrival_delay_seconds",
    "departure_delay_seconds",
    "recorded_at",
    "ingested_at",
]
TRANSIT_KEY = ["trip_id", "stop_id", "recorded_at"]
TRANSIT_TIES = ["route_id", "arrival_delay_seconds", "departure_delay_seconds"]

WEATHER_COLUMNS = [
    "recorded_at",
    "temperature_c",
    "precipitation_mm",
    "wind_speed_kmh",
    "humidity_pct",
    "ingested_at",
]
WEATHER_KEY = ["recorded_at"]
WEATHER_TIES = ["temperature_c", "precipitation_mm", "wind_speed_kmh", "humidity_pct"]

INCIDENT_COLUMNS = [
    "service_request_id",
    "requested_datetime",
    "status",
    "service_name",
    "agency_responsible",
    "address",
    "latitude",
    "longitude",
    "neighborhood",
    "source",
    "ingested_at",
]
INCIDENT_KEY = ["service_request_id"]
INCIDENT_TIES = INCIDENT_COLUMNS[1:-1]

# Weather measures: output column -> array under $.hourly.
WEATHER_MEASURES = {
    "temperature_c": "$.hourly.temperature_2m",
    "precipitation_mm": "$.hourly.precipitation",
    "wind_speed_kmh": "$.hourly.wind_speed_10m",
    "humidity_pct": "$.hourly.relative_humidity_2m",
}


def _parsed(raw: DataFrame, history: bool) -> DataFrame:
    keep = [F.col("ingested_at"), J.parse("raw_data").alias("v")]
    if history:
        keep.append(payload_key().alias("payload_sha256"))
    return spread_payloads(raw).select(*keep)


# ---------------------------------------------------------------- transit


def flatten_transit(raw: DataFrame, history: bool = False, arrivals: bool = False, keyless: bool = False) -> DataFrame:
    """Every stop update of every transit envelope, typed; rows without a trip dropped.

    Entities are read from ``$.Entities`` (case-sensitive); elements that are not objects give no
    rows. ``recorded_at`` is ``TripUpdate.Timestamp`` in epoch seconds (strict); delays are
    lenient integers. With ``history``, rows also carry ``stop_sequence`` and the envelope
    identity (digest and positions) used to count each distinct envelope once. With ``arrivals``,
    they carry ``start_date`` and ``arrival_time`` (whole seconds, lenient). ``keyless`` keeps rows
    without a trip.
    """
    ident = ["payload_sha256"] if history else []
    v = _parsed(raw, history)
    entities = explode_json(v, "v", "$.Entities", "e", keep=["ingested_at", *ident], position="entity_pos" if history else None)
    trips = entities.select(
        "ingested_at",
        *ident,
        *(["entity_pos"] if history else []),
        J.text("e", "$.TripUpdate.Trip.TripId").alias("trip_id"),
        J.text("e", "$.TripUpdate.Trip.RouteId").alias("route_id"),
        J.epoch_seconds("e", "$.TripUpdate.Timestamp").alias("recorded_at"),
        *([J.text("e", "$.TripUpdate.Trip.StartDate").alias("start_date")] if arrivals else []),
        J.array("e", "$.TripUpdate.StopTimeUpdates").alias("updates"),
    )
    trips = trips if keyless else trips.where(F.col("trip_id").isNotNull())
    trip_cols = ["ingested_at", *ident, *(["entity_pos"] if history else []), "trip_id", "route_id", "recorded_at", *(["start_date"] if arrivals else [])]
    if history:
        updates = trips.select(*trip_cols, F.posexplode("updates").alias("update_pos", "u"))
    else:
        updates = trips.select(*trip_cols, F.explode("updates").alias("u"))
    extra = (
        [J.lenient_bigint("u", "$.StopSequence").alias("stop_sequence"), "payload_sha256", "entity_pos", "update_pos"]
        if history
        else []
    )
    return updates.select(
        "trip_id",
        "route_id",
        J.text("u", "$.StopId").alias("stop_id"),
        J.lenient_bigint("u", "$.Arrival.Delay").alias("arrival_delay_seconds"),
        J.lenient_bigint("u", "$.Departure.Delay").alias("departure_delay_seconds"),
        "recorded_at",
        "ingested_at",
        *extra,
        *(["start_date", J.lenient_bigint("u", "$.Arrival.Time").alias("arrival_time")] if arrivals else []),
    )


def stg_transit(raw: DataFrame) -> DataFrame:
    """One row per (trip_id, stop_id, recorded_at), NULLs equal: the whole row of the latest pull."""
    return latest_by(flatten_transit(raw), TRANSIT_KEY, ties=TRANSIT_TIES).select(*TRANSIT_COLUMNS)


def transit_update_versions(raw: DataFrame) -> DataFrame:
    """Every stop update of every distinct transit envelope, typed, before latest-wins."""
    rows = flatten_transit(raw, history=True)
    rows = rows.dropDuplicates(["ingested_at", "payload_sha256", "entity_pos", "update_pos"])
    return rows.select(
        "trip_id",
        "route_id",
        "stop_id",
        "stop_sequence",
        "arrival_delay_seconds",
        "departure_delay_seconds",
        "recorded_at",
        "ingested_at",
    )


# ---------------------------------------------------------------- weather


def flatten_weather(raw: DataFrame, history: bool = False, keyless: bool = False) -> DataFrame:
    """Every forecast hour of every weather envelope, typed.

    Positions run over ``hourly.time``; measures are read at the same position (missing or JSON
    null gives NULL, extra elements are ignored). Times parse strictly as UTC and measures cast
    strictly to double, so non-numeric text fails the job. ``keyless`` keeps hours without a time.
    """
    ident = ["payload_sha256"] if history else []
    v = _parsed(raw, history)
    rows = zip_json_arrays(
        v,
        "v",
        "$.hourly.time",
        WEATHER_MEASURES,
        keep=["ingested_at", *ident],
        index_alias="time",
        position="hour_pos" if history else None,
        keep_missing=keyless,
    )
    typed = rows.select(
        F.to_timestamp(J.text("time"), WEATHER_TIME_FORMAT).alias("recorded_at"),
        *[J.strict_double(name).alias(name) for name in WEATHER_MEASURES],
        "ingested_at",
        *([*ident, "hour_pos"] if history else []),
    )
    return typed if keyless else typed.where(F.col("recorded_at").isNotNull())


def stg_weather(raw: DataFrame) -> DataFrame:
    """One row per forecast hour: the whole row of the latest pull, NULL values included."""
    return latest_by(flatten_weather(raw), WEATHER_KEY, ties=WEATHER_TIES).select(*WEATHER_COLUMNS)


def weather_forecast_vintages(raw: DataFrame) -> DataFrame:
    """Every forecast hour of every distinct weather envelope, with its lead time in hours."""
    rows = flatten_weather(raw, history=True)
    rows = rows.dropDuplicates(["ingested_at", "payload_sha256", "hour_pos"])
    return rows.select(*WEATHER_COLUMNS, T.hours_between("recorded_at", "ingested_at").alias("lead_hours"))


# ---------------------------------------------------------------- incidents


def flatten_incidents(raw: DataFrame, history: bool = False, updates: bool = False, keyless: bool = False) -> DataFrame:
    """Every record of every incident envelope whose payload is a top-level array, typed.

    Text fields are scalar text (NULL for missing, null, object or array); the request time parses
    strictly as UTC; coordinates are lenient doubles. Records without an id are dropped. The
    staged ``source`` is the record's channel, not the envelope tag. With ``updates``, rows also
    carry ``updated_datetime`` (the record's last-update time, read leniently). ``keyless`` keeps
    records without an id, whatever stands in the array.
    """
    ident = ["payload_sha256"] if history else []
    v = _parsed(raw, history)
    records = explode_json(v, "v", "$", "r", keep=["ingested_at", *ident], position="record_pos" if history else None)
    records = records if keyless else records.where(J.text("r", "$.service_request_id").isNotNull())
    return records.select(
        J.text("r", "$.service_request_id").alias("service_request_id"),
        F.to_timestamp(J.text("r", "$.requested_datetime"), INCIDENT_TIME_FORMAT).alias("requested_datetime"),
        J.text("r", "$.status_description").alias("status"),
        J.text("r", "$.service_name").alias("service_name"),
        J.text("r", "$.agency_responsible").alias("agency_responsible"),
        J.text("r", "$.address").alias("address"),
        J.lenient_double("r", "$.lat").alias("latitude"),
        J.lenient_double("r", "$.long").alias("longitude"),
        J.text("r", "$.neighborhoods_sffind_boundaries").alias("neighborhood"),
        J.text("r", "$.source").alias("source"),
        "ingested_at",
        *([*ident, "record_pos"] if history else []),
        *([F.try_to_timestamp(J.text("r", "$.updated_datetime"), F.lit(INCIDENT_TIME_FORMAT)).alias("updated_datetime")] if updates else []),
    )


def stg_incidents(raw: DataFrame) -> DataFrame:
    """One row per service request: the whole record of the latest pull, NULLs included."""
    return latest_by(flatten_incidents(raw), INCIDENT_KEY, ties=INCIDENT_TIES).select(*INCIDENT_COLUMNS)


def incident_record_versions(raw: DataFrame) -> DataFrame:
    """Every record of every distinct incident envelope, typed, before latest-wins."""
    rows = flatten_incidents(raw, history=True)
    rows = rows.dropDuplicates(["ingested_at", "payload_sha256", "record_pos"])
    return rows.select(*INCIDENT_COLUMNS)
