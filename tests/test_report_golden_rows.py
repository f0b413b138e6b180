"""Reports that are empty or rarely exercised on generated tables, on hand-made rows with known results.

All ids, payloads and places are made up for the tests.
"""

from __future__ import annotations

import hashlib

from conftest import raw_frame, rows_of, ts

from cityflow import jobs
from cityflow.plans import incident_reports as IR
from cityflow.plans import staging as S
from cityflow.plans import transit_reports as TR
from cityflow.plans import weather_reports as WR
from cityflow.sources import landing as L
from cityflow.sources.raw import INCIDENTS_SOURCE, TRANSIT_SOURCE, WEATHER_SOURCE


def test_precipitation_punctuality_splits_wet_and_dry_hours(spark):
    transit = spark.createDataFrame(
        [("N", 0, ts("08:05")), ("N", 301, ts("08:50")), ("N", 100, ts("09:10")), ("N", -61, ts("10:00")), ("N", None, ts("08:10")),
         ("J", 300, ts("08:00")), (None, 5, ts("08:00")), ("J", 7, None), ("J", 8, ts("11:00"))],
        "route_id string, arrival_delay_seconds bigint, recorded_at timestamp",
    )
    weather = spark.createDataFrame(
        [(ts("08:00"), 0.2), (ts("09:00"), 0.0), (ts("10:00"), 1.5), (ts("11:00"), None)], "recorded_at timestamp, precipitation_mm double"
    )
    assert rows_of(WR.precipitation_punctuality(transit, weather)) == [
        ("J", "wet", 1, 300.0, 100.0),
        ("N", "dry", 1, 100.0, 100.0),
        ("N", "wet", 3, 80.0, 33.33),
    ]


def test_duplicate_files_list_every_path_of_a_content(spark):
    listing = spark.createDataFrame(
        [("b", ts("08:00"), 2, b"{}"), ("a", ts("09:00"), 2, b"{}"), ("c", ts("08:30"), 2, b"[]")],
        "path string, modification_time timestamp, length bigint, content binary",
    )
    digest = hashlib.sha256(b"{}").hexdigest()
    assert rows_of(L.landing_duplicate_files(listing)) == [(digest, 2, ["a", "b"], ts("08:00"), ts("09:00"), 2)]


def test_daily_active_trips_are_near_the_exact_count(spark, data_root):
    data = f"{data_root}/sf0.001"
    exact = jobs.stg_transit(spark, data).where("recorded_at is not null").selectExpr("date(recorded_at) as date", "trip_id").distinct().groupBy("date").count()
    want = dict(map(tuple, exact.collect()))
    got = {r.date: r.approx_trip_count for r in jobs.approx_daily_active_trips(spark, data).collect()}
    assert got.keys() == want.keys() and len(want) > 0
    assert all(abs(got[d] - n) <= max(1, 0.03 * n) for d, n in want.items())


def test_resolution_hours_end_at_the_first_closed_version(spark):
    def record(status: str, updated: str) -> dict:
        return {"service_request_id": "r1", "requested_datetime": "2026-04-06T00:00:00.000", "status_description": status,
                "service_name": "Lights", "neighborhoods_sffind_boundaries": "Hill", "updated_datetime": updated}

    pulls = [("10:00", [record("Open", "2026-04-06T01:00:00.000")]), ("12:00", [record("Closed", "2026-04-06T06:00:00.000")]),
             ("14:00", [record("Closed", "2026-04-06T09:00:00.000")])]
    rows = S.flatten_incidents(raw_frame(spark, INCIDENTS_SOURCE, pulls + pulls[1:2]), updates=True)
    found = IR.incident_resolution_hours(rows).first().asDict()
    assert (found["neighborhood"], found["service_name"], found["request_count"]) == ("Hill", "Lights", 1)
    assert 6.0 in found.values()


def test_weather_feed_lag_reads_broken_times_as_null(spark):
    pulls = {
        "08:10": {"current_weather": {"time": "2026-04-06T08:00"}, "hourly": {"time": ["2026-04-06T09:00", "2026-04-06T08:00"]}},
        "08:20": {"current_weather": {"time": "soon"}, "hourly": {}},
    }
    found = {r.ingested_at: r for r in WR.weather_feed_lag(raw_frame(spark, WEATHER_SOURCE, pulls)).collect()}
    whole, broken = found[ts("08:10")], found[ts("08:20")]
    assert (whole.lag_minutes, whole.first_forecast_hour, whole.last_forecast_hour, whole.hour_count) == (10.0, ts("08:00"), ts("09:00"), 2)
    assert (broken.current_weather_time, broken.lag_minutes, broken.hour_count) == (None, None, 0)


def test_stale_snapshots_parse_each_payload_once(spark):
    header = lambda seconds: {"Header": {"Timestamp": seconds}, "Entities": []}
    pulls = [("08:00", header(1000)), ("08:15", header(900)), ("08:15", header(900)), ("08:30", header(1100)), ("08:45", {"Entities": []})]
    stale = TR.transit_stale_snapshots(raw_frame(spark, TRANSIT_SOURCE, pulls))
    assert [(r.ingested_at, r.staleness_seconds) for r in stale.collect()] == [(ts("08:15"), 100)]
    assert "parseJson" not in stale._jdf.queryExecution().executedPlan().toString()
