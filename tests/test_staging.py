"""Staging models on hand-made payloads: flattening, typing, latest-wins and ties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cityflow.functions import json as J
from cityflow.plans import staging as S
from cityflow.sources.raw import INCIDENTS_SOURCE, TRANSIT_SOURCE, WEATHER_SOURCE, spread_payloads
from conftest import raw_frame, rows_of, ts
from fixtures import INCIDENT_PULLS, TRANSIT_PULLS, WEATHER_PULLS


def test_stg_weather_latest_pull_wins_even_with_null(spark):
    out = S.stg_weather(raw_frame(spark, WEATHER_SOURCE, WEATHER_PULLS))
    assert out.columns == S.WEATHER_COLUMNS
    assert rows_of(out) == [
        (ts("00:00"), 11.0, 0.0, 4.0, 80.0, ts("00:00")),
        (ts("01:00"), None, 0.4, 6.0, None, ts("00:15")),
        (ts("02:00"), 9.5, None, 7.0, None, ts("00:15")),
    ]


def test_stg_transit_flattens_and_keeps_latest(spark):
    out = S.stg_transit(raw_frame(spark, TRANSIT_SOURCE, TRANSIT_PULLS))
    assert out.columns == S.TRANSIT_COLUMNS
    t8, t810, t9 = ts("08:00"), ts("08:10"), ts("09:00")
    assert rows_of(out) == [
        ("t1", "N", "s1", -60, None, t8, ts("08:15")),
        ("t1", "N", "s2", 300, None, t8, ts("09:15")),
        ("t1", "N", "s3", None, 20, t8, ts("08:15")),
        ("t2", "N", "s1", 301, None, t810, ts("08:15")),
        ("t2", "N", "s2", None, None, t810, ts("08:15")),
        ("t3", "J", "s1", -61, None, t9, ts("09:15")),
        ("t3", "J", "s3", 0, None, t9, ts("09:15")),
        ("t4", None, "s4", 10, None, t9, ts("09:15")),
    ]


def test_stg_incidents_whole_record_wins(spark):
    out = S.stg_incidents(raw_frame(spark, INCIDENTS_SOURCE, INCIDENT_PULLS))
    assert out.columns == S.INCIDENT_COLUMNS
    got = {r.service_request_id: r for r in out.collect()}
    assert sorted(got) == ["1", "2", "3", "4", "5"]
    assert got["1"].status == "CLOSED" and got["1"].address is None
    assert got["2"].latitude is None and got["2"].longitude == -122.25
    assert got["3"].status is None and got["3"].address is None
    assert got["1"].source == "Web"
    assert str(got["2"].requested_datetime) == "2026-04-06 23:59:59.999000"


def test_delay_text_is_lenient(spark):
    pulls = {"08:00": {"Entities": [{"TripUpdate": {"Trip": {"TripId": "t", "RouteId": "R"}, "Timestamp": "1775462400",
        "StopTimeUpdates": [{"StopId": s, "Arrival": {"Delay": d}} for s, d in
                            [("a", "12"), ("b", "late"), ("c", ""), ("d", 1.5), ("e", "-30.0"), ("f", -7), ("g", {"x": 1})]]}}]}}
    out = S.stg_transit(raw_frame(spark, TRANSIT_SOURCE, pulls))
    got = {r.stop_id: r.arrival_delay_seconds for r in out.collect()}
    assert got == {"a": 12, "b": None, "c": None, "d": None, "e": None, "f": -7, "g": None}
    assert {r.recorded_at for r in out.collect()} == {ts("08:00")}


def test_same_key_twice_in_one_pull_keeps_smallest_delay(spark):
    pulls = {"08:00": {"Entities": [{"TripUpdate": {"Trip": {"TripId": "t", "RouteId": "R"}, "Timestamp": 1775462400,
        "StopTimeUpdates": [{"StopId": "s", "Arrival": {"Delay": 9}}, {"StopId": "s", "Arrival": {"Delay": 5}}]}}]}}
    out = S.stg_transit(raw_frame(spark, TRANSIT_SOURCE, pulls))
    assert [r.arrival_delay_seconds for r in out.collect()] == [5]


@pytest.mark.parametrize(
    "source,payload",
    [
        (WEATHER_SOURCE, {"hourly": {"time": ["2026-04-06T00:00"], "temperature_2m": ["warm"]}}),
        (TRANSIT_SOURCE, {"Entities": [{"TripUpdate": {"Trip": {"TripId": "t"}, "Timestamp": "soon", "StopTimeUpdates": [{}]}}]}),
        (INCIDENTS_SOURCE, [{"service_request_id": "1", "requested_datetime": "yesterday"}]),
    ],
)
def test_strict_values_fail_the_job(spark, source, payload):
    model = {WEATHER_SOURCE: S.stg_weather, TRANSIT_SOURCE: S.stg_transit, INCIDENTS_SOURCE: S.stg_incidents}[source]
    with pytest.raises(Exception):
        model(raw_frame(spark, source, {"00:00": payload})).collect()


def test_incident_object_payload_gives_no_rows(spark):
    out = S.stg_incidents(raw_frame(spark, INCIDENTS_SOURCE, {"00:00": {"service_request_id": "1"}}))
    assert out.count() == 0


def test_latest_ignores_input_order_and_duplicates(spark):
    raw = raw_frame(spark, TRANSIT_SOURCE, TRANSIT_PULLS)
    doubled = raw.unionByName(raw).orderBy(F.rand(7)).repartition(5)
    assert rows_of(S.stg_transit(doubled)) == rows_of(S.stg_transit(raw))


def test_versions_count_each_distinct_envelope_once(spark):
    raw = raw_frame(spark, TRANSIT_SOURCE, TRANSIT_PULLS)
    versions = S.transit_update_versions(raw.unionByName(raw))
    # 5 stop updates with a trip in the first pull (t1: 3, t2: 2), 4 in the second; the drifted pull has none.
    assert versions.count() == 9
    assert versions.columns[3] == "stop_sequence"


def test_weather_vintages_lead_hours(spark):
    out = S.weather_forecast_vintages(raw_frame(spark, WEATHER_SOURCE, WEATHER_PULLS))
    got = sorted((r.recorded_at, r.ingested_at, r.lead_hours) for r in out.collect())
    assert len(got) == 4
    assert (ts("02:00"), ts("00:15"), 1.75) in got


def test_flatten_parses_each_payload_once(spark):
    plan = S.stg_weather(raw_frame(spark, WEATHER_SOURCE, WEATHER_PULLS))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_spreading_payloads_changes_no_row(spark):
    raw = raw_frame(spark, "511_transit", TRANSIT_PULLS)
    one, many = raw.coalesce(1), raw.repartition(4 * spark.sparkContext.defaultParallelism)
    assert spread_payloads(one).rdd.getNumPartitions() > 1
    assert spread_payloads(many).rdd.getNumPartitions() == many.rdd.getNumPartitions()
    assert rows_of(spread_payloads(one)) == rows_of(spread_payloads(many)) == rows_of(raw)


def test_epoch_times_may_have_an_exponent(spark):
    values = spark.createDataFrame([(f'{{"t": {v}}}',) for v in ("1775462400", '"1775462400"', "1.7754624e9", "null", "{}")], "j string")
    seconds = values.select(F.unix_seconds(J.epoch_seconds(J.parse("j"), "$.t")).alias("s"))
    assert [r.s for r in seconds.collect()] == [1775462400] * 3 + [None] * 2
