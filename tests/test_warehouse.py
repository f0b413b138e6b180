"""Warehouse models on hand-made payloads: dimensions, facts, calendar and the quality suite."""

from __future__ import annotations

import datetime as dt

from cityflow.plans import quality as Q
from cityflow.plans import staging as S
from cityflow.plans import warehouse as W
from cityflow.sources.raw import INCIDENTS_SOURCE, TRANSIT_SOURCE, WEATHER_SOURCE
from conftest import raw_frame, rows_of, ts
from fixtures import INCIDENT_PULLS, TRANSIT_PULLS, WEATHER_PULLS


def _staged(spark):
    return (
        S.stg_transit(raw_frame(spark, TRANSIT_SOURCE, TRANSIT_PULLS)),
        S.stg_weather(raw_frame(spark, WEATHER_SOURCE, WEATHER_PULLS)),
        S.stg_incidents(raw_frame(spark, INCIDENTS_SOURCE, INCIDENT_PULLS)),
    )


def test_fact_transit_performance(spark):
    transit, _, _ = _staged(spark)
    got = rows_of(W.fact_transit_performance(transit))
    assert got == [
        (ts("08:00"), "N", 541 / 3, 301, 2, 3, 66.67),
        (ts("09:00"), None, 10.0, 10, 1, 1, 100.0),
        (ts("09:00"), "J", -30.5, 0, 1, 2, 50.0),
    ]


def test_dim_route_and_stop(spark):
    transit, _, _ = _staged(spark)
    assert rows_of(W.dim_route(transit)) == [("J", ts("09:00"), ts("09:00")), ("N", ts("08:00"), ts("08:10"))]
    assert rows_of(W.dim_stop(transit)) == [
        ("s1", "N", ts("08:00"), ts("09:00")),
        ("s2", "N", ts("08:00"), ts("08:10")),
        ("s3", "J", ts("08:00"), ts("09:00")),
        ("s4", None, ts("09:00"), ts("09:00")),
    ]


def test_incident_models(spark):
    _, _, incidents = _staged(spark)
    assert rows_of(W.fact_incident_trends(incidents)) == [
        (dt.date(2026, 4, 6), "Mission", "Graffiti", 3, None, 1, 1),
        (dt.date(2026, 4, 7), "Sunset", None, 1, None, 0, 1),
    ]
    assert rows_of(W.dim_neighborhood(incidents)) == [("Mission", 37.5, -122.5, 3), ("Sunset", None, None, 1)]


def test_calendar(spark):
    cal = W.dim_date(spark)
    assert cal.columns == W.DIM_DATE_COLUMNS
    assert cal.count() == 26_304
    assert cal.where("is_weekend").count() == 7_488
    assert cal.where("is_rush_hour").count() == 7_672
    assert cal.where("is_weekend and is_rush_hour").count() == 2_184
    first = cal.orderBy("date_hour").first()
    assert first.day_of_week == "Monday" and first.day_of_week_num == 1 and first.hour == 0


def test_quality_report_on_fixtures(spark):
    transit, weather, incidents = _staged(spark)
    report = Q.check_report(W.warehouse_models(spark, transit, weather, incidents))
    rows = report.collect()
    assert len(rows) == 22
    failing = sorted((r.model, r.column_name) for r in rows if not r.passed)
    assert failing == [
        ("fact_incident_trends", "service_name"),
        ("fact_transit_performance", "route_id"),
        ("stg_incidents", "status"),
        ("stg_transit", "route_id"),
        ("stg_weather", "temperature_c"),
    ]
    assert all(r.failures == 1 for r in rows if not r.passed)


def test_payload_shape_checks_on_fixtures(spark):
    raws = {
        WEATHER_SOURCE: raw_frame(spark, WEATHER_SOURCE, WEATHER_PULLS),
        TRANSIT_SOURCE: raw_frame(spark, TRANSIT_SOURCE, TRANSIT_PULLS),
        INCIDENTS_SOURCE: raw_frame(spark, INCIDENTS_SOURCE, {**INCIDENT_PULLS, "2026-04-10 02:00:00": {"a": 1}}),
    }
    got = rows_of(Q.payload_shape_checks(raws))
    assert got == [
        (ts("00:30"), WEATHER_SOURCE, "$.current_weather", "missing"),
        (ts("09:30"), TRANSIT_SOURCE, "$.Entities", "missing"),
        (ts("2026-04-10 02:00:00"), INCIDENTS_SOURCE, "$", "wrong_kind"),
    ]
