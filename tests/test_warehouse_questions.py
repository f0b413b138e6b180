"""Ad hoc SQL over the models by name, and the comparison of two warehouse states."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.errors import ParseException

from conftest import raw_frame, rows_of
from fixtures import INCIDENT_PULLS, TRANSIT_PULLS, WEATHER_PULLS

from cityflow import jobs
from cityflow.operators.compare import count_changes


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("raw"))
    for name, pulls in (("transit", TRANSIT_PULLS), ("weather", WEATHER_PULLS), ("incidents", INCIDENT_PULLS)):
        raw_frame(spark, name, pulls).coalesce(1).write.parquet(f"{out}/{name}_raw.parquet")
    return out


def test_default_statement_sums_up_city_days(spark, folder):
    days = {str(r.date): tuple(r)[1:] for r in jobs.warehouse_sql(spark, folder).collect()}
    assert set(days) == {"2026-04-06", "2026-04-07"}
    assert days["2026-04-07"] == ("Tuesday", 0, None, 1, None)
    name, updates, delay, requests, rain = days["2026-04-06"]
    assert (name, updates, requests) == ("Monday", 6, 3) and rain == pytest.approx(0.4)
    assert delay == pytest.approx((-60 + 300 + 301 - 61 + 0 + 10) / 6)


def test_all_names_answer_and_stay_readable(spark, folder):
    names = ["dim_date", "stg_weather", "stg_transit", "stg_incidents", "dim_route", "dim_stop", "dim_neighborhood", "fact_transit_performance", "fact_incident_trends"]
    for name in names:
        assert rows_of(jobs.warehouse_sql(spark, folder, f"SELECT count(*) FROM {name};")) == rows_of(spark.sql(f"SELECT count(*) FROM {name}"))
    joined = jobs.warehouse_sql(spark, folder, "WITH r AS (SELECT * FROM dim_route) SELECT s.stop_id, r.first_seen FROM dim_stop s JOIN r USING (route_id) ORDER BY 1 -- by stop")
    assert [r.stop_id for r in joined.collect()] == ["s1", "s2", "s3"]
    assert "raw_data" not in jobs.warehouse_sql(spark, folder, "SELECT max(hour) FROM dim_date")._jdf.queryExecution().toString()


@pytest.mark.parametrize("statement", ["DROP VIEW dim_route", "SELECT 1; SELECT 2", "INSERT INTO dim_route SELECT 1"])
def test_only_a_select_is_run(spark, folder, statement):
    with pytest.raises(ParseException):
        jobs.warehouse_sql(spark, folder, statement)


def test_changes_by_key(spark):
    schema = "k string, d date, x double, n long"
    day = dt.date(2026, 4, 6)
    before = [("same", day, 0.1 + 0.2, 1), (None, None, None, 1), ("gone", day, 1.0, 1), ("null", day, None, 1), ("int", day, 1.0, 1), ("far", day, 1.0, 1), ("zero", day, 0.0, None)]
    now = [("same", day, 0.3, 1), (None, None, None, 1), ("new", day, 1.0, 1), ("null", day, 0.0, 1), ("int", day, 1.0, 2), ("far", day, 1.0 + 1e-8, 1), ("zero", day, -0.0, None)]
    changed = lambda a, b: tuple(count_changes(spark.createDataFrame(a, schema), spark.createDataFrame(b, schema), ["k", "d"]).first())
    assert changed(now, before) == (1, 1, 3, 3)
    assert changed([], []) == (0, 0, 0, 0) and changed(now, []) == (7, 0, 0, 0)
