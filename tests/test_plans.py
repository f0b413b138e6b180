"""Physical plans: each payload parsed once, latest-wins limited before the shuffle, no Python UDFs,
and only the needed columns read."""

from __future__ import annotations

import pytest

from cityflow import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["stg_transit", "stg_weather", "stg_incidents"])
def test_staging_plans(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert plan.count("parseJson") == 1
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize(
    "name",
    ["fact_transit_performance", "dim_stop", "transit_corrections", "incident_status_history", "forecast_error_by_lead", "quality_report"],
)
def test_no_python_in_models(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_raw_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.fact_transit_performance(spark, f"{data_root}/sf0.001")
    scans = [line for line in _plan(df).splitlines() if "FileScan" in line]
    assert len(scans) == 1
    assert "ReadSchema: struct<ingested_at:timestamp,raw_data:string>" in scans[0]


def test_calendar_join_is_broadcast(spark, data_root):
    plan = _plan(jobs.route_rush_hour_punctuality(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
