"""Every keyed model and report has exactly one row per key (NULL keys compare equal)."""

from __future__ import annotations

import os

import pytest

from cityflow import jobs

GRAINS = {
    "stg_transit": ["trip_id", "stop_id", "recorded_at"],
    "stg_weather": ["recorded_at"],
    "stg_incidents": ["service_request_id"],
    "dim_date": ["date_hour"],
    "dim_route": ["route_id"],
    "dim_stop": ["stop_id"],
    "dim_neighborhood": ["neighborhood"],
    "fact_transit_performance": ["date_hour", "route_id"],
    "fact_incident_trends": ["date", "neighborhood", "service_name"],
    "network_hourly_punctuality": ["date_hour"],
    "stop_hourly_punctuality": ["date_hour", "stop_id"],
    "stop_performance": ["stop_id"],
    "route_daily_performance": ["date", "route_id"],
    "route_rush_hour_punctuality": ["route_id", "is_rush_hour"],
    "transit_weekday_hour_profile": ["day_of_week_num", "hour"],
    "route_on_time_rolling_7day": ["route_id", "date"],
    "top_delayed_routes_daily": ["date", "rank"],
    "route_stop_counts": ["stop_id", "route_id"],
    "stop_route_ties": ["stop_id"],
    "trip_summary": ["trip_id"],
    "transit_corrections": ["trip_id", "stop_id", "recorded_at"],
    "agency_open_backlog": ["agency_responsible"],
    "neighborhood_open_backlog": ["neighborhood"],
    "incident_coordinate_quality": ["neighborhood"],
    "neighborhood_rolling_7day": ["neighborhood", "date"],
    "neighborhood_top_services": ["neighborhood", "rank"],
    "incident_weekday_weekend": ["neighborhood", "is_weekend"],
    "incident_status_history": ["service_request_id"],
    "incident_scd2": ["service_request_id", "valid_from"],
    "incident_closure_lag": ["neighborhood", "service_name"],
    "incident_agency_resolution_sla": ["agency_responsible", "service_name"],
    "incident_resolution_hours": ["neighborhood", "service_name"],
    "incident_id_repeats": ["service_request_id"],
    "weather_daily_summary": ["date"],
    "forecast_revision_spread": ["recorded_at"],
    "forecast_error_by_lead": ["lead_day"],
    "duplicate_envelopes": ["source", "payload_sha256"],
    "pull_size_daily": ["source", "date"],
    "pull_cadence_gaps": ["source", "gap_start"],
    "daily_feed_coverage": ["date"],
    "payload_shape_checks": ["ingested_at", "source", "path", "problem"],
    "quality_report": ["model", "column_name", "rule"],
    "schema_drift_report": ["source", "path", "kind"],
    "incident_nearest_repeat": ["service_request_id"],
    "route_headway_regularity": ["route_id", "stop_id"],
    "segment_running_times": ["route_id", "from_stop_id", "to_stop_id"],
    "warehouse_sql": ["date"],
    "warehouse_last_day_changes": ["table_name"],
    "landing_rejects": ["path"],
    "landing_duplicate_files": ["content_sha256"],
}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(GRAINS))
def test_one_row_per_key(spark, data_root, name, size):
    folder = f"{data_root}/{size}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {size} tables")
    df = getattr(jobs, name)(spark, folder)
    keys = GRAINS[name]
    rows = df.select(*keys).collect()
    assert len(rows) == len({tuple(r) for r in rows})
