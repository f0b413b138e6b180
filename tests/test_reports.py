"""Reports without reference SQL, checked against brute-force formulations and hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cityflow import jobs
from cityflow.operators.sequence import next_value, prior_max, with_date_bucket
from cityflow.plans import incident_reports as IR
from cityflow.plans import staging as S
from cityflow.plans import transit_reports as TR
from cityflow.plans import weather_reports as WR
from cityflow.sources import landing as L
from cityflow.sources.raw import INCIDENTS_SOURCE, read_raw, table_path
from conftest import raw_frame, rows_of


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_prior_max_and_next_value_match_a_global_window(spark):
    rows = [(dt.datetime(2026, 3, 1 + i // 5, (i * 7) % 24, i % 60), "a" if i % 3 else "b", (i * 37) % 101) for i in range(60)]
    df = spark.createDataFrame(rows, "ts timestamp, g string, v int").dropDuplicates(["ts", "g"])
    got = prior_max(with_date_bucket(df, "ts"), "ts", "v", "pm", groups=["g"])
    w = Window.partitionBy("g").orderBy(F.unix_micros("ts")).rangeBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("pm", F.max("v").over(w))
    assert rows_of(got.select("ts", "g", "v", "pm")) == rows_of(want.select("ts", "g", "v", "pm"))
    nxt = next_value(with_date_bucket(df.select("g", "ts"), "ts"), "ts", "nx", groups=["g"])
    want_next = df.select("g", "ts").withColumn("nx", F.lead("ts").over(Window.partitionBy("g").orderBy("ts")))
    assert rows_of(nxt.select("g", "ts", "nx")) == rows_of(want_next)


def test_transit_corrections_latest_delay_is_the_staged_delay(spark, sf):
    raw = read_raw(spark, table_path(sf, "transit_raw"))
    corrections = TR.transit_corrections(S.transit_update_versions(raw))
    assert corrections.count() > 0
    staged = S.stg_transit(raw)
    cond = [
        corrections.trip_id.eqNullSafe(staged.trip_id),
        corrections.stop_id.eqNullSafe(staged.stop_id),
        corrections.recorded_at.eqNullSafe(staged.recorded_at),
    ]
    joined = corrections.join(staged, cond, "left")
    mismatched = joined.where(~corrections.latest_delay.eqNullSafe(staged.arrival_delay_seconds))
    assert mismatched.count() == 0
    assert corrections.where("distinct_delays < 2 or min_delay >= max_delay").count() == 0


def test_status_history_last_status_is_the_staged_status(spark, sf):
    raw = read_raw(spark, table_path(sf, "incidents_raw"))
    history = IR.incident_status_history(S.incident_record_versions(raw))
    staged = S.stg_incidents(raw).select("service_request_id", "status")
    assert history.count() == staged.count()
    joined = history.join(staged, "service_request_id")
    assert joined.where(~F.col("last_status").eqNullSafe(F.col("status"))).count() == 0


def test_scd2_current_run_is_the_staged_status(spark, sf):
    raw = read_raw(spark, table_path(sf, "incidents_raw"))
    scd2 = IR.incident_scd2(S.incident_record_versions(raw))
    current = scd2.where("is_current").select("service_request_id", F.col("status").alias("cur"))
    staged = S.stg_incidents(raw).select("service_request_id", "status")
    assert current.count() == staged.count()
    assert current.join(staged, "service_request_id").where(~F.col("cur").eqNullSafe(F.col("status"))).count() == 0
    w = Window.partitionBy("service_request_id").orderBy("valid_from")
    runs = scd2.withColumn("prev", F.lag("status").over(w)).withColumn("n", F.row_number().over(w))
    assert runs.where((F.col("n") > 1) & F.col("status").eqNullSafe(F.col("prev"))).count() == 0


def test_reopened_on_made_up_history(spark):
    # Made-up status history of three requests over four pulls.
    pulls = {
        "2026-04-01 02:00:00": [{"service_request_id": "a", "status_description": "Open"},
                                {"service_request_id": "b", "status_description": "Closed"},
                                {"service_request_id": "c", "status_description": "Closed"}],
        "2026-04-02 02:00:00": [{"service_request_id": "a", "status_description": "Closed"},
                                {"service_request_id": "b"},
                                {"service_request_id": "c", "status_description": "closed "}],
        "2026-04-03 02:00:00": [{"service_request_id": "a", "status_description": "Open"},
                                {"service_request_id": "b", "status_description": "CLOSED"}],
        "2026-04-04 02:00:00": [{"service_request_id": "a", "status_description": "closed"},
                                {"service_request_id": "b", "status_description": "Open"}],
    }
    for recs in pulls.values():
        for r in recs:
            r["requested_datetime"] = "2026-03-31T10:00:00.000"
    versions = S.incident_record_versions(raw_frame(spark, INCIDENTS_SOURCE, pulls))
    out = {r.service_request_id: r for r in IR.incident_reopened(IR.incident_scd2(versions)).collect()}
    assert sorted(out) == ["a", "b", "c"]
    assert out["a"].reopen_count == 1 and out["a"].current_status == "closed"
    assert out["a"].closed_at == dt.datetime(2026, 4, 2, 2) and out["a"].reopened_at == dt.datetime(2026, 4, 3, 2)
    assert out["b"].reopen_count == 1 and out["b"].closed_at == dt.datetime(2026, 4, 1, 2)
    assert out["b"].reopened_at == dt.datetime(2026, 4, 4, 2) and out["b"].current_status == "Open"
    assert out["c"].reopen_count == 1 and out["c"].reopened_at == dt.datetime(2026, 4, 2, 2)


def test_forecast_latest_temperature_is_the_staged_one(spark, sf):
    raw = read_raw(spark, table_path(sf, "weather_raw"))
    spread = WR.forecast_revision_spread(S.weather_forecast_vintages(raw))
    staged = S.stg_weather(raw).select("recorded_at", "temperature_c")
    assert spread.count() == staged.count()
    joined = spread.join(staged, "recorded_at")
    assert joined.where(~F.col("latest_temperature_c").eqNullSafe(F.col("temperature_c"))).count() == 0


def test_approximate_counts_stay_within_their_bounds(spark, sf):
    exact = jobs.fact_transit_performance(spark, sf).select("date_hour", "route_id", "trip_count")
    approx = jobs.approx_trip_counts(spark, sf)
    joined = approx.join(exact, [approx.date_hour.eqNullSafe(exact.date_hour), approx.route_id.eqNullSafe(exact.route_id)])
    bad = joined.where(
        (F.abs(F.col("approx_trip_count") - F.col("trip_count")) > F.ceil(F.col("trip_count") * 0.05))
        | (F.col("approx_trip_count") > F.col("stop_update_count"))
    )
    assert joined.count() == exact.count() and bad.count() == 0


def test_percentiles_bracket_their_ranks(spark, sf):
    staged = jobs.stg_transit(spark, sf).where("arrival_delay_seconds is not null and route_id is not null")
    pct = jobs.route_delay_percentiles(spark, sf)
    for p, col in [(0.5, "p50_delay_seconds"), (0.9, "p90_delay_seconds"), (0.95, "p95_delay_seconds")]:
        ranks = staged.join(pct.select("route_id", "stop_update_count", col), "route_id").groupBy("route_id", "stop_update_count", col).agg(
            F.count_if(F.col("arrival_delay_seconds") <= F.col(col)).alias("at_or_below"),
            F.count_if(F.col("arrival_delay_seconds") < F.col(col)).alias("below"),
        )
        target = F.ceil(F.col("stop_update_count") * p)
        slack = F.ceil(F.col("stop_update_count") * 0.01)
        bad = ranks.where((F.col("at_or_below") < target - slack) | (F.col("below") > target + slack))
        assert bad.count() == 0


def test_landing_classification(spark):
    # Made-up landed files covering each reject reason and the accepted edge cases.
    files = [
        ("landing/transit/dt=2026-04-06/a.json", b'\xef\xbb\xbf{"Entities": []}'),
        ("landing/weather/dt=2026-04-06/b.json", b'  {"hourly": {}}\n'),
        ("landing/incidents/dt=2026-04-06/c.json", b'[{"a": 1, "a": 2}]'),
        ("landing/incidents/dt=2026-04-06/d.json", b"\xff\xfe{}"),
        ("landing/weather/dt=2026-04-06/e.json", b""),
        ("landing/weather/dt=2026-04-06/f.json", b"\xef\xbb\xbf \n"),
        ("landing/transit/dt=2026-04-06/g.json", b'{"a":1} x'),
        ("landing/transit/dt=2026-04-06/h.json", b"{bad"),
        ("landing/transit/dt=2026-04-06/i.json", b"NaN"),
        ("landing/transit/dt=2026-04-06/j.json", b"<html>error</html>"),
    ]
    when = dt.datetime(2026, 4, 6, 8)
    listing = spark.createDataFrame(
        [(p, when, len(c), bytearray(c)) for p, c in files], "path string, modification_time timestamp, length bigint, content binary"
    )
    classified = L.classify(listing)
    accepted = {r.path.split("/")[-1]: r for r in L.accepted_envelopes(classified).collect()}
    rejected = {r.path.split("/")[-1]: r.reason for r in L.rejected_files(classified).collect()}
    assert sorted(accepted) == ["a.json", "b.json", "c.json"]
    assert accepted["a.json"].raw_data == '{"Entities": []}' and accepted["a.json"].source == "511_transit"
    assert accepted["c.json"].raw_data == '[{"a": 1, "a": 2}]'
    assert rejected == {
        "d.json": "invalid_utf8",
        "e.json": "empty",
        "f.json": "empty",
        "g.json": "invalid_json",
        "h.json": "invalid_json",
        "i.json": "invalid_json",
        "j.json": "invalid_json",
    }


def test_name_variants_fold_only_composition(spark):
    # Made-up neighborhood names: one composed/decomposed pair, one case-only pair.
    composed, decomposed = "Portolá Hill", "Portolá Hill"
    rows = [(composed,), (composed,), (decomposed,), ("North Dell",), ("north dell",), (None,)]
    incidents = spark.createDataFrame(rows, "neighborhood string")
    got = rows_of(IR.neighborhood_name_variants(incidents))
    assert got == sorted([(composed, composed, 2, 2), (decomposed, composed, 1, 2)])


def test_daily_feed_coverage_has_every_day(spark, sf):
    cov = jobs.daily_feed_coverage(spark, sf)
    assert cov.count() == 23
    assert cov.where("weather_hours is null or transit_pulls is null").count() == 0
    total = cov.agg(F.sum("transit_updates")).first()[0]
    staged = jobs.stg_transit(spark, sf).where("recorded_at >= '2026-03-01' and recorded_at < '2026-03-24'").count()
    assert total == staged


def test_read_landing_folder(spark, tmp_path):
    # Made-up saved responses in a landing folder, one valid and one cut off per feed folder.
    for feed, good in [("transit", b'\xef\xbb\xbf{"Entities": []}'), ("incidents", b"[]")]:
        folder = tmp_path / "landing" / feed / "dt=2026-04-06"
        folder.mkdir(parents=True)
        (folder / "ok.json").write_bytes(good)
        (folder / "cut.json").write_bytes(b'{"Entities": [')
    listing = L.read_landing(spark, str(tmp_path / "landing"))
    assert listing.columns == L.LISTING_COLUMNS
    classified = L.classify(listing)
    ok = {(r.source, r.raw_data) for r in L.accepted_envelopes(classified).collect()}
    assert ok == {("511_transit", '{"Entities": []}'), ("sf_311", "[]")}
    bad = {(r.feed, r.reason) for r in L.rejected_files(classified).collect()}
    assert bad == {("transit", "invalid_json"), ("incidents", "invalid_json")}


def test_pull_audit_flags_empty_and_capped_pulls(spark):
    from cityflow.plans import feed_reports as FR
    from fixtures import INCIDENT_PULLS

    raw = raw_frame(spark, INCIDENTS_SOURCE, INCIDENT_PULLS)
    got = sorted((r.record_count, r.is_empty, r.maybe_truncated) for r in FR.incident_pull_audit(raw.unionByName(raw), limit=5).collect())
    assert got == [(0, True, False), (2, False, False), (5, False, True)]


def test_daily_extract_cutoff_is_inclusive_and_truncated_to_the_second(spark):
    as_of = dt.datetime(2026, 4, 7, 2, 0, 0, 900_000, tzinfo=dt.timezone.utc)
    rows = [
        ("a", dt.datetime(2026, 4, 6, 2, 0, 0)),
        ("b", dt.datetime(2026, 4, 6, 1, 59, 59, 999_000)),
        ("c", dt.datetime(2026, 4, 8, 0, 0, 0)),
    ]
    incidents = spark.createDataFrame(rows, "service_request_id string, requested_datetime timestamp")
    for c in S.INCIDENT_COLUMNS[2:]:
        incidents = incidents.withColumn(c, F.lit(None).cast("string" if c not in ("latitude", "longitude", "ingested_at") else ("double" if c != "ingested_at" else "timestamp")))
    got = [r.service_request_id for r in IR.incident_daily_pull(incidents, as_of=as_of, hours=24, limit=10).collect()]
    assert got == ["a", "c"]
    assert [r.service_request_id for r in IR.incident_daily_pull(incidents, as_of=as_of, limit=1).collect()] == ["a"]


def test_resolution_sla_judges_only_requests_that_had_the_time(spark):
    # All requests are made up for the test.
    request = lambda i, at, status, agency="roads": {"service_request_id": i, "requested_datetime": at, "status_description": status, "agency_responsible": agency, "service_name": "holes"}
    pulls = {
        "2026-04-02 02:00:00": [request("1", "2026-04-01T10:00:00.000", "open"), request("2", "2026-04-01T10:00:00.000", "open"), request("3", None, "closed")],
        "2026-04-04 10:00:00": [request("1", "2026-04-01T10:00:00.000", "Closed"), request("4", "2026-04-03T12:00:00.000", "closed", None)],
        "2026-04-04 10:00:01": [request("1", "2026-04-01T10:00:00.000", "open"), request("2", "2026-04-01T10:00:00.000", "closed")],
        "2026-04-06 11:59:59": [],
    }
    raw = raw_frame(spark, INCIDENTS_SOURCE, pulls)
    got = rows_of(IR.incident_agency_resolution_sla(S.flatten_incidents(raw), raw))
    assert got == [(None, "holes", 1, 0, 0, None), ("roads", "holes", 3, 2, 1, 0.5)]
    assert rows_of(IR.incident_agency_resolution_sla(S.flatten_incidents(raw), raw, hours=71))[0] == (None, "holes", 1, 1, 1, 1.0)
