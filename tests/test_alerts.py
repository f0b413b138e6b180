"""Quality alerts on hand-made pulls, in any order, with replays."""

from __future__ import annotations

import itertools

from conftest import raw_frame, rows_of, ts

from cityflow.sources.raw import RAW_SCHEMA
from cityflow.streaming import alerts as A


def request(i, status="Open"):
    return {"service_request_id": i, "requested_datetime": "2026-04-06T10:00:00", "status_description": status}


def pulls(spark):
    weather = {"hourly": {"time": ["2026-04-06T00:00", None, "2026-04-06T02:00"], "temperature_2m": [1.0, 2.0]}}
    transit = {"Entities": [7, {"TripUpdate": {"Trip": {"RouteId": "N"}, "StopTimeUpdates": [{"StopId": "a"}, {"StopId": {}}]}}]}
    incidents = [("08:00", [request("1"), request("2")]), ("09:00", [request("2"), request("3"), request("3"), 7, None]), ("10:00", [request("4", None)]), ("09:00", [request("5")]), ("11:00", [request("5")])]
    return [raw_frame(spark, "open_meteo", {"08:00": weather}), raw_frame(spark, "511_transit", [("08:00", transit)] * 2), *[raw_frame(spark, "sf_311", [p]) for p in incidents]]


EXPECTED = [
    ("stg_incidents", "requested_datetime", "not_null", "09:00", 2),
    ("stg_incidents", "service_request_id", "not_null", "09:00", 2),
    ("stg_incidents", "service_request_id", "unique", "09:00", 2),
    ("stg_incidents", "service_request_id", "unique", "11:00", 1),
    ("stg_incidents", "status", "not_null", "09:00", 2),
    ("stg_incidents", "status", "not_null", "10:00", 1),
    ("stg_transit", "stop_id", "not_null", "08:00", 1),
    ("stg_transit", "trip_id", "not_null", "08:00", 2),
    ("stg_weather", "recorded_at", "not_null", "08:00", 1),
    ("stg_weather", "temperature_c", "not_null", "08:00", 1),
]


def test_alerts_do_not_depend_on_order_or_replays(spark, tmp_path):
    parts = pulls(spark)
    want = [(m, c, r, ts(at), n) for m, c, r, at, n in EXPECTED]
    for k, order in enumerate((range(7), reversed(range(7)), (3, 2, 0, 3, 5, 6, 4, 1))):
        root = f"{tmp_path}/{k}"
        for batch_id, i in enumerate(order):
            A.check_batch(parts[i], root, batch_id)
        A.check_batch(parts[i], root, batch_id)  # the last batch again, as after a failure
        assert rows_of(A.alerts(spark, root)) == want
        assert rows_of(A.repeated_ids(spark, root)) == [("2", ts("09:00")), ("3", ts("09:00")), ("5", ts("11:00"))]


def test_stream_resumes_after_a_stop(spark, tmp_path):
    folder, root = f"{tmp_path}/raw", f"{tmp_path}/state"
    parts = iter(pulls(spark))
    for count in (3, 4, 0):
        for part in itertools.islice(parts, count):
            part.coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", "2").parquet(folder)
        A.stream_alerts([stream], root, f"{root}/_checkpoint").awaitTermination()
    assert [tuple(r)[4] for r in rows_of(A.alerts(spark, root))] == [n for *_, n in EXPECTED]


def test_nothing_read_no_alerts(spark, tmp_path):
    assert A.alerts(spark, str(tmp_path)).count() == 0
