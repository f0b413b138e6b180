"""Headways and running times on hand-made trips."""

from __future__ import annotations

import math

from conftest import raw_frame

from cityflow.operators.sequence import gaps
from cityflow.plans import arrivals


def trip(trip_id, stops, day="20260406", at=1775462400, route="N"):
    updates = [{"StopId": s, "Arrival": {"Time": t}} for s, t in stops]
    return {"TripUpdate": {"Trip": {"TripId": trip_id, "RouteId": route, "StartDate": day}, "Timestamp": at, "StopTimeUpdates": updates}}


PULLS = [
    ("08:00", {"Entities": [
        trip("a", [("s1", 1000), ("s2", 1100), ("s3", 9100)]),
        trip("b", [("s1", "1600"), ("s2", "soon"), ("s3", 1900)]),
        trip("c", [("s1", 8800), ("s2", 8800)]),
        trip("d", [("s1", 50)], day=None),
        trip("e", [("s1", 70)], day=None),
        trip("f", [("s9", 10), (None, 20)]),
        trip("g", [("s1", 1)], route=None)]}),
    ("08:15", {"Entities": [trip("a", [("s1", 700)], at=1775462000), trip("b", [("s1", 1500)]), trip("b", [("s1", 1400)], at=None)]}),
    ("08:15", {"Entities": [trip("a", [("s1", 700)], at=1775462000), trip("b", [("s1", 1500)]), trip("b", [("s1", 1400)], at=None)]}),
]


def test_headways_follow_the_newest_report(spark):
    got = {r.stop_id: tuple(r)[2:] for r in arrivals.route_headway_regularity(raw_frame(spark, "t", PULLS)).collect()}
    gap = [500, 7300, 20]  # 1000, 1500, 8800 on the dated trips; 50, 70 on those without a date
    mean = sum(gap) / 3
    variation = math.sqrt(sum((g - mean) ** 2 for g in gap) / 3) / mean
    count, headways, average, longest, varied = got["s1"]
    assert (count, headways, longest) == (5, 3, 7300)
    assert math.isclose(average, mean) and math.isclose(varied, variation)
    assert got["s9"] == (1, 0, None, None, None)
    assert got["s3"][:4] == (2, 1, 7200, 7200) and got["s3"][4] == 0


def test_running_times_between_consecutive_stops(spark):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in arrivals.segment_running_times(raw_frame(spark, "t", PULLS)).collect()}
    assert got == {
        ("N", "s1", "s2"): (2, 50.0, 50.0, 100),
        ("N", "s2", "s3"): (1, 8000.0, 8000.0, 8000),
        ("N", "s1", "s3"): (1, 400.0, 400.0, 400),
    }


def test_gaps_do_not_depend_on_the_stretch(spark):
    values = [-7, -7, 0, 3, 3, 12, 50, 51]
    rows = spark.createDataFrame([("g", v) for v in values] + [(None, 5)], "g string, v long")
    for width in (1, 10, 1000):
        assert sorted(r.gap for r in gaps(rows, "v", ["g"], width).collect()) == sorted(b - a for a, b in zip(values, values[1:]))
