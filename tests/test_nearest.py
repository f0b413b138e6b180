"""The nearest earlier event against all pairs. Places and events are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

from cityflow.operators import nearest
from cityflow.operators.nearest import EARTH_RADIUS_M, nearest_earlier
from cityflow.session import stage_once

SCHEMA = "id string, kind string, at timestamp, lat double, lon double, x string, other long"
START = dt.datetime(2026, 4, 6)


def distance(a, b):
    p, q = math.radians(a[3]), math.radians(b[3])
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[4] - b[4]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))


def test_equals_all_pairs(spark):
    draw = random.Random(11)
    places = [(37.7, -122.4)] * 3 + [(37.7 + draw.gauss(0, s), -122.4 + draw.gauss(0, s)) for s in (1e-4, 1e-3, 0.02, 0.3) for _ in range(12)]
    places += [(90.0, 10.0), (90.0, -80.0), (-90.0, 0.0), (10.0, 180.0), (10.0, -180.0), (10.0, 179.9999), (0.0, 0.0)]
    rows = []
    for i in range(500):
        lat, lon = draw.choice(places)
        rows.append((f"r{draw.random():.9f}", draw.choice("aab"), START + dt.timedelta(hours=draw.randrange(0, 120), minutes=draw.choice([0, 0, 30])), lat, lon, "clash", 1))
    got = {r.id: r for r in nearest_earlier(spark.createDataFrame(rows, SCHEMA), "id", ["kind"], "at", "lat", "lon", 24 * 3600).collect()}
    by_id = {r[0]: r for r in rows}
    day = dt.timedelta(hours=24)
    for r in rows:
        before = [o for o in rows if o[1] == r[1] and dt.timedelta(0) <= r[2] - o[2] <= day and (o[2] < r[2] or o[0] < r[0])]
        if not before:
            assert r[0] not in got
            continue
        found, best = got[r[0]], min(distance(r, o) for o in before)
        assert abs(found.distance_m - best) < 1e-3
        ties = [o for o in before if distance(r, o) < best + 1e-3]
        assert found.near_id in {o[0] for o in ties}
        if len({o[3:5] for o in ties}) == 1:  # not a place written in two ways
            assert found.near_id == min(o[0] for o in ties)
        assert found.apart_us == (r[2] - by_id[found.near_id][2]) / dt.timedelta(microseconds=1)
    assert len(got) > 450


def test_no_events(spark):
    assert nearest_earlier(spark.createDataFrame([], SCHEMA), "id", ["kind"], "at", "lat", "lon", 60).count() == 0


def test_close_events_move_once(spark):
    draw = random.Random(5)
    rows = [(f"r{i:04}", "ab"[i % 2], START + dt.timedelta(minutes=i), 37.7 + draw.random() / 500, -122.4, "", 1) for i in range(1200)]
    events = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: r.near_id for r in nearest_earlier(events, "id", ["kind"], "at", "lat", "lon", 6 * 3600).collect()}
    assert got == {rows[i][0]: min(rows[max(i % 2, i - 360) : i : 2], key=lambda o: abs(o[3] - rows[i][3]))[0] for i in range(2, 1200)}

    points = stage_once(nearest._placed(events, "id", ["kind"], "at", "lat", "lon", 6 * 3600))
    with nearest._joins_keep_blocks(spark):
        plan = nearest._nearest_in_blocks(points, points, 6 * 3600)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # the rows and the points; neither their copies per cube nor the pairs
