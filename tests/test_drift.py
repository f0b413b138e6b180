"""Schema drift on hand-made payloads."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from cityflow.plans import drift
from conftest import raw_frame, ts


def report(raw):
    return {(r.path, r.kind): (r.payload_count, r.missing_count, r.first_seen_at, r.last_seen_at) for r in drift.schema_drift_report(raw).collect()}


def test_added_renamed_and_retyped_fields(spark):
    pulls = [
        ("08:00", {"Id": 1, "a b": [1, "1", None], "é": {}}),
        ("08:00", {"Id": 1, "a b": [1, "1", None], "é": {}}),  # a repeated insert counts once
        ("09:00", {"id": 1, "a b": [{"x": True}, {"x": [[2.5e3]]}]}),
        ("10:00", []),
        ("11:00", '{"Id": null, "Id": null}'),
    ]
    got = report(raw_frame(spark, "feed", pulls))
    eight, nine, ten, eleven = map(ts, ("08:00", "09:00", "10:00", "11:00"))
    assert got == {
        ("$", "object"): (3, 1, eight, eleven),
        ("$", "array"): (1, 3, ten, ten),
        ("$.Id", "number"): (1, 3, eight, eight),
        ("$.Id", "null"): (1, 3, eleven, eleven),
        ("$.id", "number"): (1, 3, nine, nine),
        ("$.é", "object"): (1, 3, eight, eight),
        ("$.a b", "array"): (2, 2, eight, nine),
        ("$.a b[]", "number"): (1, 3, eight, eight),
        ("$.a b[]", "string"): (1, 3, eight, eight),
        ("$.a b[]", "null"): (1, 3, eight, eight),
        ("$.a b[]", "object"): (1, 3, nine, nine),
        ("$.a b[].x", "boolean"): (1, 3, nine, nine),
        ("$.a b[].x", "array"): (1, 3, nine, nine),
        ("$.a b[].x[]", "array"): (1, 3, nine, nine),
        ("$.a b[].x[][]", "number"): (1, 3, nine, nine),
    }


def test_any_depth_is_walked(spark):
    deep = "leaf"
    for _ in range(35):
        deep = {"k": [deep]}
    got = report(raw_frame(spark, "feed", {"08:00": deep, "09:00": "not json", "10:00": json.dumps("text")}))
    assert got[("$" + ".k[]" * 35, "string")][:2] == (1, 2)
    assert got[("$", "string")][:2] == (1, 2)
    assert len(got) == 72


def test_no_payloads_no_fields(spark):
    assert drift.schema_drift_report(raw_frame(spark, "feed", {"08:00": {}}).where(F.lit(False))).count() == 0
