"""Generic operators on tables other than the feeds, against brute-force formulations."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cityflow.functions import json as J
from cityflow.operators.extract import bounded_extract, lookback
from cityflow.operators.flatten import explode_json, zip_json_arrays
from cityflow.operators.latest import latest_by, most_frequent
from cityflow.operators.ranking import top_n
from cityflow.operators.rolling import trailing
from cityflow.operators.spine import time_spine
from conftest import rows_of


def _orders(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/orders.parquet")


def test_latest_by_keeps_newest_whole_row(spark, data_root):
    orders = _orders(spark, data_root).select("o_custkey", "o_orderdate", "o_orderkey", "o_orderstatus")
    got = {r.o_custkey: tuple(r) for r in latest_by(orders, ["o_custkey"], version="o_orderdate", ties=["o_orderkey"]).collect()}
    best = {}
    for r in orders.collect():
        cur = best.get(r.o_custkey)
        if cur is None or (r.o_orderdate, -r.o_orderkey) > (cur.o_orderdate, -cur.o_orderkey):
            best[r.o_custkey] = r
    assert got == {k: tuple(v) for k, v in best.items()}


def test_most_frequent_ties_to_smallest(spark, data_root):
    orders = _orders(spark, data_root)
    got = {r.o_custkey: r.p for r in orders.groupBy("o_custkey").agg(most_frequent("o_orderpriority").alias("p")).collect()}
    counts = defaultdict(Counter)
    for r in orders.select("o_custkey", "o_orderpriority").collect():
        if r.o_orderpriority is not None:
            counts[r.o_custkey][r.o_orderpriority] += 1
    want = {k: min(c, key=lambda v: (-c[v], v)) for k, c in counts.items()}
    assert {k: v for k, v in got.items() if v is not None} == want


def test_top_n_and_trailing_window(spark, data_root):
    orders = _orders(spark, data_root).select("o_custkey", "o_orderkey", F.to_date("o_orderdate").alias("date"))
    top = top_n(orders, ["o_custkey"], [F.col("o_orderkey").desc()], 2)
    per = defaultdict(list)
    for r in orders.collect():
        per[r.o_custkey].append(r.o_orderkey)
    want = sorted((k, i + 1, v) for k, vs in per.items() for i, v in enumerate(sorted(vs, reverse=True)[:2]))
    assert sorted((r.o_custkey, r.rank, r.o_orderkey) for r in top.collect()) == want
    daily = orders.groupBy("o_custkey", "date").agg(F.count(F.lit(1)).alias("n"))
    rolled = daily.select("o_custkey", "date", "n", trailing(F.sum("n"), ["o_custkey"], days=30).alias("r")).collect()
    by_cust = defaultdict(list)
    for r in rolled:
        by_cust[r.o_custkey].append(r)
    for rows in by_cust.values():
        for r in rows:
            assert r.r == sum(x.n for x in rows if r.date - dt.timedelta(days=29) <= x.date <= r.date)


def test_time_spine_and_extracts(spark, data_root):
    start, end = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    spine = time_spine(spark, start, end, 900, name="ts")
    assert spine.count() == 97
    orders = _orders(spark, data_root)
    as_of = dt.datetime(1998, 1, 1, 12, 30, 45, 999, tzinfo=dt.timezone.utc)
    recent = lookback(orders, "o_orderdate", as_of, hours=24 * 30).select("o_orderkey")
    cutoff = dt.datetime(1997, 12, 2, 12, 30, 45)
    want = {r.o_orderkey for r in orders.collect() if r.o_orderdate >= cutoff}
    assert {r.o_orderkey for r in recent.collect()} == want
    first = bounded_extract(orders, [F.col("o_orderkey").asc()], 10).select("o_orderkey").collect()
    assert [r.o_orderkey for r in first] == sorted(r.o_orderkey for r in orders.collect())[:10]


def test_json_flatten_on_event_properties(spark, data_root):
    events = spark.read.parquet(f"{data_root}/sf0.001/events.parquet")
    wrapped = events.select("event_id", J.parse(F.concat(F.lit('{"items": ['), F.col("props"), F.lit(', 7]}'))).alias("v"))
    rows = explode_json(wrapped, "v", "$.items", "item", keep=["event_id"], position="pos")
    assert rows.count() == 2 * events.where(F.col("props").isNotNull()).count()
    objects = rows.where(J.is_object("item")).select("event_id", J.text("item", "$.k").alias("k"))
    assert objects.where(F.col("k").isNull()).count() == 0
    table = spark.createDataFrame(
        [(1, '{"t": [1, null, 3], "a": [10], "b": [5, 6, 7, 8]}'), (2, '{"a": [1]}'), (3, '{"t": "x"}')], "id int, s string"
    ).select("id", J.parse("s").alias("v"))
    zipped = zip_json_arrays(table, "v", "$.t", {"a": "$.a", "b": "$.b"}, keep=["id"], index_alias="t", position="i")
    got = rows_of(zipped.select("id", "i", J.text("t").alias("t"), J.text("a").alias("a"), J.text("b").alias("b")))
    assert got == [(1, 0, "1", "10", "5"), (1, 2, "3", None, "7")]
