"""Upserts and streams must end equal to the batch models, whatever the arrival order."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cityflow.plans import build as B
from cityflow.plans import quality as Q
from cityflow.plans import staging as S
from cityflow.plans import warehouse as W
from cityflow.sources import landing as L
from cityflow.sources.raw import RAW_SCHEMA, read_raw, table_path
from cityflow.streaming import checks as SC
from cityflow.streaming import ingest as SI
from cityflow.streaming import latest as SL
from conftest import rows_of

FEEDS = {"transit": ("transit_raw", S.stg_transit), "weather": ("weather_raw", S.stg_weather), "incidents": ("incidents_raw", S.stg_incidents)}


def _raw(spark, data_root, table):
    return read_raw(spark, table_path(f"{data_root}/sf0.001", table))


def _by_date(raw):
    days = sorted(r.d for r in raw.select(F.to_date("ingested_at").alias("d")).distinct().collect())
    return [raw.where(F.to_date("ingested_at") == F.lit(d)) for d in days]


@pytest.mark.parametrize("feed", list(FEEDS))
def test_merge_in_any_order_with_replays_equals_batch(spark, data_root, feed):
    table, model = FEEDS[feed]
    raw = _raw(spark, data_root, table)
    batches = _by_date(raw)
    order = batches[::-1] + [batches[0]]
    random.Random(3).shuffle(order)
    root = tempfile.mkdtemp(prefix="merge-")
    for b in order:
        SL.merge_pulls(spark, root, feed, b)
    SL.merge_pulls(spark, root, feed, batches[-1])
    assert rows_of(SL.current_table(spark, root, feed)) == rows_of(model(raw))


def _land_raw_files(spark, raw, folder, pieces):
    """Write a raw table's rows as several files, in a shuffled order of row groups."""
    rows = raw.withColumn("_piece", F.pmod(F.xxhash64("ingested_at", "raw_data"), F.lit(pieces)))
    for i in random.Random(5).sample(range(pieces), pieces):
        rows.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("feed,facts", [("transit", True), ("incidents", True), ("weather", False)])
def test_stream_with_restart_equals_batch(spark, data_root, feed, facts):
    table, model = FEEDS[feed]
    raw = _raw(spark, data_root, table)
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="state-")
    checkpoint = f"{root}/_checkpoint"
    first, second = raw.randomSplit([0.5, 0.5], seed=11)
    _land_raw_files(spark, first, landing, 3)

    def run():
        stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", "1").parquet(landing)
        SL.stream_latest(stream, root, checkpoint, feed, facts=facts).awaitTermination()

    run()
    _land_raw_files(spark, second, landing, 3)
    run()
    run()
    assert rows_of(SL.current_table(spark, root, feed)) == rows_of(model(raw))
    if facts:
        batch_fact = W.fact_transit_performance(model(raw)) if feed == "transit" else W.fact_incident_trends(model(raw))
        assert rows_of(SL.current_fact(spark, root, feed)) == rows_of(batch_fact)


def test_stream_landing_equals_batch_landing(spark, data_root):
    listing = spark.read.parquet(table_path(f"{data_root}/sf0.001", "landed_files"))
    landing = tempfile.mkdtemp(prefix="files-")
    root = tempfile.mkdtemp(prefix="raw-")
    rows = listing.withColumn("_piece", F.pmod(F.xxhash64("path"), F.lit(4)))
    for i in [2, 0, 3, 1]:
        rows.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(landing)

    def run():
        stream = spark.readStream.schema(listing.schema).option("maxFilesPerTrigger", "1").parquet(landing)
        SI.stream_ingest(stream, root, f"{root}/_checkpoint").awaitTermination()

    run()
    run()
    classified = L.classify(listing)
    assert rows_of(SI.ingested_envelopes(spark, root)) == rows_of(L.accepted_envelopes(classified))
    assert rows_of(SI.rejected(spark, root)) == rows_of(L.rejected_files(classified))
    accepted = {r.path for r in L.accepted_envelopes(classified).collect()}
    rejected = {r.path for r in L.rejected_files(classified).collect()}
    assert not accepted & rejected
    assert accepted | rejected == {r.path for r in listing.select("path").collect()}


def test_stream_payload_checks_equal_batch(spark, data_root):
    tags = {"open_meteo": "weather_raw", "511_transit": "transit_raw", "sf_311": "incidents_raw"}
    root = tempfile.mkdtemp(prefix="checks-")
    streams = {}
    for tag, table in tags.items():
        folder = tempfile.mkdtemp(prefix=f"{table}-")
        _land_raw_files(spark, _raw(spark, data_root, table), folder, 2)
        streams[tag] = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", "1").parquet(folder)
    SC.stream_payload_checks(streams, f"{root}/problems", f"{root}/_checkpoint").awaitTermination()
    batch = Q.payload_shape_checks({tag: _raw(spark, data_root, t) for tag, t in tags.items()})
    assert rows_of(SC.reported_problems(spark, f"{root}/problems")) == rows_of(batch)


def test_build_warehouse_is_idempotent(spark, data_root):
    raws = [_raw(spark, data_root, t) for t in ("transit_raw", "weather_raw", "incidents_raw")]
    root = tempfile.mkdtemp(prefix="warehouse-")
    first = {r.table_name: r.row_count for r in B.build_warehouse(spark, *raws, root).collect()}
    tables_1 = {n: rows_of(B.read_warehouse_table(spark, root, n)) for n in W.WAREHOUSE_TABLES}
    second = {r.table_name: r.row_count for r in B.build_warehouse(spark, *raws, root).collect()}
    tables_2 = {n: rows_of(B.read_warehouse_table(spark, root, n)) for n in W.WAREHOUSE_TABLES}
    assert first == second and tables_1 == tables_2
    assert first["dim_date"] == 26_304
    assert first["fact_transit_performance"] == W.fact_transit_performance(S.stg_transit(raws[0])).count()
    assert spark.sql("select count(*) from stg_incidents").first()[0] == S.stg_incidents(raws[2]).count()


def test_append_raw_rejects_null_fields(spark):
    root = tempfile.mkdtemp(prefix="append-")
    df = spark.createDataFrame([("p", "sf_311", None, "[]")], "path string, source string, ingested_at timestamp, raw_data string")
    with pytest.raises(Exception):
        L.append_raw(df, f"{root}/raw")


def test_landed_files_round_trip_into_staging(spark, data_root):
    listing = spark.read.parquet(table_path(f"{data_root}/sf0.001", "landed_files"))
    envelopes = L.accepted_envelopes(L.classify(listing))
    root = tempfile.mkdtemp(prefix="raw-")
    L.append_raw(envelopes, f"{root}/raw")
    stored = read_raw(spark, f"{root}/raw")
    assert rows_of(stored) == rows_of(envelopes.select("ingested_at", "source", "raw_data"))
    transit = stored.where(F.col("source") == "511_transit")
    direct = envelopes.where(F.col("source") == "511_transit").select("ingested_at", "source", "raw_data")
    assert rows_of(S.stg_transit(transit)) == rows_of(S.stg_transit(direct))
    partitions = {p.name for p in __import__("pathlib").Path(f"{root}/raw").iterdir() if p.is_dir()}
    assert partitions <= {"feed=511_transit", "feed=open_meteo", "feed=sf_311"}


def test_raw_reads_prune_ingest_dates(spark, data_root):
    listing = spark.read.parquet(table_path(f"{data_root}/sf0.001", "landed_files"))
    envelopes = L.accepted_envelopes(L.classify(listing))
    root = tempfile.mkdtemp(prefix="raw-")
    L.append_raw(envelopes, f"{root}/raw")
    days = sorted(r.d for r in envelopes.select(F.to_date("ingested_at").alias("d")).distinct().collect())
    first = days[0]
    pruned = read_raw(spark, f"{root}/raw", since=first, until=first)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingest_date" in plan
    want = envelopes.where(F.to_date("ingested_at") == F.lit(first)).select("ingested_at", "source", "raw_data")
    assert rows_of(pruned) == rows_of(want)
    single = read_raw(spark, table_path(f"{data_root}/sf0.001", "transit_raw"), since=first, until=first)
    whole = read_raw(spark, table_path(f"{data_root}/sf0.001", "transit_raw"))
    assert rows_of(single) == rows_of(whole.where(F.to_date("ingested_at") == F.lit(first)))


def test_late_older_pull_never_replaces_newer_rows(spark):
    from conftest import raw_frame
    from fixtures import TRANSIT_PULLS

    pulls = list(TRANSIT_PULLS.items())
    newer = raw_frame(spark, "511_transit", dict(pulls[1:2]))
    older = raw_frame(spark, "511_transit", dict(pulls[0:1]))
    root = tempfile.mkdtemp(prefix="late-")
    SL.merge_pulls(spark, root, "transit", newer)
    SL.merge_pulls(spark, root, "transit", older)
    after = rows_of(SL.current_table(spark, root, "transit"))
    assert after == rows_of(S.stg_transit(newer.unionByName(older)))
    t1_s2 = [r for r in after if r[0] == "t1" and r[2] == "s2"]
    assert [r[3] for r in t1_s2] == [300]
    SL.merge_pulls(spark, root, "transit", older)
    assert rows_of(SL.current_table(spark, root, "transit")) == after


def test_incident_batch_rewrites_only_the_request_dates_it_touches(spark):
    from conftest import raw_frame

    from cityflow.sources import tables

    def pull(at, *requests):
        records = [{"service_request_id": i, "requested_datetime": f"{day}T10:00:00.000", "status_description": s, "neighborhoods_sffind_boundaries": "Mission"} for i, day, s in requests]
        return raw_frame(spark, "sf_311", {at: records})

    first = pull("2026-04-09 02:00:00", *[(f"{d}{i}", f"2026-04-0{d}", "Open") for d in range(1, 9) for i in range(3)])
    # Request 50 is closed, 60 turns out to be of another date, and 99 is new; 80 comes late with an old status.
    second = pull("2026-04-10 02:00:00", ("50", "2026-04-05", "Closed"), ("60", "2026-04-07", "Open"), ("99", "2026-04-09", "Open"))
    late = pull("2026-04-08 02:00:00", ("80", "2026-04-08", "New"))
    root = tempfile.mkdtemp(prefix="dates-")
    folders = lambda: tables.current_manifest(spark, root)["stg_incidents"]
    SL.merge_pulls(spark, root, "incidents", first, facts=True)
    before = folders()
    touched = SL.merge_pulls(spark, root, "incidents", second, facts=True)
    assert touched == ["2026-04-05", "2026-04-06", "2026-04-07", "2026-04-09"]
    assert {d for d, f in folders().items() if before.get(d) != f} == set(touched)
    SL.merge_pulls(spark, root, "incidents", late, facts=True)
    model = S.stg_incidents(first.unionByName(second).unionByName(late))
    assert rows_of(SL.current_table(spark, root, "incidents")) == rows_of(model)
    assert rows_of(SL.current_fact(spark, root, "incidents")) == rows_of(W.fact_incident_trends(model))


def test_a_date_that_lost_its_last_request_is_empty(spark):
    from conftest import raw_frame

    pulls = [raw_frame(spark, "sf_311", {at: [{"service_request_id": "1", "requested_datetime": f"{day}T10:00:00"}]}) for at, day in (("2026-04-09 02:00:00", "2026-04-01"), ("2026-04-10 02:00:00", "2026-04-02"))]
    root = tempfile.mkdtemp(prefix="moved-")
    for p in pulls:
        SL.merge_pulls(spark, root, "incidents", p, facts=True)
    assert rows_of(SL.current_table(spark, root, "incidents")) == rows_of(S.stg_incidents(pulls[1]))
