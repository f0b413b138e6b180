"""Streaming and upserting jobs on tables that are folders of several files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cityflow import jobs
from cityflow.functions import json as J
from cityflow.sources import landing as L
from cityflow.sources.raw import read_raw

PAIRS = [
    ("stream_latest_transit", "stg_transit", "transit_raw"),
    ("stream_latest_weather", "stg_weather", "weather_raw"),
    ("stream_latest_incidents", "stg_incidents", "incidents_raw"),
    ("stream_fact_transit_performance", "fact_transit_performance", "transit_raw"),
    ("stream_fact_incident_trends", "fact_incident_trends", "incidents_raw"),
    ("merge_incident_pulls", "stg_incidents", "incidents_raw"),
]


def rows(df, columns):
    return sorted(str(tuple(r)) for r in df.select(*columns).collect())


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """The smallest tables as folders of three files each."""
    out = str(tmp_path_factory.mktemp("tables"))
    for name in ("transit_raw", "weather_raw", "incidents_raw", "landed_files"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize(("job", "batch", "table"), PAIRS)
def test_job_equals_its_batch_model(spark, folder, tmp_path, job, batch, table):
    expected = getattr(jobs, batch)(spark, folder)
    want = rows(expected, expected.columns)
    assert want
    first = getattr(jobs, job)(spark, folder, root=str(tmp_path))
    assert rows(first, expected.columns) == want
    again = getattr(jobs, job)(spark, folder, root=str(tmp_path))  # resumes or upserts the same rows
    assert rows(again, expected.columns) == want


def test_landed_files_become_one_table_per_feed(spark, folder, tmp_path):
    batch = jobs.ingest_landed_files(spark, folder, root=f"{tmp_path}/batch")
    stream = jobs.stream_ingest_landing(spark, folder, root=f"{tmp_path}/stream")
    assert rows(batch, L.ENVELOPE_COLUMNS) == rows(stream, L.ENVELOPE_COLUMNS) != []
    one = read_raw(spark, f"{tmp_path}/batch/feed=511_transit")
    assert {r.source for r in one.collect()} == {"511_transit"}


@pytest.mark.parametrize("text", ['{"a":1}] junk', "[]]", '{"a":1}]}<html>', '{"a":1} x', "1,2", "NaN", ""])
def test_text_that_is_not_one_json_value(spark, text):
    assert not spark.createDataFrame([(text,)], "t string").select(L.is_single_json_value(F.col("t"))).first()[0]


@pytest.mark.parametrize("text", ['{"a":1}', " [1, 2]\n", '"x]"', "null", "[]"])
def test_text_that_is_one_json_value(spark, text):
    assert spark.createDataFrame([(text,)], "t string").select(L.is_single_json_value(F.col("t"))).first()[0]


@pytest.mark.parametrize(("value", "number"), [('"NaN"', None), ('"Infinity"', None), ('"37.7d"', None), ('"1e999"', None), ('" 37.7 "', 37.7), ("-122.4", -122.4), ('"n/a"', None)])
def test_coordinates_are_finite_numbers_or_null(spark, value, number):
    df = spark.createDataFrame([(f'{{"lat": {value}}}',)], "t string").select(J.parse("t").alias("v"))
    assert df.select(J.lenient_double("v", "$.lat")).first()[0] == number


def test_merging_an_empty_table_gives_an_empty_one(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/weather_raw.parquet").limit(0).write.parquet(f"{tmp_path}/weather_raw.parquet")
    assert jobs.merge_weather_pulls(spark, str(tmp_path)).count() == 0
