"""Shared fixtures: a local Spark session and the folder of generated test tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time

import pytest
from pyspark.sql import SparkSession

from cityflow import configure
from cityflow.sources.raw import RAW_SCHEMA

# Collected timestamps are naive local times; pin the test process to UTC so they read as UTC.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="cityflow-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cityflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def ts(text: str) -> dt.datetime:
    """A naive UTC instant from 'YYYY-MM-DD HH:MM:SS' or, on 2026-04-06, from 'HH:MM'."""
    if len(text) == 5:
        text = f"2026-04-06 {text}:00"
    return dt.datetime.fromisoformat(text)


def raw_frame(spark, source: str, pulls: dict[str, object] | list[tuple[str, object]]):
    """A raw envelope table from {ingested_at: payload}; payloads are JSON values or raw text."""
    items = pulls.items() if isinstance(pulls, dict) else pulls
    rows = [(ts(k), source, v if isinstance(v, str) else json.dumps(v)) for k, v in items]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def rows_of(df, *order):
    """Collected rows as plain tuples, sorted (NULLs first) for order-free comparison."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((x is not None, x) for x in r))
