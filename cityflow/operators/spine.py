"""Generated time spines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _epoch_seconds(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp())


def spine_size(start: dt.datetime, end: dt.datetime, step_seconds: int) -> int:
    """Number of instants from ``start`` to ``end`` inclusive, ``step_seconds`` apart."""
    span = _epoch_seconds(end) - _epoch_seconds(start)
    return max(span // step_seconds + 1, 0)


def time_spine(
    spark: SparkSession,
    start: dt.datetime,
    end: dt.datetime,
    step_seconds: int = 3600,
    name: str = "ts",
) -> DataFrame:
    """Instants from ``start`` to ``end``, both included, as a distributed range.

    Built from ``spark.range`` so that a long spine is generated in parallel instead of as one
    array in one row.
    """
    first = _epoch_seconds(start)
    n = spine_size(start, end, step_seconds)
    return spark.range(0, n).select(F.timestamp_seconds(F.lit(first) + F.col("id") * F.lit(step_seconds)).alias(name))
