"""Bounded extracts: a lookback window and the first N rows in a stable order."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookback(df: DataFrame, ts: str, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Rows with ``ts`` at or after ``as_of`` (truncated to the second) minus ``hours``; no upper bound."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    cutoff = as_of.replace(microsecond=0) - dt.timedelta(hours=hours)
    return df.where(F.col(ts) >= F.lit(cutoff))


def bounded_extract(df: DataFrame, order_by: Sequence[Column], limit: int = 50_000) -> DataFrame:
    """The first ``limit`` rows under a stable order; planned as a distributed top-k."""
    return df.orderBy(*order_by).limit(limit)
