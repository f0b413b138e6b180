"""Top-n per group and dense position numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Number rows 1, 2, 3, ... within each group under a total order (no equal ranks)."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def top_n(df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``, numbered 1..n.

    The literal ``rank <= n`` filter lets Spark insert a partial per-partition limit before the
    shuffle, so each partition ships at most ``n`` rows per group.
    """
    return rank_within(df, groups, order, name).where(F.col(name) <= n)
