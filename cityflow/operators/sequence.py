"""Ordered comparisons along a time axis without ordering everything in one task.

A window ordered over a whole table runs in a single partition. These helpers split the axis
into day buckets: the ordered work runs per bucket in parallel, and only one row per bucket
(a few hundred per year of data) is ordered across buckets to carry values over bucket edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_day_bucket"


def with_date_bucket(df: DataFrame, ts: str) -> DataFrame:
    return df.withColumn(BUCKET, F.to_date(F.col(ts)))


def prior_max(df: DataFrame, ts: str, value: str, out: str, groups: Sequence[str] = ()) -> DataFrame:
    """Add ``out`` = maximum ``value`` over rows (of the same groups) with a strictly smaller ``ts``.

    ``df`` must carry the day bucket of ``ts`` (``with_date_bucket``). NULL when no earlier row.
    """
    groups = list(groups)
    micros = F.unix_micros(F.col(ts))
    within = Window.partitionBy(*groups, BUCKET).orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_within_prior", F.max(value).over(within))
    per_bucket = df.groupBy(*groups, BUCKET).agg(F.max(value).alias("_bucket_max"))
    across = Window.partitionBy(*groups).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*groups, BUCKET, F.max("_bucket_max").over(across).alias("_carry"))
    rows = rows.join(carry, [*groups, BUCKET], "left")
    return rows.withColumn(out, F.greatest("_within_prior", "_carry")).drop("_within_prior", "_carry", BUCKET)


def next_value(df: DataFrame, ts: str, out: str, groups: Sequence[str] = ()) -> DataFrame:
    """Add ``out`` = the next larger ``ts`` within the same groups; ``df`` holds distinct ``ts``.

    ``df`` must carry the day bucket of ``ts``. NULL for the last row of a group.
    """
    groups = list(groups)
    within = Window.partitionBy(*groups, BUCKET).orderBy(ts)
    rows = df.withColumn("_within_next", F.lead(ts).over(within))
    per_bucket = df.groupBy(*groups, BUCKET).agg(F.min(ts).alias("_bucket_min"))
    across = Window.partitionBy(*groups).orderBy(BUCKET)
    carry = per_bucket.select(*groups, BUCKET, F.lead("_bucket_min").over(across).alias("_next_bucket_min"))
    rows = rows.join(carry, [*groups, BUCKET], "left")
    return rows.withColumn(out, F.coalesce("_within_next", "_next_bucket_min")).drop(
        "_within_next", "_next_bucket_min", BUCKET
    )


def gaps(df: DataFrame, value: str, groups: Sequence[str], width: int) -> DataFrame:
    """(*groups, gap): differences between consecutive values of each group, ties giving 0.

    ``value`` is a whole number. Values are ordered within stretches of ``width``, so a group of
    any size is spread over tasks; the gap from one stretch to the next comes from their ends.
    """
    groups = list(groups)
    rows = df.select(*groups, F.col(value).alias("_at"), F.floor(F.col(value) / width).alias("_stretch"))
    within = Window.partitionBy(*groups, "_stretch").orderBy("_at")
    inside = rows.select(*groups, (F.col("_at") - F.lag("_at").over(within)).alias("gap"))
    ends = rows.groupBy(*groups, "_stretch").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    across = Window.partitionBy(*groups).orderBy("_stretch")
    between = ends.select(*groups, (F.col("_first") - F.lag("_last").over(across)).alias("gap"))
    return inside.unionByName(between).where(F.col("gap").isNotNull())
