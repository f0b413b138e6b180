"""Latest-version and most-frequent selection per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_order(version: str = "ingested_at", ties: Sequence[str] = ()) -> list[Column]:
    """Total order that makes one version win: newest first, then the smallest tie columns.

    NULL versions and NULL tie values sort last, so a row with a known value beats one without.
    Because the order covers every output column, identical rows are the only possible ties and the
    winner does not depend on input order, partitioning or replays.
    """
    return [F.col(version).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in ties]


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    version: str = "ingested_at",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Keep the whole newest row per key; NULL keys group together as equal keys.

    A newer NULL replaces an older value: the row wins as a whole, never column by column.
    Planned as a top-1 window, which Spark runs as a partial per-partition limit before the
    shuffle and a final one after it, so a key repeated across many pulls ships only its local
    winner from each partition.
    """
    w = Window.partitionBy(*keys).orderBy(*version_order(version, ties))
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def most_frequent(value: str) -> Column:
    """Most common non-NULL value of a group, ties to the smallest; NULL if the group has none.

    An aggregate (``mode``) with partial aggregation, so a hot key is combined map-side.
    """
    return F.mode(F.col(value), True)
