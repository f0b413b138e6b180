"""Comparing two states of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

TOLERANCE = 1e-9  # of the larger value; sums of doubles depend on their order


def _differs(a: Column, b: Column, inexact: bool) -> Column:
    if not inexact:
        return ~a.eqNullSafe(b)
    apart = F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return F.when(a.isNull() | b.isNull(), a.isNull() != b.isNull()).otherwise(apart & (a != b))


def count_changes(now: DataFrame, before: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: keys only ``now`` has, only ``before`` had, and of those in both, how many changed.

    ``keys`` identify a row in either state; NULL keys are equal. A row changed if any other column
    differs; NULL differs from every value, doubles only by more than ``TOLERANCE``. Both states
    are grouped by key in one pass, without a join.
    """
    values = [c for c in now.columns if c not in keys]
    inexact = {f.name for f in now.schema if isinstance(f.dataType, (DoubleType, FloatType))}
    row = lambda df, state: df.select(*keys, F.lit(state).alias("state"), F.struct(F.lit(1).alias("present"), *values).alias("row"))
    pick = lambda state: F.any_value(F.when(F.col("state") == state, F.col("row")), True)
    paired = row(now, "now").unionByName(row(before, "before")).groupBy(*keys).agg(pick("now").alias("n"), pick("before").alias("b"))
    changed = F.lit(False)
    for c in values:
        changed = changed | _differs(F.col("n")[c], F.col("b")[c], c in inexact)
    both = F.col("n").isNotNull() & F.col("b").isNotNull()
    return paired.select(F.col("b").isNull().alias("added"), F.col("n").isNull().alias("removed"), both.alias("both"), changed.alias("changed")).agg(
        F.count_if("added").alias("added_count"),
        F.count_if("removed").alias("removed_count"),
        F.count_if(F.col("both") & F.col("changed")).alias("changed_count"),
        F.count_if(F.col("both") & ~F.col("changed")).alias("unchanged_count"),
    )
