"""Trailing calendar windows over daily series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def trailing_days(groups: Sequence[str], date_col: str = "date", days: int = 7):
    """Window over the ``days`` calendar days ending at each row's date, inclusive.

    A range frame over the day number, so missing days count as zero rather than shifting the
    frame onto older rows.
    """
    return Window.partitionBy(*groups).orderBy(F.unix_date(F.col(date_col))).rangeBetween(-(days - 1), 0)


def trailing(column: Column, groups: Sequence[str], date_col: str = "date", days: int = 7) -> Column:
    return column.over(trailing_days(groups, date_col, days))
