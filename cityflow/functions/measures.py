"""Aggregate expressions shared by the punctuality and quality reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# On-time band for arrival delays, in seconds, inclusive at both ends.
ON_TIME_EARLY_SECONDS = -60
ON_TIME_LATE_SECONDS = 300


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_2dp(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded to 2 decimals, halves away from zero, computed exactly.

    Integer arithmetic avoids binary rounding of the half: floor((20000 * part + whole) / (2 * whole))
    is round-half-up of 10000 * part / whole for non-negative counts. NULL when ``whole`` is 0 or NULL.
    """
    scaled = F.floor((part * F.lit(20000) + whole) / (whole * F.lit(2)))
    return F.when(whole > 0, scaled / F.lit(100.0))


def exact_mean(c: Column | str) -> Column:
    """Mean of an integer column as a double, from an exact integer sum (independent of row order)."""
    c = _col(c)
    return F.sum(c) / F.count(c)


def on_time(delay: Column | str) -> Column:
    return _col(delay).between(ON_TIME_EARLY_SECONDS, ON_TIME_LATE_SECONDS)


def on_time_pct(delay: Column | str) -> Column:
    """Percentage of rows whose delay lies in the on-time band, over all rows of the group."""
    return percent_2dp(F.count_if(on_time(delay)), F.count(F.lit(1)))


def punctuality(delay: Column | str = "arrival_delay_seconds") -> dict[str, Column]:
    """The standard punctuality measures of a group of stop updates with a known delay."""
    return {
        "stop_update_count": F.count(F.lit(1)),
        "avg_delay_seconds": exact_mean(delay),
        "max_delay_seconds": F.max(delay),
        "on_time_pct": on_time_pct(delay),
    }


def is_closed(status: Column | str) -> Column:
    """Status lower-cased equals 'closed' exactly; no trimming, NULL stays NULL."""
    return F.lower(_col(status)) == F.lit("closed")


def is_open(status: Column | str) -> Column:
    """A known status that is not closed ('closed ' with a trailing space is open)."""
    return _col(status).isNotNull() & ~is_closed(status)
