"""Calendar expressions. All instants are UTC; hours and dates are UTC hours and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rush hours, inclusive: 07-09 and 16-19, on every day of the week.
MORNING_RUSH = (7, 9)
EVENING_RUSH = (16, 19)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_floor(ts: Column | str) -> Column:
    return F.date_trunc("hour", _col(ts))


def utc_date(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def iso_day_number(ts: Column | str) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(_col(ts)) + 1).cast("bigint")


def day_name(ts: Column | str) -> Column:
    """Full English day name, e.g. 'Monday'."""
    return F.date_format(_col(ts), "EEEE")


def is_weekend(ts: Column | str) -> Column:
    return F.weekday(_col(ts)) >= 5


def is_rush_hour(ts: Column | str) -> Column:
    h = F.hour(_col(ts))
    return h.between(*MORNING_RUSH) | h.between(*EVENING_RUSH)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in hours as a double, to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(3_600_000_000.0)


def seconds_between_floor(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")
