"""Date arithmetic. Weeks start on Monday, and timestamps are interpreted in UTC regardless of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.periods import DAY

MICROSECOND = timedelta(microseconds=1)


def week_start(day: Column | str = "dt") -> Column:
    """Return the Monday on or before ``day``."""
    return F.trunc(day, "week")


def month_start(day: Column | str = "dt") -> Column:
    """Return the first day of the month containing ``day``."""
    return F.trunc(day, "month")


def reporting_monday(day: Column | str = "dt") -> Column:
    """Return the date of the weekly run that covers ``day``: the first Monday after it."""
    return F.next_day(day, "Mon")


def explode_date_range(
    start_date: date, end_date: date, step: timedelta = DAY
) -> Column:
    """Generate one row per ``step`` from ``start_date`` to ``end_date`` inclusive."""
    return F.explode(
        F.sequence(
            F.lit(start_date), F.lit(end_date), F.make_dt_interval(F.lit(step.days))
        )
    )


def intervals_since_epoch(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the number of intervals from the Unix epoch to ``timestamp``, rounded down."""
    micros = F.unix_micros(timestamp)
    interval_micros = F.lit(interval // MICROSECOND)
    return F.call_function(
        "div", micros - F.pmod(micros, interval_micros), interval_micros
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(intervals_since_epoch(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return F.timestamp_seconds(
        intervals_since_epoch(timestamp, timedelta(hours=1)) * 3600
    )
