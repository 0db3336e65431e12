"""Decoding of the detectors' integer clocks and calendar fields.

The export stores clocks as integers in HHmmss form with the leading zeros
lost (500 is 00:05:00).  Decoding is pure integer arithmetic, so it never
depends on a session's time parser, and every invalid value becomes NULL
instead of an error under ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def clock_valid(hhmmss) -> Column:
    """True when an HHmmss integer is a real time of day (00:00:00 to 23:59:59)."""
    v = _col(hhmmss)
    return (
        v.between(0, 235959)
        & ((F.floor(v / 100) % 100) <= 59)
        & ((v % 100) <= 59)
    )


def clock_hour(hhmmss) -> Column:
    """Hour of a valid HHmmss integer, NULL when the clock is invalid."""
    v = _col(hhmmss)
    return F.when(clock_valid(v), F.floor(v / 10000).cast("int"))


def clock_text(hhmmss) -> Column:
    """'HH:mm:ss' text of an HHmmss integer; NULL unless it is 0 to 235959
    with minute and second at most 59."""
    v = _col(hhmmss)
    return F.when(
        clock_valid(v),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(v / 10000).cast("int"),
            (F.floor(v / 100) % 100).cast("int"),
            (v % 100).cast("int"),
        ),
    )


def reading_date(timestamp="cst_time", month="month", day="day") -> Column:
    """Calendar date from the year of the timestamp and the month and day
    columns; NULL when a part is NULL or the date does not exist."""
    ts, m, d = _col(timestamp), _col(month), _col(day)
    return F.try_make_timestamp_ntz(
        F.year(ts), m, d, F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")


def reading_hour(date_col="reading_date", start_time="start_time") -> Column:
    """Start of the clock hour of a reading: its date plus the hour of the
    interval start; NULL when either is unknown."""
    dt, st = _col(date_col), _col(start_time)
    return F.try_make_timestamp_ntz(
        F.year(dt), F.month(dt), F.dayofmonth(dt), clock_hour(st), F.lit(0), F.lit(0)
    )


def weekday(ts) -> Column:
    """ISO weekday of a date or timestamp: 1 for Monday to 7 for Sunday."""
    return ((F.dayofweek(_col(ts)) + 5) % 7 + 1).cast("int")


def day_type(ts) -> Column:
    """'weekend' for Saturday and Sunday, else 'weekday'."""
    return F.when(weekday(ts) >= 6, F.lit("weekend")).otherwise(F.lit("weekday"))
