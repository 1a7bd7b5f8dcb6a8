"""Date and time expressions for UTC timestamps stored as TIMESTAMP_NTZ.

`timestamp_millis`, `date_format` and `timestamp_diff` all convert through the session time zone
and shift timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    ceil,
    dayofmonth,
    expr,
    lit,
    month,
    substring,
    timestamp_add,
    trunc,
    weekday,
    year,
)

from perigee.functions.names import ColumnOrName, as_column

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MIN_TIMESTAMP_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def epoch_to_timestamp(millis: ColumnOrName) -> Column:
    """Convert Unix epoch milliseconds to a timestamp."""
    return timestamp_add("MILLISECOND", as_column(millis), expr(_EPOCH_SQL))


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the milliseconds from `start` to `end`, truncated toward zero."""
    return _units_between(start, end, timedelta(milliseconds=1))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to Unix epoch microseconds, which are negative before 1970."""
    return _units_between(expr(_EPOCH_SQL), timestamp, timedelta(microseconds=1))


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit used by `epoch_micros`."""
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return _units_between(expr(_MIN_TIMESTAMP_SQL), timestamp, width)


def date_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as `HH:mm:ss`, truncating fractional seconds."""
    return substring(as_column(timestamp).cast("string"), 12, 8)


def week_of_month(timestamp: ColumnOrName) -> Column:
    """Return the Monday-based week of the month (1-6), not the ISO week. Week 1 contains the 1st."""
    date_col = date_of(timestamp)
    weekday_offset = weekday(trunc(date_col, "month"))
    return ceil((dayofmonth(date_col) + weekday_offset) / 7).cast("tinyint")


def year_month(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return `year` and `month` column expressions for `withColumns`."""
    date_col = date_of(timestamp)
    return {
        "year": year(date_col).cast("smallint"),
        "month": month(date_col).cast("tinyint"),
    }


def calendar_parts(timestamp: ColumnOrName) -> dict[str, Column]:
    """Return the `year`, `month` and `week` partition columns for the fact tables."""
    return year_month(timestamp) | {"week": week_of_month(timestamp)}


def _units_between(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    return call_function("div", as_column(end) - as_column(start), lit(unit))
