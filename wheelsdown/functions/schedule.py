"""Expressions over the schedule and calendar columns of a flight."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    element_at,
    expr,
    floor,
    lit,
    trunc,
    unix_seconds,
    when,
)

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

MAX_HHMM = 2359
SECONDS_PER_DAY = 86_400


def departure_hour() -> Column:
    """Extract the hour from the scheduled HHMM departure time."""
    return expr("CAST(crs_dep_time DIV 100 AS INT)")


def departure_minute() -> Column:
    """Extract the minute from the scheduled HHMM departure time, without validation: 1275 gives 75."""
    return col("crs_dep_time") % 100


def route() -> Column:
    """Concatenate origin and destination into a directional route key, null if either is null."""
    return concat("origin", lit("_"), "dest")


def has_valid_schedule() -> Column:
    """Check that the distance is positive and both times are in 0-2359. Null if a value is missing and none fails."""
    return (
        (col("distance") > 0)
        & col("crs_dep_time").between(0, MAX_HHMM)
        & col("crs_arr_time").between(0, MAX_HHMM)
    )


def lookup_name(index_col: str, names: Sequence[str]) -> Column:
    """Map a 1-based month or weekday number to its name, or null if it is out of range."""
    return when(
        col(index_col).between(1, len(names)),
        element_at(lit(list(names)), col(index_col)),
    )


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(timestamp_col: str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return trunc(utc_day(timestamp_col), "week")
