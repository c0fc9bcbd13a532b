"""Aircraft rotation features: the inbound flight of each departure and its delay as known at departure time.

This is an as-of join of departures to arrivals by aircraft and airport. Both event types are unioned and sorted within
daily window partitions, which avoids skew even if one aircraft has a third of all flights. A small first pass over the
last arrivals of each day carries them forward into later days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    floor,
    get,
    last,
    least,
    lit,
    nullif,
    struct,
    unix_date,
    when,
)

from wheelsdown.operators.ordering import top_n_per_group
from wheelsdown.schema import LABEL
from wheelsdown.sources.workspace import materialize

MINUTES_PER_DAY = 24 * 60
# Times are local, so a short westbound flight may arrive up to this many minutes before its departure time.
MAX_MINUTES_GAINED = 60
UNKNOWN_TAIL_NUMBER = "UNKNOWN"
AIRCRAFT_AIRPORT_KEYS = ("tail_number", "airport")


def inbound_aircraft_delay(flights: DataFrame) -> DataFrame:
    """Match each cleaned record (with ``arr_delay``) to the aircraft's last scheduled arrival before it departs.

    Ties are broken by lowest ``record_id``; null or unknown tail numbers and null airports never match. ``known_delay``
    is the inbound delay accrued by the scheduled departure time, so the column is free of data leakage.
    """
    departure = _to_epoch_minutes("crs_dep_time")
    same_day_arrival = _to_epoch_minutes("crs_arr_time")
    arrival = when(
        same_day_arrival < departure - MAX_MINUTES_GAINED,
        same_day_arrival + MINUTES_PER_DAY,
    ).otherwise(same_day_arrival)
    tail_number = nullif("tail_number", lit(UNKNOWN_TAIL_NUMBER))
    schedule_df = flights.withColumns(
        {"tail_number": tail_number, "departure": departure, "arrival": arrival}
    )
    columns = [
        "record_id",
        LABEL,
        "tail_number",
        "origin",
        "dest",
        "departure",
        "arrival",
        "arr_delay",
    ]
    schedule_df = materialize(schedule_df.select(*columns), "rotations")

    arrivals = _build_events(
        schedule_df,
        "dest",
        "arrival",
        struct("record_id", "arrival", "arr_delay").alias("landed"),
    )
    departures = _build_events(
        schedule_df, "origin", "departure", col("record_id"), col(LABEL)
    )
    matched_df = _with_last_arrivals(
        departures,
        arrivals.unionByName(_carry_forward_arrivals(departures, arrivals)),
        [*AIRCRAFT_AIRPORT_KEYS, "day"],
    )
    # A flight that returns to its origin can match its own arrival, so look up two arrivals and exclude the self-match.
    other_arrivals = F.filter(
        "last_arrivals", lambda candidate: candidate["record_id"] != col("record_id")
    )
    unmatched_df = schedule_df.filter(
        col("tail_number").isNull() | col("origin").isNull()
    ).select("record_id", LABEL)
    inbound_df = matched_df.withColumn("inbound", get(other_arrivals, 0)).unionByName(
        unmatched_df, allowMissingColumns=True
    )

    turnaround = col("minute") - col("inbound.arrival")
    delay = col("inbound.arr_delay")
    return inbound_df.select(
        "record_id",
        LABEL,
        col("inbound.record_id").alias("inbound_record_id"),
        turnaround.alias("turnaround_minutes"),
        (delay <= turnaround).alias("has_landed"),
        when(delay.isNotNull(), least(delay, turnaround)).alias("known_delay"),
    )


def _to_epoch_minutes(hhmm_col: str) -> Column:
    return unix_date("flight_date").cast("long") * MINUTES_PER_DAY + expr(
        f"{hhmm_col} DIV 100 * 60 + {hhmm_col} % 100"
    )


def _build_events(
    schedule_df: DataFrame, airport_col: str, minute_col: str, *extra_cols: Column
) -> DataFrame:
    key_cols = col("tail_number"), col(airport_col).alias("airport")
    time_cols = floor(col(minute_col) / MINUTES_PER_DAY).alias("day"), col(
        minute_col
    ).alias("minute")
    return schedule_df.select(*key_cols, *time_cols, *extra_cols).dropna(
        subset=list(AIRCRAFT_AIRPORT_KEYS)
    )


def _carry_forward_arrivals(departures: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Copy the last two arrivals from earlier days into each (aircraft, airport, day) partition with a departure."""
    last_daily_arrivals = top_n_per_group(
        arrivals,
        [*AIRCRAFT_AIRPORT_KEYS, "day"],
        [desc("minute"), "landed.record_id"],
        2,
    )
    day_cutoffs = (
        departures.select(*AIRCRAFT_AIRPORT_KEYS, "day")
        .distinct()
        .withColumn("minute", col("day") * MINUTES_PER_DAY - 1)
    )
    prior_arrivals = _with_last_arrivals(
        day_cutoffs, last_daily_arrivals, AIRCRAFT_AIRPORT_KEYS
    ).withColumn("landed", explode("last_arrivals"))
    return prior_arrivals.select(
        *AIRCRAFT_AIRPORT_KEYS, "day", col("landed.arrival").alias("minute"), "landed"
    )


def _with_last_arrivals(
    df: DataFrame, arrivals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``last_arrivals``: up to two arrivals with the same keys, at or before each row's minute, latest first."""
    window = Window.partitionBy(*keys).orderBy(
        "minute", desc_nulls_last("landed.record_id")
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    last_two_arrivals = when(
        col("landed").isNotNull(), array_compact(array("landed", "landed_before"))
    )
    return (
        df.unionByName(arrivals, allowMissingColumns=True)
        .withColumn(
            "landed_before", last("landed", ignorenulls=True).over(preceding_window)
        )
        .withColumn(
            "last_arrivals",
            last(last_two_arrivals, ignorenulls=True).over(preceding_window),
        )
        .filter(col("landed").isNull())
        .select(*df.columns, "last_arrivals")
    )
