"""Flight column names and types, and schema validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# 1 if the flight arrived 15 or more minutes late.
LABEL = "arr_del15"

# Columns known before departure.
SCHEDULE_TYPES = {
    "fl_year": "int",
    "fl_quarter": "int",
    "fl_month": "int",
    "day_of_month": "int",
    "day_of_week": "int",
    "flight_date": "date",
    "airline": "string",
    "tail_number": "string",
    "origin": "string",
    "dest": "string",
    "origin_airport_id": "bigint",
    "dest_airport_id": "bigint",
    "origin_state": "string",
    "dest_state": "string",
    "crs_dep_time": "int",
    "crs_arr_time": "int",
    "crs_elapsed_time": "double",
    "distance": "double",
    "distance_group": "int",
    "dep_time_blk": "string",
}

# Columns known only after departure.
OUTCOME_TYPES = {
    "dep_delay": "double",
    "dep_del15": "int",
    "arr_delay": "double",
    LABEL: "int",
    "cancelled": "int",
    "cancellation_code": "string",
    "diverted": "int",
    "carrier_delay": "double",
    "weather_delay": "double",
    "nas_delay": "double",
    "security_delay": "double",
    "late_aircraft_delay": "double",
}

# Raw record schema. The date remains a string until it is parsed and validated during cleaning.
RECORD_TYPES = {**SCHEDULE_TYPES, "flight_date": "string", **OUTCOME_TYPES}

FLIGHT_KEY = ("flight_date", "airline", "origin", "dest", "crs_dep_time")
MODEL_COLUMNS = (*SCHEDULE_TYPES, "crs_dep_hour", "crs_dep_minute", LABEL)
CALENDAR_COLUMNS = ("fl_quarter", "fl_month", "day_of_month", "day_of_week")
CONTINUOUS_COLUMNS = ("crs_dep_time", "crs_arr_time", "crs_elapsed_time", "distance")
CATEGORICAL_COLUMNS = (
    "airline",
    "tail_number",
    "origin",
    "dest",
    "origin_state",
    "dest_state",
    "dep_time_blk",
)

# Actual movement times, present in exports that include additional columns.
MOVEMENT_COLUMNS = (
    "dep_time",
    "arr_time",
    "actual_elapsed_time",
    "air_time",
    "taxi_out",
    "taxi_in",
    "wheels_off",
    "wheels_on",
)
POST_DEPARTURE_COLUMNS = (
    *(name for name in OUTCOME_TYPES if name != LABEL),
    *MOVEMENT_COLUMNS,
)


class DataError(ValueError):
    """Raised when a job's input or output data fails validation."""


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``DataError`` listing all required columns that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise DataError(f"required columns are missing: {', '.join(missing)}")


def find_post_departure_columns(df: DataFrame) -> list[str]:
    """Return the post-departure columns of ``df``, which would cause target leakage."""
    return [name for name in df.columns if name.lower() in POST_DEPARTURE_COLUMNS]


def forbid_post_departure_columns(df: DataFrame) -> None:
    """Raise ``DataError`` if ``df`` contains any post-departure column other than the label."""
    leakage_columns = find_post_departure_columns(df)
    if leakage_columns:
        raise DataError(
            f"post-departure columns in the model dataset: {', '.join(leakage_columns)}"
        )
