"""Time features derived from each flight's scheduled departure time and calendar fields."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, cos, sin, when

from wheelsdown.functions.schedule import departure_hour, departure_minute

FIRST_WEEKEND_DAY = 6
FIRST_EVENING_HOUR = 17
LAST_MORNING_HOUR = 8

# Source column and period per feature. Cyclical encoding keeps hour 23 next to hour 0 and December next to January.
CYCLICAL_PERIODS = {
    "dep_hour": ("crs_dep_hour", 24),
    "month": ("fl_month", 12),
    "day_of_week": ("day_of_week", 7),
}

TIME_FLAGS = ("is_weekend", "is_evening", "is_morning")
CYCLICAL_FEATURES = tuple(
    f"{prefix}_{suffix}" for prefix in CYCLICAL_PERIODS for suffix in ("sin", "cos")
)
TIME_FEATURES = ("crs_dep_hour", "crs_dep_minute", *TIME_FLAGS, *CYCLICAL_FEATURES)


def with_time_features(flights: DataFrame) -> DataFrame:
    """Add ``TIME_FEATURES``. A null input yields 0 for flags and null for sine and cosine features."""
    hour = departure_hour()
    conditions = (
        col("day_of_week") >= FIRST_WEEKEND_DAY,
        hour >= FIRST_EVENING_HOUR,
        hour <= LAST_MORNING_HOUR,
    )
    features = {
        flag: when(cond, 1).otherwise(0)
        for flag, cond in zip(TIME_FLAGS, conditions, strict=True)
    }
    for prefix, (source_col, period) in CYCLICAL_PERIODS.items():
        angle = col(source_col) * math.tau / period
        features |= {f"{prefix}_sin": sin(angle), f"{prefix}_cos": cos(angle)}
    return flights.withColumns(
        {"crs_dep_hour": hour, "crs_dep_minute": departure_minute()}
    ).withColumns(features)
