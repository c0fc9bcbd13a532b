"""Flight delay rates, overall and by calendar period, airline, airport and distance.

Every table is a grouped count with map-side partial aggregation, so skew toward one airline or airport adds no cost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    row_number,
    when,
)

from wheelsdown.functions.ratios import percent, ratio
from wheelsdown.functions.schedule import (
    DAY_NAMES,
    MONTH_NAMES,
    departure_hour,
    lookup_name,
)
from wheelsdown.operators.binning import with_quantile_bins
from wheelsdown.operators.ordering import ValueRanges, top_n_per_group
from wheelsdown.operators.splits import DEFAULT_SPLITS, SPLIT_NAMES, Splits
from wheelsdown.schema import LABEL
from wheelsdown.sources.workspace import checkpoint

TREND_DAYS = 7


def _delay_rate_by(flights: DataFrame, *keys: str | Column) -> DataFrame:
    return flights.groupBy(*keys).agg(
        count("*").alias("n_flights"), avg(LABEL).alias("delay_rate")
    )


def _with_overall_rate(rates: DataFrame, flights: DataFrame) -> DataFrame:
    overall_rate = flights.agg(avg(LABEL)).scalar()
    return rates.withColumn("overall_rate", overall_rate).withColumn(
        "above_overall", expr("delay_rate > overall_rate")
    )


def _class_counts() -> list[Column]:
    return [
        count_if(col(LABEL) == 0).alias("n_on_time"),
        count_if(col(LABEL) == 1).alias("n_delayed"),
    ]


def class_balance(flights: DataFrame) -> DataFrame:
    """Return one row with the class counts and the baseline accuracy of always predicting on time."""
    n_flights = col("n_on_time") + col("n_delayed")
    return flights.agg(*_class_counts()).withColumns(
        {
            "on_time_pct": percent("n_on_time", n_flights),
            "delayed_pct": percent("n_delayed", n_flights),
            "imbalance_ratio": ratio("n_on_time", "n_delayed"),
            "naive_accuracy": ratio("n_on_time", n_flights),
        }
    )


def delay_by_month(flights: DataFrame) -> DataFrame:
    """Return the flight count and delay rate per reported month, pooled across years."""
    short_name = lookup_name("fl_month", [name[:3] for name in MONTH_NAMES])
    rates = _delay_rate_by(flights.filter(col("fl_month").isNotNull()), "fl_month")
    return rates.select(
        "fl_month", short_name.alias("month_name"), "n_flights", "delay_rate"
    )


def delay_by_weekday(flights: DataFrame) -> DataFrame:
    """Return the flight count and delay rate per reported day of the week, compared with the overall rate."""
    rates = _delay_rate_by(
        flights.filter(col("day_of_week").isNotNull()), "day_of_week"
    )
    named_rates = rates.select(
        "day_of_week",
        lookup_name("day_of_week", DAY_NAMES).alias("day_name"),
        "n_flights",
        "delay_rate",
    )
    return _with_overall_rate(named_rates, flights)


def delay_by_hour(flights: DataFrame) -> DataFrame:
    """Return the flight count and delay rate per scheduled departure hour."""
    return _delay_rate_by(flights, departure_hour().alias("crs_dep_hour"))


def daily_counts(flights: DataFrame) -> DataFrame:
    """Count flights and delays per day. Supports batch and streaming input."""
    return flights.groupBy("flight_date").agg(
        count("*").alias("n_flights"), F.sum(LABEL).alias("n_delayed")
    )


def with_trend(days: DataFrame) -> DataFrame:
    """Add the delay rate and its centred, unweighted moving average over seven reported days to ``daily_counts``.

    The window is unpartitioned, which is safe because the input has only one row per calendar day.
    """
    window = Window.orderBy("flight_date").rowsBetween(
        -(TREND_DAYS // 2), TREND_DAYS // 2
    )
    daily_rates = days.withColumn("delay_rate", ratio("n_delayed", "n_flights"))
    return daily_rates.withColumn("rolling_rate", avg("delay_rate").over(window))


def daily_delay_trend(flights: DataFrame) -> DataFrame:
    """Return the daily delay rate with its centred seven-day moving average."""
    return with_trend(daily_counts(flights)).drop("n_delayed")


def _rank_busiest(
    flights: DataFrame, group_cols: list[str], code_col: str, n: int
) -> DataFrame:
    rates = _delay_rate_by(
        flights.filter(col(code_col).isNotNull()), *group_cols, code_col
    )
    busiest = top_n_per_group(rates, group_cols, [desc("n_flights"), code_col], n)
    return busiest.withColumn(
        "rate_rank",
        row_number().over(
            Window.partitionBy(*group_cols).orderBy("delay_rate", code_col)
        ),
    )


def busiest_airline_delays(flights: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` airlines by flight count, ranked by ascending delay rate."""
    return _with_overall_rate(_rank_busiest(flights, [], "airline", n), flights)


def busiest_airport_delays(flights: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` origins and top ``n`` destinations by flight count, each ranked by ascending delay rate."""
    unpivoted = flights.unpivot(LABEL, ["origin", "dest"], "airport_role", "airport")
    return _with_overall_rate(
        _rank_busiest(unpivoted, ["airport_role"], "airport", n), flights
    )


def delay_by_distance(flights: DataFrame, n_bins: int = 10) -> DataFrame:
    """Return the flight count and delay rate per exact distance quantile, pre-aggregating by distance in one scan."""
    distance_counts = checkpoint(
        flights.filter(col("distance").isNotNull())
        .groupBy("distance")
        .agg(count("*").alias("n_values"), F.sum(LABEL).alias("n_delayed"))
    )
    return (
        with_quantile_bins(
            distance_counts,
            [],
            "distance",
            n_bins,
            ValueRanges.fit(distance_counts, "distance"),
        )
        .groupBy("lower_edge", "upper_edge")
        .agg(
            F.sum("n_values").alias("n_flights"),
            ratio(F.sum("n_delayed"), F.sum("n_values")).alias("delay_rate"),
        )
        .select(row_number().over(Window.orderBy("lower_edge")).alias("bin_no"), "*")
    )


def dataset_summary(flights: DataFrame, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """Return a one-row summary: size, date range, airline and airport counts, class balance and per-split statistics."""
    split_aggs = []
    for name in SPLIT_NAMES:
        label = when(col("fl_month").isin(splits.months(name)), col(LABEL))
        split_aggs += [
            count(label).alias(f"{name}_flights"),
            avg(label).alias(f"{name}_delay_rate"),
        ]
    n_on_time, n_delayed = _class_counts()
    return flights.agg(
        count("*").alias("n_flights"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
        *(
            count_distinct(name).alias(f"n_{name}s")
            for name in ("airline", "origin", "dest")
        ),
        n_on_time,
        n_delayed,
        avg(LABEL).alias("delay_rate"),
        ratio(n_on_time, n_delayed).alias("imbalance_ratio"),
        *split_aggs,
    )
