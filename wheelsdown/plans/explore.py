"""Explore the model dataset in one run."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from wheelsdown.operators import correlation, delay_rates, distributions
from wheelsdown.operators.profiling import column_inventory
from wheelsdown.operators.splits import DEFAULT_SPLITS, Splits, split_summary
from wheelsdown.schema import find_post_departure_columns
from wheelsdown.sources.markdown import in_order, write_summary
from wheelsdown.sources.tables import (
    TABLE_TYPES,
    create_literal_table,
    cast_columns,
    write_report,
)

log = logging.getLogger(__name__)

# The tables with the longest chains of stages come first, so that they start first.
EXPLORATORY_TABLES = {
    "box_stats_by_class": distributions.box_stats_by_class,
    "delay_by_distance_decile": delay_rates.delay_by_distance,
    "correlation_matrix": correlation.correlation_matrix,
    "label_correlations": correlation.label_correlations,
    "schedule_histograms": distributions.schedule_histograms,
    "category_cardinality": distributions.category_cardinality,
    "busiest_airline_delays": delay_rates.busiest_airline_delays,
    "busiest_airport_delays": delay_rates.busiest_airport_delays,
    "class_balance": delay_rates.class_balance,
    "delay_by_month": delay_rates.delay_by_month,
    "daily_delay_trend": delay_rates.daily_delay_trend,
    "delay_by_weekday": delay_rates.delay_by_weekday,
    "delay_by_hour": delay_rates.delay_by_hour,
    "columns": column_inventory,
}
# By heading, the table that ``summary.md`` shows and the columns that order it.
SUMMARY_SECTIONS = {
    "Headline figures": ("summary", "n_flights"),
    "Class balance": ("class_balance", "n_delayed"),
    "Splits": ("split_summary", "first_date", "split_name"),
    "Delays by month": ("delay_by_month", "fl_month"),
    "Delays by weekday": ("delay_by_weekday", "day_of_week"),
    "Delays by departure hour": ("delay_by_hour", "crs_dep_hour"),
    "Delays of the busiest airlines": ("busiest_airline_delays", "rate_rank"),
    "Delays of the busiest airports": (
        "busiest_airport_delays",
        "airport_role",
        "rate_rank",
    ),
    "Delays by distance": ("delay_by_distance_decile", "bin_no"),
    "Correlations with the label": ("label_correlations", "correlation_rank"),
}


def post_departure_report(flights: DataFrame) -> DataFrame:
    """One row: how many columns of the dataset are only known after departure, and which."""
    leaked = find_post_departure_columns(flights)
    return create_literal_table(
        flights.sparkSession,
        [(len(leaked), ", ".join(leaked))],
        "n_columns int, names string",
    )


def explore_flights(
    flights: DataFrame, folder: str, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Write every exploratory table and ``summary`` to ``folder``, log signs of leakage and return the summary.

    The flights aren't cached: each table reads just its own few Parquet columns.
    """
    flights = cast_columns(flights, TABLE_TYPES["flights"])
    leaked = find_post_departure_columns(flights)
    if leaked:
        log.warning(
            "post-departure columns in the model dataset: %s", ", ".join(leaked)
        )

    tables = {
        name: partial(build, flights) for name, build in EXPLORATORY_TABLES.items()
    }
    tables["split_summary"] = partial(split_summary, flights, splits)
    tables["summary"] = partial(delay_rates.dataset_summary, flights, splits)
    report = write_report(flights.sparkSession, folder, tables)

    suspects = (
        report["label_correlations"]
        .filter("is_high")
        .select("column_name", "abs_correlation")
    )
    for name, strength in suspects.collect():
        log.warning(
            "%s correlates with the label at %.3f; check for leakage", name, strength
        )
    sections = {
        heading: in_order(report[name], *order)
        for heading, (name, *order) in SUMMARY_SECTIONS.items()
    }
    sections["Post-departure columns"] = post_departure_report(flights)
    write_summary(flights.sparkSession, folder, "The model dataset", sections)
    return report["summary"]
