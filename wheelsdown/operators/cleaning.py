"""Cleaning rules shared by the batch load, the incremental merge, the streaming jobs and the cleaning log."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, explode, lit, when

from wheelsdown.functions.parsing import parse_date
from wheelsdown.functions.ratios import percent
from wheelsdown.functions.reshape import explode_rows
from wheelsdown.functions.schedule import (
    departure_hour,
    departure_minute,
    has_valid_schedule,
    utc_day,
)
from wheelsdown.operators.duplicates import keep_first
from wheelsdown.schema import FLIGHT_KEY, LABEL, MODEL_COLUMNS, SCHEDULE_TYPES


def with_parsed_date(records: DataFrame) -> DataFrame:
    """Parse the raw ``flight_date`` string into a date, or null if it is malformed."""
    # Spark would inline a plain column's regex into every filter on it; a generator's output is computed only once.
    return records.withColumn(
        "flight_date", explode(array(parse_date(col("flight_date"))))
    )


def get_validation_rules() -> dict[str, Column]:
    """Map each rejection reason to the condition that a valid record must satisfy, in order of application.

    The rules expect a parsed date. A record fails a rule if the condition evaluates to false or null.
    """
    return {
        "cancelled": ~col("cancelled").eqNullSafe(1),
        "diverted": ~col("diverted").eqNullSafe(1),
        "no_label": col(LABEL).isNotNull(),
        "bad_date": col("flight_date").isNotNull(),
        "bad_schedule": has_valid_schedule(),
    }


def with_validation_result(records: DataFrame) -> DataFrame:
    """Parse the date and add ``verdict``: the first rule that a record fails, or ``valid``."""
    failures = (
        when(condition, None).otherwise(reason)
        for reason, condition in get_validation_rules().items()
    )
    return with_parsed_date(records).withColumn(
        "verdict", coalesce(*failures, lit("valid"))
    )


def filter_valid_records(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Keep records that pass every rule, selecting the id, ``carry``, the available schedule columns and the label."""
    schedule_cols = [name for name in SCHEDULE_TYPES if name in records.columns]
    valid_df = with_parsed_date(records).filter(
        reduce(and_, get_validation_rules().values())
    )
    return valid_df.select("record_id", *carry, *schedule_cols, LABEL)


def to_model_rows(valid_df: DataFrame) -> DataFrame:
    """Derive the departure hour and minute, then order the columns with identifiers first and model columns after."""
    derived_df = valid_df.withColumns(
        {"crs_dep_hour": departure_hour(), "crs_dep_minute": departure_minute()}
    )
    available_cols = derived_df.columns
    id_cols = [name for name in available_cols if name not in MODEL_COLUMNS]
    return derived_df.select(
        *id_cols, *(name for name in MODEL_COLUMNS if name in available_cols)
    )


def clean_records(
    records: DataFrame, key_cols: Sequence[str] = FLIGHT_KEY, carry: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate valid records, keeping the lowest ``record_id`` per flight, and drop post-departure columns.

    Key columns missing from the input are ignored. Columns listed in ``carry`` are passed through.
    """
    dedup_cols = [name for name in key_cols if name in records.columns]
    return to_model_rows(
        keep_first(filter_valid_records(records, carry), dedup_cols, "record_id")
    )


def cleaning_log(records: DataFrame) -> DataFrame:
    """Count the rows before, removed by and after each cleaning step, in a single pass over the records."""
    is_valid = col("verdict") == "valid"
    # Null out the key of rejected records so that partial aggregation reduces them to one row per rule in each task.
    groups = (
        with_validation_result(records)
        .groupBy("verdict", *(when(is_valid, col(name)) for name in FLIGHT_KEY))
        .count()
    )
    removed = {
        reason: when(col("verdict") == reason, col("count"))
        for reason in get_validation_rules()
    }
    removed["duplicate"] = when(is_valid, col("count") - 1)
    totals = groups.agg(
        coalesce(F.sum("count"), lit(0)).alias("n_records"),
        *(
            coalesce(F.sum(count), lit(0)).alias(step)
            for step, count in removed.items()
        ),
    )

    steps, remaining = [], col("n_records")
    for step_no, step in enumerate(removed, start=1):
        steps.append(
            {
                "step_no": step_no,
                "step_name": step,
                "rows_before": remaining,
                "rows_removed": col(step),
            }
        )
        remaining = remaining - col(step)
    return totals.select(explode_rows(steps)).withColumns(
        {
            "rows_after": col("rows_before") - col("rows_removed"),
            "pct_removed": coalesce(percent("rows_removed", "rows_before"), lit(0.0)),
        }
    )


def summarize_delivery_quality(records: DataFrame) -> DataFrame:
    """Count records by validation result per source file and UTC date received. Supports batch and streaming input."""
    verdict_counts = (
        count_if(col("verdict") == name).alias(f"n_{name}")
        for name in (*get_validation_rules(), "valid")
    )
    deliveries = with_validation_result(records).groupBy(
        "source_file", utc_day("received_at").alias("received_date")
    )
    return deliveries.agg(F.count("*").alias("n_records"), *verdict_counts)


def clean_schedule(schedule_df: DataFrame) -> DataFrame:
    """Keep flights with a valid schedule and deduplicate by ``schedule_id``. On a stream, seen ids are kept in state."""
    return schedule_df.filter(has_valid_schedule()).dropDuplicates(["schedule_id"])
