"""Queries that profile and clean the raw records."""

from pyspark.sql import DataFrame, SparkSession

from wheelsdown.operators import cleaning, correlation, duplicates, profiling
from wheelsdown.plans.merge import merge_deliveries
from wheelsdown.schema import LABEL
from wheelsdown.sources.exports import inventory_of_lines
from wheelsdown.sources.tables import read_table
from wheelsdown.sources.workspace import new_temp_path


def export_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each downloaded CSV file with its record count and any missing or unknown header columns."""
    return inventory_of_lines(read_table(spark, data_dir, "export_lines"))


def range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the calendar and flag columns are within their allowed ranges."""
    return profiling.range_checks(read_table(spark, data_dir, "raw_flights"))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each column that contains nulls."""
    return profiling.missing_values(read_table(spark, data_dir, "raw_flights"))


def monthly_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per month to detect months that are missing or were loaded twice."""
    return profiling.monthly_row_counts(read_table(spark, data_dir, "raw_flights"))


def duplicate_flight_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate records by raw flight key, before any cleaning."""
    return duplicates.duplicate_count(read_table(spark, data_dir, "raw_flights"))


def duplicate_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records that share a flight key, so that conflicting labels can be inspected."""
    return duplicates.duplicate_records(read_table(spark, data_dir, "raw_flights"))


def leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the numeric columns for target leakage."""
    return correlation.leakage_screen(read_table(spark, data_dir, "raw_flights"))


def cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records removed by each cleaning step."""
    return cleaning.cleaning_log(read_table(spark, data_dir, "raw_flights"))


def clean_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per completed flight, with its pre-departure columns and the label."""
    return cleaning.clean_records(read_table(spark, data_dir, "raw_flights"))


def dedup_partial_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first valid record per day, airline and route, for sources with unreliable departure times."""
    dedup_key = ("flight_date", "airline", "origin", "dest")
    valid_df = cleaning.filter_valid_records(read_table(spark, data_dir, "raw_flights"))
    return duplicates.keep_first(
        valid_df.select("record_id", *dedup_key, LABEL), dedup_key, "record_id"
    )


def merge_monthly_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries sequentially into a new dataset and return merge statistics for each."""
    return merge_deliveries(
        read_table(spark, data_dir, "raw_flights"), new_temp_path(spark, "merged")
    )
