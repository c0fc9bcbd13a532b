"""Exploratory data analysis queries for the modelling dataset."""

from pyspark.sql import DataFrame, SparkSession

from wheelsdown.operators import correlation, delay_rates, distributions, splits
from wheelsdown.plans.explore import explore_flights
from wheelsdown.sources.tables import read_table
from wheelsdown.sources.workspace import new_temp_path


def explore_flights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploratory tables and return the summary statistics."""
    return explore_flights(
        read_table(spark, data_dir, "flights"), new_temp_path(spark, "exploration")
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return class imbalance statistics, including the naive baseline that shows why accuracy alone is misleading."""
    return delay_rates.class_balance(read_table(spark, data_dir, "flights"))


def delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count and delay rate per month."""
    return delay_rates.delay_by_month(read_table(spark, data_dir, "flights"))


def daily_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily delay rate and its centred seven-day rolling average."""
    return delay_rates.daily_delay_trend(read_table(spark, data_dir, "flights"))


def delay_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the delay rate for each day of the week with the overall rate."""
    return delay_rates.delay_by_weekday(read_table(spark, data_dir, "flights"))


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight count and delay rate per scheduled departure hour."""
    return delay_rates.delay_by_hour(read_table(spark, data_dir, "flights"))


def busiest_airline_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 15 busiest airlines by delay rate."""
    return delay_rates.busiest_airline_delays(read_table(spark, data_dir, "flights"))


def busiest_airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 20 busiest origins and the 20 busiest destinations by delay rate."""
    return delay_rates.busiest_airport_delays(read_table(spark, data_dir, "flights"))


def delay_by_distance_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay rate per distance decile, using exact quantiles."""
    return delay_rates.delay_by_distance(read_table(spark, data_dir, "flights"))


def schedule_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 60-bin histograms of the scheduled times, duration and distance."""
    return distributions.schedule_histograms(read_table(spark, data_dir, "flights"))


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of the continuous columns for on-time and delayed flights."""
    return distributions.box_stats_by_class(read_table(spark, data_dir, "flights"))


def approx_schedule_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate deciles and quartiles of the continuous columns per class."""
    return distributions.approx_schedule_quantiles(
        read_table(spark, data_dir, "flights")
    )


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cardinality of each categorical column and recommend an encoding."""
    return distributions.category_cardinality(read_table(spark, data_dir, "flights"))


def approx_distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of the categorical columns, overall and per split."""
    return distributions.approx_distinct_categories(
        read_table(spark, data_dir, "flights")
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the numeric columns and the label."""
    return correlation.correlation_matrix(read_table(spark, data_dir, "flights"))


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's absolute correlation with the label, flagging suspiciously high values."""
    return correlation.label_correlations(read_table(spark, data_dir, "flights"))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, delay rate and date range of the train, validation and test splits."""
    return splits.split_summary(read_table(spark, data_dir, "flights"))


def split_date_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each pair of splits for overlapping flight dates."""
    return splits.split_date_overlap(read_table(spark, data_dir, "flights"))
