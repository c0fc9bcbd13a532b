"""Queries that build and validate the model features."""

from pyspark.sql import DataFrame, SparkSession

from wheelsdown.features import audits, categories, rotations
from wheelsdown.features.calendar import TIME_FEATURES, with_time_features
from wheelsdown.features.categories import (
    HUB_FLAGS,
    RATE_COLUMNS,
    TARGET_ENCODED_FEATURES,
    CategoryStats,
)
from wheelsdown.features.preprocessor import Preprocessor
from wheelsdown.features.sets import FeatureSets
from wheelsdown.operators.cleaning import clean_records
from wheelsdown.operators.splits import DEFAULT_SPLITS
from wheelsdown.plans.prepare import prepare_features, save_feature_sets
from wheelsdown.plans.score import vectorise_schedule
from wheelsdown.sources.tables import read_table
from wheelsdown.sources.workspace import new_temp_path


def _select_train(flights: DataFrame) -> DataFrame:
    return DEFAULT_SPLITS.select(flights, "train")


def prepare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on the training split, then write and return the train, validation and test sets."""
    return prepare_features(
        read_table(spark, data_dir, "flights"), new_temp_path(spark, "features")
    ).rows


def apply_saved_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature vector for each scheduled flight using a saved and reloaded preprocessor."""
    preprocessor_dir = new_temp_path(spark, "preprocessor")
    Preprocessor.fit(_select_train(read_table(spark, data_dir, "flights"))).save(
        preprocessor_dir
    )
    return vectorise_schedule(
        read_table(spark, data_dir, "scheduled_flights"), preprocessor_dir
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour, minute, time-of-day flags and cyclical encodings for each flight."""
    return with_time_features(read_table(spark, data_dir, "flights")).select(
        "flight_id", *TIME_FEATURES
    )


def hub_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag flights in each split whose origin or destination is among the 15 busiest training-set airports."""
    flights = read_table(spark, data_dir, "flights")
    flagged = categories.with_hub_flags(
        DEFAULT_SPLITS.select(flights), categories.find_hubs(_select_train(flights))
    )
    return flagged.select("flight_id", "split_name", *HUB_FLAGS)


def delay_rate_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed training-set delay rate for each airline, origin, destination, route and hour."""
    return CategoryStats.fit(
        _select_train(read_table(spark, data_dir, "flights")), TARGET_ENCODED_FEATURES
    ).rates()


def delay_rate_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the flights in each split with the five smoothed training-set delay rates."""
    flights = read_table(spark, data_dir, "flights")
    encoded = CategoryStats.fit(
        _select_train(flights), TARGET_ENCODED_FEATURES
    ).with_delay_rates(DEFAULT_SPLITS.select(flights))
    return encoded.select("flight_id", "split_name", *RATE_COLUMNS)


def route_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the routes and flights in each split by whether the route appears in the training set."""
    return categories.route_coverage(read_table(spark, data_dir, "flights"))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation and test categories that are unseen in training and get the fallback encoding."""
    return categories.unseen_categories(read_table(spark, data_dir, "flights"))


def feature_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the numeric training features, including the mean and standard deviation used for scaling."""
    return audits.feature_statistics(
        _select_train(read_table(spark, data_dir, "flights"))
    )


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the features in feature vector order."""
    return Preprocessor.fit(
        _select_train(read_table(spark, data_dir, "flights"))
    ).catalog()


def feature_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null feature values per split, before and after preprocessing."""
    flights = read_table(spark, data_dir, "flights")
    return audits.feature_null_audit(flights, FeatureSets.build(flights))


def encoded_rate_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the encoded delay rates in the validation and test splits are within the training range."""
    return audits.encoded_rate_range_check(
        FeatureSets.build(read_table(spark, data_dir, "flights")).rows
    )


def train_only_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the feature sets and preprocessor, then verify that the saved artifacts were fitted on training data only."""
    flights = read_table(spark, data_dir, "flights")
    return audits.train_only_audit(
        flights, save_feature_sets(flights, new_temp_path(spark, "features"))
    )


def inbound_aircraft_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operated flight's inbound leg and the inbound delay known as of the scheduled departure."""
    flights = clean_records(
        read_table(spark, data_dir, "raw_flights"), carry=["arr_delay"]
    )
    return rotations.inbound_aircraft_delay(flights)
