"""Error analysis queries for the models in the score log."""

from pyspark.sql import DataFrame, SparkSession

from wheelsdown.evaluation import errors
from wheelsdown.evaluation.scores import filter_scored
from wheelsdown.features.audits import train_only_audit
from wheelsdown.operators.ordering import ValueRanges
from wheelsdown.plans.analyse import analyse_errors
from wheelsdown.plans.explore import explore_flights
from wheelsdown.plans.prepare import prepare_features
from wheelsdown.plans.report import report_findings
from wheelsdown.runtime import run_parallel
from wheelsdown.sources.tables import read_table
from wheelsdown.sources.workspace import new_temp_path


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "flight_scores")
    flights = read_table(spark, data_dir, "flights")
    return errors.label_errors(
        errors.join_flight_details(scores, flights),
        read_table(spark, data_dir, "model_registry"),
    )


def _load_scored_flights_with_ranges(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ValueRanges]:
    scores = read_table(spark, data_dir, "flight_scores")
    flights = read_table(spark, data_dir, "flights")
    return errors.join_flight_details(scores, flights), ValueRanges.fit(
        filter_scored(scores, "test"), "y_prob"
    )


def error_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all error analysis tables for the test month and return one summary row per released model."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("flight_scores", "model_registry", "flights")
    )
    return analyse_errors(*inputs, new_temp_path(spark, "error-analysis"))


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full exploration and error analysis summaries, and return the findings for each released model."""
    table_names = ("flight_scores", "model_registry", "flights")
    output_dir = new_temp_path(spark, "findings")
    scores, registry, flights = (
        read_table(spark, data_dir, name) for name in table_names
    )
    audit, _, _ = run_parallel(
        spark,
        lambda: train_only_audit(
            flights, prepare_features(flights, f"{output_dir}/prepare")
        ),
        lambda: analyse_errors(scores, registry, flights, f"{output_dir}/analyse"),
        lambda: explore_flights(flights, f"{output_dir}/explore"),
    )
    return report_findings(
        flights, audit, f"{output_dir}/prepare", f"{output_dir}/analyse"
    )


def label_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each test prediction to its flight and label it as TP, FN, FP or TN."""
    return _load_labelled_predictions(spark, data_dir)


def score_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the logged scores match the flights in each split one-to-one."""
    return errors.score_coverage(
        read_table(spark, data_dir, "flight_scores"),
        read_table(spark, data_dir, "flights"),
    )


def missed_delays_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each released model's false negative rate by airline."""
    return errors.missed_delays_by_airline(_load_labelled_predictions(spark, data_dir))


def missed_delays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each released model's false negative rate by departure hour."""
    return errors.missed_delays_by_hour(_load_labelled_predictions(spark, data_dir))


def missed_delays_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each released model's false negative rate by origin, with the 20 worst airports ranked."""
    return errors.missed_delays_by_origin(_load_labelled_predictions(spark, data_dir))


def missed_delays_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each released model's false negative rate by distance decile of the delayed flights."""
    return errors.missed_delays_by_distance(_load_labelled_predictions(spark, data_dir))


def false_alarms_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each released model's false positive rate by airline."""
    return errors.false_alarms_by_airline(_load_labelled_predictions(spark, data_dir))


def false_alarms_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each released model's false positive rate by departure hour."""
    return errors.false_alarms_by_hour(_load_labelled_predictions(spark, data_dir))


def auc_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's test AUC by airline for the ten busiest airlines."""
    return errors.auc_by_airline(*_load_scored_flights_with_ranges(spark, data_dir))


def auc_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's test AUC by departure hour."""
    return errors.auc_by_hour(*_load_scored_flights_with_ranges(spark, data_dir))
