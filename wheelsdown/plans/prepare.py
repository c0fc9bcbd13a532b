"""Build and save the train, val and test feature sets and their fitted preprocessor from the model dataset."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wheelsdown.features import audits
from wheelsdown.features.categories import route_coverage
from wheelsdown.features.sets import FeatureSets
from wheelsdown.operators.splits import DEFAULT_SPLITS, Splits, split_date_overlap
from wheelsdown.runtime import run_parallel
from wheelsdown.schema import DataError
from wheelsdown.sources.tables import write_report, write_table

log = logging.getLogger(__name__)

# Maps each non-blocking check to its pass/fail column. Failures are logged but do not stop the job.
CHECK_RESULT_COLUMNS = {
    "feature_null_audit": "passed",
    "split_date_overlap": "passed",
    "encoded_rate_range_check": "in_range",
}


def _verify_round_trip(original: FeatureSets, reloaded: FeatureSets) -> None:
    comparisons = {
        "columns": (original.rows.columns, reloaded.rows.columns),
        "flights per split and class": (original.class_sizes, reloaded.class_sizes),
        "feature names": (
            original.preprocessor.feature_names,
            reloaded.preprocessor.feature_names,
        ),
    }
    for description, (expected, actual) in comparisons.items():
        if expected != actual:
            raise DataError(
                f"read back the {description} {actual}, expected {expected}"
            )


def save_feature_sets(
    flights: DataFrame, output_dir: str, splits: Splits = DEFAULT_SPLITS
) -> FeatureSets:
    """Fit on the train split, write ``feature_sets`` and ``preprocessor``, then reload, verify and return them."""
    original = FeatureSets.build(flights, splits)
    original.save(output_dir)
    reloaded = FeatureSets.load(flights.sparkSession, output_dir)
    _verify_round_trip(original, reloaded)
    return reloaded


def prepare_features(
    flights: DataFrame, output_dir: str, splits: Splits = DEFAULT_SPLITS
) -> FeatureSets:
    """Run ``save_feature_sets``, write ``feature_statistics`` and ``checks/``, and log any failed checks."""
    feature_sets = save_feature_sets(flights, output_dir, splits)
    checks = {
        "feature_null_audit": lambda: audits.feature_null_audit(
            flights, feature_sets, splits
        ),
        "split_date_overlap": lambda: split_date_overlap(flights, splits),
        "encoded_rate_range_check": lambda: audits.encoded_rate_range_check(
            feature_sets.rows
        ),
        "route_coverage": lambda: route_coverage(flights, splits),
        "feature_catalog": feature_sets.preprocessor.catalog,
        "feature_groups": lambda: audits.feature_group_sizes(feature_sets.preprocessor),
    }
    report, _ = run_parallel(
        flights.sparkSession,
        lambda: write_report(flights.sparkSession, f"{output_dir}/checks", checks),
        lambda: write_table(
            audits.stored_feature_statistics(feature_sets),
            f"{output_dir}/feature_statistics",
        ),
    )
    for name, result_col in CHECK_RESULT_COLUMNS.items():
        failures = report[name].filter(~col(result_col)).collect()
        if failures:
            log.warning(
                "checks/%s: %d failed, among them %s",
                name,
                len(failures),
                failures[0].asDict(),
            )
    return feature_sets
