"""Error analysis of the released models on the test month."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, struct

from wheelsdown.evaluation import errors, thresholds
from wheelsdown.evaluation.ranking import grouped_auc
from wheelsdown.evaluation.scores import (
    outcome_counts,
    get_released_test_scores,
    filter_scored,
)
from wheelsdown.functions.ratios import ratio
from wheelsdown.operators.ordering import ValueRanges
from wheelsdown.operators.splits import DEFAULT_SPLITS, Splits
from wheelsdown.runtime import run_parallel
from wheelsdown.sources.markdown import in_order, write_summary
from wheelsdown.sources.tables import write_report, write_table

log = logging.getLogger(__name__)


def _summarize_errors(
    test_scores: DataFrame, report: dict[str, DataFrame]
) -> DataFrame:
    best_worst_airlines = (
        report["auc_by_airline"]
        .groupBy("model_name")
        .agg(
            min_by("airline", struct(-col("roc_auc"), "airline")).alias("best_airline"),
            min_by("airline", struct("roc_auc", "airline")).alias("worst_airline"),
        )
    )
    return (
        test_scores.groupBy("model_name", "threshold")
        .agg(count("*").alias("n_scored"), *outcome_counts())
        .withColumns(
            {
                "fn_rate": ratio("fn", expr("tp + fn")),
                "fp_rate": ratio("fp", expr("fp + tn")),
            }
        )
        .join(report["overall_auc"].select("model_name", "roc_auc"), "model_name")
        .join(
            report["uncertainty_zone"].select("model_name", "separation", "zone_share"),
            "model_name",
        )
        .join(
            report["threshold_shift"].select(
                "model_name", "best_f1_threshold", "best_f1"
            ),
            "model_name",
        )
        .join(best_worst_airlines, "model_name", "left")
    )


def analyse_errors(
    scores: DataFrame,
    registry: DataFrame,
    flights: DataFrame,
    output_dir: str,
    splits: Splits = DEFAULT_SPLITS,
) -> DataFrame:
    """Write all error analysis tables to ``output_dir`` and return the ``summary``, one row per released model.

    The large join of scores and flights is materialized as ``scored_flights``, so downstream tables read only the
    columns they need from it.
    """
    scored_flights, sweep_df, score_ranges = run_parallel(
        scores.sparkSession,
        lambda: write_table(
            errors.join_flight_details(scores, flights), f"{output_dir}/scored_flights"
        ),
        lambda: write_table(
            thresholds.threshold_sweep(scores), f"{output_dir}/threshold_sweep"
        ),
        lambda: ValueRanges.fit(filter_scored(scores, "test"), "y_prob"),
    )
    labelled_df = errors.label_errors(scored_flights, registry)
    table_builders = {
        "missed_delays_by_distance": lambda: errors.missed_delays_by_distance(
            labelled_df
        ),
        "score_histograms": lambda: thresholds.score_histograms(scores, registry),
        "auc_by_airline": lambda: errors.auc_by_airline(scored_flights, score_ranges),
        "auc_by_hour": lambda: errors.auc_by_hour(scored_flights, score_ranges),
        "overall_auc": lambda: grouped_auc(
            filter_scored(scores, "test"), ["model_name"], score_ranges
        ),
        "score_coverage_check": lambda: errors.score_coverage(scores, flights, splits),
        "missed_delays_by_airline": lambda: errors.missed_delays_by_airline(
            labelled_df
        ),
        "missed_delays_by_hour": lambda: errors.missed_delays_by_hour(labelled_df),
        "missed_delays_by_origin": lambda: errors.missed_delays_by_origin(labelled_df),
        "false_alarms_by_airline": lambda: errors.false_alarms_by_airline(labelled_df),
        "false_alarms_by_hour": lambda: errors.false_alarms_by_hour(labelled_df),
        "operating_points": lambda: thresholds.operating_points(sweep_df),
        "threshold_shift": lambda: thresholds.threshold_shift(sweep_df, registry),
        "uncertainty_zone": lambda: thresholds.uncertainty_zone(scores, registry),
    }
    report = write_report(scores.sparkSession, output_dir, table_builders)

    n_unmatched, n_unscored = (
        report["score_coverage_check"]
        .agg(F.sum("n_unmatched"), F.sum("n_unscored"))
        .first()
    )
    if n_unmatched or n_unscored:
        log.warning(
            "%d scores have no flight and %d are missing; see score_coverage_check",
            n_unmatched,
            n_unscored,
        )
    summary = write_table(
        _summarize_errors(get_released_test_scores(scores, registry), report),
        f"{output_dir}/summary",
    )
    sections = {
        "At the released threshold": in_order(summary, "model_name"),
        "Other operating points": in_order(
            report["operating_points"], "model_name", "goal"
        ),
    }
    write_summary(scores.sparkSession, output_dir, "Errors on the test month", sections)
    return summary
