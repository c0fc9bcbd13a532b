"""Train the candidate classifiers, compare them and release the best one."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit

from wheelsdown.evaluation.bootstrap import bootstrap_intervals
from wheelsdown.evaluation.calibration import calibration_curve, platt_calibration
from wheelsdown.evaluation.comparison import METRICS, compare_models, write_comparison
from wheelsdown.evaluation.ranking import precision_recall_curve, roc_curve
from wheelsdown.evaluation.thresholds import confusion_matrix
from wheelsdown.features.sets import FeatureSets
from wheelsdown.models.bundle import ModelBundle
from wheelsdown.models.candidates import BOOSTING_GRID, CANDIDATES
from wheelsdown.models.classifier import Classifier
from wheelsdown.models.ensemble import TreeEnsemble
from wheelsdown.models.importance import tree_importances
from wheelsdown.models.selection import (
    TUNED_MODEL_NAME,
    fit_all,
    select_best_boosting,
    build_score_log,
    fit_all_timed,
    training_log,
)
from wheelsdown.models.training import Learner
from wheelsdown.models.trees import GradientBoostingLearner
from wheelsdown.operators.splits import SPLIT_NAMES
from wheelsdown.runtime import run_parallel
from wheelsdown.schema import DataError
from wheelsdown.sources.markdown import in_order, write_summary
from wheelsdown.sources.tables import write_report, write_table
from wheelsdown.sources.workspace import checkpoint, job_scratch

log = logging.getLogger(__name__)

INTERVAL_COLUMNS = ("auc_low", "auc_high", "f1_low", "f1_high")
SELECTION_TYPES = {
    "model_name": "string",
    **{f"n_{split}": "bigint" for split in SPLIT_NAMES},
    "threshold": "double",
    **{
        f"{split}_{metric}": "double" for split in ("val", "test") for metric in METRICS
    },
    **dict.fromkeys(INTERVAL_COLUMNS, "double"),
    "is_best": "boolean",
}
SCORE_TOLERANCE = 1e-9


def load_best_model(spark: SparkSession, output_dir: str) -> ModelBundle:
    """Load the model bundle that ``train_and_select`` or ``tune_boosting`` saved in ``output_dir``."""
    return ModelBundle.load(spark, f"{output_dir}/best_model")


def tune_boosting(
    feature_sets: FeatureSets,
    output_dir: str,
    grid: Mapping[str, GradientBoostingLearner] = BOOSTING_GRID,
) -> DataFrame:
    """Run a grid search, save the best model on the val split as ``best_model`` and return the ``leaderboard``."""
    feature_sets.require_both_classes("train", "val")
    with job_scratch(feature_sets.rows.sparkSession):
        tuning_result = select_best_boosting(
            grid, fit_all(grid, feature_sets), feature_sets
        )
        tuning_result.winner.save(
            feature_sets.rows.sparkSession, f"{output_dir}/best_model"
        )
        return write_table(tuning_result.leaderboard, f"{output_dir}/leaderboard")


def _save_and_verify_bundle(
    bundle: ModelBundle, feature_sets: FeatureSets, scores: DataFrame, output_dir: str
) -> None:
    """Save the bundle and raise ``DataError`` unless the reloaded model reproduces every test score."""
    spark = scores.sparkSession
    bundle.save(spark, f"{output_dir}/best_model")
    reloaded_scores = load_best_model(spark, output_dir).classifier.score(
        feature_sets.vectors("test")
    )
    joined_df = reloaded_scores.selectExpr("flight_id", "y_prob AS reloaded").join(
        scores, "flight_id"
    )
    n_equal = joined_df.agg(
        count_if(F.abs(col("reloaded") - col("y_prob")) <= SCORE_TOLERANCE)
    ).first()[0]
    if n_equal != feature_sets.size("test"):
        raise DataError(
            f"the reloaded model reproduces only {n_equal} of {feature_sets.size('test')} test scores"
        )


def _with_confidence_intervals(
    comparison: DataFrame, scores: DataFrame, feature_sets: FeatureSets
) -> DataFrame:
    intervals = bootstrap_intervals(scores, comparison).select(
        "model_name", *INTERVAL_COLUMNS
    )
    split_sizes = {
        f"n_{split}": lit(feature_sets.size(split)).cast("bigint")
        for split in SPLIT_NAMES
    }
    return (
        comparison.join(intervals, "model_name")
        .withColumns(split_sizes)
        .select(*SELECTION_TYPES)
    )


def _compute_importances(
    classifiers: Mapping[str, Classifier], best_name: str, feature_sets: FeatureSets
) -> DataFrame:
    model_name = (
        best_name
        if isinstance(classifiers[best_name], TreeEnsemble)
        else TUNED_MODEL_NAME
    )
    return tree_importances(classifiers[model_name], feature_sets).select(
        lit(model_name).alias("model_name"), "*"
    )


def train_and_select(
    feature_sets: FeatureSets,
    output_dir: str,
    candidates: Mapping[str, Learner] = CANDIDATES,
    grid: Mapping[str, GradientBoostingLearner] = BOOSTING_GRID,
) -> DataFrame:
    """Fit the candidates and the boosting grid, and release the model with the highest validation AUC.

    Writes ``best_model``, the ``model_comparison`` CSV and its supporting tables, ``training_log`` and ``summary.md``.
    Returns the model comparison.
    """
    feature_sets.require_both_classes(*SPLIT_NAMES)
    with job_scratch(feature_sets.rows.sparkSession):
        report = _train_and_report(feature_sets, output_dir, candidates, grid)
    write_comparison(report["comparison"], output_dir)
    sections = {
        "Comparison": in_order(report["comparison"], desc("val_roc_auc"), "model_name"),
        "Cost of each fit": in_order(report["training_log"], "fit_name"),
        "Calibration of the released model": report["platt_calibration"],
    }
    write_summary(
        feature_sets.rows.sparkSession, output_dir, "The candidate models", sections
    )
    return report["comparison"]


def _train_and_report(
    feature_sets: FeatureSets,
    output_dir: str,
    candidates: Mapping[str, Learner],
    grid: Mapping[str, GradientBoostingLearner],
) -> dict[str, DataFrame]:
    spark = feature_sets.rows.sparkSession
    # Submit the boosting fits first because they take the longest.
    fits = fit_all_timed(
        {**{f"tuning_{name}": learner for name, learner in grid.items()}, **candidates},
        feature_sets,
    )
    tuning_result = select_best_boosting(
        grid, {name: fits[f"tuning_{name}"].classifier for name in grid}, feature_sets
    )
    classifiers = {name: fits[name].classifier for name in candidates} | {
        TUNED_MODEL_NAME: tuning_result.winner.classifier
    }

    scores = build_score_log(classifiers, feature_sets.vectors("val", "test"))
    comparison = checkpoint(compare_models(scores))
    best_row = (
        comparison.filter("is_best")
        .select("model_name", "threshold", "val_roc_auc", "test_roc_auc")
        .first()
    )
    best_scores = scores.filter(col("model_name") == best_row.model_name)
    bundle = ModelBundle(
        feature_sets.preprocessor, classifiers[best_row.model_name], **best_row.asDict()
    )

    table_builders = {
        "comparison": lambda: _with_confidence_intervals(
            comparison, scores, feature_sets
        ),
        "leaderboard": lambda: tuning_result.leaderboard,
        "training_log": lambda: training_log(fits, feature_sets),
        "scores": lambda: scores,
        "roc_curve": lambda: roc_curve(scores.filter("split_name = 'test'")),
        "precision_recall_curve": lambda: precision_recall_curve(
            scores.filter("split_name = 'test'")
        ),
        "confusion_matrix": lambda: confusion_matrix(best_scores, comparison),
        "calibration_curve": lambda: calibration_curve(best_scores),
        "platt_calibration": lambda: platt_calibration(best_scores),
        "feature_importance": lambda: _compute_importances(
            classifiers, best_row.model_name, feature_sets
        ),
    }
    report, _ = run_parallel(
        spark,
        lambda: write_report(spark, output_dir, table_builders),
        lambda: _save_and_verify_bundle(bundle, feature_sets, best_scores, output_dir),
    )
    platt_row = report["platt_calibration"].first()
    log.info(
        "released %s; test Brier score %s, calibrated %s",
        best_row.asDict(),
        platt_row.brier_before,
        platt_row.brier_after,
    )
    return report
