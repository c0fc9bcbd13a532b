"""Score the held-out splits with fitted classifiers and select thresholds and hyperparameters on the validation split."""

import time
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wheelsdown.evaluation.comparison import compare_models, is_best
from wheelsdown.evaluation.ranking import DEFAULT_THRESHOLD, curve_summary
from wheelsdown.evaluation.scores import is_predicted_positive, filter_scored
from wheelsdown.features.sets import FeatureSets
from wheelsdown.models.bundle import ModelBundle
from wheelsdown.models.classifier import Classifier
from wheelsdown.models.ensemble import TreeEnsemble
from wheelsdown.models.training import Learner, TrainingSet
from wheelsdown.models.trees import GradientBoostingLearner, fit_boosting_group
from wheelsdown.runtime import run_parallel_named
from wheelsdown.sources.tables import create_literal_table, union_all
from wheelsdown.sources.workspace import checkpoint, materialize

PREDICTION_SCHEMA = "flight_id bigint, split_name string, y_true int, y_prob double, threshold double, y_pred int"
HYPERPARAMETER_SCHEMA = """
    config_name string, max_rounds int, learning_rate double, max_depth int, min_leaf int, row_share double,
    n_rounds int, n_val bigint
"""
LEADERBOARD_SCHEMA = f"""
    {HYPERPARAMETER_SCHEMA}, threshold double, val_roc_auc double, val_avg_precision double, val_f1 double, is_best boolean
"""
TRAINING_LOG_SCHEMA = """
    fit_name string, n_train bigint, n_features int, max_iterations int, n_iterations int, fit_seconds double
"""
TUNED_MODEL_NAME = "boosted_tuned"
# Limit concurrency because each running fit holds a working copy of the training data.
MAX_CONCURRENT_FITS = 6


@dataclass(frozen=True)
class FitResult:
    """A learner, its fitted classifier and the wall-clock fit time in seconds."""

    learner: Learner
    classifier: Classifier
    seconds: float


def fit_all_timed(
    learners: Mapping[str, Learner], feature_sets: FeatureSets
) -> dict[str, FitResult]:
    """Fit learners concurrently on one materialized training set. Identical learners are fitted only once.

    Boosting configurations share passes over the data, and each is timed until its own model is ready.
    """
    train = TrainingSet.of(feature_sets).stored()
    groups = defaultdict(list)
    for learner in dict.fromkeys(learners.values()):
        groups[
            learner.layout if type(learner) is GradientBoostingLearner else learner
        ].append(learner)

    def fit_group(group: list[Learner]) -> dict[Learner, FitResult]:
        if len(group) > 1:
            results = fit_boosting_group(group, train)
            return {
                learner: FitResult(learner, result.model, result.seconds)
                for learner, result in results.items()
            }
        (learner,), start_time = group, time.perf_counter()
        return {
            learner: FitResult(
                learner, learner.fit(train), time.perf_counter() - start_time
            )
        }

    tasks = {key: partial(fit_group, group) for key, group in groups.items()}
    fits_by_group = run_parallel_named(
        feature_sets.rows.sparkSession, tasks, MAX_CONCURRENT_FITS
    )
    fits = {
        learner: result
        for group_fits in fits_by_group.values()
        for learner, result in group_fits.items()
    }
    return {name: fits[learner] for name, learner in learners.items()}


def fit_all(
    learners: Mapping[str, Learner], feature_sets: FeatureSets
) -> dict[str, Classifier]:
    """Run ``fit_all_timed`` and return only the classifiers."""
    return {
        name: fit.classifier
        for name, fit in fit_all_timed(learners, feature_sets).items()
    }


def training_log(fits: Mapping[str, FitResult], feature_sets: FeatureSets) -> DataFrame:
    """Return the input size, iteration count and duration of each fit. Fits share the cluster, so durations overlap."""
    train_shape = feature_sets.size("train"), len(feature_sets.preprocessor.slots)
    rows = [
        (
            name,
            *train_shape,
            fit.learner.max_iterations,
            fit.classifier.n_iterations,
            fit.seconds,
        )
        for name, fit in fits.items()
    ]
    return create_literal_table(
        feature_sets.rows.sparkSession, rows, TRAINING_LOG_SCHEMA
    )


def materialize_scores(
    probabilities: Mapping[str, Column], vectors: DataFrame
) -> DataFrame:
    """Return ``y_prob`` per vector and ``model_name``, computing the features in a single pass for all models."""
    prob_cols = {name: f"y_prob_{i}" for i, name in enumerate(probabilities)}
    scores = vectors.withColumns(
        {prob_cols[name]: probability for name, probability in probabilities.items()}
    )
    materialized = materialize(scores.drop("features"), "scores")
    return union_all(
        materialized.withColumns({"y_prob": col(column), "model_name": lit(name)}).drop(
            *prob_cols.values()
        )
        for name, column in prob_cols.items()
    )


def build_score_log(
    classifiers: Mapping[str, Classifier], vectors: DataFrame
) -> DataFrame:
    """Score the vectors once with each classifier and materialize the result, since metrics read it many times."""
    tasks = {
        name: partial(model.probability, col("features"))
        for name, model in classifiers.items()
    }
    return materialize_scores(run_parallel_named(vectors.sparkSession, tasks), vectors)


def _val_threshold_and_auc(scores: DataFrame) -> tuple[float, float | None]:
    summary = (
        curve_summary(filter_scored(scores, "val"), ["model_name"])
        .select("threshold", "roc_auc")
        .first()
    )
    return summary or (DEFAULT_THRESHOLD, None)


def predict_held_out(learner: Learner, feature_sets: FeatureSets) -> DataFrame:
    """Fit on the training split, then score and classify validation and test flights at the best validation threshold."""
    scores = build_score_log(
        {"model": learner.fit(TrainingSet.of(feature_sets))},
        feature_sets.vectors("val", "test"),
    )
    threshold, _ = _val_threshold_and_auc(scores)
    predictions = scores.drop("model_name").withColumn("threshold", lit(threshold))
    return predictions.withColumn("y_pred", is_predicted_positive().cast("int"))


def fit_bundle(
    model_name: str, learner: Learner, feature_sets: FeatureSets
) -> ModelBundle:
    """Fit on the training split and bundle the classifier with its preprocessor and best validation threshold."""
    classifier = learner.fit(TrainingSet.of(feature_sets))
    scores = build_score_log({model_name: classifier}, feature_sets.vectors("val"))
    return ModelBundle(
        feature_sets.preprocessor,
        classifier,
        model_name,
        *_val_threshold_and_auc(scores),
    )


@dataclass(frozen=True)
class TuningResult:
    """Validation metrics for each boosting configuration (see ``LEADERBOARD_SCHEMA``) and the best model."""

    leaderboard: DataFrame
    winner: ModelBundle


def select_best_boosting(
    grid: Mapping[str, GradientBoostingLearner],
    models: Mapping[str, TreeEnsemble],
    feature_sets: FeatureSets,
) -> TuningResult:
    """Select the configuration with the best validation AUC, breaking ties by grid order. The test split is not used."""
    feature_sets.require_both_classes("val")
    hyperparameters = create_literal_table(
        feature_sets.rows.sparkSession,
        [
            (
                i,
                name,
                config.max_rounds,
                config.learning_rate,
                config.max_depth,
                config.min_leaf,
                config.row_share,
            )
            + (models[name].n_trees, feature_sets.size("val"))
            for i, (name, config) in enumerate(grid.items())
        ],
        f"place int, {HYPERPARAMETER_SCHEMA}",
    )
    metrics = compare_models(
        build_score_log(models, feature_sets.vectors("val")), ["val"]
    ).selectExpr(
        "model_name AS config_name",
        "threshold",
        "val_roc_auc",
        "val_avg_precision",
        "val_f1",
    )
    ranked = hyperparameters.join(metrics, "config_name").withColumn(
        "is_best", is_best("place")
    )
    leaderboard = checkpoint(ranked.drop("place"))
    name, threshold, roc_auc = (
        leaderboard.filter("is_best")
        .select("config_name", "threshold", "val_roc_auc")
        .first()
    )
    return TuningResult(
        leaderboard,
        ModelBundle(
            feature_sets.preprocessor,
            models[name],
            TUNED_MODEL_NAME,
            threshold,
            roc_auc,
        ),
    )
