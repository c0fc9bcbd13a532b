"""Queries that train, compare and explain delay models.

A query returns an empty DataFrame if a split is missing a label class that it requires.
"""

from pyspark.sql import DataFrame, SparkSession

from wheelsdown.features.sets import FeatureSets, MissingClassError
from wheelsdown.models import attribution, balance, experiments, importance
from wheelsdown.models.linear import Logistic
from wheelsdown.models.network import Network
from wheelsdown.models.selection import (
    LEADERBOARD_SCHEMA,
    PREDICTION_SCHEMA,
    TRAINING_LOG_SCHEMA,
    fit_bundle,
    predict_held_out,
)
from wheelsdown.models.stopping import CURVE_SCHEMA
from wheelsdown.models.training import TrainingSet
from wheelsdown.models.trees import GradientBoostingLearner, RandomForestLearner
from wheelsdown.operators.splits import DEFAULT_SPLITS, SPLIT_NAMES
from wheelsdown.plans.prepare import save_feature_sets
from wheelsdown.plans.recalibrate import RECALIBRATION_SCHEMA, recalibrate
from wheelsdown.plans.score import score_schedule
from wheelsdown.plans.train import SELECTION_TYPES, train_and_select, tune_boosting
from wheelsdown.queries.guards import return_empty_if_class_missing
from wheelsdown.schema import LABEL
from wheelsdown.sources.tables import to_ddl, read_table
from wheelsdown.sources.workspace import new_temp_path


def _build_feature_sets(spark: SparkSession, data_dir: str) -> FeatureSets:
    return FeatureSets.build(read_table(spark, data_dir, "flights"))


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a deterministic, stratified 10% of the training split as the early stopping holdout."""
    train = DEFAULT_SPLITS.select(read_table(spark, data_dir, "flights"), "train")
    return balance.with_holdout(train.select("flight_id", LABEL))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class weights that balance on-time and delayed flights in training."""
    return balance.class_weights(
        DEFAULT_SPLITS.select(read_table(spark, data_dir, "flights"), "train")
    )


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation and test metrics for the majority-class baseline, which every model should beat."""
    return balance.majority_baseline(read_table(spark, data_dir, "flights"))


@return_empty_if_class_missing(PREDICTION_SCHEMA)
def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation and test predictions from a class-balanced logistic regression."""
    return predict_held_out(Logistic(), _build_feature_sets(spark, data_dir))


@return_empty_if_class_missing(PREDICTION_SCHEMA)
def forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation and test predictions from a class-balanced random forest."""
    return predict_held_out(RandomForestLearner(), _build_feature_sets(spark, data_dir))


@return_empty_if_class_missing(PREDICTION_SCHEMA)
def boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation and test predictions from gradient-boosted trees with early stopping on a training holdout."""
    return predict_held_out(
        GradientBoostingLearner(), _build_feature_sets(spark, data_dir)
    )


@return_empty_if_class_missing(CURVE_SCHEMA)
def boosting_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout AUC per boosting round and the selected round, stopping after 50 without improvement."""
    train = TrainingSet.of(_build_feature_sets(spark, data_dir))
    if min(train.n_on_time, train.n_delayed) < 2:
        raise MissingClassError(
            "on-time and delayed flights are needed both in the holdout and outside it"
        )
    model, curve = GradientBoostingLearner().fit_with_curve(train)
    model.save(spark, new_temp_path(spark, "boosted"))
    return curve.table(train)


@return_empty_if_class_missing(PREDICTION_SCHEMA)
def neural_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation and test predictions from a neural network with two hidden layers."""
    return predict_held_out(Network(), _build_feature_sets(spark, data_dir))


@return_empty_if_class_missing(LEADERBOARD_SCHEMA)
def boosted_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six boosting configurations on the validation split and save the best model with its threshold."""
    return tune_boosting(
        _build_feature_sets(spark, data_dir), new_temp_path(spark, "tuning")
    )


@return_empty_if_class_missing(to_ddl(SELECTION_TYPES))
def train_and_select_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all candidate models on saved feature sets, save the best one and return the model comparison."""
    output_dir = new_temp_path(spark, "training")
    return train_and_select(
        save_feature_sets(read_table(spark, data_dir, "flights"), output_dir),
        output_dir,
    )


@return_empty_if_class_missing(TRAINING_LOG_SCHEMA)
def training_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training stage and return the row count, iteration count and duration in seconds of each fit."""
    output_dir = new_temp_path(spark, "training")
    train_and_select(
        save_feature_sets(read_table(spark, data_dir, "flights"), output_dir),
        output_dir,
    )
    return spark.read.parquet(f"{output_dir}/training_log")


@return_empty_if_class_missing(RECALIBRATION_SCHEMA.replace("n_tuning", "n_june"))
def seasonal_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved random forest on July, before and after retuning its threshold and calibration on June."""
    output_dir = new_temp_path(spark, "recalibration")
    flights = read_table(spark, data_dir, "flights")
    feature_sets = FeatureSets.build(flights)
    feature_sets.require_both_classes(*SPLIT_NAMES)
    fit_bundle("forest", RandomForestLearner(), feature_sets).save(
        spark, f"{output_dir}/model"
    )
    comparison = recalibrate(
        flights, f"{output_dir}/model", output_dir, tuning_month=6, judging_month=7
    )
    return comparison.withColumnRenamed("n_tuning", "n_june")


@return_empty_if_class_missing(
    "schedule_id bigint, y_prob double, threshold double, y_pred int"
)
def score_scheduled_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a delay probability and label for each scheduled flight using a saved and reloaded random forest."""
    output_dir = new_temp_path(spark, "scoring")
    fit_bundle(
        "forest", RandomForestLearner(), _build_feature_sets(spark, data_dir)
    ).save(spark, f"{output_dir}/model")
    return score_schedule(
        read_table(spark, data_dir, "scheduled_flights"),
        f"{output_dir}/model",
        output_dir,
    )


@return_empty_if_class_missing(experiments.STABILITY_SCHEMA)
def seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the random forest's test metrics vary across three random seeds."""
    return experiments.seed_stability(_build_feature_sets(spark, data_dir))


@return_empty_if_class_missing(experiments.ABLATION_SCHEMA)
def route_rate_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest's AUC with and without the route delay rate feature."""
    return experiments.feature_ablation(
        _build_feature_sets(spark, data_dir), "scale__route_delay_rate"
    )


@return_empty_if_class_missing(experiments.BACKTEST_SCHEMA)
def rolling_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic regression month by month, retraining on the preceding three months."""
    return experiments.rolling_backtest(read_table(spark, data_dir, "flights"))


@return_empty_if_class_missing(importance.IMPORTANCE_SCHEMA)
def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 features by random forest feature importance."""
    feature_sets = _build_feature_sets(spark, data_dir)
    return importance.tree_importances(
        RandomForestLearner().fit(TrainingSet.of(feature_sets)), feature_sets
    )


@return_empty_if_class_missing(importance.PERMUTATION_SCHEMA)
def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drop in the random forest's test AUC when each feature is permuted."""
    feature_sets = _build_feature_sets(spark, data_dir)
    feature_sets.require_both_classes(*SPLIT_NAMES)
    return importance.permutation_importance(
        RandomForestLearner().fit(TrainingSet.of(feature_sets)), feature_sets
    )


def _explain_test_flights(feature_sets: FeatureSets) -> DataFrame:
    return attribution.compute_flight_attributions(
        RandomForestLearner().fit(TrainingSet.of(feature_sets)), feature_sets
    )


@return_empty_if_class_missing(attribution.ATTRIBUTION_SCHEMA)
def flight_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature Shapley values for the random forest's prediction on each test flight."""
    return _explain_test_flights(_build_feature_sets(spark, data_dir))


@return_empty_if_class_missing(attribution.ATTRIBUTION_SUMMARY_SCHEMA)
def attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by mean absolute Shapley value on the test split."""
    feature_sets = _build_feature_sets(spark, data_dir)
    return attribution.attribution_summary(
        _explain_test_flights(feature_sets), feature_sets.preprocessor
    )
