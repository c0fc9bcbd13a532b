"""Tests that the boosting learner matches standard gradient boosting and fits each tree only once."""

import gc

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, when

from tests import brute_force
from tests.passes import count_tasks_per_job
from tests.test_learners import collect_scores, make_training_set
from wheelsdown.models import trees
from wheelsdown.models.batches import sum_arrays
from wheelsdown.models.ensemble import TreeEnsemble
from wheelsdown.models.trees import GradientBoostingLearner


def test_matches_mllib_without_subsampling(spark):
    rng = np.random.default_rng(5)
    features = rng.integers(0, [20, 2, 2, 7, 1, 3, 30], (4000, 7)).astype(float)
    labels = (
        rng.random(4000)
        < brute_force.sigmoid(features @ [0.2, 1, -1, 0.4, 0, 0.7, -0.1] - 3.5)
    ).astype(int)
    train = make_training_set(spark, features, labels)
    learner = GradientBoostingLearner(
        max_rounds=4,
        max_depth=4,
        row_share=1.0,
        feature_share=1.0,
        flights_per_shard=1000,
    )
    actual = learner.fit(train)

    weight = when(col("y_true") == 1, train.n_on_time / train.n_delayed).otherwise(1.0)
    columns = {
        "features": array_to_vector(col("features")),
        "label": col("y_true"),
        "weight": weight,
    }
    train_df = (
        train.with_holdout(learner.seed)
        .rows.filter("NOT is_holdout")
        .withColumns(columns)
    )
    estimator = GBTClassifier(
        weightCol="weight", maxIter=4, stepSize=0.05, maxDepth=4, minInstancesPerNode=50
    )
    expected = TreeEnsemble.from_boosting(spark, estimator.fit(train_df))
    assert collect_scores(actual, train) == pytest.approx(
        collect_scores(expected, train), abs=1e-6
    )
    assert actual.importances == pytest.approx(expected.importances, abs=1e-6)


def test_early_stopping_fits_no_extra_trees(spark):
    train = make_training_set(spark, np.ones((200, 3)), [0, 1] * 100)
    (_, curve), task_counts = count_tasks_per_job(
        spark,
        lambda: GradientBoostingLearner(max_rounds=79, patience=20).fit_with_curve(
            train
        ),
    )
    assert len(curve.aucs) == 21
    assert len(task_counts) < 70


def test_sum_arrays_freezes_gc_on_workers(spark):
    is_frozen_rdd = spark.sparkContext.range(4, numSlices=4).map(
        lambda _: np.array([int(gc.get_freeze_count() > 0)])
    )
    assert sum_arrays(is_frozen_rdd).tolist() == [4]
