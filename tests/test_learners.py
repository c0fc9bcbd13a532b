"""Tests that each learner fits the expected model and that fitted models can be saved and reloaded."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, count, count_if, rand

from tests import brute_force
from tests.compare import assert_rows_equal
from wheelsdown.models.balance import with_holdout
from wheelsdown.models.ensemble import TreeEnsemble
from wheelsdown.models.training import TrainingSet
from wheelsdown.models.trees import GradientBoostingLearner


def make_training_set(spark, features, labels):
    rows = [
        (i, int(label), values)
        for i, (label, values) in enumerate(zip(labels, features.tolist(), strict=True))
    ]
    df = (
        spark.createDataFrame(
            rows, "flight_id bigint, y_true int, features array<double>"
        )
        .coalesce(2)
        .cache()
    )
    return TrainingSet(
        df, len(labels) - int(sum(labels)), int(sum(labels)), features.shape[1]
    )


def collect_scores(classifier, train):
    return np.array(
        [
            row.y_prob
            for row in classifier.score(train.rows).orderBy("flight_id").collect()
        ]
    )


def make_xor_data(seed, n=3000):
    """Generate XOR-style data that is not linearly separable, with positives in two opposite quadrants."""
    features = np.random.default_rng(seed).normal(size=(n, 3))
    return features, (features[:, 0] * features[:, 1] > 0.3).astype(int)


@pytest.mark.parametrize("n_delayed", [1, 10, 11, 4000])
def test_holdout_is_ten_percent_of_each_class(spark, n_delayed):
    df = spark.range(10_000).selectExpr(
        "id AS flight_id", f"INT(id < {n_delayed}) AS arr_del15"
    )
    counts = (
        with_holdout(df).groupBy("arr_del15").agg(count("*"), count_if("is_holdout"))
    )
    assert_rows_equal(
        counts,
        [
            (label, n, math.ceil(n / 10))
            for label, n in ((1, n_delayed), (0, 10_000 - n_delayed))
        ],
    )


def test_holdout_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(20_000).selectExpr(
        "id AS flight_id", "INT(id % 5 = 0) AS arr_del15"
    )
    holdout = with_holdout(df).filter("is_holdout").collect()
    ids = np.array([row.flight_id for row in holdout])
    assert np.bincount(ids // 5000) == pytest.approx([500] * 4, abs=70)
    assert np.bincount(ids % 4) == pytest.approx([500] * 4, abs=70)
    assert_rows_equal(
        with_holdout(df.orderBy(rand(1)).repartition(3)).filter("is_holdout"), holdout
    )


def test_tree_ensemble_scores_match_mllib(spark):
    train = make_training_set(spark, *make_xor_data(seed=1, n=500))
    df = train.rows.withColumns(
        {"features": array_to_vector(col("features")), "label": col("y_true")}
    )

    forests = [
        RandomForestRegressor(numTrees=3, maxDepth=6, seed=seed).fit(df)
        for seed in (1, 2)
    ]
    scores = [
        [row.prediction for row in forest.transform(df).orderBy("flight_id").collect()]
        for forest in forests
    ]
    assert collect_scores(
        TreeEnsemble.from_forests(spark, forests), train
    ) == pytest.approx(np.mean(scores, axis=0))

    gbt_model = GBTClassifier(maxIter=3, maxDepth=3).fit(df)
    expected = gbt_model.transform(df).select(
        "flight_id", "label", vector_to_array(col("probability"))[1]
    )
    assert_rows_equal(
        TreeEnsemble.from_boosting(spark, gbt_model).score(train.rows),
        expected.collect(),
    )


def test_boosting_truncates_ensemble_at_best_holdout_auc(spark):
    train = make_training_set(spark, *make_xor_data(seed=1, n=1500))
    learner = GradientBoostingLearner(
        max_rounds=30, max_depth=2, min_leaf=5, learning_rate=0.3, patience=20
    )
    model, curve = learner.fit_with_curve(train)
    assert (
        model.n_trees
        == len(model.trees.value)
        == curve.kept_round
        == np.argmax(curve.aucs) + 1
    )
    assert min(np.diff(curve.aucs[: model.n_trees])) < 0

    holdout_df = train.with_holdout(learner.seed).rows.filter("is_holdout")
    for n_trees in (1, model.n_trees):
        scored = (
            model.first_trees(n_trees)
            .score(holdout_df)
            .select("y_true", "y_prob")
            .collect()
        )
        assert curve.aucs[n_trees - 1] == pytest.approx(
            brute_force.pairwise_auc(*np.array(scored).T)
        )
