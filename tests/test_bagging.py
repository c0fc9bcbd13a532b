"""Tests that a random forest is determined by its bootstrap samples and that all trees share each training pass."""

import math

import numpy as np
import pytest

from tests.passes import count_tasks_per_job
from tests.test_learners import collect_scores, make_training_set, make_xor_data
from wheelsdown.models import trees
from wheelsdown.models.trees import RandomForestLearner


def test_forest_training_has_bounded_job_and_task_counts(spark):
    train = make_training_set(spark, *make_xor_data(seed=1, n=1500))
    _, task_counts = count_tasks_per_job(
        spark,
        lambda: RandomForestLearner(n_trees=16, max_depth=4, flights_per_shard=50).fit(
            train
        ),
    )
    assert len(task_counts) < 20
    assert max(task_counts) <= max(8, spark.sparkContext.defaultParallelism)


def test_forest_is_independent_of_sharding_and_grouping(spark, monkeypatch):
    train = make_training_set(spark, *make_xor_data(seed=1, n=1500))
    baseline_forest = RandomForestLearner(n_trees=3, max_depth=4).fit(train)
    monkeypatch.setattr(trees, "NODES_PER_PASS", 1)
    sharded_forest = RandomForestLearner(
        n_trees=3, max_depth=4, max_groups=2, flights_per_shard=300
    ).fit(train)
    assert (
        collect_scores(sharded_forest, train).tolist()
        == collect_scores(baseline_forest, train).tolist()
    )
