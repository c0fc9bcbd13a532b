"""Tests for the built-in model queries at full settings, on synthetic flights whose delays depend on departure hour."""

import random
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.tables import write_tables
from wheelsdown.features.sets import FeatureSets
from wheelsdown.models.trees import GradientBoostingLearner
from wheelsdown.plans.train import load_best_model, tune_boosting
from wheelsdown.queries import modelling
from wheelsdown.runtime import run_parallel_named
from wheelsdown.sources.tables import read_table
from wheelsdown.sources.workspace import get_shared_folder

FLIGHTS_PER_MONTH = 60
N_TRAIN = 3 * FLIGHTS_PER_MONTH
SINGLE_MODELS = ("logistic", "forest", "boosted", "neural")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng, rows = random.Random(1), []
    for month in list(range(1, 8)) * FLIGHTS_PER_MONTH:
        hour = rng.randrange(6, 22)
        delay_prob = (
            (0.85 if hour >= 14 else 0.05)
            if month < 6
            else (1.0 if hour >= 14 else 0.4)
        )
        rows.append(
            {
                "fl_month": month,
                "crs_dep_time": 100 * hour,
                "arr_del15": int(rng.random() < delay_prob),
            }
        )
    return write_tables(
        tmp_path_factory.mktemp("learnable"), flights=rows, scheduled_flights=rows[:20]
    )


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def run_query(name):
        return getattr(modelling, name)(spark, data_dir).toArrow().to_pandas()

    names = ["training_log", "boosting_stopping_curve", "seasonal_recalibration"]
    names += [
        *(f"{name}_model" for name in SINGLE_MODELS),
        "score_scheduled_flights",
        "attribution_summary",
    ]
    return run_parallel_named(spark, {name: partial(run_query, name) for name in names})


@pytest.fixture(scope="module")
def written(spark, results):
    """Return a function that finds the latest query output in the shared folder matching a glob pattern."""
    return lambda pattern: str(
        max(
            Path(get_shared_folder(spark)).glob(pattern),
            key=lambda path: path.stat().st_mtime,
        )
    )


def split(scores, split_name):
    return scores[scores.split_name == split_name][["y_true", "y_prob"]].to_numpy().T


def test_leaderboard_contains_all_six_configs(spark, written):
    leaderboard = spark.read.parquet(written("training-*/leaderboard")).collect()
    assert {row.config_name: row[1:6] for row in leaderboard} == {
        "base": (500, 0.05, 8, 50, 0.8),
        "low_lr": (800, 0.02, 8, 50, 0.8),
        "shallow": (500, 0.05, 6, 100, 0.8),
        "strong_reg": (500, 0.05, 8, 50, 0.7),
        "deep": (500, 0.05, 10, 30, 0.9),
        "high_lr": (200, 0.1, 8, 50, 0.8),
    }


def test_tuning_saves_best_model_and_threshold(spark, data_dir, tmp_path):
    feature_sets = FeatureSets.build(read_table(spark, data_dir, "flights"))
    grid = {
        "blind": GradientBoostingLearner(max_rounds=1, min_leaf=N_TRAIN),
        "seeing": GradientBoostingLearner(max_rounds=2, min_leaf=5),
    }
    (best,) = (
        tune_boosting(feature_sets, str(tmp_path), grid).where("is_best").collect()
    )
    bundle = load_best_model(spark, str(tmp_path))
    val = split(bundle.classifier.score(feature_sets.vectors("val")).toPandas(), "val")
    assert (best.config_name, best.n_rounds) == ("seeing", bundle.classifier.n_trees)
    assert best.threshold == bundle.threshold == brute_force.youden_threshold(*val)


def test_early_stopping_curve_ends_fifty_rounds_after_best_round(results):
    curve = results["boosting_stopping_curve"].set_index("round_no").sort_index()
    log = results["training_log"]
    (best_round,) = curve.index[curve.is_kept]
    assert (
        best_round
        == curve.holdout_auc.idxmax()
        == log[log.fit_name == "boosted"].n_iterations.item()
    )
    assert list(curve.index) == list(range(1, best_round + 51))
    assert set(curve.n_fit + curve.n_holdout) == {N_TRAIN}


def test_scheduled_flights_are_scored_by_random_forest(results):
    scheduled = results["score_scheduled_flights"]
    assert sorted(scheduled.schedule_id) == list(range(1, 21))
    assert set(scheduled.threshold) == set(results["forest_model"].threshold) and set(
        scheduled.y_pred
    ) == {0, 1}


def test_attributions_rank_time_of_day_feature_first(results):
    top_feature = (
        results["attribution_summary"].set_index("importance_rank").feature_name[1]
    )
    assert "hour" in top_feature or "dep_time" in top_feature
