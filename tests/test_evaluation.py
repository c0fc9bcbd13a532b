"""Tests for ranking, calibration and bootstrap results against brute force, and for the jobs that write them."""

import csv

import numpy as np
import pytest

from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import make_score_rows, session_settings, table
from wheelsdown.evaluation.isotonic import isotonic_calibration
from wheelsdown.evaluation.ranking import approx_roc_auc, grouped_auc
from wheelsdown.plans.analyse import analyse_errors
from wheelsdown.queries import errors_sql, evaluation_sql
from wheelsdown.sources.tables import read_table

SMALL_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    "spark.sql.shuffle.partitions": "13",
}
RNG = np.random.default_rng(3)
LABELS = (RNG.random(300) < 0.35).astype(int)
CONTINUOUS_SCORES = brute_force.sigmoid(RNG.normal(LABELS - 0.8))
SCORES = {
    "smooth": CONTINUOUS_SCORES,
    "tied": CONTINUOUS_SCORES.round(1),
    "crowded": 0.5 + CONTINUOUS_SCORES * 1e-9,
    "inverted": 1 - CONTINUOUS_SCORES,
    "constant": np.full(len(LABELS), 0.5),
    "perfect": LABELS.astype(float),
}


def make_score_log(spark, scores_by_model, split_names=("test",), extra=()):
    rows = [
        row
        for name, scores in scores_by_model.items()
        for split in split_names
        for row in make_score_rows(LABELS, scores, model_name=name, split_name=split)
    ]
    null_score_rows = [
        {"flight_id": -1, "model_name": name, "y_prob": None}
        for name in scores_by_model
    ]
    return table(spark, "flight_scores", [*rows, *null_score_rows, *extra])


def bootstrap_indices(n_resamples=2000):
    return np.random.default_rng(4).integers(0, len(LABELS), (n_resamples, len(LABELS)))


def test_auc_matches_pairwise_brute_force(spark):
    with session_settings(spark, SMALL_TASKS_CONF):
        actual = grouped_auc(
            make_score_log(spark, SCORES).dropna(), ["model_name"]
        ).select("model_name", "roc_auc")
        assert_rows_equal(
            actual,
            [
                (name, brute_force.pairwise_auc(LABELS, scores))
                for name, scores in SCORES.items()
            ],
        )


def test_approx_auc_bounds_hold_across_score_distributions(spark):
    scores = make_score_log(
        spark, SCORES, extra=make_score_rows([1, 1], [0.2, 0.3], model_name="one class")
    )
    rows_by_model = {row.model_name: row for row in approx_roc_auc(scores).collect()}
    assert rows_by_model.pop("one class")[2:] == (2, 2, None, None, None)
    assert rows_by_model.keys() == SCORES.keys()
    for name, row in rows_by_model.items():
        assert (row.n_scored, row.n_delays) == (len(LABELS), LABELS.sum())
        assert (
            row.auc_low - 1e-9
            <= brute_force.pairwise_auc(LABELS, SCORES[name])
            <= row.auc_high + 1e-9
        )
        assert (
            0
            <= row.auc_low
            <= row.approx_auc
            <= row.auc_high
            <= min(1, row.auc_low + 0.002)
        )


@pytest.mark.parametrize("settings", [{}, SMALL_TASKS_CONF])
def test_isotonic_calibration_matches_least_squares_fit(spark, settings):
    scores_by_model = {
        name: (SCORES[name] * 40).round() / 40
        for name in ("smooth", "inverted", "constant", "perfect")
    }
    test_scores = np.append(-0.0, np.arange(1, 81) / 80)
    test_rows = [
        row
        for name in (*scores_by_model, "no val")
        for row in make_score_rows([0] * 81, test_scores, model_name=name)
    ]
    expected = []
    for name, scores in scores_by_model.items():
        fitted = np.interp(test_scores, *brute_force.isotonic_fit(LABELS, scores))
        expected += [
            (i, name, float(score), float(fitted[i]))
            for i, score in enumerate(test_scores)
        ]
    with session_settings(spark, settings):
        assert_rows_equal(
            isotonic_calibration(
                make_score_log(spark, scores_by_model, ["val"], test_rows)
            ),
            expected,
        )


def test_error_report_tables_match_standalone_queries(spark, sample_dir, tmp_path):
    inputs = (
        read_table(spark, sample_dir, name)
        for name in ("flight_scores", "model_registry", "flights")
    )
    analyse_errors(*inputs, str(tmp_path))
    sql_by_name = vars(errors_sql) | vars(evaluation_sql)
    table_dirs = [
        table_dir
        for table_dir in tmp_path.iterdir()
        if table_dir.name.upper() in sql_by_name
    ]
    assert len(table_dirs) == 14
    for table_dir in table_dirs:
        assert_matches_sql(
            spark.read.parquet(str(table_dir)),
            sql_by_name[table_dir.name.upper()],
            sample_dir,
        )
