"""Boundary tests for minimum sample sizes and top-n cutoffs, with hand-computed expected values."""

from tests.compare import assert_rows_equal
from tests.tables import make_score_rows, table
from wheelsdown.evaluation import errors, thresholds
from wheelsdown.operators import delay_rates
from wheelsdown.sources.tables import create_literal_table


def make_predictions(spark, column_ddl, groups):
    """Build predictions for a single model from ``(category, label, n_rows, n_flagged)`` tuples."""
    rows = [
        ("m", category, label, float(i < n_flagged), int(i < n_flagged))
        for category, label, n_rows, n_flagged in groups
        for i in range(n_rows)
    ]
    return create_literal_table(
        spark,
        rows,
        f"model_name string, {column_ddl}, y_true int, y_prob double, y_pred int",
    )


def test_airline_error_rate_requires_200_flights_of_class_to_be_reliable(spark):
    groups = [
        ("A", 1, 199, 0),
        ("B", 1, 200, 150),
        (None, 1, 1, 0),
        ("A", 0, 200, 20),
        ("B", 0, 199, 0),
    ]
    predictions = make_predictions(spark, "airline string", groups)
    expected_missed = [
        ("m", "A", 199, 199, 1.0, 0.625, True, False),
        ("m", "B", 200, 50, 0.25, 0.625, False, True),
    ]
    assert_rows_equal(errors.missed_delays_by_airline(predictions), expected_missed)
    false_alarms = errors.false_alarms_by_airline(predictions).select(
        "airline", "fp_rate", "is_reliable"
    )
    assert_rows_equal(false_alarms, [("A", 0.1, True), ("B", 0.0, False)])


def test_origin_ranking_requires_100_delays_and_breaks_ties_by_code(spark):
    groups = [("A", 1, 99, 0), ("D", 1, 100, 10), ("C", 1, 100, 50), ("B", 1, 200, 100)]
    ranked = errors.missed_delays_by_origin(
        make_predictions(spark, "origin string", groups), n_worst=2
    )
    assert_rows_equal(
        ranked.select("origin", "worst_rank"),
        [("A", None), ("D", 1), ("B", 2), ("C", None)],
    )


def test_subgroup_auc_requires_ten_flights_per_class(spark):
    class_counts = {5: (9, 10), 6: (10, 9), 7: (10, 10), 8: (10, 10)}
    groups = [
        (hour, label, counts[label], 6 * label)
        for hour, counts in class_counts.items()
        for label in (0, 1)
    ]
    hourly_auc = errors.auc_by_hour(
        make_predictions(spark, "crs_dep_hour int", groups), n_worst=1
    )
    assert_rows_equal(
        hourly_auc.select("crs_dep_hour", "roc_auc", "is_worst"),
        [(7, 0.8, True), (8, 0.8, False)],
    )


def test_busiest_airlines_cutoff_breaks_ties_by_code(spark):
    labels = {"C": [1, 1, 0], "B": [0, 0], "A": [1, 0]}
    flights = table(
        spark,
        "flights",
        [{"airline": code, "arr_del15": y} for code in labels for y in labels[code]],
    )
    busiest = delay_rates.busiest_airline_delays(flights, n=2).select(
        "airline", "delay_rate", "rate_rank"
    )
    assert_rows_equal(busiest, [("A", 0.5, 1), ("C", 2 / 3, 2)])


def test_operating_point_targets_are_inclusive(spark):
    labels = [1] * 7 + [0] * 3 + [1] * 3 + [0] * 20
    scores = [0.9] * 10 + [0.6, 0.0, 0.0] + [0.6] * 20
    sweep_df = thresholds.threshold_sweep(
        table(spark, "flight_scores", make_score_rows(labels, scores))
    )
    points = thresholds.operating_points(sweep_df).select(
        "goal", "threshold", "precision", "recall"
    )
    expected = [
        ("best_f1", 0.61, 0.7, 0.7),
        ("recall_80", 0.6, 8 / 31, 0.8),
        ("precision_70", 0.61, 0.7, 0.7),
    ]
    assert_rows_equal(points, expected)
