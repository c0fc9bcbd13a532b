"""Tests for thresholds, refits and attributions on realistic flights, using models small enough to brute-force."""

import math
from dataclasses import replace
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, expr, length
from pyspark.sql.types import StructType

from tests import brute_force
from tests.compare import assert_rows_equal
from tests.tables import write_tables
from wheelsdown.features.sets import FeatureSets
from wheelsdown.models import attribution
from wheelsdown.models.training import TrainingSet
from wheelsdown.models.trees import RandomForestLearner
from wheelsdown.queries.catalog import QUERIES
from wheelsdown.sources.tables import read_table

SMALL_FOREST = RandomForestLearner(n_trees=12, max_depth=5, max_groups=1)
GUARDED_QUERIES = [
    name for name, query in QUERIES.items() if hasattr(query, "__wrapped__")
]


@pytest.fixture(scope="module")
def flights(spark, larger_dir):
    return read_table(spark, larger_dir, "flights")


@pytest.fixture(scope="module")
def sets(flights):
    return FeatureSets.build(flights)


@pytest.fixture(scope="module")
def forest(sets):
    return SMALL_FOREST.fit(TrainingSet.of(sets))


def collect_with_schema_check(df, schema):
    """Assert that ``df`` has the schema its query declares for empty results, then collect it as a pandas DataFrame."""
    assert df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    return df.toArrow().to_pandas()


def collect_labels_and_scores(classifier, vectors):
    return np.array(classifier.score(vectors).select("y_true", "y_prob").collect()).T


def test_labels_outside_train_split_do_not_affect_scores(flights, sets, forest):
    flipped_df = flights.withColumn(
        "arr_del15", expr("IF(fl_month > 3, 1 - arr_del15, arr_del15)")
    )
    refitted = SMALL_FOREST.fit(TrainingSet.of(FeatureSets.build(flipped_df)))
    assert_rows_equal(
        refitted.score(sets.vectors("test")),
        forest.score(sets.vectors("test")).collect(),
    )


def test_tree_contributions_match_brute_force_shapley_values():
    rng = np.random.default_rng(6)
    n_features = 4
    n_nodes = 127
    nodes = np.arange(n_nodes)[:, None]
    children = np.where(nodes < n_nodes // 2, 2 * nodes + [1, 2], nodes)
    children[5] = 5
    tree = (
        rng.integers(0, n_features, n_nodes),
        rng.normal(0, 0.5, n_nodes),
        children,
        rng.random(n_nodes),
    )
    flights, backgrounds = rng.normal(size=(2, 30, n_features))

    expected = np.zeros_like(flights)
    for flight, background, shapley_values in zip(
        flights, backgrounds, expected, strict=True
    ):
        for order in permutations(range(n_features)):
            hybrid = background.copy()
            for feature in order:
                previous_score, hybrid[feature] = (
                    brute_force.predict_tree(tree, hybrid),
                    flight[feature],
                )
                shapley_values[feature] += (
                    brute_force.predict_tree(tree, hybrid) - previous_score
                ) / math.factorial(n_features)
    assert attribution.compute_tree_contributions(
        tree, flights, backgrounds
    ) == pytest.approx(expected)


def test_base_value_plus_contributions_equals_score(sets, forest):
    result = attribution.compute_flight_attributions(forest, sets, per_tree=3)
    result_pdf = collect_with_schema_check(result, attribution.ATTRIBUTION_SCHEMA)
    contributions = np.stack(result_pdf.contributions)
    assert len(result_pdf) == sets.size("test")
    assert (
        result_pdf.base_value + contributions.sum(axis=1)
    ).tolist() == pytest.approx(result_pdf.y_prob.tolist())
    assert result_pdf.top_feature.tolist() == [
        sets.preprocessor.feature_names[i] for i in abs(contributions).argmax(axis=1)
    ]

    summary = attribution.attribution_summary(result, sets.preprocessor).orderBy(
        "importance_rank"
    )
    summary_pdf = collect_with_schema_check(
        summary, attribution.ATTRIBUTION_SUMMARY_SCHEMA
    )
    assert summary_pdf.mean_abs_contribution.is_monotonic_decreasing
    assert summary_pdf.mean_abs_contribution.tolist() == pytest.approx(
        abs(contributions).mean(axis=0)[summary_pdf.position]
    )


def test_sampled_contributions_estimate_mean_over_full_train_split(flights):
    sampled_sets = FeatureSets.build(flights.where("flight_id % 40 = 0"))
    model = RandomForestLearner(n_trees=4, max_depth=3, min_leaf=5, max_groups=1).fit(
        TrainingSet.of(sampled_sets)
    )
    train, test = (
        np.array([row.features for row in sorted(sampled_sets.vectors(s).collect())])
        for s in ("train", "test")
    )
    pairs = product(
        model.trees.value, (np.tile(background, (len(test), 1)) for background in train)
    )
    exact = sum(
        attribution.compute_tree_contributions(tree, test, background)
        for tree, background in pairs
    ) / len(train)

    def collect_attributions(per_tree):
        attributions_df = attribution.compute_flight_attributions(
            model, sampled_sets, per_tree
        ).orderBy("flight_id")
        return np.array(
            attributions_df.select("contributions", "standard_errors").collect()
        ).transpose(1, 0, 2)

    assert collect_attributions(len(train))[0] == pytest.approx(exact)
    estimates, std_errors = collect_attributions(30)
    assert (
        np.mean(
            abs(estimates - exact)[std_errors > 0] <= 3 * std_errors[std_errors > 0]
        )
        > 0.95
    )


def test_flights_and_backgrounds_shuffle_one_byte_per_feature(sets, forest):
    for split_name, df in zip(
        ("test", "train"),
        attribution._assign_batches_and_pools(sets, forest.ranked),
        strict=True,
    ):
        assert "features" not in df.columns
        sizes = df.groupBy(length("ranks")).agg(count_distinct("flight_id"))
        assert_rows_equal(sizes, [(forest.n_features, sets.size(split_name))])


@pytest.mark.parametrize("name", GUARDED_QUERIES)
def test_returns_empty_when_train_split_has_single_class(spark, tmp_path, name):
    rows = [
        {"fl_month": month, "arr_del15": int(month > 3 and i > 0)}
        for month in (1, 4)
        for i in range(3)
    ]
    assert QUERIES[name](spark, write_tables(tmp_path, flights=rows)).isEmpty()
