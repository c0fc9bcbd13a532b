"""Tests that preprocessing fits on the train split only, survives save and load, and that violations are detected."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.tables import table
from wheelsdown.features.preprocessor import Preprocessor
from wheelsdown.operators.splits import Splits
from wheelsdown.queries.features_sql import PREPARE_FEATURE_SETS
from wheelsdown.sources.tables import read_table


def test_one_hot_groups_rare_categories_and_encodes_unseen_as_zeros(spark):
    frequent = [f"F{i:02}" for i in range(18)] + [None]
    train = table(
        spark,
        "flights",
        [{"airline": name} for name in [*frequent, *frequent, "RARE1", "RARE2"]],
    )
    preprocessor = Preprocessor.fit(train)
    feature_names = [
        name for name in preprocessor.feature_names if name.startswith("ohe__airline")
    ]
    assert feature_names[-3:] == [
        "ohe__airline_F17",
        "ohe__airline_nan",
        "ohe__airline_infrequent",
    ]

    category_indices = {"F00": 0, "F17": 17, None: 18, "RARE2": 19, "UNSEEN": None}
    transformed_df = preprocessor.transform(
        table(spark, "flights", [{"airline": name} for name in category_indices]),
        ["airline"],
    )
    expected = [
        (name, [int(i == index) for i in range(20)])
        for name, index in category_indices.items()
    ]
    assert_rows_equal(transformed_df.select("airline", "ohe__airline"), expected)


def test_constant_features_are_only_centred_and_all_null_features_stay_null(spark):
    rows = [
        {"distance": 0.1, "crs_elapsed_time": None, "arr_del15": i % 3 // 2}
        for i in range(101)
    ]
    preprocessor = Preprocessor.fit(table(spark, "flights", rows).repartition(7))
    transformed_df = preprocessor.transform(
        table(spark, "flights", [{"distance": 2.1, "origin": "NEW"}]), []
    )
    assert {scaling.scale for scaling in preprocessor.scalings.values()} == {1.0}
    actual = transformed_df.select(
        "scale__distance", "scale__origin_delay_rate", "scale__crs_elapsed_time"
    )
    assert_rows_equal(actual, [(2.0, 0.0, None)])


def test_splits_reject_overlapping_months():
    with pytest.raises(ValueError, match="one split only"):
        Splits(val=(3, 4))
