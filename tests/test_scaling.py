"""Tests for query plan and task properties that matter at scale but don't show up in small results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.compare import assert_rows_equal
from tests.tables import session_settings
from wheelsdown.features.categories import CategoryStats
from wheelsdown.features.sets import FeatureSets
from wheelsdown.models.training import TrainingSet
from wheelsdown.operators.lookups import (
    BROADCAST_LIMIT_CONF,
    join_skewed,
    left_join_sparse,
)
from wheelsdown.operators.ordering import ValueRanges
from wheelsdown.queries.catalog import QUERIES
from wheelsdown.runtime import cached
from wheelsdown.sources.tables import read_table
from wheelsdown.sources.workspace import SHARED_FOLDER_SETTING, materialize

# The JVM does not JIT-compile methods with more bytes of bytecode than this; they run interpreted.
JIT_METHOD_SIZE_LIMIT = 8000
FULL_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="simple"):
        with session_settings(spark, FULL_PLAN_CONF):
            df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("delay_by_hour", "", "crs_dep_time:int,arr_del15:int"),
        ("class_weights", "In(fl_month, [1,2,3])", "fl_month:int,arr_del15:int"),
        (
            "threshold_sweep",
            "EqualTo(split_name,test)",
            "model_name:string,split_name:string,y_true:int,y_prob:double",
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, sample_dir, plan_of, name, pushed, columns
):
    assert f"{pushed}], ReadSchema: struct<{columns}>" in plan_of(
        QUERIES[name](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    ["clean_raw_flights", "cleaning_log", "ranking_metrics", "calibration_curve"],
)
def test_partial_aggregation_precedes_first_shuffle(spark, sample_dir, plan_of, name):
    *segments_above_scans, _ = plan_of(QUERIES[name](spark, sample_dir)).split(
        "FileScan"
    )
    assert segments_above_scans
    assert all(
        "partial_" in segment.rpartition("Exchange")[2]
        for segment in segments_above_scans
    )


@pytest.mark.parametrize(
    "name",
    [
        "duplicate_flight_records",
        "delay_by_distance_decile",
        "threshold_shift",
        "isotonic_calibration",
    ],
)
def test_no_cartesian_or_nested_loop_joins(spark, sample_dir, plan_of, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", plan_of(QUERIES[name](spark, sample_dir))
    )


def test_delay_rate_joins_reuse_one_broadcast_exchange(spark, sample_dir, plan_of):
    encoded = QUERIES["delay_rate_encoding"](spark, sample_dir)
    encoded.collect()
    assert plan_of(encoded).count("ReusedExchange") == 4


def test_only_lookup_above_broadcast_limit_is_shuffled(spark, sample_dir, plan_of):
    flights = read_table(spark, sample_dir, "flights")
    stats = CategoryStats.fit(flights)
    with session_settings(
        spark, {BROADCAST_LIMIT_CONF: str(stats.n_bytes["route"] - 1)}
    ):
        plan = plan_of(stats.with_delay_rates(flights))
    assert (plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")) == (1, 4)


def test_skewed_join_distributes_hot_key_when_lookup_exceeds_broadcast_limit(spark):
    df = spark.range(9000).selectExpr("id", "LEAST(id, 99) AS key")
    lookup_df = spark.range(1, 200).toDF("key")
    settings = {BROADCAST_LIMIT_CONF: "0", "spark.sql.adaptive.enabled": "false"}
    with session_settings(spark, settings):
        partition_sizes = (
            join_skewed(df, lookup_df, "key", spread_by="id")
            .groupBy(spark_partition_id())
            .count()
        )
        n_rows, max_partition_size = partition_sizes.agg(
            F.sum("count"), F.max("count")
        ).first()
    assert n_rows == 8999
    assert max_partition_size < n_rows / 2


def test_holdout_split_does_not_recompute_features(spark, sample_dir, plan_of):
    train = TrainingSet.of(FeatureSets.build(read_table(spark, sample_dir, "flights")))
    plan = plan_of(train.with_holdout(seed=1).rows)
    assert "lookup_key" not in plan
    assert len(re.findall("ReadSchema.*features", plan)) == 1


def test_nested_cached_blocks_unpersist_only_on_last_exit(spark):
    with cached(spark.range(77).selectExpr("id + 1")) as outer:
        with cached(spark.range(77).selectExpr("id + 1")):
            pass
        assert outer.storageLevel.useMemory
    assert not outer.storageLevel.useMemory


def test_value_ranges_are_balanced_for_skewed_values(spark):
    df = spark.range(50_000).select(
        (0.5 + F.pow(col("id") / 50_000, 4) * 1e-4).alias("x")
    )
    ranges = ValueRanges.fit(df, "x")
    max_range_size = (
        ranges.assign(df, "x")
        .groupBy("range_no")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert len(ranges.cuts) >= 30
    assert max_range_size < 2 * 50_000 / len(ranges.cuts)


def test_feature_codegen_stays_below_jit_method_size_limit(spark, sample_dir, plan_of):
    feature_sets = FeatureSets.build(read_table(spark, sample_dir, "flights"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            feature_sets.rows.sortWithinPartitions("split_name"),
            feature_sets.vectors("val", "test"),
        ):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")
            )
            assert max(map(int, method_sizes)) < 0.95 * JIT_METHOD_SIZE_LIMIT


def test_one_hot_encoding_is_computed_outside_interpreted_transform(
    spark, sample_dir, plan_of
):
    feature_sets = FeatureSets.build(read_table(spark, sample_dir, "flights"))
    (interpreted_expr,) = re.findall(
        r"transform\((.*?), lambdafunction", plan_of(feature_sets.vectors("train"))
    )
    assert len(re.findall(r"#\d+", interpreted_expr)) == 1


def test_materialize_writes_to_configured_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    assert all(
        f"{shared_folder}/numbers-" in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


@pytest.mark.parametrize("limit", [0, 100, 5_000, 1_000_000])
def test_sparse_join_matches_left_join_regardless_of_filter_saturation(spark, limit):
    df = spark.range(3_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id > 9 THEN id END AS key"
    )
    lookup_df = spark.range(0, 4_000, 7).selectExpr(
        "NULLIF(id, 0) AS key", "EXPLODE(ARRAY('a', 'b')) AS finding"
    )
    with session_settings(spark, {BROADCAST_LIMIT_CONF: str(limit)}):
        joined = left_join_sparse(df, lookup_df, "key")
        expected = df.join(lookup_df, "key", "left")
    assert joined.dtypes == expected.dtypes
    assert_rows_equal(joined, expected.collect())


def test_sparse_join_avoids_shuffling_most_unmatched_rows(spark):
    df = spark.range(0, 20_000, numPartitions=1).toDF("key")
    lookup_df = spark.range(0, 20_000, 50).selectExpr("id AS key", "'found' AS finding")
    with session_settings(spark, {BROADCAST_LIMIT_CONF: "5000"}):
        joined = left_join_sparse(df, lookup_df, "key")
    partition_sizes = (
        joined.select(spark_partition_id().alias("partition"))
        .groupBy("partition")
        .count()
    )
    assert 0.97 * 19_600 < partition_sizes.agg(F.max("count")).first()[0] <= 19_600
