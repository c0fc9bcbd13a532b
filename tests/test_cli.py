"""Tests for CLI commands that do not need a trained model. The rest are covered by the staged run tests."""

import shutil

from tests.compare import assert_matches_sql
from wheelsdown import cli
from wheelsdown.queries.exploration_sql import DELAY_BY_HOUR
from wheelsdown.queries.quality_sql import CLEAN_RAW_FLIGHTS
from wheelsdown.sources.incremental import read_dataset


def test_query(spark, sample_dir, tmp_path):
    assert (
        cli.main(["query", "delay_by_hour", sample_dir, "--output", str(tmp_path)]) == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/delay_by_hour"), DELAY_BY_HOUR, sample_dir
    )


def test_merge_and_compact(spark, sample_dir, tmp_path):
    assert cli.main(["merge", f"{sample_dir}/raw_flights.parquet", str(tmp_path)]) == 0
    assert cli.main(["compact", str(tmp_path)]) == 0
    assert_matches_sql(
        read_dataset(spark, str(tmp_path)), CLEAN_RAW_FLIGHTS, sample_dir
    )


def test_stream(spark, sample_dir, tmp_path):
    input_dir = tmp_path / "feed"
    output_dir = str(tmp_path / "dataset")
    input_dir.mkdir()
    shutil.copy(f"{sample_dir}/raw_flights.parquet", input_dir)
    assert cli.main(["stream", "clean", str(input_dir), output_dir]) == 0
    assert_matches_sql(read_dataset(spark, output_dir), CLEAN_RAW_FLIGHTS, sample_dir)
