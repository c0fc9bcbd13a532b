"""Tests for quantiles, sketches and correlations against NumPy, and for the exploration job."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_matches_sql
from tests.tables import table
from wheelsdown.operators.delay_rates import delay_by_distance
from wheelsdown.plans.explore import EXPLORATORY_TABLES, explore_flights
from wheelsdown.queries import exploration, exploration_sql
from wheelsdown.sources.tables import read_table


def test_report_writes_all_tables_and_warns_of_target_leakage(
    spark, sample_dir, tmp_path, caplog
):
    leaky_df = read_table(spark, sample_dir, "flights").withColumn(
        "arr_delay", col("arr_del15") * 30.0
    )
    explore_flights(leaky_df, str(tmp_path))

    assert "post-departure columns in the model dataset: arr_delay" in caplog.text
    assert "arr_delay correlates with the label at 1.000" in caplog.text
    assert (
        f"| n_flights | {leaky_df.count()} |" in (tmp_path / "summary.md").read_text()
    )
    for name in {*EXPLORATORY_TABLES, "split_summary"} - {
        "columns",
        "label_correlations",
    }:
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / name)),
            getattr(exploration_sql, name.upper()),
            sample_dir,
        )
