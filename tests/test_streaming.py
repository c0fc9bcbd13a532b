"""Tests that streaming jobs produce the same tables as batch jobs, even after an interruption and a replayed batch."""

import pyarrow.parquet as pq
import pytest
from wheelsdown.features.categories import HUB_FLAGS
from wheelsdown.queries.exploration_sql import DAILY_DELAY_TREND
from wheelsdown.queries.quality_sql import CLEAN_RAW_FLIGHTS
from wheelsdown.sources.files import VersionedFolder
from wheelsdown.sources.tables import read_table
from wheelsdown.streaming import dataset
from wheelsdown.streaming.feeds import read_monitor


def test_readers_see_last_published_version_when_publish_fails(spark, tmp_path):
    versioned_folder = VersionedFolder(spark, f"{tmp_path}/published", keep=2)
    for n_rows in (1, 2, 3):
        with versioned_folder.publish() as version_path:
            spark.range(n_rows).write.mode("append").parquet(version_path)
    with pytest.raises(InterruptedError), versioned_folder.publish() as version_path:
        spark.range(4).write.mode("append").parquet(version_path)
        raise InterruptedError
    assert read_monitor(spark, str(tmp_path)).count() == 3
    assert sorted(int(entry.name) for entry in (tmp_path / "published").iterdir()) == [
        2,
        3,
        4,
    ]
