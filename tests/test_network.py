"""Tests that a neural network training epoch averages over all shards using a small number of tasks."""

import numpy as np
import pytest

from tests.passes import count_tasks_per_job
from wheelsdown.models import batches


def test_sum_arrays_aggregates_many_partitions_in_stages(spark, monkeypatch):
    monkeypatch.setattr(batches, "MAX_PARTS_PER_SUM", 4)
    arrays = spark.sparkContext.parallelize([np.array([1, i]) for i in range(10)], 15)
    total, task_counts = count_tasks_per_job(spark, lambda: batches.sum_arrays(arrays))
    assert total.tolist() == [10, 45]
    assert task_counts[-1] <= 4
