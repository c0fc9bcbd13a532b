"""NumPy helpers for processing Arrow batches on executors and aggregating results across partitions."""

import gc
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PARTS_PER_SUM = 48


def as_matrix(features: pa.Array, n_features: int) -> np.ndarray:
    """Return a zero-copy matrix view of a batch of feature arrays, with one row per flight."""
    return features.flatten().to_numpy().reshape(-1, n_features)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def log_loss(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the negative log-likelihood of each binary label."""
    return np.logaddexp(0, log_odds) - labels * log_odds


def sum_over_partitions(
    rows: DataFrame, partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and sum the resulting equal-length vectors element-wise.

    The sum is a shuffle keyed by position, so the driver collects one vector regardless of the partition count.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(batches)
        yield pa.record_batch({"position": np.arange(len(vector)), "part": vector})

    partial_sums = rows.mapInArrow(compute_partial_sums, "position bigint, part double")
    totals = partial_sums.groupBy("position").agg(F.sum("part").alias("total"))
    return totals.toArrow().sort_by("position")["total"].to_numpy()


@contextmanager
def persisted(
    blocks: RDD, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> Iterator[RDD]:
    """Persist an RDD of array blocks within the context, so repeated short passes skip planning and conversion."""
    try:
        yield blocks.persist(level)
    finally:
        blocks.unpersist()


@cache
def _freeze_gc_once() -> None:
    """Exclude already loaded objects from the garbage collection that follows each task. Runs once per worker.

    Scanning all NumPy, pandas and Arrow objects takes as long as a short pass over the data.
    """
    gc.collect()
    gc.freeze()


def sum_arrays(arrays: RDD) -> np.ndarray:
    """Sum arrays of the same shape. With many partitions, use a tree reduce so no single node receives them all."""

    def freeze_worker_gc(partition: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        _freeze_gc_once()
        return partition

    arrays = arrays.mapPartitions(freeze_worker_gc)
    depth = math.ceil(math.log(arrays.getNumPartitions(), MAX_PARTS_PER_SUM))
    return arrays.treeReduce(np.add, depth) if depth > 1 else arrays.reduce(np.add)
