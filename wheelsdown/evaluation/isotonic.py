"""Isotonic calibration: fit a least-squares non-decreasing curve to each model's validation scores.

The pool adjacent violators algorithm (PAVA) gives the same result in any merge order, so it runs on each range
partition first and only the remaining pools are merged per model. That final input is small: the pools of m rows have
strictly increasing delay rates, and there are at most about m^(2/3) distinct fractions whose denominators sum to m.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, sequence, when

from wheelsdown.evaluation.scores import filter_scored
from wheelsdown.operators.lookups import prepare_lookup
from wheelsdown.operators.ordering import ValueRanges
from wheelsdown.sources.workspace import checkpoint

SEGMENT_SCHEMA = (
    "model_name string, start double, end double, start_prob double, end_prob double"
)


def _pool_adjacent_violators(pools: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent pools until each model's delay rates strictly increase. Expects input sorted by model, score."""
    first_idx = np.arange(len(pools))
    model_ids = pools.model_name.factorize()[0]
    n_scored = pools.n_scored.to_numpy()
    n_delays = pools.n_delays.to_numpy()
    while True:
        is_boundary = (np.diff(n_delays / n_scored) > 0) | (
            np.diff(model_ids[first_idx]) != 0
        )
        if is_boundary.all():
            break
        starts = np.flatnonzero(np.r_[True, is_boundary])
        first_idx = first_idx[starts]
        n_scored = np.add.reduceat(n_scored, starts)
        n_delays = np.add.reduceat(n_delays, starts)
    high = np.maximum.reduceat(pools.high.to_numpy(), first_idx)
    return pools.iloc[first_idx].assign(high=high, n_scored=n_scored, n_delays=n_delays)


def _pool_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pooled = []
    for batch in batches:
        pooled = [_pool_adjacent_violators(pd.concat([*pooled, batch]))]
    yield from pooled


def _to_segments(pools: pd.DataFrame) -> pd.DataFrame:
    """Convert one model's pools to linear segments covering all scores, constant within pools and beyond the ends."""
    pools = _pool_adjacent_violators(pools.sort_values("low"))
    knots = np.r_[-np.inf, pools[["low", "high"]].to_numpy().ravel()[1:-1], np.inf]
    probs = np.repeat((pools.n_delays / pools.n_scored).to_numpy(), 2)
    segments = pd.DataFrame(
        {
            "start": knots[:-1],
            "end": knots[1:],
            "start_prob": probs[:-1],
            "end_prob": probs[1:],
        }
    )
    return segments[segments.start < segments.end].assign(
        model_name=pools.model_name.iat[0]
    )


def fit_isotonic(scored_df: DataFrame) -> DataFrame:
    """Fit an isotonic curve for each model in ``scored_df`` and return its segments as ``SEGMENT_SCHEMA`` rows."""
    score_counts = (
        scored_df.groupBy("model_name", col("y_prob").alias("low"))
        .agg(count("*").alias("n_scored"), F.sum("y_true").alias("n_delays"))
        .withColumn("high", col("low"))
    )
    return checkpoint(
        score_counts.repartitionByRange("model_name", "low")
        .sortWithinPartitions("model_name", "low")
        .mapInPandas(_pool_partition, score_counts.schema)
        .groupBy("model_name")
        .applyInPandas(_to_segments, SEGMENT_SCHEMA)
    )


def apply_isotonic(scored_df: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``calibrated_prob`` to ``scored_df``, dropping rows whose model has no fitted curve.

    The range join is rewritten as an equi-join: each row joins only to the segments that overlap its score range.
    """
    ranges = ValueRanges.fit(segments, "start")
    spans = ranges.assign(
        ranges.assign(segments, "start", "first_range"), "end", "last_range"
    )
    per_range = spans.select(
        *segments.columns,
        explode(sequence("first_range", "last_range")).alias("range_no")
    )
    score, start, end, start_prob, end_prob = map(
        col, ("y_prob", "start", "end", "start_prob", "end_prob")
    )
    interpolated = least(
        start_prob + (end_prob - start_prob) * ((score - start) / (end - start)),
        end_prob,
    )
    # abs() normalises -0.0, which would otherwise be assigned to the range below 0.
    return (
        ranges.assign(scored_df.withColumn("y_prob", F.abs("y_prob")), "y_prob")
        .join(prepare_lookup(per_range), ["model_name", "range_no"])
        .where((score >= start) & (score < end))
        .select(
            *scored_df.columns,
            when(start_prob == end_prob, start_prob)
            .otherwise(interpolated)
            .alias("calibrated_prob")
        )
    )


def isotonic_calibration(scores: DataFrame) -> DataFrame:
    """Calibrate each model's test scores with the curve fitted on its validation scores."""
    test_df = filter_scored(scores, "test").select("flight_id", "model_name", "y_prob")
    return apply_isotonic(test_df, fit_isotonic(filter_scored(scores, "val")))
