"""Order-dependent operations that avoid processing an entire group in a single task.

A window over ``partitionBy(group).orderBy(value)`` sorts each group in one task. This module instead range-partitions
the values into buckets of roughly equal size: windows run within each range, and a small table of per-range totals
supplies the offsets across ranges. The range boundaries only distribute the work and do not affect the results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit

from wheelsdown.runtime import get_shuffle_partitions

RANGES_PER_TASK = 4
MAX_RANGES = 50_000


@dataclass(frozen=True)
class ValueRanges:
    """Ascending boundaries that divide a numeric column into ranges."""

    cuts: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, value_col: str) -> Self:
        """Place boundaries at approximate quantiles so that the ranges are balanced regardless of the distribution."""
        n_ranges = min(
            RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_RANGES
        )
        quantiles = df.approxQuantile(
            value_col, [i / n_ranges for i in range(1, n_ranges)], 0.25 / n_ranges
        )
        return cls(tuple(sorted({0.0, *filter(math.isfinite, quantiles)})))

    def assign(
        self, df: DataFrame, value_col: str, output_col: str = "range_no"
    ) -> DataFrame:
        """Add the index of the range that contains ``value_col``, which must be non-null."""
        bucketizer = Bucketizer(
            splits=[-math.inf, *self.cuts, math.inf],
            inputCol=value_col,
            outputCol=output_col,
        )
        # A non-nullable output stops joins from pushing a null check down to the scan, which would bucketize twice.
        return bucketizer.transform(df).withColumn(
            output_col, coalesce(col(output_col).cast("int"), lit(0))
        )


def with_running_totals(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_cols: Sequence[str],
    ranges: ValueRanges,
    descending: bool = False,
) -> DataFrame:
    """Add ``running_<count>``, the inclusive cumulative sum ordered by value, and ``total_<count>`` within each group.

    ``counts_df`` must have one row per non-null ``group_cols`` and ``value_col``, so frequent values cause no skew.
    """
    direction = desc if descending else asc
    range_keys = [*group_cols, "range_no"]
    bucketed = ranges.assign(counts_df, value_col)

    across_ranges = Window.partitionBy(*group_cols).orderBy(direction("range_no"))
    preceding_ranges = across_ranges.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = across_ranges.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy(*range_keys)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            *range_keys,
            *(
                coalesce(F.sum(name).over(preceding_ranges), lit(0)).alias(
                    f"offset_{name}"
                )
                for name in count_cols
            ),
            *(
                F.sum(name).over(all_ranges).alias(f"total_{name}")
                for name in count_cols
            ),
        )
    )

    within_range = (
        Window.partitionBy(*range_keys)
        .orderBy(direction(value_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.withColumns(
            {f"running_{name}": F.sum(name).over(within_range) for name in count_cols}
        )
        .join(offsets, range_keys)
        .select(
            *counts_df.columns,
            *(
                (col(f"offset_{name}") + col(f"running_{name}")).alias(
                    f"running_{name}"
                )
                for name in count_cols
            ),
            *(f"total_{name}" for name in count_cols),
        )
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group. Spark applies the limit within each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n).drop("place")
