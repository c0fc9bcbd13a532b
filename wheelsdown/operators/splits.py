"""Chronological train/val/test splits and their validation checks."""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, when

from wheelsdown.functions.ratios import percent
from wheelsdown.functions.reshape import explode_rows
from wheelsdown.schema import LABEL

SPLIT_NAMES = ("train", "val", "test")


@dataclass(frozen=True)
class Splits:
    """The ``fl_month`` values assigned to each split. Months between val and test are an unused buffer."""

    train: tuple[int, ...] = (1, 2, 3)
    val: tuple[int, ...] = (4,)
    test: tuple[int, ...] = (6,)

    def __post_init__(self) -> None:
        months = self.months(*SPLIT_NAMES)
        if len(set(months)) < len(months):
            raise ValueError(f"a month can be in one split only: {self}")

    @property
    def buffer(self) -> list[int]:
        """The excluded months between val and test."""
        return list(range(max(self.val) + 1, min(self.test)))

    def months(self, *split_names: str) -> list[int]:
        """Return the months in the given splits."""
        return [month for name in split_names for month in getattr(self, name)]

    def split_name(self) -> Column:
        """Return a column expression for each flight's split name, or null if it belongs to no split."""
        return coalesce(
            *(
                when(col("fl_month").isin(self.months(name)), name)
                for name in SPLIT_NAMES
            )
        )

    def select(self, flights: DataFrame, *split_names: str) -> DataFrame:
        """Filter flights to the given splits (all three by default) and add a ``split_name`` column."""
        filtered_df = flights.filter(
            col("fl_month").isin(self.months(*(split_names or SPLIT_NAMES)))
        )
        return filtered_df.withColumn("split_name", self.split_name())


DEFAULT_SPLITS = Splits()


def split_summary(flights: DataFrame, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """Return the row count, delay rate, percentage of rows and date range of each non-empty split."""
    return (
        splits.select(flights)
        .groupBy("split_name")
        .agg(
            count("*").alias("n_flights"),
            avg(LABEL).alias("delay_rate"),
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
        )
        .withColumn(
            "pct_of_splits",
            percent("n_flights", F.sum("n_flights").over(Window.partitionBy())),
        )
        .select(
            "split_name",
            "n_flights",
            "delay_rate",
            "pct_of_splits",
            "first_date",
            "last_date",
        )
    )


def counts_per_split() -> list[Column]:
    """Return ``train``, ``val`` and ``test`` row count aggregates. Conditional counts avoid joins between splits."""
    return [count_if(col("split_name") == name).alias(name) for name in SPLIT_NAMES]


def split_date_overlap(
    flights: DataFrame, splits: Splits = DEFAULT_SPLITS
) -> DataFrame:
    """Count the dates shared by each pair of splits. Overlap means ``fl_month`` is inconsistent with ``flight_date``."""
    dated_flights = splits.select(flights).filter(col("flight_date").isNotNull())
    daily_counts = dated_flights.groupBy("flight_date").agg(*counts_per_split())
    pair_aggs = (
        {
            "split_a": a,
            "split_b": b,
            "n_dates_a": count_if(col(a) > 0),
            "n_dates_b": count_if(col(b) > 0),
            "n_shared_dates": count_if((col(a) > 0) & (col(b) > 0)),
        }
        for a, b in combinations(SPLIT_NAMES, 2)
    )
    return daily_counts.agg(explode_rows(pair_aggs)).withColumn(
        "passed", col("n_shared_dates") == 0
    )
