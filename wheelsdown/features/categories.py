"""Training statistics for airlines, airports, routes and hours: target encoding, hub flags and unseen categories."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    when,
)

from wheelsdown.functions.schedule import departure_hour, route
from wheelsdown.operators.lookups import (
    broadcast_if_small,
    broadcast_limit,
    estimate_size_bytes,
)
from wheelsdown.operators.ordering import top_n_per_group
from wheelsdown.operators.splits import (
    DEFAULT_SPLITS,
    SPLIT_NAMES,
    Splits,
    counts_per_split,
)
from wheelsdown.schema import LABEL
from wheelsdown.sources.workspace import checkpoint

TARGET_ENCODED_FEATURES = ("airline", "origin", "dest", "route", "hour")
CATEGORICAL_FEATURES = (*TARGET_ENCODED_FEATURES, "dep_time_blk")
RATE_COLUMNS = tuple(f"{feature}_delay_rate" for feature in TARGET_ENCODED_FEATURES)
HUB_FLAGS = ("is_hub_origin", "is_hub_dest")

# Prior weight, in flights, used to shrink each category's delay rate towards the global rate.
SMOOTHING_WEIGHT = 100
N_HUBS = 15


def category(feature: str) -> Column:
    """Return the string column holding a flight's category for one of ``CATEGORICAL_FEATURES``."""
    if feature == "route":
        return route()
    return departure_hour().cast("string") if feature == "hour" else col(feature)


def _lookup_key(feature: Column, value: Column) -> Column:
    """Build a null-safe join key: ``feature=value``, or just the feature name if the value is null."""
    return concat_ws("=", feature, value)


def _unpivot_categories(
    flights: DataFrame, id_col: str, features: Sequence[str]
) -> DataFrame:
    categories = flights.select(
        id_col, *(category(feature).alias(feature) for feature in features)
    )
    return categories.unpivot(id_col, list(features), "feature", "category")


@dataclass(frozen=True)
class CategoryStats:
    """Training flight and delay counts per feature and category, with null treated as its own category.

    Cardinality is unbounded, so ``counts`` stays a DataFrame. ``n_bytes`` holds its estimated size per feature.
    """

    counts: DataFrame
    fallback_rate: float | None
    n_bytes: dict[str, int]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
    ) -> Self:
        """Count the categories of all features in one pass over the training data."""
        counts = checkpoint(
            _unpivot_categories(train_df, LABEL, features)
            .groupBy("feature", "category")
            .agg(count("*").alias("n_flights"), F.sum(LABEL).alias("n_delayed"))
        )
        totals = (
            counts.groupBy("feature")
            .agg(F.sum("n_delayed") / F.sum("n_flights"), estimate_size_bytes())
            .collect()
        )
        fallback_rate = next((rate for _, rate, _ in totals), None)
        return cls(
            counts, fallback_rate, {feature: n_bytes for feature, _, n_bytes in totals}
        )

    @property
    def fallback(self) -> Column:
        """The global training delay rate, used for unseen categories."""
        return lit(self.fallback_rate).cast("double")

    def rates(self, features: Sequence[str] = TARGET_ENCODED_FEATURES) -> DataFrame:
        """Return the counts with ``smoothed_rate``, each category's delay rate shrunk towards ``fallback_rate``."""
        smoothed = (col("n_delayed") + SMOOTHING_WEIGHT * self.fallback) / (
            col("n_flights") + SMOOTHING_WEIGHT
        )
        feature_counts = self.counts.filter(col("feature").isin(*features))
        return feature_counts.withColumns(
            {"smoothed_rate": smoothed, "fallback_rate": self.fallback}
        )

    def look_up(self, flights: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add ``<feature>_train_rate`` for each feature, null if and only if the category was not seen in training.

        The smallest features that together fit the broadcast limit share one lookup table, which is broadcast once.
        The rest get one table each, so high-cardinality routes never force a shuffle join on the skewed airline key.
        """
        by_size = sorted(self.n_bytes, key=self.n_bytes.get)
        limit = broadcast_limit(flights.sparkSession)
        cumulative_bytes = accumulate(map(self.n_bytes.get, by_size))
        broadcastable = [
            feature
            for feature, n_bytes in zip(by_size, cumulative_bytes, strict=True)
            if n_bytes <= limit
        ]
        shared_lookup = self._lookup(broadcastable)
        for feature in features:
            lookup = (
                shared_lookup if feature in broadcastable else self._lookup([feature])
            )
            joined = flights.join(
                lookup,
                _lookup_key(lit(feature), category(feature)) == col("lookup_key"),
                "left",
            )
            flights = joined.drop("lookup_key").withColumnRenamed(
                "smoothed_rate", f"{feature}_train_rate"
            )
        return flights

    def _lookup(self, features: Sequence[str]) -> DataFrame:
        join_key = _lookup_key(col("feature"), col("category")).alias("lookup_key")
        n_bytes = sum(self.n_bytes.get(feature, 0) for feature in features)
        return broadcast_if_small(
            self.rates(features).select(join_key, "smoothed_rate"), n_bytes
        )

    def with_delay_rates(self, flights: DataFrame) -> DataFrame:
        """Add ``RATE_COLUMNS``, along with the columns added by ``look_up``."""
        rates = {
            column: coalesce(f"{feature}_train_rate", self.fallback)
            for feature, column in zip(
                TARGET_ENCODED_FEATURES, RATE_COLUMNS, strict=True
            )
        }
        return self.look_up(flights, TARGET_ENCODED_FEATURES).withColumns(rates)

    def most_frequent(
        self, features: Sequence[str], n: int
    ) -> dict[str, list[tuple[str | None, int]]]:
        """Return each feature's top ``n`` categories with their flight counts; ties sort alphabetically, nulls last."""
        sort_order = [desc("n_flights"), asc_nulls_last("category")]
        top_df = top_n_per_group(
            self.counts.filter(col("feature").isin(*features)),
            ["feature"],
            sort_order,
            n,
        )
        rows = top_df.orderBy(*sort_order).take(n * len(features))
        return {
            name: [(row.category, row.n_flights) for row in rows if row.feature == name]
            for name in features
        }


def find_hubs(train_df: DataFrame, n: int = N_HUBS) -> list[str]:
    """Return the top ``n`` origins by training flight count, in descending order with ties broken alphabetically."""
    origin_counts = train_df.filter(col("origin").isNotNull()).groupBy("origin").count()
    return [
        row.origin for row in origin_counts.orderBy(desc("count"), "origin").take(n)
    ]


def with_hub_flags(flights: DataFrame, hubs: Sequence[str]) -> DataFrame:
    """Add ``HUB_FLAGS``, indicating whether the origin and the destination are hubs."""
    return flights.withColumns(
        {
            f"is_hub_{column}": when(col(column).isin(list(hubs)), 1).otherwise(0)
            for column in ("origin", "dest")
        }
    )


def unseen_categories(flights: DataFrame, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """Count the validation and test flights per category not seen in training. These flights get the fallback."""
    return (
        _unpivot_categories(splits.select(flights), "split_name", CATEGORICAL_FEATURES)
        .filter(col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(*counts_per_split())
        .filter(col("train") == 0)
        .unpivot(["feature", "category"], ["val", "test"], "split_name", "n_flights")
        .filter(col("n_flights") > 0)
        .select("split_name", "feature", "category", "n_flights")
    )


def route_coverage(flights: DataFrame, splits: Splits = DEFAULT_SPLITS) -> DataFrame:
    """Count each split's routes and flights by whether the route was seen in training."""
    has_route = col("route").isNotNull()
    is_seen = col("is_seen")

    def count_flights_if(condition: Column) -> Column:
        return F.sum(when(condition, col("n_flights")).otherwise(0))

    return (
        splits.select(flights)
        .groupBy(route().alias("route"))
        .agg(*counts_per_split())
        .withColumn("is_seen", col("train") > 0)
        .unpivot(["route", "is_seen"], list(SPLIT_NAMES), "split_name", "n_flights")
        .filter(col("n_flights") > 0)
        .groupBy("split_name")
        .agg(
            count_if(has_route).alias("n_routes"),
            count_if(has_route & ~is_seen).alias("n_unseen_routes"),
            count_flights_if(has_route & is_seen).alias("n_seen_flights"),
            count_flights_if(has_route & ~is_seen).alias("n_unseen_flights"),
            count_flights_if(~has_route).alias("n_no_route_flights"),
        )
    )
