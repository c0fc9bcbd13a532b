"""Fit, apply, save and load the preprocessor that transforms flights into model features."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    lit,
    nullifzero,
    when,
)

from wheelsdown.features.calendar import (
    CYCLICAL_FEATURES,
    TIME_FLAGS,
    with_time_features,
)
from wheelsdown.features.categories import (
    HUB_FLAGS,
    N_HUBS,
    RATE_COLUMNS,
    TARGET_ENCODED_FEATURES,
    CategoryStats,
    with_hub_flags,
)
from wheelsdown.runtime import run_parallel
from wheelsdown.schema import (
    CALENDAR_COLUMNS,
    CONTINUOUS_COLUMNS,
    LABEL,
    require_columns,
)
from wheelsdown.sources import files
from wheelsdown.sources.tables import create_literal_table, write_table

NUMERIC_FEATURES = (
    *CONTINUOUS_COLUMNS,
    "distance_group",
    "crs_dep_minute",
    *CYCLICAL_FEATURES,
)

# Standardised, one-hot encoded and passthrough columns, in feature vector order.
FEATURE_GROUPS = {
    "scale": (*NUMERIC_FEATURES, *RATE_COLUMNS),
    "ohe": ("airline", "dep_time_blk"),
    "pass": (*TIME_FLAGS, *HUB_FLAGS, *CALENDAR_COLUMNS),
}
PREPARED_COLUMNS = {
    source: f"{group}__{source}"
    for group, sources in FEATURE_GROUPS.items()
    for source in sources
}
REQUIRED_COLUMNS = (
    *CALENDAR_COLUMNS,
    "airline",
    "origin",
    "dest",
    *CONTINUOUS_COLUMNS,
    "distance_group",
    "dep_time_blk",
)

MAX_ONE_HOT_SLOTS = 20
# A standard deviation below this fraction of the mean is treated as floating-point error.
ROUNDING_TOLERANCE = 1e-14


class FeatureSlot(NamedTuple):
    """Metadata for one position in the feature vector."""

    feature_group: str
    source_column: str
    feature_name: str
    n_train_flights: int | None = None


@dataclass(frozen=True)
class ScalerParams:
    """The training mean and population standard deviation used to standardise a feature."""

    mean: float | None
    scale: float

    @classmethod
    def from_moments(cls, mean: float | None, variance: float | None) -> Self:
        """Build from a mean and variance. A feature that is constant within rounding error is centred, not scaled."""
        if mean is None or variance <= (ROUNDING_TOLERANCE * mean) ** 2:
            return cls(mean, 1.0)
        return cls(mean, math.sqrt(variance))

    def apply(self, source: str) -> Column:
        """Standardise the ``source`` column; null if the input is null or the feature had no training values."""
        return (col(source) - self.mean) * (1 / self.scale)


@dataclass(frozen=True)
class OneHotEncoding:
    """A one-hot vocabulary with training counts. ``n_pooled`` counts the flights in the trailing infrequent slot."""

    categories: list[str | None]
    n_flights: list[int]
    n_pooled: int

    @classmethod
    def from_counts(
        cls, most_frequent: Sequence[tuple[str | None, int]], n_train: int
    ) -> Self:
        """Keep all categories if they fit, otherwise the most frequent. Slots are sorted alphabetically, nulls last."""
        top_counts = (
            most_frequent
            if len(most_frequent) <= MAX_ONE_HOT_SLOTS
            else most_frequent[: MAX_ONE_HOT_SLOTS - 1]
        )
        counts = dict(
            sorted(top_counts, key=lambda entry: (entry[0] is None, entry[0]))
        )
        return cls(list(counts), list(counts.values()), n_train - sum(counts.values()))

    def slots(self, source: str) -> list[FeatureSlot]:
        """Return the feature vector slots for the ``source`` column."""
        labels = [
            "nan" if category is None else category for category in self.categories
        ]
        entries = list(zip(labels, self.n_flights, strict=True))
        if self.n_pooled:
            entries.append(("infrequent", self.n_pooled))
        return [
            FeatureSlot("ohe", source, f"ohe__{source}_{label}", n_flights)
            for label, n_flights in entries
        ]

    def indicators(self, source: str) -> Column:
        """One-hot encode the ``source`` column as an array. Unseen categories encode as all zeros.

        The infrequent slot requires the column added by ``CategoryStats.look_up``. The result is sliced from a
        constant array, because one comparison per slot makes the generated method too large for the JVM to compile.
        """
        value = col(source)
        n_slots = len(self.categories) + bool(self.n_pooled)
        vocabulary = lit(
            [category for category in self.categories if category is not None]
        ).cast("array<string>")
        candidate_positions = [
            nullifzero(array_position(vocabulary, value).cast("int"))
        ]
        if None in self.categories:
            candidate_positions.append(when(value.isNull(), len(self.categories)))
        if self.n_pooled:
            candidate_positions.append(
                when(col(f"{source}_train_rate").isNotNull(), n_slots)
            )
        padded_one_hot = array_insert(array_repeat(lit(0), 2 * n_slots), n_slots + 1, 1)
        return F.slice(
            padded_one_hot,
            n_slots + 2 - coalesce(*candidate_positions, lit(0)),
            n_slots,
        )


def _fit_numeric_scalers(train_df: DataFrame) -> tuple[int, dict[str, ScalerParams]]:
    names = (*NUMERIC_FEATURES, *CALENDAR_COLUMNS)
    moment_exprs = (f"STRUCT(AVG({name}), VAR_POP({name}))" for name in names)
    n_train, *moments = (
        with_time_features(train_df).selectExpr("COUNT(*)", *moment_exprs).first()
    )
    return n_train, {
        name: ScalerParams.from_moments(*values)
        for name, values in zip(names, moments, strict=True)
    }


def _fit_rate_scalers(stats: CategoryStats) -> dict[str, ScalerParams]:
    """Fit a scaler for each of ``RATE_COLUMNS`` from the category counts, avoiding another scan of the flights."""
    rate = col("smoothed_rate")
    centred = rate - stats.fallback

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("n_flights") * value) / F.sum("n_flights")

    mean = stats.fallback + weighted_mean(centred)
    variance = weighted_mean(centred**2) - weighted_mean(centred) ** 2
    rows = stats.rates().groupBy("feature").agg(mean, variance).collect()
    scalers = {
        f"{feature}_delay_rate": ScalerParams.from_moments(*moments)
        for feature, *moments in rows
    }
    return {name: scalers.get(name, ScalerParams(None, 1.0)) for name in RATE_COLUMNS}


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessing state fitted on the training data. Transforms are row-wise, so they support batch and streaming."""

    history: CategoryStats
    hubs: list[str]
    scalings: dict[str, ScalerParams]
    one_hots: dict[str, OneHotEncoding]

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit on all rows of ``train_df``, with one pass for categorical features and one for numeric features."""
        require_columns(train_df, (*REQUIRED_COLUMNS, LABEL))
        spark = train_df.sparkSession
        stats, (n_train, numeric_scalers) = run_parallel(
            spark,
            lambda: CategoryStats.fit(train_df),
            lambda: _fit_numeric_scalers(train_df),
        )
        rate_scalers, top_counts = run_parallel(
            spark,
            lambda: _fit_rate_scalers(stats),
            lambda: stats.most_frequent(
                ("origin", *FEATURE_GROUPS["ohe"]), max(N_HUBS, MAX_ONE_HOT_SLOTS) + 1
            ),
        )
        hubs = [origin for origin, _ in top_counts["origin"] if origin is not None][
            :N_HUBS
        ]
        encoders = {
            source: OneHotEncoding.from_counts(top_counts[source], n_train)
            for source in FEATURE_GROUPS["ohe"]
        }
        return cls(stats, hubs, numeric_scalers | rate_scalers, encoders)

    def save(self, path: str) -> None:
        """Write the category counts as a table, then the remaining fitted parameters as JSON."""
        write_table(self.history.counts, f"{path}/category_counts")
        settings = {
            "fallback_rate": self.history.fallback_rate,
            "category_bytes": self.history.n_bytes,
            "hubs": self.hubs,
            "scalings": {
                name: asdict(scaler) for name, scaler in self.scalings.items()
            },
            "one_hots": {
                name: asdict(encoder) for name, encoder in self.one_hots.items()
            },
            "feature_names": self.feature_names,
        }
        files.write_json(
            self.history.counts.sparkSession, f"{path}/settings.json", settings
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved preprocessor. The training data is not required."""
        settings = files.read_json(spark, f"{path}/settings.json")
        counts = spark.read.parquet(f"{path}/category_counts")
        return cls(
            CategoryStats(
                counts, settings["fallback_rate"], settings["category_bytes"]
            ),
            settings["hubs"],
            {
                name: ScalerParams(**params)
                for name, params in settings["scalings"].items()
            },
            {
                name: OneHotEncoding(**params)
                for name, params in settings["one_hots"].items()
            },
        )

    @property
    def slots(self) -> list[FeatureSlot]:
        """The feature vector slots, in order."""
        slots = []
        for group, sources in FEATURE_GROUPS.items():
            for source in sources:
                scalar_slot = [FeatureSlot(group, source, PREPARED_COLUMNS[source])]
                slots += (
                    self.one_hots[source].slots(source)
                    if group == "ohe"
                    else scalar_slot
                )
        return slots

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in feature vector order."""
        return [slot.feature_name for slot in self.slots]

    def catalog(self) -> DataFrame:
        """Return the slot metadata as a DataFrame."""
        return create_literal_table(
            self.history.counts.sparkSession,
            [(position, *slot) for position, slot in enumerate(self.slots)],
            "position int, feature_group string, source_column string, feature_name string, n_train_flights bigint",
        )

    def with_inputs(self, flights: DataFrame) -> DataFrame:
        """Add time features, hub flags and delay rates, without scaling or one-hot encoding."""
        require_columns(flights, REQUIRED_COLUMNS)
        return with_hub_flags(
            with_time_features(self.history.with_delay_rates(flights)), self.hubs
        )

    def transform(self, flights: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, which may include columns from ``with_inputs``, followed by ``PREPARED_COLUMNS``."""
        pooled_cols = {
            source for source, encoder in self.one_hots.items() if encoder.n_pooled
        }
        inputs = self.history.look_up(
            self.with_inputs(flights),
            sorted(pooled_cols.difference(TARGET_ENCODED_FEATURES)),
        )
        prepared = {
            **{
                source: self.scalings[source].apply(source)
                for source in FEATURE_GROUPS["scale"]
            },
            **{
                source: self.one_hots[source].indicators(source)
                for source in FEATURE_GROUPS["ohe"]
            },
            **{source: col(source) for source in FEATURE_GROUPS["pass"]},
        }
        return inputs.select(
            *keep_cols,
            *(
                prepared[source].alias(name)
                for source, name in PREPARED_COLUMNS.items()
            ),
        )

    def feature_array(self, fill_nulls: bool = False) -> Column:
        """Assemble the prepared columns into an array in slot order, optionally imputing nulls with training means."""

        def build_columns(group: str) -> list[Column]:
            columns = []
            for source in FEATURE_GROUPS[group]:
                mean = (
                    self.scalings[source].mean
                    if group == "pass" and source in self.scalings
                    else None
                )
                cast_expr = f"DOUBLE({PREPARED_COLUMNS[source]})"
                columns.append(
                    expr(
                        f"COALESCE({cast_expr}, {mean or 0.0!r}D)"
                        if fill_nulls
                        else cast_expr
                    )
                )
            return columns

        indicators = concat(
            *(PREPARED_COLUMNS[source] for source in FEATURE_GROUPS["ohe"])
        ).cast("array<double>")
        *passthrough_cols, last_col = build_columns("pass")
        # The identity lambda disables whole-stage codegen for this wide projection, whose generated method would be
        # too large. Spark evaluates a higher-order function's input in interpreted mode, so wrap only one value.
        tail = F.transform(array(last_col), lambda x: x)
        return concat(
            array(*build_columns("scale")), indicators, array(*passthrough_cols), tail
        )
