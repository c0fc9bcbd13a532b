"""Model-ready train, val and test sets. Features and label are stored in the same row, so they stay aligned."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wheelsdown.features.preprocessor import (
    FEATURE_GROUPS,
    PREPARED_COLUMNS,
    REQUIRED_COLUMNS,
    Preprocessor,
)
from wheelsdown.operators.splits import DEFAULT_SPLITS, Splits
from wheelsdown.runtime import run_parallel
from wheelsdown.schema import LABEL, DataError, require_columns
from wheelsdown.sources.tables import write_table

BASE_COLUMNS = ("flight_id", "split_name", LABEL)


class MissingClassError(DataError):
    """A split lacks on-time or delayed flights, so a model can't be fitted or evaluated on it."""


def _count_classes(df: DataFrame) -> dict[tuple[str, int], int]:
    return {
        (split, label): n
        for split, label, n in df.groupBy("split_name", LABEL).count().collect()
    }


@dataclass(frozen=True)
class FeatureSets:
    """The preprocessed rows of all splits, the fitted preprocessor and the row counts per split and class."""

    rows: DataFrame
    preprocessor: Preprocessor
    class_sizes: dict[tuple[str, int], int]
    splits: Splits | None = None

    @classmethod
    def build(cls, flights: DataFrame, splits: Splits = DEFAULT_SPLITS) -> Self:
        """Fit the preprocessor on the train months and lazily transform all splits."""
        require_columns(flights, ("flight_id", *REQUIRED_COLUMNS, LABEL))
        splits_df = splits.select(flights)
        preprocessor, class_sizes = run_parallel(
            flights.sparkSession,
            lambda: Preprocessor.fit(splits.select(flights, "train")),
            lambda: _count_classes(splits_df),
        )
        return cls(
            preprocessor.transform(splits_df, BASE_COLUMNS),
            preprocessor,
            class_sizes,
            splits,
        )

    def save(self, path: str) -> None:
        """Write the rows, partitioned by split, and the preprocessor."""
        # A partitioned write of an empty DataFrame would leave no file to infer the schema from.
        partition_by = ["split_name"] if self.class_sizes else []
        run_parallel(
            self.rows.sparkSession,
            lambda: write_table(self.rows, f"{path}/feature_sets", partition_by),
            lambda: self.preprocessor.save(f"{path}/preprocessor"),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load feature sets written by ``save``, counting rows and validating their feature count in one pass."""
        stored_df = spark.read.parquet(f"{path}/feature_sets")
        require_columns(stored_df, PREPARED_COLUMNS.values())
        preprocessor = Preprocessor.load(spark, f"{path}/preprocessor")
        n_scalar_features = len(FEATURE_GROUPS["scale"]) + len(FEATURE_GROUPS["pass"])
        n_features = n_scalar_features + sum(
            F.size(PREPARED_COLUMNS[source]) for source in FEATURE_GROUPS["ohe"]
        )
        counts = stored_df.groupBy("split_name", LABEL, n_features).count().collect()
        if any(n_slots != len(preprocessor.slots) for _, _, n_slots, _ in counts):
            raise DataError(
                f"the feature sets don't have the {len(preprocessor.slots)} slots of their preprocessor"
            )
        df = stored_df.select(
            *BASE_COLUMNS,
            *(name for name in stored_df.columns if name not in BASE_COLUMNS),
        )
        return cls(
            df, preprocessor, {(split, label): n for split, label, _, n in counts}
        )

    def size(self, *split_names: str, label: int | None = None) -> int:
        """Return the number of flights in the given splits, optionally restricted to one class."""
        return sum(
            n
            for (split, class_label), n in self.class_sizes.items()
            if split in split_names and label in (None, class_label)
        )

    def require_both_classes(self, *split_names: str) -> None:
        """Raise ``MissingClassError`` unless each given split contains both on-time and delayed flights."""
        invalid_splits = [
            name
            for name in split_names
            if not (self.size(name, label=0) and self.size(name, label=1))
        ]
        if invalid_splits:
            raise MissingClassError(
                f"on-time and delayed flights are needed in: {', '.join(invalid_splits)}"
            )

    def vectors(self, *split_names: str) -> DataFrame:
        """Return ``flight_id``, ``split_name``, ``y_true`` and the ``features`` array, imputed with train means."""
        df = self.rows.filter(col("split_name").isin(*split_names))
        if self.splits:
            # These rows aren't partitioned by split, so also filter on month, which is pushed down to the scan.
            df = df.filter(col("pass__fl_month").isin(self.splits.months(*split_names)))
        features = self.preprocessor.feature_array(fill_nulls=True)
        return df.select(
            "flight_id",
            "split_name",
            col(LABEL).alias("y_true"),
            features.alias("features"),
        )
