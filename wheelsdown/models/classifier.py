"""Common interface for fitted delay classifiers."""

from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wheelsdown.sources import files


@dataclass(frozen=True)
class Classifier(ABC):
    """Predicts each row's delay probability from ``n_features`` values, on batch or streaming DataFrames."""

    n_features: int
    n_iterations: int = field(default=0, kw_only=True)
    """Number of training iterations or epochs run, or number of trees retained."""

    @abstractmethod
    def probability(self, features: Column) -> Column:
        """Return the delay probability for a column of feature arrays."""

    def score(self, features_df: DataFrame) -> DataFrame:
        """Replace the ``features`` column with the predicted probability ``y_prob``."""
        return features_df.withColumn("y_prob", self.probability(col("features"))).drop(
            "features"
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the fitted parameters to ``model_dir``."""
        files.write_json(spark, f"{model_dir}/fitted.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a classifier written by ``save``."""
        return cls(**files.read_json(spark, f"{model_dir}/fitted.json"))


@dataclass(frozen=True)
class ConstantClassifier(Classifier):
    """Predicts the same probability for every flight."""

    constant: float

    def probability(self, features: Column) -> Column:
        return lit(self.constant)
