"""The training set, the learner protocol and a majority-class baseline."""

import math
from dataclasses import dataclass, replace
from typing import Protocol, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from wheelsdown.features.sets import FeatureSets
from wheelsdown.models.balance import HOLDOUT_MODULUS, with_holdout
from wheelsdown.models.classifier import Classifier, ConstantClassifier
from wheelsdown.sources.workspace import materialize


@dataclass(frozen=True)
class TrainingSet:
    """Training rows (``flight_id``, ``y_true``, ``features``) with their class counts and feature count."""

    rows: DataFrame
    n_on_time: int
    n_delayed: int
    n_features: int
    is_stored: bool = False

    @classmethod
    def of(cls, feature_sets: FeatureSets) -> Self:
        """Build a training set from the train split, which must contain both classes."""
        feature_sets.require_both_classes("train")
        n_on_time, n_delayed = (
            feature_sets.size("train", label=label) for label in (0, 1)
        )
        return cls(
            feature_sets.vectors("train").drop("split_name"),
            n_on_time,
            n_delayed,
            len(feature_sets.preprocessor.slots),
        )

    @property
    def n_flights(self) -> int:
        """Total number of flights across both classes."""
        return self.n_on_time + self.n_delayed

    @property
    def n_holdout(self) -> int:
        """Number of flights that ``with_holdout`` assigns to the holdout set."""
        return sum(
            math.ceil(class_size / HOLDOUT_MODULUS)
            for class_size in (self.n_on_time, self.n_delayed)
        )

    def stored(self) -> Self:
        """Materialize the rows so that later learners and passes do not recompute the features."""
        return (
            self
            if self.is_stored
            else replace(self, rows=materialize(self.rows, "train"), is_stored=True)
        )

    def class_weights(self, total_per_class: float) -> np.ndarray:
        """Return the on-time and delayed sample weights that make each class sum to ``total_per_class``."""
        return total_per_class / np.array([self.n_on_time, self.n_delayed])

    def balanced(self) -> Self:
        """Add a ``weight`` column with mean 1 that gives both classes the same total weight."""
        class_size = when(col("y_true") == 1, self.n_delayed).otherwise(self.n_on_time)
        return replace(
            self, rows=self.rows.withColumn("weight", self.n_flights / 2 / class_size)
        )

    def with_holdout(self, seed: int) -> Self:
        """Flag a stratified 10% sample of flights as ``is_holdout``. Sampling reads only the ids and labels."""
        materialized = self.stored()
        return replace(
            materialized, rows=with_holdout(materialized.rows, "y_true", seed=seed)
        )

    def shards(self, flights_per_shard: int, sort_key: Column | str) -> DataFrame:
        """Repartition and sort the rows for iterative training, with one shard per task.

        Learners sample and average per shard, so the partitioning affects the model. It depends only on the rows and
        ``flights_per_shard``, not on the cluster or the storage layout of the input.
        """
        repartitioned = self.rows.repartition(
            math.ceil(self.n_flights / flights_per_shard), "flight_id"
        )
        return repartitioned.sortWithinPartitions(sort_key, "flight_id").drop(
            "flight_id"
        )


class Learner(Protocol):
    """Holds the hyperparameters for one type of classifier and fits it."""

    @property
    def max_iterations(self) -> int:
        """Maximum number of iterations, epochs or trees per fit."""

    def fit(self, train: TrainingSet) -> Classifier:
        """Fit a classifier with these hyperparameters on the full training set."""


@dataclass(frozen=True)
class MajorityClassLearner:
    """Baseline that always predicts the most frequent training class, or on time if there is a tie."""

    max_iterations = 0

    def fit(self, train: TrainingSet) -> ConstantClassifier:
        return ConstantClassifier(
            train.n_features, float(train.n_delayed > train.n_on_time)
        )
