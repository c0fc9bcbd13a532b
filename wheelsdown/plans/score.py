"""Batch inference on scheduled flights using saved preprocessors and models. Does not read the training data."""

from pyspark.sql import DataFrame

from wheelsdown.features.preprocessor import REQUIRED_COLUMNS, Preprocessor
from wheelsdown.models.bundle import ModelBundle
from wheelsdown.operators.cleaning import clean_schedule
from wheelsdown.schema import require_columns
from wheelsdown.sources.tables import write_table


def _select_valid_schedule(schedule_df: DataFrame) -> DataFrame:
    require_columns(schedule_df, ("schedule_id", *REQUIRED_COLUMNS))
    return clean_schedule(schedule_df.select("schedule_id", *REQUIRED_COLUMNS))


def vectorise_schedule(schedule_df: DataFrame, preprocessor_dir: str) -> DataFrame:
    """Return the full ``features`` array for each valid scheduled flight. Missing inputs remain null."""
    valid_df = _select_valid_schedule(schedule_df)
    preprocessor = Preprocessor.load(schedule_df.sparkSession, preprocessor_dir)
    transformed_df = preprocessor.transform(valid_df, ["schedule_id"])
    return transformed_df.select(
        "schedule_id", preprocessor.feature_array().alias("features")
    )


def score_schedule(
    schedule_df: DataFrame, bundle_dir: str, output_dir: str
) -> DataFrame:
    """Score each valid scheduled flight with a saved model bundle, then write and return ``scheduled_scores``."""
    valid_df = _select_valid_schedule(schedule_df)
    bundle = ModelBundle.load(schedule_df.sparkSession, bundle_dir)
    return write_table(
        bundle.predict(valid_df, ["schedule_id"]), f"{output_dir}/scheduled_scores"
    )
