"""Evaluation queries for the models in the score log."""

from pyspark.sql import DataFrame, SparkSession

from wheelsdown.evaluation import bootstrap, calibration, isotonic, ranking, thresholds
from wheelsdown.evaluation.comparison import compare_models, write_comparison
from wheelsdown.sources.tables import read_table
from wheelsdown.sources.workspace import checkpoint, new_temp_path


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_scores")


def _read_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_registry")


def model_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models on val and test at thresholds tuned on val, and write the comparison as a CSV file."""
    comparison = checkpoint(compare_models(_read_scores(spark, data_dir)))
    write_comparison(comparison, new_temp_path(spark, "comparison"))
    return comparison


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact AUC, average precision and Brier score for each model and split."""
    return ranking.ranking_metrics(_read_scores(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fast approximate AUC for each model and split, with guaranteed bounds at most 0.002 apart."""
    return ranking.approx_roc_auc(_read_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full ROC curve for each model and split."""
    return ranking.roc_curve(_read_scores(spark, data_dir))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full precision-recall curve for each model and split."""
    return ranking.precision_recall_curve(_read_scores(spark, data_dir))


def youden_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision threshold that maximizes Youden's J on the val split for each model."""
    return ranking.youden_threshold(_read_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each released model's confusion matrix on the test split."""
    return thresholds.confusion_matrix(
        _read_scores(spark, data_dir), _read_registry(spark, data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's test precision, recall and F1 at 91 thresholds."""
    return thresholds.threshold_sweep(_read_scores(spark, data_dir))


def operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thresholds that achieve the best F1, 80% recall and 70% precision on the test split."""
    return thresholds.operating_points(threshold_sweep(spark, data_dir))


def threshold_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the difference between each released threshold and the best-F1 threshold on the test split."""
    return thresholds.threshold_shift(
        threshold_sweep(spark, data_dir), _read_registry(spark, data_dir)
    )


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test score densities by true class, over the full range and near the threshold."""
    return thresholds.score_histograms(
        _read_scores(spark, data_dir), _read_registry(spark, data_dir)
    )


def uncertainty_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test flights scored near the threshold and measure class separation."""
    return thresholds.uncertainty_zone(
        _read_scores(spark, data_dir), _read_registry(spark, data_dir)
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and observed delay rates in 15 quantile bins of each model's test scores."""
    return calibration.calibration_curve(_read_scores(spark, data_dir))


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling on each model's val scores and report the test Brier score before and after calibration."""
    return calibration.platt_calibration(_read_scores(spark, data_dir))


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each model's test scores with an isotonic regression fitted on its val scores."""
    return isotonic.isotonic_calibration(_read_scores(spark, data_dir))


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 95% bootstrap confidence intervals for each released model's test AUC and F1."""
    return bootstrap.bootstrap_intervals(
        _read_scores(spark, data_dir), _read_registry(spark, data_dir)
    )


def paired_auc_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired bootstrap test of the difference in test AUC between the random forest and logistic regression."""
    return bootstrap.paired_auc_test(_read_scores(spark, data_dir))
