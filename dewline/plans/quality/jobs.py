"""Jobs that monitor the quality of deployed models and their input features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from dewline.ml import drift, metrics, monitoring
from dewline.ml.samples import filter_valid_samples
from dewline.operators.messages import decode, is_reading
from dewline.sources.tables import read_table


def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and accuracy of the status and anomaly classifiers.

    Ground truth is the device-reported flag for status and the labelling rule for anomalies.
    Documents without a label or a score are skipped.
    """
    return monitoring.compute_confusion_matrix(
        read_table(spark, data_dir, "index_docs")
    )


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC curves for both classifiers to support threshold selection.

    Each distinct score is a threshold and produces one point, so the result grows with the index.
    """
    scored = monitoring.get_labelled_scores(read_table(spark, data_dir, "index_docs"))
    return metrics.compute_roc_curve(scored, ["model_name"])


def approx_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate 101-point ROC curves that can be plotted at any index size.

    Points are at false positive rates 0, 0.01 and so on. Each model requires both classes.
    """
    scored = monitoring.get_labelled_scores(read_table(spark, data_dir, "index_docs"))
    return metrics.compute_approx_roc_curve(scored, ["model_name"])


def classifier_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC per sensor and fleet-wide to find where models underperform.

    Returns one row per classifier and sensor. AUC is null for sensors with only one class.
    """
    return monitoring.compute_auc_by_sensor(read_table(spark, data_dir, "index_docs"))


def humidity_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute humidity prediction error per sensor and fleet-wide.

    Returns the root mean squared error, mean absolute error and bias. A positive bias means the
    model overpredicts.
    """
    return monitoring.compute_humidity_errors(read_table(spark, data_dir, "index_docs"))


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily accuracy and error metrics to show when models need retraining.

    Returns one row per UTC day with status accuracy, the fraction of anomalous scores, and the
    humidity error for that day and the previous day.
    """
    return monitoring.compute_daily_metrics(read_table(spark, data_dir, "index_docs"))


def compare_candidate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate model with the deployed model on the same readings.

    Candidate predictions come from ``model_outputs``. The error metric is the misclassification
    rate for classifiers and RMSE for humidity.
    """
    return monitoring.compare_candidates(
        read_table(spark, data_dir, "index_docs"),
        read_table(spark, data_dir, "model_outputs"),
    )


def score_calibration(
    spark: SparkSession, data_dir: str, *, bands: int = 10
) -> DataFrame:
    """Check whether scores are calibrated probabilities, as alert thresholds assume.

    Returns one row per classifier and score bin with the mean score and observed positive rate.
    """
    scored = monitoring.get_labelled_scores(read_table(spark, data_dir, "index_docs"))
    return metrics.compute_calibration_curve(scored, ["model_name"], bands)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between training samples and live messages without using labels.

    Returns the population stability index per arrival date and feature, binned by training sample
    deciles. Missing values are excluded and reported separately in ``missing_share``.
    """
    messages = read_table(spark, data_dir, "sensor_messages").distinct()
    decoded = decode(messages).withColumn("arrival_date", to_date("broker_time"))
    samples = filter_valid_samples(read_table(spark, data_dir, "training_samples"))
    return drift.compute_daily_drift(samples, decoded.filter(is_reading()))
