"""Jobs that train, compare and apply the status, anomaly and humidity models."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from dewline.folders import resolve_output_dir
from dewline.functions.times import time_literal
from dewline.ml import selection, stand_ins
from dewline.ml.models import (
    ANOMALY_SPEC,
    COMPACT_MODELS,
    FULL_MODELS,
    HUMIDITY_SPEC,
    STATUS_SPEC,
    ModelSpec,
    load_models,
    score,
)
from dewline.ml.samples import is_holdout_sample, with_labels
from dewline.ml.training import train, train_and_evaluate
from dewline.operators.documents import PREDICTION_COLUMNS
from dewline.operators.readings import (
    MEASURED_COLUMNS,
    compute_non_null_features,
    placed_readings,
)
from dewline.operators.training_lines import (
    LINE_KEY,
    has_features,
    has_features_and_label,
    parse_lines,
)
from dewline.plans import SNAPSHOT_TIME
from dewline.plans.training.inputs import load_or_train_models, read_valid_samples
from dewline.runtime import cached, materialize
from dewline.sinks.reports import quarantine_rows
from dewline.sinks.tables import replace_daily_table
from dewline.sources.csv_files import read_training_lines
from dewline.sources.tables import read_table


def train_and_save_models(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save all three models, then reload them and score the training CSV.

    Lines are read from ``csv_path`` if given, otherwise from the ``training_lines`` table. Invalid
    lines are quarantined in ``bad_lines`` under the model directory.
    """
    resolved_model_dir = resolve_output_dir(spark, model_dir)
    parsed = parse_lines(read_training_lines(spark, data_dir, csv_path))
    invalid_line_text = when(~has_features_and_label(), col("line_text"))
    lines = materialize(parsed.withColumn("line_text", invalid_line_text))
    invalid_lines = lines.filter(~has_features_and_label()).select(
        *LINE_KEY, "verdict", "line_text"
    )
    quarantine_rows(invalid_lines, resolved_model_dir, "bad_lines")
    valid_lines = lines.filter(has_features_and_label())
    baseline = train(valid_lines, FULL_MODELS, resolved_model_dir).baseline
    return score(
        with_labels(valid_lines, baseline), load_models(spark, resolved_model_dir)
    ).select(
        *LINE_KEY,
        col("status_flag").cast("int"),
        "is_temp_anomaly",
        "humidity",
        *PREDICTION_COLUMNS,
    )


def train_compact_models(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Train, save and evaluate three compact models for devices that report no change rates.

    Every fifth sample is held out. Returns all valid samples with their labels and predictions.
    """
    samples = read_valid_samples(spark, data_dir)
    resolved_model_dir = resolve_output_dir(spark, model_dir)
    scored = train_and_evaluate(
        samples, is_holdout_sample(), COMPACT_MODELS, resolved_model_dir
    )
    label_columns = (spec.label for spec in COMPACT_MODELS)
    return scored.select("sample_id", "held_out", *label_columns, *PREDICTION_COLUMNS)


def retrain_from_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: datetime = SNAPSHOT_TIME - timedelta(days=1),
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save all three models on raw readings, and evaluate on a time-based holdout.

    Readings at or after ``test_from`` are excluded from training and returned with their
    predictions, which shows how the models perform on unseen days.
    """
    features = materialize(
        compute_non_null_features(read_table(spark, data_dir, "sensor_readings"))
    )
    is_holdout = col("event_time") >= time_literal(test_from)
    scored = train_and_evaluate(
        features, is_holdout, FULL_MODELS, resolve_output_dir(spark, model_dir)
    )
    label_columns = (spec.label for spec in FULL_MODELS)
    return scored.filter("held_out").select(
        "reading_id", "sensor_id", *label_columns, *PREDICTION_COLUMNS
    )


def status_model_holdout(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Train, save and evaluate the status random forest, holding out every fifth sample."""
    return _holdout(spark, data_dir, STATUS_SPEC, model_dir)


def anomaly_model_holdout(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Train, save and evaluate the anomaly classifier, which excludes the temperature feature."""
    return _holdout(spark, data_dir, ANOMALY_SPEC, model_dir)


def humidity_model_holdout(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Train, save and evaluate the humidity regressor, holding out every fifth sample."""
    return _holdout(spark, data_dir, HUMIDITY_SPEC, model_dir)


def anomaly_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the anomaly model on all samples and return its coefficients.

    Returns one row per feature and one for the intercept, in original feature units, with the log
    loss. The result is empty if the label has only one class.
    """
    with cached(read_valid_samples(spark, data_dir)) as samples:
        return selection.coefficients(samples)


def humidity_boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the humidity model's error after each boosting round to tune the round count.

    A single model is fitted and truncated at each round. ``is_best`` marks the lowest holdout error.
    """
    with cached(read_valid_samples(spark, data_dir)) as samples:
        return selection.compute_boosting_curve(samples, is_holdout_sample())


def cross_validate_model_settings(
    spark: SparkSession, data_dir: str, *, folds: int = 3
) -> DataFrame:
    """Select between two hyperparameter settings per model using cross-validation.

    Compares 10 vs. 20 trees, no penalty vs. a ridge penalty, and 10 vs. 20 boosting rounds. Returns
    one row per model, setting and fold; ``chosen`` marks the setting with the lower mean error.
    """
    with cached(read_valid_samples(spark, data_dir)) as samples:
        return selection.cross_validate(samples, folds)


def predict_status_from_saved_model(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score CSV rows with the saved status model, ignoring any existing labels.

    If ``model_dir`` is omitted, a model is first trained on the ``training_samples`` table.
    """
    models = load_or_train_models(spark, data_dir, model_dir, [STATUS_SPEC])
    lines = parse_lines(read_training_lines(spark, data_dir, csv_path)).filter(
        has_features()
    )
    return score(lines, models).select(
        *LINE_KEY,
        "temperature",
        col("status_score").alias("probability"),
        col("status_prediction").alias("prediction"),
    )


def backfill_reading_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score all historical readings with the saved models and write to ``scored_readings``.

    If ``model_dir`` is omitted, models are first trained on the ``training_samples`` table.
    """
    models = load_or_train_models(spark, data_dir, model_dir, FULL_MODELS)
    features = compute_non_null_features(read_table(spark, data_dir, "sensor_readings"))
    scored = score(features, models).select(
        "reading_id",
        "sensor_id",
        "event_time",
        *MEASURED_COLUMNS,
        "avg_temp_last_5min",
        "status_prediction",
        "anomaly_score",
        "humidity_prediction",
    )
    return replace_daily_table(
        scored, f"{resolve_output_dir(spark, output_dir)}/scored_readings"
    )


def rule_based_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score readings with fixed rules as a baseline for the trained models.

    Status and anomaly predictions use the labelling rules; humidity uses the per-sensor mean.
    """
    return stand_ins.add_rule_based_predictions(
        placed_readings(read_table(spark, data_dir, "sensor_readings"))
    )


def _holdout(
    spark: SparkSession, data_dir: str, spec: ModelSpec, model_dir: str | None
) -> DataFrame:
    samples = read_valid_samples(spark, data_dir)
    resolved_model_dir = resolve_output_dir(spark, model_dir)
    scored = train_and_evaluate(
        samples, is_holdout_sample(), [spec], resolved_model_dir
    )
    probability = (
        [col(f"{spec.name}_score").alias("probability")] if spec.classifies else []
    )
    prediction = col(f"{spec.name}_prediction").alias("prediction")
    return scored.select("sample_id", "held_out", spec.label, *probability, prediction)
