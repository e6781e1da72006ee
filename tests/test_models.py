"""Tests for model quality on holdout data and prediction consistency after save and load."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dewline.folders import resolve_read_path
from dewline.ml.models import (
    ANOMALY_SPEC,
    STATUS_SPEC,
    ModelUnavailableError,
    load_models,
    score,
)
from dewline.ml.online import OnlineLogistic
from dewline.ml.samples import with_labels
from dewline.ml.training import train
from dewline.operators.baseline import TemperatureBaseline
from dewline.operators.training_lines import FEATURE_COLUMNS
from dewline.plans.features.jobs import train_test_split
from dewline.plans.sql import render_sql
from dewline.plans.training import jobs
from dewline.plans.training.inputs import read_valid_samples
from tests.support import assert_same_rows, collect_column, run_sql, table, write_tables


def to_sorted_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(df.columns[0], ignore_index=True)


def read_report(spark, model_dir: Path | str, name: str) -> dict:
    return json.loads(
        spark.read.text(
            resolve_read_path(spark, f"{model_dir}/reports/{name}")
        ).first()[0]
    )


def rmse(y_true, y_pred) -> float:
    return float(np.sqrt(np.mean((y_true - y_pred) ** 2)))


def anomaly_labels(temperature: pd.Series, train_temperature: pd.Series) -> pd.Series:
    is_outlier = (
        temperature - train_temperature.mean()
    ).abs() > 2 * train_temperature.std()
    return ((temperature > 80) | is_outlier).astype(int)


def design_matrix(samples: pd.DataFrame) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(samples)), samples[list(ANOMALY_SPEC.features)]]
    )


def predict_probabilities(samples: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(design_matrix(samples) @ weights / 2)) / 2


def fit_logistic_weights(samples: pd.DataFrame) -> np.ndarray:
    """Fit reference logistic regression weights for the anomaly label using Newton's method."""
    features = design_matrix(samples)
    labels = anomaly_labels(samples.temperature, samples.temperature)
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = predict_probabilities(samples, weights)
        hessian = features.T @ (
            features * (probabilities * (1 - probabilities))[:, None]
        )
        weights += np.linalg.solve(hessian, features.T @ (labels - probabilities))
    return weights


def assert_beats_constant_baselines(scored_pdf: pd.DataFrame) -> None:
    baseline_accuracy = max(
        scored_pdf.status_flag.mean(), 1 - scored_pdf.status_flag.mean()
    )
    assert (
        scored_pdf.status_prediction == scored_pdf.status_flag
    ).mean() > baseline_accuracy
    assert rmse(
        scored_pdf.humidity, scored_pdf.humidity_prediction
    ) < scored_pdf.humidity.std(ddof=0)


def make_negative_samples(count: int = 30) -> list[dict]:
    """Build samples whose status and anomaly labels are all 0."""
    features = dict.fromkeys(FEATURE_COLUMNS, 1)
    return [
        {"sample_id": n, **features, "humidity": n, "status_flag": 0}
        for n in range(count)
    ]


@pytest.fixture(scope="module")
def samples(spark, fleet_data) -> pd.DataFrame:
    return to_sorted_pandas(read_valid_samples(spark, fleet_data))


def test_status_model_accuracy_is_close_to_threshold_rule(
    spark, fleet_data, samples, tmp_path
):
    scored_pdf = to_sorted_pandas(
        jobs.status_model_holdout(spark, fleet_data, model_dir=str(tmp_path))
    )
    assert scored_pdf.held_out.equals(samples.sample_id % 5 == 0)
    assert (scored_pdf.prediction == (scored_pdf.probability > 0.5)).all()
    test_pdf = scored_pdf[scored_pdf.held_out]
    accuracy = (test_pdf.prediction == test_pdf.status_flag).mean()
    is_rule_correct = (samples.temperature > 70) == samples.status_flag
    assert accuracy >= is_rule_correct[scored_pdf.held_out].mean() - 0.04

    positives, negatives = (
        test_pdf.probability[test_pdf.status_flag == label].values for label in (1, 0)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    expected_metrics = {
        "row_count": len(test_pdf),
        "status_accuracy": accuracy,
        "status_auc": auc,
    }
    assert read_report(spark, tmp_path, "held_out_quality") == pytest.approx(
        expected_metrics
    )


def test_anomaly_model_matches_reference_fit_on_train_split(spark, fleet_data, samples):
    scored_pdf = to_sorted_pandas(jobs.anomaly_model_holdout(spark, fleet_data))
    train_pdf = samples[~scored_pdf.held_out]
    labels = anomaly_labels(samples.temperature, train_pdf.temperature)
    expected = predict_probabilities(samples, fit_logistic_weights(train_pdf))
    assert (scored_pdf.is_temp_anomaly == labels).all()
    assert np.abs(scored_pdf.probability - expected).max() < 0.001


def test_humidity_model_beats_linear_baseline_and_matches_final_boosting_round(
    spark, fleet_data, samples
):
    scored_pdf = to_sorted_pandas(jobs.humidity_model_holdout(spark, fleet_data))
    train_pdf = samples[~scored_pdf.held_out]
    test_pdf = samples[scored_pdf.held_out]
    linear_fit = np.polyfit(train_pdf.temperature, train_pdf.humidity, 1)
    test_rmse = rmse(test_pdf.humidity, scored_pdf.prediction[scored_pdf.held_out])
    assert test_rmse <= rmse(
        test_pdf.humidity, np.polyval(linear_fit, test_pdf.temperature)
    )

    curve = to_sorted_pandas(jobs.humidity_boosting_curve(spark, fleet_data))
    assert list(curve.round_no) == list(range(1, 21))
    assert (curve.train_count[0], curve.test_count[0]) == (
        len(train_pdf),
        len(test_pdf),
    )
    assert curve.train_rmse.is_monotonic_decreasing
    assert curve.test_rmse.iloc[-1] == pytest.approx(test_rmse, rel=0.01)
    assert list(curve.index[curve.is_best]) == [curve.test_rmse.idxmin()]


def test_saved_humidity_model_is_unweighted_gbt(spark, fleet_data, tmp_path):
    scored_df = jobs.humidity_model_holdout(spark, fleet_data, model_dir=str(tmp_path))
    loaded_models = load_models(spark, str(tmp_path), ["humidity"])
    assembler, gbt = loaded_models["humidity"].stages
    assert isinstance(assembler, VectorAssembler) and isinstance(
        gbt, GBTRegressionModel
    )
    assert gbt.getNumTrees == 20 and not gbt.isSet(gbt.weightCol)
    rescored_pdf = to_sorted_pandas(
        score(read_valid_samples(spark, fleet_data), loaded_models)
    )
    assert rescored_pdf.humidity_prediction.equals(
        to_sorted_pandas(scored_df).prediction
    )


def test_coefficients_match_reference_fit(spark, fleet_data, samples):
    terms = to_sorted_pandas(
        jobs.anomaly_model_coefficients(spark, fleet_data)
    ).set_index("term")
    weights = terms.coefficient[["intercept", *ANOMALY_SPEC.features]].to_numpy()
    assert weights == pytest.approx(fit_logistic_weights(samples), abs=1e-3)
    labels = anomaly_labels(samples.temperature, samples.temperature)
    probabilities = predict_probabilities(samples, weights)
    loss = -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()
    assert list(terms.log_loss) == pytest.approx([loss] * 6)


def test_cross_validation_selects_best_hyperparameters_per_model(
    spark, fleet_data, samples
):
    trials = to_sorted_pandas(jobs.cross_validate_model_settings(spark, fleet_data))
    assert (
        len(trials.drop_duplicates(["model_name", "setting", "fold_no"]))
        == len(trials)
        == 18
    )
    for _, group in trials.groupby("model_name"):
        assert group.setting[group.chosen].nunique() == 1
        assert (
            group.test_error[group.chosen].mean()
            <= group.test_error[~group.chosen].mean()
        )

    for fold_no, fold_trials in trials.set_index("setting").groupby("fold_no"):
        in_fold = samples.sample_id % 3 == fold_no
        test_pdf = samples[in_fold]
        train_pdf = samples[~in_fold]
        predictions = (
            predict_probabilities(test_pdf, fit_logistic_weights(train_pdf)) > 0.5
        )
        is_misclassified = predictions != anomaly_labels(
            test_pdf.temperature, train_pdf.temperature
        )
        assert set(fold_trials.test_count) == {len(test_pdf)}
        assert fold_trials.test_error["penalty=0"] == pytest.approx(
            is_misclassified.mean(), abs=0.001
        )
        assert (
            fold_trials.test_error[["trees=10", "trees=20"]].max()
            < test_pdf.status_flag.mean()
        )
        assert fold_trials.test_error[
            ["rounds=10", "rounds=20"]
        ].max() < test_pdf.humidity.std(ddof=0)


def test_training_from_csv_uses_valid_lines_and_reports_invalid_lines(
    spark, fleet_data, tmp_path
):
    scored_df = jobs.train_and_save_models(spark, fleet_data, model_dir=str(tmp_path))
    assert_beats_constant_baselines(to_sorted_pandas(scored_df))
    query_prefix = f"SELECT file_name, line_no FROM ({render_sql('load_training_csv')}) WHERE verdict"
    invalid_df = spark.read.parquet(resolve_read_path(spark, f"{tmp_path}/bad_lines"))
    for df, condition in ((scored_df, "= 'ok'"), (invalid_df, "<> 'ok'")):
        expected = run_sql(f"{query_prefix} {condition}", fleet_data)
        assert_same_rows(df.select("file_name", "line_no"), expected)
    assert (
        sum(read_report(spark, tmp_path, "class_counts")["status_flag"].values())
        == scored_df.count()
    )

    models = {
        name: model.stages[-1]
        for name, model in load_models(spark, str(tmp_path)).items()
    }
    assert (models["status"].getNumTrees, models["status"].getMaxDepth()) == (10, 5)
    assert (models["anomaly"].getRegParam(), models["anomaly"].getMaxIter()) == (0, 100)
    assert (models["humidity"].getNumTrees, models["humidity"].getStepSize()) == (
        20,
        0.1,
    )


def test_compact_models_label_anomalies_by_z_score_only(spark, fleet_data, samples):
    scored_pdf = to_sorted_pandas(jobs.train_compact_models(spark, fleet_data))
    baseline = samples.temperature[~scored_pdf.held_out]
    assert (
        scored_pdf.is_anomaly
        == (abs(samples.temperature - baseline.mean()) > 2 * baseline.std())
    ).all()
    assert_beats_constant_baselines(scored_pdf[scored_pdf.held_out])


def test_retraining_evaluates_on_latest_readings(spark, fleet_data):
    scored_df = jobs.retrain_from_readings(spark, fleet_data)
    latest_readings_query = """
        SELECT DISTINCT reading_id FROM sensor_readings
        WHERE sensor_id IS NOT NULL AND isfinite(temperature) AND isfinite(humidity)
          AND event_time >= '2024-01-30'"""
    assert_same_rows(
        scored_df.select("reading_id"), run_sql(latest_readings_query, fleet_data)
    )
    scored_pdf = to_sorted_pandas(scored_df)
    assert (scored_pdf.status_prediction == scored_pdf.status_flag).mean() > 0.95
    assert_beats_constant_baselines(scored_pdf)


def test_backfill_scores_each_complete_reading_once(
    spark, fleet_data, model_dir, tmp_path
):
    for _ in range(2):
        scored_df = jobs.backfill_reading_scores(
            spark, fleet_data, model_dir=model_dir, output_dir=str(tmp_path)
        )
    scored_pdf = to_sorted_pandas(scored_df)
    assert (
        len(scored_pdf)
        == run_sql(render_sql("export_training_csv"), fleet_data).num_rows
    )
    assert scored_pdf.reading_id.is_unique and not scored_pdf.isna().any(axis=None)
    assert (scored_pdf.status_prediction == (scored_pdf.temperature > 70)).mean() >= 0.9
    assert_beats_constant_baselines(
        scored_pdf.assign(status_flag=scored_pdf.temperature > 70)
    )


def test_prediction_ignores_label_and_does_not_retrain(spark, model_dir, tmp_path):
    hot_features = "90,30,12,2,0,0,90"
    mild_features = " 50,60,12.5,2,0,0,50"
    lines = [
        f"{hot_features},0",
        f"{hot_features},",
        f"{mild_features},n/a",
        hot_features,
        "NaN,60,12,2,0,0,50,0",
    ]
    (tmp_path / "new.csv").write_text("\n".join(lines))
    scored_df = jobs.predict_status_from_saved_model(
        spark, "no tables", csv_path=str(tmp_path), model_dir=model_dir
    )
    assert collect_column(scored_df, "prediction", "line_no") == [1, 1, 0]


def test_missing_or_corrupt_model_raises_clear_error(spark, small_data, tmp_path):
    with pytest.raises(ModelUnavailableError, match="no status model"):
        jobs.predict_status_from_saved_model(spark, small_data, model_dir=str(tmp_path))
    (tmp_path / "status").mkdir()
    with pytest.raises(ModelUnavailableError, match="damaged"):
        jobs.predict_status_from_saved_model(spark, small_data, model_dir=str(tmp_path))


def test_save_replaces_previous_model_and_preserves_predictions(
    spark, small_data, tmp_path
):
    samples_df = read_valid_samples(spark, small_data)
    train(samples_df, [STATUS_SPEC.tuned(numTrees=2)], str(tmp_path))
    fitted_models = train(samples_df, [STATUS_SPEC], str(tmp_path)).models
    loaded_models = load_models(spark, str(tmp_path), ["status"])
    assert_same_rows(score(samples_df, loaded_models), score(samples_df, fitted_models))


def test_single_class_label_logs_warning(spark, tmp_path, caplog):
    samples_df = table(spark, "training_samples", make_negative_samples())
    models = train(samples_df, [STATUS_SPEC, ANOMALY_SPEC], f"{tmp_path}/models").models
    assert "is_temp_anomaly has only one class" in caplog.text
    predictions_df = (
        score(samples_df, models)
        .select("status_prediction", "anomaly_score")
        .distinct()
    )
    assert [tuple(row) for row in predictions_df.collect()] == [(0, 0)]
    data_dir = write_tables(tmp_path, training_samples=make_negative_samples())
    assert jobs.anomaly_model_coefficients(spark, data_dir).isEmpty()


def test_training_without_usable_rows_raises(spark, empty_data):
    with pytest.raises(ValueError, match="no usable rows"):
        jobs.status_model_holdout(spark, empty_data)


def test_online_learning_approximates_full_batch_fit(spark, fleet_data, samples):
    samples_df = read_valid_samples(spark, fleet_data)
    labelled_df = with_labels(samples_df, TemperatureBaseline.of(samples_df))
    model = OnlineLogistic.untrained()
    for batch_id in range(3):
        model = model.learn(labelled_df.where(col("sample_id") % 3 == batch_id))
    expected = predict_probabilities(samples, fit_logistic_weights(samples))
    assert (
        np.abs(predict_probabilities(samples, model.weights) - expected).mean() < 0.01
    )
    assert model.learn(labelled_df.limit(0)).weights == pytest.approx(model.weights)


def test_split_is_proportional_and_depends_only_on_id_and_seed(
    spark, fleet_data, tmp_path
):
    split_pdf = to_sorted_pandas(train_test_split(spark, fleet_data))
    for _, group in [
        ("all", split_pdf),
        *split_pdf.groupby(split_pdf.status_flag.astype(str)),
    ]:
        assert abs((group.split_name == "test").mean() - 0.2) <= 2 / np.sqrt(len(group))

    subset_pdf = split_pdf.iloc[::-7]
    subset_dir = write_tables(
        tmp_path, training_samples=[{"sample_id": n} for n in subset_pdf.sample_id]
    )
    assert list(
        to_sorted_pandas(train_test_split(spark, subset_dir)).split_name
    ) == list(subset_pdf.split_name[::-1])
    assert not to_sorted_pandas(train_test_split(spark, fleet_data, seed=1)).equals(
        split_pdf
    )
