"""Performance metrics for deployed models, computed from the predictions stored in the index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    lit,
    sqrt,
    struct,
    to_date,
    when,
)

from dewline.functions.numbers import binary_flag, finite_or_null, is_finite
from dewline.functions.thresholds import is_anomalous, predicted_class
from dewline.ml.metrics import compute_roc_auc, misclassified_share, rmse
from dewline.operators.baseline import TemperatureBaseline
from dewline.operators.documents import PREDICTION_COLUMNS, get_latest_predictions
from dewline.operators.frames import explode_variants
from dewline.runtime import materialize

CLASSIFIERS = ("status", "anomaly")
# Maps each confusion matrix cell to its (predicted, actual) classes.
CONFUSION_CELLS = {
    "true_positives": (1, 1),
    "false_positives": (1, 0),
    "true_negatives": (0, 0),
    "false_negatives": (0, 1),
}


def _ground_truth_columns(documents: DataFrame) -> dict[str, Column]:
    """Return the ground truth column for each model, with null for unknown labels."""
    return {
        "status": binary_flag("status_flag"),
        "anomaly": when(
            is_finite("temperature"), TemperatureBaseline.of(documents).is_anomaly()
        ),
        "humidity": finite_or_null("humidity"),
    }


def _deployed_prediction(model_name: str) -> Column:
    return finite_or_null(f"{model_name}_prediction")


def get_labelled_scores(documents: DataFrame) -> DataFrame:
    """Return non-null ``label`` and ``score`` pairs with their ``sensor_id`` and ``model_name``."""
    labels = _ground_truth_columns(documents)
    pairs = {
        name: {"label": labels[name], "score": _deployed_prediction(name)}
        for name in CLASSIFIERS
    }
    unpivoted = documents.select("sensor_id", explode_variants("model_name", pairs))
    return unpivoted.dropna(subset=["label", "score"])


def compute_confusion_matrix(documents: DataFrame) -> DataFrame:
    """Return one row of confusion counts and accuracy per classifier, even for empty input."""
    labels = _ground_truth_columns(documents)

    def build_metrics(name: str) -> dict[str, Column]:
        label = labels[name]
        prediction = predicted_class(_deployed_prediction(name))
        cells = {
            cell: count_if((prediction == predicted) & (label == actual))
            for cell, (predicted, actual) in CONFUSION_CELLS.items()
        }
        return {**cells, "accuracy": avg((prediction == label).cast("int"))}

    return documents.select(
        explode_variants(
            "model_name", {name: build_metrics(name) for name in CLASSIFIERS}
        )
    )


def compute_auc_by_sensor(documents: DataFrame) -> DataFrame:
    """Compute ROC AUC per classifier and sensor, along with the fleet-wide AUC."""
    scored = get_labelled_scores(documents)
    fleet_auc = compute_roc_auc(scored, ["model_name"])
    sensor_auc = compute_roc_auc(
        scored.dropna(subset="sensor_id"), ["model_name", "sensor_id"]
    )
    fleet_auc_lookup = fleet_auc.select("model_name", col("auc").alias("fleet_auc"))
    return sensor_auc.join(broadcast(fleet_auc_lookup), "model_name")


def compute_humidity_errors(documents: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and bias of humidity predictions per sensor, plus the fleet-wide RMSE."""
    error = _deployed_prediction("humidity") - finite_or_null("humidity")
    sensor_errors = materialize(
        documents.filter(error.isNotNull())
        .groupBy("sensor_id")
        .agg(
            count("*").alias("pair_count"),
            F.sum(error * error).alias("squares"),
            avg(F.abs(error)).alias("mae"),
            avg(error).alias("bias"),
        )
    )
    fleet_rmse = sensor_errors.select(
        sqrt(F.sum("squares") / F.sum("pair_count"))
    ).scalar()
    return sensor_errors.filter(col("sensor_id").isNotNull()).select(
        "sensor_id",
        "pair_count",
        sqrt(col("squares") / col("pair_count")).alias("rmse"),
        "mae",
        "bias",
        fleet_rmse.alias("fleet_rmse"),
    )


def compute_daily_metrics(documents: DataFrame) -> DataFrame:
    """Compute daily metrics for the deployed models, with the previous day's humidity RMSE."""
    status_correct = predicted_class(_deployed_prediction("status")) == binary_flag(
        "status_flag"
    )
    daily_metrics = materialize(
        documents.filter(col("event_time").isNotNull())
        .groupBy(to_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("document_count"),
            avg(status_correct.cast("int")).alias("status_accuracy"),
            avg(is_anomalous().cast("int")).alias("anomaly_rate"),
            rmse(finite_or_null("humidity"), _deployed_prediction("humidity")).alias(
                "humidity_rmse"
            ),
        )
    )
    previous_day_rmse = daily_metrics.select(
        date_add("event_date", 1).alias("event_date"),
        col("humidity_rmse").alias("previous_humidity_rmse"),
    )
    return daily_metrics.join(previous_day_rmse, "event_date", "left")


def compare_candidates(documents: DataFrame, candidate_outputs: DataFrame) -> DataFrame:
    """Compare candidate and deployed model errors on the documents that both have scored."""

    def build_metrics(name: str, label: Column) -> dict[str, Column]:
        deployed = _deployed_prediction(name)
        candidate = col(f"candidate.{name}_prediction")
        paired_label = when(deployed.isNotNull() & candidate.isNotNull(), label)
        error_metric = misclassified_share if name in CLASSIFIERS else rmse
        return {
            "pair_count": count(paired_label),
            "deployed_error": error_metric(paired_label, deployed),
            "candidate_error": error_metric(paired_label, candidate),
        }

    candidates = get_latest_predictions(candidate_outputs).select(
        "row_id", struct(*PREDICTION_COLUMNS).alias("candidate")
    )
    metrics = {
        name: build_metrics(name, label)
        for name, label in _ground_truth_columns(documents).items()
    }
    is_better = coalesce(col("candidate_error") < col("deployed_error"), lit(False))
    compared = documents.join(candidates, "row_id").select(
        explode_variants("model_name", metrics)
    )
    return compared.withColumn("candidate_better", is_better)
