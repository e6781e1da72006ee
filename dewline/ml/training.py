"""Model training: label samples, check class balance, fit, save and evaluate on a holdout set."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count

from dewline.folders import get_shared_dir
from dewline.ml.metrics import compute_roc_auc, misclassified_share, rmse
from dewline.ml.models import Models, ModelSpec, save_model, score
from dewline.ml.samples import class_counts, with_labels
from dewline.operators.baseline import TemperatureBaseline
from dewline.operators.training_lines import SAMPLE_COLUMNS
from dewline.runtime import cached, run_concurrently
from dewline.sinks.reports import write_report

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """Fitted models and the baseline used to derive their anomaly labels."""

    models: Models
    baseline: TemperatureBaseline


def compute_training_baseline(df: DataFrame) -> TemperatureBaseline:
    """Compute the training set's temperature baseline. Raise ``ValueError`` if no row is usable."""
    get_shared_dir(df.sparkSession)
    baseline = TemperatureBaseline.of(df)
    if baseline.count == 0:
        raise ValueError("there are no usable rows to train on")
    return baseline


def train(df: DataFrame, specs: Sequence[ModelSpec], model_dir: str) -> TrainingResult:
    """Label ``df``, fit the models concurrently and save each to its own directory.

    A class count report is written alongside the models. A label with a single class logs a
    warning, because its model can only ever predict that class.
    """
    with cached(df.select(*SAMPLE_COLUMNS)) as samples:
        baseline = compute_training_baseline(samples)
        labelled = with_labels(samples, baseline)
        *models, _ = run_concurrently(
            df.sparkSession,
            *(partial(_fit_and_save, labelled, spec, model_dir) for spec in specs),
            partial(_report_class_counts, labelled, specs, model_dir),
        )
    return TrainingResult(
        {spec.name: model for spec, model in zip(specs, models)}, baseline
    )


def train_and_evaluate(
    df: DataFrame, is_holdout: Column, specs: Sequence[ModelSpec], model_dir: str
) -> DataFrame:
    """Train on the non-holdout rows, report holdout metrics and return all rows scored."""
    result = train(df.filter(~is_holdout), specs, model_dir)
    labelled = with_labels(df, result.baseline).withColumn("held_out", is_holdout)
    scored = score(labelled, result.models)
    with cached(scored.filter("held_out")) as holdout:
        write_report(
            df.sparkSession,
            model_dir,
            "held_out_quality",
            held_out_quality(holdout, specs),
        )
    return scored


def held_out_quality(
    scored: DataFrame, specs: Sequence[ModelSpec]
) -> dict[str, float | None]:
    """Compute accuracy and ROC AUC for each classifier, and RMSE for each regressor."""

    def build_metric(spec: ModelSpec) -> Column:
        label = col(spec.label)
        prediction = col(f"{spec.name}_prediction")
        if spec.classifies:
            return (1 - misclassified_share(label, prediction)).alias(
                f"{spec.name}_accuracy"
            )
        return rmse(label, prediction).alias(f"{spec.name}_rmse")

    def compute_auc(spec: ModelSpec) -> Row:
        scores = scored.select(spec.label, f"{spec.name}_score").toDF("label", "score")
        return (
            compute_roc_auc(scores, [])
            .select(col("auc").alias(f"{spec.name}_auc"))
            .first()
        )

    metrics = scored.select(count("*").alias("row_count"), *map(build_metric, specs))
    auc_tasks = (partial(compute_auc, spec) for spec in specs if spec.classifies)
    rows = run_concurrently(scored.sparkSession, metrics.first, *auc_tasks)
    return {name: value for row in rows for name, value in row.asDict().items()}


def _fit_and_save(
    labelled: DataFrame, spec: ModelSpec, model_dir: str
) -> PipelineModel:
    model = spec.fit(labelled)
    save_model(labelled.sparkSession, model, model_dir, spec.name)
    return model


def _report_class_counts(
    labelled: DataFrame, specs: Sequence[ModelSpec], model_dir: str
) -> None:
    counts: dict[str, dict[int, int]] = {
        spec.label: {} for spec in specs if spec.classifies
    }
    if not counts:
        return
    for row in class_counts(labelled, list(counts)).collect():
        counts[row.label_name][row.label_value] = row.sample_count
        if row.sample_count == 0:
            logger.warning(
                "label %s has only one class and cannot be learned", row.label_name
            )
    write_report(labelled.sparkSession, model_dir, "class_counts", counts)
