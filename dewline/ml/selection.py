"""Hyperparameter selection and model interpretation."""

import math
from dataclasses import dataclass
from itertools import product
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from dewline.ml.metrics import log_loss, misclassified_share
from dewline.ml.models import ANOMALY_SPEC, HUMIDITY_SPEC, STATUS_SPEC, ModelSpec, score
from dewline.ml.online import log_odds
from dewline.ml.samples import fold_no, with_labels
from dewline.ml.training import compute_training_baseline
from dewline.operators.baseline import TemperatureBaseline
from dewline.runtime import map_concurrently, create_small_dataframe

# Hyperparameter grid. Ties are resolved in favour of the setting listed first.
CLASSIFIER_SETTINGS = {
    "trees=10": STATUS_SPEC.tuned(numTrees=10),
    "trees=20": STATUS_SPEC.tuned(numTrees=20),
    "penalty=0": ANOMALY_SPEC.tuned(regParam=0.0),
    "penalty=0.1": ANOMALY_SPEC.tuned(regParam=0.1),
}
BOOSTING_SETTINGS = {"rounds=10": 10, "rounds=20": 20}


def coefficients(samples: DataFrame) -> DataFrame:
    """Fit the anomaly model and return its coefficients, or no rows if either class is missing."""
    schema = "term string, coefficient double, log_loss double"
    labelled = with_labels(samples, TemperatureBaseline.of(samples))
    label = col(ANOMALY_SPEC.label)
    if not labelled.select(F.min(label) < F.max(label)).first()[0]:
        return create_small_dataframe(samples.sparkSession, [], schema)
    model = ANOMALY_SPEC.fit(labelled).stages[-1]
    weights = [model.intercept, *map(float, model.coefficients.toArray())]
    loss = labelled.select(avg(log_loss(label, log_odds(weights)))).first()[0]
    rows = [
        (term, weight, loss)
        for term, weight in zip(("intercept", *ANOMALY_SPEC.features), weights)
    ]
    return create_small_dataframe(samples.sparkSession, rows, schema)


def compute_boosting_curve(samples: DataFrame, is_holdout: Column) -> DataFrame:
    """Fit the humidity model once and return its train and test RMSE after each boosting round."""
    spark = samples.sparkSession
    train_df = samples.filter(~is_holdout)
    test_df = samples.filter(is_holdout)
    counts = compute_training_baseline(train_df).count, test_df.count()
    model = HUMIDITY_SPEC.fit(train_df)
    train_rmse, test_rmse = (_rmse_by_round(model, df) for df in (train_df, test_df))
    best_index = test_rmse.index(min(test_rmse)) if counts[1] else None
    rows = [
        (index + 1, *counts, train_error, test_error, index == best_index)
        for index, (train_error, test_error) in enumerate(zip(train_rmse, test_rmse))
    ]
    schema = (
        "round_no int, train_count bigint, test_count bigint, train_rmse double,"
        " test_rmse double, is_best boolean"
    )
    return create_small_dataframe(spark, rows, schema)


def _rmse_by_round(model: PipelineModel, df: DataFrame) -> list[float | None]:
    """Compute the RMSE after each boosting round in a single pass over ``df``."""
    *feature_stages, gbt_model = model.stages
    if df.isEmpty():
        return [None] * gbt_model.getNumTrees
    examples = PipelineModel(feature_stages).transform(HUMIDITY_SPEC.examples(df))
    return [
        math.sqrt(mse) for mse in gbt_model.evaluateEachIteration(examples, "squared")
    ]


@dataclass(frozen=True)
class _Fold:
    """A cross-validation split, labelled using only the training set's temperature baseline."""

    number: int
    training: DataFrame
    testing: DataFrame
    size: int

    @classmethod
    def of(cls, samples: DataFrame, num_folds: int, fold_index: int) -> "_Fold":
        is_test = fold_no(num_folds) == fold_index
        labelled = with_labels(
            samples, compute_training_baseline(samples.filter(~is_test))
        )
        test_df = labelled.filter(is_test)
        return cls(fold_index, labelled.filter(~is_test), test_df, test_df.count())

    def errors(self, model_name: str) -> dict[str, float | None]:
        """Return the test error per setting. Boosting settings reuse the fit with most rounds."""
        if model_name == HUMIDITY_SPEC.name:
            max_rounds_spec = HUMIDITY_SPEC.tuned(
                maxIter=max(BOOSTING_SETTINGS.values())
            )
            by_round = _rmse_by_round(max_rounds_spec.fit(self.training), self.testing)
            return {
                setting: by_round[rounds - 1]
                for setting, rounds in BOOSTING_SETTINGS.items()
            }
        return {
            setting: self._classifier_error(spec)
            for setting, spec in CLASSIFIER_SETTINGS.items()
            if spec.name == model_name
        }

    def _classifier_error(self, spec: ModelSpec) -> float | None:
        scored = score(self.testing, {spec.name: spec.fit(self.training)})
        error = misclassified_share(col(spec.label), col(f"{spec.name}_score"))
        return scored.select(error).first()[0]


def cross_validate(samples: DataFrame, num_folds: int) -> DataFrame:
    """Compute the test error per model, setting and fold, and flag each model's best setting."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds: {num_folds}")
    spark = samples.sparkSession
    model_names = (HUMIDITY_SPEC.name, STATUS_SPEC.name, ANOMALY_SPEC.name)
    folds = map_concurrently(
        spark, lambda i: _Fold.of(samples, num_folds, i), range(num_folds)
    )
    trials = list(product(model_names, folds))
    results = map_concurrently(spark, lambda trial: trial[1].errors(trial[0]), trials)

    rows = []
    for model_name in model_names:
        fold_errors = [
            (fold, errors)
            for (name, fold), errors in zip(trials, results)
            if name == model_name
        ]
        settings = fold_errors[0][1]
        best_setting = min(
            settings,
            key=lambda s: fmean(errors[s] for fold, errors in fold_errors if fold.size),
        )
        rows += [
            (
                model_name,
                setting,
                fold.number,
                fold.size,
                errors[setting],
                setting == best_setting,
            )
            for setting in settings
            for fold, errors in fold_errors
        ]
    schema = (
        "model_name string, setting string, fold_no int, test_count bigint, test_error double,"
        " chosen boolean"
    )
    return create_small_dataframe(spark, rows, schema)
