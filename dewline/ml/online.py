"""Online logistic regression for anomaly detection, updated one batch at a time.

Past rows are not retained. They are summarized by the weights and their precision matrix, the
Hessian of the loss at those weights. Each update minimizes the new batch's loss plus the
precision-weighted distance from the previous weights (a recursive Laplace approximation).
This needs no learning rate and stays close to a full refit on all rows seen so far.
Each iteration is one Spark pass over the batch that collects a few dozen sums.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from dewline.ml.models import ANOMALY_SPEC

MAX_ITERATIONS = 25
# Fitting stops when another step would reduce the total loss by less than this.
LOSS_TOLERANCE = 1e-3
# Weak L2 regularization keeps the weights finite for constant features or a single class.
INITIAL_PRECISION = 1e-6


def _features_with_intercept() -> list[Column]:
    return [lit(1.0), *(col(name).cast("double") for name in ANOMALY_SPEC.features)]


def log_odds(weights: Sequence[float]) -> Column:
    """Return the class 1 log-odds. ``weights`` holds the intercept, then the feature weights."""
    return sum(
        float(weight) * term
        for weight, term in zip(weights, _features_with_intercept(), strict=True)
    )


@dataclass(frozen=True)
class OnlineLogistic:
    """The intercept and feature weights of an online model, with their precision matrix."""

    weights: np.ndarray
    precision: np.ndarray

    @classmethod
    def untrained(cls) -> "OnlineLogistic":
        """Create an untrained model. Its first update gives the maximum-likelihood fit."""
        num_weights = len(ANOMALY_SPEC.features) + 1
        return cls(np.zeros(num_weights), INITIAL_PRECISION * np.eye(num_weights))

    def score(self) -> Column:
        """Return the probability that a row is anomalous."""
        return 1 / (1 + exp(-log_odds(self.weights)))

    def as_pipeline(self) -> PipelineModel:
        """Return an equivalent pipeline that can be saved and applied like any fitted model."""
        terms = zip(self.weights.tolist(), ("1", *ANOMALY_SPEC.features))
        logit = " + ".join(f"{weight!r}D * {name}" for weight, name in terms)
        probabilities = (
            f"1 / (1 + exp({logit})) AS normal, 1 / (1 + exp(-({logit}))) AS anomalous"
        )
        return PipelineModel(
            [
                SQLTransformer(statement=f"SELECT *, {probabilities} FROM __THIS__"),
                VectorAssembler(
                    inputCols=["normal", "anomalous"],
                    outputCol="probability",
                    handleInvalid="keep",
                ),
            ]
        )

    def learn(self, labelled: DataFrame, decay: float = 1.0) -> "OnlineLogistic":
        """Return the model updated on ``labelled`` using damped Newton steps.

        ``decay`` is the forgetting factor that weights earlier rows; values below 1 track drift.
        """
        prior = decay * self.precision + (1 - decay) * self.untrained().precision
        examples = labelled.select(
            col(ANOMALY_SPEC.label), array(*_features_with_intercept())
        ).toDF("label", "terms")
        best_model, best_loss = self, np.inf
        step = np.zeros_like(self.weights)
        for _ in range(MAX_ITERATIONS):
            weights = best_model.weights - step
            delta = weights - self.weights
            loss, gradient, hessian = _compute_loss_and_derivatives(examples, weights)
            loss += delta @ prior @ delta / 2
            if not loss < best_loss:
                step /= 2
                continue
            best_model = OnlineLogistic(weights, prior + hessian)
            best_loss = loss
            gradient += prior @ delta
            step = np.linalg.lstsq(best_model.precision, gradient)[0]
            if gradient @ step / 2 < LOSS_TOLERANCE:
                break
        return best_model


def _compute_loss_and_derivatives(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the total log loss, gradient and Hessian at ``weights``.

    Tasks use NumPy matrix products because column expressions would trigger code generation for
    every new set of weights.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch["label"].to_numpy()
            features = batch["terms"].flatten().to_numpy().reshape(-1, len(weights))
            logits = features @ weights
            softplus = np.logaddexp(0, logits)
            probability = np.exp(logits - softplus)
            gradient = features.T @ (probability - label)
            hessian = (features.T * probability * (1 - probability)) @ features
            sums = np.concatenate(
                [[np.sum(softplus - label * logits)], gradient, hessian.ravel()]
            )
            yield pa.record_batch({"place": np.arange(len(sums)), "amount": sums})

    partial_sums = examples.mapInArrow(
        compute_partial_sums, "place bigint, amount double"
    )
    num_weights = len(weights)
    totals = np.zeros(1 + num_weights + num_weights * num_weights)
    for index, total in partial_sums.groupBy("place").sum("amount").collect():
        totals[index] = total
    loss, gradient, hessian = np.split(totals, [1, 1 + num_weights])
    return float(loss[0]), gradient, hessian.reshape(num_weights, num_weights)
