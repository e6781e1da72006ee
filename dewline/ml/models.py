"""Specs, fitting, persistence and scoring for the status, anomaly and humidity models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    Classifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dewline.folders import new_version, path_exists, resolve_read_path
from dewline.functions.thresholds import predicted_class
from dewline.operators.documents import MODEL_NAMES
from dewline.operators.training_lines import CALENDAR_COLUMNS, FEATURE_COLUMNS
from dewline.runtime import map_concurrently

SEED = 42
# Declares both classes, so a random forest outputs two probabilities even if only one class occurs.
# Do not set it for logistic regression, which would then treat any constant label as class 1.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Boosting scans all rows for each level of each tree. Node IDs are cached between passes, and
# checkpoints in the shared directory avoid restarting the fit when an executor is lost.
TREE_CHECKPOINT_PARAMS = {"cacheNodeIds": True, "checkpointInterval": 10}

type Models = Mapping[str, PipelineModel]


class ModelUnavailableError(RuntimeError):
    """A saved model is missing or cannot be read."""


@dataclass(frozen=True)
class ModelSpec:
    """An estimator with its hyperparameters, feature columns and label column."""

    name: str
    label: str
    features: tuple[str, ...]
    learner: type[Estimator]
    settings: Mapping[str, object]

    @property
    def classifies(self) -> bool:
        """Whether the estimator is a classifier."""
        return issubclass(self.learner, Classifier)

    def tuned(self, **overrides: object) -> "ModelSpec":
        """Return a copy of this spec with the given hyperparameters overridden."""
        return replace(self, settings={**self.settings, **overrides})

    def examples(self, df: DataFrame) -> DataFrame:
        """Select the feature columns and the label in the format the estimator expects."""
        metadata = (
            BINARY_LABEL_METADATA if self.learner is RandomForestClassifier else {}
        )
        label = col(self.label).cast("double").alias("label", metadata=metadata)
        return df.select(*self.features, label)

    def fit(self, df: DataFrame) -> PipelineModel:
        """Fit a pipeline that records its own input columns. ``df`` must not contain nulls."""
        assembler = VectorAssembler(inputCols=list(self.features), outputCol="features")
        return Pipeline(stages=[assembler, self.learner(**self.settings)]).fit(
            self.examples(df)
        )


STATUS_SPEC = ModelSpec(
    name="status",
    label="status_flag",
    features=FEATURE_COLUMNS,
    learner=RandomForestClassifier,
    settings={"numTrees": 10, "maxDepth": 5, "seed": SEED},
)
ANOMALY_SPEC = ModelSpec(
    name="anomaly",
    label="is_temp_anomaly",
    features=("humidity", *CALENDAR_COLUMNS, "temp_change_rate", "avg_temp_last_5min"),
    learner=LogisticRegression,
    settings={"family": "binomial", "maxIter": 100, "regParam": 0.0, "tol": 1e-9},
)
HUMIDITY_SPEC = ModelSpec(
    name="humidity",
    label="humidity",
    features=(
        "temperature",
        *CALENDAR_COLUMNS,
        "humidity_change_rate",
        "avg_temp_last_5min",
    ),
    learner=GBTRegressor,
    settings={
        "maxIter": 20,
        "maxDepth": 5,
        "stepSize": 0.1,
        "seed": SEED,
        **TREE_CHECKPOINT_PARAMS,
    },
)
FULL_MODELS = (STATUS_SPEC, ANOMALY_SPEC, HUMIDITY_SPEC)

# For devices that send no change rates. The anomaly label is purely statistical here.
_BASIC_FEATURES = ("temperature", *CALENDAR_COLUMNS)
_AVERAGED_FEATURES = (*_BASIC_FEATURES, "avg_temp_last_5min")
COMPACT_MODELS = (
    replace(STATUS_SPEC.tuned(numTrees=20), features=(*_AVERAGED_FEATURES, "humidity")),
    replace(ANOMALY_SPEC, label="is_anomaly", features=_AVERAGED_FEATURES),
    replace(HUMIDITY_SPEC.tuned(maxIter=10), features=_BASIC_FEATURES),
)


def save_model(
    spark: SparkSession, model: PipelineModel, model_dir: str, name: str
) -> None:
    """Save a new version of ``<model_dir>/<name>``. Readers load the old one until it completes."""
    with new_version(spark, f"{model_dir}/{name}") as version_dir:
        model.write().session(spark).save(version_dir)


def load_models(
    spark: SparkSession, model_dir: str, names: Sequence[str] = MODEL_NAMES
) -> Models:
    """Load the named models, or raise ``ModelUnavailableError``."""

    def load_model(name: str) -> PipelineModel:
        path = resolve_read_path(spark, f"{model_dir}/{name}")
        if not path_exists(spark, path):
            raise ModelUnavailableError(
                f"no {name} model at {path}; run a training job first"
            )
        try:
            return PipelineModel.read().session(spark).load(path)
        except (Py4JJavaError, PySparkException, ValueError, TypeError) as error:
            raise ModelUnavailableError(
                f"the {name} model at {path} is damaged"
            ) from error

    return dict(zip(names, map_concurrently(spark, load_model, names)))


def score(df: DataFrame, models: Models) -> DataFrame:
    """Add ``<name>_prediction`` per model and ``<name>_score``, P(class 1), per classifier.

    The models are applied sequentially to the same DataFrame, so scoring needs no join or
    shuffle and supports both batch and streaming input.
    """
    for name, model in models.items():
        predictions = model.transform(df)
        output_columns = {f"{name}_prediction": col("prediction")}
        if "probability" in predictions.columns:
            probability = vector_to_array("probability")[1]
            output_columns = {
                f"{name}_prediction": predicted_class(probability).cast("double"),
                f"{name}_score": probability,
            }
        df = predictions.withColumns(output_columns).select(
            *df.columns, *output_columns
        )
    return df
