"""Shared inputs for the training and scoring jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dewline.folders import resolve_output_dir
from dewline.ml.models import Models, ModelSpec, load_models
from dewline.ml.samples import filter_valid_samples
from dewline.ml.training import train
from dewline.runtime import ensure_parallelism
from dewline.sources.tables import read_table


def read_valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the samples that are valid for training."""
    return ensure_parallelism(
        filter_valid_samples(read_table(spark, data_dir, "training_samples")),
        sort_by=["sample_id"],
    )


def load_or_train_models(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    specs: Sequence[ModelSpec],
) -> Models:
    """Load models from ``model_dir``, failing if absent. If it is None, train and save new ones."""
    resolved_model_dir = resolve_output_dir(spark, model_dir)
    if model_dir is None:
        train(read_valid_samples(spark, data_dir), specs, resolved_model_dir)
    return load_models(spark, resolved_model_dir, [spec.name for spec in specs])
