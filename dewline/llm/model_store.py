"""Model persistence, so that a trained classifier can be reused across document batches."""

import io
from collections.abc import Callable
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from dewline.folders import get_latest_version_path
from dewline.runtime import create_small_dataframe
from dewline.sinks.tables import replace_table


def load_or_train_model[Model](
    spark: SparkSession,
    path: str | None,
    model_cls: type[Model],
    train_fn: Callable[[], Model],
) -> Model:
    """Load the model at ``path`` if it exists. Otherwise train one, and save it if ``path`` is set.

    The model must be a dataclass of NumPy arrays.
    """
    if path and (version_path := get_latest_version_path(spark, path)):
        return model_cls(
            **np.load(io.BytesIO(spark.read.parquet(version_path).first().arrays))
        )
    model = train_fn()
    if path:
        archive = io.BytesIO()
        np.savez_compressed(archive, **asdict(model))
        replace_table(
            create_small_dataframe(spark, [(archive.getvalue(),)], "arrays binary"),
            path,
        )
    return model
