"""Validation, labelling and splitting of training samples."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    pmod,
    struct,
    try_divide,
    when,
)

from dewline.functions.numbers import is_finite, deterministic_uniform
from dewline.operators.baseline import TemperatureBaseline
from dewline.operators.training_lines import FEATURE_COLUMNS

HOLDOUT_MODULUS = 5


def filter_valid_samples(samples: DataFrame) -> DataFrame:
    """Keep samples whose seven features are all finite and whose status flag is 0 or 1."""
    has_finite_features = reduce(and_, map(is_finite, FEATURE_COLUMNS))
    return samples.filter(has_finite_features & col("status_flag").isin(0, 1))


def with_labels(df: DataFrame, baseline: TemperatureBaseline) -> DataFrame:
    """Add ``is_temp_anomaly`` and its purely statistical variant ``is_anomaly``."""
    return df.withColumns(
        {"is_temp_anomaly": baseline.is_anomaly(), "is_anomaly": baseline.is_outlier()}
    )


def fold_no(num_folds: int) -> Column:
    """Assign samples to folds round-robin by ``sample_id``."""
    return pmod("sample_id", lit(num_folds))


def is_holdout_sample() -> Column:
    """Return whether a sample belongs to the holdout set."""
    return fold_no(HOLDOUT_MODULUS) == 0


def split_name(test_share: float, seed: int) -> Column:
    """Split samples deterministically by ID into ``test`` (about ``test_share``) and ``train``."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1: {test_share}")
    return when(
        deterministic_uniform("sample_id", seed) < test_share, "test"
    ).otherwise("train")


def class_counts(labelled: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Compute the count and proportion of both classes of each label, including empty classes."""

    def summarize_class(label: str, value: int) -> Column:
        count = count_if(col(label) == value)
        other_count = count_if(col(label) != value)
        return struct(
            lit(label).alias("label_name"),
            lit(value).alias("label_value"),
            count.alias("sample_count"),
            try_divide(count, count + other_count).alias("sample_share"),
            ((count > 0) & (other_count > 0)).alias("trainable"),
        )

    class_stats = (
        summarize_class(label, value) for label in labels for value in (0, 1)
    )
    return labelled.select(inline(array(*class_stats)))
