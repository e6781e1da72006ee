"""Labelled data utilities for the classifiers: train/test split and size-limited sampling."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, length, xxhash64

from dewline.llm.tables import select_id_and_text, materialize
from dewline.runtime import create_small_dataframe

MAX_SAMPLE_CHARS = 32_000_000


class LabelledSample(NamedTuple):
    """Untruncated texts and their binary (0 or 1) labels."""

    texts: list[str]
    labels: np.ndarray


def held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the one-third test split, based only on a hash of its ID."""
    return crc32(col(id_col).cast("string")) % 3 == 1


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` (from ``label_col``) for documents in the training split.

    Values other than 0 and 1 are ignored. Conflicting labels for a document resolve to 1.
    """
    train_df = labels.filter(col(label_col).isin(0, 1) & ~held_out())
    return train_df.groupBy("doc_id").agg(F.max(label_col).alias("label"))


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int,
    max_chars: int = MAX_SAMPLE_CHARS,
) -> LabelledSample:
    """Collect a reproducible random sample of the ``docs`` labelled by ``get_training_labels``.

    The sample has at most ``max_per_class`` texts per label and ``max_chars`` characters in total.
    Texts are deduplicated and never truncated.
    """
    spark = docs.sparkSession
    hashed_df = labels.withColumn("draw", xxhash64("doc_id"))
    negative_df, positive_df = (
        hashed_df.filter(col("label") == label).orderBy("draw").limit(max_per_class)
        for label in (0, 1)
    )
    candidates_df = materialize(
        select_id_and_text(docs)
        .join(broadcast(negative_df.unionByName(positive_df)), "doc_id")
        .groupBy("text")
        .agg(F.min("draw").alias("draw"), F.max("label").alias("label"))
        .withColumn("n_chars", length("text"))
    )
    selected_keys, remaining_chars = [], max_chars
    for sample_key, n_chars in sorted(
        candidates_df.select("draw", "n_chars").collect()
    ):
        if n_chars <= remaining_chars:
            selected_keys.append((sample_key,))
            remaining_chars -= n_chars
    sample_df = candidates_df.join(
        broadcast(create_small_dataframe(spark, selected_keys, "draw bigint")), "draw"
    )
    rows = sorted(sample_df.select("draw", "text", "label").collect())
    return LabelledSample(
        [row.text for row in rows], np.array([row.label for row in rows], np.int64)
    )


def shuffle_training_indices(
    num_examples: int, steps: int, rng: np.random.Generator
) -> list[int]:
    """Return one example index per SGD step, reshuffling at each epoch."""
    epochs = range(0, steps, num_examples) if num_examples else ()
    return [idx for _ in epochs for idx in rng.permutation(num_examples).tolist()][
        :steps
    ]


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Compute the sigmoid, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)
