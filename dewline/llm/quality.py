"""A fastText-style quality classifier using embeddings of hashed words and character n-grams.

A document is represented by the mean embedding of its words, word bigrams and character n-grams,
which is fed to a softmax layer (Joulin et al., "Bag of Tricks for Efficient Text Classification",
2016). Each feature type is averaged separately so that the more numerous n-grams do not outweigh
the words. Case and punctuation are preserved because they help identify low-quality text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from dewline.llm.hashing import (
    HASH_BASE_64,
    IS_NON_WHITESPACE,
    CodePointBuffer,
    batch_texts,
    mix_hashes,
)
from dewline.llm.labelled import (
    MAX_SAMPLE_CHARS,
    LabelledSample,
    draw_sample,
    probability,
    shuffle_training_indices,
)
from dewline.llm.ragged import RaggedArray
from dewline.llm.tables import sanitize_text

QUALITY_THRESHOLD = 0.5
MAX_PER_CLASS = 2_000
BUCKET_BITS = 19
EMBEDDING_DIM = 8
TRAINING_STEPS = 8_000
LEARNING_RATE = 0.1
# Mean pooling scales down each embedding's gradient, so embeddings need a much higher rate.
EMBEDDING_LEARNING_RATE = 5.0
# Number of zero vectors included in each mean, to reduce confidence on short texts.
PADDING_FEATURES = 16


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, and a softmax layer with one column per binary label."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = MAX_PER_CLASS,
    max_chars: int = MAX_SAMPLE_CHARS,
) -> QualityModel:
    """Train on at most ``max_per_class`` documents per label and ``max_chars`` characters in total.

    ``labels`` is the output of ``get_training_labels``, where 1 means high quality. If it is
    empty, every score is 0.5.
    """
    return fit_quality_model(draw_sample(docs, labels, max_per_class, max_chars))


def fit_quality_model(
    sample: LabelledSample, steps: int = TRAINING_STEPS, seed: int = 0
) -> QualityModel:
    """Minimize cross-entropy loss with stochastic gradient descent, one document per step."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**BUCKET_BITS, EMBEDDING_DIM), np.float32)
    output_weights = rng.normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, 2)).astype(
        np.float32
    )
    bias = np.zeros(2, np.float32)
    feature_bags = [_build_feature_bag(text) for text in sample.texts]
    for step, example_idx in enumerate(
        shuffle_training_indices(len(feature_bags), steps, rng)
    ):
        buckets, feature_weights = feature_bags[example_idx]
        feature_embeddings = embeddings.take(buckets, axis=0)
        doc_embedding = feature_weights @ feature_embeddings
        logits = doc_embedding @ output_weights + bias
        grad = np.exp(logits - np.logaddexp(*logits))
        grad[sample.labels[example_idx]] -= 1
        grad *= 1 - step / steps
        embeddings[buckets] = feature_embeddings - np.outer(
            feature_weights, EMBEDDING_LEARNING_RATE * output_weights @ grad
        )
        output_weights -= LEARNING_RATE * np.outer(doc_embedding, grad)
        bias -= LEARNING_RATE * grad
    return QualityModel(embeddings, output_weights, bias)


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the probability that the full text is high quality, independent of other rows.

    Null is scored as an empty string, and identical texts get identical scores.
    """
    # Both layers are linear, so executors only need one precomputed scalar per bucket.
    margins = model.vectors @ (model.output[:, 1] - model.output[:, 0])
    bias = float(model.bias[1] - model.bias[0])

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        log_odds = [
            _log_odds(batch, margins) for batch in batch_texts(texts.to_pylist())
        ]
        return pa.array(probability(bias + np.concatenate([[], *log_odds])))

    return score(sanitize_text(text))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return rows whose ``quality_score`` is at least ``threshold``, with all columns unchanged."""
    return docs.filter(quality_score(model) >= threshold)


def _log_odds(texts: Sequence[str], margins: np.ndarray) -> np.ndarray:
    return sum(
        RaggedArray(margins.take(features.values), features.offsets).sums()
        / (features.lengths + PADDING_FEATURES)
        for features in _hash_features(texts)
    )


def _build_feature_bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hash buckets and their mean-pooling weights."""
    feature_groups = [features.values for features in _hash_features([text])]
    weights = [
        np.full(len(features), 1 / (len(features) + PADDING_FEATURES))
        for features in feature_groups
    ]
    buckets, inverse_indices = np.unique(
        np.concatenate(feature_groups), return_inverse=True
    )
    return buckets, np.bincount(inverse_indices, np.concatenate(weights)).astype(
        np.float32
    )


def _hash_features(texts: Sequence[str]) -> list[RaggedArray]:
    """Return hash buckets per feature type. All repeated-word bigrams share one bucket."""
    code_points = CodePointBuffer(texts)
    (words,) = code_points.words(IS_NON_WHITESPACE)
    prev_hashes = np.roll(words.values, 1)
    prev_hashes[words.offsets[:-1][words.lengths > 0]] = 0
    bigrams = np.where(
        prev_hashes == words.values,
        0,
        mix_hashes(prev_hashes * HASH_BASE_64 + words.values),
    )
    word_features = (
        RaggedArray((hashes >> 32).astype(np.uint32), words.offsets)
        for hashes in (words.values, bigrams)
    )
    feature_groups = (*word_features, *code_points.grams())
    return [
        RaggedArray(hashes >> (32 - BUCKET_BITS), offsets)
        for hashes, offsets in feature_groups
    ]
