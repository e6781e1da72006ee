"""A convolutional text classifier over hashed word embeddings, implemented in NumPy.

Filters of several widths are convolved over the words, followed by max-over-time pooling (Kim,
"Convolutional Neural Networks for Sentence Classification", 2014). A single phrase can therefore
determine the label of a document of any length.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from dewline.llm.hashing import CodePointBuffer, batch_texts, mix_hashes
from dewline.llm.labelled import LabelledSample, probability, shuffle_training_indices
from dewline.llm.ragged import RaggedArray

KERNEL_WIDTHS = (1, 2, 3)
EMBEDDING_DIM = FILTERS_PER_WIDTH = 8
BUCKET_BITS = 19
STEM_LENGTHS = (3, 4, 5, 6)
PADDING_WORDS = max(KERNEL_WIDTHS) - 1
# Bucket reserved for the padding between texts. Its embedding is always zero.
PADDING_BUCKET = 2**BUCKET_BITS
WINDOW_WORDS = 2**13

EPOCHS = 3
MIN_STEPS = 3_000
LEARNING_RATE = 0.05
EMBEDDING_LEARNING_RATE = 0.03
# Standard errors a word's association with label 1 must exceed to affect its initial embedding.
WILSON_Z_SCORE = 3.0
# Buckets in at least this many documents are initialised with noise, so their phrases are learnable.
COMMON_MIN_COUNT = 20

# Letters, marks and digits. Code points past the punctuation blocks are all treated as letters.
IS_WORD_CHAR = np.array(
    [unicodedata.category(chr(code))[0] in "LMN" for code in range(0x3042)]
)
# Restricts each filter to its own kernel width within the widest window.
KERNEL_MASK = (
    np.arange(max(KERNEL_WIDTHS)).repeat(EMBEDDING_DIM)
    < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)


@dataclass(frozen=True)
class ConvolutionalModel:
    """A CNN with one embedding per bucket, one weight row per filter and a logistic output layer."""

    embeddings: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncating it."""
        pooled = np.vstack(
            [self._pooled(_hash_word_buckets(batch)) for batch in batch_texts(texts)]
        )
        return probability(
            (pooled.astype(np.float64) * self.output).sum(axis=1) + self.bias
        )

    def windows(self, buckets: np.ndarray) -> np.ndarray:
        """Return each word's embedding concatenated with those of the following words."""
        word_vectors = np.zeros(
            (len(buckets) + PADDING_WORDS, EMBEDDING_DIM), np.float32
        )
        summed = sum(self.embeddings.take(column, axis=0) for column in buckets.T)
        word_vectors[: len(buckets)] = _permute_by_word_hash(summed, buckets)
        return sliding_window_view(word_vectors.ravel(), KERNEL_MASK.shape[1])[
            ::EMBEDDING_DIM
        ].copy()

    def _pooled(self, doc_buckets: RaggedArray) -> np.ndarray:
        """Max-pool each filter's responses per text, processing the words in chunks."""
        pooled = np.zeros((len(doc_buckets.lengths), len(self.filters)), np.float32)
        doc_indices = doc_buckets.row_numbers()
        for start in range(0, len(doc_indices), WINDOW_WORDS):
            end = start + WINDOW_WORDS
            responses = (
                self.filters
                @ self.windows(doc_buckets.values[start : end + PADDING_WORDS]).T
            )
            doc_starts = np.flatnonzero(np.diff(doc_indices[start:end], prepend=-1))
            chunk_max = np.maximum.reduceat(
                responses[:, :WINDOW_WORDS], doc_starts, axis=1
            )
            rows = doc_indices[start + doc_starts]
            pooled[rows] = np.maximum(pooled[rows], chunk_max.T)
        return pooled


def fit_convolution(sample: LabelledSample, seed: int = 0) -> ConvolutionalModel:
    """Train the model with SGD on cross-entropy loss, one document per step.

    Max pooling propagates gradients to only a few words, so a randomly initialised network overfits
    before it finds the informative ones. One dimension of each bucket's embedding is therefore
    initialised with its association with label 1, and each width-1 filter is aligned with one
    dimension, so that evidence from different words adds up. An empty sample gives only low scores.
    """
    rng = np.random.default_rng(seed)
    doc_buckets = [
        buckets
        for batch in batch_texts(sample.texts)
        for buckets in _hash_word_buckets(batch).rows()
    ]
    filters = (rng.normal(0, 0.3, KERNEL_MASK.shape) * KERNEL_MASK).astype(np.float32)
    filters[:EMBEDDING_DIM, :EMBEDDING_DIM] += 2 * np.eye(EMBEDDING_DIM)
    output_weights = np.resize(np.float32([0.5, -0.5]), len(filters))
    output_weights[:EMBEDDING_DIM] = 1.5
    embeddings = _init_embeddings(doc_buckets, sample.labels, rng)
    model = ConvolutionalModel(
        embeddings, filters, output_weights, bias=np.float32([-3])
    )
    n_steps = max(MIN_STEPS, EPOCHS * len(doc_buckets))
    for step, doc_index in enumerate(
        shuffle_training_indices(len(doc_buckets), n_steps, rng)
    ):
        _sgd_step(
            model,
            doc_buckets[doc_index],
            int(sample.labels[doc_index]),
            1 - step / n_steps,
        )
    return model


def _sgd_step(
    model: ConvolutionalModel, buckets: np.ndarray, label: int, lr_scale: float
) -> None:
    windows = model.windows(buckets)
    responses = model.filters @ windows.T
    max_indices = responses.argmax(axis=1)
    activations = np.maximum(responses.max(axis=1), 0)
    error = lr_scale * (probability(activations @ model.output + model.bias) - label)
    response_grads = (error * model.output * (activations > 0))[:, None]

    max_buckets = np.vstack([buckets, buckets[:PADDING_WORDS]])[
        max_indices[:, None] + np.arange(PADDING_WORDS + 1)
    ]
    word_grads = _permute_by_word_hash(
        (response_grads * model.filters).reshape(-1, PADDING_WORDS + 1, EMBEDDING_DIM),
        max_buckets,
    )
    np.subtract.at(
        model.embeddings, max_buckets, EMBEDDING_LEARNING_RATE * word_grads[:, :, None]
    )
    model.embeddings[PADDING_BUCKET] = 0
    model.filters[:] -= (
        LEARNING_RATE * response_grads * windows[max_indices] * KERNEL_MASK
    )
    model.output[:] -= LEARNING_RATE * error * activations
    model.bias[:] -= LEARNING_RATE * error


def _init_embeddings(
    doc_buckets: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Initialise from the Wilson lower bound on each bucket's positive rate, above the base rate."""
    counts = np.zeros((2, PADDING_BUCKET + 1))
    for buckets, label in zip(doc_buckets, labels):
        counts[label, buckets] += 1
    positives, total = counts[1], counts.sum(axis=0)
    margin = WILSON_Z_SCORE * np.sqrt(
        positives * counts[0] / np.maximum(total, 1) + WILSON_Z_SCORE**2 / 4
    )
    lower_bound = (positives + WILSON_Z_SCORE**2 / 2 - margin) / (
        total + WILSON_Z_SCORE**2
    )
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    embeddings = np.zeros((PADDING_BUCKET + 1, EMBEDDING_DIM), np.float32)
    common_buckets = np.flatnonzero(total >= COMMON_MIN_COUNT)
    embeddings[common_buckets] = rng.normal(
        0, 0.03, (len(common_buckets), EMBEDDING_DIM)
    )
    embeddings[:, 0] += np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
    embeddings[PADDING_BUCKET] = 0
    return embeddings


def _permute_by_word_hash(vectors: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Permute each word's dimensions by its hash. The permutation is its own inverse.

    Words that share a stem then activate different filters, so their contributions add up after
    pooling, and several weakly predictive words outweigh a single one.
    """
    permutation = (buckets[..., :1] % EMBEDDING_DIM) ^ np.arange(EMBEDDING_DIM)
    return np.take_along_axis(vectors, permutation, axis=-1)


def _hash_word_buckets(texts: Sequence[str]) -> RaggedArray:
    """Hash each word to several buckets, whose embeddings are summed, and left-pad each text.

    Two buckets come from the whole word, so a collision in one does not conflate two words. The
    rest come from its stems, which lets the model generalise to unseen forms of a known word.
    """
    words, *stems = CodePointBuffer([text.lower() for text in texts]).words(
        IS_WORD_CHAR, *STEM_LENGTHS
    )
    hashes = [
        mix_hashes(feature.values + salt)
        for salt, feature in enumerate([words, words, *stems])
    ]
    buckets = np.full(
        (len(words.values) + PADDING_WORDS * len(texts), len(hashes)),
        PADDING_BUCKET,
        np.int32,
    )
    word_indices = np.arange(len(words.values)) + PADDING_WORDS * (
        words.row_numbers() + 1
    )
    for column, values in enumerate(hashes):
        buckets[word_indices, column] = values & (PADDING_BUCKET - 1)
    return RaggedArray(
        buckets, words.offsets + PADDING_WORDS * np.arange(len(words.offsets))
    )
