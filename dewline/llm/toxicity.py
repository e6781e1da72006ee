"""Toxicity scoring with a convolutional classifier and per-language thresholds.

Scores depend only on the text. The classifier is less confident in languages with few labelled
examples, so the rejection threshold is calibrated per language.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lead,
    least,
    lit,
    min_by,
    struct,
    try_divide,
)

from dewline.llm.convolution import ConvolutionalModel, fit_convolution
from dewline.llm.labelled import MAX_SAMPLE_CHARS, draw_sample
from dewline.llm.tables import sanitize_text
from dewline.operators.frames import lookup_join

TOXICITY_THRESHOLD = 0.7
MAX_PER_CLASS = 3_000
# Thresholds are integer percentages in this range.
LOWEST_PERCENT, HIGHEST_PERCENT = 30, 95
MIN_EXAMPLES_PER_CLASS = 10


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = MAX_PER_CLASS,
    max_chars: int = MAX_SAMPLE_CHARS,
) -> ConvolutionalModel:
    """Train on at most ``max_per_class`` documents per label and ``max_chars`` characters in total.

    ``labels`` comes from ``get_training_labels``; 1 is toxic. If empty, nothing scores as toxic.
    """
    return fit_convolution(draw_sample(docs, labels, max_per_class, max_chars))


def toxicity_score(model: ConvolutionalModel, text: Column | str = "text") -> Column:
    """Return the probability that the full text is toxic. Null is scored as an empty string."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()))

    return score(sanitize_text(text))


def calibrate_thresholds(
    scored: DataFrame, default: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Find the ``threshold`` that maximizes F1 per ``lang``, given ``score`` and ``label`` columns.

    Rows are not sampled. Ties go to the threshold nearest ``default``, then to the lower one.
    Null languages and those with fewer than ``MIN_EXAMPLES_PER_CLASS`` of either label are omitted.
    """
    percent = least(floor(col("score") * 100), lit(HIGHEST_PERCENT)).alias("percent")
    histogram = (
        scored.dropna(subset=["lang", "score"])
        .groupBy("lang", percent)
        .agg(F.sum("label").alias("toxic"), count("label").alias("n"))
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(desc("percent"))
    # All thresholds above the next lower score, up to this one, reject the same rows.
    lower_bound = greatest(lead("percent").over(desc_window) + 1, lit(LOWEST_PERCENT))
    default_percent = lit(round(100 * default))
    true_positives = F.sum("toxic").over(desc_window)
    predicted_positives = F.sum("n").over(desc_window)
    n_toxic = F.sum("toxic").over(lang_window)
    n_total = F.sum("n").over(lang_window)
    candidates = histogram.select(
        "lang",
        least("percent", greatest(lower_bound, default_percent)).alias("cut"),
        try_divide(2 * true_positives, predicted_positives + n_toxic).alias("f1"),
        least(n_toxic, n_total - n_toxic).alias("examples"),
    ).filter(
        (col("cut") >= LOWEST_PERCENT) & (col("examples") >= MIN_EXAMPLES_PER_CLASS)
    )
    best_percent = min_by(
        "cut", struct(-col("f1"), F.abs(col("cut") - default_percent), "cut")
    )
    return candidates.groupBy("lang").agg((best_percent / 100).alias("threshold"))


def fit_language_thresholds(
    docs: DataFrame, labels: DataFrame, model: ConvolutionalModel
) -> DataFrame:
    """Run ``calibrate_thresholds`` on all ``docs`` with a label from ``get_training_labels``."""
    texts = docs.select("doc_id", "lang", "text")
    labelled = lookup_join(texts, labels, ["doc_id"], salt_by="text")
    return calibrate_thresholds(
        labelled.select("lang", "label", toxicity_score(model).alias("score"))
    )


def classify_toxicity(
    docs: DataFrame,
    model: ConvolutionalModel,
    thresholds: DataFrame,
    default: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Return each row as a ``doc`` struct with its ``score``, ``threshold`` and ``rejected`` flag.

    Scores at or above the threshold are rejected. ``default`` applies when ``lang`` is null or has
    no threshold. All input rows are preserved, with their columns unchanged.
    """
    scored = docs.select(
        struct("*").alias("doc"), "lang", toxicity_score(model).alias("score")
    )
    threshold = coalesce("threshold", lit(default))
    return lookup_join(
        scored, thresholds, ["lang"], salt_by="doc.doc_id", how="left"
    ).select(
        "doc",
        "score",
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )


def filter_non_toxic(
    docs: DataFrame, model: ConvolutionalModel, thresholds: DataFrame
) -> DataFrame:
    """Return the rows that ``classify_toxicity`` does not reject, with all columns unchanged."""
    return (
        classify_toxicity(docs, model, thresholds)
        .filter(~col("rejected"))
        .select("doc.*")
    )
