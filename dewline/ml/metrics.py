"""Model evaluation metrics. ROC metrics expect a 0/1 ``label`` column and a ``score`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    sequence,
    size,
    sqrt,
    try_divide,
    when,
)

from dewline.functions.thresholds import predicted_class
from dewline.operators.frames import lookup_join
from dewline.operators.sequences import Sequences, sum_before
from dewline.runtime import materialize

CURVE_STEPS = 100
CURVE_RANK_ERROR = 0.0005


def rmse(truth: Column, prediction: Column) -> Column:
    """Aggregate the root mean squared error over rows where both values are non-null."""
    error = prediction - truth
    return sqrt(avg(error * error))


def misclassified_share(label: Column, score: Column) -> Column:
    """Aggregate the misclassification rate over rows where both values are non-null."""
    return avg((predicted_class(score) != label).cast("int"))


def log_loss(label: Column, log_odds: Column) -> Column:
    """Return the per-row negative log-likelihood, in a form that avoids overflow."""
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    return softplus - label * log_odds


def _count_classes_by_score(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count positives and negatives per key and score. This is the only pass over ``scored``."""
    label = col("label")
    counts = count_if(label == 1).alias("positives"), count_if(label == 0).alias(
        "negatives"
    )
    return materialize(scored.groupBy(*keys, "score").agg(*counts))


def _with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative counts of the distinct scores, positives and negatives above each score."""
    counts = counts.withColumn("falling", -col("score"))
    return Sequences.of(counts, keys, ["falling"]).scan(
        counts,
        scores_above=sum_before(lit(1)),
        positives_above=sum_before("positives"),
        negatives_above=sum_before("negatives"),
    )


def compute_roc_curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC curve per key: one point per distinct score, highest first."""
    counts = _count_classes_by_score(scored, keys)
    totals = counts.groupBy(*keys).agg(
        F.sum("positives").alias("all_positives"),
        F.sum("negatives").alias("all_negatives"),
    )
    true_positives = col("positives_above") + col("positives")
    false_positives = col("negatives_above") + col("negatives")
    return lookup_join(
        _with_cumulative_counts(counts, keys), totals, keys, salt_by="score"
    ).select(
        *keys,
        (col("scores_above") + 1).alias("point_no"),
        col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        try_divide(true_positives, "all_positives").alias("true_positive_rate"),
        try_divide(false_positives, "all_negatives").alias("false_positive_rate"),
    )


def compute_roc_auc(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ROC AUC per key as the fraction of correctly ranked positive-negative pairs.

    Ties count as half. Cumulative counts of the positives above each score avoid a cross join.
    """
    concordant = col("negatives") * (col("positives_above") + col("positives") / 2)
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return (
        _with_cumulative_counts(_count_classes_by_score(scored, keys), keys)
        .groupBy(*keys)
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            try_divide(F.sum(concordant), positives.cast("double") * negatives).alias(
                "auc"
            ),
        )
    )


def compute_calibration_curve(
    scored: DataFrame, keys: Sequence[str], bands: int
) -> DataFrame:
    """Compute mean score and positive rate per equal-width bin, clamping bins to [0, 1]."""
    if bands < 1:
        raise ValueError(f"bands must be positive: {bands}")
    band_index = floor(least(greatest(col("score") * bands, lit(0)), lit(bands - 1)))
    return scored.groupBy(*keys, (band_index / bands).alias("band_start")).agg(
        count("*").alias("document_count"),
        avg("score").alias("mean_score"),
        avg("label").alias("positive_share"),
    )


def compute_approx_roc_curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate the ROC curve with ``CURVE_STEPS + 1`` points for each key with both classes.

    To avoid a sort, a quantile sketch of the negatives gives the score threshold at each false
    positive rate. A second pass counts the positives above each threshold.
    """
    quantiles = [
        step / CURVE_STEPS + 2 * CURVE_RANK_ERROR for step in range(CURVE_STEPS)
    ]
    neg_score = -col("score")
    thresholds = (
        scored.filter(col("label") == 0)
        .groupBy(*keys)
        .agg(
            percentile_approx(neg_score, quantiles, round(1 / CURVE_RANK_ERROR)).alias(
                "bars"
            )
        )
    )
    first_point = size(F.filter("bars", lambda threshold: threshold <= neg_score))
    tp_count = F.sum(
        when(col("first_point") <= col("point_no"), col("count")).otherwise(0)
    )
    positives = scored.filter(col("label") == 1).groupBy(*keys, "score").count()
    return (
        lookup_join(positives, thresholds, keys, salt_by="score")
        .groupBy(*keys, first_point.alias("first_point"))
        .agg(F.sum("count").alias("count"))
        .withColumn("point_no", explode(sequence(lit(0), lit(CURVE_STEPS))))
        .groupBy(
            *keys,
            "point_no",
            (col("point_no") / CURVE_STEPS).alias("false_positive_rate"),
        )
        .agg((tp_count / F.sum("count")).alias("true_positive_rate"))
    )
