"""Two character-level Markov chains that distinguish random strings from ordinary identifiers.

Each chain models the probability of a character given the previous one. A token's score is the
log-likelihood ratio of random to ordinary. Training and scoring use only built-in Spark SQL.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    get,
    instr,
    lit,
    log,
    posexplode,
    split,
    transform,
    when,
)

from dewline.functions.json_values import bind_once

# These characters map to states 1 and up. State 0 is the token start or an unknown character.
CHAR_CLASSES = (ascii_lowercase, ascii_uppercase, digits, "+/_-")
ALPHABET = "".join(CHAR_CLASSES)
NUM_STATES = len(ALPHABET) + 1
PSEUDO_COUNT = 0.01
# Interpolation weight for character-class transition probabilities, so that a bigram missing
# from the training data does not make an ordinary word look random.
CHAR_CLASS_WEIGHT = 0.3


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios per transition, indexed by ``prev_state * NUM_STATES + next_state``."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in nats. Positive means more likely random."""
        ratios = lit(np.round(self.log_ratios, 2))

        def score_transitions(chars: Column) -> Column:
            return transform(
                chars, lambda _, pos: ratios[_transition_index(chars, pos)]
            )

        return aggregate(
            bind_once(split(token, ""), score_transitions),
            lit(0.0),
            lambda acc, x: acc + x,
        )


def train_randomness_model(samples_df: DataFrame) -> RandomnessModel:
    """Fit both chains on the ``token`` and ``is_random`` columns, skipping rows with nulls.

    Rows are not deduplicated. If the input is empty, every token scores 0.
    """
    transition_idx = _transition_index(col("characters"), col("pos"))
    observed_df = (
        samples_df.filter("token != '' AND is_random IS NOT NULL")
        .select("is_random", split("token", "").alias("characters"))
        .select("*", posexplode("characters"))
        .select("is_random", transition_idx.alias("pair"), lit(1).alias("n"))
    )
    all_transitions_df = samples_df.sparkSession.range(
        NUM_STATES**2, numPartitions=1
    ).select(
        explode(lit([False, True])).alias("is_random"), col("id").alias("pair"), lit(0)
    )
    counts_df = (
        observed_df.union(all_transitions_df)
        .groupBy("is_random", "pair")
        .agg(F.sum("n").alias("n"))
    )

    class_sizes = [1, *map(len, CHAR_CLASSES)]
    state_to_class = lit(
        [class_idx for class_idx, size in enumerate(class_sizes) for _ in range(size)]
    )
    prev_state = (col("pair") / NUM_STATES).cast("int")
    next_state = (col("pair") % NUM_STATES).cast("int")
    smoothed_count = col("n") + PSEUDO_COUNT

    def sum_counts(*partition_cols: Column) -> Column:
        return F.sum(smoothed_count).over(
            Window.partitionBy("is_random", *partition_cols)
        )

    class_prob = sum_counts(
        state_to_class[prev_state], state_to_class[next_state]
    ) / sum_counts(state_to_class[prev_state])
    class_char_prob = class_prob / lit(class_sizes)[state_to_class[next_state]]
    log_prob = log(
        (1 - CHAR_CLASS_WEIGHT) * smoothed_count / sum_counts(prev_state)
        + CHAR_CLASS_WEIGHT * class_char_prob
    )
    signed_log_prob = when(col("is_random"), 1).otherwise(-1) * log_prob
    ratios_df = (
        counts_df.select("pair", signed_log_prob.alias("term"))
        .groupBy("pair")
        .agg(F.sum("term"))
    )
    return RandomnessModel(tuple(ratio for _, ratio in sorted(ratios_df.collect())))


def _transition_index(chars: Column, pos: Column) -> Column:
    prev_state, next_state = (
        instr(lit(ALPHABET), get(chars, idx)) for idx in (pos - 1, pos)
    )
    return coalesce(prev_state, lit(0)) * NUM_STATES + next_state
