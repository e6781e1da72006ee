"""Gaps-and-islands detection of maximal runs of readings that match a pattern, such as overheating.

A run is summarised by its start, end, length and peak; a single reading is a run of length one.
Adjacent runs can be merged from these summaries alone, so runs found in separate time ranges can
be combined without rescanning their rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from dewline.functions.thresholds import CRITICAL_TEMPERATURE
from dewline.functions.times import MINUTE, epoch_micros
from dewline.operators.sequences import Sequences

# ``closed_at`` is the time of the reading after the run, or null if none has been seen.
RUN_SCHEMA = (
    "sensor_id string, first_reading_id bigint, started_at timestamp_ntz, start_value double,"
    " ended_at timestamp_ntz, end_value double, closed_at timestamp_ntz, reading_count bigint,"
    " peak double"
)
RUN_ORDER = ("started_at", "first_reading_id")


@dataclass(frozen=True)
class RunPattern:
    """Predicates that define a run.

    ``continues`` tests whether a run extends the previous one, which is passed as a struct.
    ``counts`` selects the runs that qualify as matches.
    """

    continues: Callable[[Column], Column]
    counts: Column


def overheating_pattern(threshold: float = CRITICAL_TEMPERATURE) -> RunPattern:
    """Match consecutive values above ``threshold``, regardless of the time gaps between them."""

    def continues(previous: Column) -> Column:
        return (previous["end_value"] > threshold) & (col("start_value") > threshold)

    return RunPattern(continues, counts=col("peak") > threshold)


def rising_pattern(min_readings: int = 5, max_gap_minutes: int = 5) -> RunPattern:
    """Match strictly increasing values at most ``max_gap_minutes`` apart."""

    def continues(previous: Column) -> Column:
        gap = epoch_micros("started_at") - epoch_micros(previous["ended_at"])
        is_increasing = col("start_value") > previous["end_value"]
        return is_increasing & (gap <= max_gap_minutes * MINUTE)

    return RunPattern(continues, counts=_has_min_readings(min_readings))


def constant_pattern(min_readings: int) -> RunPattern:
    """Match consecutive identical values."""

    def continues(previous: Column) -> Column:
        return col("start_value") == previous["end_value"]

    return RunPattern(continues, counts=_has_min_readings(min_readings))


def _has_min_readings(min_readings: int) -> Column:
    return col("peak").isNotNull() & (col("reading_count") >= min_readings)


def find_runs(
    readings: DataFrame, value_col: str, pattern: RunPattern, keys: Sequence[str]
) -> DataFrame:
    """Find qualifying runs of ``value_col``, plus each key's first and last, flagged ``at_edge``.

    Rows are deduplicated. Skewed keys are processed per slice, and only each slice's first and last
    run are sent to a single task for merging. There can be nearly one run per reading, so the task
    count scales with the input size. Deduplication and run detection share one shuffle.
    """
    run_starts = readings.select(
        *keys,
        col("reading_id").alias("first_reading_id"),
        col("event_time").alias("started_at"),
        col(value_col).alias("start_value"),
    )
    sequences = Sequences.of(run_starts, keys, RUN_ORDER, sized=True)
    at_edge = col("at_edge")
    sliced = sequences.sliced(run_starts).select(
        *sequences.groups, *RUN_ORDER, "start_value"
    )
    repartitioned = sliced.repartition(sequences.tasks, *sequences.groups)
    initial_runs = repartitioned.distinct().withColumns(
        {
            "ended_at": col("started_at"),
            "end_value": col("start_value"),
            "closed_at": lit(None).cast("timestamp_ntz"),
            "reading_count": lit(1),
            "peak": col("start_value"),
        }
    )
    should_keep = at_edge | pattern.counts
    runs = merge_adjacent_runs(initial_runs, pattern, sequences.groups).filter(
        should_keep
    )
    if sequences.cuts is None:
        return runs
    with_inner_key = runs.withColumn("_inner", when(~at_edge, col("first_reading_id")))
    return (
        merge_adjacent_runs(with_inner_key, pattern, [*keys, "_inner"])
        .withColumn("at_edge", at_edge & col("_inner").isNull())
        .filter(should_keep)
        .drop("_inner")
    )


def merge_adjacent_runs(
    runs: DataFrame, pattern: RunPattern, keys: Sequence[str]
) -> DataFrame:
    """Merge each key's adjacent runs where the pattern continues. A key must fit in one task.

    The first and last merged runs are flagged ``at_edge``. A closed run is never extended, so runs
    between two closed runs may be omitted from the input.
    """
    window = Window.partitionBy(*keys).orderBy(*RUN_ORDER)
    previous = col("previous")
    start_cols = (*RUN_ORDER, "start_value")
    end_cols = ("ended_at", "end_value", "closed_at")
    is_new_run = when(
        previous["closed_at"].isNull() & pattern.continues(previous), 0
    ).otherwise(1)
    window_cols = {
        "place": row_number().over(window),
        "previous": lag(struct(*end_cols)).over(window),
        "closed_at": coalesce("closed_at", lead("started_at").over(window)),
    }
    return (
        runs.withColumns(window_cols)
        .withColumn("run_no", F.sum(is_new_run).over(window))
        .groupBy(*keys, "run_no")
        .agg(
            *(min_by(name, "place").alias(name) for name in start_cols),
            *(max_by(name, "place").alias(name) for name in end_cols),
            F.sum("reading_count").alias("reading_count"),
            F.max("peak").alias("peak"),
        )
        .withColumn("at_edge", (col("run_no") == 1) | col("closed_at").isNull())
        .drop("run_no")
    )
