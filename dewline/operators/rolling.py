"""Rolling counts and means over a time window around each row, computed in linear time.

Spark recomputes a sliding ``rangeBetween`` frame for every row, which is quadratic in a sensor's
event rate. This module divides time into blocks of the window length. Each window is then a
suffix of one block plus a prefix of the next, and both are running sums. Nothing is subtracted,
so an extreme outlier cannot corrupt the means of windows that do not contain it.

``Sequences`` splits skewed keys into slices. Rows are replicated across slice boundaries to every
slice whose windows include them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    explode,
    get,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from dewline.functions.numbers import floor_divide, indicator
from dewline.functions.times import epoch_micros
from dewline.operators.frames import explode_variants
from dewline.operators.sequences import (
    LOWER_CUT,
    SLICE,
    UPPER_CUT,
    RunningAggregate,
    Sequences,
)

# Each row's contribution to the windows that contain it: row count, non-null count and sum.
PARTIAL_AGGREGATE_COLUMNS = ("_rows", "_values", "_total")
_BACKWARDS, _FORWARDS = -1, 1


@dataclass(frozen=True)
class Span:
    """Inclusive window bounds, as microsecond offsets from a row's ``event_time``."""

    first: int
    last: int

    @property
    def length(self) -> int:
        """Window length in microseconds."""
        return self.last - self.first


def with_rolling_stats(
    df: DataFrame,
    keys: Sequence[str],
    tiebreak: Sequence[str],
    value: str,
    spans: Mapping[str, Span],
    running: Mapping[str, RunningAggregate],
    drop_repeats: bool = False,
) -> DataFrame:
    """Add a struct of ``count`` (rows) and ``mean`` (non-null values) for each named span.

    All spans must have the same length. ``running`` adds running aggregates over the whole
    sequence, ordered by ``event_time`` and ``tiebreak``, in the same shuffle. If ``drop_repeats``
    is set, rows are deduplicated before aggregation.
    """
    length, *other_lengths = {span.length for span in spans.values()}
    if other_lengths or length <= 0:
        raise ValueError(f"spans must have one positive length: {dict(spans)}")
    with_epoch = df.withColumn("_at", epoch_micros("event_time"))
    sequences = plan_slices(with_epoch, keys, tiebreak, spans)
    input_df = with_epoch.distinct() if drop_repeats else with_epoch
    partial_exprs = (lit(1), indicator(col(value).isNotNull()), col(value))

    partials = with_slice_context(
        input_df.withColumns(dict(zip(PARTIAL_AGGREGATE_COLUMNS, partial_exprs))),
        sequences,
        spans,
    )
    partials = partials.repartition(*sequences.groups)
    partials = _sum_within_blocks(
        partials, sequences.groups, spans, _BACKWARDS, "_earlier"
    )
    partials = _sum_within_blocks(
        partials, sequences.groups, spans, _FORWARDS, "_later"
    )
    with_stats = partials.filter("_is_own").withColumns(
        {name: _span_stats(name) for name in spans}
    )

    # Duplicates affect only sums, so first/last aggregates can skip the cost of deduplication.
    source = input_df if any(agg.summed for agg in running.values()) else with_epoch
    return sequences.scan(with_stats, source=source, **running).select(
        *df.columns, *running, *spans
    )


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    tiebreak: Sequence[str],
    spans: Mapping[str, Span],
) -> Sequences:
    """Choose slice boundaries on ``_at`` (epoch microseconds) that balance rows and replicas.

    Each row is sampled either at its own timestamp or at one where it enters or leaves a span.
    """
    offsets = sorted({0}.union(*((span.first, span.last) for span in spans.values())))
    row_offset = get(lit(offsets), pmod(F.hash(*tiebreak), lit(len(offsets))))
    return Sequences.of(
        df.withColumn("_at", col("_at") - row_offset), keys, ["_at", *tiebreak]
    )


def with_slice_context(
    df: DataFrame, sequences: Sequences, spans: Mapping[str, Span]
) -> DataFrame:
    """Assign each row to its slice, flagged ``_is_own``, and add context rows for other slices.

    If every slice is longer than the largest span offset, rows near a boundary are simply
    replicated to the adjacent slice.
    """
    sliced = sequences.sliced(df)
    if sequences.cuts is None:
        return sliced.withColumn("_is_own", lit(True))
    lookahead = max(span.last for span in spans.values())
    lookback = -min(span.first for span in spans.values())
    needed_by_prev = col(LOWER_CUT)["_at"] >= col("_at") - lookahead
    needed_by_next = col(UPPER_CUT)["_at"] <= col("_at") + lookback
    if sequences.has_cuts_within("_at", max(lookahead, lookback)):
        context = _build_multi_slice_context(
            sliced.filter(needed_by_prev | needed_by_next), sequences, spans
        )
        return _replicate_to_slices(sliced, array(SLICE)).unionByName(
            context, allowMissingColumns=True
        )
    slice_id = col(SLICE)
    return _replicate_to_slices(
        sliced,
        sequence(
            slice_id - indicator(needed_by_prev), slice_id + indicator(needed_by_next)
        ),
    )


def _build_multi_slice_context(
    sliced: DataFrame, sequences: Sequences, spans: Mapping[str, Span]
) -> DataFrame:
    """Build context rows for spans that cover multiple slices.

    Rows are pre-aggregated by timestamp and replicated to the first and last slice that need them.
    Every window in the slices between includes those rows, so per-slice totals are enough there.
    """
    bound_times = {}
    for name, span in spans.items():
        bound_times[f"_{name}_from"] = {"_until": col("_at") - span.last - 1}
        bound_times[f"_{name}_to"] = {"_until": col("_at") - span.first}
    bound_cols = list(bound_times)
    slice_keys = (*sequences.keys, SLICE)
    sums = [F.sum(name).alias(name) for name in PARTIAL_AGGREGATE_COLUMNS]
    timestamp_totals = sliced.groupBy(*slice_keys, "_at").agg(*sums)
    exploded_bounds = timestamp_totals.select(
        "*", explode_variants("_end", bound_times)
    )
    with_bounds = (
        sequences.count_cuts(
            exploded_bounds, "_found", lambda cut: cut["_at"] <= col("_until")
        )
        .groupBy(*slice_keys, "_at")
        .agg(
            *(F.max(name).alias(name) for name in PARTIAL_AGGREGATE_COLUMNS),
            *(
                F.max(when(col("_end") == bound, col("_found"))).alias(bound)
                for bound in bound_cols
            ),
        )
    )
    slice_totals = with_bounds.groupBy(*slice_keys, *bound_cols).agg(
        F.min("_at").alias("_at"), *sums
    )
    source_and_bound_slices = array(SLICE, *bound_cols)
    target_slices = concat(
        *(sequence(f"_{name}_from", f"_{name}_to") for name in spans)
    )
    return _replicate_to_slices(
        with_bounds, array_except(source_and_bound_slices, array(SLICE))
    ).unionByName(
        _replicate_to_slices(
            slice_totals, array_except(target_slices, source_and_bound_slices)
        )
    )


def _replicate_to_slices(df: DataFrame, slices: Column) -> DataFrame:
    target = col("_target")
    replicas = df.withColumn("_target", explode(slices))
    return replicas.withColumns({"_is_own": target == col(SLICE), SLICE: target})


def _sum_within_blocks(
    df: DataFrame,
    partition_cols: Sequence[str],
    spans: Mapping[str, Span],
    direction: int,
    output_col: str,
) -> DataFrame:
    """Add each span's partial aggregates over the last block it overlaps in ``direction``."""
    length = max(span.length for span in spans.values())

    def block_id(offset: int) -> Column:
        return direction * floor_divide(col("_at") + offset, length)

    def partial_sums(span: Span) -> Column:
        end = span.last if direction == _FORWARDS else span.first
        sums = col("_so_far")
        if end != 0:
            slice_window = Window.partitionBy(*partition_cols).orderBy("_along")
            prefix_window = slice_window.rangeBetween(
                Window.unboundedPreceding, direction * end
            )
            sums = F.last(sums).over(prefix_window)
        return when(sums["_block"] == block_id(end), sums)

    block_window = Window.partitionBy(*partition_cols, "_block").orderBy("_along")
    running_sums = struct(
        "_block",
        *(
            F.sum(name).over(block_window).alias(name)
            for name in PARTIAL_AGGREGATE_COLUMNS
        ),
    )
    return (
        df.withColumns({"_along": direction * col("_at"), "_block": block_id(0)})
        .withColumn("_so_far", running_sums)
        .withColumn(
            output_col,
            struct(*(partial_sums(span).alias(name) for name, span in spans.items())),
        )
    )


def _span_stats(span_name: str) -> Column:
    earlier = col("_earlier")[span_name]
    later = col("_later")[span_name]
    row_count, value_count, total = (
        zeroifnull(earlier[name]) + zeroifnull(later[name])
        for name in PARTIAL_AGGREGATE_COLUMNS
    )
    return struct(
        row_count.alias("count"), try_divide(total, value_count).alias("mean")
    )
