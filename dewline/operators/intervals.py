"""Means over many arbitrary time intervals, without a row-level range join.

Joining intervals to rows by sensor is quadratic for a sensor with many rows and many intervals.
Instead, rows are pre-aggregated into tiles (time buckets) of a few nested sizes. Each interval is
covered by the largest tiles that fit, with progressively smaller ones towards its boundaries, so
the work per interval is bounded by the ratios between tile sizes, regardless of its row count.
Small tiles are only computed at interval boundaries.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    try_divide,
    when,
)

from dewline.functions.numbers import ceil_to_multiple, floor_divide, floor_to_multiple
from dewline.functions.times import (
    ALL_TIME,
    DAY,
    HOUR,
    MILLISECOND,
    MINUTE,
    SECOND,
    epoch_micros,
)
from dewline.operators.frames import lookup_join, salted_join

# Pairs of (tile size, enclosing tile size), in microseconds.
TILE_SIZES = tuple(pairwise((1, MILLISECOND, SECOND, MINUTE, HOUR, DAY, ALL_TIME)))


def compute_interval_means(
    intervals: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    salt_by: str,
) -> DataFrame:
    """Average each of ``value_cols`` over the rows matching each interval's key and time range.

    ``intervals`` has ``keys`` and the epoch microseconds ``from_us`` (inclusive) and ``to_us``
    (exclusive); its other columns identify the interval and are returned. ``df`` has ``keys``,
    ``event_time`` and ``value_cols``. Intervals with no rows are omitted, and those with only null
    values have null means. Intervals that join to the same tiles are salted by ``salt_by``.
    """
    id_cols = [name for name in intervals.columns if name not in ("from_us", "to_us")]
    tiles = _aggregate_tiles(df, _get_boundary_hours(intervals, keys), keys, value_cols)
    means = (
        try_divide(F.sum(f"_sum_{name}"), F.sum(f"_count_{name}")).alias(name)
        for name in value_cols
    )
    return (
        salted_join(
            _split_into_tile_ranges(intervals),
            tiles,
            ["_outer", "_outer_size", *keys],
            salt_by,
        )
        .filter((col("_tile") >= col("_from")) & (col("_tile") < col("_to")))
        .groupBy(*id_cols)
        .agg(*means)
    )


def _explode_tile_sizes(df: DataFrame) -> DataFrame:
    sizes = (
        struct(*(lit(size).cast("bigint") for size in pair)) for pair in TILE_SIZES
    )
    return df.select("*", inline(array(*sizes)).alias("_size", "_outer_size"))


def _with_hour_and_minute_mask(df: DataFrame) -> DataFrame:
    """Add the epoch hour of ``_at`` and a bitmask encoding its minute within that hour."""
    minute = floor_divide(pmod("_at", lit(HOUR)), MINUTE).cast("int")
    minute_bit = call_function("shiftleft", lit(1).cast("bigint"), minute)
    return df.withColumns(
        {"_hour": floor_divide("_at", HOUR), "_minute_bit": minute_bit}
    )


def _get_boundary_hours(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hours split by an interval boundary, with a bitmask of the split minutes."""
    boundaries = intervals.select(
        *keys, explode(array("from_us", "to_us")).alias("_at")
    )
    boundary_bit = when(col("_at") % MINUTE != 0, col("_minute_bit")).otherwise(0)
    return (
        _with_hour_and_minute_mask(boundaries.filter(col("_at") % HOUR != 0))
        .groupBy("_hour", *keys)
        .agg(bit_or(boundary_bit).alias("_cut_minutes"))
    )


def _aggregate_tiles(
    df: DataFrame,
    boundary_hours: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute sums, counts and the enclosing tile's start for each tile an interval may need."""
    size = col("_size")
    boundary_mask = col("_cut_minutes")
    is_needed = (
        when(size >= HOUR, True)
        .when(size == MINUTE, boundary_mask.isNotNull())
        .otherwise(boundary_mask.bitwiseAND(col("_minute_bit")) != 0)
    )
    keyed_df = _with_hour_and_minute_mask(
        df.withColumn("_at", epoch_micros("event_time"))
    )
    joined_df = lookup_join(
        keyed_df, boundary_hours, ["_hour", *keys], salt_by="_at", how="left"
    )
    return (
        _explode_tile_sizes(joined_df)
        .filter(is_needed)
        .groupBy(
            *keys, "_outer_size", floor_to_multiple("_at", col("_size")).alias("_tile")
        )
        .agg(
            *(F.sum(name).alias(f"_sum_{name}") for name in value_cols),
            *(count(name).alias(f"_count_{name}") for name in value_cols),
        )
        .withColumn("_outer", floor_to_multiple("_tile", col("_outer_size")))
    )


def _split_into_tile_ranges(intervals: DataFrame) -> DataFrame:
    """Split each interval into ranges of same-size tiles, each within one enclosing tile."""
    size = col("_size")
    outer_size = col("_outer_size")
    aligned_bounds = {
        "_first": ceil_to_multiple("from_us", size),
        "_last": floor_to_multiple("to_us", size),
        "_outer_first": ceil_to_multiple("from_us", outer_size),
        "_outer_last": floor_to_multiple("to_us", outer_size),
    }
    head = (col("_first"), least("_outer_first", "_last"))
    tail = (greatest("_outer_first", "_outer_last"), col("_last"))
    ranges = (
        struct(start.alias("_from"), stop.alias("_to")) for start, stop in (head, tail)
    )
    return (
        _explode_tile_sizes(intervals)
        .withColumns(aligned_bounds)
        .select("*", inline(array(*ranges)))
        .filter(col("_from") < col("_to"))
        .withColumn("_outer", floor_to_multiple("_from", outer_size))
    )
