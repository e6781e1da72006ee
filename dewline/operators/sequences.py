"""Skew-tolerant running aggregates over ordered sequences of any length.

``Window.partitionBy("sensor_id")`` sends all of a sensor's rows to one task, which fails when the
data is heavily skewed. This module splits oversized sequences into slices at sampled boundaries
(cuts). Each slice is scanned with a regular window, and a one-row summary per slice carries the
result across boundaries. Boundaries may fall anywhere, even between rows with the same timestamp.
They only affect how work is distributed, never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    inline,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from dewline.functions.numbers import as_column
from dewline.runtime import get_shuffle_partitions, compute_task_count

SLICE = "_slice"
LOWER_CUT = "_lower_cut"
UPPER_CUT = "_upper_cut"

MIN_SLICE_ROWS_SETTING = "spark.dewline.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
SLICES_PER_PARTITION = 8
SAMPLES_PER_SLICE = 32
# Limits the boundaries collected to the driver and the broadcast summaries (two rows per boundary).
MAX_CUTS = 65_536


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over all preceding or all following rows, excluding the current row."""

    value: Column
    summed: bool
    looks_ahead: bool

    def over(self, partition_cols: Sequence[str], order_cols: Sequence[str]) -> Column:
        """Evaluate the aggregate within one window partition."""
        # Spark recomputes an unbounded following frame for every row, so look ahead by using an
        # unbounded preceding frame in reverse order.
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*partition_cols).orderBy(
            *map(direction, order_cols)
        )
        agg = F.sum(self.value) if self.summed else last(self.value, ignorenulls=True)
        return agg.over(window.rowsBetween(Window.unboundedPreceding, -1))

    def summary(self, order_cols: Sequence[str]) -> Column:
        """Return the per-slice aggregate to carry over to subsequent slices in scan order."""
        if self.summed:
            return F.sum(self.value)
        agg_func = min_by if self.looks_ahead else max_by
        return agg_func(self.value, when(self.value.isNotNull(), struct(*order_cols)))

    def combine(self, slice_result: Column, carry: Column) -> Column:
        """Combine the result within a slice with the value carried over from other slices."""
        if self.summed:
            return coalesce(slice_result, lit(0)) + coalesce(carry, lit(0))
        return coalesce(slice_result, carry)


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum over all preceding rows; 0 if there are none."""
    return RunningAggregate(as_column(value), summed=True, looks_ahead=False)


def sum_after(value: Column | str) -> RunningAggregate:
    """Sum over all following rows; 0 if there are none."""
    return RunningAggregate(as_column(value), summed=True, looks_ahead=True)


def last_before(value: Column | str) -> RunningAggregate:
    """Take the last preceding non-null value. Wrap values in a struct to get the previous row's."""
    return RunningAggregate(as_column(value), summed=False, looks_ahead=False)


def first_after(value: Column | str) -> RunningAggregate:
    """Take the first following non-null value."""
    return RunningAggregate(as_column(value), summed=False, looks_ahead=True)


@dataclass(frozen=True)
class Sequences:
    """A partitioning plan for rows grouped by ``keys`` and sorted by ``order``.

    ``cuts`` has one row per oversized sequence, with its keys and ``_cuts``, an ascending array of
    slice boundaries. It is ``None`` if no sequence is split. ``most_cuts`` is the longest array's
    length. ``tasks`` is the task count the boundaries were chosen for.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    most_cuts: int = 0
    tasks: int = 1

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        *,
        sized: bool = False,
    ) -> "Sequences":
        """Sample boundaries so that no slice greatly exceeds one task's even share of ``df``.

        This scans the key and order columns twice. ``df`` only needs to approximate the data
        scanned later, so pass it before expensive steps such as deduplication. If ``sized`` is set,
        the task count is derived from the row count instead of the session's shuffle partitions.
        """
        spark, row_count = df.sparkSession, df.count()
        num_tasks = (
            compute_task_count(spark, row_count)
            if sized
            else get_shuffle_partitions(spark)
        )
        unsliced = cls(tuple(keys), tuple(order_cols), tasks=num_tasks)
        num_slices = min(
            row_count
            // int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))),
            SLICES_PER_PARTITION * max(num_tasks, get_shuffle_partitions(spark)),
            MAX_CUTS // 2,
        )
        if num_slices < 2:
            return unsliced
        stride = min(SAMPLES_PER_SLICE, row_count // num_slices)
        sampled_cuts = (
            df.select(*keys, *order_cols)
            .sample(num_slices * stride / row_count, seed=0)
            .withColumn(
                "_rank",
                row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)),
            )
            .filter(col("_rank") % stride == 0)
            .limit(MAX_CUTS)
            .groupBy(*keys)
            .agg(sort_array(collect_list(struct(*order_cols))).alias("_cuts"))
        )
        # Collect the boundaries so that a retried task cannot sample different ones.
        cuts = sampled_cuts.toArrow()
        max_cut_count = max(map(len, cuts["_cuts"]), default=0)
        if not max_cut_count:
            return unsliced
        return replace(
            unsliced,
            cuts=spark.createDataFrame(cuts, sampled_cuts.schema),
            most_cuts=max_cut_count,
        )

    @property
    def groups(self) -> tuple[str, ...]:
        """Partition columns for a slice. If no key is split, later steps can reuse the shuffle."""
        return self.keys if self.keys and self.cuts is None else (*self.keys, SLICE)

    def has_cuts_within(self, order_col: str, distance: int) -> bool:
        """Check if any sequence has two boundaries at most ``distance`` apart in ``order_col``."""
        if self.cuts is None:
            return False
        gaps = transform(
            "_cuts", lambda cut, i: get("_cuts", i + 1)[order_col] - cut[order_col]
        )
        return not self.cuts.filter(array_min(gaps) <= distance).isEmpty()

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE``, the number of boundaries at or before each row, unless already present."""
        if SLICE in df.columns:
            return df
        if self.cuts is None:
            return df.withColumn(SLICE, lit(0))
        with_sort_key = df.withColumn("_own", struct(*self.order))
        return self.count_cuts(
            with_sort_key, SLICE, lambda cut: cut <= col("_own")
        ).drop("_own")

    def count_cuts(
        self, df: DataFrame, output_col: str, is_before: Callable[[Column], Column]
    ) -> DataFrame:
        """Add the number of boundaries before a position, plus its ``LOWER_CUT`` and ``UPPER_CUT``.

        The binary search is unrolled into one projection per step so that it runs with codegen.
        Use at most one search per stage, or the generated method is too large for the JVM to
        compile.
        """
        if self.keys:
            with_cuts = _null_safe_left_join(df, self.cuts, self.keys)
        else:
            with_cuts = df.withColumn("_cuts", self.cuts.scalar())
        cuts, cut_count = col("_cuts"), col("_passed")
        with_cuts = with_cuts.withColumns(
            {"_passed": lit(0), "_is_cut": cuts.isNotNull()}
        )
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = cut_count + 2**bit
            can_advance = is_before(get(cuts, candidate - 1))
            with_cuts = with_cuts.withColumn(
                "_passed", when(can_advance, candidate).otherwise(cut_count)
            )
        # The generator stops the optimizer from inlining the whole search into downstream filters.
        result = inline(
            array(struct(cut_count, get(cuts, cut_count - 1), get(cuts, cut_count)))
        )
        return with_cuts.select(
            *df.columns, "_is_cut", result.alias(output_col, LOWER_CUT, UPPER_CUT)
        )

    def scan(
        self,
        df: DataFrame,
        *,
        source: DataFrame | None = None,
        **running: RunningAggregate,
    ) -> DataFrame:
        """Add one column per running aggregate. Scanning the result again needs no extra shuffle.

        ``source`` is a cheaper DataFrame with the same rows, used to compute the slice summaries.
        """
        df = self.sliced(df)
        scanned = df.withColumns(
            {name: agg.over(self.groups, self.order) for name, agg in running.items()}
        )
        carry_cols = dict.fromkeys(running, lit(None))
        if self.cuts is not None:
            carry = self._carry(df if source is None else self.sliced(source), running)
            scanned = _null_safe_left_join(scanned, carry, self.groups)
            carry_cols = {name: col("_carry")[name] for name in running}
        combined = {
            name: agg.combine(col(name), carry_cols[name])
            for name, agg in running.items()
        }
        return scanned.withColumns(combined).drop("_carry")

    def _carry(
        self, sliced: DataFrame, running: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Return one row per slice of a split sequence, with values carried from other slices."""
        summaries = (
            sliced.filter("_is_cut")
            .groupBy(SLICE, *self.keys)
            .agg(
                *(agg.summary(self.order).alias(name) for name, agg in running.items())
            )
        )
        carry_cols = (
            replace(agg, value=col(name)).over(self.keys, [SLICE]).alias(name)
            for name, agg in running.items()
        )
        return summaries.select(*self.keys, SLICE, struct(*carry_cols).alias("_carry"))


def _null_safe_left_join(
    df: DataFrame, small_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join on null-safe keys, broadcasting ``small_df``, which is bounded by ``MAX_CUTS``."""
    key_aliases = {name: f"_their{name}" for name in join_keys}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    joined = df.join(
        broadcast(small_df.withColumnsRenamed(key_aliases)), conditions, "left"
    )
    return joined.drop(*key_aliases.values())
