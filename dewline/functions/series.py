"""Time series helpers for charts: a grid of time windows and arrays with one element per window."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    collect_list,
    concat,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from dewline.functions.numbers import as_column, floor_divide
from dewline.functions.times import (
    TimeRange,
    epoch_micros,
    from_epoch_micros,
    time_literal,
)


@dataclass(frozen=True)
class Grid:
    """Epoch-aligned windows of length ``step``, clipped to [start, stop) and indexed from 0.

    All three fields are in microseconds. They are columns, so the grid can vary by row.
    """

    start: Column
    stop: Column
    step: Column

    @classmethod
    def over(cls, time_range: TimeRange, step: int) -> "Grid":
        """Create a grid over ``time_range`` that is the same for every row."""
        start, stop = (
            epoch_micros(time_literal(dt)) for dt in (time_range.start, time_range.stop)
        )
        return cls(start, stop, lit(step))

    @property
    def size(self) -> Column:
        """Number of windows."""
        return self.slot_of(self.stop - 1) + 1

    @property
    def slots(self) -> Column:
        """Array of all window indices."""
        return sequence(lit(0), self.size - 1)

    @property
    def window_ends(self) -> Column:
        """Array of window end timestamps."""
        return transform(self.slots, lambda slot: from_epoch_micros(self.stop_of(slot)))

    def slot_of(self, micros: Column) -> Column:
        """Return the index of the window containing a time given in epoch microseconds."""
        return (
            floor_divide(micros, self.step) - floor_divide(self.start, self.step)
        ).cast("int")

    def start_of(self, slot: Column) -> Column:
        """Return a window's start in epoch microseconds."""
        return greatest(self._boundary(slot), self.start)

    def stop_of(self, slot: Column) -> Column:
        """Return a window's exclusive end in epoch microseconds."""
        return least(self._boundary(slot + 1), self.stop)

    def _boundary(self, slot: Column) -> Column:
        return (floor_divide(self.start, self.step) + slot) * self.step


def collect_slots(value: Column | str) -> Column:
    """Aggregate non-null values into an array of (``slot``, ``value``) structs sorted by slot."""
    value = as_column(value)
    return sort_array(
        collect_list(when(value.isNotNull(), struct("slot", value.alias("value"))))
    )


def densify_series(
    sparse_series: Column | str, size: Column, *, fill_previous: bool
) -> Column:
    """Expand the result of ``collect_slots`` to a dense array of ``size`` elements in O(size) time.

    Missing slots are null, or forward-filled if ``fill_previous`` is set.
    """
    entries = as_column(sparse_series)
    null_value = lit(None).cast("double")

    def slot_at(index: Column | int) -> Column:
        return coalesce(get(entries, index)["slot"], size)

    def pad_to_next_entry(entry: Column, index: Column) -> Column:
        fill_value = entry["value"] if fill_previous else null_value
        gap_size = slot_at(index + 1) - entry["slot"] - 1
        return concat(array(entry["value"]), array_repeat(fill_value, gap_size))

    leading_nulls = array_repeat(null_value, slot_at(0))
    return concat(leading_nulls, flatten(transform(entries, pad_to_next_entry)))
