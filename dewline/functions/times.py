"""Time arithmetic on ``timestamp_ntz`` columns in UTC.

These functions avoid Spark's time-zone-aware timestamps, so results do not depend on the session
time zone. Durations are integer microseconds.
"""

import re
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    create_map,
    dayofweek,
    expr,
    least,
    lit,
    pmod,
    regexp_extract,
    try_element_at,
    try_multiply,
    when,
)

from dewline.functions.numbers import as_column, floor_divide

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
# Larger than any epoch offset or lookback period, but still fits in a 64-bit integer.
ALL_TIME = 100_000_000 * DAY

# Epoch milliseconds of 0001-01-01 00:00:00.000 and 9999-12-31 23:59:59.999.
FIRST_EPOCH_MS = -62_135_596_800_000
LAST_EPOCH_MS = 253_402_300_799_999

RESOLUTION_PATTERN = "([1-9][0-9]*)([smhd])"
RESOLUTION_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}

EPOCH = datetime(1970, 1, 1)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return call_function(
        "div", as_column(timestamp) - time_literal(EPOCH), _microsecond()
    )


def epoch_millis(timestamp: Column | str) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return floor_divide(epoch_micros(timestamp), MILLISECOND)


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return time_literal(EPOCH) + _microsecond() * as_column(micros)


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1 to 9999."""
    millis = as_column(millis)
    in_range = millis.between(FIRST_EPOCH_MS, LAST_EPOCH_MS)
    return from_epoch_micros(when(in_range, millis).cast("bigint") * MILLISECOND)


def floor_time(timestamp: Column | str, step: Column | int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window of length ``step``."""
    return as_column(timestamp) - _microsecond() * pmod(
        epoch_micros(timestamp), lit(step)
    )


def day_of_week(timestamp: Column | str) -> Column:
    """Return the day of the week using the device convention: Sunday is 0 and Saturday is 6."""
    return dayofweek(timestamp) - 1


def parse_resolution(text: str) -> int:
    """Parse a resolution such as ``30s``, ``15m``, ``1h`` or ``1d`` into microseconds."""
    match = re.fullmatch(RESOLUTION_PATTERN, text)
    if not match:
        raise ValueError(
            f"resolution must be a positive whole number and s, m, h or d: {text!r}"
        )
    return min(int(match[1]) * RESOLUTION_UNITS[match[2]], ALL_TIME)


def parse_resolution_column(text: Column) -> Column:
    """Parse a column of resolutions like ``parse_resolution``; null where the text is malformed."""
    anchored_pattern = rf"\A{RESOLUTION_PATTERN}\z"
    amount = regexp_extract(text, anchored_pattern, 1).try_cast("bigint")
    units = create_map(
        *(lit(item) for pair in RESOLUTION_UNITS.items() for item in pair)
    )
    unit = try_element_at(units, regexp_extract(text, anchored_pattern, 2))
    return when(unit.isNotNull(), least(try_multiply(amount, unit), lit(ALL_TIME)))


@dataclass(frozen=True)
class TimeRange:
    """A half-open time interval from ``start`` (inclusive) to ``stop`` (exclusive)."""

    start: datetime
    stop: datetime

    def __post_init__(self) -> None:
        if self.length <= 0:
            raise ValueError(
                f"a time range must end after it starts: {self.start} to {self.stop}"
            )

    @classmethod
    def before(cls, now: datetime, *, days: int = 0, hours: int = 0) -> "TimeRange":
        """Create a lookback range ending at ``now``."""
        return cls(
            to_naive_utc(now) - timedelta(days=days, hours=hours), to_naive_utc(now)
        )

    @classmethod
    def between(cls, start: int, stop: int) -> "TimeRange":
        """Create a range from epoch microsecond bounds, which must be in the years 1 to 9999."""
        return cls(
            EPOCH + timedelta(microseconds=start), EPOCH + timedelta(microseconds=stop)
        )

    @property
    def length(self) -> int:
        """Duration in microseconds."""
        return (to_naive_utc(self.stop) - to_naive_utc(self.start)) // timedelta(
            microseconds=1
        )

    def contains(self, timestamp: Column | str) -> Column:
        """Check whether a timestamp is in range, using plain comparisons for predicate pushdown."""
        timestamp = as_column(timestamp)
        return (timestamp >= time_literal(self.start)) & (
            timestamp < time_literal(self.stop)
        )

    def overlaps_date(self, date: Column | str) -> Column:
        """Check whether a calendar day overlaps the range; enables date partition pruning."""
        inclusive_end = to_naive_utc(self.stop) - timedelta(microseconds=1)
        return as_column(date).between(
            to_naive_utc(self.start).date(), inclusive_end.date()
        )
