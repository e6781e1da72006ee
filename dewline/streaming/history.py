"""Stream history, stored in a table so that results can be recomputed when rows arrive late.

Order-dependent results cannot be corrected from aggregates alone. Keeping a sensor's history in
the state store would make a single state value, and a single task, grow with the busiest sensor.
A table avoids that limit, and each batch reads back only the hours that it affects.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    lit,
    pmod,
    when,
    xxhash64,
)

from dewline.functions.numbers import floor_divide
from dewline.functions.times import HOUR, epoch_micros
from dewline.operators.frames import get_latest_by_key
from dewline.runtime import MAX_BROADCAST_HASHES, cached, run_concurrently
from dewline.sinks.tables import KeyedTable, read_parquet

SENSOR_HOUR_KEY = ("sensor_id", "hour_no")
# A batch that affects more hours than this scans the full history instead of using an IN filter.
MAX_LISTED_HOURS = 2_000
SENSOR_BUCKETS = 256
# Three days of boundaries cover typical delays. Later rows only make their batch read more data.
RETAINED_BOUNDARIES = 72


def with_hour(df: DataFrame) -> DataFrame:
    """Add ``hour_no``, the ``event_time`` in whole hours since the epoch."""
    return df.withColumn("hour_no", floor_divide(epoch_micros("event_time"), HOUR))


def _sensor_bucket() -> Column:
    return pmod(xxhash64("sensor_id"), lit(SENSOR_BUCKETS))


@dataclass(frozen=True)
class Buckets:
    """Distinct sensor-hour keys, or finer-grained keys, used to filter rows."""

    rows: DataFrame
    hours: list[int] | None
    sensor_groups: set[int] | None
    are_few: bool

    @classmethod
    def of(cls, keys_df: DataFrame) -> "Buckets":
        """Count the buckets and collect their hours and sensor groups, if within the hour limit."""
        hourly_df = keys_df.groupBy("hour_no").agg(
            F.count("*"), collect_set(_sensor_bucket())
        )
        hour_stats = hourly_df.orderBy("hour_no").take(MAX_LISTED_HOURS + 1)
        if len(hour_stats) > MAX_LISTED_HOURS:
            return cls(keys_df, hours=None, sensor_groups=None, are_few=False)
        sensor_groups = {
            group for *_, hour_groups in hour_stats for group in hour_groups
        }
        can_broadcast = sum(count for _, count, _ in hour_stats) <= MAX_BROADCAST_HASHES
        return cls(
            keys_df, [hour for hour, *_ in hour_stats], sensor_groups, can_broadcast
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows in these buckets. The hour filter is pushed down to the scan.

        Buckets are matched by hash. A collision only causes an extra bucket to be recomputed.
        """
        if self.hours is not None:
            df = df.filter(col("hour_no").isin(self.hours))
        bucket_hash = xxhash64(*self.rows.columns)
        hashes_df = self.rows.select(bucket_hash.alias("_wanted"))
        hashes_df = broadcast(hashes_df) if self.are_few else hashes_df.hint("merge")
        return df.join(hashes_df, bucket_hash == col("_wanted"), "left_semi")


@dataclass(frozen=True)
class HistoryTable:
    """An append-only table with ``hour_no`` and the columns of ``schema``, partitioned by day.

    A retried batch appends its rows again, so readers must deduplicate identical rows.
    """

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame) -> None:
        """Append ``df``, sorted by hour and sensor group to enable data skipping on read."""
        layout_columns = {
            "day_no": floor_divide("hour_no", 24),
            "sensor_group": _sensor_bucket(),
        }
        sort_columns = ("day_no", "hour_no", "sensor_group")
        sorted_df = df.withColumns(layout_columns).sortWithinPartitions(*sort_columns)
        sorted_df.write.mode("append").partitionBy("day_no").parquet(self.path)

    def lookup(self, buckets: Buckets) -> DataFrame:
        """Return all stored rows in the given buckets."""
        schema = f"{self.schema}, hour_no bigint, sensor_group bigint, day_no bigint"
        history_df = read_parquet(self.spark, self.path, schema)
        if buckets.hours is not None:
            history_df = history_df.filter(
                col("day_no").isin({hour // 24 for hour in buckets.hours})
            )
        if buckets.sensor_groups:
            history_df = history_df.filter(
                f"sensor_group IN ({', '.join(map(str, buckets.sensor_groups))})"
            )
        return buckets.narrow(history_df.drop("day_no", "sensor_group"))

    @contextmanager
    def extended_by(
        self, batch_df: DataFrame, bucket_columns: Sequence[str]
    ) -> Iterator[Buckets]:
        """Append ``batch_df`` and yield its distinct combinations of ``bucket_columns``."""
        with cached(batch_df), cached(
            batch_df.select(*bucket_columns).distinct()
        ) as keys_df:
            buckets, _ = run_concurrently(
                self.spark, partial(Buckets.of, keys_df), partial(self.append, batch_df)
            )
            yield buckets


class LookbackBoundaries:
    """Tracks each sensor's recent boundary hours. Rows after a boundary cannot affect rows before it.

    Recomputation only needs to look back to the last boundary before the new rows. The table has
    one small row per sensor, so the data read per batch does not grow with the history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "sensor_id string, first_hour bigint, hours array<bigint>, batch_id bigint"
        )
        self.table = KeyedTable(spark, path, schema, ["sensor_id"], ["batch_id"])

    @contextmanager
    def moved_by(
        self, affected_hours: DataFrame, batch_id: int
    ) -> Iterator[tuple[DataFrame, int | None]]:
        """Update the boundaries from the ``is_landmark`` flag of each affected sensor-hour.

        Yields the hour from which each sensor must be recomputed (``since``) and the minimum of
        those hours. The updated boundaries are upserted when the block exits without error.
        """
        updates_df = affected_hours.groupBy("sensor_id").agg(
            F.min("hour_no").alias("first_touched"),
            collect_list("hour_no").alias("touched"),
            collect_list(when(col("is_landmark"), col("hour_no"))).alias("found"),
        )
        existing_df = get_latest_by_key(
            self.table.stored_rows(), self.table.key, self.table.version
        )
        merged_df = updates_df.join(existing_df, "sensor_id", "left").selectExpr(
            "sensor_id",
            "least(first_hour, first_touched) AS earliest",
            "array_except(coalesce(hours, array()), touched) || found AS landmarks",
            "nvl(array_max(filter(landmarks, it -> it < first_touched)), earliest - 1) AS since",
        )
        with cached(merged_df):
            retained_df = merged_df.selectExpr(
                "sensor_id",
                "earliest AS first_hour",
                f"slice(sort_array(landmarks, false), 1, {RETAINED_BOUNDARIES}) AS hours",
                f"{batch_id} AS batch_id",
            )
            yield merged_df.select("sensor_id", "since"), merged_df.agg(
                F.min("since")
            ).first()[0]
            self.table.upsert(retained_df)
