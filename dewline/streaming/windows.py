"""Per-sensor sliding and tumbling window aggregations over a stream of readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from dewline.functions.times import MINUTE, epoch_micros, floor_time, from_epoch_micros
from dewline.operators.readings import MEASURED_COLUMNS, placed_readings
from dewline.runtime import cached
from dewline.sinks.tables import KeyedTable
from dewline.streaming.job import StreamJob, compact_if_due
from dewline.streaming.repeats import deduplicate_stream, deduplicate_locally
from dewline.streaming.upserts import upsert_updates


class SlidingWindowStats(StreamJob):
    """Maintains sliding window statistics, upserting a window whenever it gets a new reading.

    By default all late readings are included, so state is retained indefinitely. Setting
    ``max_delay`` (e.g. ``2 days``) adds a watermark that evicts older state and drops late data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "1 minute",
        slide: str = "30 seconds",
        max_delay: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.length = length
        self.slide = slide
        self.max_delay = max_delay
        schema = (
            "sensor_id string, window_start timestamp_ntz, window_end timestamp_ntz,"
            " reading_count bigint, avg_temperature double, min_temperature double,"
            " max_temperature double, avg_humidity double, batch_id bigint"
        )
        key_cols = ["sensor_id", "window_start"]
        self.windows = KeyedTable(
            spark,
            f"{folder}/windows",
            schema,
            key_cols,
            ["batch_id"],
            day_of="window_start",
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        # Watermarks require a time-zone-aware timestamp.
        event_ts = timestamp_micros(epoch_micros("event_time"))
        readings = deduplicate_locally(
            placed_readings(raw_df), ["reading_id"]
        ).withColumn("instant", event_ts)
        if self.max_delay:
            readings = readings.withWatermark("instant", self.max_delay)
        window_bounds = {
            f"window_{bound}": from_epoch_micros(unix_micros(f"window.{bound}"))
            for bound in ("start", "end")
        }
        window_stats = (
            readings.dropDuplicates(["reading_id", "instant"])
            .groupBy("sensor_id", window("instant", self.length, self.slide))
            .agg(
                count("*").alias("reading_count"),
                avg("temperature").alias("avg_temperature"),
                F.min("temperature").alias("min_temperature"),
                F.max("temperature").alias("max_temperature"),
                avg("humidity").alias("avg_humidity"),
            )
        )
        return upsert_updates(window_stats.withColumns(window_bounds), self.windows)

    def result(self) -> DataFrame:
        return self.windows.read().drop("batch_id")


class TumblingMinuteWindows(StreamJob):
    """Closes one-minute windows after a grace period and routes late readings to a side table.

    Lateness is based on the gateway's receive time rather than a watermark, so it does not depend
    on how rows are batched, and a device with a fast clock cannot close other sensors' windows.
    Each batch stores partial aggregates (sums and counts), which are merged on read.
    """

    def __init__(
        self, spark: SparkSession, folder: str, wait_minutes: int = 10
    ) -> None:
        super().__init__(spark, folder)
        self.wait_minutes = wait_minutes
        late_schema = (
            "reading_id bigint, sensor_id string, event_time timestamp_ntz, temperature double,"
            " humidity double, received_at timestamp_ntz, window_start timestamp_ntz"
        )
        self.late = KeyedTable(
            spark,
            f"{folder}/late_readings",
            late_schema,
            ["reading_id"],
            day_of="event_time",
        )
        partial_agg_schema = (
            "sensor_id string, window_start timestamp_ntz, batch_id bigint, on_time bigint,"
            " late bigint, sum_temperature double, sum_humidity double,"
            " count_temperature bigint, count_humidity bigint"
        )
        key_cols = ["sensor_id", "window_start", "batch_id"]
        self.parts = KeyedTable(
            spark,
            f"{folder}/window_parts",
            partial_agg_schema,
            key_cols,
            day_of="window_start",
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        lateness_micros = (
            epoch_micros("received_at") - epoch_micros("window_start") - MINUTE
        )
        return (
            deduplicate_stream(placed_readings(raw_df, "received_at"), "reading_id")
            .withColumn("window_start", floor_time("event_time", MINUTE))
            .withColumn("is_late", lateness_micros > self.wait_minutes * MINUTE)
            .writeStream.foreachBatch(self._count_batch)
        )

    def result(self) -> DataFrame:
        means = (
            try_divide(F.sum(f"sum_{name}"), F.sum(f"count_{name}")).alias(
                f"avg_{name}"
            )
            for name in MEASURED_COLUMNS
        )
        return (
            self.parts.read()
            .groupBy("sensor_id", "window_start")
            .agg(
                F.sum("on_time").alias("on_time_count"),
                F.sum("late").alias("late_count"),
                *means,
            )
        )

    def _count_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        compact_if_due(batch_id, self.parts, self.late)
        is_late = col("is_late")
        on_time_values = {name: when(~is_late, col(name)) for name in MEASURED_COLUMNS}
        with cached(batch_df) as readings:
            partial_aggs = readings.groupBy("sensor_id", "window_start").agg(
                lit(batch_id).alias("batch_id"),
                count_if(~is_late).alias("on_time"),
                count_if(is_late).alias("late"),
                *(
                    F.sum(value).alias(f"sum_{name}")
                    for name, value in on_time_values.items()
                ),
                *(
                    count(value).alias(f"count_{name}")
                    for name, value in on_time_values.items()
                ),
            )
            self.parts.upsert(partial_aggs)
            self.late.upsert(readings.filter(is_late))
