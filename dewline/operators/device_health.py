"""Device fault detection from sensor readings: outages, stuck probes and clock skew."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lead

from dewline.functions.numbers import floor_divide
from dewline.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    epoch_micros,
    epoch_millis,
    floor_time,
    time_literal,
)
from dewline.operators.readings import unpivot_measured_values, placed_readings
from dewline.operators.runs import find_runs, constant_pattern


def find_outages(raw_df: DataFrame, now: datetime, min_minutes: int) -> DataFrame:
    """Find gaps of at least ``min_minutes`` before ``now``; ``resumed_at`` is null if ongoing.

    Such a gap cannot fit inside a window of that length, so each window is first reduced to its
    first and last event time. Only one row per window is sorted, even for high-volume sensors.
    """
    if min_minutes < 1:
        raise ValueError(f"min_minutes must be positive: {min_minutes}")
    min_gap_us = min_minutes * MINUTE
    cutoff = time_literal(now)
    resumed_at = lead("first_at").over(
        Window.partitionBy("sensor_id").orderBy("first_at")
    )
    gap_us = epoch_micros(coalesce("resumed_at", cutoff)) - epoch_micros("silent_from")
    gap_seconds = floor_divide(gap_us, SECOND).alias("silent_seconds")
    return (
        placed_readings(raw_df)
        .filter(col("event_time") < cutoff)
        .groupBy("sensor_id", floor_time("event_time", min_gap_us))
        .agg(
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("silent_from"),
        )
        .withColumn("resumed_at", resumed_at)
        .filter(gap_us >= min_gap_us)
        .select("sensor_id", "silent_from", "resumed_at", gap_seconds)
    )


def find_constant_runs(raw_df: DataFrame, min_readings: int) -> DataFrame:
    """Find runs of at least ``min_readings`` consecutive identical values from a probe.

    Readings with no value for the probe are skipped. Duplicate rows count once.
    """
    values_df = unpivot_measured_values(
        placed_readings(raw_df), "sensor_id", "event_time", "reading_id"
    )
    probe_keys = ("sensor_id", "metric")
    pattern = constant_pattern(min_readings)
    return (
        find_runs(values_df, "value", pattern, probe_keys)
        .filter(pattern.counts)
        .select(
            *probe_keys,
            col("started_at").alias("stuck_from"),
            col("ended_at").alias("last_seen_at"),
            "reading_count",
            col("peak").alias("stuck_value"),
        )
    )


def compute_arrival_delays(raw_df: DataFrame, late_minutes: int) -> DataFrame:
    """Summarize the delay between event time and arrival at the gateway for each sensor.

    A reading cannot arrive before it is taken, so mostly negative delays indicate a fast clock.
    """
    delay = col("delay")
    return (
        placed_readings(raw_df, "received_at")
        .withColumn("delay", epoch_millis("received_at") - epoch_millis("event_time"))
        .select("reading_id", "sensor_id", delay)
        .distinct()
        .groupBy("sensor_id")
        .agg(
            count("*").alias("reading_count"),
            count_if(delay < 0).alias("early_count"),
            count_if(delay > late_minutes * MINUTE // MILLISECOND).alias("late_count"),
            F.min(delay).alias("min_delay_ms"),
            avg(delay).alias("avg_delay_ms"),
            F.max(delay).alias("max_delay_ms"),
        )
        .withColumn("fast_clock", 2 * col("early_count") > col("reading_count"))
    )
