"""Detect device faults that would distort dashboards and models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dewline.operators import device_health
from dewline.plans import SNAPSHOT_TIME
from dewline.sources.tables import read_table


def sensor_outages(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    min_minutes: int = 360
) -> DataFrame:
    """Find long reporting gaps per sensor, which are not visible in gap-filled trends.

    Returns one row per outage, starting at the last reading before it. ``resumed_at`` is null if
    the outage is still ongoing at ``now``.
    """
    return device_health.find_outages(
        read_table(spark, data_dir, "sensor_readings"), now, min_minutes
    )


def stuck_probes(
    spark: SparkSession, data_dir: str, *, min_readings: int = 10
) -> DataFrame:
    """Find probes stuck at a constant value, a fault that threshold checks miss.

    Returns one row per sensor, metric and run of at least ``min_readings`` consecutive equal values.
    """
    raw_readings = read_table(spark, data_dir, "sensor_readings")
    return device_health.find_constant_runs(raw_readings, min_readings)


def sensor_clock_audit(
    spark: SparkSession, data_dir: str, *, late_minutes: int = 10
) -> DataFrame:
    """Detect clock skew and network latency to help size streaming watermarks.

    Returns one row per sensor, with the min, mean and max delay from reading to gateway, and counts
    of readings that arrived early or more than ``late_minutes`` late.
    """
    raw_readings = read_table(spark, data_dir, "sensor_readings")
    return device_health.compute_arrival_delays(raw_readings, late_minutes)
