"""Approximate aggregations using mergeable sketches whose size does not grow with group size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from dewline.functions.numbers import indicator
from dewline.functions.times import HOUR, epoch_millis, floor_time
from dewline.operators.points import filter_dashboard_writes
from dewline.operators.readings import MEASURED_COLUMNS, unpivot_measured_values

READING_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
LATENCY_GOAL_MS = 300
# 2^14 registers give distinct counts a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14


def _quantile_aggregates(
    column: str, quantiles: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Build quantile aggregates from one sketch, with relative rank error up to ``rank_error``."""
    estimates = percentile_approx(
        column, list(quantiles.values()), round(1 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_reading_quantiles(raw: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate temperature and humidity percentiles per sensor. Count, min and max are exact."""
    readings = raw.filter(col("sensor_id").isNotNull())
    return (
        unpivot_measured_values(
            readings.select("reading_id", "sensor_id", *MEASURED_COLUMNS).distinct(),
            "sensor_id",
        )
        .groupBy("sensor_id", "metric")
        .agg(
            count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            *_quantile_aggregates("value", READING_QUANTILES, rank_error),
            F.max("value").alias("max_value"),
        )
    )


def active_sensors(writes: DataFrame) -> DataFrame:
    """Estimate distinct sensors for each hour with writes and for its trailing 24-hour window.

    The log is scanned once. Each hourly HLL sketch is merged into the 24 windows that contain it.
    """
    # Hash the ID because the sketch ignores empty strings, which are valid sensor IDs.
    sensor_hash = xxhash64("sensor_id")
    hourly_sketches = (
        filter_dashboard_writes(writes)
        .groupBy(floor_time("event_time", HOUR).alias("hour"))
        .agg(
            count("*").alias("writes"),
            hll_sketch_agg(sensor_hash, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    one_hour = expr("INTERVAL 1 HOUR")
    target_hours = sequence(col("hour"), col("hour") + 23 * one_hour, one_hour)
    is_same_hour = col("hour") == col("hour_start")
    return (
        hourly_sketches.withColumn("hour_start", explode(target_hours))
        .groupBy("hour_start")
        .agg(
            F.max(when(is_same_hour, col("writes"))).alias("write_count"),
            F.max(when(is_same_hour, hll_sketch_estimate("sketch"))).alias(
                "active_sensors"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_sensors_24h"),
        )
        .filter(col("write_count").isNotNull())
    )


def estimate_index_latency(
    documents: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Compute hourly event-to-index latency statistics. Only the percentiles are approximate."""
    return (
        documents.filter(col("event_time").isNotNull())
        .withColumn("latency", epoch_millis("indexed_at") - epoch_millis("event_time"))
        .groupBy(floor_time("indexed_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("document_count"),
            avg("latency").alias("avg_latency_ms"),
            avg(indicator(col("latency") < LATENCY_GOAL_MS)).alias("share_below_300ms"),
            *_quantile_aggregates("latency", LATENCY_QUANTILES, rank_error),
        )
    )
