"""Dashboard queries over recent readings in the time-series write log.

Each query filters the log at the scan, deduplicates overwritten points in an aggregation and then
only reduces further, so the raw rows of a high-volume sensor never end up in a single task.
"""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from dewline.functions.locations import parse_coordinates
from dewline.functions.numbers import pearson
from dewline.functions.series import Grid, collect_slots, densify_series
from dewline.functions.thresholds import is_anomalous
from dewline.functions.times import (
    HOUR,
    MINUTE,
    TimeRange,
    epoch_micros,
    floor_time,
    from_epoch_micros,
    parse_resolution,
)
from dewline.operators.frames import explode_variants
from dewline.operators.points import (
    get_latest_values,
    filter_dashboard_writes,
    field_value,
    pivot,
)
from dewline.runtime import get_shuffle_partitions, compute_task_count

CHARTED_FIELDS = ("temperature", "humidity", "anomaly_prediction")
RESOLUTIONS = ("1m", "5m", "15m", "1h")
CHUNK_WINDOWS = 4_096
ANOMALY_DETAIL_FIELDS = (*CHARTED_FIELDS, "location", "status_flag")
CORRELATED_FIELDS = (*CHARTED_FIELDS, "humidity_prediction")
CORRELATION_PAIRS = {
    "temperature_humidity": ("temperature", "humidity"),
    "temperature_anomaly": ("temperature", "anomaly_prediction"),
    "humidity_anomaly": ("humidity", "anomaly_prediction"),
    "humidity_prediction_accuracy": ("humidity", "humidity_prediction"),
}


def _mean_aggregates(fields: Sequence[str]) -> list[Column]:
    return [avg(field).alias(field) for field in fields]


def build_sensor_overview(writes: DataFrame, period: TimeRange) -> DataFrame:
    """Return the reading count, averages and latest location for each sensor.

    The averages are means of hourly means, so a burst does not outweigh low-volume hours.
    """
    return (
        pivot(filter_dashboard_writes(writes, period), (*CHARTED_FIELDS, "location"))
        .groupBy("sensor_id", floor_time("event_time", HOUR))
        .agg(
            count("*").alias("readings"),
            *_mean_aggregates(CHARTED_FIELDS),
            F.max(struct("event_time", "location")).alias("last"),
        )
        .groupBy("sensor_id")
        .agg(
            F.sum("readings").alias("reading_count"),
            avg("temperature").alias("avg_temperature"),
            avg("humidity").alias("avg_humidity"),
            avg("anomaly_prediction").alias("avg_anomaly_score"),
            F.max("last")["event_time"].alias("last_reading"),
            F.max("last")["location"].alias("location"),
        )
    )


def compute_trends(
    writes: DataFrame, period: TimeRange, resolution: str, sensor_id: str | None = None
) -> DataFrame:
    """Compute means per sensor and time window, forward-filling windows that have no value.

    Only non-empty windows are shuffled. Each then generates the empty windows that follow it, and
    a sensor's first window also generates the leading ones. Gaps are exploded in chunks, so the
    time range can be of any length.
    """
    grid = Grid.over(period, parse_resolution(resolution))
    observed_slot = col("filled")
    chunk_start = col("chunk")
    slot = col("slot")
    sensor_window = Window.partitionBy("sensor_id").orderBy(observed_slot)
    fill_bounds = {
        "first": when(row_number().over(sensor_window) > 1, observed_slot).otherwise(0),
        "last": coalesce(lead(observed_slot).over(sensor_window), grid.size) - 1,
    }
    forward_filled = {
        field: last(field, ignorenulls=True).over(sensor_window)
        for field in CHARTED_FIELDS
    }
    return (
        pivot(
            filter_dashboard_writes(writes, period, sensor_id=sensor_id), CHARTED_FIELDS
        )
        .groupBy("sensor_id", grid.slot_of(epoch_micros("event_time")).alias("filled"))
        .agg(*_mean_aggregates(CHARTED_FIELDS))
        .withColumns({**fill_bounds, **forward_filled})
        .withColumn("chunk", explode(sequence("first", "last", lit(CHUNK_WINDOWS))))
        .withColumn("last", least(chunk_start + CHUNK_WINDOWS - 1, "last"))
        .withColumn("slot", explode(sequence(chunk_start, "last")))
        .withColumns(
            {field: when(slot >= observed_slot, col(field)) for field in CHARTED_FIELDS}
        )
        .select(
            "sensor_id",
            from_epoch_micros(grid.start_of(slot)).alias("window_start"),
            from_epoch_micros(grid.stop_of(slot)).alias("window_end"),
            "temperature",
            "humidity",
            col("anomaly_prediction").alias("anomaly_score"),
        )
    )


def _get_anomalous_readings(
    writes: DataFrame, period: TimeRange, threshold: float
) -> DataFrame:
    detail_writes = filter_dashboard_writes(
        writes, period, field_name=ANOMALY_DETAIL_FIELDS
    )
    return pivot(detail_writes, ANOMALY_DETAIL_FIELDS).filter(is_anomalous(threshold))


def get_latest_anomalies(
    writes: DataFrame, period: TimeRange, threshold: float, limit: int
) -> DataFrame:
    """Return the latest ``limit`` anomalous readings fleet-wide. Ranking runs after the limit."""
    newest_first = (desc("event_time"), asc("sensor_id"))
    rank_no = row_number().over(Window.orderBy(*newest_first))
    return (
        _get_anomalous_readings(writes, period, threshold)
        .orderBy(*newest_first)
        .limit(limit)
        .select(
            "sensor_id", "event_time", rank_no.alias("rank_no"), *ANOMALY_DETAIL_FIELDS
        )
    )


def get_latest_anomalies_per_sensor(
    writes: DataFrame, period: TimeRange, threshold: float, limit: int
) -> DataFrame:
    """Return the latest ``limit`` anomalous readings for each sensor.

    Spark applies the limit within every task before the shuffle (``WindowGroupLimit``).
    """
    rank_no = row_number().over(
        Window.partitionBy("sensor_id").orderBy(desc("event_time"))
    )
    return (
        _get_anomalous_readings(writes, period, threshold)
        .select(
            "sensor_id", "event_time", rank_no.alias("rank_no"), *ANOMALY_DETAIL_FIELDS
        )
        .filter(col("rank_no") <= limit)
    )


def build_map_pins(writes: DataFrame, period: TimeRange) -> DataFrame:
    """Return coordinates and values for sensors whose latest reading has a parseable location."""
    fields = ("location", "status_flag", "temperature", "humidity")

    def get_latest_write(field: str) -> Column:
        write = struct("event_time", "ingest_seq", field_value(field).alias("value"))
        return F.max(when(col("field_name") == field, write)).alias(field)

    def get_current_value(field: str) -> Column:
        return when(
            col(field)["event_time"] == col("last_reading"), col(field)["value"]
        )

    return (
        filter_dashboard_writes(writes, period)
        .groupBy("sensor_id")
        .agg(F.max("event_time").alias("last_reading"), *map(get_latest_write, fields))
        .withColumns(parse_coordinates(get_current_value("location")))
        .filter(col("latitude").isNotNull())
        .select(
            "sensor_id",
            "latitude",
            "longitude",
            "last_reading",
            get_current_value("status_flag").alias("status_flag"),
            get_current_value("temperature").alias("current_temperature"),
            get_current_value("humidity").alias("current_humidity"),
        )
    )


def build_hourly_series(
    writes: DataFrame,
    period: TimeRange,
    fields: Sequence[str] = CHARTED_FIELDS,
    sensor_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return hourly means per sensor and field as parallel arrays, with null for empty hours."""
    if unknown_fields := set(fields) - set(CHARTED_FIELDS):
        raise ValueError(
            f"cannot compare {sorted(unknown_fields)}; choose from {CHARTED_FIELDS}"
        )
    grid = Grid.over(period, HOUR)
    series_keys = ("sensor_id", "field_name")
    return (
        get_latest_values(
            filter_dashboard_writes(
                writes, period, field_name=fields, sensor_id=sensor_ids
            )
        )
        .groupBy(*series_keys, grid.slot_of(epoch_micros("event_time")).alias("slot"))
        .agg(avg("value").alias("mean"))
        .groupBy(*series_keys)
        .agg(collect_slots("mean").alias("means"))
        .select(
            *series_keys,
            grid.window_ends.alias("window_ends"),
            densify_series("means", grid.size, fill_previous=False).alias("means"),
        )
    )


def compute_hourly_correlations(
    writes: DataFrame, period: TimeRange, sensor_id: str | None = None
) -> DataFrame:
    """Compute per-sensor correlations between hourly means of measured and predicted values."""
    return (
        pivot(
            filter_dashboard_writes(writes, period, sensor_id=sensor_id),
            CORRELATED_FIELDS,
        )
        .groupBy("sensor_id", floor_time("event_time", HOUR))
        .agg(*_mean_aggregates(CORRELATED_FIELDS))
        .groupBy("sensor_id")
        .agg(*(pearson(*pair).alias(name) for name, pair in CORRELATION_PAIRS.items()))
    )


def compute_rollups(
    writes: DataFrame, resolutions: Sequence[str] = RESOLUTIONS
) -> DataFrame:
    """Compute the count and mean of the charted fields per non-empty window at each resolution.

    Points are pre-aggregated once, at the greatest common divisor of one minute and all
    resolutions, and the partial sums are repartitioned by series and hour. Sparse data produces
    more windows than points, so the partition count scales with the number of writes, and the
    windows themselves are only shuffled if some cross an hour boundary.
    """
    steps = {resolution: parse_resolution(resolution) for resolution in resolutions}
    resolution_variants = {
        name: {"step": lit(step).cast("bigint")} for name, step in steps.items()
    }
    series_keys = ("sensor_id", "field_name")
    window_keys = ("resolution", *series_keys, "window_start")
    sums = [F.sum(name).alias(name) for name in ("value_count", "total")]
    charted_writes = filter_dashboard_writes(writes, field_name=CHARTED_FIELDS)
    num_partitions = compute_task_count(writes.sparkSession, charted_writes.count())
    num_point_partitions = max(
        num_partitions, get_shuffle_partitions(writes.sparkSession)
    )
    totals_df = (
        get_latest_values(
            charted_writes.repartition(
                num_point_partitions, "sensor_id", "event_time", "field_name"
            )
        )
        .filter(col("value").isNotNull())
        .withColumn("start", floor_time("event_time", gcd(MINUTE, *steps.values())))
        .repartition(num_point_partitions, *series_keys, "start")
        .groupBy(*series_keys, "start")
        .agg(count("value").alias("value_count"), F.sum("value").alias("total"))
        .withColumn("hour", floor_time("start", HOUR))
        .repartition(num_partitions, *series_keys, "hour")
        .select("*", explode_variants("resolution", resolution_variants))
        .withColumn("window_start", floor_time("start", col("step")))
        .groupBy(*window_keys, "hour")
        .agg(*sums)
    )
    if any(HOUR % step for step in steps.values()):
        totals_df = (
            totals_df.repartition(num_partitions, *window_keys)
            .groupBy(*window_keys)
            .agg(*sums)
        )
    mean = col("total") / col("value_count")
    return totals_df.select(*window_keys, "value_count", mean.alias("mean_value"))
