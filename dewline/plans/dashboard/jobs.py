"""Dashboard queries over the time-series store."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dewline.folders import resolve_output_dir
from dewline.functions.thresholds import ANOMALY_THRESHOLD
from dewline.functions.times import TimeRange
from dewline.operators import dashboard, requests
from dewline.operators.requests import DEFAULT_DAYS, DEFAULT_HOURS, DEFAULT_RESOLUTION
from dewline.plans import SNAPSHOT_TIME
from dewline.sinks.reports import quarantine_rows
from dewline.sinks.tables import replace_table
from dewline.sources.tables import read_table

DEFAULT_LIMIT = 100


def sensor_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    hours: int = DEFAULT_HOURS,
) -> DataFrame:
    """Return the reading count, averages, last reading time and location of each sensor.

    Returns one row per sensor that reported in the ``hours`` before ``now``. Averages are computed
    over hourly means, so hours are weighted equally regardless of reading volume.
    """
    points = read_table(spark, data_dir, "sensor_points")
    return dashboard.build_sensor_overview(points, TimeRange.before(now, hours=hours))


def sensor_trends(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    hours: int = DEFAULT_HOURS,
    resolution: str = DEFAULT_RESOLUTION,
    sensor_id: str | None = None,
) -> DataFrame:
    """Return forward-filled trend series for one or all sensors.

    Every sensor that reported in the period gets a row for each window of length ``resolution``,
    such as ``30s``, ``15m``, ``1h`` or ``1d``. A series is null until its first value.
    """
    points = read_table(spark, data_dir, "sensor_points")
    return dashboard.compute_trends(
        points, TimeRange.before(now, hours=hours), resolution, sensor_id
    )


def recent_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    hours: int = DEFAULT_HOURS,
    threshold: float = ANOMALY_THRESHOLD,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the latest readings across all sensors with an anomaly score of at least ``threshold``.

    Returns at most ``limit`` readings with their values and location. ``rank_no`` 1 is the latest,
    and ties are broken by sensor id.
    """
    points = read_table(spark, data_dir, "sensor_points")
    return dashboard.get_latest_anomalies(
        points, TimeRange.before(now, hours=hours), threshold, limit
    )


def recent_anomalies_per_sensor(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    hours: int = DEFAULT_HOURS,
    threshold: float = ANOMALY_THRESHOLD,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return the latest anomalies per sensor, so a noisy sensor cannot dominate the results."""
    points = read_table(spark, data_dir, "sensor_points")
    period = TimeRange.before(now, hours=hours)
    return dashboard.get_latest_anomalies_per_sensor(points, period, threshold, limit)


def sensor_locations(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Return a map pin for each sensor, with the position and values of its latest reading.

    Sensors whose latest reading has no parsable location are excluded, since an older position may
    be stale.
    """
    points = read_table(spark, data_dir, "sensor_points")
    return dashboard.build_map_pins(points, TimeRange.before(now, days=days))


def historical_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    days: int = DEFAULT_DAYS,
    fields: str | Sequence[str] = dashboard.CHARTED_FIELDS,
    sensor_ids: str | Sequence[str] | None = None,
) -> DataFrame:
    """Return hourly series for the selected sensors and fields as arrays for comparison charts.

    ``fields`` and ``sensor_ids`` accept lists or comma-separated strings.
    """
    points = read_table(spark, data_dir, "sensor_points")
    period = TimeRange.before(now, days=days)
    return dashboard.build_hourly_series(
        points, period, _normalize_names(fields), _normalize_names(sensor_ids)
    )


def metric_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = SNAPSHOT_TIME,
    days: int = DEFAULT_DAYS,
    sensor_id: str | None = None,
) -> DataFrame:
    """Correlate temperature, humidity and predictions for one or all sensors.

    Returns one row per sensor, with Pearson correlations between its hourly means. A correlation
    is null if too few hours have both fields or if either field has zero variance.
    """
    points = read_table(spark, data_dir, "sensor_points")
    return dashboard.compute_hourly_correlations(
        points, TimeRange.before(now, days=days), sensor_id
    )


def answer_trend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a response for each logged trend request, using its sensor, range and resolution.

    Returns one row per request, with an ``outcome`` of ``invalid``, ``not_found`` or ``ok``. Only
    ``ok`` rows include arrays of window end times and gap-filled means. The store is scanned once
    for all requests.
    """
    request_log = read_table(spark, data_dir, "dashboard_requests")
    return requests.build_trend_responses(
        request_log, read_table(spark, data_dir, "sensor_points")
    )


def answer_comparison_requests(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Respond to logged comparison requests and quarantine invalid ones in ``refused_requests``.

    Returns one row per request and requested sensor with points in the request's range, with
    arrays of window end times and hourly means. Empty hours are null.
    """
    validated_requests = requests.validate_comparison_requests(
        read_table(spark, data_dir, "dashboard_requests")
    )
    invalid_requests = validated_requests.filter(col("refusal").isNotNull())
    quarantine_rows(
        invalid_requests, resolve_output_dir(spark, output_dir), "refused_requests"
    )
    return requests.build_comparison_responses(
        validated_requests, read_table(spark, data_dir, "sensor_points")
    )


def multi_resolution_rollups(
    spark: SparkSession,
    data_dir: str,
    *,
    resolutions: str | Sequence[str] = dashboard.RESOLUTIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Precompute window means over the full history into ``rollups``, partitioned by resolution.

    Charts can then read one row per sensor, field and non-empty window instead of raw points.
    """
    rollups = dashboard.compute_rollups(
        read_table(spark, data_dir, "sensor_points"), _normalize_names(resolutions)
    )
    return replace_table(
        rollups, f"{resolve_output_dir(spark, output_dir)}/rollups", ["resolution"]
    )


def _normalize_names(names: str | Sequence[str] | None) -> Sequence[str] | None:
    if isinstance(names, str):
        return [name.strip(" ") for name in names.split(",") if name.strip(" ")]
    return names
