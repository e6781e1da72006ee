"""Batch responses to logged dashboard requests, each with its own time range and windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sequence,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from dewline.functions.numbers import floor_divide, floor_to_multiple
from dewline.functions.series import Grid, collect_slots, densify_series
from dewline.functions.times import (
    DAY,
    HOUR,
    TimeRange,
    epoch_micros,
    parse_resolution_column,
)
from dewline.operators.dashboard import CHARTED_FIELDS
from dewline.operators.frames import salted_join
from dewline.operators.intervals import compute_interval_means
from dewline.operators.points import get_latest_values, filter_dashboard_writes, pivot
from dewline.runtime import MAX_BROADCAST_HASHES, materialize, get_shuffle_partitions

# Defaults for omitted request parameters.
DEFAULT_HOURS = 24
DEFAULT_DAYS = 7
DEFAULT_RESOLUTION = "15m"
DEFAULT_FIELD = "temperature"

# Logged requests that exceed these limits are marked invalid or refused.
MAX_WINDOWS = 10_000
MAX_COMPARISON_DAYS = 400
WEEK = 7 * DAY
SERIES_KEY = ("sensor_id", "field_name")
TREND_LINES = dict(
    zip(CHARTED_FIELDS, ("temperatures", "humidities", "anomaly_scores"))
)


def _request_grid() -> Grid:
    return Grid(col("start"), col("stop"), col("step"))


def _grid_columns(lookback: Column, step: Column) -> list[Column]:
    stop = epoch_micros("requested_at")
    return [(stop - lookback).alias("start"), stop.alias("stop"), step.alias("step")]


def _repartition_requests(requests: DataFrame) -> DataFrame:
    """Repartition the log, which may fit in one split but explodes to many windows per request."""
    num_partitions = get_shuffle_partitions(requests.sparkSession)
    return materialize(requests.repartition(num_partitions, "request_id", "sensor_id"))


def _get_requested_period(requests: DataFrame) -> TimeRange | None:
    """Return the time range to scan for all requests, or ``None`` if empty or on date overflow."""
    start, stop = requests.select(F.min("start"), F.max("stop")).first()
    try:
        return None if start is None else TimeRange.between(start, stop)
    except OverflowError:
        return None


def _filter_requested_writes(
    requests: DataFrame, writes: DataFrame, **filters: Sequence[str]
) -> DataFrame:
    """Filter writes by requested period, and by requested sensors if few enough to broadcast."""
    period_writes = filter_dashboard_writes(
        writes, _get_requested_period(requests), **filters
    )
    sensors = requests.select(xxhash64("sensor_id").alias("_wanted")).distinct()
    hashes = sensors.limit(MAX_BROADCAST_HASHES + 1).toArrow()
    if len(hashes) > MAX_BROADCAST_HASHES:
        return period_writes
    join_condition = xxhash64("sensor_id") == col("_wanted")
    broadcast_hashes = broadcast(requests.sparkSession.createDataFrame(hashes))
    return period_writes.join(broadcast_hashes, join_condition, "left_semi")


def _compute_window_means(
    requests: DataFrame,
    slots: Column,
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Compute means per request, key and ``slot`` for the non-empty windows in ``slots``."""
    grid, slot = _request_grid(), col("slot")
    windows = requests.withColumn("slot", explode(slots)).select(
        "request_id",
        *keys,
        slot,
        grid.start_of(slot).alias("from_us"),
        grid.stop_of(slot).alias("to_us"),
    )
    return compute_interval_means(windows, df, keys, value_cols, salt_by="request_id")


def _compute_inner_hour_means(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Compute means for each request's hourly windows, excluding the first and last.

    The output matches ``_compute_window_means``. These windows are full clock hours shared by all
    requests, so they are aggregated once and joined to the requests in weekly buckets.
    """
    # A nullable join key adds a filter to the scan, preventing reuse by the first and last windows.
    week = zeroifnull(floor_divide("hour", WEEK))
    weekly_buckets = (
        points.groupBy(
            *SERIES_KEY,
            floor_to_multiple(epoch_micros("event_time"), HOUR).alias("hour"),
        )
        .agg(avg("value").alias("value"))
        .groupBy(*SERIES_KEY, week.alias("week"))
        .agg(collect_list(struct("hour", "value")).alias("hours"))
    )
    grid = _request_grid()
    covered_weeks = sequence(
        floor_divide(grid.start, WEEK), floor_divide(grid.stop, WEEK)
    )
    request_weeks = requests.withColumn("week", explode(covered_weeks))
    return (
        salted_join(
            request_weeks, weekly_buckets, [*SERIES_KEY, "week"], salt_by="request_id"
        )
        .select(*requests.columns, inline("hours"))
        .withColumn("slot", grid.slot_of(col("hour")))
        .filter(col("slot").between(1, grid.size - 2))
        .select("request_id", *SERIES_KEY, "slot", "value")
    )


def build_trend_responses(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Return each trend request's outcome (ok, not_found or invalid) and gap-filled series."""
    hours = coalesce("lookback_hours", lit(DEFAULT_HOURS)).cast("bigint")
    step = parse_resolution_column(coalesce("resolution", lit(DEFAULT_RESOLUTION)))
    is_valid = (
        col("sensor_ids").isNotNull()
        & (hours >= 1)
        & (hours * (HOUR / MAX_WINDOWS) <= step)
    )
    parsed_requests = requests.filter(col("endpoint") == "trends").select(
        "request_id",
        col("sensor_ids").alias("sensor_id"),
        coalesce(is_valid, lit(False)).alias("valid"),
        *_grid_columns(hours * HOUR, step),
    )
    trend_requests = _repartition_requests(parsed_requests)
    valid_requests = trend_requests.filter("valid")
    readings = pivot(_filter_requested_writes(valid_requests, writes), CHARTED_FIELDS)
    grid = _request_grid()
    means = (
        _compute_window_means(
            valid_requests, grid.slots, readings, ["sensor_id"], CHARTED_FIELDS
        )
        .groupBy("request_id")
        .agg(*(collect_slots(field).alias(field) for field in CHARTED_FIELDS))
    )

    has_data = col("temperature").isNotNull()
    outcome = when(has_data, "ok").when(col("valid"), "not_found").otherwise("invalid")
    return trend_requests.join(means, "request_id", "left").select(
        "request_id",
        outcome.alias("outcome"),
        when(has_data, grid.window_ends).alias("window_ends"),
        *(
            when(has_data, densify_series(field, grid.size, fill_previous=True)).alias(
                line
            )
            for field, line in TREND_LINES.items()
        ),
    )


def validate_comparison_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults to comparison requests and add a ``refusal`` reason to invalid ones."""
    days = col("lookback_days")
    field = col("field_name")
    refusal = when(~field.isin(*CHARTED_FIELDS), "unknown_field").when(
        ~days.between(1, MAX_COMPARISON_DAYS), "bad_lookback"
    )
    return (
        requests.filter(col("endpoint") == "historical")
        .fillna({"lookback_days": DEFAULT_DAYS, "field_name": DEFAULT_FIELD})
        .select(
            "request_id",
            "requested_at",
            "sensor_ids",
            days,
            field,
            refusal.alias("refusal"),
        )
    )


def build_comparison_responses(comparisons: DataFrame, writes: DataFrame) -> DataFrame:
    """Compute hourly means for each valid request and each requested sensor that has data.

    ``comparisons`` is the output of ``validate_comparison_requests``.
    """
    trimmed_ids = transform(split("sensor_ids", ","), lambda sensor_id: trim(sensor_id))
    sensor_ids = array_except(trimmed_ids, lit([""]))
    valid_requests = comparisons.filter(col("refusal").isNull()).select(
        "request_id",
        explode(sensor_ids).alias("sensor_id"),
        "field_name",
        *_grid_columns(col("lookback_days") * DAY, lit(HOUR)),
    )
    requests = _repartition_requests(valid_requests)
    points = get_latest_values(
        _filter_requested_writes(requests, writes, field_name=CHARTED_FIELDS)
    )
    grid = _request_grid()
    means = (
        _compute_window_means(
            requests, array(lit(0), grid.size - 1), points, SERIES_KEY, ["value"]
        )
        .unionByName(_compute_inner_hour_means(requests, points))
        .groupBy("request_id", *SERIES_KEY)
        .agg(collect_slots("value").alias("value"))
    )
    return requests.join(means.hint("merge"), ["request_id", *SERIES_KEY]).select(
        "request_id",
        *SERIES_KEY,
        grid.window_ends.alias("window_ends"),
        densify_series("value", grid.size, fill_previous=False).alias("means"),
    )
