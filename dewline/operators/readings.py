"""Raw gateway readings: cleaning, model features, row IDs and outgoing messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    hour,
    lit,
    struct,
    to_json,
    when,
)

from dewline.functions.locations import format_location
from dewline.functions.numbers import finite_or_null, finite_columns
from dewline.functions.thresholds import WARNING_TEMPERATURE, status_flag
from dewline.functions.times import MINUTE, day_of_week, epoch_millis
from dewline.operators.frames import explode_variants
from dewline.operators.rolling import Span, with_rolling_stats
from dewline.operators.sequences import (
    RunningAggregate,
    Sequences,
    last_before,
    sum_before,
)

MEASURED_COLUMNS = ("temperature", "humidity")
POSITION_COLUMNS = ("latitude", "longitude")
CHANGE_RATES = {"temperature": "temp_change_rate", "humidity": "humidity_change_rate"}
HISTORY_FEATURES = (*CHANGE_RATES.values(), "avg_temp_last_5min")
LAST_FIVE_MINUTES = Span(-5 * MINUTE, 0)


def placed_readings(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Drop readings missing a sensor ID or event time, and replace non-finite numbers with null.

    Keeps the identifiers, the measured values and ``extra_cols``. Does not deduplicate.
    """
    return (
        raw.filter(col("sensor_id").isNotNull() & col("event_time").isNotNull())
        .select(
            "reading_id",
            "sensor_id",
            "event_time",
            *finite_columns(*MEASURED_COLUMNS),
            *extra_cols,
        )
        .withColumns(
            {
                name: finite_or_null(name)
                for name in POSITION_COLUMNS
                if name in extra_cols
            }
        )
    )


def get_rejected_readings(raw: DataFrame) -> DataFrame:
    """Return the distinct readings that ``placed_readings`` drops, with a rejection ``reason``."""
    no_sensor = col("sensor_id").isNull()
    no_time = col("event_time").isNull()
    reason = when(no_sensor, "no_sensor").otherwise("no_time")
    return raw.filter(no_sensor | no_time).distinct().withColumn("reason", reason)


def unpivot_measured_values(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot finite measured values into ``metric`` and ``value``, keeping ``extra_cols``."""
    exploded = explode_variants(
        "metric", {name: {"value": finite_or_null(name)} for name in MEASURED_COLUMNS}
    )
    return df.select(*extra_cols, exploded).filter(col("value").isNotNull())


def previous_values() -> RunningAggregate:
    """Return a running aggregate for the previous row's measured values, including nulls."""
    return last_before(struct(*MEASURED_COLUMNS))


def change_rates(previous: Column) -> dict[str, Column]:
    """Return each measured value's delta from ``previous``, or 0 if either value is null."""
    return {
        rate: coalesce(col(name) - previous[name], lit(0.0))
        for name, rate in CHANGE_RATES.items()
    }


def with_features(
    readings: DataFrame,
    history_of: Sequence[str] = ("sensor_id",),
    flag_above: float = WARNING_TEMPERATURE,
) -> DataFrame:
    """Add calendar fields, change rates, the five-minute average and the status flag.

    Training, backfill and streaming share this function to keep their features consistent.
    Rows are deduplicated. History features are partitioned by the ``history_of`` columns and
    ordered by ``event_time`` and ``reading_id``.
    """
    with_stats = with_rolling_stats(
        readings,
        keys=history_of,
        tiebreak=["reading_id"],
        value="temperature",
        spans={"recent": LAST_FIVE_MINUTES},
        running={"previous": previous_values()},
        drop_repeats=True,
    )
    return with_stats.withColumns(
        {
            "hour_of_day": hour("event_time"),
            "day_of_week": day_of_week("event_time"),
            **change_rates(col("previous")),
            "avg_temp_last_5min": col("recent.mean"),
            "status_flag": status_flag("temperature", flag_above),
        }
    ).drop("previous", "recent")


def compute_fleet_features(raw: DataFrame) -> DataFrame:
    """Compute change rates and the five-minute average over all sensors as a single series."""
    id_cols = ("reading_id", "sensor_id", "event_time")
    readings = raw.filter(col("event_time").isNotNull()).select(
        *id_cols, *finite_columns(*MEASURED_COLUMNS)
    )
    return with_features(readings, history_of=()).select(*id_cols, *HISTORY_FEATURES)


def compute_non_null_features(raw: DataFrame) -> DataFrame:
    """Compute non-null features by first dropping readings with a missing measured value."""
    return with_features(placed_readings(raw).dropna(subset=MEASURED_COLUMNS))


def assign_sequential_ids(raw: DataFrame) -> DataFrame:
    """Number each sensor's readings from 1 by event time, nulls last, and build their row IDs."""
    readings = raw.filter(col("sensor_id").isNotNull()).select(
        "sensor_id",
        col("event_time").isNull().alias("untimed"),
        "event_time",
        "reading_id",
    )
    by_sensor = Sequences.of(
        readings, ["sensor_id"], ["untimed", "event_time", "reading_id"]
    )
    serial_no = col("earlier") + 1
    return by_sensor.scan(readings.distinct(), earlier=sum_before(lit(1))).select(
        "reading_id",
        "sensor_id",
        serial_no.alias("serial_no"),
        concat_ws("_", "sensor_id", serial_no).alias("row_id"),
    )


def with_message(features: DataFrame) -> DataFrame:
    """Add a JSON ``payload`` and its ``msg_key`` to readings that have features and a position."""
    fields = struct(
        "sensor_id",
        *MEASURED_COLUMNS,
        col("epoch_ms").alias("timestamp"),
        "hour_of_day",
        "day_of_week",
        *(F.round(name, 2).alias(name) for name in HISTORY_FEATURES),
        "status_flag",
        "location",
    )
    formatted_cols = {
        "epoch_ms": epoch_millis("event_time"),
        "location": format_location(*POSITION_COLUMNS),
    }
    return features.withColumns(formatted_cols).withColumns(
        {
            "msg_key": col("sensor_id"),
            "payload": to_json(fields, {"ignoreNullFields": "false"}),
        }
    )
