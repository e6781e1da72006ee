"""Time-series store: a log with one row per field write and last-write-wins semantics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, max_by, when

from dewline.functions.numbers import binary_flag, finite_or_null, indicator
from dewline.functions.times import TimeRange
from dewline.operators.frames import get_latest_by_key, explode_variants

DASHBOARD_MEASUREMENT = "sensor_data"
WRITER_MEASUREMENT = "sensor_prediction"

# Aggregation sorts by these columns. Time comes first because the log is already nearly sorted by
# it, and because time-ordered files allow data skipping on time range filters.
READING_KEY = ("event_time", "sensor_id", "measurement")
POINT_KEY = (*READING_KEY, "field_name")
POINT_COLUMNS = (
    "measurement",
    "sensor_id",
    "event_time",
    "field_name",
    "value_num",
    "value_str",
)
READING_FIELDS = (
    "temperature",
    "humidity",
    "status_flag",
    "status_prediction",
    "anomaly_prediction",
    "humidity_prediction",
    "location",
)
TEXT_FIELDS = ("location",)

type Choice = str | Sequence[str] | None


def filter_writes(
    writes: DataFrame, period: TimeRange | None = None, **filters: Choice
) -> DataFrame:
    """Return writes within ``period`` that match each column filter (a value or list of values).

    ``None`` leaves a column unfiltered. Values are compared as literal strings and never parsed.
    If the table is partitioned by ``event_date``, partitions outside the period are pruned.
    """
    if period:
        writes = writes.filter(period.contains("event_time"))
        if "event_date" in writes.columns:
            writes = writes.filter(period.overlaps_date("event_date"))
    for name, allowed in filters.items():
        if allowed is not None:
            values = [allowed] if isinstance(allowed, str) else list(allowed)
            writes = writes.filter(col(name).isin(values))
    return writes.select("ingest_seq", *POINT_COLUMNS)


def filter_dashboard_writes(
    writes: DataFrame, period: TimeRange | None = None, **filters: Choice
) -> DataFrame:
    """Apply ``filter_writes`` to the dashboard measurement and drop null sensor IDs."""
    filtered = filter_writes(
        writes, period, measurement=DASHBOARD_MEASUREMENT, **filters
    )
    return filtered.filter(col("sensor_id").isNotNull())


def get_latest_points(writes: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each point's latest write unchanged, with ``aggregates`` over all its writes."""
    return get_latest_by_key(writes, POINT_KEY, ["ingest_seq"], *aggregates)


def get_latest_values(writes: DataFrame) -> DataFrame:
    """Return the latest numeric ``value`` per point of one measurement, or null if non-finite."""
    return writes.groupBy("sensor_id", "event_time", "field_name").agg(
        finite_or_null(max_by("value_num", "ingest_seq")).alias("value")
    )


def field_value(field: str) -> Column:
    """Return the typed value expression for a write to ``field``."""
    if field in TEXT_FIELDS:
        return col("value_str")
    return (
        binary_flag("value_num")
        if field == "status_flag"
        else finite_or_null("value_num")
    )


def pivot(writes: DataFrame, fields: Sequence[str], *aggregates: Column) -> DataFrame:
    """Pivot to one row per reading with each field's latest value, in a single aggregation."""

    def latest_value(field: str) -> Column:
        field_seq = when(col("field_name") == field, col("ingest_seq"))
        return max_by(field_value(field), field_seq).alias(field)

    return writes.groupBy(*READING_KEY).agg(*map(latest_value, fields), *aggregates)


def to_wide_readings(writes: DataFrame) -> DataFrame:
    """Pivot writes that have a sensor ID into readings with all known fields and a field count."""
    field_name = col("field_name")
    # Limit the distinct count to unknown fields so known ones are aggregated before the shuffle.
    known_count = sum(F.max(indicator(field_name == field)) for field in READING_FIELDS)
    unknown_count = count_distinct(when(~field_name.isin(*READING_FIELDS), field_name))
    field_count = (known_count + unknown_count).cast("int").alias("field_count")
    wide = pivot(
        writes.filter(col("sensor_id").isNotNull()), READING_FIELDS, field_count
    )
    return wide.select(
        "measurement", "sensor_id", "event_time", *READING_FIELDS, "field_count"
    )


def unpivot(
    readings: DataFrame, measurement: str, fields: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Unpivot readings to one point per populated field in ``fields``, keeping ``extra_cols``."""

    def value_columns(field: str) -> Mapping[str, Column]:
        if field in TEXT_FIELDS:
            return {"value_num": lit(None).cast("double"), "value_str": col(field)}
        number = finite_or_null(col(field).cast("double"))
        return {"value_num": number, "value_str": lit(None).cast("string")}

    return readings.select(
        lit(measurement).alias("measurement"),
        "sensor_id",
        "event_time",
        explode_variants(
            "field_name", {field: value_columns(field) for field in fields}
        ),
        *extra_cols,
    ).filter(col("value_num").isNotNull() | col("value_str").isNotNull())
