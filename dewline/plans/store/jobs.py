"""Jobs that write, compact and read the time-series store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, lit, when

from dewline.folders import resolve_output_dir
from dewline.functions.times import TimeRange
from dewline.operators import consolidation, points, sketches
from dewline.operators.points import POINT_COLUMNS, WRITER_MEASUREMENT
from dewline.operators.readings import MEASURED_COLUMNS, placed_readings
from dewline.plans import SNAPSHOT_TIME
from dewline.sinks.tables import replace_daily_table
from dewline.sources.tables import get_keyed_table, read_table


def write_sensor_points(
    spark: SparkSession,
    data_dir: str,
    *,
    measurement: str = WRITER_MEASUREMENT,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert readings into ``sensor_points`` as one point per field, keeping the latest reading.

    Missing values are skipped. The job is idempotent and returns the stored points.
    ``output_dir`` can then be used as the data directory for ``scan_points``.
    """
    readings = placed_readings(read_table(spark, data_dir, "sensor_readings"))
    field_index = array_position(lit(list(MEASURED_COLUMNS)), col("field_name")) - 1
    version_columns = {
        **dict.fromkeys(consolidation.MERGED_POINT_VERSION, lit(None)),
        "ingest_seq": col("reading_id") * len(MEASURED_COLUMNS) + field_index,
    }
    table = get_keyed_table(
        spark, resolve_output_dir(spark, output_dir), "sensor_points"
    )
    table.merge(
        points.unpivot(
            readings, measurement, MEASURED_COLUMNS, "reading_id"
        ).withColumns(version_columns)
    )
    return table.read().select(*POINT_COLUMNS).drop("value_str")


def compact_points(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compact the write log to one row per point, partitioned by day.

    The result is stored as ``sensor_points.parquet``, so ``output_dir`` can be used as the data
    directory for the dashboard jobs, which then benefit from partition pruning.
    """
    writes = read_table(spark, data_dir, "sensor_points")
    latest_points = points.get_latest_points(
        points.filter_writes(writes), count("*").alias("write_count")
    )
    return replace_daily_table(
        latest_points, f"{resolve_output_dir(spark, output_dir)}/sensor_points.parquet"
    )


def scan_points(
    spark: SparkSession,
    data_dir: str,
    *,
    measurement: str = WRITER_MEASUREMENT,
    now: datetime = SNAPSHOT_TIME,
    days: int = 7,
    start: datetime | None = None,
    field_name: str | None = "temperature",
    sensor_id: str | None = None,
) -> DataFrame:
    """Return a measurement's current points, optionally filtered by field and sensor.

    The time range ends at ``now`` and begins at ``start``, which defaults to ``days`` earlier.
    """
    writes = points.filter_writes(
        read_table(spark, data_dir, "sensor_points"),
        TimeRange(start, now) if start else TimeRange.before(now, days=days),
        measurement=measurement,
        field_name=field_name,
        sensor_id=sensor_id,
    )
    latest_points = points.get_latest_points(writes).drop("measurement")
    return latest_points if field_name is None else latest_points.drop("field_name")


def pivot_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot points from one row per field to one wide row per reading.

    Each column holds the field's latest write. ``field_count`` includes fields without a column.
    """
    return points.to_wide_readings(read_table(spark, data_dir, "sensor_points"))


def index_to_points(
    spark: SparkSession,
    data_dir: str,
    *,
    index_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert indexed documents into the time-series store so dashboards show live results.

    Documents are read from ``index_dir`` (e.g. the streaming job's output), defaulting to
    ``data_dir``. They overwrite points with the same sensor, time and field, and ``origin`` records
    each value's source. ``output_dir`` can then be used as the dashboards' data directory.
    """
    stored_points = consolidation.normalize_stored_points(
        read_table(spark, data_dir, "sensor_points")
    )
    index_points = consolidation.documents_to_points(
        read_table(spark, index_dir or data_dir, "index_docs")
    )
    table = get_keyed_table(
        spark, resolve_output_dir(spark, output_dir), "sensor_points"
    )
    table.merge(stored_points.unionByName(index_points))
    origin = when(col("row_id").isNull(), "store").otherwise("index").alias("origin")
    output_columns = ("sensor_id", "event_time", "field_name", "value_num", "value_str")
    return table.read().select(*output_columns, origin)


def unify_reading_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union readings from the gateway, the index and the time-series store.

    ``origin`` and ``origin_id`` identify the source record. Columns missing from a source are null.
    """
    return consolidation.union_sources(
        read_table(spark, data_dir, "sensor_readings"),
        read_table(spark, data_dir, "index_docs"),
        read_table(spark, data_dir, "sensor_points"),
    )


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active sensors per hour and over the trailing 24 hours.

    A drop indicates that some sensors have stopped reporting. The write count is exact.
    """
    return sketches.active_sensors(read_table(spark, data_dir, "sensor_points"))
