"""Schemas and readers for the stored tables. All timestamps are UTC."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from dewline.folders import resolve_read_path
from dewline.operators.consolidation import MERGED_POINT_VERSION
from dewline.operators.documents import PREDICTION_COLUMNS
from dewline.operators.points import POINT_KEY
from dewline.sinks.tables import EVENT_DATE, KeyedTable

DOCUMENT_SCHEMA = (
    "row_id string, sensor_id string, event_time timestamp_ntz, temperature double,"
    " humidity double, status_flag int, status_prediction double, anomaly_prediction double,"
    " humidity_prediction double, location string"
)
SAMPLE_SCHEMA = (
    "temperature double, humidity double, hour_of_day int, day_of_week int,"
    " temp_change_rate double, humidity_change_rate double, avg_temp_last_5min double,"
    " status_flag int"
)

SCHEMAS = {
    "sensor_readings": (
        "reading_id bigint, sensor_id string, event_time timestamp_ntz, temperature double,"
        " humidity double, latitude double, longitude double, received_at timestamp_ntz"
    ),
    "sensor_messages": (
        "msg_offset bigint, partition_id bigint, msg_key binary, payload binary,"
        " broker_time timestamp_ntz"
    ),
    "sensor_points": (
        "ingest_seq bigint, measurement string, sensor_id string, event_time timestamp_ntz,"
        " field_name string, value_num double, value_str string"
    ),
    "index_docs": f"{DOCUMENT_SCHEMA}, indexed_at timestamp_ntz",
    "index_writes": f"write_seq bigint, batch_id bigint, {DOCUMENT_SCHEMA}",
    "model_outputs": "row_id string, model_name string, prediction double, scored_at timestamp_ntz",
    "training_lines": "file_name string, line_no bigint, line_text string",
    "training_samples": f"sample_id bigint, {SAMPLE_SCHEMA}",
    "dashboard_requests": (
        "request_id bigint, requested_at timestamp_ntz, endpoint string, sensor_ids string,"
        " lookback_hours int, lookback_days int, resolution string, field_name string"
    ),
    "alert_rules": (
        "rule_id bigint, rule_name string, sensor_id string, metric string, comparison string,"
        " threshold double, enabled boolean"
    ),
}
# Tables maintained by upserts, mapped to their (stored schema, key columns, version columns).
UPSERT_TABLES = {
    "index_docs": (SCHEMAS["index_docs"], ("row_id",), ("indexed_at",)),
    "sensor_points": (
        f"{SCHEMAS['sensor_points']}, indexed_at timestamp_ntz, row_id string",
        POINT_KEY,
        MERGED_POINT_VERSION,
    ),
}
# Columns that the live job adds to documents, and the settings that control how other jobs use them.
LIVE_COLUMNS = "anomaly_score double, used_fallback boolean"
ANOMALY_COLUMN_SETTING = "spark.dewline.anomalyColumn"
ANOMALY_COLUMNS = ("anomaly_prediction", "anomaly_score")
IGNORE_FALLBACKS_SETTING = "spark.dewline.ignoreStandIns"


def get_keyed_table(
    spark: SparkSession, data_dir: str, name: str, extended_schema: str | None = None
) -> KeyedTable:
    """Return one of the ``UPSERT_TABLES``, at the path that ``read_table`` reads from."""
    schema, key_columns, version_columns = UPSERT_TABLES[name]
    path = f"{data_dir}/{name}.parquet"
    return KeyedTable(
        spark,
        path,
        extended_schema or schema,
        key_columns,
        version_columns,
        day_of="event_time",
    )


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table's data files, at or under ``<data_dir>/<name>.parquet``."""
    path = f"{data_dir}/{name}.parquet"
    return (
        path if _is_upserted(spark, data_dir, name) else resolve_read_path(spark, path)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Upsert tables return only the latest row per key.

    Tables partitioned by day also include the ``event_date`` column.
    """
    return (
        _read_index_documents(spark, data_dir)
        if name == "index_docs"
        else _current(spark, data_dir, name)
    )


def _read_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the index documents with the predictions selected by the session config.

    The live job stores a class in ``anomaly_prediction`` and its probability in ``anomaly_score``.
    Thresholds and curves need the probability. Documents without one keep their prediction.
    """
    anomaly_column = spark.conf.get(ANOMALY_COLUMN_SETTING, ANOMALY_COLUMNS[0])
    if anomaly_column not in ANOMALY_COLUMNS:
        raise ValueError(f"{ANOMALY_COLUMN_SETTING} must be one of {ANOMALY_COLUMNS}")
    documents = _current(
        spark, data_dir, "index_docs", f"{SCHEMAS['index_docs']}, {LIVE_COLUMNS}"
    )
    if anomaly_column != "anomaly_prediction":
        documents = documents.withColumn(
            "anomaly_prediction", coalesce(*ANOMALY_COLUMNS[::-1])
        )
    if spark.conf.get(IGNORE_FALLBACKS_SETTING, "false").lower() == "true":
        is_from_model = ~col("used_fallback").eqNullSafe(True)
        documents = documents.withColumns(
            {name: when(is_from_model, col(name)) for name in PREDICTION_COLUMNS}
        )
    return documents.drop("anomaly_score", "used_fallback")


def _current(
    spark: SparkSession, data_dir: str, name: str, extended_schema: str | None = None
) -> DataFrame:
    schema = extended_schema or SCHEMAS[name]
    if _is_upserted(spark, data_dir, name):
        latest_df = get_keyed_table(spark, data_dir, name, extended_schema).read(
            dated=True
        )
        return latest_df.select(*StructType.fromDDL(schema).names, EVENT_DATE)
    return spark.read.schema(schema).parquet(
        resolve_read_path(spark, f"{data_dir}/{name}.parquet")
    )


def _is_upserted(spark: SparkSession, data_dir: str, name: str) -> bool:
    return (
        name in UPSERT_TABLES and not get_keyed_table(spark, data_dir, name).is_plain()
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table stored as a directory that receives new files over time."""
    return stream_files(spark, resolve_table_path(spark, data_dir, name), SCHEMAS[name])


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    glob_filter: str = "*",
) -> DataFrame:
    """Stream existing and new Parquet files under ``path``, regardless of file age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path, recursiveFileLookup=True, pathGlobFilter=glob_filter)
