"""Jobs that publish, decode and audit topic messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from dewline.folders import resolve_output_dir
from dewline.operators import messages, readings, topic_audits
from dewline.operators.messages import MESSAGE_KEY, RAW_COLUMNS
from dewline.runtime import cached, materialize, ensure_parallelism
from dewline.sinks.reports import quarantine_rows
from dewline.sinks.tables import read_parquet, replace_daily_table, replace_table
from dewline.sources.tables import read_table
from dewline.sources.topics import (
    DEFAULT_BATCH_MESSAGES,
    DEFAULT_TOPIC,
    FOLDER_PARTITIONS,
    FolderTopic,
    KafkaTopic,
)


def publish_reading_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    kafka_servers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    messages_per_file: int = DEFAULT_BATCH_MESSAGES,
) -> DataFrame:
    """Compute features for each reading and publish it as a JSON message keyed by sensor.

    Messages go to the ``topic`` directory, which the streaming job can read, and also to Kafka if
    servers are given. Reruns publish only readings not yet in the directory. Returns all stored
    messages. Readings without a sensor or timestamp are quarantined in ``dropped_readings``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    raw = read_table(spark, data_dir, "sensor_readings")
    quarantine_rows(readings.get_rejected_readings(raw), base_dir, "dropped_readings")
    cleaned = readings.placed_readings(raw, *readings.POSITION_COLUMNS, "received_at")
    # A file-based topic has no broker to assign offsets, so use the gateway's IDs and timestamps.
    broker_columns = {
        "partition_id": crc32("msg_key") % FOLDER_PARTITIONS,
        "msg_offset": col("reading_id"),
        "broker_time": col("received_at"),
    }
    encoded = readings.with_message(readings.with_features(cleaned)).withColumns(
        broker_columns
    )
    output_columns = ("reading_id", *RAW_COLUMNS, "epoch_ms", "status_flag", "location")
    folder_topic = FolderTopic(spark, f"{base_dir}/topic", messages_per_file)
    unpublished = folder_topic.unpublished(
        encoded.select(*output_columns, *broker_columns)
    )
    if kafka_servers:
        # Publish to Kafka first for at-least-once delivery: a retry may send duplicates.
        unpublished = materialize(unpublished)
        KafkaTopic(spark, kafka_servers, topic).publish(unpublished)
    folder_topic.publish(unpublished)
    return read_parquet(spark, folder_topic.path, unpublished.schema).select(
        *output_columns
    )


def parse_messages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill the typed ``readings`` table from the topic; other messages go to ``quarantine``.

    A reading is a JSON object with a sensor and a timestamp. Missing or mistyped numeric fields
    default to 0 and are counted in ``filled_count``. Redelivered messages are deduplicated.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    with cached(
        messages.clear_reading_raw_bytes(_decode_distinct_messages(spark, data_dir))
    ) as decoded:
        rejected = decoded.filter(~messages.is_reading())
        quarantine_rows(
            messages.to_quarantine_records(rejected), base_dir, "quarantine"
        )
        return replace_daily_table(
            messages.to_readings(decoded), f"{base_dir}/readings"
        )


def validate_messages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Validate each message's types and ranges, and route it to ``valid`` or ``quarantine``.

    Returns each message's ``verdict``: ``empty``, ``corrupt``, ``no_sensor``, ``no_time``,
    ``wrong_type``, ``out_of_range`` or ``ok``.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    is_valid = col("verdict") == "ok"
    with cached(_decode_distinct_messages(spark, data_dir)) as decoded:
        valid = replace_table(decoded.filter(is_valid), f"{base_dir}/valid")
        invalid = quarantine_rows(
            messages.to_quarantine_records(decoded.filter(~is_valid)),
            base_dir,
            "quarantine",
        )
    output_columns = (*MESSAGE_KEY, "verdict", "sensor_id")
    return valid.select(*output_columns).unionByName(invalid.select(*output_columns))


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the topic's fields, JSON types and first-seen times to detect schema drift.

    Returns one row per top-level field and type. Declared fields also get an ``absent`` row.
    """
    return topic_audits.profile_fields(
        ensure_parallelism(read_table(spark, data_dir, "sensor_messages"))
    )


def message_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that report local time or use a different status temperature threshold.

    For each sensor, counts messages whose hour or weekday does not match their UTC timestamp,
    and messages whose status flag is inconsistent with thresholds of 70 and 80.
    """
    return topic_audits.count_rule_mismatches(
        ensure_parallelism(read_table(spark, data_dir, "sensor_messages"))
    )


def partition_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit topic partitions for offset gaps, duplicate deliveries and skew.

    Returns one row per partition. Gaps are detectable only between its min and max offsets.
    """
    return topic_audits.summarize_offset_gaps(
        read_table(spark, data_dir, "sensor_messages")
    )


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly message volume, peak per-second throughput and device-to-topic latency.

    Volume includes all messages. Latency covers only messages with a valid timestamp.
    """
    return topic_audits.compute_hourly_throughput(
        ensure_parallelism(read_table(spark, data_dir, "sensor_messages"))
    )


def _decode_distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.decode(read_table(spark, data_dir, "sensor_messages").distinct())
