"""Message topic audits: schema drift, device rule violations, offset gaps and throughput.

Redelivered messages are deduplicated. Where possible, messages are first projected to the
columns an audit needs, to avoid shuffling payloads.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    hour,
    inline,
    length,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
)

from dewline.functions.json_values import json_type, bind_once, parse_members
from dewline.functions.thresholds import CRITICAL_TEMPERATURE, WARNING_TEMPERATURE
from dewline.functions.times import HOUR, SECOND, day_of_week, epoch_millis, floor_time
from dewline.operators.frames import with_column_evaluated_once
from dewline.operators.messages import MESSAGE_KEY, WIRE_FIELDS, decode, is_reading
from dewline.operators.sequences import Sequences, last_before
from dewline.runtime import materialize


def profile_fields(messages: DataFrame) -> DataFrame:
    """Return message counts and first/last seen times per top-level field and JSON type.

    Missing declared fields get the type ``absent``. Messages with the same field names and types
    are pre-aggregated before their fields are exploded.
    """
    payload_schema = transform(
        parse_members(col("payload")),
        lambda x: struct(
            x["name"].alias("name"), json_type(x["token"]).alias("json_type")
        ),
    )
    schema_counts = (
        with_column_evaluated_once(
            messages.select(*MESSAGE_KEY, "payload", "broker_time"),
            "shape",
            payload_schema,
        )
        .filter(col("shape").isNotNull())
        .drop("payload")
        .distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("message_count"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )
    name = col("name")
    return (
        schema_counts.select("*", inline(_resolve_json_members(col("shape"))))
        .groupBy(
            name.alias("field_name"),
            "json_type",
            name.isin(*WIRE_FIELDS).alias("declared"),
        )
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _resolve_json_members(members: Column) -> Column:
    """Deduplicate members by name, keeping the last, and mark missing declared fields ``absent``."""
    absent_defaults = transform(
        lit(list(WIRE_FIELDS)),
        lambda name: struct(name.alias("name"), lit("absent").alias("json_type")),
    )
    indexed_members = transform(
        concat(absent_defaults, members),
        lambda x, i: struct(x["name"], i, x.alias("member")),
    )

    def keep_last_per_name(sorted_members: Column) -> Column:
        return F.filter(
            sorted_members,
            lambda x, i: ~x["name"].eqNullSafe(get(sorted_members, i + 1)["name"]),
        )

    return bind_once(sort_array(indexed_members)["member"], keep_last_per_name)


def count_rule_mismatches(messages: DataFrame) -> DataFrame:
    """Count messages per sensor whose derived fields don't match their timestamp or temperature."""
    flag = col("status_flag")
    temperature = col("temperature")
    checks = {
        "hour_mismatches": col("hour_of_day") != hour("event_time"),
        "day_mismatches": col("day_of_week") != day_of_week("event_time"),
        "flag_mismatches_70": flag != (temperature > WARNING_TEMPERATURE).cast("int"),
        "flag_mismatches_80": flag != (temperature > CRITICAL_TEMPERATURE).cast("int"),
    }
    return (
        decode(messages)
        .filter(is_reading())
        .withColumns(checks)
        .select(*MESSAGE_KEY, "sensor_id", *checks)
        .distinct()
        .groupBy("sensor_id")
        .agg(
            count("*").alias("message_count"),
            *(count_if(name).alias(name) for name in checks),
        )
    )


def summarize_offset_gaps(messages: DataFrame) -> DataFrame:
    """Summarize offset gaps, redeliveries and share of total messages per topic partition."""
    by_partition = Sequences.of(messages, ["partition_id"], ["msg_offset"])
    offsets = messages.groupBy(*MESSAGE_KEY).agg(
        count("*").alias("deliveries"),
        bool_and(col("msg_key").isNull()).alias("unkeyed"),
    )
    gap = coalesce(col("msg_offset") - col("previous") - 1, lit(0))
    partition_stats = materialize(
        by_partition.scan(offsets, previous=last_before("msg_offset"))
        .groupBy("partition_id")
        .agg(
            count("*").alias("message_count"),
            F.sum(col("deliveries") - 1).alias("redelivered_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            count_if(gap > 0).alias("gap_count"),
            F.sum(gap).alias("missing_offsets"),
            F.max(gap).alias("longest_gap"),
            count_if("unkeyed").alias("unkeyed_count"),
        )
    )
    total_messages = partition_stats.select(F.sum("message_count")).scalar()
    return partition_stats.withColumn(
        "message_share", col("message_count") / total_messages
    )


def compute_hourly_throughput(messages: DataFrame) -> DataFrame:
    """Compute volume, peak messages per second and device-to-broker latency per arrival hour."""
    per_second_stats = (
        decode(messages)
        .select(
            *MESSAGE_KEY,
            floor_time("broker_time", SECOND).alias("second"),
            coalesce(length("payload"), lit(0)).alias("bytes"),
            (epoch_millis("broker_time") - epoch_millis("event_time")).alias("latency"),
        )
        .distinct()
        .groupBy("second")
        .agg(
            count("*").alias("messages"),
            F.sum("bytes").alias("bytes"),
            count("latency").alias("timed"),
            F.sum(col("latency").cast("double")).alias("total_latency"),
            F.max("latency").alias("max_latency"),
        )
    )
    return per_second_stats.groupBy(floor_time("second", HOUR).alias("hour_start")).agg(
        F.sum("messages").alias("message_count"),
        F.sum("bytes").alias("payload_bytes"),
        F.max("messages").alias("peak_per_second"),
        F.sum("timed").alias("timed_count"),
        try_divide(F.sum("total_latency"), F.sum("timed")).alias("avg_latency_ms"),
        F.max("max_latency").alias("max_latency_ms"),
    )
