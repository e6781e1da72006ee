"""Decoding and validation of topic messages. All transforms are stateless and work on streams."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    struct,
    when,
)

from dewline.functions import json_values
from dewline.functions.numbers import indicator
from dewline.functions.times import from_epoch_millis
from dewline.operators.frames import with_column_evaluated_once

MESSAGE_KEY = ("partition_id", "msg_offset")
RAW_COLUMNS = ("msg_key", "payload")

# Accepted JSON types for each kind of schema field.
TEXT = ("string",)
INTEGER = ("integer",)
NUMBER = ("integer", "decimal")
SPARK_TYPES = {TEXT: "string", INTEGER: "bigint", NUMBER: "double"}

# Wire schema of a reading.
WIRE_FIELDS = {
    "sensor_id": TEXT,
    "temperature": NUMBER,
    "humidity": NUMBER,
    "timestamp": INTEGER,
    "hour_of_day": INTEGER,
    "day_of_week": INTEGER,
    "temp_change_rate": NUMBER,
    "humidity_change_rate": NUMBER,
    "avg_temp_last_5min": NUMBER,
    "status_flag": INTEGER,
    "location": TEXT,
}
FILLED_FIELDS = tuple(
    name
    for name, json_types in WIRE_FIELDS.items()
    if json_types != TEXT and name != "timestamp"
)
VALID_RANGES = {
    "temperature": (0, 100),
    "humidity": (0, 100),
    "hour_of_day": (0, 23),
    "day_of_week": (0, 6),
    "status_flag": (0, 1),
}


def decode(messages: DataFrame) -> DataFrame:
    """Parse each message, adding the wire schema fields, ``event_time`` and a ``verdict``.

    A field is null if it is missing or has the wrong type; integers and decimals both become
    doubles. The verdict is the first match among empty, corrupt, no_sensor, no_time, wrong_type
    and out_of_range, or ok if none applies.
    """
    payload = col("payload")
    field_types = {
        name: SPARK_TYPES[json_types] for name, json_types in WIRE_FIELDS.items()
    }
    fields = coalesce(
        _extract_parsed_fields(json_values.parse_flat_object(payload, field_types)),
        json_values.bind_once(
            json_values.parse_fields(payload, WIRE_FIELDS), _extract_type_checked_fields
        ),
    )
    return (
        with_column_evaluated_once(messages, "fields", fields)
        .select("*", "fields.*")
        .withColumn("event_time", from_epoch_millis("timestamp"))
        .withColumn("verdict", _classify_message())
        .drop("fields", "timestamp", "mistyped")
    )


def _extract_parsed_fields(parsed: Column) -> Column:
    """Cast ``parsed`` to the schema returned by ``_extract_type_checked_fields``.

    The parser's null error marker becomes ``mistyped``.
    """
    ddl_fields = (
        f"{name} {'string' if json_types == TEXT else 'double'}"
        for name, json_types in WIRE_FIELDS.items()
    )
    return parsed.cast(f"struct<{', '.join(ddl_fields)}, mistyped boolean>")


def _extract_type_checked_fields(tokens: Column) -> Column:
    values, type_mismatches = [], []
    for name, json_types in WIRE_FIELDS.items():
        token = tokens[name]
        has_valid_type = json_values.has_json_type(token, json_types)
        extract_value = (
            json_values.string_value if json_types == TEXT else json_values.number_value
        )
        values.append(when(has_valid_type, extract_value(token)).alias(name))
        type_mismatches.append(~has_valid_type)
    return when(
        tokens.isNotNull(),
        struct(*values, reduce(or_, type_mismatches).alias("mistyped")),
    )


def _classify_message() -> Column:
    range_violations = (
        ~col(name).between(*bounds) for name, bounds in VALID_RANGES.items()
    )
    return (
        when(~has_payload(), "empty")
        .when(col("fields").isNull(), "corrupt")
        .when(col("sensor_id").isNull(), "no_sensor")
        .when(col("event_time").isNull(), "no_time")
        .when(col("mistyped"), "wrong_type")
        .when(reduce(or_, range_violations), "out_of_range")
        .otherwise("ok")
    )


def has_payload() -> Column:
    """Check whether the message payload is non-null and non-empty."""
    return col("payload").isNotNull() & (length("payload") > 0)


def is_reading() -> Column:
    """Check whether a decoded message has the sensor id and event time that a reading requires."""
    return col("sensor_id").isNotNull() & col("event_time").isNotNull()


def clear_reading_raw_bytes(decoded_df: DataFrame) -> DataFrame:
    """Null out the raw bytes of readings before caching. Only quarantined messages need them."""
    return decoded_df.withColumns(
        {name: when(~is_reading(), col(name)) for name in RAW_COLUMNS}
    )


def with_defaults(decoded_df: DataFrame) -> DataFrame:
    """Fill missing numbers with 0, count them in ``filled_count`` and add ``row_id``.

    The row id combines the sensor id with the message's partition and offset, so a redelivered
    message gets the same id.
    """
    numeric_cols = {
        name: col(name).try_cast("int") if WIRE_FIELDS[name] == INTEGER else col(name)
        for name in FILLED_FIELDS
    }
    return decoded_df.withColumns(
        {
            "row_id": concat_ws("_", "sensor_id", *MESSAGE_KEY),
            "filled_count": reduce(
                add, (indicator(value.isNull()) for value in numeric_cols.values())
            ),
            **{name: coalesce(value, lit(0)) for name, value in numeric_cols.items()},
        }
    )


def to_readings(decoded_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select readings from decoded messages, apply ``with_defaults`` and keep ``extra_cols``."""
    return with_defaults(decoded_df.filter(is_reading())).select(
        "row_id",
        "sensor_id",
        "event_time",
        *FILLED_FIELDS,
        "location",
        "filled_count",
        *extra_cols,
    )


def to_quarantine_records(decoded_df: DataFrame) -> DataFrame:
    """Select the topic position, verdict and raw bytes needed to debug and replay a bad message."""
    return decoded_df.select(
        *MESSAGE_KEY, "broker_time", "verdict", "sensor_id", *RAW_COLUMNS
    )


def decode_as_text(messages: DataFrame) -> DataFrame:
    """Decode the key and payload as UTF-8, replacing invalid bytes with U+FFFD."""
    return messages.select(
        *MESSAGE_KEY,
        make_valid_utf8(col("msg_key").cast("string")).alias("key_text"),
        make_valid_utf8(col("payload").cast("string")).alias("payload_text"),
    )
