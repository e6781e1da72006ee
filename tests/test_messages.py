"""Test that decoding matches Python's JSON parser and that published readings round-trip.

All payloads are synthetic, and the malformed ones are corrupted intentionally.
"""

import json
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col

from dewline.folders import resolve_read_path
from dewline.functions.times import EPOCH, FIRST_EPOCH_MS, LAST_EPOCH_MS
from dewline.operators.messages import (
    TEXT,
    VALID_RANGES,
    WIRE_FIELDS,
    decode_as_text,
    decode,
    to_readings,
)
from dewline.operators.readings import HISTORY_FEATURES
from dewline.plans.sql import render_sql
from dewline.plans.topic import jobs
from tests import awkward
from tests.support import assert_same_rows, collect_records, run_sql, table

JSON_TYPES = {str: "string", int: "integer", float: "decimal"}
FUZZ_BYTES = b"\"\\'{}[],: \t\n0123456789.eE-+nt\x00\xff\xc3"


def make_messages_df(spark, payloads):
    rows = (
        {"partition_id": 0, "msg_offset": n, "payload": payload}
        for n, payload in enumerate(payloads)
    )
    return table(spark, "sensor_messages", rows)


def refuse(constant: str):
    raise ValueError(constant)


def reference_decode(payload: bytes | None) -> dict:
    try:
        parsed = json.loads((payload or b"").decode(), parse_constant=refuse)
    except ValueError:
        parsed = None
    raw_fields = (
        {name: parsed.get(name) for name in WIRE_FIELDS}
        if isinstance(parsed, dict)
        else {}
    )
    fields = dict.fromkeys(WIRE_FIELDS) | {
        name: value if WIRE_FIELDS[name] == TEXT else float(value)
        for name, value in raw_fields.items()
        if JSON_TYPES.get(type(value)) in WIRE_FIELDS[name]
    }
    millis = fields["timestamp"]
    has_valid_time = millis is not None and FIRST_EPOCH_MS <= millis <= LAST_EPOCH_MS
    error_flags = {
        "empty": not payload,
        "corrupt": not raw_fields,
        "no_sensor": fields["sensor_id"] is None,
        "no_time": not has_valid_time,
        "wrong_type": any(
            fields[name] is None for name in raw_fields if raw_fields[name] is not None
        ),
        "out_of_range": any(
            not low <= (fields[name] or 0) <= high
            for name, (low, high) in VALID_RANGES.items()
        ),
    }
    del fields["timestamp"]
    return {
        **fields,
        "event_time": (
            EPOCH + timedelta(milliseconds=int(millis)) if has_valid_time else None
        ),
        "verdict": next(
            (error for error, failed in error_flags.items() if failed), "ok"
        ),
    }


def assert_decode_matches_reference(spark, payloads):
    expected = [
        {"msg_offset": n, **reference_decode(payload)}
        for n, payload in enumerate(payloads)
    ]
    decoded = collect_records(
        decode(make_messages_df(spark, payloads)).select(*expected[0])
    )
    for payload, actual_row, expected_row in zip(
        payloads, decoded, expected, strict=True
    ):
        assert actual_row == expected_row, payload


def test_decode_matches_reference_on_edge_case_payloads(spark):
    payloads = [
        row["payload"]
        for row in awkward.generate_messages(awkward.RandomDataGenerator(2))
    ]
    assert_decode_matches_reference(spark, payloads)


def test_decode_does_not_coerce_json_types(spark):
    values = [
        *[
            "5",
            '"5"',
            "-0",
            "5.0",
            "5e0",
            "1e999",
            "-1e999",
            "1" + "0" * 30,
            "NaN",
            "Infinity",
        ],
        *[
            "true",
            '"true"',
            "null",
            '"null"',
            "[]",
            '"[]"',
            "{}",
            '"{"',
            '""',
            '"\'"',
            '"\\""',
        ],
        *[
            '"\\\\"',
            '"$1"',
            '"a\\u0022: \\"b"',
            '{"seal": "x"}',
            '1}, {"seal": "x"',
            '"' * 3,
        ],
    ]
    payloads = [
        f'{{"sensor_id": "a", "timestamp": 1, "{name}": {value}}}'.encode()
        for name in (*WIRE_FIELDS, "seal", "_faulty")
        for value in values
    ]
    assert_decode_matches_reference(spark, payloads)


def test_decode_matches_reference_on_fuzzed_payloads(spark):
    rng = Random(3)
    originals = [
        row["payload"]
        for row in awkward.generate_messages(awkward.RandomDataGenerator(3))
        if row["payload"]
    ]
    payloads = []
    for payload in rng.choices(
        [original for original in originals if b"\\ud" not in original], k=6_000
    ):
        position = rng.randrange(len(payload) + 1)
        inserted_bytes = bytes(rng.choices(FUZZ_BYTES, k=rng.randint(0, 2)))
        payloads.append(
            payload[:position]
            + inserted_bytes
            + payload[position + rng.randint(0, 2) :]
        )
    assert_decode_matches_reference(spark, payloads)


def test_long_strings_are_not_truncated(spark):
    text = 'a "quoted" \\ word ' * 100_000
    payload = json.dumps({"sensor_id": text, "timestamp": 1, "extra": {}}).encode()
    assert_decode_matches_reference(spark, [payload, payload[: len(payload) // 2]])


def test_missing_numeric_fields_are_zero_filled_and_counted(spark):
    payload = b'{"sensor_id":"","timestamp":0,"temperature":7,"humidity":"7","hour_of_day":1.0}'
    [reading] = collect_records(to_readings(decode(make_messages_df(spark, [payload]))))
    assert (reading["temperature"], reading["humidity"], reading["hour_of_day"]) == (
        7.0,
        0.0,
        0,
    )
    assert (reading["row_id"], reading["location"], reading["filled_count"]) == (
        "_0_0",
        None,
        7,
    )


def test_invalid_utf8_replacement_matches_python(spark):
    rng = Random(4)
    alphabet = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5\xff"
    payloads = [bytes(rng.choices(alphabet, k=rng.randint(0, 6))) for _ in range(3_000)]
    texts = [
        row["payload_text"]
        for row in collect_records(decode_as_text(make_messages_df(spark, payloads)))
    ]
    assert dict(zip(payloads, texts)) == {
        payload: payload.decode(errors="replace") for payload in payloads
    }


def test_published_messages_contain_reading_features(spark, awkward_data, tmp_path):
    published_df = jobs.publish_reading_messages(
        spark, awkward_data, output_dir=str(tmp_path)
    )
    features = collect_records(run_sql(render_sql("reading_features"), awkward_data))
    messages = {row["reading_id"]: row for row in collect_records(published_df)}
    assert published_df.count() == len(features)
    for reading in features:
        message = messages[reading.pop("reading_id")]
        millis = (reading.pop("event_time") - EPOCH) // timedelta(milliseconds=1)
        payload = json.loads(message["payload"], parse_constant=refuse)
        for name in HISTORY_FEATURES:
            rounded = payload.pop(name)
            assert rounded == pytest.approx(reading.pop(name), abs=0.005 + 1e-9)
            assert rounded is None or rounded == round(rounded, 2)
        assert payload == {
            **reading,
            "timestamp": millis,
            "location": message["location"],
        }
        assert (message["msg_key"], message["epoch_ms"]) == (
            reading["sensor_id"],
            millis,
        )

    dropped_df = spark.read.parquet(
        resolve_read_path(spark, f"{tmp_path}/dropped_readings")
    )
    expected_ids = run_sql(
        "SELECT DISTINCT reading_id FROM sensor_readings", awkward_data
    )
    assert_same_rows(
        published_df.select("reading_id").union(dropped_df.select("reading_id")),
        expected_ids,
    )


@pytest.mark.parametrize(
    ("job", "kept_in"),
    [(jobs.parse_messages, "readings"), (jobs.validate_messages, "valid")],
)
def test_every_message_is_accepted_or_quarantined_with_raw_payload(
    spark, awkward_data, tmp_path, job, kept_in
):
    for _ in range(2):
        job(spark, awkward_data, output_dir=str(tmp_path))
    accepted_df, quarantine_df = (
        spark.read.parquet(resolve_read_path(spark, f"{tmp_path}/{name}"))
        for name in (kept_in, "quarantine")
    )
    raw_df = spark.read.parquet(f"{awkward_data}/sensor_messages.parquet").distinct()
    assert accepted_df.count() + quarantine_df.count() == raw_df.count()
    assert quarantine_df.select(*raw_df.columns).exceptAll(raw_df).isEmpty()
    assert quarantine_df.filter(col("verdict") == "ok").isEmpty()
