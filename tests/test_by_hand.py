"""Test jobs against hand-computed results on small inputs with ties, nulls and boundary values."""

import json
import math

import pytest

from dewline.operators.training_lines import FEATURE_COLUMNS
from dewline.plans.catalog import JOBS
from tests.support import INF, NAN, assert_same_rows, timestamp_at, write_tables


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_payload(**fields) -> bytes:
    return json.dumps(
        {"sensor_id": "a", "timestamp": 1_706_572_800_000, **fields}
    ).encode()


HALF_SECOND = timestamp_at(seconds=0.5)
ONE_AM = timestamp_at(hours=1)
DOCUMENTS = make_rows(
    "row_id sensor_id event_time temperature status_flag status_prediction anomaly_prediction"
    " humidity humidity_prediction location",
    ("d1", "a", ONE_AM, 81, 1, 0.9, 0.8, 50, 53, "90, -0.5"),
    ("d2", "a", ONE_AM, 80, 0, 0.5, 0.8, 50, 46, "\t90 ,-10\n"),
    ("d3", "a", timestamp_at(minutes=59), 70, 1, 0.5, 0.1, None, 50, "90.1, 0"),
    ("d4", None, timestamp_at(), 71, 0, 0.95, NAN, 0, 0, "90,-1"),
    ("d5", "b", HALF_SECOND, None, 2, 1, 1, 110, 109, " "),
    ("d6", "b", timestamp_at(days=1), NAN, 1, 1, None, 40, INF, "1e1, 2"),
)
OUTPUTS = make_rows(
    "row_id model_name prediction scored_at",
    ("d1", "status", 0.1, timestamp_at()),
    ("d1", "status", 0.7, ONE_AM),
    ("d1", "status", 0.2, ONE_AM),
    ("d1", "humidity", 47, timestamp_at()),
    ("d2", "status", None, timestamp_at()),
    ("d2", "status", NAN, timestamp_at()),
    ("d3", "status", 0.6, timestamp_at()),
    ("lost", "anomaly", None, timestamp_at()),
    ("lost", "Status", 1, timestamp_at()),
)
WRITES = make_rows(
    "row_id sensor_id event_time temperature humidity",
    ("d1", "a", ONE_AM, 81, 50),
    ("d6", "b", timestamp_at(days=1), None, 40),
    *[("d2", "a", None, 80, 50)] * 2,
    ("new", "a", None, 1, 1),
    ("new", "A", None, 1, 1),
)
READINGS = make_rows(
    "reading_id sensor_id event_time temperature humidity",
    *[(1, "a", timestamp_at(), 70, 10)] * 2,
    (3, "a", timestamp_at(minutes=5), 81, NAN),
    (2, "a", timestamp_at(minutes=5), 80, 30),
    (4, None, timestamp_at(minutes=5, microseconds=1), 40, 5),
    (5, "", ONE_AM, None, None),
    (0, "a", None, 500, 500),
)
POINTS = make_rows(
    "ingest_seq measurement sensor_id event_time field_name value_num value_str",
    (9, "sensor_data", "a", timestamp_at(), "temperature", 10, None),
    (1, "sensor_data", "a", timestamp_at(), "temperature", 99, None),
    (2, "sensor_data", "a", timestamp_at(), "humidity", 5, None),
    (3, "sensor_data", "a", timestamp_at(), "humidity", None, "6"),
    (4, "sensor_data", "a", timestamp_at(seconds=59), "temperature", 20, None),
    (5, "sensor_data", "a", timestamp_at(minutes=5), "temperature", 60, None),
    (6, "sensor_data", None, timestamp_at(), "location", None, "here"),
    (7, "Sensor_Data", "a", timestamp_at(), "status_flag", 2, None),
    (8, "Sensor_Data", "a", timestamp_at(), "battery_pct", 50, None),
)
PAYLOADS = (
    make_payload(temperature=70, status_flag=1, hour_of_day=0, day_of_week=2),
    make_payload(
        temperature=80.0, status_flag=1, hour_of_day=1, day_of_week="2", Temperature=[]
    ),
    make_payload(
        temperature=None, status_flag=1, day_of_week=0, timestamp=1_706_572_802_000
    ),
)
MESSAGES = make_rows(
    "partition_id msg_offset msg_key payload broker_time",
    *[(0, 1, None, PAYLOADS[0], timestamp_at())] * 2,
    (0, 3, b"", PAYLOADS[1], timestamp_at(seconds=0.9999)),
    (0, 7, b"a", PAYLOADS[2], timestamp_at(seconds=1)),
    (1, 7, b"a", None, ONE_AM),
)
# Tuple values follow the column order of each job's result.
EXPECTED_RESULTS = {
    "classifier_confusion": [
        ("status", 2, 1, 1, 1, 0.6),
        ("anomaly", 1, 1, 1, 0, 2 / 3),
    ],
    "classifier_auc": [
        ("status", "a", 2, 1, 0.75, 3.5 / 6),
        ("status", "b", 1, 0, None, 3.5 / 6),
        ("anomaly", "a", 1, 2, 0.75, 0.75),
    ],
    "humidity_error": [
        ("a", 2, math.sqrt(12.5), 3.5, -0.5, math.sqrt(6.5)),
        ("b", 1, 1.0, 1.0, -1.0, math.sqrt(6.5)),
    ],
    "score_calibration": [
        ("status", 0.5, 2, 0.5, 0.5),
        ("status", 0.9, 3, 0.95, 2 / 3),
        ("anomaly", 0.1, 1, 0.1, 0.0),
        ("anomaly", 0.8, 2, 0.8, 0.5),
    ],
    "compare_candidate_models": [
        ("status", 2, 0.5, 0.0, True),
        ("anomaly", 0, None, None, False),
        ("humidity", 1, 3.0, 3.0, False),
    ],
    "parse_locations": [
        ("d1", "a", "ok", 90.0, -0.5),
        ("d2", "a", "ok", 90.0, -10.0),
        ("d3", "a", "out_of_range", None, None),
        ("d4", None, "ok", 90.0, -1.0),
        ("d5", "b", "missing", None, None),
        ("d6", "b", "malformed", None, None),
    ],
    "geo_heatmap": [(90, -10, 3, 1, 232 / 3, 100 / 3, 2)],
    "current_readings_banded": [
        ("a", "d2", ONE_AM, 80.0, 50.0, 0.8, "warning", 82_800),
        ("b", "d5", HALF_SECOND, None, 110.0, 1.0, "unknown", 86_399),
    ],
    "trend_vs_prediction": [
        ("a", ONE_AM, 2, 50.0, 49.5, 0.5),
        ("b", timestamp_at(), 1, 110.0, 109.0, 1.0),
    ],
    "timeseries_with_anomalies": [
        ("a", timestamp_at(), 1, 70.0, 70.0, 0, []),
        ("a", ONE_AM, 2, 80.5, 81.0, 2, [ONE_AM, ONE_AM]),
        ("b", timestamp_at(), 1, None, None, 1, [HALF_SECOND]),
        ("b", timestamp_at(days=1), 1, None, None, 0, []),
    ],
    "reading_distribution": [
        ("temperature", 70.0, 2, 0, 0.5, 0.5),
        ("temperature", 80.0, 2, 2, 0.5, 1.0),
        ("humidity", 0.0, 1, 0, 0.2, 0.2),
        ("humidity", 40.0, 1, 0, 0.2, 0.4),
        ("humidity", 50.0, 2, 2, 0.4, 0.8),
        ("humidity", 110.0, 1, 1, 0.2, 1.0),
    ],
    # The three hourly buckets score 0.1, 0.8 and 1; only the second has a temperature change.
    "correlation_explorer": [
        ("temperature", 2, 1.0),
        ("humidity", 2, 1.0),
        ("temp_change_rate", 3, 0.5 / math.sqrt(2.68)),
        ("humidity_change_rate", 3, None),
    ],
    "row_id_collisions": [
        ("d2", 2, ONE_AM, ONE_AM, True),
        ("new", 2, None, None, False),
    ],
    "fleet_reading_features": [
        (1, "a", timestamp_at(), 0.0, 0.0, 70.0),
        (2, "a", timestamp_at(minutes=5), 10.0, 20.0, 77.0),
        (3, "a", timestamp_at(minutes=5), 1.0, 0.0, 77.0),
        (4, None, timestamp_at(minutes=5, microseconds=1), -41.0, 0.0, 67.0),
        (5, "", ONE_AM, 0.0, 0.0, None),
    ],
    "sensor_serial_ids": [
        (1, "a", 1, "a_1"),
        (2, "a", 2, "a_2"),
        (3, "a", 3, "a_3"),
        (0, "a", 4, "a_4"),
        (5, "", 1, "_1"),
    ],
    "rule_based_scores": [
        (1, "a", timestamp_at(), 70.0, 10.0, 0.0, 0.0, 20.0),
        (2, "a", timestamp_at(minutes=5), 80.0, 30.0, 1.0, 0.0, 20.0),
        (3, "a", timestamp_at(minutes=5), 81.0, None, 1.0, 1.0, 20.0),
        (5, "", ONE_AM, None, None, 0.0, 0.0, None),
    ],
    "multi_resolution_rollups": [
        *((step, "a", "temperature", timestamp_at(), 2, 15.0) for step in ("1m", "5m")),
        *(
            (step, "a", "temperature", timestamp_at(minutes=5), 1, 60.0)
            for step in ("1m", "5m")
        ),
        *(
            (step, "a", "temperature", timestamp_at(), 3, 30.0)
            for step in ("15m", "1h")
        ),
    ],
    "pivot_points": [
        ("sensor_data", "a", timestamp_at(), 10.0, *[None] * 6, 2),
        ("sensor_data", "a", timestamp_at(seconds=59), 20.0, *[None] * 6, 1),
        ("sensor_data", "a", timestamp_at(minutes=5), 60.0, *[None] * 6, 1),
        ("Sensor_Data", "a", timestamp_at(), *[None] * 7, 2),
    ],
    "message_rule_audit": [("a", 3, 1, 1, 1, 2)],
    "partition_offset_audit": [
        (0, 3, 1, 1, 7, 2, 4, 3, 1, 0.75),
        (1, 1, 0, 7, 7, 0, 0, 0, 0, 0.25),
    ],
    "ingest_throughput": [
        (timestamp_at(), 3, sum(map(len, PAYLOADS)), 2, 3, -1 / 3, 999),
        (ONE_AM, 1, 0, 1, 0, None, None),
    ],
}
# For jobs with large results: maps (job name, filter condition) to the expected matching rows.
EXPECTED_FILTERED_RESULTS = {
    ("missing_predictions", "row_id IN ('d1', 'lost') OR output_count > 0"): [
        ("d1", "anomaly", "no_output", 0, "a"),
        ("d2", "status", "no_value", 2, "a"),
        ("lost", "anomaly", "no_document", 1, None),
    ],
    ("message_field_profile", "lower(field_name) IN ('temperature', 'hour_of_day')"): [
        ("temperature", "integer", True, 1, timestamp_at(), timestamp_at()),
        (
            "temperature",
            "decimal",
            True,
            1,
            timestamp_at(seconds=0.9999),
            timestamp_at(seconds=0.9999),
        ),
        (
            "temperature",
            "null",
            True,
            1,
            timestamp_at(seconds=1),
            timestamp_at(seconds=1),
        ),
        (
            "Temperature",
            "array",
            False,
            1,
            timestamp_at(seconds=0.9999),
            timestamp_at(seconds=0.9999),
        ),
        (
            "hour_of_day",
            "integer",
            True,
            2,
            timestamp_at(),
            timestamp_at(seconds=0.9999),
        ),
        (
            "hour_of_day",
            "absent",
            True,
            1,
            timestamp_at(seconds=1),
            timestamp_at(seconds=1),
        ),
    ],
    ("unify_reading_sources", "event_time = '2024-01-30'"): [
        ("gateway", "1", "a", timestamp_at(), 70.0, 10.0, None, None, None, None),
        ("index", "d4", None, timestamp_at(), 71.0, 0.0, None, "90,-1", None, None),
        ("points", "9", "a", timestamp_at(), 10.0, None, None, None, None, None),
        ("points", "6", None, timestamp_at(), None, None, None, "here", None, None),
    ],
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        index_docs=DOCUMENTS,
        index_writes=WRITES,
        model_outputs=OUTPUTS,
        sensor_readings=READINGS,
        sensor_points=POINTS,
        sensor_messages=MESSAGES,
    )


def assert_expected_result(result_df, expected: list[tuple]) -> None:
    assert_same_rows(result_df, make_rows(" ".join(result_df.columns), *expected))


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_full_result_matches_expected(spark, data, name):
    assert_expected_result(JOBS[name](spark, data), EXPECTED_RESULTS[name])


@pytest.mark.parametrize(("name", "condition"), EXPECTED_FILTERED_RESULTS)
def test_filtered_result_matches_expected(spark, data, name, condition):
    assert_expected_result(
        JOBS[name](spark, data).filter(condition),
        EXPECTED_FILTERED_RESULTS[name, condition],
    )


def test_severity_zscore_thresholds_are_inclusive(spark, tmp_path):
    """The sum of squares is 60 over 61 values, so the sample standard deviation is 1."""
    temperatures = [*[0] * 53, 4, -4, 3, -3, 2, -2, 1, -1, None, NAN]
    documents = make_rows(
        "row_id temperature", *((str(n), temp) for n, temp in enumerate(temperatures))
    )
    severity_df = JOBS["anomaly_severity"](
        spark, write_tables(tmp_path, index_docs=documents)
    )
    levels = {4.0: "critical", 3.0: "high", 2.0: "warning"}
    expected = [
        (sign * zscore, level) for zscore, level in levels.items() for sign in (1, -1)
    ]
    assert_expected_result(severity_df.select("zscore", "severity"), expected)


def test_anomaly_label_threshold_is_exclusive(spark, tmp_path):
    """The mean is 80 and the stddev is 1. The sample with status_flag 2 is invalid for training."""
    other_columns = " ".join(name for name in FEATURE_COLUMNS if name != "temperature")
    temps_and_flags = [(79, 0), (79, 0), (80, 0), (81, 0), (81, 2), (NAN, 1)]
    samples = make_rows(
        f"sample_id temperature status_flag {other_columns}",
        *((n, *sample, *[1] * 6) for n, sample in enumerate(temps_and_flags)),
    )
    data_dir = write_tables(tmp_path, training_samples=samples)
    labels = (
        [(79.0, -1.0, 0)] * 2
        + [(80.0, 0.0, 0)]
        + [(81.0, 1.0, 1)] * 2
        + [(None, None, 0)]
    )
    assert_expected_result(
        JOBS["label_temperature_anomalies"](spark, data_dir),
        [
            (n, value, 80.0, 1.0, zscore, label)
            for n, (value, zscore, label) in enumerate(labels)
        ],
    )
    assert_expected_result(
        JOBS["class_balance"](spark, data_dir),
        [
            ("status_flag", 0, 4, 1.0, False),
            ("status_flag", 1, 0, 0.0, False),
            ("is_temp_anomaly", 0, 3, 0.75, True),
            ("is_temp_anomaly", 1, 1, 0.25, True),
        ],
    )
