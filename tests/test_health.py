"""Test that device faults and feature drift are detected without false positives."""

import math

import pytest
from pyspark.sql.functions import lit

from dewline.ml.drift import FEATURES, compute_daily_drift
from dewline.operators.device_health import (
    compute_arrival_delays,
    find_constant_runs,
    find_outages,
)
from dewline.runtime import TASK_ROWS_SETTING, setting
from tests.support import NAN, timestamp_at, table, max_tasks_per_stage


def make_duplicated_readings(spark, rows: list[dict]):
    """Build readings for one sensor with sequential IDs, including each row twice."""
    readings = [
        {"reading_id": n, "sensor_id": "a", **row} for n, row in enumerate(rows)
    ]
    return table(spark, "sensor_readings", readings * 2)


def test_outage_threshold_is_inclusive_and_ongoing_outages_are_reported(spark):
    times = [timestamp_at(minutes=minute) for minute in (5, 14.99, 24.99, 25, 70)]
    raw_df = make_duplicated_readings(
        spark, [{"event_time": time} for time in (*times, None)]
    )
    assert sorted(
        map(
            tuple, find_outages(raw_df, timestamp_at(hours=1), min_minutes=10).collect()
        )
    ) == [
        ("a", times[1], times[2], 600),
        ("a", times[3], None, 2_100),
    ]


def test_constant_run_spans_missing_values(spark, tiny_slices):
    humidities = [1.0, 1.0, 7.0, 7.0, None, NAN, 7.0, 1.0]
    rows = [
        {"event_time": timestamp_at(days=n), "temperature": n % 2, "humidity": humidity}
        for n, humidity in enumerate(humidities)
    ]
    [constant_run] = find_constant_runs(
        make_duplicated_readings(spark, rows), min_readings=3
    ).collect()
    assert tuple(constant_run) == (
        "a",
        "humidity",
        timestamp_at(days=2),
        timestamp_at(days=6),
        3,
        7.0,
    )


@pytest.mark.parametrize(("count", "tasks"), [(300, 12), (900, 36)])
def test_constant_run_task_count_scales_with_input_size(
    spark, tiny_slices, count, tasks
):
    rows = [
        {"event_time": timestamp_at(seconds=n), "temperature": n, "humidity": n // 100}
        for n in range(count)
    ]
    raw_df = make_duplicated_readings(spark, rows).coalesce(2)
    runs = []
    with setting(spark, TASK_ROWS_SETTING, "100"):
        assert (
            max_tasks_per_stage(
                spark, lambda: runs.extend(find_constant_runs(raw_df, 10).collect())
            )
            == tasks
        )
    assert sorted(map(tuple, runs)) == [
        (
            "a",
            "humidity",
            timestamp_at(seconds=n),
            timestamp_at(seconds=n + 99),
            100,
            n // 100,
        )
        for n in range(0, count, 100)
    ]


@pytest.mark.parametrize(
    ("delays", "fast"), [([-2, -1, 601], True), ([-1, 0, 600, 601], False)]
)
def test_fast_clock_is_flagged_when_most_delays_are_negative(spark, delays, fast):
    raw_df = make_duplicated_readings(
        spark,
        [
            {"event_time": timestamp_at(), "received_at": timestamp_at(seconds=delay)}
            for delay in delays
        ],
    )
    [sensor] = compute_arrival_delays(raw_df, late_minutes=10).collect()
    assert (sensor.reading_count, sensor.late_count, sensor.fast_clock) == (
        len(delays),
        1,
        fast,
    )


def test_drift_flags_only_shifted_feature_despite_missing_values(spark):
    def make_samples_df(rows):
        return table(spark, "training_samples", rows)

    training_rows = [dict.fromkeys(FEATURES, float(n % 20)) for n in range(2_000)]
    live_rows = [
        {**row, "temperature": row["temperature"] + 10, "humidity": NAN}
        for row in training_rows
    ]
    legacy_rows = [{"temperature": row["temperature"]} for row in live_rows[:260]]
    live_df = make_samples_df(legacy_rows + live_rows[260:]).withColumn(
        "arrival_date", lit(timestamp_at().date())
    )
    drift_by_feature = {
        row.feature: row
        for row in compute_daily_drift(
            make_samples_df(training_rows), live_df
        ).collect()
    }
    shifted = drift_by_feature.pop("temperature")
    missing = drift_by_feature.pop("humidity")
    expected_psi = 5 * (1e-4 - 0.1) * math.log(1e-3) + 0.5 * math.log(6)
    assert (shifted.stability_index, shifted.drift) == (
        pytest.approx(expected_psi),
        "major",
    )
    assert (missing.missing_share, missing.stability_index, missing.drift) == (
        1,
        None,
        None,
    )
    for row in drift_by_feature.values():
        assert (row.missing_share, row.stability_index) == pytest.approx((0.13, 0))
        assert row.drift == "none"
