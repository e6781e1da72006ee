"""Test dashboard job parameters and edge cases on inputs small enough to verify by hand."""

from collections import defaultdict
from datetime import timedelta

import pytest

from dewline.folders import resolve_read_path
from dewline.functions.times import EPOCH, parse_resolution
from dewline.plans.dashboard import jobs
from dewline.plans.panels.jobs import alert_history
from dewline.plans.store.jobs import scan_points
from dewline.runtime import TASK_ROWS_SETTING, setting
from tests.support import (
    NAN,
    assert_same_rows,
    timestamp_at,
    collect_column,
    collect_records,
    max_tasks_per_stage,
    write_tables,
)

# A synthetic sensor ID that would alter a query if it were interpolated into the SQL.
SQL_INJECTION_ID = "b' OR 1=1 --"
WRITES = [
    ("a", 0, "temperature", 99.0),
    ("a", 0, "temperature", 10.0),
    ("a", 0, "anomaly_prediction", 0.8),
    ("a", 1, "temperature", 20.0),
    ("a", 2, "temperature", 77.0),
    ("a", 2, "temperature", NAN),
    ("a", 2, "location", "1, 2"),
    ("a", 130, "temperature", 45.0),
    ("a", 130, "anomaly_prediction", 0.6),
    ("a", 180, "temperature", 500.0),
    (SQL_INJECTION_ID, 70, "temperature", 5.0),
    (SQL_INJECTION_ID, 70, "anomaly_prediction", 0.9),
    (SQL_INJECTION_ID, 70, "location", "3, 4"),
]
NOW = timestamp_at(hours=3)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    points = [
        {
            "ingest_seq": ingest_seq,
            "measurement": "sensor_data",
            "sensor_id": sensor_id,
            "event_time": timestamp_at(minutes=minute),
            "field_name": field,
            "value_str" if field == "location" else "value_num": value,
        }
        for ingest_seq, (sensor_id, minute, field, value) in enumerate(WRITES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("points"), sensor_points=reversed(points)
    )


def test_sensor_stats_weights_hours_equally(spark, data):
    [row] = collect_records(
        jobs.sensor_stats(spark, data, now=NOW, hours=3).filter("sensor_id = 'a'")
    )
    assert (row["reading_count"], row["avg_temperature"], row["avg_humidity"]) == (
        4,
        30.0,
        None,
    )
    assert (row["last_reading"], row["location"]) == (timestamp_at(minutes=130), None)


def test_sensor_trends_clips_windows_and_forward_fills_gaps(spark, data):
    now = timestamp_at(minutes=140)
    trend_df = jobs.sensor_trends(
        spark, data, now=now, hours=3, resolution="1h", sensor_id="a"
    )
    columns = trend_df.orderBy("window_start").toArrow().to_pydict()
    assert columns["window_start"] == [
        timestamp_at(minutes=n) for n in (-40, 0, 60, 120)
    ]
    assert columns["window_end"] == [timestamp_at(minutes=n) for n in (0, 60, 120, 140)]
    assert columns["temperature"] == [None, 15.0, 15.0, 45.0]


def test_malformed_resolution_is_rejected(spark, data):
    with pytest.raises(ValueError, match="resolution"):
        jobs.sensor_trends(spark, data, resolution="15")


def test_long_ranges_return_every_window(spark, data):
    options = {"hours": 168, "resolution": "1m", "sensor_id": "a"}
    trend_df = jobs.sensor_trends(spark, data, now=timestamp_at(days=4), **options)
    expected = [None] * 4_320 + [10.0] + [20.0] * 129 + [45.0] * 50 + [500.0] * 5_580
    assert collect_column(trend_df, "temperature", "window_start") == expected
    series = jobs.historical_comparison(
        spark, data, days=420, fields="temperature"
    ).collect()
    assert [len(row.means) for row in series] == [10_080] * 2


def test_anomaly_threshold_is_inclusive_and_limit_keeps_latest(spark, data):
    def collect_scores(job, **options) -> list[float]:
        anomalies_df = job(spark, data, now=NOW, **options)
        return collect_column(
            anomalies_df, "anomaly_prediction", "rank_no", "sensor_id"
        )

    assert collect_scores(jobs.recent_anomalies) == [0.9, 0.8]
    assert collect_scores(jobs.recent_anomalies, threshold=0.5, limit=1) == [0.6]
    assert collect_scores(jobs.recent_anomalies_per_sensor, threshold=0.5, limit=1) == [
        0.6,
        0.9,
    ]


def test_sensor_locations_does_not_fall_back_to_older_location(spark, data):
    assert collect_column(jobs.sensor_locations(spark, data, now=NOW), "latitude") == [
        3.0
    ]
    assert collect_column(
        jobs.sensor_locations(spark, data, now=timestamp_at(hours=2)), "latitude"
    ) == [1.0, 3.0]


@pytest.mark.parametrize("sensor_ids", [["a", "unknown"], " a,,unknown"])
def test_comparison_accepts_sensor_ids_as_list_or_string(spark, data, sensor_ids):
    options = {"now": NOW, "days": 1, "fields": "temperature", "sensor_ids": sensor_ids}
    [row] = collect_records(jobs.historical_comparison(spark, data, **options))
    assert row["means"] == [None] * 21 + [15.0, None, 45.0]
    assert row["window_ends"][-1] == NOW


def test_comparison_rejects_unknown_field(spark, data):
    with pytest.raises(ValueError, match="location"):
        jobs.historical_comparison(spark, data, fields="location")


def test_metric_correlation_for_single_sensor(spark, data):
    [row] = collect_records(
        jobs.metric_correlation(spark, data, now=NOW, days=1, sensor_id="a")
    )
    assert row["temperature_anomaly"] == pytest.approx(-1.0)
    assert row["temperature_humidity"] is None


def test_filter_values_are_treated_as_literals(spark, data):
    options = {
        "measurement": "sensor_data",
        "start": timestamp_at(),
        "now": NOW,
        "sensor_id": SQL_INJECTION_ID,
    }
    assert collect_column(scan_points(spark, data, **options), "value_num") == [5.0]
    assert scan_points(spark, data, **options, field_name=None).count() == 3


def test_rejected_comparison_requests_are_reported(spark, tmp_path):
    overrides = [{"field_name": "wind"}, {"lookback_days": 401}, {"lookback_days": 400}]
    base_request = {"requested_at": NOW, "endpoint": "historical", "sensor_ids": "a"}
    requests = [
        {"request_id": n, **base_request, **override}
        for n, override in enumerate(overrides)
    ]
    data_dir = write_tables(tmp_path, dashboard_requests=requests)
    jobs.answer_comparison_requests(spark, data_dir, output_dir=data_dir)
    rejected_df = spark.read.parquet(
        resolve_read_path(spark, f"{data_dir}/refused_requests")
    )
    assert collect_column(rejected_df, "refusal", "request_id") == [
        "unknown_field",
        "bad_lookback",
    ]


def test_alert_episode_ends_at_missing_value_and_invalid_rules_are_reported(
    spark, tmp_path
):
    documents = [
        {
            "row_id": str(n),
            "sensor_id": "a",
            "event_time": timestamp_at(days=n),
            "temperature": temperature,
        }
        for n, temperature in enumerate([4.0, 2.0, NAN, 3.0, 5.0])
    ]
    base_rule = {
        "metric": "temperature",
        "comparison": "<",
        "threshold": 5.0,
        "enabled": True,
    }
    overrides = [
        {},
        {"metric": "wind"},
        {"comparison": "=>"},
        {"threshold": NAN},
        {"enabled": None},
    ]
    rules = [
        {"rule_id": n, **base_rule, **override} for n, override in enumerate(overrides)
    ]
    data_dir = write_tables(tmp_path, index_docs=documents, alert_rules=rules)

    episodes = (
        alert_history(spark, data_dir, output_dir=data_dir)
        .orderBy("episode_no")
        .collect()
    )
    actual = [(row.rule_id, row.reading_count, row.peak) for row in episodes]
    assert actual == [(0, 2, 2.0), (0, 1, 3.0)]
    invalid_rules_df = spark.read.parquet(
        resolve_read_path(spark, f"{data_dir}/unusable_rules")
    )
    problems = collect_column(invalid_rules_df, "problem", "rule_id")
    assert problems == ["unknown_metric", "unknown_comparison", "no_threshold"]


@pytest.mark.parametrize("resolutions", ["1m,5m,15m,1h", "45s,7m,1h,1d"])
@pytest.mark.parametrize(("count", "tasks"), [(300, 12), (900, 36)])
def test_rollup_task_count_scales_with_input_size(
    spark, tmp_path, resolutions, count, tasks
):
    series_key = {"sensor_id": "a", "field_name": "humidity"}
    values = {timestamp_at(seconds=37 * n): float(n % 11) for n in range(count)}
    writes = [*((time, 99.0) for time in values), *values.items()]
    base_point = {**series_key, "measurement": "sensor_data"}
    points = [
        {**base_point, "ingest_seq": n, "event_time": time, "value_num": value}
        for n, (time, value) in enumerate(writes)
    ]
    data_dir = write_tables(tmp_path, sensor_points=points)
    results = []

    def run_rollups() -> None:
        results.append(
            jobs.multi_resolution_rollups(spark, data_dir, resolutions=resolutions)
        )

    with setting(spark, TASK_ROWS_SETTING, "50"):
        assert max_tasks_per_stage(spark, run_rollups) == tasks

    windows = defaultdict(list)
    for resolution in resolutions.split(","):
        step = timedelta(microseconds=parse_resolution(resolution))
        for time, value in values.items():
            windows[resolution, time - (time - EPOCH) % step].append(value)
    expected = [
        {**series_key, "resolution": resolution, "window_start": start}
        | {
            "value_count": len(window_values),
            "mean_value": sum(window_values) / len(window_values),
        }
        for (resolution, start), window_values in windows.items()
    ]
    assert_same_rows(*results, expected)
