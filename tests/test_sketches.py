"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta
from itertools import pairwise
from random import Random
from statistics import fmean

import pytest

from dewline.operators.sketches import LATENCY_QUANTILES, READING_QUANTILES
from dewline.plans.index.jobs import approx_index_latency
from dewline.plans.panels.jobs import approx_reading_quantiles
from dewline.plans.quality.jobs import approx_roc_curves
from dewline.plans.sql import render_sql
from dewline.plans.store.jobs import approx_active_sensors
from tests.support import timestamp_at, collect_records, run_sql, write_tables


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory) -> str:
    """Write a dataset with groups large enough to trigger sketch compression."""
    rng = Random(5)
    rows = []
    for n in range(120_000):
        event_time = timestamp_at(hours=rng.choice([0, 1, 23, 24, 60]))
        temperature = rng.gauss(65, 12)
        key_fields = {
            "reading_id": n,
            "ingest_seq": n,
            "row_id": str(n),
            "event_time": event_time,
        }
        rows.append(
            {
                **key_fields,
                "measurement": "sensor_data",
                "sensor_id": "busy" if n % 2 else str(rng.randrange(20_000)),
                "temperature": temperature,
                "status_flag": int(temperature > 70),
                "status_prediction": round(rng.gauss(temperature, 9)) / 150,
                "anomaly_prediction": rng.gauss(temperature, 9) / 150,
                "indexed_at": event_time
                + timedelta(milliseconds=rng.lognormvariate(7, 2)),
            }
        )
    data_dir = tmp_path_factory.mktemp("crowded")
    return write_tables(
        data_dir, sensor_readings=rows, sensor_points=rows, index_docs=rows
    )


@pytest.fixture(params=["fleet_data", "awkward_data", "crowded_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def pair_with_sql_rows(
    approx_df, query: str, data_dir: str, *key_columns: str
) -> list[tuple[dict, dict]]:
    """Pair each job output row with the reference SQL row that has the same key."""
    result_sets = (
        collect_records(approx_df),
        collect_records(run_sql(query, data_dir)),
    )
    sorted_results = (
        sorted(rows, key=lambda row: [row[name] for name in key_columns])
        for rows in result_sets
    )
    pairs = list(zip(*sorted_results, strict=True))
    assert all(row[name] == exact[name] for row, exact in pairs for name in key_columns)
    return pairs


def assert_quantiles(
    row: dict, quantiles: dict, sorted_values: list, rank_error: float
) -> None:
    tolerance = rank_error * len(sorted_values) + 1
    for name, quantile in quantiles.items():
        min_rank = bisect_left(sorted_values, row[name]) + 1
        max_rank = bisect_right(sorted_values, row[name])
        assert min_rank <= max_rank, f"{name} is none of the values"
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )
    assert all(row[lower] <= row[higher] for lower, higher in pairwise(quantiles))


def test_reading_quantiles(spark, data):
    query = """
        SELECT sensor_id, metric, list(value ORDER BY value) AS ordered
        FROM (UNPIVOT (SELECT DISTINCT * FROM sensor_readings)
              ON temperature, humidity INTO NAME metric VALUE value)
        WHERE sensor_id IS NOT NULL AND isfinite(value)
        GROUP BY ALL"""
    approx_df = approx_reading_quantiles(spark, data)
    for row, exact in pair_with_sql_rows(approx_df, query, data, "sensor_id", "metric"):
        values = exact["ordered"]
        assert row["value_count"] == len(values)
        assert (row["min_value"], row["max_value"]) == (values[0], values[-1])
        assert_quantiles(row, READING_QUANTILES, values, rank_error=0.01)


def test_index_latency(spark, data):
    query = """
        SELECT date_trunc('hour', indexed_at) AS hour_start,
               list_sort(list(epoch_us(indexed_at) // 1000 - epoch_us(event_time) // 1000)) AS ms
        FROM index_docs
        WHERE event_time IS NOT NULL
        GROUP BY ALL"""
    for row, exact in pair_with_sql_rows(
        approx_index_latency(spark, data), query, data, "hour_start"
    ):
        latencies = exact["ms"]
        assert row["document_count"] == len(latencies)
        assert row["avg_latency_ms"] == pytest.approx(fmean(latencies))
        assert row["share_below_300ms"] == pytest.approx(
            fmean(latency < 300 for latency in latencies)
        )
        assert_quantiles(row, LATENCY_QUANTILES, latencies, rank_error=0.001)


def test_active_sensors(spark, data):
    query = """
        SELECT date_trunc('hour', event_time) AS hour_start, list(sensor_id) AS writers
        FROM sensor_points
        WHERE measurement = 'sensor_data' AND sensor_id IS NOT NULL
        GROUP BY ALL"""
    hourly_pairs = pair_with_sql_rows(
        approx_active_sensors(spark, data), query, data, "hour_start"
    )
    for row, exact in hourly_pairs:
        sensors_last_24h = {
            sensor_id
            for _, other in hourly_pairs
            if timedelta(0)
            <= row["hour_start"] - other["hour_start"]
            < timedelta(days=1)
            for sensor_id in other["writers"]
        }
        assert row["write_count"] == len(exact["writers"])
        assert row["active_sensors"] == pytest.approx(
            len(set(exact["writers"])), rel=0.05, abs=2
        )
        assert row["active_sensors_24h"] == pytest.approx(
            len(sensors_last_24h), rel=0.05, abs=2
        )


def test_approx_roc_curves_match_exact_curves_within_tolerance(spark, data):
    exact_rows = collect_records(run_sql(render_sql("roc_curves"), data))
    approx_rows = collect_records(approx_roc_curves(spark, data).orderBy("point_no"))
    assert {row["model_name"] for row in approx_rows} == {
        row["model_name"] for row in exact_rows
    }
    for model_name in {row["model_name"] for row in exact_rows}:
        exact_points = sorted(
            (row["false_positive_rate"], row["true_positive_rate"])
            for row in exact_rows
            if row["model_name"] == model_name
        )
        approx_curve = [row for row in approx_rows if row["model_name"] == model_name]
        tprs = [row["true_positive_rate"] for row in approx_curve]
        assert [row["false_positive_rate"] for row in approx_curve] == [
            n / 100 for n in range(101)
        ]
        assert tprs == sorted(tprs)
        for n, tpr in enumerate(tprs):
            point_counts = (
                bisect_right(exact_points, (n / 100 + offset, 2))
                for offset in (-0.005, 0.005)
            )
            min_tpr, max_tpr = (
                exact_points[count - 1][1] if count else 0 for count in point_counts
            )
            assert min_tpr - 0.005 <= tpr <= max_tpr + 0.005
