"""Tests that ordered operators match plain Python references, however the input is sliced."""

from datetime import timedelta
from itertools import groupby
from operator import itemgetter
from random import Random
from statistics import fmean

import pytest
from pyspark.sql.functions import col, greatest, lit, when

from dewline.functions.times import DAY, EPOCH, HOUR, MINUTE, SECOND
from dewline.operators import rolling
from dewline.operators.frames import lookup_join
from dewline.operators.intervals import compute_interval_means
from dewline.operators.readings import placed_readings, with_features
from dewline.operators.rolling import Span, with_rolling_stats
from dewline.operators.sequences import (
    SLICE,
    Sequences,
    first_after,
    last_before,
    sum_after,
    sum_before,
)
from dewline.runtime import create_small_dataframe
from tests.support import (
    NAN,
    assert_same_rows,
    timestamp_at,
    collect_column,
    collect_records,
    table,
)

KEYS = ["busy"] * 6 + ["quiet", "", None]


def mean(values) -> float | None:
    non_null_values = [value for value in values if value is not None]
    return fmean(non_null_values) if non_null_values else None


@pytest.fixture(params=["whole", "sliced"])
def either_layout(request):
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_reference(spark, either_layout, keys):
    rng = Random(1)
    rows = [
        (
            rng.choice(KEYS),
            rng.choice([None, 1, 1, 1, 2]),
            n,
            rng.choice([None, None, n]),
        )
        for n in range(400)
    ]
    df = create_small_dataframe(spark, rows, "key string, tie int, n int, value int")
    result_df = Sequences.of(df, keys, ["tie", "n"]).scan(
        df,
        below=sum_before("value"),
        above=sum_after("value"),
        previous=last_before("value"),
        following=first_after("value"),
    )

    expected = []
    sorted_rows = sorted(
        (repr(key) if keys else "", tie or 0, n, value) for key, tie, n, value in rows
    )
    for _, group in groupby(sorted_rows, itemgetter(0)):
        _, _, row_ids, values = zip(*group)
        for index, n in enumerate(row_ids):
            before = [value for value in values[:index] if value is not None]
            after = [value for value in values[index + 1 :] if value is not None]
            nearest = {"previous": [None, *before][-1], "following": [*after, None][0]}
            expected.append(
                {"n": n, "below": sum(before), "above": sum(after), **nearest}
            )
    assert_same_rows(result_df.select(*expected[0]), expected)


def test_skewed_key_with_tied_timestamps_is_split_across_slices(spark, tiny_slices):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 500)
    df = spark.range(60_000).select(key.alias("key"), lit(0).alias("time"), "id")
    sliced_df = Sequences.of(df, ["key"], ["time", "id"]).sliced(df)
    slice_sizes = collect_column(sliced_df.groupBy("key", SLICE).count(), "count")
    assert sum(slice_sizes) == 60_000
    assert max(slice_sizes) < 60_000 / 24


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    "spans",
    [{"recent": Span(-20, 0)}, {"before": Span(-150, -1), "after": Span(1, 150)}],
    ids=["trailing", "around"],
)
def test_rolling_counts_and_means(spark, either_layout, keys, spans):
    rng = Random(2)
    rows = [
        (
            rng.choice(KEYS),
            rng.choice(
                [0, 20, rng.randint(-200, 200), rng.randint(-200, 200), n * 1_000]
            ),
            n,
            rng.choices([None, rng.uniform(-50, 50), 1e300], [20, 79, 1])[0],
        )
        for n in range(400)
    ]
    events = [
        (key, EPOCH + timedelta(microseconds=time_us), n, value)
        for key, time_us, n, value in rows
    ]
    df = create_small_dataframe(
        spark, events, "key string, event_time timestamp_ntz, n int, value double"
    )
    result_df = with_rolling_stats(
        df, keys, ["n"], "value", spans, {"previous": last_before("n")}
    )

    results = {row["n"]: row for row in collect_records(result_df)}
    assert result_df.count() == len(rows)
    for key, time_us, n, _ in rows:
        group = [row for row in rows if row[0] == key or not keys]
        preceding = [row[1:3] for row in group if row[1:3] < (time_us, n)]
        assert results[n]["previous"] == max(preceding, default=(None, None))[1]
        for name, span in spans.items():
            window_values = [
                value
                for _, other_us, _, value in group
                if span.first <= other_us - time_us <= span.last
            ]
            expected_mean = (
                None
                if mean(window_values) is None
                else pytest.approx(mean(window_values), rel=1e-12)
            )
            assert results[n][name] == {
                "count": len(window_values),
                "mean": expected_mean,
            }


@pytest.mark.parametrize("step", [0, 1], ids=["at one moment", "a microsecond apart"])
def test_burst_within_one_window_is_not_fully_replicated_to_any_slice(
    spark, tiny_slices, step
):
    in_burst = col("id") % 3 == 0
    row_id = col("id")
    time_us = when(in_burst, 30_000 * MINUTE + step * row_id).otherwise(row_id * MINUTE)
    partial_aggregates = dict.fromkeys(rolling.PARTIAL_AGGREGATE_COLUMNS, lit(1))
    df = spark.range(60_000).withColumns({"_at": time_us, **partial_aggregates})
    spans = {"recent": Span(-5 * MINUTE, 0)}
    sliced_df = rolling.with_slice_context(
        df, rolling.plan_slices(df, [], ["id"], spans), spans
    )
    assert max(collect_column(sliced_df.groupBy(SLICE).count(), "count")) < 60_000 / 12


def test_computes_features_for_short_history(spark):
    history = [
        (1, timestamp_at(), 60.0),
        (3, timestamp_at(minutes=5), 90.0),
        (2, timestamp_at(minutes=5), 72.0),
        (2, timestamp_at(minutes=5), 72.0),
        (4, timestamp_at(minutes=5, microseconds=1), NAN),
        (5, timestamp_at(days=3), 50.0),
        (6, timestamp_at(days=9), 51.0),
    ]
    rows = [
        {
            "reading_id": n,
            "sensor_id": "a",
            "event_time": event_time,
            "temperature": temperature,
        }
        for n, event_time, temperature in history
    ]
    features_df = with_features(placed_readings(table(spark, "sensor_readings", rows)))
    columns = features_df.orderBy("reading_id").toArrow().to_pydict()
    assert columns["temp_change_rate"] == [0, 12, 18, 0, 0, 1]
    assert columns["avg_temp_last_5min"] == [60, 74, 74, 81, 50, 51]
    assert columns["status_flag"] == [0, 1, 1, 0, 0, 0]


def test_means_over_arbitrary_intervals(spark):
    rng = Random(3)

    def sample_time_us() -> int:
        units = (1, 1_000, SECOND, MINUTE, HOUR, DAY)
        return sum(unit * rng.choice([-2, 0, 0, 0, 1]) for unit in units)

    points = [
        (rng.choice("ab"), sample_time_us(), rng.choice([None, 1.0, n]))
        for n in range(600)
    ]
    intervals = [
        (n, rng.choice("abc"), *sorted((sample_time_us(), sample_time_us())))
        for n in range(400)
    ]
    events = [
        (key, EPOCH + timedelta(microseconds=time_us), value)
        for key, time_us, value in points
    ]
    means_df = compute_interval_means(
        create_small_dataframe(
            spark, intervals, "n int, key string, from_us bigint, to_us bigint"
        ),
        create_small_dataframe(
            spark, events, "key string, event_time timestamp_ntz, value double"
        ),
        ["key"],
        ["value"],
        salt_by="n",
    )
    expected = [
        {"n": n, "key": key, "value": mean(values)}
        for n, key, start, stop in intervals
        if (
            values := [
                value
                for point_key, time_us, value in points
                if point_key == key and start <= time_us < stop
            ]
        )
    ]
    assert_same_rows(means_df, expected)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_bytes", [10, 10_000], ids=["salted", "broadcast"])
def test_lookup_join_matches_standard_join(spark, how, max_bytes):
    df = spark.range(500).withColumn("key", greatest(col("id") - 480, lit(0)))
    lookup_df = create_small_dataframe(
        spark, [(0, "a"), (0, "b"), (3, "c"), (99, "d")], "key bigint, name string"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], "id", how, max_bytes)
    assert_same_rows(joined_df, df.join(lookup_df, "key", how))
