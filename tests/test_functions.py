"""Test column expressions on boundary values and invalid inputs."""

from datetime import UTC, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit

from dewline.functions import numbers, times
from dewline.functions.csv_cells import get_cell_text, parse_decimal, split_cells
from dewline.functions.locations import parse_coordinates, format_location
from dewline.functions.series import Grid, collect_slots, densify_series
from dewline.functions.thresholds import status_flag, temperature_band
from dewline.functions.times import MINUTE, SECOND, TimeRange
from dewline.runtime import create_small_dataframe
from tests.support import INF, NAN, timestamp_at, collect_records


def assert_expression_results(
    spark, expression: Column, input_type: str, cases: dict
) -> None:
    """Assert that the expression maps each key of ``cases``, passed as column ``x``, to its value."""
    df = create_small_dataframe(spark, [(value,) for value in cases], f"x {input_type}")
    results = [row["y"] for row in collect_records(df.select(expression.alias("y")))]
    assert dict(zip(cases, results)) == cases


def test_non_finite_values_become_null(spark):
    cases = {1.7e308: 1.7e308, 0.0: 0.0, NAN: None, INF: None, -INF: None, None: None}
    assert_expression_results(spark, numbers.finite_or_null("x"), "double", cases)


def test_floor_to_multiple_rounds_towards_negative_infinity(spark):
    just_below = np.nextafter(30.0, 0)
    cases = {
        -0.5: -10.0,
        -10.0: -10.0,
        0.0: 0.0,
        just_below: 20.0,
        90.0: 90.0,
        1e300: 1e300,
    }
    assert_expression_results(
        spark, numbers.floor_to_multiple("x", 10), "double", cases
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (9.0, None), (None, -9.0)], 1.0),
        ([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0)], 0.5),
        ([(1.0, 47.3), (2.0, np.nextafter(47.3, 50)), (3.0, 47.3)], None),
        ([(1.0, 2.0)], None),
        ([], None),
    ],
)
def test_pearson_requires_complete_pairs_with_variance(spark, pairs, expected):
    df = create_small_dataframe(spark, pairs, "x double, y double")
    assert df.select(numbers.pearson("x", "y")).first()[0] == pytest.approx(expected)


def test_deterministic_samples_are_uniform_and_uncorrelated_across_seeds(spark):
    samples_df = spark.range(20_000).select(
        *(numbers.deterministic_uniform("id", seed).alias(seed) for seed in "ab")
    )
    first, second = samples_df.toArrow().to_pandas().to_numpy().T
    assert 0 <= first.min() and first.max() < 1
    assert np.histogram(first, bins=10, range=(0, 1))[0] == pytest.approx(
        [2_000] * 10, rel=0.1
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.03


def test_epoch_millis_rounds_down_before_and_after_epoch(spark):
    microsecond = timedelta(microseconds=1)
    cases = {
        times.EPOCH - microsecond: -1,
        times.EPOCH + 1999 * microsecond: 1,
        timestamp_at(): 1_706_572_800_000,
    }
    assert_expression_results(spark, times.epoch_millis("x"), "timestamp_ntz", cases)


def test_from_epoch_millis_returns_null_when_out_of_range(spark):
    cases = {
        times.FIRST_EPOCH_MS - 1: None,
        times.FIRST_EPOCH_MS: datetime.min,
        times.LAST_EPOCH_MS: datetime.max.replace(microsecond=999_000),
        times.LAST_EPOCH_MS + 1: None,
        2**63 - 1: None,
    }
    assert_expression_results(spark, times.from_epoch_millis("x"), "bigint", cases)


def test_sunday_is_day_zero(spark):
    cases = {datetime(2024, 1, 27, 23, 59): 6, datetime(2024, 1, 28): 0, None: None}
    assert_expression_results(spark, times.day_of_week("x"), "timestamp_ntz", cases)


def test_scalar_and_column_resolution_parsers_match(spark):
    valid = {"45s": 45 * SECOND, "15m": 15 * MINUTE, "9" * 30 + "d": times.ALL_TIME}
    invalid = [
        "",
        "0m",
        "015m",
        "1w",
        "1H",
        " 1h",
        "1h\n",
        "1.5h",
        "١h",
        "1h) |> drop(",
    ]
    assert_expression_results(
        spark,
        times.parse_resolution_column("x"),
        "string",
        valid | dict.fromkeys(invalid),
    )
    assert {text: times.parse_resolution(text) for text in valid} == valid
    for text in invalid:
        with pytest.raises(ValueError, match="resolution"):
            times.parse_resolution(text)


def test_time_range_includes_start_and_excludes_end(spark):
    time_range = TimeRange.before(
        timestamp_at(hours=3).replace(tzinfo=timezone(timedelta(hours=2))), hours=1
    )
    cases = {
        timestamp_at(microseconds=-1): False,
        timestamp_at(): True,
        timestamp_at(hours=1): False,
    }
    assert_expression_results(spark, time_range.contains("x"), "timestamp_ntz", cases)


def test_zero_lookback_is_rejected():
    with pytest.raises(ValueError, match="must end after it starts"):
        TimeRange.before(datetime.now(UTC), hours=0)


def test_parse_coordinates_requires_two_plain_decimals(spark):
    malformed = ["1e1, 2", "1,5, 2", "1, 2, 3", "NaN, 1", "1., 2", " 1, 2", "", None]
    cases = {"\t+1.5 ,-200\n": [1.5, -200.0], **dict.fromkeys(malformed, [None, None])}
    assert_expression_results(
        spark, array(*parse_coordinates("x").values()), "string", cases
    )


def test_format_location_uses_four_decimal_places(spark):
    cases = {12.34567: "12.3457, -12.3457", 5.0: "5.0000, -5.0000", None: None}
    assert_expression_results(spark, format_location("x", -col("x")), "double", cases)


def test_split_cells_preserves_quoted_commas(spark):
    cases = {
        'a,"1,5",c': "1,5",
        "a,,c": "",
        'a, "7" \r': "7",
        'a,"b,c': "b,c",
        "a": None,
    }
    assert_expression_results(
        spark, get_cell_text(split_cells("x"), 1), "string", cases
    )


def test_parse_decimal_returns_null_for_non_decimal_strings(spark):
    invalid_cases = dict.fromkeys(
        ["NaN", "Infinity", "1d", "0x10", "1,5", "1e", ".", ""]
    )
    cases = {"+4.": 4.0, "-.5": -0.5, "1E2": 100.0, **invalid_cases}
    assert_expression_results(spark, parse_decimal(col("x")), "string", cases)


def test_temperature_thresholds_are_exclusive(spark):
    assert_expression_results(
        spark, status_flag("x"), "double", {70.0: 0, 70.01: 1, None: 0}
    )
    bands = {70.0: "normal", 80.0: "warning", 80.01: "critical", None: "unknown"}
    assert_expression_results(spark, temperature_band("x"), "double", bands)


def test_grid_is_epoch_aligned_and_clipped_to_range(spark):
    grid = Grid.over(
        TimeRange(timestamp_at(minutes=10), timestamp_at(minutes=40)), 15 * MINUTE
    )
    window_ends = collect_records(
        spark.range(1).select(grid.window_ends.alias("ends"))
    )[0]["ends"]
    assert window_ends == [
        timestamp_at(minutes=15),
        timestamp_at(minutes=30),
        timestamp_at(minutes=40),
    ]


@pytest.mark.parametrize(
    ("fill_previous", "expected"),
    [
        (False, [None, 1.0, None, None, 4.0, None]),
        (True, [None, 1.0, 1.0, 1.0, 4.0, 4.0]),
    ],
)
def test_densify_series_returns_one_element_per_slot(spark, fill_previous, expected):
    df = create_small_dataframe(
        spark, [(4, 4.0), (2, None), (1, 1.0)], "slot int, x double"
    )
    sparse_df = df.agg(collect_slots("x").alias("x"))
    series = densify_series("x", lit(6), fill_previous=fill_previous)
    assert sparse_df.select(series).first()[0] == expected
