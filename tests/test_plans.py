"""Tests for the physical plan properties that jobs rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, sequence, struct, transform

from dewline.operators.rolling import (
    PARTIAL_AGGREGATE_COLUMNS,
    Span,
    with_slice_context,
)
from dewline.operators.sequences import MAX_CUTS, Sequences
from dewline.plans.catalog import JOBS
from dewline.plans.sql import has_sql
from dewline.runtime import broadcast_if_small, setting, ensure_parallelism
from tests.support import explain_plan

# Bytecode size in bytes. HotSpot does not JIT-compile methods larger than this.
HUGE_METHOD_LIMIT = 8_000


def plan_operators(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "name", [name for name in JOBS if has_sql(name) and not name.startswith("stream")]
)
def test_batch_jobs_avoid_python_udfs_and_non_equi_joins(
    spark, awkward_data, tiny_slices, name
):
    slow_operator_pattern = re.compile("Cartesian|NestedLoop|Python|Pandas|Arrow")
    assert not list(
        filter(
            slow_operator_pattern.search,
            plan_operators(JOBS[name](spark, awkward_data)),
        )
    )


@pytest.mark.parametrize(
    "name",
    [
        "sensor_stats",
        "sensor_trends",
        "recent_anomalies",
        "sensor_locations",
        "historical_comparison",
        "metric_correlation",
        "scan_points",
    ],
)
def test_dashboards_use_single_scan_with_predicate_pushdown(spark, small_data, name):
    [pushed_filters] = re.findall(
        "PushedFilters: (.*)", explain_plan(JOBS[name](spark, small_data))
    )
    for expected_filter in (
        "EqualTo(measurement",
        "GreaterThanOrEqual(event_time",
        "LessThan(event_time",
    ):
        assert expected_filter in pushed_filters


@pytest.mark.parametrize(
    "name", ["answer_trend_requests", "answer_comparison_requests"]
)
def test_logged_requests_share_single_scan_with_time_range_pushdown(
    spark, small_data, name
):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        scans = re.findall(
            "PushedFilters: (.*measurement.*)",
            explain_plan(JOBS[name](spark, small_data)),
        )
    [pushed_filters] = scans
    assert (
        "GreaterThanOrEqual(event_time" in pushed_filters
        and "LessThan(event_time" in pushed_filters
    )


@pytest.mark.parametrize(
    "name", ["answer_trend_requests", "answer_comparison_requests"]
)
def test_request_join_keys_are_salted(spark, small_data, name):
    join_keys = re.findall(
        r"Left keys .*_outer_size.*", explain_plan(JOBS[name](spark, small_data))
    )
    assert "_salt" in join_keys[-1]


def test_unused_columns_are_pruned(spark, small_data):
    [read_schema] = re.findall(
        "ReadSchema: (.*)", explain_plan(JOBS["sensor_trends"](spark, small_data))
    )
    assert "value_str" not in read_schema


def test_compacted_store_scan_prunes_date_partitions(spark, small_data, tmp_path):
    JOBS["compact_points"](spark, small_data, output_dir=str(tmp_path))
    [partition_filters] = re.findall(
        "PartitionFilters: (.*)",
        explain_plan(JOBS["sensor_stats"](spark, str(tmp_path))),
    )
    assert ">= 2024-01-30" in partition_filters and "<= 2024-01-30" in partition_filters


def test_recent_anomalies_apply_top_k_per_partition_first(spark, small_data):
    assert "TakeOrderedAndProject" in plan_operators(
        JOBS["recent_anomalies"](spark, small_data)
    )
    per_sensor_operators = plan_operators(
        JOBS["recent_anomalies_per_sensor"](spark, small_data)
    )
    assert per_sensor_operators.count("WindowGroupLimit") == 2


def test_join_predictions_uses_single_shuffle(spark, small_data):
    assert (
        plan_operators(JOBS["join_predictions"](spark, small_data)).count("Exchange")
        == 1
    )


@pytest.mark.parametrize(
    ("name", "count"), [("reading_features", 2), ("alert_investigation", 1)]
)
def test_window_functions_share_single_shuffle(spark, small_data, name, count):
    """Raw readings need one extra shuffle for deduplication."""
    assert plan_operators(JOBS[name](spark, small_data)).count("Exchange") == count


@pytest.mark.parametrize("spacing", [1, 1_000], ids=["in a burst", "far apart"])
def test_codegen_stays_below_jit_limit_with_max_slice_boundaries(spark, spacing):
    boundaries = transform(
        sequence(lit(1), lit(MAX_CUTS)),
        lambda n: struct((n * spacing).alias("_at"), n.alias("id")),
    ).cast("array<struct<_at bigint, id bigint>>")
    boundaries_df = spark.createDataFrame(
        spark.range(1).select(lit("a"), boundaries).toArrow()
    )
    sequences = Sequences(
        ("key",), ("_at", "id"), boundaries_df.toDF("key", "_cuts"), MAX_CUTS
    )
    df = spark.range(9).withColumns(
        {
            "key": col("id").cast("string"),
            **dict.fromkeys(("_at", *PARTIAL_AGGREGATE_COLUMNS), col("id")),
        }
    )
    sliced_df = with_slice_context(
        df, sequences, {"before": Span(-20, -1), "after": Span(1, 20)}
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain_plan(sliced_df, "codegen")
        )
    assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT


def test_dataframe_above_size_threshold_is_not_broadcast(spark):
    for max_bytes, expected_join in (
        (10_000, "BroadcastHashJoin"),
        (10, "SortMergeJoin"),
    ):
        lookup_df = broadcast_if_small(spark.range(50), max_bytes)
        assert expected_join in plan_operators(spark.range(100).join(lookup_df, "id"))


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        ensure_parallelism(
            spark.range(10_000 * cores, numPartitions=1)
        ).rdd.getNumPartitions()
        == cores
    )
    assert "Exchange" not in plan_operators(
        ensure_parallelism(spark.range(10**12, numPartitions=cores))
    )
