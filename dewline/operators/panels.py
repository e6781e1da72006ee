"""Queries over the indexed documents for the overview and anomaly panels."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    flatten,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from dewline.functions.locations import parse_coordinates, is_valid_location
from dewline.functions.numbers import (
    finite_or_null,
    floor_divide,
    floor_to_multiple,
    pearson,
)
from dewline.functions.thresholds import is_anomalous, temperature_band
from dewline.functions.times import HOUR, SECOND, epoch_micros, floor_time, time_literal
from dewline.operators.baseline import TemperatureBaseline
from dewline.operators.documents import clean_documents
from dewline.operators.frames import (
    get_latest_by_key,
    explode_variants,
    with_column_evaluated_once,
)
from dewline.operators.readings import (
    CHANGE_RATES,
    MEASURED_COLUMNS,
    POSITION_COLUMNS,
    change_rates,
    unpivot_measured_values,
    previous_values,
)
from dewline.operators.sequences import Sequences

# Minimum absolute z-score for each severity level.
SEVERITY_THRESHOLDS = {"critical": 4.0, "high": 3.0, "warning": 2.0}


def with_coordinates(documents: DataFrame) -> DataFrame:
    """Add ``latitude``, ``longitude`` and a ``verdict``: missing, malformed, out_of_range or ok."""
    parsed = struct(
        *(value.alias(name) for name, value in parse_coordinates("location").items())
    )
    latitude = col("parsed.latitude")
    longitude = col("parsed.longitude")
    verdict = (
        when(is_valid_location(latitude, longitude), "ok")
        .when(latitude.isNotNull(), "out_of_range")
        .when(col("location").rlike(r"\S"), "malformed")
        .otherwise("missing")
    )
    valid_coords = {
        name: when(col("verdict") == "ok", col("parsed")[name])
        for name in POSITION_COLUMNS
    }
    parsed_df = with_column_evaluated_once(documents, "parsed", parsed).withColumn(
        "verdict", verdict
    )
    return parsed_df.withColumns(valid_coords).drop("parsed")


def build_heat_map(documents: DataFrame, cell_degrees: int) -> DataFrame:
    """Compute averages and reading, sensor and anomaly counts for each non-empty grid cell."""
    cell_keys = [
        floor_to_multiple(name, cell_degrees).cast("int").alias(f"cell_{name}")
        for name in POSITION_COLUMNS
    ]
    return (
        with_coordinates(documents)
        .filter(col("verdict") == "ok")
        .groupBy(*cell_keys)
        .agg(
            count("*").alias("reading_count"),
            count_distinct("sensor_id").alias("sensor_count"),
            *(
                avg(finite_or_null(name)).alias(f"avg_{name}")
                for name in MEASURED_COLUMNS
            ),
            count_if(is_anomalous()).alias("anomaly_count"),
        )
    )


def get_latest_with_temperature_band(documents: DataFrame, now: datetime) -> DataFrame:
    """Return each sensor's latest document before ``now``, with its temperature band and age."""
    history_df = (
        clean_documents(documents)
        .filter(col("event_time") < time_literal(now))
        .select(
            "sensor_id", "row_id", "event_time", *MEASURED_COLUMNS, "anomaly_prediction"
        )
    )
    age_us = epoch_micros(time_literal(now)) - epoch_micros("event_time")
    return get_latest_by_key(
        history_df, ["sensor_id"], ["event_time", "row_id"]
    ).withColumns(
        {
            "band": temperature_band("temperature"),
            "age_seconds": floor_divide(age_us, SECOND),
        }
    )


def classify_anomaly_severity(documents: DataFrame) -> DataFrame:
    """Return temperature outliers with a severity level based on their fleet-wide z-score."""
    abs_zscore = F.abs("zscore")
    severity = coalesce(
        *(when(abs_zscore >= z, level) for level, z in SEVERITY_THRESHOLDS.items())
    )
    return (
        documents.withColumn("zscore", TemperatureBaseline.of(documents).zscore())
        .filter(abs_zscore >= min(SEVERITY_THRESHOLDS.values()))
        .select("row_id", "sensor_id", "event_time", "temperature", "zscore")
        .withColumn("severity", severity)
    )


def compare_humidity_to_prediction(documents: DataFrame) -> DataFrame:
    """Compare hourly means of measured and predicted humidity, using documents that have both."""
    return (
        clean_documents(documents)
        .dropna(subset=["humidity", "humidity_prediction"])
        .groupBy("sensor_id", floor_time("event_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("pair_count"),
            avg("humidity").alias("avg_humidity"),
            avg("humidity_prediction").alias("avg_prediction"),
        )
        .withColumn("residual", col("avg_humidity") - col("avg_prediction"))
    )


def compute_hourly_temperatures(documents: DataFrame) -> DataFrame:
    """Compute hourly temperature statistics per sensor, with the timestamps of anomalous readings.

    Readings are pre-aggregated by event time, so a burst stays a single entry until the output
    array is built.
    """
    anomaly_counts = collect_list(
        when(col("anomalies") > 0, struct("event_time", "anomalies"))
    )
    repeated_times = transform(
        sort_array(anomaly_counts),
        lambda x: array_repeat(x.event_time, x.anomalies.cast("int")),
    )
    return (
        clean_documents(documents)
        .groupBy("sensor_id", "event_time")
        .agg(
            count("*").alias("readings"),
            count("temperature").alias("measured"),
            F.sum("temperature").alias("total"),
            F.max("temperature").alias("highest"),
            count_if(is_anomalous()).alias("anomalies"),
        )
        .groupBy("sensor_id", floor_time("event_time", HOUR).alias("hour_start"))
        .agg(
            F.sum("readings").alias("reading_count"),
            try_divide(F.sum("total"), F.sum("measured")).alias("avg_temperature"),
            F.max("highest").alias("max_temperature"),
            F.sum("anomalies").alias("anomaly_count"),
            flatten(repeated_times).alias("anomaly_times"),
        )
    )


def compute_histogram(documents: DataFrame, bin_width: float) -> DataFrame:
    """Compute temperature and humidity histograms. Window functions process one row per bin."""
    metric_window = Window.partitionBy("metric")
    total_count = F.sum("reading_count").over(metric_window)
    cumulative_count = F.sum("reading_count").over(metric_window.orderBy("bin_start"))
    return (
        unpivot_measured_values(documents, "anomaly_prediction")
        .groupBy("metric", floor_to_multiple("value", bin_width).alias("bin_start"))
        .agg(
            count("*").alias("reading_count"),
            count_if(is_anomalous()).alias("anomaly_count"),
        )
        .withColumn("probability", col("reading_count") / total_count)
        .withColumn("cumulative_probability", cumulative_count / total_count)
    )


def compute_anomaly_correlations(documents: DataFrame) -> DataFrame:
    """Correlate each environmental factor with the anomaly score across all sensor-hours."""
    factors = (*MEASURED_COLUMNS, *CHANGE_RATES.values())
    score = col("anomaly_prediction")
    valid_df = clean_documents(documents)
    sensor_sequences = Sequences.of(valid_df, ["sensor_id"], ["event_time", "row_id"])
    factor_aggregates = {
        factor: {
            "pair_count": count_if(col(factor).isNotNull() & score.isNotNull()),
            "correlation": pearson(factor, score),
        }
        for factor in factors
    }
    return (
        sensor_sequences.scan(valid_df, previous=previous_values())
        .withColumns(change_rates(col("previous")))
        .groupBy("sensor_id", floor_time("event_time", HOUR))
        .agg(*(avg(name).alias(name) for name in (*factors, "anomaly_prediction")))
        .select(explode_variants("factor", factor_aggregates))
    )
