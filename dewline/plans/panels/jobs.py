"""Jobs for the overview, anomaly and alert panels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dewline.folders import resolve_output_dir
from dewline.operators import alerts, panels, sketches
from dewline.plans import SNAPSHOT_TIME
from dewline.sinks.reports import quarantine_rows
from dewline.sources.tables import read_table


def current_readings_banded(
    spark: SparkSession, data_dir: str, *, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each sensor's latest indexed reading, with its temperature band and age.

    Readings at or after ``now`` are ignored, so clock skew cannot surface future-dated values.
    """
    return panels.get_latest_with_temperature_band(
        read_table(spark, data_dir, "index_docs"), now
    )


def geo_heatmap(
    spark: SparkSession, data_dir: str, *, cell_degrees: int = 10
) -> DataFrame:
    """Aggregate readings, sensors, averages and anomalies per geographic grid cell.

    A cell is identified by its south-west corner. Documents without a valid location are excluded,
    and a sensor that moved is counted in every cell it reported from.
    """
    return panels.build_heat_map(
        read_table(spark, data_dir, "index_docs"), cell_degrees
    )


def anomaly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify temperature outliers as warning, high or critical by z-score.

    The levels begin at two, three and four standard deviations from the mean of the whole index.
    """
    return panels.classify_anomaly_severity(read_table(spark, data_dir, "index_docs"))


def trend_vs_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare measured and predicted humidity per sensor and hour.

    Both means use only documents that have both values. A positive ``residual`` means the model
    underpredicted.
    """
    return panels.compare_humidity_to_prediction(
        read_table(spark, data_dir, "index_docs")
    )


def timeseries_with_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's hourly temperatures, with a marker for each anomalous reading.

    Returns one row per sensor and hour with documents. ``anomaly_times`` holds the marker timestamps.
    """
    return panels.compute_hourly_temperatures(read_table(spark, data_dir, "index_docs"))


def reading_distribution(
    spark: SparkSession, data_dir: str, *, bin_width: float = 10.0
) -> DataFrame:
    """Compute temperature and humidity histograms, with the anomaly count in each bin.

    Returns one row per metric and non-empty bin, with its share and cumulative share of readings.
    """
    return panels.compute_histogram(
        read_table(spark, data_dir, "index_docs"), bin_width
    )


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature and humidity percentiles per sensor, for box plots and alert thresholds.

    The percentiles come from a sketch and are always observed values. Counts, minimums and maximums
    are exact.
    """
    return sketches.estimate_reading_quantiles(
        read_table(spark, data_dir, "sensor_readings")
    )


def correlation_explorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate environmental factors with the anomaly score across all sensors.

    Returns one row each for temperature, humidity and their change rates. Correlations are computed
    over the hourly means of all sensors.
    """
    return panels.compute_anomaly_correlations(
        read_table(spark, data_dir, "index_docs")
    )


def alert_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return all alert episodes and quarantine invalid rules in ``unusable_rules``.

    An episode is a run of a sensor's consecutive documents that match a rule, regardless of time
    gaps between them. Each row has the episode number, first and last timestamp, length and peak.
    """
    rules = alerts.validate_rules(read_table(spark, data_dir, "alert_rules"))
    is_invalid = col("problem").isNotNull()
    quarantine_rows(
        rules.filter(is_invalid),
        resolve_output_dir(spark, output_dir),
        "unusable_rules",
    )
    return alerts.build_alert_episodes(
        read_table(spark, data_dir, "index_docs"), rules.filter(~is_invalid)
    )


def alert_investigation(
    spark: SparkSession, data_dir: str, *, minutes: int = 5
) -> DataFrame:
    """Summarize a sensor's readings around each anomaly and report its recovery time.

    Counts and mean temperatures cover ``minutes`` before and after the anomaly, excluding its own
    timestamp. ``recovered_at`` is the next time the anomaly score is below the threshold.
    """
    return alerts.compute_anomaly_context(
        read_table(spark, data_dir, "index_docs"), minutes
    )
