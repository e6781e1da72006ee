"""Thresholds for status flags, temperature bands and anomaly detection."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from dewline.functions.numbers import as_column, finite_or_null, indicator

# Temperatures above which a reading is a warning (and sets the status flag) or critical.
WARNING_TEMPERATURE = 70.0
CRITICAL_TEMPERATURE = 80.0
# Minimum anomaly score at which dashboards show a reading as anomalous.
ANOMALY_THRESHOLD = 0.8
# Classifier scores above this threshold predict class 1.
DECISION_THRESHOLD = 0.5


def status_flag(
    temperature: Column | str, threshold: float = WARNING_TEMPERATURE
) -> Column:
    """Return 1 if the temperature exceeds ``threshold``, and 0 if it does not or is null."""
    return indicator(as_column(temperature) > threshold)


def temperature_band(temperature: Column | str) -> Column:
    """Classify a temperature as ``critical``, ``warning`` or ``normal``; ``unknown`` if null."""
    temperature = as_column(temperature)
    return (
        when(temperature.isNull(), "unknown")
        .when(temperature > CRITICAL_TEMPERATURE, "critical")
        .when(temperature > WARNING_TEMPERATURE, "warning")
        .otherwise("normal")
    )


def is_anomalous(threshold: float = ANOMALY_THRESHOLD) -> Column:
    """Check whether the anomaly score is at least ``threshold``; null without a finite score."""
    return finite_or_null("anomaly_prediction") >= threshold


def predicted_class(score: Column | str) -> Column:
    """Convert a classifier score to class 0 or 1; null if the score is null."""
    return (as_column(score) > DECISION_THRESHOLD).cast("int")
