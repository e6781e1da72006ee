"""Fallback predictions for when no trained model is available."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from dewline.functions.numbers import deterministic_uniform
from dewline.functions.thresholds import status_flag
from dewline.operators.baseline import TemperatureBaseline
from dewline.operators.frames import lookup_join
from dewline.runtime import materialize

# Total width of the uniform noise added to the measured humidity for placeholder predictions.
HUMIDITY_NOISE = 5.0


def add_rule_based_predictions(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and score them using the labelling rules and per-sensor mean humidity.

    The means are joined back to avoid skew: a window would send all of a sensor's rows to one task.
    """
    deduped = materialize(readings.distinct())
    sensor_means = deduped.groupBy("sensor_id").agg(
        avg("humidity").alias("humidity_prediction")
    )
    return lookup_join(
        deduped, sensor_means, ["sensor_id"], salt_by="reading_id"
    ).select(
        *readings.columns,
        status_flag("temperature").cast("double").alias("status_prediction"),
        TemperatureBaseline.of(deduped)
        .is_anomaly()
        .cast("double")
        .alias("anomaly_prediction"),
        "humidity_prediction",
    )


def add_random_predictions(readings: DataFrame) -> DataFrame:
    """Add random placeholder predictions, seeded by ``row_id`` so replays are deterministic."""
    noise = HUMIDITY_NOISE * (deterministic_uniform("row_id", "humidity") - 0.5)
    return readings.withColumns(
        {
            "status_prediction": deterministic_uniform("row_id", "status"),
            "anomaly_prediction": deterministic_uniform("row_id", "anomaly"),
            "anomaly_score": lit(None).cast("double"),
            "humidity_prediction": col("humidity") + noise,
        }
    )
