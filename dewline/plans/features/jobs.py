"""Jobs for feature engineering, labeling and training file import and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dewline.folders import new_version, resolve_output_dir
from dewline.functions.thresholds import WARNING_TEMPERATURE
from dewline.ml import samples
from dewline.ml.models import SEED
from dewline.operators import readings, training_lines
from dewline.operators.baseline import TemperatureBaseline
from dewline.operators.training_lines import LINE_KEY, SAMPLE_COLUMNS
from dewline.runtime import cached
from dewline.sinks.reports import quarantine_rows
from dewline.sinks.tables import replace_table
from dewline.sources.csv_files import read_samples, read_training_lines
from dewline.sources.tables import read_table


def reading_features(
    spark: SparkSession, data_dir: str, *, flag_above: float = WARNING_TEMPERATURE
) -> DataFrame:
    """Compute calendar fields, change rates, five-minute average and status flag for each reading.

    These are the model inputs. A change rate is the difference from the sensor's previous reading,
    regardless of its age, or 0 if a value is missing. Readings without a sensor or a timestamp
    are dropped.
    """
    cleaned_readings = readings.placed_readings(
        read_table(spark, data_dir, "sensor_readings")
    )
    return readings.with_features(cleaned_readings, flag_above=flag_above)


def fleet_reading_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features emitted by a producer that shares one history across all its sensors.

    All timestamped readings form a single sequence. Compare the result with ``reading_features``
    to measure the error introduced by mixing sensors.
    """
    return readings.compute_fleet_features(
        read_table(spark, data_dir, "sensor_readings")
    )


def sensor_serial_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a deterministic row id from its sensor and a gapless sequence number.

    Numbering starts at 1 and follows event time, so the same readings always get the same ids.
    """
    return readings.assign_sequential_ids(
        read_table(spark, data_dir, "sensor_readings")
    )


def export_training_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write real readings with their features to ``training_csv``, and read the files back.

    Models trained on these files use the same features as the live job. Readings missing a
    temperature or humidity contribute to feature history, but are not exported.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/training_csv"
    complete_readings = reading_features(spark, data_dir).dropna(
        subset=readings.MEASURED_COLUMNS
    )
    with new_version(spark, path) as version_dir:
        complete_readings.select(*SAMPLE_COLUMNS).write.csv(version_dir, header=True)
    return read_samples(spark, path)


def load_training_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load valid training lines into the ``samples`` table and report each line's validation status.

    Reads the files at ``csv_path`` if given, otherwise the ``training_lines`` table. Invalid lines
    are written to ``quarantine`` with their raw text.
    """
    output_path = resolve_output_dir(spark, output_dir)
    is_valid = col("verdict") == "ok"
    lines = training_lines.parse_lines(read_training_lines(spark, data_dir, csv_path))
    with cached(lines):
        valid_lines = lines.filter(is_valid).select(
            *LINE_KEY, "verdict", *training_lines.typed_sample_columns()
        )
        invalid_lines = lines.filter(~is_valid).select(
            *LINE_KEY, "verdict", "line_text"
        )
        return replace_table(valid_lines, f"{output_path}/samples").unionByName(
            quarantine_rows(invalid_lines, output_path, "quarantine").drop("line_text"),
            allowMissingColumns=True,
        )


def label_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label samples whose temperature is critical or an outlier relative to the global mean.

    This is the anomaly model's target label. Each row includes the mean, standard deviation and
    z-score used to derive it.
    """
    training_samples = read_table(spark, data_dir, "training_samples")
    return training_samples.select(
        "sample_id", *TemperatureBaseline.of(training_samples).label_columns()
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of both labels to detect severe imbalance before training.

    Returns one row per label and class over the valid samples, including classes with no samples.
    """
    valid_samples = samples.filter_valid_samples(
        read_table(spark, data_dir, "training_samples")
    )
    labeled_samples = samples.with_labels(
        valid_samples, TemperatureBaseline.of(valid_samples)
    )
    return samples.class_counts(labeled_samples, ["status_flag", "is_temp_anomaly"])


def train_test_split(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Assign samples to a train/test split that stays stable when rows are added or reordered."""
    split = samples.split_name(test_share, seed).alias("split_name")
    return read_table(spark, data_dir, "training_samples").select(
        "sample_id", "status_flag", split
    )
