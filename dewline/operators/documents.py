"""Search index maintenance: pending upserts, row id collisions and merging of model predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from dewline.functions.numbers import finite_columns, is_finite

MODEL_NAMES = ("status", "anomaly", "humidity")
PREDICTION_COLUMNS = tuple(f"{name}_prediction" for name in MODEL_NAMES)
READING_COLUMNS = ("sensor_id", "event_time", "temperature", "humidity", "status_flag")
DOCUMENT_COLUMNS = ("row_id", *READING_COLUMNS, *PREDICTION_COLUMNS, "location")
WRITE_VERSION = ("batch_id", "write_seq")


def clean_documents(documents: DataFrame) -> DataFrame:
    """Drop documents missing a sensor id or event time, and set non-finite numbers to null."""
    numeric_cols = ("temperature", "humidity", *PREDICTION_COLUMNS)
    valid_df = documents.filter(
        col("sensor_id").isNotNull() & col("event_time").isNotNull()
    )
    return valid_df.withColumns(dict(zip(numeric_cols, finite_columns(*numeric_cols))))


def with_initial_version(documents: DataFrame) -> DataFrame:
    """Give existing documents a null ``WRITE_VERSION`` so that any write supersedes them."""
    return documents.withColumns(dict.fromkeys(WRITE_VERSION, lit(None)))


def with_upsert_outcomes(
    merged_df: DataFrame, documents: DataFrame, writes: DataFrame
) -> DataFrame:
    """Add ``outcome`` and ``write_count`` to each merged document, based on the current inputs."""
    write_stats_df = (
        writes.select("row_id", "write_seq")
        .distinct()
        .unionByName(documents.select("row_id"), allowMissingColumns=True)
        .groupBy("row_id")
        .agg(
            count("write_seq").alias("writes"),
            expr("any(write_seq IS NULL) AS existed"),
        )
    )
    outcome = when(isnull("write_seq"), "kept").when(col("existed"), "replaced")
    return merged_df.join(write_stats_df, "row_id", "left").select(
        *DOCUMENT_COLUMNS,
        outcome.otherwise("inserted").alias("outcome"),
        "batch_id",
        zeroifnull("writes").alias("write_count"),
    )


def find_row_id_collisions(documents: DataFrame, writes: DataFrame) -> DataFrame:
    """Find row ids shared by multiple distinct readings, of which an upsert keeps only one."""
    reading_cols = (
        "row_id",
        "sensor_id",
        "event_time",
        *finite_columns("temperature", "humidity"),
    )
    return (
        documents.select(*reading_cols, lit(True).alias("in_index"))
        .unionByName(writes.select(*reading_cols, lit(False).alias("in_index")))
        .groupBy("row_id", "sensor_id", "event_time", "temperature", "humidity")
        .agg(bool_or("in_index").alias("in_index"))
        .groupBy("row_id")
        .agg(
            count("*").alias("reading_count"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            bool_or("in_index").alias("in_index"),
        )
        .filter(col("reading_count") > 1)
    )


def _filter_valid_outputs(model_outputs: DataFrame) -> DataFrame:
    return model_outputs.filter(
        col("model_name").isin(*MODEL_NAMES) & is_finite("prediction")
    )


def _latest_prediction_aggregates() -> list[Column]:
    """Build aggregates for each model's latest prediction, breaking ties by the larger value."""
    output = struct("scored_at", "prediction")
    return [
        F.max(when(col("model_name") == name, output))["prediction"].alias(column)
        for name, column in zip(MODEL_NAMES, PREDICTION_COLUMNS)
    ]


def get_latest_predictions(model_outputs: DataFrame) -> DataFrame:
    """Return one row per row id with each model's latest prediction, or null if it has none."""
    return (
        _filter_valid_outputs(model_outputs)
        .groupBy("row_id")
        .agg(*_latest_prediction_aggregates())
    )


def attach_predictions(documents: DataFrame, model_outputs: DataFrame) -> DataFrame:
    """Return documents scored by all three models, overwriting their existing predictions.

    Both inputs are unioned and aggregated by row id. This takes a single shuffle, retries cannot
    duplicate rows, and two streams need only one state row per id, regardless of arrival order.
    If a stream delivers several versions of a document, the most recently indexed one is kept.
    """
    reading = struct("indexed_at", *READING_COLUMNS, "location").alias("reading")
    return (
        documents.select("row_id", reading)
        .unionByName(_filter_valid_outputs(model_outputs), allowMissingColumns=True)
        .groupBy("row_id")
        .agg(F.max("reading").alias("reading"), *_latest_prediction_aggregates())
        .dropna(subset=["reading", *PREDICTION_COLUMNS])
        .select("row_id", "reading.*", *PREDICTION_COLUMNS)
        .select(*DOCUMENT_COLUMNS)
    )


def find_unmatched_predictions(
    documents: DataFrame, model_outputs: DataFrame
) -> DataFrame:
    """Report records ``attach_predictions`` drops, by row id and model, with the ``problem``."""

    def count_outputs(name: str) -> Column:
        matches_model = col("model_name") == name
        return struct(
            lit(name).alias("model_name"),
            count_if(matches_model).alias("output_count"),
            count_if(matches_model & is_finite("prediction")).alias("value_count"),
        )

    is_indexed = col("indexed")
    has_output = col("output_count") > 0
    problem = (
        when(~is_indexed & has_output, "no_document")
        .when(is_indexed & ~has_output, "no_output")
        .when(is_indexed & (col("value_count") == 0), "no_value")
    )
    known_model_outputs = model_outputs.filter(col("model_name").isin(*MODEL_NAMES))
    return (
        documents.select("row_id", "sensor_id")
        .unionByName(known_model_outputs, allowMissingColumns=True)
        .groupBy("row_id")
        .agg(
            F.max("sensor_id").alias("sensor_id"),
            bool_or(col("model_name").isNull()).alias("indexed"),
            array(*map(count_outputs, MODEL_NAMES)).alias("tallies"),
        )
        .select("*", inline("tallies"))
        .select(
            "row_id",
            "model_name",
            problem.alias("problem"),
            "output_count",
            "sensor_id",
        )
        .filter(col("problem").isNotNull())
    )
