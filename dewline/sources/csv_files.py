"""Readers for training data in CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from dewline.folders import resolve_read_path
from dewline.operators.sequences import Sequences, sum_before
from dewline.operators.training_lines import LINE_KEY
from dewline.runtime import ensure_parallelism
from dewline.sources.tables import SAMPLE_SCHEMA, read_table


def read_samples(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with the declared schema, failing fast on a malformed line or header."""
    reader = spark.read.options(header=True, enforceSchema=False, mode="FAILFAST")
    return reader.csv(resolve_read_path(spark, path), SAMPLE_SCHEMA)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw, unvalidated lines as ``file_name``, ``line_no`` (1-based) and ``line_text``.

    Large files are read in multiple input splits, so lines are numbered by split offset and then
    by their order within the split.
    """
    lines = spark.read.text(resolve_read_path(spark, path), lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    file_sequences = Sequences.of(lines, ["file_name"], ["split_start", "read_order"])
    return file_sequences.scan(lines, earlier=sum_before(lit(1))).select(
        "file_name", (col("earlier") + 1).alias("line_no"), "line_text"
    )


def read_training_lines(
    spark: SparkSession, data_dir: str, csv_path: str | None
) -> DataFrame:
    """Read lines from ``csv_path`` if given, otherwise from the ``training_lines`` table."""
    if csv_path:
        return read_lines(spark, csv_path)
    return ensure_parallelism(
        read_table(spark, data_dir, "training_lines"), sort_by=LINE_KEY
    )
