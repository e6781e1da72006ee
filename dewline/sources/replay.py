"""Replay a stored table as a stream, for backfills and for testing streaming jobs.

A replay is a list of streams, each covering more of the input than the previous one. A query run
on them in order, with a shared checkpoint, sees every row once. Spark only streams whole files, so
the table's first file is split into a few partitions by arrival order, and even a single-file table
produces several micro-batches. All other files are streamed in place.

A later replay into the same folder picks up newly added files. It fails if the size or modification
time of a previously recorded file has changed, because the stream would not reprocess that file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from dewline.folders import (
    get_latest_version_path,
    is_directory,
    new_version,
    read_text,
    resolve_read_path,
    write_text,
)
from dewline.functions.numbers import indicator
from dewline.runtime import run_concurrently, ensure_parallelism
from dewline.sinks.tables import read_parquet, replace_table
from dewline.sources.tables import stream_files

REPLAY_BATCH_COUNT = 3
MAX_FILES_PER_BATCH = 10_000
SPLIT_SOURCE_MARKER = "_cut_from"


def replay(
    spark: SparkSession, path: str, schema: str, arrival_order: Column, replay_dir: str
) -> list[DataFrame]:
    """Replay the table at ``path``. ``arrival_order`` is an integer sort key for a file's rows."""
    source_df = spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
    is_dir = is_directory(spark, path)
    splits_path, _ = run_concurrently(
        spark,
        lambda: _split_first_file(
            source_df, is_dir, arrival_order, f"{replay_dir}/deliveries"
        ),
        lambda: _record_files(spark, path, f"{replay_dir}/files"),
    )
    split_streams = [
        stream_files(spark, f"{splits_path}/delivery=[0-{last_split}]", schema)
        for last_split in range(REPLAY_BATCH_COUNT)
    ]
    if not is_dir:
        return split_streams
    is_unsplit = col("_metadata.file_path") != read_text(
        spark, f"{splits_path}/{SPLIT_SOURCE_MARKER}"
    )
    file_names = [
        file.rpartition("/")[2]
        for file in sorted(source_df.inputFiles())[:REPLAY_BATCH_COUNT]
    ]
    globs = [
        *(
            "{" + ",".join(file_names[:count]) + "}"
            for count in range(1, REPLAY_BATCH_COUNT)
        ),
        "*",
    ]
    return [
        split_df.union(
            stream_files(spark, path, schema, MAX_FILES_PER_BATCH, glob).filter(
                is_unsplit
            )
        )
        for split_df, glob in zip(split_streams, globs)
    ]


def _split_first_file(
    source_df: DataFrame, is_dir: bool, arrival_order: Column, output_dir: str
) -> str:
    """Copy the first file into equal-width ``arrival_order`` partitions, unless already done."""
    spark = source_df.sparkSession
    file_path = col("_metadata.file_path")
    if not get_latest_version_path(spark, output_dir):
        with new_version(spark, output_dir) as version_path:
            # Local file URIs have three slashes in inputFiles() but one in _metadata.file_path.
            first_file = min(source_df.inputFiles(), default="").replace(
                ":///", ":/", 1
            )
            file_df = source_df.filter(file_path == first_file) if is_dir else source_df
            low, high = (
                bound or 0
                for bound in file_df.select(
                    F.min(arrival_order), F.max(arrival_order)
                ).first()
            )
            boundaries = (
                low + (high - low) * n // REPLAY_BATCH_COUNT
                for n in range(1, REPLAY_BATCH_COUNT)
            )
            split_index = sum(
                indicator(arrival_order > boundary) for boundary in boundaries
            )
            split_df = ensure_parallelism(file_df.withColumn("delivery", split_index))
            split_df.write.partitionBy("delivery").parquet(version_path)
            write_text(spark, f"{version_path}/{SPLIT_SOURCE_MARKER}", first_file)
    return resolve_read_path(spark, output_dir)


def _record_files(spark: SparkSession, path: str, manifest_dir: str) -> None:
    listing_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    manifest_df = listing_df.select(
        "path", struct("length", "modificationTime").alias("state")
    )
    if previous_path := get_latest_version_path(spark, manifest_dir):
        manifest_df = manifest_df.union(
            read_parquet(spark, previous_path, manifest_df.schema)
        ).distinct()
        if (
            changed_file := manifest_df.groupBy("path")
            .count()
            .filter("count > 1")
            .first()
        ):
            raise ValueError(
                f"the input has changed in {changed_file.path}; replay it to a new folder"
            )
    replace_table(manifest_df, manifest_dir)
