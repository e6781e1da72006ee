"""Message topics backed by Kafka or by a folder. Both produce the same five columns."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, format_string, isnull, unix_micros

from dewline.folders import get_latest_version_path, resolve_read_path
from dewline.functions.times import from_epoch_micros
from dewline.operators.messages import MESSAGE_KEY
from dewline.runtime import broadcast_if_small
from dewline.sinks.tables import read_parquet, replace_table
from dewline.sources.tables import SCHEMAS, stream_files

MESSAGE_SCHEMA = SCHEMAS["sensor_messages"]
DEFAULT_TOPIC = "sensor-data"
DEFAULT_BATCH_MESSAGES = 1_000
BIG_RUN_MESSAGES = 100_000
FOLDER_PARTITIONS = 3
START_OFFSETS = "start_offsets"


class Topic(Protocol):
    """A source of messages with the columns of ``MESSAGE_SCHEMA``."""

    def from_earliest(self, max_messages: int | None = None) -> DataFrame:
        """Stream all messages, in batches of at most ``max_messages``."""

    def from_latest(
        self, checkpoint: str, max_messages: int | None = None
    ) -> DataFrame:
        """Stream messages that arrive after the query using ``checkpoint`` first starts."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def from_earliest(self, max_messages: int | None = None) -> DataFrame:
        """See ``Topic``."""
        return self._stream(self.read_options("earliest", max_messages))

    def from_latest(
        self, checkpoint: str, max_messages: int | None = None
    ) -> DataFrame:
        """See ``Topic``. The connector itself stores the starting offsets in the checkpoint."""
        return self._stream(self.read_options("latest", max_messages))

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``msg_key`` and ``payload`` as a Kafka record."""
        records = messages.select(
            col("msg_key").alias("key"), col("payload").alias("value")
        )
        records.write.format("kafka").options(
            **self._connection(), topic=self.name
        ).save()

    def read_options(
        self, starting_offsets: str, max_messages: int | None
    ) -> dict[str, str]:
        """Build the stream reader options. Few or skewed partitions are split across all cores."""
        rate_limit = {"maxOffsetsPerTrigger": str(max_messages)} if max_messages else {}
        subscription = {"subscribe": self.name, "startingOffsets": starting_offsets}
        parallelism = {"minPartitions": str(self.spark.sparkContext.defaultParallelism)}
        return {**subscription, **rate_limit, **parallelism, **self._connection()}

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.settings}

    def _stream(self, options: Mapping[str, str]) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to ``MESSAGE_SCHEMA``."""
    return records.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("bigint").alias("partition_id"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
        from_epoch_micros(unix_micros("timestamp")).alias("broker_time"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A folder to which a gateway adds Parquet files of at most ``messages_per_file`` messages."""

    spark: SparkSession
    path: str
    messages_per_file: int = DEFAULT_BATCH_MESSAGES

    def unpublished(self, messages: DataFrame) -> DataFrame:
        """Return the ``messages`` whose partition and offset are not in the folder yet."""
        published_keys = read_parquet(self.spark, self.path, MESSAGE_SCHEMA).select(
            *MESSAGE_KEY
        )
        return messages.join(published_keys, list(MESSAGE_KEY), "left_anti")

    def publish(self, messages: DataFrame) -> None:
        """Append ``messages``, with all their columns, for active streams to pick up."""
        writer = messages.write.option("maxRecordsPerFile", self.messages_per_file)
        writer.mode("append").parquet(self.path)

    def from_earliest(self, max_messages: int | None = None) -> DataFrame:
        """See ``Topic``. Each batch reads as many whole files as fit within ``max_messages``.

        A file with more than ``messages_per_file`` rows could exceed the limit, so it fails the query.
        """
        if not max_messages:
            return stream_files(self.spark, self.path, MESSAGE_SCHEMA)
        if not 0 < self.messages_per_file <= max_messages:
            raise ValueError(
                f"batches of {max_messages} need files of at most that size"
            )
        files_per_batch = max_messages // self.messages_per_file
        is_within_limit = col("_metadata.row_index") < self.messages_per_file
        error_message = format_string(
            f"%s has over {self.messages_per_file} messages", "_metadata.file_path"
        )
        messages = stream_files(self.spark, self.path, MESSAGE_SCHEMA, files_per_batch)
        return messages.filter(isnull(assert_true(is_within_limit, error_message)))

    def from_latest(
        self, checkpoint: str, max_messages: int | None = None
    ) -> DataFrame:
        """See ``Topic``. On first start, existing files are checkpointed without being read."""
        reader = self.spark.read.schema(MESSAGE_SCHEMA)
        backlog = reader.parquet(self.path, recursiveFileLookup=True)
        if not get_latest_version_path(self.spark, f"{checkpoint}/{START_OFFSETS}"):
            noop_writer = self.from_earliest().writeStream.foreachBatch(
                lambda batch_df, batch_id: None
            )
            query = noop_writer.trigger(availableNow=True).start(
                checkpointLocation=checkpoint
            )
            query.awaitTermination()
        return _skip_backlog(self.from_earliest(max_messages), backlog, checkpoint)


def _skip_backlog(
    messages: DataFrame, backlog: DataFrame, checkpoint: str
) -> DataFrame:
    """Filter out messages at or below their partition's maximum offset in ``backlog``.

    These offsets are saved with the checkpoint on first start and reused on every restart, so an
    old message is skipped even if it is redelivered.
    """
    spark = messages.sparkSession
    path = f"{checkpoint}/{START_OFFSETS}"
    max_offsets = backlog.groupBy("partition_id").agg(
        F.max("msg_offset").alias("skipped")
    )
    if not get_latest_version_path(spark, path):
        replace_table(max_offsets, path)
    stored_offsets = read_parquet(
        spark, resolve_read_path(spark, path), max_offsets.schema
    )
    return (
        messages.join(broadcast_if_small(stored_offsets), "partition_id", "left")
        .filter(col("skipped").isNull() | (col("msg_offset") > col("skipped")))
        .drop("skipped")
    )
