"""Jobs that copy the topic to a folder using Spark's exactly-once file sink."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, sha2
from pyspark.sql.streaming import DataStreamWriter

from dewline.operators.messages import decode_as_text, has_payload
from dewline.sinks.tables import read_parquet
from dewline.sources.topics import MESSAGE_SCHEMA
from dewline.streaming.job import StreamJob
from dewline.streaming.repeats import deduplicate_stream


class TopicDump(StreamJob):
    """Writes every delivered message with its key and payload decoded as text."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            decode_as_text(messages)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/dump")
        )

    def result(self) -> DataFrame:
        schema = "partition_id bigint, msg_offset bigint, key_text string, payload_text string"
        return read_parquet(self.spark, f"{self.folder}/dump", schema)


class PayloadDeduplicator(StreamJob):
    """Deduplicates messages by payload hash, regardless of how far apart duplicates arrive."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        hashed_df = messages.filter(has_payload()).withColumns(
            {
                "payload_hash": sha2("payload", 256),
                "payload_bytes": length("payload").cast("bigint"),
            }
        )
        deduplicated_df = deduplicate_stream(hashed_df, "payload_hash")
        return deduplicated_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/messages"
        )

    def result(self) -> DataFrame:
        schema = f"payload_hash string, payload_bytes bigint, {MESSAGE_SCHEMA}"
        return read_parquet(self.spark, f"{self.folder}/messages", schema)
