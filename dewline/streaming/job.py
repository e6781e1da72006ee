"""Base class for streaming jobs: output folder, checkpointing and query lifecycle."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dewline.folders import path_exists
from dewline.sinks.tables import KeyedTable

# Keep state on disk in RocksDB with changelog checkpointing, unless the session overrides it.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
STOP_POLL_SECONDS = 0.2
COMPACT_EVERY_SETTING = "spark.dewline.compactEveryBatches"
DEFAULT_COMPACT_EVERY = 100


def compact_if_due(batch_id: int, *tables: KeyedTable) -> None:
    """Compact the tables at the configured batch interval, so readers have fewer changes to merge."""
    for table in tables:
        compaction_interval = int(
            table.spark.conf.get(COMPACT_EVERY_SETTING, str(DEFAULT_COMPACT_EVERY))
        )
        if batch_id > 0 and batch_id % compaction_interval == 0:
            table.compact()


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``folder``.

    A job recreated with the same folder resumes where the previous one stopped. Spark retries
    interrupted batches, so all writes must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the writer for the job's input streams, without a trigger or checkpoint."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def finish(self) -> None:
        """Complete any background work started by the batches. Called when a query terminates."""

    def catch_up(self, *streams: DataFrame) -> StreamingQuery:
        """Process all currently available input and return the terminated query."""
        query = self._start(self.writer(*streams).trigger(availableNow=True))
        try:
            query.awaitTermination()
        finally:
            self.finish()
        return query

    def run_until(
        self, stop_event: threading.Event, *streams: DataFrame, interval: str
    ) -> None:
        """Trigger a batch every ``interval``, such as ``5 seconds``, until ``stop_event`` is set."""
        query = self._start(self.writer(*streams).trigger(processingTime=interval))
        try:
            while not (
                stop_event.is_set() or query.awaitTermination(STOP_POLL_SECONDS)
            ):
                pass
        finally:
            query.stop()
            self.finish()

    def replay(self, *replays: Sequence[DataFrame]) -> DataFrame:
        """Process each replay stage in order, resuming from the checkpoint, and return the result.

        A job with an existing checkpoint skips to the last stage. An earlier stage might not cover
        the files of an interrupted batch, and would commit that batch without them.
        """
        stages = list(zip(*replays, strict=True))
        for streams in (
            stages[-1:] if path_exists(self.spark, self.checkpoint) else stages
        ):
            self.catch_up(*streams)
        return self.result()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        with self._state_store_defaults():
            return writer.start(checkpointLocation=self.checkpoint)

    @contextmanager
    def _state_store_defaults(self) -> Iterator[None]:
        """Temporarily apply the state store defaults for any unset config keys.

        A query copies the session config on startup, so the keys can be unset right after.
        """
        unset_keys = [
            key
            for key in STATE_STORE_DEFAULTS
            if self.spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            self.spark.conf.set(key, STATE_STORE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)
