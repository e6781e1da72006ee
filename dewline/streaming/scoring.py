"""Streaming job that decodes each message, scores it and upserts it into the index."""

import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr, inline, lit
from pyspark.sql.streaming import DataStreamWriter

from dewline.folders import get_latest_version_path
from dewline.functions.times import from_epoch_micros
from dewline.ml.models import Models, ModelUnavailableError, load_models, score
from dewline.ml.stand_ins import add_random_predictions
from dewline.operators.messages import (
    MESSAGE_KEY,
    RAW_COLUMNS,
    decode,
    is_reading,
    clear_reading_raw_bytes,
    with_defaults,
)
from dewline.runtime import cached, run_concurrently, create_small_dataframe
from dewline.sinks.tables import KeyedTable, replace_table
from dewline.sources.tables import DOCUMENT_SCHEMA, get_keyed_table
from dewline.sources.topics import MESSAGE_SCHEMA
from dewline.streaming.job import StreamJob, compact_if_due

logger = logging.getLogger(__name__)

INDEX_SCHEMA = (
    f"{DOCUMENT_SCHEMA}, anomaly_score double, filled_count int, used_fallback boolean,"
    " partition_id bigint, msg_offset bigint, batch_id bigint, indexed_at timestamp_ntz"
)
QUARANTINE_SCHEMA = f"{MESSAGE_SCHEMA}, verdict string, sensor_id string"
PROGRESS_SCHEMA = (
    "batch_id bigint, message_count bigint, scored_count bigint, rejected_count bigint,"
    " read_ms double, score_ms double, index_ms double, total_ms double,"
    " messages_per_second double"
)

type Output = Callable[[DataFrame, int], None]


def models_if_loadable(spark: SparkSession, model_dir: str) -> Models | None:
    """Load the saved models, or warn and return ``None`` so indexing uses fallback predictions."""
    try:
        return load_models(spark, model_dir)
    except ModelUnavailableError as error:
        logger.warning(
            "%s; indexing with stand-in predictions, marked used_fallback", error
        )
        return None


def create_folder_output(path: str) -> Output:
    """Create a sink that writes each scored batch to its own folder, skipping replayed batches.

    Messages are not deduplicated: one that the topic delivers twice is written twice.
    """

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        batch_path = f"{path}/batch-{batch_id}"
        if not get_latest_version_path(rows.sparkSession, batch_path):
            replace_table(rows, batch_path)

    return write_batch


def console_output(rows: DataFrame, batch_id: int) -> None:
    """Print the first scored rows of a batch without truncating values."""
    print(f"batch {batch_id}")
    rows.show(truncate=False)


class LiveIndexer(StreamJob):
    """Scores and indexes readings, quarantines other messages and records throughput metrics.

    The index is the ``index_docs`` table, so ``folder`` can serve as the panels' data folder.

    Messages are read, decoded and scored once for all outputs, in a stateless pass with no
    shuffle. Counts are observed during the index write, and ``progress`` is written
    asynchronously. Without ``models``, rows get random predictions flagged ``used_fallback``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        models: Models | None,
        further_outputs: Sequence[Output] = (),
    ) -> None:
        super().__init__(spark, folder)
        self.models = models
        self.further_outputs = further_outputs
        self.index = get_keyed_table(spark, folder, "index_docs", INDEX_SCHEMA)
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA, MESSAGE_KEY
        )
        self.progress = KeyedTable(
            spark, f"{folder}/progress", PROGRESS_SCHEMA, ["batch_id"]
        )
        self._recorder = ThreadPoolExecutor(1)
        self._recording: Future | None = None

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return self._score(
            clear_reading_raw_bytes(decode(messages))
        ).writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.index.read()

    def finish(self) -> None:
        pending_write, self._recording = self._recording, None
        if pending_write:
            pending_write.result()

    def _score(self, decoded_df: DataFrame) -> DataFrame:
        filled_df = with_defaults(decoded_df)
        scored_df = (
            score(filled_df, self.models)
            if self.models
            else add_random_predictions(filled_df)
        )
        return scored_df.withColumn("used_fallback", lit(not self.models))

    def _store(
        self,
        scored_df: DataFrame,
        batch_id: int,
        read_ms: float | None = None,
        score_ms: float | None = None,
    ) -> None:
        compact_if_due(batch_id, self.index, self.quarantine)
        start_time = time.perf_counter()
        observation = Observation()
        # Codegen inlines numeric literals but references arrays, so this avoids per-batch recompiles.
        batch_metadata = expr(f"array(struct({batch_id}L, {time.time_ns() // 1000}L))")
        with cached(scored_df):
            observed_df = scored_df.observe(
                observation,
                expr("count(*) AS total"),
                count_if(is_reading()).alias("accepted"),
            )
            write_tasks = [
                partial(
                    self.index.upsert, _with_indexed_at(observed_df, batch_metadata)
                )
            ]
            write_tasks.append(
                lambda: self.quarantine.upsert(scored_df.filter(~is_reading()))
            )
            for output in self.further_outputs:
                write_tasks.append(
                    partial(
                        output, _with_indexed_at(scored_df, batch_metadata), batch_id
                    )
                )
            run_concurrently(scored_df.sparkSession, *write_tasks)
        index_ms = _elapsed_ms(start_time)

        total = observation.get["total"]
        accepted = observation.get["accepted"]
        total_ms = (read_ms or 0) + (score_ms or 0) + index_ms
        throughput = 1000 * total / total_ms
        logger.info(
            "batch %d: %d messages at %.0f per second", batch_id, total, throughput
        )
        durations_ms = (read_ms, score_ms, index_ms, total_ms)
        self.finish()
        metrics = (
            batch_id,
            total,
            accepted,
            total - accepted,
            *durations_ms,
            throughput,
        )
        self._recording = self._recorder.submit(self._record, batch_id, metrics)

    def _record(self, batch_id: int, metrics: tuple) -> None:
        compact_if_due(batch_id, self.progress)
        self.progress.upsert(
            create_small_dataframe(self.spark, [metrics], PROGRESS_SCHEMA)
        )


class TimedIndexer(LiveIndexer):
    """Runs the read, score and store steps separately to time each one, at the cost of speed."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        return clear_reading_raw_bytes(decode(messages)).writeStream.foreachBatch(
            self._score_and_store
        )

    def _score_and_store(self, decoded_df: DataFrame, batch_id: int) -> None:
        start_time = time.perf_counter()
        with cached(decoded_df):
            decoded_df.count()
            read_ms = _elapsed_ms(start_time)
            with cached(self._score(decoded_df)) as scored_df:
                scored_df.count()
                self._store(
                    scored_df, batch_id, read_ms, _elapsed_ms(start_time) - read_ms
                )


def _with_indexed_at(scored_df: DataFrame, batch_metadata: Column) -> DataFrame:
    readings = scored_df.filter(is_reading())
    enriched_df = readings.select(
        "*", inline(batch_metadata).alias("batch_id", "indexed_at")
    )
    return enriched_df.withColumn("indexed_at", from_epoch_micros("indexed_at")).drop(
        *RAW_COLUMNS
    )


def _elapsed_ms(start_time: float) -> float:
    return 1000 * (time.perf_counter() - start_time)
