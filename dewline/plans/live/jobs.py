"""Streaming jobs that run to completion over a replayed table.

Each query stops partway through and resumes from its checkpoint. A later run with the same
``output_dir`` processes newly added files and rejects modified ones. To run a job continuously
on live input, see ``dewline.streaming``.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dewline.folders import resolve_output_dir, path_exists
from dewline.functions.thresholds import CRITICAL_TEMPERATURE
from dewline.functions.times import epoch_micros, time_literal
from dewline.ml.models import COMPACT_MODELS, FULL_MODELS
from dewline.operators import runs
from dewline.operators.documents import DOCUMENT_COLUMNS, READING_COLUMNS
from dewline.operators.frames import get_latest_by_key
from dewline.operators.messages import MESSAGE_KEY
from dewline.plans import SNAPSHOT_TIME
from dewline.plans.training.inputs import load_or_train_models, read_valid_samples
from dewline.sources.replay import replay
from dewline.sources.tables import SCHEMAS, read_table, resolve_table_path
from dewline.sources.topics import BIG_RUN_MESSAGES, DEFAULT_BATCH_MESSAGES, FolderTopic
from dewline.streaming.job import StreamJob
from dewline.streaming.learning import OnlineLearner
from dewline.streaming.revisions import FeatureStream, HourlyRollup, RunTracker
from dewline.streaming.scoring import (
    LiveIndexer,
    TimedIndexer,
    create_folder_output,
    models_if_loadable,
)
from dewline.streaming.topic_copies import PayloadDeduplicator, TopicDump
from dewline.streaming.upserts import CurrentReadings, IndexUpdater, PredictionJoiner
from dewline.streaming.windows import TumblingMinuteWindows, SlidingWindowStats


def stream_score_and_index(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Score every message with the saved models and upsert it into the ``index_docs`` table.

    Rejected messages go to ``quarantine``, and each batch is also written to ``debug``. Without
    ``model_dir``, models are first trained on the ``training_samples`` table. The ``live`` command
    runs the same job on a live topic at a fixed trigger interval until stopped.
    """
    output_path = resolve_output_dir(spark, output_dir)
    models = load_or_train_models(spark, data_dir, model_dir, FULL_MODELS)
    job = LiveIndexer(
        spark, output_path, models, [create_folder_output(f"{output_path}/debug")]
    )
    return _replay(job, data_dir, "sensor_messages").select(
        "row_id",
        *READING_COLUMNS,
        "status_prediction",
        "anomaly_prediction",
        "anomaly_score",
        "humidity_prediction",
        "location",
    )


def stream_score_without_models(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Keep indexing messages with marked stand-in predictions if the models cannot be loaded.

    Stand-ins are random draws, and ``used_fallback`` marks their rows for scoring again later.
    """
    output_path = resolve_output_dir(spark, output_dir)
    job = LiveIndexer(
        spark,
        output_path,
        models_if_loadable(spark, model_dir or f"{output_path}/models"),
    )
    return _replay(job, data_dir, "sensor_messages").select(
        *DOCUMENT_COLUMNS, "used_fallback"
    )


def stream_score_from_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    joined_at: datetime = SNAPSHOT_TIME - timedelta(days=1),
    max_messages: int | None = None,
    big_run_messages: int = BIG_RUN_MESSAGES,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Subscribe to the topic at ``joined_at`` and score only new messages with the compact models.

    Batch size is capped at ``max_messages`` regardless of input size. The default is 1,000, or
    ``big_run_messages`` if there are at least that many new messages, to amortize the fixed cost
    per batch. Messages are published to the ``topic`` directory, which the job consumes from the
    latest offsets, like ``live --from-latest``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    job = LiveIndexer(
        spark,
        output_path,
        load_or_train_models(spark, data_dir, model_dir, COMPACT_MODELS),
    )
    messages = read_table(spark, data_dir, "sensor_messages")
    is_new = col("broker_time") >= time_literal(joined_at)
    if max_messages is None:
        is_large_run = messages.filter(is_new).count() >= big_run_messages
        max_messages = big_run_messages if is_large_run else DEFAULT_BATCH_MESSAGES
    # Cap the messages per file so that a large run can be resumed with the default batch size.
    topic = FolderTopic(
        spark, f"{output_path}/topic", min(max_messages, DEFAULT_BATCH_MESSAGES)
    )
    if not path_exists(spark, job.checkpoint):
        # The backlog is never consumed, so publishing each partition's last message is enough.
        topic.publish(
            get_latest_by_key(
                messages.filter(~is_new), ["partition_id"], ["msg_offset"]
            )
        )
    message_stream = topic.from_latest(job.checkpoint, max_messages)
    topic.publish(topic.unpublished(messages.filter(is_new)))
    job.catch_up(message_stream)
    return job.result().select(
        *MESSAGE_KEY,
        *READING_COLUMNS,
        col("status_prediction").cast("int"),
        col("anomaly_prediction").cast("int"),
        "humidity_prediction",
    )


def stream_progress_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Report the live job's throughput and its read, score and index durations.

    Returns one row per batch. The stages run sequentially here so that each can be timed.
    """
    models = load_or_train_models(spark, data_dir, model_dir, FULL_MODELS)
    job = TimedIndexer(spark, resolve_output_dir(spark, output_dir), models)
    _replay(job, data_dir, "sensor_messages")
    return job.progress.read()


def stream_online_learning(
    spark: SparkSession,
    data_dir: str,
    *,
    memory: float = 1.0,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train the anomaly model incrementally on the stream and return its learning curve.

    The initial model is fitted on the ``training_samples`` table. ``memory`` is the decay factor
    applied to the weight of earlier rows after each batch. Scores and per-batch weights are written
    to ``scores`` and ``weights``. The latest model is saved as ``anomaly`` in ``model_dir``, where
    the live job loads it on its next start, or in the output directory if ``model_dir`` is omitted.
    """
    job = OnlineLearner(spark, resolve_output_dir(spark, output_dir), memory, model_dir)
    job.start_from(read_valid_samples(spark, data_dir))
    return _replay(job, data_dir, "sensor_messages")


def dump_topic_messages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Dump each delivered message's partition, offset, and key and payload as text, for debugging."""
    job = TopicDump(spark, resolve_output_dir(spark, output_dir))
    return _replay(job, data_dir, "sensor_messages")


def stream_dedupe_messages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate payloads across redeliveries and producer retries and write them to ``messages``.

    The deduplication key is the SHA-256 of the payload bytes, regardless of offset. Empty payloads
    are dropped.
    """
    job = PayloadDeduplicator(spark, resolve_output_dir(spark, output_dir))
    deduplicated = _replay(job, data_dir, "sensor_messages")
    return deduplicated.select(
        "payload_hash", "payload_bytes", *MESSAGE_KEY, "broker_time"
    )


def stream_upsert_restart(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert a stream of writes into ``index``, idempotently across restarts and replayed batches.

    Keeps the write with the highest batch id and write sequence number per row id, regardless of
    arrival order.
    """
    return _replay(
        IndexUpdater(spark, resolve_output_dir(spark, output_dir)),
        data_dir,
        "index_writes",
    )


def stream_join_predictions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Join the document and prediction streams into ``joined``, regardless of arrival order.

    A document is emitted once all three models have scored it, and is updated by later retries.
    """
    job = PredictionJoiner(spark, resolve_output_dir(spark, output_dir))
    return _replay(job, data_dir, "index_docs", "model_outputs")


def stream_hourly_rollup(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``hourly_means`` from a stream of points, handling late writes and corrections.

    Returns one row per sensor, field and hour. A rewritten point replaces its earlier value in
    the mean.
    """
    return _replay(
        HourlyRollup(spark, resolve_output_dir(spark, output_dir)),
        data_dir,
        "sensor_points",
    )


def stream_reading_features(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute model features from a stream into ``features``, correcting them for late readings.

    After every batch the table equals ``reading_features`` over all readings so far.
    """
    job = FeatureStream(spark, resolve_output_dir(spark, output_dir))
    return _replay(job, data_dir, "sensor_readings")


def stream_sliding_window_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    max_delay: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain per-sensor statistics over one-minute sliding windows in ``windows``.

    ``max_delay`` is the watermark delay, such as ``2 days``. It bounds state size at the cost of
    dropping readings that arrive later.
    """
    job = SlidingWindowStats(
        spark, resolve_output_dir(spark, output_dir), max_delay=max_delay
    )
    return _replay(job, data_dir, "sensor_readings")


def stream_late_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    wait_minutes: int = 10,
    output_dir: str | None = None,
) -> DataFrame:
    """Close one-minute windows after a grace period and route late data to ``late_readings``.

    A reading is late if the gateway received it more than ``wait_minutes`` after its window ended.
    Late readings are counted, but excluded from the window's averages.
    """
    job = TumblingMinuteWindows(
        spark, resolve_output_dir(spark, output_dir), wait_minutes
    )
    return _replay(job, data_dir, "sensor_readings")


def stream_current_readings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain each sensor's latest reading and its temperature band in ``current``.

    Readings are ordered by event time, so a delayed reading never replaces a more recent one.
    """
    job = CurrentReadings(spark, resolve_output_dir(spark, output_dir))
    return _replay(job, data_dir, "sensor_readings")


def stream_alert_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    above: float = CRITICAL_TEMPERATURE,
    output_dir: str | None = None,
) -> DataFrame:
    """Open an alert when a sensor overheats, and close it at its next non-overheating reading.

    The ``runs`` table has one row per alert. ``closed_at`` is null while the alert is open, and a
    late reading may still split or extend an alert.
    """
    job = RunTracker(
        spark, resolve_output_dir(spark, output_dir), runs.overheating_pattern(above)
    )
    return _replay(job, data_dir, "sensor_readings").select(
        "first_reading_id",
        "sensor_id",
        col("started_at").alias("opened_at"),
        col("ended_at").alias("last_seen_at"),
        "closed_at",
        "reading_count",
        "peak",
    )


def stream_rising_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    min_readings: int = 5,
    max_pause_minutes: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Detect temperatures that rise over consecutive readings, as an early warning.

    The ``runs`` table has one row per rising run of at least ``min_readings`` readings, with gaps
    of at most ``max_pause_minutes`` between them. Ongoing runs are included.
    """
    pattern = runs.rising_pattern(min_readings, max_pause_minutes)
    job = RunTracker(spark, resolve_output_dir(spark, output_dir), pattern)
    return _replay(job, data_dir, "sensor_readings").select(
        "first_reading_id",
        "sensor_id",
        "started_at",
        "ended_at",
        "reading_count",
        col("start_value").alias("start_temperature"),
        col("end_value").alias("end_temperature"),
    )


def _replay(job: StreamJob, data_dir: str, *table_names: str) -> DataFrame:
    # Replayed index writes keep their original batch id and sequence number, so only the row index
    # in the file gives their arrival order.
    arrival_order = {
        "sensor_readings": epoch_micros("received_at"),
        "sensor_messages": epoch_micros("broker_time"),
        "sensor_points": col("ingest_seq"),
        "index_docs": epoch_micros("indexed_at"),
        "index_writes": col("_metadata.row_index"),
        "model_outputs": epoch_micros("scored_at"),
    }

    def create_streams(name: str) -> list[DataFrame]:
        path = resolve_table_path(job.spark, data_dir, name)
        return replay(
            job.spark,
            path,
            SCHEMAS[name],
            arrival_order[name],
            f"{job.folder}/input/{name}",
        )

    return job.replay(*map(create_streams, table_names))
