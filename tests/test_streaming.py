"""Tests that streaming results match batch results regardless of order, batching or failures."""

import hashlib
import math
import re
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, timestamp_seconds

from dewline.folders import get_latest_version_path, resolve_read_path
from dewline.ml.models import load_models, score
from dewline.operators import runs
from dewline.operators.messages import MESSAGE_KEY, decode, to_readings
from dewline.plans.catalog import JOBS
from dewline.plans.live import jobs
from dewline.plans.sql import render_sql
from dewline.runtime import setting, create_small_dataframe
from dewline.sinks.tables import KeyedTable
from dewline.sources.tables import read_table, stream_table
from dewline.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from dewline.streaming import revisions
from dewline.streaming.job import COMPACT_EVERY_SETTING, StreamJob
from dewline.streaming.learning import OnlineLearner
from dewline.streaming.repeats import deduplicate_locally
from dewline.streaming.revisions import FeatureStream, RunTracker
from dewline.streaming.scoring import LiveIndexer
from dewline.streaming.windows import TumblingMinuteWindows, SlidingWindowStats
from tests.awkward import generate_edge_case_tables
from tests.support import (
    append_file_atomically,
    assert_same_rows,
    timestamp_at,
    collect_column,
    message,
    explain_plan,
    collect_records,
    run_sql,
)


@pytest.fixture(scope="module")
def shuffled_files(tmp_path_factory) -> str:
    """Write each table as three files, distributing rows round-robin regardless of event time."""
    data_dir = tmp_path_factory.mktemp("shuffled")
    for table_name, rows in generate_edge_case_tables(seed=6).items():
        for file_index in range(3):
            append_file_atomically(data_dir, table_name, rows[file_index::3])
    return str(data_dir)


def run_with_crash_and_restart(monkeypatch, table_name: str, run):
    """Inject a failure after the table's second upsert, before the batch commits, then rerun."""
    original_upsert, writes = KeyedTable.upsert, []

    def upsert_and_fail(table: KeyedTable, df) -> None:
        original_upsert(table, df)
        if table.path.endswith(f"/{table_name}"):
            writes.append(table)
            if len(writes) == 2:
                raise RuntimeError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is gone"
    ):
        patch.setattr(KeyedTable, "upsert", upsert_and_fail)
        run()
    return run()


def process_readings(
    job: StreamJob, *readings: tuple[int, float, float | None]
) -> None:
    """Append (id, minute, temperature) readings for one sensor and process all available input."""
    rows = [
        {
            "reading_id": reading_id,
            "sensor_id": "a",
            "event_time": timestamp_at(minutes=minute),
            "temperature": value,
        }
        for reading_id, minute, value in readings
    ]
    append_file_atomically(Path(job.folder), "sensor_readings", rows)
    job.catch_up(stream_table(job.spark, job.folder, "sensor_readings"))


def batch_readings(spark, data_dir: str):
    messages_df = read_table(spark, data_dir, "sensor_messages").distinct()
    return to_readings(decode(messages_df), *MESSAGE_KEY)


@pytest.mark.parametrize(
    ("name", "table_name"),
    [
        ("stream_upsert_restart", "index"),
        ("stream_join_predictions", "joined"),
        ("stream_hourly_rollup", "hourly_means"),
        ("stream_reading_features", "hours"),
        ("stream_sliding_window_stats", "windows"),
        ("stream_late_readings", "window_parts"),
        ("stream_current_readings", "current"),
        ("stream_alert_episodes", "runs"),
    ],
)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    spark, shuffled_files, tmp_path, monkeypatch, name, table_name
):
    result_df = run_with_crash_and_restart(
        monkeypatch,
        table_name,
        lambda: JOBS[name](spark, shuffled_files, output_dir=str(tmp_path)),
    )
    assert_same_rows(result_df, run_sql(render_sql(name), shuffled_files))


@pytest.mark.parametrize(
    ("name", "table_name"),
    [("stream_reading_features", "hours"), ("stream_alert_episodes", "runs")],
)
def test_batch_replay_is_idempotent_after_compaction(
    spark, shuffled_files, tmp_path, monkeypatch, name, table_name
):
    run = partial(JOBS[name], spark, shuffled_files, output_dir=str(tmp_path))
    with setting(spark, COMPACT_EVERY_SETTING, "1"):
        result_df = run_with_crash_and_restart(monkeypatch, table_name, run)
    assert get_latest_version_path(spark, f"{tmp_path}/{table_name}")
    assert_same_rows(result_df, run_sql(render_sql(name), shuffled_files))


def test_live_job_matches_batch_scoring_and_accounts_for_every_message(
    spark, shuffled_files, model_dir, tmp_path, monkeypatch
):
    options = {"model_dir": model_dir, "output_dir": str(tmp_path)}
    run = partial(jobs.stream_score_and_index, spark, shuffled_files, **options)
    index_df = run_with_crash_and_restart(monkeypatch, "index_docs.parquet", run)
    expected_df = score(
        batch_readings(spark, shuffled_files), load_models(spark, model_dir)
    )
    assert_same_rows(index_df, expected_df.select(*index_df.columns))

    messages_df = read_table(spark, shuffled_files, "sensor_messages")
    quarantine_df = LiveIndexer(spark, str(tmp_path), models=None).quarantine.read()
    assert index_df.count() + quarantine_df.count() == messages_df.distinct().count()
    assert set(collect_column(quarantine_df, "verdict")) == {
        "empty",
        "corrupt",
        "no_sensor",
        "no_time",
    }

    batch_paths = [
        resolve_read_path(spark, str(batch_dir))
        for batch_dir in (tmp_path / "debug").iterdir()
    ]
    deliveries_df = score(
        to_readings(decode(messages_df)), load_models(spark, model_dir)
    )
    debug_df = spark.read.parquet(*batch_paths)
    assert_same_rows(
        debug_df.select(*index_df.columns), deliveries_df.select(*index_df.columns)
    )
    progress_records = collect_records(
        LiveIndexer(spark, str(tmp_path), models=None).progress.read()
    )
    assert len(progress_records) == len(batch_paths) == 3
    assert (
        sum(batch["message_count"] for batch in progress_records) == messages_df.count()
    )


def test_stage_durations_sum_to_batch_duration(spark, shuffled_files, model_dir):
    progress_records = collect_records(
        jobs.stream_progress_metrics(spark, shuffled_files, model_dir=model_dir)
    )
    messages_df = read_table(spark, shuffled_files, "sensor_messages")
    assert len(progress_records) == 3
    assert (
        sum(batch["message_count"] for batch in progress_records) == messages_df.count()
    )
    for batch in progress_records:
        stage_durations = (batch[f"{stage}_ms"] for stage in ("read", "score", "index"))
        assert sum(stage_durations) == pytest.approx(batch["total_ms"])


def test_live_job_flags_fallback_predictions_without_models(spark, fleet_data, caplog):
    index_df = jobs.stream_score_without_models(spark, fleet_data)
    assert "indexing with stand-in predictions" in caplog.text
    passthrough_cols = (
        "row_id",
        "sensor_id",
        "event_time",
        "temperature",
        "humidity",
        "location",
    )
    assert_same_rows(
        index_df.select(*passthrough_cols),
        batch_readings(spark, fleet_data).select(*passthrough_cols),
    )

    pdf = index_df.toArrow().to_pandas()
    assert pdf.used_fallback.all()
    assert (pdf.humidity_prediction - pdf.humidity).abs().max() <= 2.5
    for predictions in (pdf.status_prediction, pdf.anomaly_prediction):
        assert predictions.between(0, 1, inclusive="left").all()
        assert abs(predictions.mean() - 0.5) <= 1.5 / math.sqrt(len(pdf))


def test_starting_from_latest_scores_only_new_offsets_in_bounded_batches(
    spark, fleet_data, tmp_path
):
    scored_df = jobs.stream_score_from_latest(
        spark, fleet_data, max_messages=400, output_dir=str(tmp_path)
    )
    new_offsets_sql = f"""
        SELECT partition_id, msg_offset FROM ({render_sql("decoded_messages")})
        QUALIFY msg_offset > max(if(broker_time < '2024-01-30', msg_offset, -1))
                             OVER (PARTITION BY partition_id)
            AND sensor_id IS NOT NULL AND event_time IS NOT NULL"""
    assert_same_rows(
        scored_df.select(*MESSAGE_KEY), run_sql(new_offsets_sql, fleet_data)
    )
    progress_df = LiveIndexer(spark, str(tmp_path), models=None).progress.read()
    assert max(collect_column(progress_df, "message_count")) <= 400

    unimputed_keys_df = (
        batch_readings(spark, fleet_data).where("filled_count = 0").select(*MESSAGE_KEY)
    )
    pdf = scored_df.join(unimputed_keys_df, list(MESSAGE_KEY)).toArrow().to_pandas()
    assert (pdf.status_prediction == pdf.status_flag).mean() > (
        pdf.status_flag == 0
    ).mean()
    assert np.mean((pdf.humidity_prediction - pdf.humidity) ** 2) < pdf.humidity.var(
        ddof=0
    )


@pytest.mark.parametrize(
    ("count", "options", "sizes"),
    [
        (2_000, {}, [1_000, 1_000]),
        (101_000, {}, [1_000, 100_000]),
        (5_000, {"big_run_messages": 2_000}, [1_000, 2_000, 2_000]),
        (2_000, {"big_run_messages": 2_000, "max_messages": 1_000}, [1_000, 1_000]),
    ],
    ids=["small run", "big run", "own size of a big run", "own bound"],
)
def test_batch_size_increases_only_for_large_runs(
    spark, model_dir, tmp_path, count, options, sizes
):
    append_file_atomically(tmp_path, "sensor_messages", map(message, range(count)))
    output_dir = f"{tmp_path}/job"
    scored_df = jobs.stream_score_from_latest(
        spark, str(tmp_path), model_dir=model_dir, output_dir=output_dir, **options
    )
    assert collect_column(scored_df.select("msg_offset"), "msg_offset") == list(
        range(count)
    )
    assert (
        collect_column(
            LiveIndexer(spark, output_dir, models=None).progress.read(), "message_count"
        )
        == sizes
    )


def test_interrupted_large_run_resumes_with_small_batches(
    spark, model_dir, tmp_path, monkeypatch
):
    append_file_atomically(tmp_path, "sensor_messages", map(message, range(2_000)))
    options = {"model_dir": model_dir, "output_dir": f"{tmp_path}/job"}
    run = partial(jobs.stream_score_from_latest, spark, str(tmp_path), **options)
    with monkeypatch.context() as patch:
        patch.setattr(LiveIndexer, "catch_up", lambda job, messages_df: None)
        assert run(max_messages=1_000_000).isEmpty()
    assert collect_column(run(), "msg_offset") == list(range(2_000))


def test_restart_resumes_from_checkpoint_instead_of_latest_offsets(spark, tmp_path):
    job = LiveIndexer(spark, f"{tmp_path}/job", models=None)
    topic = FolderTopic(
        spark, f"{tmp_path}/sensor_messages.parquet", messages_per_file=2
    )
    for offsets in ([1, 2], [2, 3], [4]):
        append_file_atomically(tmp_path, "sensor_messages", map(message, offsets))
        job.catch_up(topic.from_latest(job.checkpoint, max_messages=2))
    assert collect_column(job.result(), "msg_offset") == [3, 4]


def test_topic_dump_lists_each_delivery_once_across_reruns(
    spark, awkward_data, tmp_path
):
    for _ in range(2):
        dump_df = jobs.dump_topic_messages(
            spark, awkward_data, output_dir=str(tmp_path)
        )

    def decode_bytes(raw: bytes | None) -> str | None:
        return None if raw is None else raw.decode(errors="replace")

    expected = [
        {
            **{name: row[name] for name in MESSAGE_KEY},
            "key_text": decode_bytes(row["msg_key"]),
            "payload_text": decode_bytes(row["payload"]),
        }
        for row in collect_records(read_table(spark, awkward_data, "sensor_messages"))
    ]
    assert_same_rows(dump_df, expected)


@pytest.mark.parametrize("at_first", [1, 4])
def test_rerun_ingests_new_files_and_rejects_modified_files(spark, tmp_path, at_first):
    data_dir = tmp_path / "a table"
    run = partial(
        jobs.dump_topic_messages, spark, str(data_dir), output_dir=f"{tmp_path}/job"
    )
    for offsets in (range(at_first), [at_first]):
        for offset in offsets:
            append_file_atomically(data_dir, "sensor_messages", [message(offset)])
        assert collect_column(run(), "msg_offset") == list(range(offsets[-1] + 1))
    *_, modified_file, latest_file = sorted(
        (data_dir / "sensor_messages.parquet").iterdir()
    )
    modified_file.write_bytes(latest_file.read_bytes())
    with pytest.raises(ValueError, match="input has changed"):
        run()


def test_running_job_consumes_second_publish_exactly_once_in_bounded_batches(
    spark, tmp_path
):
    def publish_readings(reading_ids: range) -> None:
        rows = (
            {"reading_id": n, "sensor_id": f"s{n}", "event_time": timestamp_at()}
            for n in reading_ids
        )
        append_file_atomically(tmp_path, "sensor_readings", rows)
        options = {"output_dir": str(tmp_path), "messages_per_file": 4}
        JOBS["publish_reading_messages"](spark, str(tmp_path), **options)

    publish_readings(range(6))
    job = LiveIndexer(spark, f"{tmp_path}/job", models=None)
    messages_df = FolderTopic(
        spark, f"{tmp_path}/topic", messages_per_file=4
    ).from_earliest(4)
    query = job.writer(messages_df).start(checkpointLocation=job.checkpoint)
    try:
        publish_readings(range(6, 9))
        query.processAllAvailable()
    finally:
        query.stop()
        job.finish()
    assert collect_column(job.index.stored_rows(), "msg_offset") == list(range(9))
    assert collect_column(job.progress.read(), "message_count") == [2, 3, 4]
    assert set(collect_column(job.result(), "partition_id")) == {0, 1, 2}


def test_job_fails_when_file_exceeds_message_limit(spark, tmp_path):
    append_file_atomically(tmp_path, "sensor_messages", map(message, range(3)))
    topic = FolderTopic(
        spark, f"{tmp_path}/sensor_messages.parquet", messages_per_file=2
    )
    with pytest.raises(StreamingQueryException, match="has over 2 messages"):
        LiveIndexer(spark, f"{tmp_path}/job", models=None).catch_up(
            topic.from_earliest(2)
        )


def test_filters_are_pushed_down_to_live_index_snapshot(
    spark, shuffled_files, tmp_path
):
    with setting(spark, COMPACT_EVERY_SETTING, "1"):
        index_df = jobs.stream_score_without_models(
            spark, shuffled_files, output_dir=str(tmp_path)
        )
    assert_same_rows(
        index_df.select("row_id"),
        batch_readings(spark, shuffled_files).select("row_id"),
    )
    plan = explain_plan(JOBS["current_readings_banded"](spark, str(tmp_path)))
    pushed_filters = re.findall(
        r"Location: .*/days/.*\n(?:Part.*\n)?PushedFilters: (.*)", plan
    )
    assert len(pushed_filters) == 2 and all(
        "LessThan(event_time" in filters for filters in pushed_filters
    )


def test_online_learning_resumes_after_crash_and_model_is_deployable(
    spark, shuffled_files, tmp_path, monkeypatch
):
    crashed_dir = f"{tmp_path}/broken"
    baseline_dir = f"{tmp_path}/unbroken"
    run = partial(jobs.stream_online_learning, spark, shuffled_files)
    curve_df = run_with_crash_and_restart(
        monkeypatch, "curve", partial(run, output_dir=crashed_dir)
    )
    assert_same_rows(curve_df, run(output_dir=baseline_dir))
    resumed_model, baseline_model = (
        OnlineLearner(spark, path).model_before(3)[0]
        for path in (crashed_dir, baseline_dir)
    )
    assert curve_df.count() == 3 and resumed_model.weights == pytest.approx(
        baseline_model.weights
    )

    stream_df = to_readings(
        decode(stream_table(spark, shuffled_files, "sensor_messages"))
    )
    scored_df = score(stream_df, load_models(spark, crashed_dir, ["anomaly"]))
    errors_df = scored_df.select(
        F.abs(col("anomaly_score") - baseline_model.score()).alias("error")
    )
    writer = errors_df.writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/errors", checkpointLocation=f"{tmp_path}/scorer"
    ).awaitTermination()
    assert (
        max(collect_column(spark.read.parquet(f"{tmp_path}/errors").dropna(), "error"))
        < 1e-12
    )


@pytest.mark.parametrize("tracks_runs", [False, True])
def test_summaries_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, monkeypatch, tracks_runs
):
    original_summaries_since = revisions._summaries_since
    read_stats = {}

    def record_summary_reads(*args):
        summaries_df = original_summaries_since(*args)
        partition_lower_bounds = re.findall(
            r"PartitionFilters: .*>= (.*)\)", explain_plan(summaries_df)
        )
        read_stats[days] = (summaries_df.count(), partition_lower_bounds)
        return summaries_df

    monkeypatch.setattr(revisions, "_summaries_since", record_summary_reads)
    for days in (3, 30):
        job_args = (spark, f"{tmp_path}/{days}")
        job = (
            RunTracker(*job_args, runs.overheating_pattern())
            if tracks_runs
            else FeatureStream(*job_args)
        )
        process_readings(
            job, *((n, -20 * n, 70.0 + n % 4 * 5) for n in range(72 * days))
        )
        with setting(spark, COMPACT_EVERY_SETTING, "1"):
            process_readings(job, (-1, 5, 90.0), (-2, -130, 90.0))
    assert read_stats[30] == read_stats[3] == (7, ["2024-01-29"])


def test_deduplicates_messages_by_payload(spark, shuffled_files):
    deduplicated_rows = [
        tuple(row)
        for row in jobs.stream_dedupe_messages(spark, shuffled_files).collect()
    ]
    candidates = {
        (
            hashlib.sha256(payload).hexdigest(),
            len(payload),
            partition_id,
            offset,
            broker_time,
        )
        for offset, partition_id, _, payload, broker_time in (
            read_table(spark, shuffled_files, "sensor_messages").collect()
        )
        if payload
    }
    assert set(deduplicated_rows) <= candidates
    assert sorted(row[0] for row in deduplicated_rows) == sorted(
        {row[0] for row in candidates}
    )


def test_local_deduplication_reduces_hot_key_rows_before_shuffle(spark):
    skewed_df = spark.range(60_000, numPartitions=2).withColumn(
        "key", least("id", lit(100))
    )
    keys = collect_column(deduplicate_locally(skewed_df, ["key"]), "key")
    assert set(keys) == set(range(101))
    assert keys.count(100) < 10


def test_late_reading_updates_features_of_much_later_reading(spark, tmp_path):
    job = FeatureStream(spark, str(tmp_path))
    process_readings(job, (1, 0, 10.0), (2, 61, 30.0), (3, 9_000, 35.0))
    process_readings(job, (4, 58, 20.0), (5, 4_000, 31.0))
    assert collect_column(job.result(), "temp_change_rate", "event_time") == [
        0,
        10,
        10,
        1,
        4,
    ]
    assert collect_column(job.result(), "avg_temp_last_5min", "event_time") == [
        10,
        20,
        25,
        31,
        35,
    ]


def test_alert_opens_closes_and_is_split_by_late_reading(spark, tmp_path):
    job = RunTracker(spark, str(tmp_path), runs.overheating_pattern())

    def collect_alerts() -> list[tuple]:
        alerts_df = job.result().select(
            "first_reading_id", "reading_count", "peak", "closed_at"
        )
        return sorted(map(tuple, alerts_df.collect()))

    process_readings(job, (1, 0, 81.0), (2, 500, 99.0), (3, 9_000, 85.0))
    assert collect_alerts() == [(1, 3, 99.0, None)]
    process_readings(job, (4, 9_001, 80.0), (5, -500, 82.0))
    assert collect_alerts() == [(5, 4, 99.0, timestamp_at(minutes=9_001))]
    process_readings(job, (6, 200, None))
    assert collect_alerts() == [
        (2, 2, 99.0, timestamp_at(minutes=9_001)),
        (5, 2, 82.0, timestamp_at(minutes=200)),
    ]


def test_closed_alert_is_retained_when_later_hours_are_revised(spark, tmp_path):
    job = RunTracker(spark, str(tmp_path), runs.overheating_pattern())
    for reading in ((1, 0, 90.0), (2, 1, 50.0), (3, 600, 50.0)):
        process_readings(job, reading)
    assert collect_column(job.result(), "closed_at") == [timestamp_at(minutes=1)]


@pytest.mark.parametrize("start", [20, 57], ids=["within an hour", "across hours"])
def test_late_readings_complete_then_invalidate_rising_run(spark, tmp_path, start):
    job = RunTracker(spark, str(tmp_path), runs.rising_pattern())
    readings = [(-1, 9.0), (0, 1.0), (1, 2.0), (11, 4.0), (12, 5.0), (13, 5.0)]
    process_readings(
        job, *((n, start + minute, value) for n, (minute, value) in enumerate(readings))
    )
    assert job.result().isEmpty()
    process_readings(job, (10, start + 6, 3.0))
    [rising_run] = job.result().collect()
    assert (
        rising_run.first_reading_id,
        rising_run.reading_count,
        rising_run.end_value,
    ) == (1, 5, 5.0)
    process_readings(job, (11, start + 7, None))
    assert job.result().isEmpty()


def test_late_readings_are_routed_to_side_table(spark, tmp_path):
    base_reading = {"sensor_id": "a", "event_time": timestamp_at(seconds=30)}
    rows = [
        {
            **base_reading,
            "reading_id": 1,
            "temperature": 1.0,
            "received_at": timestamp_at(minutes=11),
        },
        {
            **base_reading,
            "reading_id": 2,
            "temperature": 9.0,
            "received_at": timestamp_at(seconds=660.001),
        },
    ]
    append_file_atomically(tmp_path, "sensor_readings", rows * 2)
    job = TumblingMinuteWindows(spark, f"{tmp_path}/job")
    job.catch_up(stream_table(spark, str(tmp_path), "sensor_readings"))
    [window] = job.result().collect()
    assert (window.on_time_count, window.late_count, window.avg_temperature) == (
        1,
        1,
        1.0,
    )
    assert collect_column(job.late.read(), "reading_id") == [2]


def test_max_delay_drops_readings_older_than_watermark(spark, tmp_path):
    job = SlidingWindowStats(spark, str(tmp_path), max_delay="1 hour")
    process_readings(job, (1, 0, 1.0), (2, 600, 2.0))
    process_readings(job, (3, 0, 9.0), (4, 590, 3.0))
    assert collect_column(job.result(), "max_temperature") == [1, 1, 2, 2, 3, 3]


def test_kafka_source_limits_batch_size_and_maps_records_to_message_schema(spark):
    options = KafkaTopic(spark, "broker.invalid:9092", "readings").read_options(
        "latest", 1_000
    )
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "latest",
        "1000",
    )
    schema = "key binary, value binary, partition int, offset bigint"
    kafka_df = create_small_dataframe(
        spark, [(None, message(7)["payload"], 0, 7)], schema
    )
    timestamped_df = kafka_df.withColumn(
        "timestamp", timestamp_seconds(lit(1_706_572_800))
    )
    assert collect_records(from_kafka_records(timestamped_df)) == [message(7)]
