"""Tests that jobs return the same rows after losing shuffle output, as on executor failure."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from dewline.llm import jobs
from dewline.runtime import setting

POLL_SECONDS = 0.01


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[list[int]]:
    """Simulate executor loss by unregistering all map outputs while a stage reads shuffle data.

    The failure is injected once per multi-stage job. Stages get more tasks than there are cores,
    so some tasks start only after the loss. On exit, the yielded list holds the retried stage IDs.
    """
    status_tracker = spark.sparkContext.statusTracker()
    n_cores = spark.sparkContext.defaultParallelism
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()
    affected_job_ids = []
    retried_stage_ids = []

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(POLL_SECONDS):
            for job_id in set(status_tracker.getActiveJobsIds()).difference(
                affected_job_ids
            ):
                if len(status_tracker.getJobInfo(job_id).stageIds) > 1:
                    map_output_tracker.removeOutputsOnExecutor(
                        spark.conf.get("spark.executor.id")
                    )
                    affected_job_ids.append(job_id)

    thread = threading.Thread(target=inject_shuffle_loss)
    thread.start()
    try:
        with (
            setting(spark, "spark.sql.shuffle.partitions", str(n_cores + 2)),
            setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        ):
            yield retried_stage_ids
    finally:
        stop_event.set()
        thread.join()
    stages = (
        status_tracker.getStageInfo(stage_id)
        for job_id in affected_job_ids
        for stage_id in status_tracker.getJobInfo(job_id).stageIds
    )
    retried_stage_ids += (
        stage.stageId for stage in stages if stage and stage.currentAttemptId
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.export_token_files,
        jobs.round_trip_sentence_pieces,
        jobs.group_near_duplicates,
        jobs.search_binary_codes,
        jobs.extract_pages,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, small_data, job):
    with losing_shuffles(spark) as retried_stage_ids:
        rows = sorted(job(spark, small_data).collect())
    assert retried_stage_ids and rows == sorted(job(spark, small_data).collect())


def test_sequences_have_no_gaps_or_overlaps_after_shuffle_loss(spark, small_data):
    with losing_shuffles(spark) as retried_stage_ids:
        pieces = jobs.pack_documents(spark, small_data).collect()
    next_offsets = {}
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == next_offsets.get(piece.sequence_id, 0)
        next_offsets[piece.sequence_id] = piece.offset + piece.length
    expected = (
        jobs.pack_documents(spark, small_data).drop("sequence_id", "offset").collect()
    )
    assert retried_stage_ids and sorted(piece[:-2] for piece in pieces) == sorted(
        expected
    )
