"""End-to-end tests that chain jobs together, from raw readings to the dashboards."""

from dewline.ml.models import load_models
from dewline.plans.catalog import JOBS
from dewline.plans.sql import render_sql
from dewline.runtime import setting
from dewline.sources.tables import (
    ANOMALY_COLUMN_SETTING,
    IGNORE_FALLBACKS_SETTING,
    read_table,
)
from dewline.sources.topics import FolderTopic
from dewline.streaming.scoring import LiveIndexer
from tests.support import (
    append_file_atomically,
    assert_same_rows,
    timestamp_at,
    collect_column,
    message,
    run_sql,
    write_tables,
)


def test_readings_reach_dashboards_via_topic_and_index(spark, small_data, tmp_path):
    export_dir, model_dir, live_dir, store_dir = (
        f"{tmp_path}/{name}" for name in ("sent", "models", "live", "store")
    )
    JOBS["export_training_csv"](spark, small_data, output_dir=export_dir)
    JOBS["train_and_save_models"](
        spark, export_dir, csv_path=f"{export_dir}/training_csv", model_dir=model_dir
    )
    JOBS["publish_reading_messages"](spark, small_data, output_dir=export_dir)
    indexer = LiveIndexer(spark, live_dir, load_models(spark, model_dir))
    indexer.catch_up(FolderTopic(spark, f"{export_dir}/topic").from_earliest())
    empty_dir = write_tables(tmp_path / "empty")
    with setting(spark, ANOMALY_COLUMN_SETTING, "anomaly_score"):
        JOBS["index_to_points"](
            spark, empty_dir, index_dir=live_dir, output_dir=store_dir
        )

    readings_sql = f"({render_sql('placed_readings')})"
    daily_counts_sql = f"""
        SELECT event_time::DATE AS event_date, count(*) AS document_count
        FROM {readings_sql} GROUP BY ALL"""
    daily_quality_df = JOBS["daily_model_quality"](spark, live_dir)
    assert_same_rows(
        daily_quality_df.select("event_date", "document_count"),
        run_sql(daily_counts_sql, small_data),
    )

    last_day_sql = f"""
        SELECT sensor_id, count(DISTINCT epoch_ms(event_time)) AS reading_count
        FROM {readings_sql} WHERE event_time::DATE = '2024-01-30' GROUP BY ALL"""
    stats_df = JOBS["sensor_stats"](spark, store_dir)
    assert_same_rows(
        stats_df.select("sensor_id", "reading_count"), run_sql(last_day_sql, small_data)
    )
    assert None not in collect_column(stats_df, "avg_anomaly_score")

    ingest_seqs = collect_column(
        read_table(spark, store_dir, "sensor_points"), "ingest_seq"
    )
    assert len(ingest_seqs) == len(set(ingest_seqs))
    low_threshold_count, high_threshold_count = (
        JOBS["recent_anomalies"](
            spark, store_dir, hours=240, threshold=threshold
        ).count()
        for threshold in (0.6, 0.9)
    )
    assert low_threshold_count > high_threshold_count > 0


def test_fallback_predictions_can_be_excluded_from_panels(spark, tmp_path):
    append_file_atomically(tmp_path, "sensor_messages", map(message, range(50)))
    JOBS["stream_score_without_models"](
        spark, str(tmp_path), output_dir=f"{tmp_path}/live"
    )
    [with_fallbacks] = JOBS["timeseries_with_anomalies"](
        spark, f"{tmp_path}/live"
    ).collect()
    with setting(spark, IGNORE_FALLBACKS_SETTING, "true"):
        [without_fallbacks] = JOBS["timeseries_with_anomalies"](
            spark, f"{tmp_path}/live"
        ).collect()
    assert (
        with_fallbacks.anomaly_count > without_fallbacks.anomaly_count == 0
        and without_fallbacks.reading_count == 50
    )


def test_dashboards_reflect_reindexed_document(spark, empty_data, tmp_path):
    document = {"row_id": "a_1", "sensor_id": "a", "event_time": timestamp_at()}
    dir_options = {"index_dir": str(tmp_path), "output_dir": f"{tmp_path}/store"}
    for hour, temperature in enumerate([60.0, 50.0]):
        version = {
            **document,
            "temperature": temperature,
            "indexed_at": timestamp_at(hours=hour),
        }
        append_file_atomically(tmp_path, "index_docs", [version])
        JOBS["index_to_points"](spark, empty_data, **dir_options)
        stats_df = JOBS["sensor_stats"](spark, dir_options["output_dir"])
        assert collect_column(stats_df, "avg_temperature") == [temperature]
