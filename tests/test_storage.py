"""Tests for write idempotency, recovery from interrupted writes and storage round trips."""

import json
import math
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr

from dewline.folders import (
    get_latest_version_path,
    new_version,
    resolve_read_path,
    get_shared_dir,
)
from dewline.plans.dashboard.jobs import sensor_stats
from dewline.plans.features.jobs import export_training_csv, load_training_csv
from dewline.plans.index.jobs import export_index_documents, upsert_index
from dewline.plans.store.jobs import (
    compact_points,
    index_to_points,
    scan_points,
    write_sensor_points,
)
from dewline.runtime import setting, create_small_dataframe
from dewline.sinks import tables
from dewline.sinks.search_index import ConnectorIndex
from dewline.sinks.tables import KeyedTable, replace_daily_table, replace_table
from dewline.sources.csv_files import read_lines
from dewline.sources.tables import read_table
from tests.support import (
    append_file_atomically,
    assert_same_rows,
    timestamp_at,
    collect_column,
    collect_records,
)

SCHEMA = "key string, version int, value double"


@pytest.fixture
def keyed(spark, tmp_path) -> KeyedTable:
    return KeyedTable(spark, f"{tmp_path}/table", SCHEMA, ["key"], ["version"])


def content(table: KeyedTable) -> list[tuple]:
    return [tuple(row) for row in table.read().orderBy("key").collect()]


def test_failed_write_preserves_previous_table_version(spark, tmp_path):
    path = f"{tmp_path}/table"
    original_df = replace_table(spark.range(3), path)
    with pytest.raises(RuntimeError), new_version(spark, path) as version_dir:
        spark.range(1).write.parquet(version_dir)
        raise RuntimeError("stopped halfway")
    assert collect_column(spark.read.parquet(resolve_read_path(spark, path)), "id") == [
        0,
        1,
        2,
    ]

    replace_table(spark.range(7, 9), path)
    assert collect_column(spark.read.parquet(resolve_read_path(spark, path)), "id") == [
        7,
        8,
    ]
    assert collect_column(original_df, "id") == [0, 1, 2]


def test_versions_are_sorted_numerically(spark, tmp_path):
    assert get_latest_version_path(spark, f"{tmp_path}/output") is None
    for _ in range(11):
        with new_version(spark, f"{tmp_path}/output"):
            pass
    assert (
        get_latest_version_path(spark, f"{tmp_path}/output") == f"{tmp_path}/output/v11"
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_upsert_keeps_highest_version_in_any_order_and_preserves_nulls(spark, keyed):
    assert content(keyed) == []
    newer_df = create_small_dataframe(spark, [("a", 2, None), (None, 2, 2.0)], SCHEMA)
    older_df = create_small_dataframe(
        spark, [("a", 1, 1.0), (None, None, 1.0), ("", 1, 1.0)], SCHEMA
    )
    for df in (newer_df, older_df, newer_df, older_df):
        keyed.upsert(df)
    assert content(keyed) == [(None, 2, 2.0), ("", 1, 1.0), ("a", 2, None)]


def test_repeated_merge_writes_no_rows(spark, keyed):
    keyed.merge(
        create_small_dataframe(
            spark, [("a", 1, 1.0), ("a", 2, 2.0), (None, 1, 1.0)], SCHEMA
        )
    )
    for _ in range(2):
        keyed.merge(
            create_small_dataframe(
                spark, [("a", 1, 9.0), (None, 3, 3.0), ("b", None, 0.0)], SCHEMA
            )
        )
    assert content(keyed) == [(None, 3, 3.0), ("a", 2, 2.0), ("b", None, 0.0)]
    assert keyed.stored_rows().count() == 4


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_compaction_preserves_data_and_allows_later_upserts(
    spark, keyed, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_HASHES", broadcast_limit)
    keyed.upsert(
        create_small_dataframe(
            spark, [(key, n, 1.0) for key in "abc" for n in (1, 2)], SCHEMA
        )
    )
    keyed.compact()
    assert keyed.stored_rows().count() == 3
    keyed.upsert(
        create_small_dataframe(
            spark, [("a", 1, 5.0), ("b", 3, 5.0), (None, 1, 5.0)], SCHEMA
        )
    )
    assert content(keyed) == [
        (None, 1, 5.0),
        ("a", 2, 1.0),
        ("b", 3, 5.0),
        ("c", 2, 1.0),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_compaction_rewrites_only_modified_partitions_and_recovers_from_crash(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_HASHES", broadcast_limit)
    schema = "key string, version int, time timestamp_ntz"
    table = KeyedTable(
        spark, f"{tmp_path}/table", schema, ["key"], ["version"], day_of="time"
    )
    table.merge(
        create_small_dataframe(
            spark,
            [("a", 1, timestamp_at()), ("b", 1, timestamp_at(days=1)), ("c", 1, None)],
            schema,
        )
    )
    table.upsert(
        create_small_dataframe(
            spark,
            [("b", 2, timestamp_at(days=1)), ("d", 1, timestamp_at(days=2))],
            schema,
        )
    )
    expected = [
        ("a", 1, timestamp_at()),
        ("b", 2, timestamp_at(days=1)),
        ("c", 1, None),
        ("d", 1, timestamp_at(days=2)),
    ]
    files_before = set(table.read().inputFiles())

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(tables, "write_text", lambda *_: 1 / 0)
        table.compact()
    assert content(table) == expected
    table.compact()
    files_after = set(table.read().inputFiles())
    assert content(table) == expected and (
        len(files_after),
        len(files_after & files_before),
    ) == (4, 2)

    table.upsert(create_small_dataframe(spark, [("c", 2, None)], schema))
    table.compact()
    assert content(table) == [*expected[:2], ("c", 2, None), expected[3]]


def test_daily_table_writes_one_file_per_day_not_per_task(spark, tmp_path):
    event_time = expr("TIMESTAMP_NTZ '2024-01-01' + id % 3 * INTERVAL 1 DAY")
    df = spark.range(900, numPartitions=16).withColumn("event_time", event_time)
    assert len(replace_daily_table(df, str(tmp_path)).inputFiles()) == 3


def test_incremental_upsert_matches_full_rebuild(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = f"{tmp_path}/out"
    append_file_atomically(
        tmp_path, "index_docs", [{"row_id": "z", "indexed_at": timestamp_at()}]
    )
    append_file_atomically(
        tmp_path, "index_writes", [{"row_id": "a", "batch_id": 5, "write_seq": 1}] * 2
    )
    assert collect_column(
        upsert_index(spark, data_dir, output_dir=output_dir), "outcome"
    ) == ["inserted", "kept"]
    append_file_atomically(
        tmp_path,
        "index_docs",
        [{"row_id": row_id, "indexed_at": timestamp_at()} for row_id in "ab"],
    )
    append_file_atomically(
        tmp_path, "index_writes", [{"row_id": "a", "batch_id": 4, "write_seq": 2}]
    )
    incremental_df = upsert_index(spark, data_dir, output_dir=output_dir)
    assert sorted(
        incremental_df.select("row_id", "outcome", "batch_id", "write_count").collect()
    ) == [
        ("a", "replaced", 5, 2),
        ("b", "kept", None, 0),
        ("z", "kept", None, 0),
    ]
    assert_same_rows(incremental_df, upsert_index(spark, data_dir))


def test_written_points_can_be_scanned(spark, awkward_data, tmp_path):
    written_df = write_sensor_points(spark, awkward_data, output_dir=str(tmp_path))
    scanned_df = scan_points(
        spark,
        str(tmp_path),
        start=timestamp_at(),
        now=timestamp_at(hours=2),
        field_name=None,
    )
    expected_df = written_df.filter(
        "event_time >= '2024-01-30' AND event_time < '2024-01-30 02:00'"
    )
    assert_same_rows(
        scanned_df.select(*written_df.columns[1:]), expected_df.drop("measurement")
    )
    assert 0 < scanned_df.count() == scanned_df.select("ingest_seq").distinct().count()


@pytest.mark.parametrize(
    "job",
    [
        upsert_index,
        write_sensor_points,
        index_to_points,
        compact_points,
        export_training_csv,
    ],
)
def test_write_jobs_are_idempotent(spark, awkward_data, tmp_path, job):
    first_result = job(spark, awkward_data, output_dir=str(tmp_path)).toArrow()
    assert_same_rows(job(spark, awkward_data, output_dir=str(tmp_path)), first_result)


def test_interrupted_merge_can_be_retried(spark, awkward_data, tmp_path, monkeypatch):
    original_upsert = KeyedTable.upsert
    with monkeypatch.context() as patch:
        patch.setattr(
            KeyedTable, "upsert", lambda table, df: original_upsert(table, df.limit(9))
        )
        partial_df = upsert_index(spark, awkward_data, output_dir=str(tmp_path))
    assert partial_df.filter(col("outcome") != "kept").count() == 9
    assert partial_df.count() == partial_df.select("row_id").distinct().count()
    retried_df = upsert_index(spark, awkward_data, output_dir=str(tmp_path))
    assert_same_rows(retried_df, upsert_index(spark, awkward_data))


def test_compaction_preserves_dashboard_results(spark, awkward_data, tmp_path):
    compacted_df = compact_points(spark, awkward_data, output_dir=str(tmp_path)).drop(
        "write_count"
    )
    assert_same_rows(
        sensor_stats(spark, str(tmp_path)), sensor_stats(spark, awkward_data)
    )
    recompacted_df = compact_points(spark, str(tmp_path), output_dir=str(tmp_path))
    assert_same_rows(recompacted_df.drop("write_count"), compacted_df)


def test_exported_json_documents_match_source_table(spark, awkward_data, tmp_path):
    for _ in range(2):
        exported_df = export_index_documents(
            spark, awkward_data, bulk_size=30, output_dir=str(tmp_path)
        )
    exported_by_id = {row["row_id"]: row for row in collect_records(exported_df)}
    documents = collect_records(
        read_table(spark, awkward_data, "index_docs").drop("indexed_at")
    )
    for document in documents:
        event_time, row = document.pop("event_time"), exported_by_id[document["row_id"]]
        document["timestamp"] = event_time and f"{event_time:%F %T.%f}".rstrip(
            "0"
        ).rstrip(".")
        assert row["timestamp_text"] == document["timestamp"]
        assert json.loads(row["document"]) == {
            name: value
            for name, value in document.items()
            if isinstance(value, str) or (value is not None and math.isfinite(value))
        }

    files = Path(resolve_read_path(spark, f"{tmp_path}/bulks")).glob("part-*")
    bulk_sizes = sorted(file.read_bytes().count(b"\n") for file in files)
    assert bulk_sizes == sorted(
        Counter(collect_column(exported_df, "bulk_id")).values()
    )
    assert (max(bulk_sizes), sum(bulk_sizes)) == (30, len(documents))


def test_search_connector_uses_row_id_as_document_id():
    options = ConnectorIndex("search.invalid", "readings", {"es.port": "1"}).options()
    assert (options["es.mapping.id"], options["es.batch.size.entries"]) == (
        "row_id",
        "1000",
    )
    assert (options["es.resource"], options["es.port"]) == ("readings", "1")


def test_training_csv_round_trips_without_invalid_lines(spark, awkward_data, tmp_path):
    exported_df = export_training_csv(spark, awkward_data, output_dir=str(tmp_path))
    loaded_df = load_training_csv(
        spark, awkward_data, csv_path=f"{tmp_path}/training_csv"
    )
    assert_same_rows(loaded_df.select(*exported_df.columns), exported_df)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path, tiny_slices):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_bytes(
            b"".join(b"%d\r\n" % n for n in range(1, 501))
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
        lines = collect_records(read_lines(spark, str(tmp_path)))
    assert len(lines) == 1_000
    assert all(line["line_text"] == f"{line['line_no']}\r" for line in lines)
