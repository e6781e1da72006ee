"""Test that the CLI forwards options to jobs and shuts down the live job gracefully."""

import signal
import threading
import time
from datetime import UTC, datetime, timedelta

import pytest

from dewline import cli
from dewline.plans.catalog import JOBS
from dewline.runtime import create_small_dataframe
from dewline.sinks.tables import KeyedTable
from dewline.streaming.scoring import LiveIndexer
from tests.support import (
    append_file_atomically,
    assert_same_rows,
    timestamp_at,
    collect_column,
    message,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    return lambda command: cli.main(command.split())


@pytest.mark.parametrize("name", ["live", "compact", *JOBS])
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"dewline {name}" in capsys.readouterr().out


def test_options_are_forwarded_to_job(spark, run, awkward_data, tmp_path):
    options = "--now 2024-01-30T03:00+01:00 --hours 2 --threshold 0.5 --limit 7"
    run(f"recent_anomalies --data {awkward_data} {options} --save {tmp_path}/result")
    expected_df = JOBS["recent_anomalies"](
        spark, awkward_data, now=timestamp_at(hours=2), hours=2, threshold=0.5, limit=7
    )
    assert expected_df.count() == 7
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected_df)


def test_now_defaults_to_current_time():
    options = cli.build_parser().parse_args(["sensor_stats"])
    assert abs(options.now - datetime.now(UTC)) < timedelta(minutes=1)


def test_settings_are_forwarded_to_search_connector(monkeypatch):
    command = (
        "live --topic-dir t --model-dir m --output-dir o --search-nodes search.invalid"
    )
    command += " --search-setting es.nodes.wan.only=true"
    options = cli.build_parser().parse_args(command.split())
    monkeypatch.setattr(cli.ConnectorIndex, "upsert", lambda index, df: index.options())
    [sink] = cli._build_outputs(options)
    assert sink(None, 0)["es.nodes.wan.only"] == "true"


def test_invalid_option_exits_with_error_message(run, awkward_data, capsys):
    with pytest.raises(SystemExit, match="2"):
        run(f"sensor_trends --data {awkward_data} --resolution soon")
    assert "resolution must be" in capsys.readouterr().err


def test_compact_keeps_latest_version_per_key(spark, run, tmp_path):
    table = KeyedTable(
        spark, f"{tmp_path}/table", "key int, batch int", ["key"], ["batch"]
    )
    table.upsert(create_small_dataframe(spark, [(1, 1), (1, 2)], table.schema))
    run(f"compact {table.path} --key key --version batch")
    assert collect_column(table.stored_rows(), "batch") == [2]


def test_live_job_consumes_new_messages_until_sigterm(
    spark, run, model_dir, tmp_path, monkeypatch, capsys
):
    handlers = {}
    monkeypatch.setattr(signal, "signal", handlers.__setitem__)
    commits_dir = tmp_path / "job" / "checkpoint" / "commits"

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while (
            not (commits_dir / str(batch_id)).exists() and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    def publish_message_and_stop() -> None:
        wait_for_batch(0)
        append_file_atomically(tmp_path, "sensor_messages", [message(2)])
        wait_for_batch(1)
        handlers[signal.SIGTERM]()

    append_file_atomically(tmp_path, "sensor_messages", [message(1)])
    threading.Thread(target=publish_message_and_stop, daemon=True).start()
    dir_options = (
        f"--topic-dir {tmp_path}/sensor_messages.parquet --output-dir {tmp_path}/job"
    )
    cli.main(
        [
            *f"live {dir_options} --model-dir {model_dir} --console".split(),
            "--interval=1 second",
        ]
    )

    assert collect_column(
        LiveIndexer(spark, f"{tmp_path}/job", None).result(), "msg_offset"
    ) == [1, 2]
    assert "a_0_2" in capsys.readouterr().out
    assert not spark.streams.active
