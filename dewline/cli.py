"""CLI with one subcommand per job, ``live`` for streaming and ``compact`` for table maintenance."""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from dewline.ml.models import ModelUnavailableError, load_models
from dewline.plans import SNAPSHOT_TIME
from dewline.plans.catalog import JOBS
from dewline.runtime import build_session
from dewline.sinks.search_index import ConnectorIndex
from dewline.sinks.tables import KeyedTable
from dewline.sources.topics import (
    DEFAULT_BATCH_MESSAGES,
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from dewline.streaming.scoring import (
    LiveIndexer,
    Output,
    TimedIndexer,
    console_output,
    create_folder_output,
    models_if_loadable,
)


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, or return the current UTC time for ``now``."""
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


def assignment(text: str) -> tuple[str, str]:
    """Parse a ``name=value`` argument into a (name, value) pair."""
    name, value = text.split("=", 1)
    return name, value


OPTION_PARSERS = {str: str, int: int, float: float, datetime: moment}


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse ``argv`` (default: the process's arguments) and run the selected command."""
    parser = parser or build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dewline").setLevel(logging.INFO)
    try:
        options.run(build_session(options.master, dict(options.conf)), options)
    except (ValueError, ModelUnavailableError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser, add_command = build_job_parser(
        "dewline", "Sensor analytics on Spark.", JOBS
    )
    _add_live_options(add_command("live", run_live, run_live))
    _add_compact_options(add_command("compact", run_compact, run_compact))
    return parser


def build_job_parser(
    program: str, description: str, jobs: Mapping[str, Callable[..., DataFrame]]
) -> tuple[argparse.ArgumentParser, Callable[..., argparse.ArgumentParser]]:
    """Return a parser with one subcommand per job, and a function for registering more.

    Each job's keyword-only parameters become its command-line options.
    """
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    _add_key_value_option(parser, "--conf", "a setting of Spark or of dewline")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, doc_source: Callable, handler: Callable
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(doc_source).replace("``", "")
        command = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        command.set_defaults(run=handler)
        return command

    for name, job in jobs.items():
        _add_job_options(add_command(name, job, partial(run_job, job)), job)
    return parser, add_command


def _add_key_value_option(
    command: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    command.add_argument(
        flag,
        type=assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _get_keyword_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_job_options(
    command: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    command.add_argument(
        "--data", default=".", help="folder of the input tables (default: here)"
    )
    command.add_argument(
        "--save", metavar="PATH", help="write the result to this new folder"
    )
    command.add_argument(
        "--show", type=int, default=20, help="rows to print without --save"
    )
    for parameter in _get_keyword_parameters(job):
        flag = parameter.name.replace("_", "-")
        types = get_args(parameter.annotation) or (parameter.annotation,)
        default = parameter.default
        has_default = parameter.default is not None
        if isinstance(default, datetime):
            # Job defaults are relative to a fixed snapshot time; the CLI uses the current time.
            default = datetime.now(UTC) + (default - SNAPSHOT_TIME)
        command.add_argument(
            f"--{flag}",
            type=OPTION_PARSERS[types[0]],
            default=default,
            help="default: %(default)s" if has_default else None,
        )
        if has_default and type(None) in types:
            command.add_argument(
                f"--any-{flag}", dest=parameter.name, action="store_const"
            )


def run_job(job: Callable, spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one job, and save or print its result."""
    kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_keyword_parameters(job)
    }
    result = job(spark, options.data, **kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=60)


def _add_live_options(command: argparse.ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka-servers", help="bootstrap servers of the topic")
    source.add_argument(
        "--topic-dir", help="folder of message files that stands for the topic"
    )
    command.add_argument("--topic", default=DEFAULT_TOPIC, help="default: %(default)s")
    command.add_argument(
        "--messages-per-file", type=int, default=DEFAULT_BATCH_MESSAGES
    )
    command.add_argument(
        "--model-dir", required=True, help="folder of the three saved models"
    )
    command.add_argument(
        "--output-dir", required=True, help="folder for tables and checkpoint"
    )
    command.add_argument("--interval", default="5 seconds", help="default: %(default)s")
    command.add_argument(
        "--from-latest", action="store_true", help="skip the backlog at first"
    )
    command.add_argument(
        "--max-messages",
        type=int,
        help=f"messages per batch (default: {DEFAULT_BATCH_MESSAGES} with --from-latest, else all)",
    )
    command.add_argument(
        "--allow-fallback", action="store_true", help="go on without models"
    )
    command.add_argument(
        "--console", action="store_true", help="print each batch's first rows"
    )
    command.add_argument(
        "--debug", action="store_true", help="keep each batch's rows in debug/"
    )
    command.add_argument(
        "--time-stages", action="store_true", help="time reading on its own"
    )
    command.add_argument(
        "--search-nodes", help="also upsert into the search engine on these nodes"
    )
    command.add_argument(
        "--search-index", default="sensor-index", help="default: %(default)s"
    )
    _add_key_value_option(
        command, "--search-setting", "an option of the search engine's connector"
    )
    _add_key_value_option(
        command, "--kafka-setting", "an option of the Kafka connector"
    )


def run_live(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score and index a live topic until SIGINT or SIGTERM; restarts resume from the checkpoint."""
    loader = models_if_loadable if options.allow_fallback else load_models
    indexer_cls = TimedIndexer if options.time_stages else LiveIndexer
    job = indexer_cls(
        spark,
        options.output_dir,
        loader(spark, options.model_dir),
        _build_outputs(options),
    )
    topic = _build_topic(spark, options)
    if options.from_latest:
        messages = topic.from_latest(
            job.checkpoint, options.max_messages or DEFAULT_BATCH_MESSAGES
        )
    else:
        messages = topic.from_earliest(options.max_messages)

    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    job.run_until(stop_event, messages, interval=options.interval)


def _build_topic(spark: SparkSession, options: argparse.Namespace) -> Topic:
    if options.kafka_servers:
        return KafkaTopic(
            spark, options.kafka_servers, options.topic, dict(options.kafka_setting)
        )
    return FolderTopic(spark, options.topic_dir, options.messages_per_file)


def _build_outputs(options: argparse.Namespace) -> list[Output]:
    outputs = [console_output] if options.console else []
    if options.debug:
        outputs.append(create_folder_output(f"{options.output_dir}/debug"))
    if options.search_nodes:
        settings = dict(options.search_setting)
        index = ConnectorIndex(options.search_nodes, options.search_index, settings)
        outputs.append(lambda batch_df, _: index.upsert(batch_df))
    return outputs


def _add_compact_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("table", help="folder of the table")
    command.add_argument(
        "--key", nargs="+", required=True, help="columns that identify a row"
    )
    command.add_argument(
        "--version", nargs="*", required=True, help="columns that rank its writes"
    )
    command.add_argument(
        "--day-of", help="time column by whose day the table is kept in folders"
    )


def run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact an upserted table to the latest row per key; stop the job that writes it first."""
    schema = spark.read.parquet(options.table, recursiveFileLookup=True).schema
    KeyedTable(
        spark, options.table, schema, options.key, options.version, options.day_of
    ).compact()
