"""Spark session setup and helpers for parallelism, broadcasting, caching and checkpointing."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dewline.folders import get_shared_dir

MIN_TASK_ROWS = 8_000
TASK_ROWS_SETTING = "spark.dewline.taskRows"
DEFAULT_TASK_ROWS = 250_000
# Broadcast thresholds: JSON-serialized size for arbitrary rows, and count for 64-bit hashes.
MAX_BROADCAST_BYTES = 32 * 2**20
MAX_BROADCAST_HASHES = 1_000_000
MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session in UTC. ``master`` defaults to the spark-submit value."""
    builder = (
        SparkSession.builder.appName("dewline")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that scales with ``row_count``, keeping rows per task bounded."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    usable_cores = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_TASK_ROWS
    )
    return max(ceil(row_count / rows_per_task), usable_cores, 1)


def ensure_parallelism(rows: DataFrame, sort_by: Sequence[str] = ()) -> DataFrame:
    """Repartition ``rows`` before expensive per-row work if at least half the cores would be idle.

    Inputs that already have enough partitions are returned unchanged, without a count or shuffle.
    ``sort_by`` makes the order of shuffled rows deterministic across task retries.
    """
    num_partitions = rows.rdd.getNumPartitions()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    target_partitions = (
        min(cores, rows.count() // MIN_TASK_ROWS)
        if 2 * num_partitions <= cores
        else num_partitions
    )
    if target_partitions <= num_partitions:
        return rows
    repartitioned = rows.repartition(target_partitions)
    return repartitioned.sortWithinPartitions(*sort_by) if sort_by else repartitioned


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist them on exit. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def is_broadcastable(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether ``rows`` can be broadcast, using measured rather than estimated size."""
    size_bytes = rows.select(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= max_bytes


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``rows`` are small enough, otherwise a sort-merge join hint."""
    return broadcast(rows) if is_broadcastable(rows, max_bytes) else rows.hint("merge")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so their short stages overlap."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``action`` to each item using ``run_concurrently`` and return the results in order."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
