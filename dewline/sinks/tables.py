"""Parquet tables with idempotent writes, so failed jobs can be retried without duplicates."""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    to_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from dewline.folders import (
    get_latest_version_path,
    glob_paths,
    new_version,
    path_exists,
    read_text,
    write_text,
)
from dewline.operators.frames import get_latest_by_key
from dewline.runtime import MAX_BROADCAST_HASHES

EVENT_DATE = "event_date"
# Spark's partition name for rows with a null date.
NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"
DAY_LIST = "_days"


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet from ``path``, returning an empty DataFrame if the path does not exist."""
    reader = spark.read.schema(schema)
    return (
        reader.parquet(path) if path_exists(spark, path) else reader.parquet().limit(0)
    )


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    rows_per_file: int | None = None,
) -> DataFrame:
    """Write ``df`` as a new table version and read it back."""
    writer = (
        df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else df.write
    )
    with new_version(df.sparkSession, path) as version_dir:
        writer.partitionBy(*partition_by).parquet(version_dir)
    return read_parquet(df.sparkSession, version_dir, df.schema).select(*df.columns)


def replace_daily_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table, partitioning by the date of ``event_time`` to enable partition pruning."""
    dated = df.withColumn(EVENT_DATE, to_date("event_time"))
    return replace_table(
        _repartition_by_day(dated, "event_time"), path, [EVENT_DATE]
    ).drop(EVENT_DATE)


def _repartition_by_day(dated: DataFrame, time_column: str) -> DataFrame:
    """Rebalance by date to avoid small files, and sort each partition by time."""
    return dated.hint("rebalance", EVENT_DATE).sortWithinPartitions(
        EVENT_DATE, time_column
    )


def _day_partition_filter(days: Collection[str]) -> Column:
    dates = (lit(day).cast("date") for day in days if day != NULL_DATE_PARTITION)
    matches_date = col(EVENT_DATE).isin(*dates)
    is_null_date = col(EVENT_DATE).isNull()
    return (
        is_null_date | matches_date
        if NULL_DATE_PARTITION in days
        else ~is_null_date & matches_date
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that exposes the row with the highest ``version`` for each ``key``.

    Storage consists of a snapshot with unique keys and an append-only change log. Rows are
    deduplicated on read, so write cost depends on batch size rather than table size. A partial
    write leaves each key at either its old or new row, and replayed or stale writes have no
    effect. Without ``version``, rows with the same key are assumed to be exact duplicates.
    Concurrent writers are not supported.

    ``day_of`` optionally names a timestamp column that is constant per key. If set, the snapshot is
    partitioned by day. Reads can prune partitions, and compaction rewrites only changed partitions
    as a new generation, then commits a table version whose manifest lists the active generations.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str]
    version: Sequence[str] = ()
    day_of: str | None = None

    def exists(self) -> bool:
        """Return whether a snapshot or change log exists."""
        return any(path_exists(self.spark, directory) for directory in self._folders())

    def is_plain(self) -> bool:
        """Return whether the current version directory holds the full table as plain Parquet."""
        snapshot_dir, changes_dir = self._folders()
        return (
            not path_exists(self.spark, changes_dir)
            and self._generations(snapshot_dir) is None
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        if self.day_of:
            self._replace_days(self._as_declared(df), kept={})
        else:
            replace_table(self._as_declared(df), self.path)

    def upsert(self, df: DataFrame) -> None:
        """Append ``df`` to the change log without reading existing rows."""
        _, changes_dir = self._folders()
        self._as_declared(df).write.mode("append").parquet(changes_dir)

    def merge(self, df: DataFrame) -> None:
        """Deduplicate ``df`` and upsert only rows with a new key or a newer version.

        This scans the existing keys, which suits bulk loads: rerunning a load writes no rows.
        """
        latest = self._winners(self._as_declared(df))
        if not self.exists():
            self.replace(latest)
            return
        key_and_version = (*self.key, *self.version)
        existing = self.stored_rows().select(struct(*key_and_version).alias("_stored"))
        stale_conditions = [
            col(name).eqNullSafe(col("_stored")[name]) for name in self.key
        ]
        stale_conditions.append(struct(*key_and_version) <= col("_stored"))
        self.upsert(latest.join(existing, stale_conditions, "left_anti"))

    def stored_rows(self, dated: bool = False) -> DataFrame:
        """Return the snapshot and changes, including superseded rows. See ``read`` for ``dated``."""
        snapshot, changes = map(self._scan, self._folders())
        df = snapshot.unionByName(changes)
        return df if dated else df.drop(EVENT_DATE)

    def read(self, dated: bool = False) -> DataFrame:
        """Return the latest row per key. If ``dated``, keep ``event_date`` for partition pruning."""
        df = self._current()
        return df if dated else df.drop(EVENT_DATE)

    def compact(self) -> None:
        """Merge the change log into a new snapshot so that reads need only a scan."""
        snapshot_dir, changes_dir = self._folders()
        generations = self._generations(snapshot_dir)
        if self.day_of and generations is not None:
            is_changed_day = _day_partition_filter(
                self._rows_by_day(self._scan(changes_dir))
            )
            affected = self.stored_rows(dated=True).filter(is_changed_day)
            self._replace_days(self._winners(affected), kept=generations)
        else:
            self.replace(self.read())

    def _current(self) -> DataFrame:
        """Merge on read without shuffling unchanged days or, if changes are few, unchanged keys."""
        snapshot_dir, changes_dir = self._folders()
        snapshot = self._scan(snapshot_dir)
        changes = self._scan(changes_dir)
        if not path_exists(self.spark, changes_dir):
            return snapshot
        if not path_exists(self.spark, snapshot_dir):
            return self._winners(changes)
        change_counts = (
            self._rows_by_day(changes)
            if self.day_of
            else {NULL_DATE_PARTITION: changes.count()}
        )
        is_changed_day = (
            _day_partition_filter(change_counts) if self.day_of else lit(True)
        )
        affected = snapshot.filter(is_changed_day)
        unaffected = snapshot.filter(~is_changed_day)
        if sum(change_counts.values()) <= MAX_BROADCAST_HASHES:
            key_hash = xxhash64(*self.key)
            changed_hashes = broadcast(changes.select(key_hash.alias("_changed")))
            affected = affected.join(
                changed_hashes, key_hash == col("_changed"), "left_semi"
            )
            unaffected = snapshot.join(
                changed_hashes, key_hash == col("_changed"), "left_anti"
            )
        return unaffected.unionByName(self._winners(affected.unionByName(changes)))

    def _replace_days(self, df: DataFrame, kept: Mapping[str, str]) -> None:
        generation = uuid4().hex
        dated = _repartition_by_day(
            df.withColumn(EVENT_DATE, to_date(self.day_of)), self.day_of
        )
        with new_version(self.spark, self.path) as version_dir:
            generation_dir = f"{self.path}/days/generation={generation}"
            dated.write.partitionBy(EVENT_DATE).parquet(generation_dir)
            partition_paths = glob_paths(self.spark, f"{generation_dir}/{EVENT_DATE}=*")
            manifest = {
                **kept,
                **{path.rpartition("=")[2]: generation for path in partition_paths},
            }
            write_text(self.spark, f"{version_dir}/{DAY_LIST}", json.dumps(manifest))

    def _folders(self) -> tuple[str, str]:
        snapshot_dir = (
            get_latest_version_path(self.spark, self.path) or f"{self.path}/v0"
        )
        return snapshot_dir, f"{snapshot_dir}-changes"

    def _generations(self, directory: str) -> dict[str, str] | None:
        manifest_json = read_text(self.spark, f"{directory}/{DAY_LIST}")
        return None if manifest_json is None else json.loads(manifest_json)

    def _scan(self, directory: str) -> DataFrame:
        if generations := self._generations(directory):
            base_path = f"{self.path}/days"
            partition_paths = (
                f"{base_path}/generation={gen}/{EVENT_DATE}={day}"
                for day, gen in generations.items()
            )
            schema = (
                StructType([*self._struct])
                .add("generation", "string")
                .add(EVENT_DATE, "date")
            )
            df = (
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*partition_paths)
            )
        else:
            df = read_parquet(self.spark, directory, self.schema)
        if not self.day_of:
            return df.select(*self._struct.names)
        day = col(EVENT_DATE) if EVENT_DATE in df.columns else to_date(self.day_of)
        return df.select(*self._struct.names, day.alias(EVENT_DATE))

    @staticmethod
    def _rows_by_day(df: DataFrame) -> dict[str, int]:
        day = coalesce(col(EVENT_DATE).cast("string"), lit(NULL_DATE_PARTITION))
        return dict(df.groupBy(day).count().collect())

    def _winners(self, df: DataFrame) -> DataFrame:
        """Keep the latest row per key. Time columns are grouped only to allow predicate pushdown."""
        time_columns = sorted(
            {self.day_of, EVENT_DATE}.intersection(df.columns).difference(self.key)
        )
        return get_latest_by_key(df, [*self.key, *time_columns], self.version)

    @cached_property
    def _struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def _as_declared(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({field.name} AS {field.dataType.simpleString()}) {field.name}"
                for field in self._struct
            )
        )
