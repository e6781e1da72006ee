"""Streaming jobs that recompute their results when rows arrive late or are corrected.

Each micro-batch is appended to a ``HistoryTable``. The batch operator then reruns over the
sensor-hours that may have changed, so the output tables match a batch run over all rows,
regardless of arrival order.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    lead,
    lit,
    size,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from dewline.functions.numbers import as_column
from dewline.functions.times import HOUR, floor_time, from_epoch_micros
from dewline.operators.dashboard import CORRELATED_FIELDS
from dewline.operators.frames import get_latest_by_key, lookup_join
from dewline.operators.points import get_latest_values, filter_dashboard_writes
from dewline.operators.readings import placed_readings, with_features
from dewline.operators.runs import (
    RUN_SCHEMA,
    RunPattern,
    find_runs,
    merge_adjacent_runs,
)
from dewline.runtime import cached, run_concurrently
from dewline.sinks.tables import EVENT_DATE, KeyedTable
from dewline.streaming.history import (
    SENSOR_HOUR_KEY,
    Buckets,
    HistoryTable,
    LookbackBoundaries,
    with_hour,
)
from dewline.streaming.job import StreamJob, compact_if_due

HOUR_SCHEMA = (
    "sensor_id string, hour_no bigint, hour_start timestamp_ntz, batch_id bigint"
)
READING_SCHEMA = (
    "reading_id bigint, sensor_id string, event_time timestamp_ntz, temperature double,"
    " humidity double"
)


def _create_revision_table(
    job: StreamJob, name: str, schema: str, key: Sequence[str], day_of: str
) -> KeyedTable:
    return KeyedTable(
        job.spark, f"{job.folder}/{name}", schema, key, ["batch_id"], day_of
    )


def _hour_start(hour_no: Column | str = "hour_no") -> Column:
    return from_epoch_micros(as_column(hour_no).cast("bigint") * HOUR)


def _summaries_since(summaries: KeyedTable, hour_no: int) -> DataFrame:
    """Read the sensor-hour summaries from ``hour_no`` onward, pruning earlier date partitions."""
    start_date = to_date(_hour_start(lit(hour_no)))
    is_in_range = (col(EVENT_DATE) >= start_date) & (col("hour_no") >= hour_no)
    return summaries.stored_rows(dated=True).filter(is_in_range).drop(EVENT_DATE)


class HourlyRollup(StreamJob):
    """Maintains hourly means of the dashboard fields as points are overwritten."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        write_schema = (
            "ingest_seq bigint, sensor_id string, event_time timestamp_ntz, field_name string,"
            " value_num double"
        )
        self.history = HistoryTable(spark, f"{folder}/history", write_schema)
        schema = (
            "sensor_id string, field_name string, hour_start timestamp_ntz, value_count bigint,"
            " mean_value double, batch_id bigint"
        )
        key = ["sensor_id", "field_name", "hour_start"]
        self.means = _create_revision_table(
            self, "hourly_means", schema, key, "hour_start"
        )

    def writer(self, writes: DataFrame) -> DataStreamWriter:
        dashboard_writes = filter_dashboard_writes(writes, field_name=CORRELATED_FIELDS)
        numeric_writes = with_hour(dashboard_writes.drop("measurement", "value_str"))
        return numeric_writes.writeStream.foreachBatch(self._revise)

    def result(self) -> DataFrame:
        """Return the means, excluding hours whose values were all retracted (stored with count 0)."""
        return self.means.read().filter(col("value_count") > 0).drop("batch_id")

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        compact_if_due(batch_id, self.means)
        hour_start = floor_time("event_time", HOUR).alias("hour_start")
        with self.history.extended_by(
            batch_df, [*SENSOR_HOUR_KEY, "field_name"]
        ) as affected_buckets:
            self.means.upsert(
                get_latest_values(self.history.lookup(affected_buckets))
                .groupBy("sensor_id", "field_name", hour_start)
                .agg(
                    count("value").alias("value_count"),
                    avg("value").alias("mean_value"),
                )
                .withColumn("batch_id", lit(batch_id))
            )


class FeatureStream(StreamJob):
    """Maintains a table of model features, recomputing them for readings that follow a late one.

    A new reading affects later readings in its own hour and in the sensor's next non-empty hour,
    and it depends on the sensor's previous non-empty hour. ``hours`` indexes each sensor's
    non-empty hours, so those neighbours are found without scanning the history. Every such hour is
    a lookback boundary, so the index is read only from the batch's earliest neighbour onward.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.history = HistoryTable(spark, f"{folder}/history", READING_SCHEMA)
        self.landmarks = LookbackBoundaries(spark, f"{folder}/landmarks")
        hour_schema = f"{HOUR_SCHEMA}, first_new timestamp_ntz"
        self.hours = _create_revision_table(
            self, "hours", hour_schema, SENSOR_HOUR_KEY, "hour_start"
        )
        schema = (
            f"{READING_SCHEMA}, hour_of_day int, day_of_week int, temp_change_rate double,"
            " humidity_change_rate double, avg_temp_last_5min double, status_flag int,"
            " batch_id bigint"
        )
        self.features = _create_revision_table(
            self, "features", schema, ["reading_id"], "event_time"
        )

    def writer(self, raw_readings: DataFrame) -> DataStreamWriter:
        return with_hour(placed_readings(raw_readings)).writeStream.foreachBatch(
            self._revise
        )

    def result(self) -> DataFrame:
        return self.features.read().drop("batch_id")

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        compact_if_due(batch_id, self.hours, self.features, self.landmarks.table)
        batch_id_col = lit(batch_id).alias("batch_id")
        hours_df = batch_df.groupBy(*SENSOR_HOUR_KEY).agg(
            F.min("event_time").alias("first_new"), batch_id_col
        )
        with cached(batch_df), cached(hours_df):
            run_concurrently(
                self.spark,
                partial(self.history.append, batch_df),
                partial(
                    self.hours.upsert, hours_df.withColumn("hour_start", _hour_start())
                ),
            )
            flagged_hours = hours_df.withColumn("is_landmark", lit(True))
            with self.landmarks.moved_by(flagged_hours, batch_id) as (
                lookback_df,
                start_hour,
            ):
                if start_hour is not None:
                    self._rewrite(
                        self._affected_hours(lookback_df, start_hour, batch_id),
                        batch_id_col,
                    )

    def _rewrite(self, affected_hours: DataFrame, batch_id_col: Column) -> None:
        with cached(affected_hours):
            buckets = Buckets.of(affected_hours.select(*SENSOR_HOUR_KEY))
            features_df = with_features(self.history.lookup(buckets))
            joined_df = lookup_join(
                features_df, affected_hours, SENSOR_HOUR_KEY, salt_by="reading_id"
            )
            updates_df = joined_df.filter(col("event_time") >= col("revise_from"))
            self.features.upsert(updates_df.select("*", batch_id_col))

    def _affected_hours(
        self, lookback_df: DataFrame, start_hour: int, batch_id: int
    ) -> DataFrame:
        """Return the sensor-hours to read. ``revise_from`` is null for context-only hours."""
        sensor_window = Window.partitionBy("sensor_id").orderBy("hour_no")
        first_new = col("first_new")
        follows_new_rows = lag(first_new).over(sensor_window).isNotNull()
        return (
            _summaries_since(self.hours, start_hour)
            .join(lookback_df, "sensor_id")
            .filter(col("hour_no") >= col("since"))
            .groupBy(*SENSOR_HOUR_KEY)
            .agg(F.min(when(col("batch_id") == batch_id, first_new)).alias("first_new"))
            .withColumn(
                "revise_from",
                when(follows_new_rows, _hour_start()).otherwise(first_new),
            )
            .withColumn("is_context", lead(first_new).over(sensor_window).isNotNull())
            .filter(col("revise_from").isNotNull() | col("is_context"))
            .select(*SENSOR_HOUR_KEY, "revise_from")
        )


class RunTracker(StreamJob):
    """Maintains a table of the runs that match ``pattern``, including those still open.

    Runs are recomputed only for affected sensor-hours. A run in the interior of its hour needs no
    further processing. The first and last run of each hour may extend into adjacent hours: they are
    stored in ``edges`` and merged per sensor, so even a months-long run costs two rows per hour. A
    late reading can split, merge or remove runs; runs that no longer exist are soft-deleted. An
    hour with two edge runs is a lookback boundary, since no run spans it, and merging starts there.
    """

    def __init__(self, spark: SparkSession, folder: str, pattern: RunPattern) -> None:
        super().__init__(spark, folder)
        self.pattern = pattern
        self.run_columns = StructType.fromDDL(RUN_SCHEMA).names
        self.history = HistoryTable(spark, f"{folder}/history", READING_SCHEMA)
        self.landmarks = LookbackBoundaries(spark, f"{folder}/landmarks")
        edge_schema = f"{HOUR_SCHEMA}, runs array<struct<{RUN_SCHEMA}>>"
        self.edges = _create_revision_table(
            self, "edges", edge_schema, SENSOR_HOUR_KEY, "hour_start"
        )
        # ``hour_no`` is null for runs merged from edge runs.
        schema = f"{RUN_SCHEMA}, hour_no bigint, removed boolean, batch_id bigint"
        key = ["first_reading_id", "hour_no"]
        self.runs = _create_revision_table(self, "runs", schema, key, "started_at")

    def writer(self, raw_readings: DataFrame) -> DataStreamWriter:
        return with_hour(placed_readings(raw_readings)).writeStream.foreachBatch(
            self._revise
        )

    def result(self) -> DataFrame:
        return self.runs.read().filter(~col("removed")).select(*self.run_columns)

    def _revise(self, batch_df: DataFrame, batch_id: int) -> None:
        compact_if_due(batch_id, self.edges, self.runs, self.landmarks.table)
        with self.history.extended_by(batch_df, SENSOR_HOUR_KEY) as affected_buckets:
            readings = self.history.lookup(affected_buckets)
            hourly_runs = find_runs(
                readings, "temperature", self.pattern, SENSOR_HOUR_KEY
            )
            edge_runs_agg = collect_list(struct(*self.run_columns)).alias("runs")
            edges_df = (
                hourly_runs.filter("at_edge")
                .groupBy(*SENSOR_HOUR_KEY)
                .agg(edge_runs_agg)
            )
            metadata_columns = {"hour_start": _hour_start(), "batch_id": lit(batch_id)}
            flagged_hours = edges_df.withColumn("is_landmark", size("runs") > 1)
            with cached(hourly_runs), self.landmarks.moved_by(
                flagged_hours, batch_id
            ) as (lookback_df, start_hour):
                if start_hour is not None:
                    self.edges.upsert(edges_df.withColumns(metadata_columns))
                    merged_runs = self._stitch(lookback_df, start_hour)
                    interior_runs = hourly_runs.filter("NOT at_edge")
                    new_runs = interior_runs.unionByName(
                        merged_runs, allowMissingColumns=True
                    )
                    self._store_changes(
                        self._stored(affected_buckets, lookback_df, start_hour),
                        new_runs,
                        batch_id,
                    )

    def _stitch(self, lookback_df: DataFrame, start_hour: int) -> DataFrame:
        """Merge the edge runs that extend past each sensor's boundary and return those that qualify.

        Even the busiest sensor has at most two edge runs per hour, so no sensor needs to be split
        to handle skew.
        """
        edges_df = _summaries_since(self.edges, start_hour).join(
            lookback_df, "sensor_id"
        )
        edge_runs = (
            get_latest_by_key(
                edges_df.filter("hour_no >= since"), SENSOR_HOUR_KEY, ["batch_id"]
            )
            .selectExpr("hour_no > since AS is_later", "inline(runs)")
            .filter("is_later OR closed_at IS NULL")
        )
        return merge_adjacent_runs(edge_runs, self.pattern, ["sensor_id"]).filter(
            self.pattern.counts
        )

    def _stored(
        self, affected_buckets: Buckets, lookback_df: DataFrame, start_hour: int
    ) -> DataFrame:
        """Return the currently stored versions of the runs that this batch recomputes."""

        def extends_past(hour_no: Column) -> Column:
            return col("closed_at").isNull() | (
                col("closed_at") >= _hour_start(hour_no + 1)
            )

        current_runs = self.runs.read().filter(~col("removed"))
        merged_runs = (
            current_runs.filter(col("hour_no").isNull() & extends_past(lit(start_hour)))
            .join(lookback_df, "sensor_id")
            .filter(extends_past(col("since")))
        )
        return affected_buckets.narrow(current_runs).unionByName(
            merged_runs.drop("since")
        )

    def _store_changes(
        self, stored_runs: DataFrame, new_runs: DataFrame, batch_id: int
    ) -> None:
        old, new = col("old"), col("new")
        run_struct = struct(*self.run_columns)
        self.runs.upsert(
            stored_runs.select(*self.runs.key, run_struct.alias("old"))
            .unionByName(
                new_runs.select(*self.runs.key, run_struct.alias("new")),
                allowMissingColumns=True,
            )
            .groupBy(*self.runs.key)
            .agg(F.max(old).alias("old"), F.max(new).alias("new"))
            .filter(~old.eqNullSafe(new))
            .select(
                coalesce(new, old).alias("run"),
                "hour_no",
                new.isNull().alias("removed"),
            )
            .select("run.*", "hour_no", "removed", lit(batch_id).alias("batch_id"))
        )
