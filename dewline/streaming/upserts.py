"""Streaming upserts into keyed tables. Conflicts are resolved by row version, not arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from dewline.functions.thresholds import temperature_band
from dewline.operators.documents import WRITE_VERSION, attach_predictions
from dewline.operators.frames import get_latest_by_key
from dewline.operators.readings import POSITION_COLUMNS, placed_readings
from dewline.sinks.tables import KeyedTable
from dewline.sources.tables import DOCUMENT_SCHEMA
from dewline.streaming.job import StreamJob, compact_if_due


def _upsert(df: DataFrame, table: KeyedTable, batch_id: int) -> None:
    compact_if_due(batch_id, table)
    table.upsert(df)


def _upsert_latest(stream_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert each batch's latest row per key. Stateless: the table resolves cross-batch conflicts."""
    return stream_df.writeStream.foreachBatch(
        lambda df, batch_id: _upsert(
            get_latest_by_key(df, table.key, table.version), table, batch_id
        )
    )


def upsert_updates(aggregated_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Upsert the aggregates updated by each batch into a table versioned by ``batch_id``."""
    return aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: _upsert(
            df.withColumn("batch_id", lit(batch_id)), table, batch_id
        )
    )


class IndexUpdater(StreamJob):
    """Applies a stream of document writes to an index."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{DOCUMENT_SCHEMA}, batch_id bigint, write_seq bigint"
        self.index = KeyedTable(
            spark, f"{folder}/index", schema, ["row_id"], WRITE_VERSION
        )

    def writer(self, writes: DataFrame) -> DataStreamWriter:
        return _upsert_latest(writes, self.index)

    def result(self) -> DataFrame:
        return self.index.read()


class CurrentReadings(StreamJob):
    """Maintains the latest reading and its temperature band for each sensor."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = (
            "sensor_id string, reading_id bigint, event_time timestamp_ntz, temperature double,"
            " humidity double, latitude double, longitude double, band string"
        )
        version_cols = ["event_time", "reading_id"]
        self.current = KeyedTable(
            spark, f"{folder}/current", schema, ["sensor_id"], version_cols
        )

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        readings = placed_readings(raw_df, *POSITION_COLUMNS).withColumn(
            "band", temperature_band("temperature")
        )
        return _upsert_latest(readings, self.current)

    def result(self) -> DataFrame:
        return self.current.read()


class PredictionJoiner(StreamJob):
    """Joins document and model output streams, updating the result when later retries arrive."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"{DOCUMENT_SCHEMA}, batch_id bigint"
        self.joined = KeyedTable(
            spark, f"{folder}/joined", schema, ["row_id"], ["batch_id"]
        )

    def writer(
        self, documents: DataFrame, model_outputs: DataFrame
    ) -> DataStreamWriter:
        return upsert_updates(attach_predictions(documents, model_outputs), self.joined)

    def result(self) -> DataFrame:
        return self.joined.read().drop("batch_id")
