"""Export scored readings to a search engine as bulk files or through its Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, regexp_replace

from dewline.folders import new_version, resolve_read_path
from dewline.functions.numbers import finite_columns

BULK_SIZE = 1_000


def to_search_documents(scored: DataFrame) -> DataFrame:
    """Select the ten indexed fields for JSON, with string timestamps and NaN/infinity as null."""
    return scored.select(
        "row_id",
        "sensor_id",
        col("event_time").cast("string").alias("timestamp"),
        *finite_columns("temperature", "humidity"),
        "status_flag",
        *finite_columns(
            "status_prediction", "anomaly_prediction", "humidity_prediction"
        ),
        "location",
    )


def write_bulk_files(scored: DataFrame, path: str, bulk_size: int = BULK_SIZE) -> None:
    """Write a new export version as JSON Lines files of at most ``bulk_size`` records.

    Each task rolls over to a new file at the limit, so no shuffle is needed. Only a task's last
    file can be partial, and the task count is capped at the number of full batches.
    """
    if bulk_size < 1:
        raise ValueError(f"bulk_size must be positive: {bulk_size}")
    documents = to_search_documents(scored).coalesce(
        max(1, scored.count() // bulk_size)
    )
    with new_version(scored.sparkSession, path) as version_dir:
        documents.write.option("maxRecordsPerFile", bulk_size).json(
            version_dir, ignoreNullFields=True
        )


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document in the current export with its row ID, timestamp and bulk ID."""
    lines = spark.read.text(resolve_read_path(spark, path))
    parsed = from_json("value", "row_id string, timestamp string")
    bulk_id = regexp_replace(
        "_metadata.file_name", r"^part-(\d+)-.*c(\d+)\..*$", "$1-$2"
    )
    return lines.select(
        parsed["row_id"].alias("row_id"),
        parsed["timestamp"].alias("timestamp_text"),
        col("value").alias("document"),
        bulk_id.alias("bulk_id"),
    )


@dataclass(frozen=True)
class ConnectorIndex:
    """An index sink using the ``es`` data source. The connector must be on Spark's classpath."""

    nodes: str
    resource: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        """Return writer options for batched upserts by row ID with index refresh disabled."""
        return {
            "es.nodes": self.nodes,
            "es.resource": self.resource,
            "es.mapping.id": "row_id",
            "es.batch.size.entries": str(BULK_SIZE),
            "es.batch.write.refresh": "false",
            **self.settings,
        }

    def upsert(self, df: DataFrame) -> None:
        """Index ``df``, replacing documents that have the same row ID."""
        to_search_documents(df).write.format("es").options(**self.options()).mode(
            "append"
        ).save()
