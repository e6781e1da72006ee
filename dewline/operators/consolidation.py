"""Consolidation of readings from the gateway, the search index and the time-series store."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from dewline.functions.numbers import finite_or_null, finite_columns
from dewline.operators import points
from dewline.operators.documents import clean_documents
from dewline.operators.readings import MEASURED_COLUMNS, POSITION_COLUMNS

# Document points take precedence over write log points, whose indexed_at and row_id are null.
MERGED_POINT_VERSION = ("indexed_at", "row_id", "ingest_seq")
DOCUMENT_INGEST_SEQ_BASE = 2**62


def union_sources(
    readings: DataFrame, documents: DataFrame, writes: DataFrame
) -> DataFrame:
    """Union readings from all three sources by column name, without cross-source deduplication."""
    fields = (*MEASURED_COLUMNS, "anomaly_prediction", "location", *POSITION_COLUMNS)
    dashboard_writes = points.filter_writes(
        writes, measurement=points.DASHBOARD_MEASUREMENT
    )
    latest_ingest_seq = F.max("ingest_seq").cast("string").alias("origin_id")
    sources = {
        "gateway": readings.select(
            col("reading_id").cast("string").alias("origin_id"),
            "sensor_id",
            "event_time",
            *finite_columns(*MEASURED_COLUMNS, *POSITION_COLUMNS),
        ).distinct(),
        "index": documents.select(
            col("row_id").alias("origin_id"),
            "sensor_id",
            "event_time",
            *finite_columns(*MEASURED_COLUMNS, "anomaly_prediction"),
            "location",
        ),
        "points": points.pivot(dashboard_writes, fields, latest_ingest_seq),
    }
    tagged_dfs = (
        df.withColumn("origin", lit(origin)) for origin, df in sources.items()
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    return union_df.select("origin", "origin_id", "sensor_id", "event_time", *fields)


def normalize_stored_points(writes: DataFrame) -> DataFrame:
    """Align dashboard writes to the ``documents_to_points`` schema, nulling non-finite numbers."""
    return points.filter_dashboard_writes(writes).withColumns(
        {
            "value_num": finite_or_null("value_num"),
            "indexed_at": lit(None).cast("timestamp_ntz"),
            "row_id": lit(None).cast("string"),
        }
    )


def documents_to_points(documents: DataFrame) -> DataFrame:
    """Unpivot documents into one dashboard point per value, keeping the document version.

    ``ingest_seq`` is a 62-bit hash of the version and field name, offset above every sequence
    number in the write log. It is deterministic across runs, and collisions are extremely unlikely.
    """
    points_df = points.unpivot(
        clean_documents(documents),
        points.DASHBOARD_MEASUREMENT,
        points.READING_FIELDS,
        "indexed_at",
        "row_id",
    )
    point_hash = shiftrightunsigned(xxhash64("row_id", "indexed_at", "field_name"), 2)
    return points_df.withColumn("ingest_seq", point_hash + DOCUMENT_INGEST_SEQ_BASE)
