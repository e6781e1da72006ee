"""Jobs that maintain, validate and export the search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dewline.folders import resolve_output_dir
from dewline.operators import documents, panels, sketches
from dewline.operators.documents import WRITE_VERSION
from dewline.sinks import search_index
from dewline.sinks.tables import KeyedTable
from dewline.sources.tables import SCHEMAS, read_table


def upsert_index(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert pending writes into the ``index`` table and report the outcome for each document.

    The write from the latest batch replaces the whole document. A document's ``outcome`` is
    ``inserted``, ``replaced`` or ``kept``. The merge is idempotent and safe to rerun, even after
    an interrupted run or after rows have been added to either table.
    """
    schema = f"{SCHEMAS['index_docs']}, batch_id bigint, write_seq bigint"
    path = f"{resolve_output_dir(spark, output_dir)}/index"
    index = KeyedTable(spark, path, schema, ["row_id"], [*WRITE_VERSION, "indexed_at"])
    existing_docs, writes = (
        read_table(spark, data_dir, name) for name in ("index_docs", "index_writes")
    )
    write_to_index = index.merge if index.exists() else index.replace
    write_to_index(documents.with_initial_version(existing_docs))
    index.merge(writes.withColumn("indexed_at", lit(None)))
    return documents.with_upsert_outcomes(index.read(), existing_docs, writes)


def row_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row ids shared by different readings, where an upsert would silently lose data.

    Readings are compared on sensor, time, temperature and humidity. An updated prediction does not
    count as a collision.
    """
    return documents.find_row_id_collisions(
        read_table(spark, data_dir, "index_docs"),
        read_table(spark, data_dir, "index_writes"),
    )


def export_index_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    bulk_size: int = search_index.BULK_SIZE,
    output_dir: str | None = None,
) -> DataFrame:
    """Export documents to ``bulks`` as JSON Lines files sized for search engine bulk loading.

    Returns each exported line with its row id and bulk batch. Values that JSON cannot represent
    are omitted from the document.
    """
    path = f"{resolve_output_dir(spark, output_dir)}/bulks"
    search_index.write_bulk_files(
        read_table(spark, data_dir, "index_docs"), path, bulk_size
    )
    return search_index.read_bulk_files(spark, path)


def join_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three models' independently generated predictions to their documents.

    Each model's latest finite output replaces the document's existing prediction. Documents missing
    any of the three are excluded; ``missing_predictions`` lists them.
    """
    return documents.attach_predictions(
        read_table(spark, data_dir, "index_docs"),
        read_table(spark, data_dir, "model_outputs"),
    )


def missing_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List documents that a model has not scored, and predictions that match no document.

    Returns one row per row id and model, with a ``problem`` of ``no_output``, ``no_value`` or
    ``no_document``.
    """
    return documents.find_unmatched_predictions(
        read_table(spark, data_dir, "index_docs"),
        read_table(spark, data_dir, "model_outputs"),
    )


def parse_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each document's location string into coordinates and report its validation status.

    The ``verdict`` is ``missing``, ``malformed``, ``out_of_range`` or ``ok``.
    """
    parsed_docs = panels.with_coordinates(read_table(spark, data_dir, "index_docs"))
    return parsed_docs.select("row_id", "sensor_id", "verdict", "latitude", "longitude")


def approx_index_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly measurement-to-index latency percentiles and the fraction within target.

    Documents are grouped by the hour they were indexed, and the latency target is 300 ms. Only the
    percentiles are approximate.
    """
    return sketches.estimate_index_latency(read_table(spark, data_dir, "index_docs"))
