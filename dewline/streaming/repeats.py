"""Deduplication of streaming DataFrames."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_locally(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row per ``key`` within each Arrow record batch.

    Streaming deduplication has no map-side step of its own, so without this every duplicate of a
    hot key would be shuffled to the single task that owns that key.
    """
    key_columns = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(stream: DataFrame, *key: str) -> DataFrame:
    """Keep the first row seen for each ``key``, with no watermark. Only keys are kept in state."""
    return deduplicate_locally(stream, key).dropDuplicates(list(key))
