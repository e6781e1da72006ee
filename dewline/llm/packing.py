"""Pack documents into fixed-length training sequences, splitting only those that are too long.

A global packing plan is built from the corpus length histogram. The n-th piece of a given length
is assigned the n-th slot of that length, which each task computes locally from cumulative counts.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from dewline.llm.byte_pairs import DocumentEncoder
from dewline.llm.patterns import PackingPattern, plan_packing
from dewline.llm.ragged import RaggedArray, lengths_to_offsets
from dewline.llm.tables import select_id_and_text, materialize
from dewline.runtime import broadcast_if_small, create_small_dataframe

SEQUENCE_TOKENS = 1024
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
SLOT_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint,"
    " first_sequence bigint, first_offset bigint"
)


def split_into_pieces(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize ``docs`` into ``capacity``-token pieces. Only a document's first can be shorter.

    Each piece has an index, a ``start`` offset in the document, a ``length`` and token ``ids`` as
    little-endian uint32. Null or empty text yields only the EOS token. Every row is treated as a
    document, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, encoded in encoder.encode(batches):
            piece_counts = -(-encoded.lengths // capacity)
            doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_idx = (
                np.arange(len(doc_idx)) - lengths_to_offsets(piece_counts)[doc_idx]
            )
            start = np.maximum(
                0,
                encoded.lengths[doc_idx]
                - capacity * (piece_counts[doc_idx] - piece_idx),
            )
            offsets = np.append(encoded.offsets[doc_idx] + start, len(encoded.values))
            ids = RaggedArray(encoded.values.astype("<u4"), offsets)
            metadata = {
                "doc_id": doc_ids.take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
            }
            yield pa.record_batch(
                {**metadata, "length": ids.lengths, "ids": ids.as_bytes()}
            )

    return select_id_and_text(docs).mapInArrow(split_batches, PIECE_SCHEMA)


def pack_pieces(pieces_df: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence based on its ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Existing columns with those
    names are overwritten and all others are preserved. Rows of equal length are assigned in
    arbitrary order. Empty input yields no sequences. Raises ``ValueError`` if any length is null
    or not between 1 and ``capacity``.
    """
    row_struct = struct("*").alias("row")
    keyed_df = pieces_df.drop("sequence_id", "offset").select(row_struct, "length")
    id_cols = {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
    # Materialize so that the generated IDs stay stable when downstream tasks are rerun.
    indexed_df = materialize(
        keyed_df.sortWithinPartitions("length").withColumns(id_cols)
    )
    counts_df = indexed_df.groupBy("length", "part").agg(
        F.count("*").alias("n"), F.min("serial").alias("first_serial")
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("n")
    counts_df = materialize(counts_df.withColumn("earlier", preceding_count))

    plan = plan_packing(_build_length_histogram(counts_df, capacity))
    # Safe to broadcast: the plan has at most a few patterns per length, so capacity bounds it.
    slots_df = broadcast(
        create_small_dataframe(
            pieces_df.sparkSession, _generate_slots(plan), SLOT_SCHEMA
        )
    )
    rank = col("earlier") + col("serial") - col("first_serial")
    assigned_df = (
        indexed_df.join(broadcast_if_small(counts_df), ["length", "part"])
        .join(slots_df, "length")
        .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
        .withColumn("nth", rank - col("first_rank"))
    )
    return assigned_df.selectExpr(
        "row.*",
        "first_sequence + nth DIV per_sequence AS sequence_id",
        "first_offset + nth % per_sequence * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids``, with ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    empty_bytes = lit(b"")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            col("members.doc_id").alias("doc_ids"),
            col("members.length").alias("lengths"),
            aggregate(
                "members.ids", empty_bytes, lambda acc, ids: concat(acc, ids)
            ).alias("ids"),
        )
    )


def _build_length_histogram(counts_df: DataFrame, capacity: int) -> np.ndarray:
    length_bin = when(col("length").between(1, capacity), col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts_df.groupBy(length_bin).agg(F.sum("n")).collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {capacity}"
        )
    return histogram


def _generate_slots(plan: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``SLOT_SCHEMA`` row per pattern and length, with its range of piece ranks."""
    next_rank, sequence_id = Counter(), 0
    for lengths, repeats in plan:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * repeats, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats
