"""SentencePiece encoding via a lookup table of the corpus's distinct words, plus decoding.

SentencePiece replaces each space with a marker. If no piece has a marker after a non-marker
character, pieces cannot span word boundaries, so a word's token ids are independent of its context.
Encoding then takes three steps:

1. Reduce each block of documents to its distinct words and a layout that maps each position to a
   word. A frequent word is therefore shuffled only once per block.
2. Hash-partition the words into cells, so each word goes to a single cache and is tokenized once.
3. Shuffle the ids back to their source blocks and reassemble the documents from the layout.

The texts are never shuffled. They are scanned twice: once for the words and once for the layouts.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from dewline.llm.chunks import ChunkCache, cut, id_type
from dewline.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    slice_by_size,
    rebatch_by_bytes,
)
from dewline.llm.tables import select_id_and_text
from dewline.runtime import get_shuffle_partitions

WORD_BOUNDARY_MARKER = "\u2581"
BLOCK_BYTES = 7 * 2**20
BATCH_BYTES = 2 * 2**20
BATCH_WORDS = 2**18

ENCODED_SCHEMA = "doc_id bigint, ids array<int>"
LAYOUT_SCHEMA = "block binary, doc_ids array<bigint>, n_words binary, positions binary, word_cells binary"
WORDS_SCHEMA = "block binary, cell int, words binary"
IDS_SCHEMA = "block binary, cell int, n_ids binary, ids binary"


@dataclass(frozen=True)
class SentencePieceModel:
    """A serialized SentencePiece model that can be sent to executors."""

    serialized: bytes
    id_type: type

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a model on the driver, rejecting it if its pieces can span word boundaries."""
        serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialized)
        pieces = processor.id_to_piece([*range(processor.vocab_size())])
        if any(
            re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece)
            for piece in pieces
        ):
            raise ValueError(f"{path} has pieces that cross white space")
        if (
            processor.normalize("a b")
            != f"{WORD_BOUNDARY_MARKER}a{WORD_BOUNDARY_MARKER}b"
        ):
            raise ValueError(f"{path} does not put a marker before every word")
        return cls(serialized, id_type(len(pieces)))

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized, num_threads=1)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        rows = RaggedArray(ids.flatten().to_numpy(), lengths_to_offsets(lengths)).rows()
        return pa.array(
            [self.processor.decode(row.tolist()) or "" for row in rows], pa.string()
        )


def encode(
    docs: DataFrame, model: SentencePieceModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` and SentencePiece token ``ids``, without BOS or EOS tokens.

    Null or empty text yields no ids, and long text is not truncated. Rows with a null or duplicate
    ``doc_id`` are preserved. Other columns are ignored. ``docs`` must be deterministic: if its rows
    change between scans, the job fails rather than returning mismatched results.
    """
    return _encode(docs, model, block_bytes, lambda block: block, ENCODED_SCHEMA)


def decode_ids(ids: Column | str, model: SentencePieceModel) -> Column:
    """Decode a column of token id arrays to text. A null array decodes to an empty string."""
    return arrow_udf(lambda column: model.decode(column), "string")(ids)


def encode_and_decode(
    docs: DataFrame, model: SentencePieceModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Encode like ``encode`` and add a ``text`` column decoded from the ids in the same pass."""

    def add_decoded_text(block: pa.Table) -> pa.Table:
        return block.append_column("text", model.decode(block["ids"].chunk(0)))

    return _encode(
        docs, model, block_bytes, add_decoded_text, f"{ENCODED_SCHEMA}, text string"
    )


def _encode(
    docs: DataFrame,
    model: SentencePieceModel,
    block_bytes: int,
    postprocess: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    n_cells = get_shuffle_partitions(docs.sparkSession)
    # Sort so that a retried task produces the same blocks.
    texts = select_id_and_text(docs).sortWithinPartitions("doc_id", "text")

    def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_DocumentBlock]:
        processor = model.processor
        partition_id = TaskContext.get().partitionId()
        for block_index, batch in enumerate(rebatch_by_bytes(batches, block_bytes)):
            yield _DocumentBlock.of(
                batch, processor, n_cells, f"{partition_id}/{block_index}/"
            )

    layouts = texts.mapInArrow(
        lambda batches: map(_DocumentBlock.layout, iter_blocks(batches)), LAYOUT_SCHEMA
    )
    words = texts.mapInArrow(
        lambda batches: map(_DocumentBlock.words_by_cell, iter_blocks(batches)),
        WORDS_SCHEMA,
    )
    ids = words.repartitionById(n_cells, "cell").mapInArrow(
        lambda batches: _encode_word_batches(batches, model), IDS_SCHEMA
    )
    by_block = layouts.groupBy("block").cogroup(ids.groupBy("block"))
    return by_block.applyInArrow(
        lambda layout, encoded: postprocess(
            _reassemble_documents(layout, encoded, model.id_type)
        ),
        schema,
    )


class _DocumentBlock(NamedTuple):
    """Consecutive documents, dictionary-encoded with words in descending order of frequency."""

    key: bytes
    doc_ids: pa.Array
    positions: RaggedArray
    words: RaggedArray
    word_cells: np.ndarray

    @classmethod
    def of(
        cls,
        batch: pa.RecordBatch,
        processor: SentencePieceProcessor,
        n_cells: int,
        key_prefix: str,
    ) -> Self:
        normalized = (processor.normalize(text.as_py()) for text in batch["text"])
        words, offsets = _split_words(
            RaggedArray.of_bytes(pa.array(normalized, pa.string(), size=len(batch)))
        )
        dict_encoded = pc.dictionary_encode(words)
        indices = dict_encoded.indices.to_numpy()
        order = np.argsort(-np.bincount(indices), kind="stable")
        positions = RaggedArray(np.argsort(order).astype(np.uint32)[indices], offsets)
        words = dict_encoded.dictionary.take(order).cast(pa.binary())
        hashes = map(xxhash.xxh32_intdigest, words.to_numpy(zero_copy_only=False))
        word_cells = np.fromiter(hashes, np.uint32) % n_cells
        words = RaggedArray.of_bytes(words)
        key = key_prefix.encode() + xxhash.xxh3_64_digest(words.values)
        return cls(key, batch["doc_id"], positions, words, word_cells)

    def layout(self) -> pa.RecordBatch:
        row = {
            "block": [self.key],
            "doc_ids": pa.ListArray.from_arrays([0, len(self.doc_ids)], self.doc_ids),
            "n_words": [_compress_ints(self.positions.lengths)],
            "positions": [_compress_ints(self.positions.values)],
            "word_cells": [_compress_ints(self.word_cells)],
        }
        return pa.record_batch(row)

    def words_by_cell(self) -> pa.RecordBatch:
        """Return one row per cell, with its words space-delimited and compressed."""
        cells, counts = np.unique(self.word_cells, return_counts=True)
        by_cell = self.words.take(np.argsort(self.word_cells, kind="stable"))
        payloads = by_cell.ended_by(ord(" ")).joined(lengths_to_offsets(counts)).rows()
        words = pa.array(
            [zstandard.compress(payload[:-1], 1) for payload in payloads], pa.binary()
        )
        keys = pa.repeat(self.key, len(cells))
        return pa.record_batch(
            {"block": keys, "cell": cells.astype(np.int32), "words": words}
        )


def _split_words(normalized: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """Split before each run of markers. Runs stay intact, as a piece can contain several markers."""
    data, (first, second, third) = normalized.values, WORD_BOUNDARY_MARKER.encode()
    is_marker = (
        (data == first) & (np.roll(data, -1) == second) & (np.roll(data, -2) == third)
    )
    return cut(normalized, is_marker & ~np.roll(is_marker, 3))


def _encode_word_batches(
    batches: Iterator[pa.RecordBatch], model: SentencePieceModel
) -> Iterator[pa.RecordBatch]:
    processor = model.processor
    marker_ids = [processor.piece_to_id(WORD_BOUNDARY_MARKER)]

    def tokenize_words(words: pa.Array) -> RaggedArray:
        # SentencePiece restores the leading marker unless the rest of the word is empty.
        stripped = (
            pc.utf8_slice_codeunits(words, 1).to_numpy(zero_copy_only=False).tolist()
        )
        rows = [ids or marker_ids for ids in processor.encode(stripped)]
        return RaggedArray.of_lists(rows, model.id_type)

    cache = ChunkCache(tokenize_words, model.id_type)
    for batch in rebatch_by_bytes(batches, BATCH_BYTES, "words"):
        payloads = pa.array(
            map(zstandard.decompress, batch["words"].to_pylist()), pa.string()
        )
        words = pc.split_pattern(payloads, " ")
        ids, offsets = cache.ids_of(words.flatten()), words.offsets.to_numpy()
        columns = {
            "n_ids": RaggedArray(ids.lengths, offsets),
            "ids": ids.joined(offsets),
        }
        compressed = {
            name: [*map(_compress_ints, column.rows())]
            for name, column in columns.items()
        }
        yield pa.record_batch(
            {"block": batch["block"], "cell": batch["cell"], **compressed}
        )


def _reassemble_documents(layout: pa.Table, encoded: pa.Table, dtype: type) -> pa.Table:
    if not layout:
        raise ValueError("the documents changed between two reads")
    encoded = encoded.sort_by("cell")
    by_cell = RaggedArray(
        _decompress_ints(encoded["ids"]).astype(dtype),
        lengths_to_offsets(_decompress_ints(encoded["n_ids"])),
    )
    word_ids = by_cell.take(
        np.argsort(np.argsort(_decompress_ints(layout["word_cells"]), kind="stable"))
    )
    positions = _decompress_ints(layout["positions"])
    n_words = _decompress_ints(layout["n_words"])
    word_offsets = lengths_to_offsets(n_words)
    parts = []
    for doc_slice in slice_by_size(n_words, BATCH_WORDS):
        word_indices = positions[
            word_offsets[doc_slice.start] : word_offsets[doc_slice.stop]
        ]
        parts.append(
            word_ids.take(word_indices).joined(lengths_to_offsets(n_words[doc_slice]))
        )
    ids, offsets = RaggedArray.stack(parts)
    id_lists = RaggedArray(ids.astype(np.int32), offsets).as_lists()
    return pa.table({"doc_id": layout["doc_ids"][0].values, "ids": id_lists})


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Compress small integers, byte-shuffling them first because their high bytes are zero."""
    return zstandard.compress(
        numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(column: pa.ChunkedArray) -> np.ndarray:
    """Decompress every value in a column and concatenate the integers."""
    parts = (
        np.frombuffer(zstandard.decompress(payload), np.uint8)
        for payload in column.to_pylist()
    )
    byte_planes = np.hstack(
        [np.empty((4, 0), np.uint8), *(part.reshape(4, -1) for part in parts)]
    )
    return np.column_stack([*byte_planes]).view("<u4").ravel()
