"""Store a tokenized corpus as flat binary files that a training loop can memory-map.

The corpus is a sequence of shards in ascending ``doc_id`` order. Each shard has three headerless,
little-endian files:

- ``<name>.bin``: all token ids, as uint16 if the vocabulary fits and uint32 otherwise
- ``<name>.idx``: uint64 offsets into the token ids, one per document plus an end offset
- ``<name>.doc``: the int64 ``doc_id`` of each document

The ``manifest`` Parquet table lists each shard with its ``base``, the token count of all preceding
shards. Each task attempt writes to unique file names, and only the attempt that Spark accepts is
recorded in the manifest, so failed or retried tasks cannot corrupt the corpus.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import accumulate, chain, count
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from dewline.folders import new_version, qualify_path, resolve_read_path
from dewline.llm.byte_pairs import DocumentEncoder
from dewline.llm.ragged import RaggedArray, slice_by_size
from dewline.llm.tables import select_id_and_text
from dewline.runtime import create_small_dataframe

SHARD_SCHEMA = "name string, id_bytes bigint, n_docs bigint, n_tokens bigint"
MANIFEST_SCHEMA = f"shard bigint, {SHARD_SCHEMA}, base bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
BATCH_TOKENS = 2**21
SHARD_TOKENS = 2**27

EncodedBatches = Iterator[tuple[pa.Array, RaggedArray]]


def write_token_files(
    docs: DataFrame,
    encoder: DocumentEncoder,
    path: str,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Encode ``docs`` into a new version of the corpus at ``path``.

    A shard is closed after the batch that brings it to ``shard_tokens``, so it stays small enough
    to fetch in full no matter how few tasks wrote the corpus.

    Null or empty text yields only the EOS token, and long text is not truncated. Rows with a
    duplicate ``doc_id`` are all written, ordered by text. Rows with a null ``doc_id`` have no sort
    key and are dropped. Other columns are ignored. Empty input produces no shards.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs).dropna(subset="doc_id")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with new_version(spark, qualify_path(spark, path)) as version_dir:
        shard_metadata = sorted_texts.mapInArrow(
            lambda batches: _write_shards(
                encoder.encode(batches), version_dir, shard_tokens
            ),
            SHARD_SCHEMA,
        )
        shards = sorted(shard_metadata.collect())
        base_offsets = accumulate((shard.n_tokens for shard in shards), initial=0)
        manifest_rows = [
            (index, *shard, base)
            for index, shard, base in zip(count(), shards, base_offsets)
        ]
        create_small_dataframe(spark, manifest_rows, MANIFEST_SCHEMA).coalesce(
            1
        ).write.parquet(f"{version_dir}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document, with its global token offset ``start``, ``n_tokens`` and ``ids``.

    The ids are returned as little-endian uint32, regardless of their width on disk.
    """
    version_dir = resolve_read_path(spark, qualify_path(spark, path))
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{version_dir}/manifest")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from Shard(
                f"{version_dir}/{shard['name']}", shard["id_bytes"]
            ).batches(shard["base"])

    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read_shards, DOCUMENT_SCHEMA
    )


class Shard:
    """Random-access shard reader: ``shard[i]`` returns one document's ids without reading others.

    Files on a mounted file system are memory-mapped. Files in an object store are downloaded.
    """

    def __init__(self, path_prefix: str, id_bytes: int) -> None:
        self.ids = _map_array_file(f"{path_prefix}.bin", f"<u{id_bytes}")
        self.offsets = _map_array_file(f"{path_prefix}.idx", "<u8")
        self.doc_ids = _map_array_file(f"{path_prefix}.doc", "<i8")

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        return self.ids[self.offsets[:-1][index] : self.offsets[1:][index]]

    def batches(self, base_offset: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents as record batches, adding ``base_offset`` to each start offset."""
        offsets = self.offsets.astype(np.int64)
        for doc_slice in slice_by_size(np.diff(offsets), BATCH_TOKENS):
            bounds = offsets[doc_slice.start : doc_slice.stop + 1]
            ids = RaggedArray(
                self.ids[bounds[0] : bounds[-1]].astype("<u4"), bounds - bounds[0]
            )
            columns = [
                self.doc_ids[doc_slice],
                base_offset + bounds[:-1],
                ids.lengths,
                ids.as_bytes(),
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _write_shards(
    batches: EncodedBatches, output_dir: str, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents to shards whose names sort in global corpus order."""
    partition_id = TaskContext.get().partitionId()
    for shard_index, first_batch in enumerate(batches):
        name = f"shard-{partition_id:08d}-{shard_index:06d}-{uuid.uuid4().hex}"
        yield _write_shard(
            chain([first_batch], batches), output_dir, name, shard_tokens
        )


def _write_shard(
    batches: EncodedBatches, output_dir: str, name: str, shard_tokens: int
) -> pa.RecordBatch:
    filesystem, fs_path = _get_fs_and_path(output_dir)
    filesystem.create_dir(fs_path)
    n_docs = n_tokens = 0
    with ExitStack() as stack:
        id_file, offset_file, doc_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{fs_path}/{name}.{extension}")
            )
            for extension in ("bin", "idx", "doc")
        )
        offset_file.write(np.zeros(1, "<u8"))
        for doc_ids, (ids, offsets) in batches:
            id_file.write(ids)
            offset_file.write((n_tokens + offsets[1:]).astype("<u8"))
            doc_file.write(doc_ids.to_numpy())
            n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(ids)
            if n_tokens >= shard_tokens:
                break
    columns = [[name], [ids.itemsize], [n_docs], [n_tokens]]
    return pa.record_batch(columns, ["name", "id_bytes", "n_docs", "n_tokens"])


def _map_array_file(path: str, dtype: str) -> np.ndarray:
    filesystem, fs_path = _get_fs_and_path(path)
    with filesystem.open_input_file(fs_path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def _get_fs_and_path(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(use_mmap=True), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
