"""Per-document shingle (word n-gram) sets, sorted by ascending document frequency.

Frequencies are computed over the whole corpus without materializing a global n-gram table.
Documents are hash-partitioned into blocks. Each block sends its partial n-gram counts to the cell
(hash bucket) that owns each n-gram and receives the totals. This avoids skew: an n-gram present in
every document costs one entry per block, and each cell receives about a few blocks' worth of data.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    lit,
    md5,
    pmod,
    unhex,
    xxhash64,
)

from dewline.llm.hashing import (
    HASH_BASE_64,
    IS_NON_WHITESPACE,
    CodePointBuffer,
    batch_texts,
    mix_hashes,
)
from dewline.llm.ragged import RaggedArray

BLOCK_BYTES = 6 * 2**20
BLOCKS_PER_CELL = 2
COUNTS_SCHEMA = "block bigint, cell bigint, keys binary, counts binary"
TOTALS_SCHEMA = "block bigint, cell bigint, totals binary"
SETS_SCHEMA = "doc_id bigint, size bigint, shared array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (``words``) and Jaccard similarity threshold (``percent``) for documents."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"cannot compare {self.words}-grams at {self.percent} percent"
            )

    def prefix_length(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the prefix filter length: any similar set must share an n-gram in this prefix."""
        return size + 1 + (-self.percent * size) // 100


def text_digest() -> Column:
    """Return the 128-bit MD5 digest of ``text``, used to detect exact duplicates."""
    return unhex(md5("text"))


def build_ranked_shingle_sets(
    texts: DataFrame,
    selected_docs: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Shingle the ``texts`` whose ``doc_id``, ``digest`` and ``n_bytes`` are in ``selected_docs``.

    Each row has the set's ``size`` and the 64-bit hashes ``shared`` with other sets, rarest first.
    N-grams unique to the document sort first and are omitted. If they fill the entire prefix, no
    other set can be similar, so ``shared`` is left empty.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        2 * parallelism,
        (selected_docs.agg(F.sum("n_bytes")).first()[0] or 0) // block_bytes,
    )
    n_cells = n_blocks // BLOCKS_PER_CELL
    block = pmod(xxhash64("doc_id"), lit(n_blocks)).alias("block")
    # Joining on block lets the semi join and both passes reuse a single shuffle of the texts.
    selected_ids = selected_docs.groupBy(block).agg(
        collect_list(xxhash64("doc_id", "digest")).alias("ids")
    )
    keyed_texts = texts.select(
        block, "doc_id", "text", xxhash64("doc_id", text_digest()).alias("id")
    )
    join_condition = (col("block") == col("home")) & array_contains("ids", col("id"))
    selected_ids = selected_ids.withColumnRenamed("block", "home").hint("merge")
    by_block = keyed_texts.join(selected_ids, join_condition, "left_semi").groupBy(
        "block"
    )

    counts = by_block.applyInArrow(
        lambda docs: _count_block_ngrams(docs, similarity, n_cells), COUNTS_SCHEMA
    )
    totals = counts.groupBy("cell").applyInArrow(_sum_cell_counts, TOTALS_SCHEMA)
    return by_block.cogroup(totals.groupBy("block")).applyInArrow(
        lambda docs, cell_totals: _rank_ngrams_by_frequency(
            docs, cell_totals, similarity, n_cells
        ),
        SETS_SCHEMA,
    )


def build_shingle_sets(texts: Sequence[str], n_words: int) -> RaggedArray:
    """Return each text's sorted, distinct n-gram hashes. A text under ``n_words`` is one n-gram."""
    shingle_sets = []
    for batch in batch_texts(texts):
        (words,) = CodePointBuffer(batch).words(IS_NON_WHITESPACE)
        n_remaining = np.repeat(words.offsets[1:], words.lengths) - np.arange(
            len(words.values)
        )
        ngram_hashes = words.values
        for shift in range(1, n_words):
            ngram_hashes = ngram_hashes * HASH_BASE_64 + np.roll(
                words.values, -shift
            ) * (n_remaining > shift)
        for row in RaggedArray(mix_hashes(ngram_hashes), words.offsets).rows():
            shingles = np.sort(row[: max(1, len(row) - n_words + 1)])
            shingle_sets.append(
                np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
            )
    return RaggedArray.of_arrays(shingle_sets, np.uint64)


def _shingle_documents(
    docs: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, RaggedArray]:
    doc_ids, row_indices = np.unique(docs["doc_id"].to_numpy(), return_index=True)
    texts = pc.ascii_lower(docs["text"].take(row_indices)).to_pylist()
    return doc_ids, build_shingle_sets(texts, similarity.words)


def _build_count_keys(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    """Pack the cell id into the high 32 bits of each key and an n-gram hash into the low 32.

    The few n-grams whose keys collide are counted together. This can only overestimate their
    frequency, and does so consistently across sets, so results are unaffected.
    """
    return ((hashes >> 32) * np.uint64(n_cells) & ~np.uint64(2**32 - 1)) | (
        hashes & (2**32 - 1)
    )


def _count_block_ngrams(
    docs: pa.Table, similarity: SimilarityConfig, n_cells: int
) -> pa.Table:
    _, shingle_sets = _shingle_documents(docs, similarity)
    keys, counts = np.unique(
        _build_count_keys(shingle_sets.values, n_cells), return_counts=True
    )
    key_cells = (keys >> 32).astype(np.int64)
    starts = np.flatnonzero(np.diff(key_cells, prepend=-1))
    offsets = np.append(starts, len(keys))
    return pa.table(
        {
            "block": pa.repeat(docs["block"][0], len(starts)),
            "cell": key_cells[starts],
            "keys": RaggedArray(keys.astype(np.uint32), offsets).as_bytes(),
            "counts": RaggedArray(counts.astype(np.uint32), offsets).as_bytes(),
        }
    )


def _sum_cell_counts(cell: pa.Table) -> pa.Table:
    keys, offsets = RaggedArray.of_bytes(cell["keys"], np.uint32)
    ranks = _dense_rank(keys)
    sums = np.bincount(ranks, RaggedArray.of_bytes(cell["counts"], np.uint32).values)
    totals = np.minimum(sums, 2**32 - 1).astype(np.uint32)[ranks]
    return cell.select(["block", "cell"]).append_column(
        "totals", RaggedArray(totals, offsets).as_bytes()
    )


def _rank_ngrams_by_frequency(
    docs: pa.Table, cell_totals: pa.Table, similarity: SimilarityConfig, n_cells: int
) -> pa.Table:
    doc_ids, shingle_sets = _shingle_documents(docs, similarity)
    totals = RaggedArray.of_bytes(
        cell_totals.sort_by("cell")["totals"], np.uint32
    ).values
    frequencies = RaggedArray(
        totals[_dense_rank(_build_count_keys(shingle_sets.values, n_cells))],
        shingle_sets.offsets,
    )
    shared = []
    for hashes, counts in zip(shingle_sets.rows(), frequencies.rows()):
        n_singletons = np.count_nonzero(counts == 1)
        is_candidate = n_singletons < similarity.prefix_length(len(hashes))
        order = (
            np.argsort(counts, kind="stable")[n_singletons:]
            if is_candidate
            else slice(0)
        )
        shared.append(hashes[order].view(np.int64))
    shared_lists = RaggedArray.of_arrays(shared, np.int64).as_lists()
    return pa.table(
        {"doc_id": doc_ids, "size": shingle_sets.lengths, "shared": shared_lists}
    )


def _dense_rank(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key, in ascending order."""
    order = np.argsort(keys)
    ranks = np.zeros(len(keys), np.int32)
    sorted_keys = keys[order]
    ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1], dtype=np.int32)
    return ranks
