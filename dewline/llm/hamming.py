"""Exact nearest-neighbour search over binary codes, using incremental multi-index hashing.

Codes are split into ``m`` segments, each with its own hash table. Search step ``t`` probes table
``t % m`` at radius ``t // m``. Any code not retrieved in steps 0 to ``t`` differs from the query in
more than ``t`` bits, so the search stops as soon as its k-th verified distance is at most ``t``
(Norouzi et al., "Fast Exact Search in Hamming Space with Multi-Index Hashing", 2014).

Rows are hash-partitioned into shards by id, so frequent codes do not cause skew. Each (query block,
shard) pair runs as a separate task, and the exact per-shard results are merged.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    conv,
    explode,
    isnan,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    row_number,
    rpad,
    sequence,
    transform,
    unhex,
    when,
    xxhash64,
)

from dewline.llm.ragged import RaggedArray, lengths_to_offsets

NUM_NEIGHBORS = 10
ROWS_PER_SHARD = 2**20
QUERIES_PER_BLOCK = 2**16
NEIGHBORS_SCHEMA = "query_id bigint, neighbor_id bigint, distance bigint"


def sign_code(vector: Column | str) -> Column:
    """Encode a vector as one bit per element, set if it is positive. Null and NaN map to 0."""
    bits = transform(vector, lambda x: when((x > 0) & ~isnan(x), "1").otherwise("0"))
    octets = regexp_extract_all(array_join(bits, ""), lit(".{1,8}"), 0)
    hex_bytes = transform(
        octets, lambda octet: lpad(conv(rpad(octet, 8, "0"), 2, 16), 2, "0")
    )
    return unhex(array_join(hex_bytes, ""))


def find_nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = NUM_NEIGHBORS,
    shard_rows: int = ROWS_PER_SHARD,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find each query's ``k`` nearest rows: ``query_id``, ``rank``, ``neighbor_id``, ``distance``.

    Both inputs need an ``id`` and a binary ``code``; other columns are ignored. Ties are broken by
    id, and a query that is also in the corpus matches itself. Shorter codes are zero-padded. Rows
    with a null id or code are dropped from both inputs. Duplicate ids count once, at their minimum
    distance. If the corpus has fewer than ``k`` rows, all are returned.
    """
    if k < 1:
        raise ValueError(f"cannot search for {k} neighbours")
    queries, corpus = (
        df.selectExpr("bigint(id) AS id", "code").dropna() for df in (queries, corpus)
    )
    stats = [
        df.agg(F.count("*"), F.max(length("code"))).first() for df in (queries, corpus)
    ]
    (n_queries, _), (n_rows, _) = stats
    n_bytes = max(max_length or 1 for _, max_length in stats)
    n_shards = max(
        corpus.sparkSession.sparkContext.defaultParallelism, -(-n_rows // shard_rows)
    )
    n_blocks = max(1, -(-n_queries // block_queries))

    def assign_bucket(n_buckets: int) -> Column:
        return pmod(xxhash64("id"), lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    def group_by_task(df: DataFrame) -> GroupedData:
        # The search is CPU-heavy despite the small input, so partitions must not be coalesced.
        with_task_id = df.selectExpr(
            "id", "code", f"block * {n_shards} + shard AS task"
        )
        return with_task_id.repartitionById(n_blocks * n_shards, "task").groupBy("task")

    query_blocks = queries.select(
        "*",
        explode_buckets(n_shards).alias("shard"),
        assign_bucket(n_blocks).alias("block"),
    )
    corpus_shards = corpus.select(
        "*",
        assign_bucket(n_shards).alias("shard"),
        explode_buckets(n_blocks).alias("block"),
    )
    tasks = group_by_task(query_blocks).cogroup(group_by_task(corpus_shards))
    candidates = tasks.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k, n_bytes), NEIGHBORS_SCHEMA
    )
    grouped_pairs = candidates.repartition("query_id").groupBy(
        "query_id", "neighbor_id"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbor_id")
    )
    ranked = grouped_pairs.agg(F.min("distance").alias("distance")).withColumn(
        "rank", rank
    )
    return ranked.filter(col("rank") <= k).select(
        "query_id", "rank", "neighbor_id", "distance"
    )


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, n_bytes: int
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if query_block and shard:
        index = _MultiIndex(
            shard["id"].to_numpy(), _codes_to_uint64(shard, n_bytes), 8 * n_bytes, k
        )
        codes = _codes_to_uint64(query_block, n_bytes)
        for query_id, code, keys in zip(
            query_block["id"].to_numpy(), codes, index.keys(codes)
        ):
            ids, distances = index.nearest(code, keys)
            results.append([np.full(len(ids), query_id), ids, distances])
    return pa.table([*np.hstack(results)], ["query_id", "neighbor_id", "distance"])


def _codes_to_uint64(table: pa.Table, n_bytes: int) -> np.ndarray:
    """Convert the codes to zero-padded rows of 64-bit words."""
    codes = RaggedArray.of_bytes(table["code"])
    padded = np.zeros((len(table), -(-n_bytes // 8) * 8), np.uint8)
    padded[np.arange(padded.shape[1]) < codes.lengths[:, None]] = codes.values
    return padded.view(np.uint64)


class _MultiIndex:
    """Hash tables over a shard's distinct codes, sized for about one code per bucket."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray, n_bits: int, k: int) -> None:
        self._k = k
        self._codes, code_indices = np.unique(codes, axis=0, return_inverse=True)
        code_indices, ids = np.unique(np.column_stack([code_indices, ids]), axis=0).T
        id_counts = np.bincount(code_indices)
        # Ties are broken by the smaller id, so only a code's first k ids can appear in a result.
        is_top_k = np.arange(len(ids)) - lengths_to_offsets(id_counts)[code_indices] < k
        self._ids = RaggedArray(
            ids[is_top_k], lengths_to_offsets(np.minimum(id_counts, k))
        )

        n_segments = -(-n_bits // len(self._codes).bit_length())
        self._segments = np.array_split(np.arange(n_bits), n_segments)
        self._tables, self._flips = [], []
        for bits, keys in zip(self._segments, self.keys(self._codes).T):
            self._tables.append(_group_indices_by_key(keys, 2 ** len(bits)))
            self._flips.append(
                _group_indices_by_key(
                    np.bitwise_count(np.arange(2 ** len(bits))), n_bits + 1
                )
            )

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's lookup key for each hash table."""
        octets = codes.view(np.uint8)
        keys = np.zeros((len(self._segments), len(codes)), np.int32)
        for key, bits in zip(keys, self._segments):
            for bit in bits.tolist():
                key += key + (octets[:, bit // 8] >> bit % 8 & 1)
        return keys.T

    def nearest(
        self, code: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and Hamming distances of the ``k`` nearest rows."""
        ids = distances = np.empty(0, np.int64)
        unseen = np.ones(len(self._codes), bool)
        n_unseen = len(self._codes)
        for step in count():
            radius, segment = divmod(step, len(self._tables))
            probes = (
                keys[segment] ^ self._flips[segment].take(np.array([radius])).values
            )
            candidates = self._tables[segment].take(probes).values
            candidates = candidates[unseen[candidates]]
            unseen[candidates], n_unseen = False, n_unseen - len(candidates)
            candidate_distances = np.bitwise_count(self._codes[candidates] ^ code).sum(
                axis=1, dtype=np.int64
            )
            within_bound = candidate_distances <= (
                distances[-1] if len(ids) == self._k else np.inf
            )
            if within_bound.any():
                candidate_ids = self._ids.take(candidates[within_bound])
                ids = np.append(ids, candidate_ids.values)
                distances = np.append(
                    distances,
                    candidate_distances[within_bound].repeat(candidate_ids.lengths),
                )
                order = np.lexsort([ids, distances])
                top_k = order[
                    np.sort(np.unique(ids[order], return_index=True)[1])[: self._k]
                ]
                ids, distances = ids[top_k], distances[top_k]
            if not n_unseen or (len(ids) == self._k and distances[-1] <= step):
                return ids, distances


def _group_indices_by_key(keys: np.ndarray, n_keys: int) -> RaggedArray:
    """Return the indices at which each key occurs."""
    return RaggedArray(
        np.argsort(keys).astype(np.int32),
        lengths_to_offsets(np.bincount(keys, None, n_keys)),
    )
