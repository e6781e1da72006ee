"""Cluster near-duplicate documents with an exact Jaccard similarity join on word n-grams.

When sets are sorted by ascending frequency, similar sets must share a prefix n-gram, so only
prefixes are joined. Length, positional and suffix filters prune most candidate pairs, and the
rest are verified once against their full sets (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008).

A cluster of a million near duplicates has too many edges to enumerate, and one per member is enough.
The join therefore runs in phases and skips documents that are already known to be connected:

1. For each prefix n-gram, compare one hub with the other documents. This connects a cluster in
   linear time. Repeat with new hubs for as long as this saves enough comparisons.
2. Compare all remaining pairs from different components, in tiles of bounded size.

The resulting groups are exactly the connected components of the full similarity graph.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from dewline.llm.components import connected_components
from dewline.llm.ragged import RaggedArray, lengths_to_offsets, slice_by_size
from dewline.llm.shingles import (
    SimilarityConfig,
    build_ranked_shingle_sets,
    text_digest,
)
from dewline.llm.tables import select_id_and_text, materialize
from dewline.operators.frames import salted_join

POSTINGS_PER_TILE = 1_000
# Hub iterations continue while pending comparisons per posting and the fraction saved exceed these.
COMPARISONS_PER_POSTING = 20
MIN_SAVING_RATIO = 0.2
SKETCH_WORDS = 4
BATCH_NGRAMS = 2**19

SKETCH_COLUMNS = [f"sketch{word}" for word in range(SKETCH_WORDS)]
POSTING_COLUMNS = ["gram", "doc_id", "size", "position", *SKETCH_COLUMNS]


def near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_size: int = POSTINGS_PER_TILE,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, its group's minimum id.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than n
    words forms a single n-gram. Null, empty and blank texts have no n-grams and match nothing, not
    even their duplicates. The threshold is inclusive. Rows are deduplicated by ``doc_id``, keeping
    the text with the highest MD5, and rows with a null ``doc_id`` are dropped. Other columns are
    ignored. N-grams are compared by their 64-bit hashes.
    """
    texts = select_id_and_text(docs).dropna(subset="doc_id")
    summary = struct(
        text_digest().alias("digest"), octet_length("text").alias("n_bytes")
    )
    summaries = texts.select("doc_id", summary.alias("summary"))
    digests = materialize(
        summaries.groupBy("doc_id")
        .agg(F.max("summary").alias("it"))
        .select("doc_id", "it.*")
    )
    canonical_docs = materialize(
        digests.groupBy("digest", "n_bytes").agg(F.min("doc_id").alias("doc_id"))
    )
    shingle_sets = materialize(build_ranked_shingle_sets(texts, canonical_docs, config))
    components = _cluster_similar_sets(
        shingle_sets.filter("size(shared) > 0"), config, tile_size
    )
    components_by_digest = (
        canonical_docs.join(shingle_sets.drop("shared"), "doc_id")
        .join(components.toDF("doc_id", "component").hint("merge"), "doc_id", "left")
        .selectExpr(
            "digest", "size AS n_shingles", "coalesce(component, doc_id) AS component"
        )
    )
    return salted_join(
        digests, components_by_digest, ["digest"], salt_by="doc_id"
    ).selectExpr(
        "doc_id", "n_shingles", "if(n_shingles > 0, component, doc_id) AS component_id"
    )


def deduplicate_by_similarity(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each of the ``near_duplicate_groups``, unchanged.

    Rows with a null ``doc_id`` belong to no group and are always kept.
    """
    canonical_docs = near_duplicate_groups(docs, config).filter("doc_id = component_id")
    retained_docs = docs.join(
        materialize(canonical_docs.select("doc_id")).hint("merge"),
        "doc_id",
        "left_semi",
    )
    return docs.filter("doc_id IS NULL").unionByName(
        retained_docs.dropDuplicates(["doc_id"])
    )


def _cluster_similar_sets(
    shingle_sets: DataFrame, config: SimilarityConfig, tile_size: int
) -> DataFrame:
    """Return the ``connected_components`` of the similarity graph over the shingle sets."""
    graph = _SimilarityGraph(shingle_sets, config)
    schema = ", ".join(f"{name} bigint" for name in POSTING_COLUMNS)
    postings = materialize(
        shingle_sets.mapInArrow(
            lambda batches: _build_postings(batches, config), schema
        )
    )
    prev_cost = float("inf")
    for iteration in count():
        postings = graph.with_components(postings)
        buckets = materialize(_find_pending_buckets(postings, iteration))
        cost, n_postings = buckets.agg(
            F.sum("comparisons"), F.sum("n_postings")
        ).first()
        if cost is None:
            return graph.components
        postings = materialize(
            salted_join(postings, buckets, ["gram"], salt_by="doc_id")
        )
        if (
            iteration
            and not COMPARISONS_PER_POSTING * n_postings
            < cost
            < (1 - MIN_SAVING_RATIO) * prev_cost
        ):
            graph.verify(_generate_remaining_pairs(postings, tile_size))
            return graph.components
        graph.verify(
            postings.select(col("hub").alias("one"), _posting_struct().alias("other"))
        )
        postings = postings.filter("doc_id != hub.doc_id")
        prev_cost = cost if iteration else prev_cost


class _SimilarityGraph:
    """Tracks the pairs verified so far and the connected components of those that matched."""

    def __init__(self, shingle_sets: DataFrame, config: SimilarityConfig) -> None:
        self._sets = shingle_sets
        self._percent = config.percent
        self._verified = self.components = (
            shingle_sets.select("doc_id", "doc_id").limit(0).toDF("a", "b")
        )

    def with_components(self, postings: DataFrame) -> DataFrame:
        """Add each posting's ``component`` and ``early`` flag.

        A pair can pass the positional filter only if the smaller set's posting is ``early``.
        """
        doc_components = self.components.toDF("doc_id", "component")
        labelled = postings.select(*POSTING_COLUMNS).join(
            doc_components.hint("merge"), "doc_id", "left"
        )
        is_early = (
            f"(100 + {self._percent}) * (size - position) >= 2 * {self._percent} * size"
        )
        return labelled.selectExpr(
            *POSTING_COLUMNS,
            "coalesce(component, doc_id) AS component",
            f"{is_early} AS early",
        )

    def verify(self, posting_pairs: DataFrame) -> None:
        """Verify (``one``, ``other``) posting pairs that share an n-gram, and update components."""
        ordered_ids = least("one.doc_id", "other.doc_id"), greatest(
            "one.doc_id", "other.doc_id"
        )
        filtered_pairs = posting_pairs.filter(_is_candidate_pair(self._percent))
        candidates = filtered_pairs.select(*ordered_ids).toDF("a", "b").distinct()
        new_pairs = materialize(
            candidates.join(self._verified.hint("merge"), ["a", "b"], "left_anti")
        )
        if new_pairs.isEmpty():
            return
        self._verified = self._verified.union(new_pairs)
        pair_docs = new_pairs.selectExpr(
            "a", "b", "a ^ b AS salt", "explode(array(a, b)) AS doc_id"
        )
        grouped_pairs = salted_join(
            pair_docs, self._sets, ["doc_id"], salt_by="salt"
        ).groupBy("a", "b")
        pair_sets = grouped_pairs.agg(
            F.sum("size").alias("sizes"), collect_list("shared").alias("shared")
        )
        overlap = F.size(array_intersect(col("shared")[0], col("shared")[1])).cast(
            "bigint"
        )
        edges = pair_sets.filter(
            (100 + self._percent) * overlap >= self._percent * col("sizes")
        )
        edges = materialize(edges.select("a", "b"))
        if not edges.isEmpty():
            self.components = connected_components(edges.union(self.components))


def _is_candidate_pair(threshold_pct: int) -> Column:
    """Build the pruning predicate. It assumes the pair's first shared n-gram, true for one row."""
    size_sum = "(one.size + other.size)"
    length_filter = f"100 * least(one.size, other.size) >= {threshold_pct} * greatest(one.size, other.size)"
    max_overlap = "least(one.size - one.position, other.size - other.position)"
    positional_filter = (
        f"(100 + {threshold_pct}) * {max_overlap} >= {threshold_pct} * {size_sum}"
    )
    sketch_distance = " + ".join(
        f"bit_count(one.{name} ^ other.{name})" for name in SKETCH_COLUMNS
    )
    min_differences = f"(one.position + other.position + {sketch_distance})"
    suffix_filter = f"(100 + {threshold_pct}) * {min_differences} <= (100 - {threshold_pct}) * {size_sum}"
    return expr(
        f"one.component != other.component AND {length_filter} AND {positional_filter} AND {suffix_filter}"
    )


def _build_postings(
    batches: Iterator[pa.RecordBatch], config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Emit one posting per shared prefix n-gram, with a sketch of the suffix that follows it.

    Suffix n-grams are hashed into 256 buckets, and the sketch stores the parity of each bucket's
    size. The Hamming distance between two sketches is a lower bound on the number of differing
    n-grams, so the suffix filter can run before any set is shuffled.
    """
    for batch in batches:
        lengths = pc.list_value_length(batch["shared"]).to_numpy()
        for rows in slice_by_size(lengths, BATCH_NGRAMS):
            ngrams = RaggedArray(
                batch["shared"][rows].flatten().to_numpy(),
                lengths_to_offsets(lengths[rows]),
            )
            doc_indices = ngrams.row_numbers()
            flat_indices = np.arange(len(ngrams.values))
            size = batch["size"][rows].to_numpy()[doc_indices]
            end = ngrams.offsets[doc_indices + 1]
            position = size - (end - flat_indices)
            prefix = np.flatnonzero(position < config.prefix_length(size))
            doc_ids = batch["doc_id"][rows].take(doc_indices[prefix])
            columns = [ngrams.values[prefix], doc_ids, size[prefix], position[prefix]]
            word_indices = (ngrams.values >> 6) % SKETCH_WORDS
            bit_masks = 1 << (ngrams.values & 63)
            for word in range(SKETCH_WORDS):
                parities = np.bitwise_xor.accumulate(bit_masks * (word_indices == word))
                columns.append(parities[end[prefix] - 1] ^ parities[prefix])
            yield pa.record_batch(columns, POSTING_COLUMNS)


def _posting_struct() -> Column:
    return struct(*POSTING_COLUMNS[1:], "component")


def _find_pending_buckets(postings: DataFrame, iteration: int) -> DataFrame:
    """Return the comparison count and next hub for each n-gram with pairs left to compare.

    Every pending pair includes an outsider: a posting outside the bucket's ``main`` component. The
    first hub is the set with the smallest fraction of unique n-grams, which is most likely the
    original. Later hubs are chosen pseudo-randomly by hash.
    """
    hub_sort_key = (
        xxhash64("doc_id", lit(iteration))
        if iteration
        else col("position") / col("size")
    )
    component_stats = postings.groupBy("gram", "component").agg(
        F.count("*").alias("n"),
        count_if("early").alias("n_early"),
        F.min(
            struct(hub_sort_key.alias("lot"), _posting_struct().alias("posting"))
        ).alias("first"),
    )
    buckets = component_stats.groupBy("gram").agg(
        F.sum("n").alias("n_postings"),
        F.sum("n_early").alias("n_early"),
        F.max(struct("n", "n_early", "component")).alias("main"),
        F.min("first")["posting"].alias("hub"),
    )
    return buckets.selectExpr(
        "gram",
        "hub",
        "n_postings",
        "main.component AS main",
        "n_early - main.n_early AS early_outsiders",
        "n_postings - main.n - early_outsiders AS late_outsiders",
        "double(early_outsiders) * n_postings + double(late_outsiders) * n_early AS comparisons",
    ).filter("comparisons > 0")


def _generate_remaining_pairs(postings: DataFrame, tile_size: int) -> DataFrame:
    """Per n-gram, pair early outsiders with all postings and late outsiders with early postings.

    Outsiders are hashed into rows and their partners into columns of about ``tile_size`` postings,
    so each tile has its own join key. Late outsiders occupy the last rows.
    """
    n_early_rows, n_late_rows, n_columns = (
        ceil(col(name) / tile_size)
        for name in ("early_outsiders", "late_outsiders", "n_postings")
    )
    doc_hash = xxhash64("doc_id")
    is_early = col("early")

    def explode_buckets(n_buckets: Column) -> Column:
        return explode(when(n_buckets > 0, sequence(lit(0), n_buckets - 1)))

    tile_row = when(is_early, pmod(doc_hash, n_early_rows)).otherwise(
        n_early_rows + pmod(doc_hash, n_late_rows)
    )
    outsiders = postings.filter("component != main").select(
        "gram",
        tile_row.alias("row"),
        explode_buckets(n_columns).alias("column"),
        _posting_struct().alias("one"),
    )
    partners = postings.select(
        "gram",
        explode_buckets(n_early_rows + when(is_early, n_late_rows).otherwise(0)).alias(
            "row"
        ),
        pmod(doc_hash, n_columns).alias("column"),
        _posting_struct().alias("other"),
    )
    return outsiders.join(partners.hint("merge"), ["gram", "row", "column"])
