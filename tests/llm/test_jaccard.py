"""Tests comparing near-duplicate clustering with a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import pytest

from dewline.llm import jaccard, jobs, sql
from dewline.llm.components import connected_components
from dewline.llm.shingles import SimilarityConfig
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_corpus_df,
    generate_text,
    run_sql,
)
from tests.support import assert_same_rows


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts, similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(1, len(words) - similarity.words + 1)) if words else ()
        shingle_sets.append(
            {tuple(words[start : start + similarity.words]) for start in starts}
        )
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= similarity.percent * len(left | right)
    ]
    components = reference_connected_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in components.items()
    ]


def generate_near_duplicates(
    seed: int, n_words: int, count: int, max_edits: int
) -> list[str]:
    """Generate truncated, lightly edited copies of a text, many near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = generate_text(seed, n_words).split()[
            : n_words - rng.randrange(n_words // 6)
        ]
        for _ in range(rng.randint(1, max_edits)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(
    ("similarity", "tile"), [(SimilarityConfig(), 3), (SimilarityConfig(2, 65), 1_000)]
)
def test_clusters_match_brute_force(spark, similarity, tile):
    words = [f"w{i}" for i in range(400)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "ONE",
            "Éa b",
            "éa b",
            "a\x0bb\x0cc",
            "A B C",
            "a b\u00a0c",
            "la " * 9,
            "la " * 50,
        ),
        *(" ".join(words[:length]) for length in (14, 12, 9)),
        *(" ".join(words[start : start + 100]) for start in range(100, 300, 8)),
        *(
            f"{generate_text(1, 80)} {generate_text(seed, 5 + seed % 20)}"
            for seed in range(60)
        ),
        *generate_near_duplicates(2, 100, 120, 4),
        *generate_near_duplicates(3, 30, 60, 6),
        *generate_near_duplicates(4, 20_000, 3, 50),
    ]
    random.Random(0).shuffle(texts)
    clusters_df = jaccard.near_duplicate_groups(
        make_documents_df(spark, texts), similarity, tile
    )
    assert sorted(clusters_df.collect()) == brute_force_clusters(texts, similarity)


def test_large_cluster_is_connected_without_verifying_all_pairs(spark, monkeypatch):
    words = generate_text(5, 200).split()
    edge_counts = []
    near_duplicates = [
        " ".join([*words[: n % 200], f"own{n}", *words[n % 200 + 1 :]])
        for n in range(1_500)
    ]
    original_connected_components = jaccard.connected_components
    monkeypatch.setattr(
        jaccard,
        "connected_components",
        lambda edges_df: edge_counts.append(edges_df.count())
        or original_connected_components(edges_df),
    )
    clusters_df = jaccard.near_duplicate_groups(
        make_documents_df(spark, near_duplicates + [generate_text(6, 50)] * 1_500)
    )
    assert sorted(clusters_df.groupBy("component_id").count().collect()) == [
        (0, 1_500),
        (1_500, 1_500),
    ]
    assert sum(edge_counts) < 20 * len(near_duplicates)


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    text = generate_text(7, 100)
    rows = [
        (5, text, "en"),
        (3, f"{text} more", "de"),
        (3, f"{text} more", "de"),
        (8, None),
    ]
    docs_df = make_corpus_df(
        spark, "documents", [*rows, (9, ""), (None, text), (4, "other")]
    )
    deduplicated_df = jaccard.deduplicate_by_similarity(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(deduplicated_df.collect(), key=repr) == sorted(
        {*docs_df.collect()[1:]}, key=repr
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path_nodes = rng.sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, leaf) for leaf in range(400, 700)),
        (7, 7),
        (999, 400),
    ]
    edges += [
        (rng.randrange(1_000, 1_400), rng.randrange(1_000, 1_400)) for _ in range(250)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a bigint, b bigint")
    )
    assert sorted(components_df.collect()) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


def test_job_matches_reference_sql(spark, fleet_data):
    expected = run_sql(sql.NEAR_DUPLICATE_GROUPS_SQL, fleet_data)
    assert_same_rows(jobs.group_near_duplicates(spark, fleet_data), expected)
