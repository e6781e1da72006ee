"""Tests comparing fingerprint similarity estimates with exact generalised Jaccard similarity."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from dewline.llm import jobs
from dewline.llm.fingerprints import (
    compute_text_fingerprints,
    fingerprint_similarity,
    compute_weighted_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_corpus_df,
    get_executed_plan,
    generate_text,
)

NUM_SAMPLES = 4_000
# Four times the worst-case standard error of a proportion estimated from NUM_SAMPLES samples.
TOLERANCE = 2 / NUM_SAMPLES**0.5


def generalised_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def estimate_similarity(spark, left: str, right: str) -> float:
    return (
        spark.range(1).select(fingerprint_similarity(lit(left), lit(right))).first()[0]
    )


def test_text_fingerprints_estimate_jaccard_of_word_counts(spark):
    pairs = [
        ("a a a a b", "a b b b b"),
        ("a " * 300, "a " * 100),
        (generate_text(1, 400), generate_text(1, 250) + " " + generate_text(2, 150)),
        (generate_text(3, 2_000), generate_text(4, 500)),
        ("a b c", "d e f"),
        ("Same\twords", "words  same"),
    ]
    docs_df = make_documents_df(spark, [text for pair in pairs for text in pair])
    fingerprints = collect_by_id(
        compute_text_fingerprints(docs_df, samples=NUM_SAMPLES), "fingerprint"
    )
    for i, pair in enumerate(pairs):
        expected = generalised_jaccard(
            *(Counter(text.lower().split()) for text in pair)
        )
        actual = estimate_similarity(
            spark, fingerprints[2 * i], fingerprints[2 * i + 1]
        )
        assert actual == pytest.approx(expected, abs=TOLERANCE)


def test_weighted_fingerprints_estimate_jaccard_of_fractional_weights(spark):
    rng = random.Random(0)
    vectors = [
        Counter({term: rng.lognormvariate(-1, 1.5) for term in range(30)})
        for _ in range(2)
    ]
    rows = [
        (n, *item, vector.total())
        for n, vector in enumerate(vectors)
        for item in vector.items()
    ]
    weights_df = spark.createDataFrame(
        rows, "n int, term int, weight double, total double"
    )
    fingerprints = collect_by_id(
        compute_weighted_fingerprints(weights_df, ["n"], NUM_SAMPLES), "fingerprint"
    )
    expected = generalised_jaccard(*vectors)
    assert estimate_similarity(spark, *fingerprints.values()) == pytest.approx(
        expected, abs=TOLERANCE
    )


def test_identical_texts_have_identical_fingerprints_across_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 100_000)]
    rows = [*enumerate(texts), *enumerate(texts, 100), (4, "one"), (None, "one")]
    fingerprints = collect_by_id(
        compute_text_fingerprints(make_corpus_df(spark, "documents", rows)),
        "fingerprint",
    )
    assert all(
        re.fullmatch("[0-9a-f]{256}", fingerprint)
        for fingerprint in fingerprints.values()
    )
    assert all(
        fingerprints[doc_id] == fingerprints[100 + doc_id]
        for doc_id in range(len(texts))
    )
    assert (
        fingerprints[0]
        == fingerprints[1]
        == fingerprints[2]
        == fingerprints[3]
        != fingerprints[4]
        == fingerprints[None]
    )
    assert (
        estimate_similarity(spark, fingerprints[4], None) is None
        and estimate_similarity(spark, None, fingerprints[4]) is None
    )


def test_fingerprint_plan_has_no_python_udfs_and_tokenizes_once(spark, small_data):
    plan = get_executed_plan(jobs.fingerprint_documents(spark, small_data))
    assert (
        not re.search("Python|Arrow|Pandas", plan)
        and plan.count("regexp_extract_all") == 1
    )
