"""Tests comparing secret detection with a Python regex reference. All credentials are fake."""

import hashlib
import math
import random
import re
from string import ascii_letters, digits

import pytest
from pyspark.sql.functions import lit

from dewline.llm import jobs
from dewline.llm.markov import train_randomness_model
from dewline.llm.secrets import generate_labelled_tokens, redact, find_secret_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    make_corpus_df,
    get_executed_plan,
    generate_text,
    write_corpus,
)

HEX_TOKEN = "0123456789abcdef01234567"
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE234567890"
TEXTS = (
    *EDGE_CASE_TEXTS,
    f"😀é token = \"{HEX_TOKEN}\" and PassWord:'hunter22' then API_key=abc12 apikey : abc123",
    "token: token: abcdefgh, secret\t= abcdefgh, ſecret=abcdefgh, toKen=abcdefgh",
    f"{HEX_TOKEN[:-1]} {HEX_TOKEN}x{HEX_TOKEN}{HEX_TOKEN} {AWS_ACCESS_KEY[:-1]} {AWS_ACCESS_KEY} AKIA{AWS_ACCESS_KEY} secret={AWS_ACCESS_KEY}",
    f"passwd=abcdef 𝒳 {HEX_TOKEN} " * 3_000,
)


def find_known_secret_spans(text: str) -> list[tuple[str, int, int]]:
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        *(
            ("assign", match)
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 6
        ),
        *(
            ("access", match)
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ),
        *(
            ("hex", match)
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        generate_labelled_tokens(
            make_documents_df(spark, [generate_text(n, 200) for n in range(20)])
        )
    )


def test_detects_known_formats_at_code_point_offsets(spark, tmp_path):
    rows = jobs.scan_secrets(
        spark, write_corpus(tmp_path, documents=enumerate(TEXTS))
    ).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        spans = find_known_secret_spans(TEXTS[row.doc_id] or "")
        formatted_spans = [":".join(map(str, span)) for span in spans]
        kinds = [kind for kind, *_ in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == kinds.count(kind)
            for kind in ("assign", "access", "hex")
        )
        assert [
            span for span in row.spans.split(",") if span and "random" not in span
        ] == formatted_spans


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(1)
    keys = ["".join(rng.choices(ascii_letters + digits, k=32)) for _ in range(200)]
    phrases = [generate_text(100 + i, 6) for i in range(100)]
    identifiers = [
        re.sub("[^a-zA-Z]+", separator, phrase)
        for phrase in phrases
        for separator in ("", "_")
    ]
    identifiers += [
        "getUserAccountSettingsById",
        "Content-Security-Policy",
        "4000123412341234",
    ]
    docs_df = make_documents_df(
        spark, [f"see {token} here" for token in keys + identifiers]
    )
    spans_by_id = collect_by_id(
        docs_df.select("doc_id", find_secret_spans(model).alias("found")), "found"
    )
    flagged_ids = [doc_id for doc_id, spans in spans_by_id.items() if spans]
    assert max(flagged_ids) < len(keys) and len(flagged_ids) >= 0.95 * len(keys)
    assert {tuple(spans_by_id[doc_id][0]) for doc_id in flagged_ids} == {
        ("random", 4, 36)
    }


def test_score_sums_log_likelihood_ratios_and_is_zero_when_untrained(spark):
    schema = "token string, is_random boolean"
    samples = [
        ("a1", True),
        ("aa", False),
        (None, True),
        ("b", None),
        ("", False),
    ] * 5_000
    trained = train_randomness_model(spark.createDataFrame(samples, schema))
    untrained = train_randomness_model(spark.createDataFrame([], schema))
    tokens = ("a", "aa", "aaa", "a1", "é")
    score_cols = (
        scorer.score(lit(token)) for scorer in (trained, untrained) for token in tokens
    )
    score_a, score_aa, score_aaa, score_a1, _, *untrained_scores = (
        spark.range(1).select(*score_cols).first()
    )
    assert score_aa < score_a - 5 and score_a1 > score_a + 5
    assert math.isclose(score_aaa - score_aa, score_aa - score_a, abs_tol=1e-9)
    assert untrained_scores == [0] * len(tokens)


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark, model):
    clean_rows = [(None, None, None, None, None), *[(7, "plain", "en", "s", 99)] * 2]
    rows_with_secrets = [
        (1, f'😀 token="{HEX_TOKEN}" é {AWS_ACCESS_KEY}', "en", "s", 0),
        (2, f"{HEX_TOKEN}{AWS_ACCESS_KEY} z"),
    ]
    docs_df = make_corpus_df(
        spark,
        "documents",
        [*clean_rows, *rows_with_secrets, (3, f"{HEX_TOKEN} é " * 5_000)],
    )
    redacted_df = redact(docs_df, model)
    assert redacted_df.dtypes == docs_df.dtypes
    assert redacted_df.collect()[:3] == docs_df.collect()[:3]
    expected_texts = ['😀 [SECRET]" é [SECRET]', "[SECRET] z", "[SECRET] é " * 5_000]
    actual = [(row.text, row.n_chars) for row in redacted_df.collect()[3:]]
    assert actual == [(text, len(text)) for text in expected_texts]


def test_redaction_plan_has_no_python_udfs_or_shuffles(spark, model, small_data):
    plan = get_executed_plan(
        redact(spark.read.parquet(f"{small_data}/documents.parquet"), model)
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
