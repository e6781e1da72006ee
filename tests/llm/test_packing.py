"""Tests for packing plans and for round-tripping documents through packed sequences."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline.llm import packing, patterns
from dewline.llm.byte_pairs import DocumentEncoder
from dewline.llm.vocabularies import BYTE_PAIR_FILE, get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, generate_text
from tests.llm.test_tokens import reference_token_ids


def count_sequences(plan) -> int:
    return sum(pattern.repeats for pattern in plan)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1_000, 10**11]), min_size=1, max_size=40)
)
def test_packing_plan_has_one_slot_per_piece(counts):
    slot_counts = Counter()
    for lengths, repeats in patterns.plan_packing(np.array([0, *counts])):
        assert repeats > 0 and 0 < sum(lengths) <= len(counts)
        for length in lengths:
            slot_counts[length] += repeats
    assert [slot_counts[length + 1] for length in range(len(counts))] == counts


def test_fit_repeats_satisfies_nnls_optimality_conditions():
    histogram = np.append(0, np.random.default_rng(0).integers(0, 500, 60))
    triples = np.array(
        [(60 - b - c, b, c) for c in range(21) for b in range(c, (60 - c) // 2 + 1)]
    )
    matrix = np.array([np.bincount(triple, minlength=61) for triple in triples]).T[1:]
    repeats = patterns.fit_repeats(triples, histogram)
    negative_gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert repeats.min() >= 0 and negative_gradient.max() <= patterns.TOLERANCE
    assert np.abs(negative_gradient[repeats > 0]).max() < 1e-6


def test_pattern_packing_outperforms_best_fit_on_adversarial_input():
    histogram = np.bincount([40, 40, 30, 30, 30, 30, 45, 55], minlength=101) * 1_000
    assert count_sequences(patterns.plan_packing(histogram)) == 3_000
    assert count_sequences(patterns.pack_best_fit_decreasing(histogram)) > 3_000


def test_sequences_are_contiguous_and_round_trip_documents(spark):
    boundary_texts = [" a" * count for count in (63, 64, 127)]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(generate_text(seed, seed % 70) for seed in range(300)),
    ]
    encoder = DocumentEncoder.from_file(get_tokenizer_path(BYTE_PAIR_FILE), 2)
    pieces_df = packing.split_into_pieces(
        make_corpus_df(spark, "documents", enumerate(texts)), encoder, 64
    )
    packed_df = packing.pack_pieces(pieces_df, 64)
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    reconstructed = defaultdict(list)
    for row in sorted(packed_df.collect()):
        assert row.start == len(reconstructed[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        reconstructed[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    expected = reference_token_ids(texts)
    assert [*reconstructed.values()] == expected
    assert packed_df.count() == sum(-(-len(ids) // 64) for ids in expected)
    assert sorted(sequences) == [*range(len(sequences))]
    assert all(sum(row.lengths) <= 64 for row in sequences.values())
    assert len(sequences) <= 1.01 * sum(map(len, expected)) / 64


def test_duplicate_rows_and_null_ids_get_unique_slots_and_preserve_columns(spark):
    rows = [(None, 3, "x", "y", "old")] * 50 + [(1, 5, "x", "y", "old")] * 50
    schema = "doc_id bigint, length bigint, row string, serial string, offset string"
    packed_rows = packing.pack_pieces(spark.createDataFrame(rows, schema), 8).collect()
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == 100
    assert {row.sequence_id for row in packed_rows} == {*range(50)}
    assert {(row.row, row.serial) for row in packed_rows} == {("x", "y")}


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="no length between 1 and 8"):
        packing.pack_pieces(
            spark.createDataFrame([(length,), (2,)], "length bigint"), 8
        )
