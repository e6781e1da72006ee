"""Tests comparing encoders and token files with reference tokenizers run on unchunked text."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dewline.folders import resolve_read_path
from dewline.llm import chunks, jobs, sentence_pieces
from dewline.llm.byte_pairs import DocumentEncoder
from dewline.llm.ragged import RaggedArray
from dewline.llm.token_files import Shard, read_token_files, write_token_files
from dewline.llm.vocabularies import (
    BYTE_PAIR_FILE,
    SENTENCE_PIECE_FILE,
    get_tokenizer_path,
)
from dewline.runtime import setting
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    write_corpus,
)

TEXTS = (
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 100) for seed in range(30)),
    generate_text(0, 40_000),
)
WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\u00a0\u1680\u2003\u2028\u205f\u3000"
FRAGMENTS = [*WHITESPACE_CHARS, *"aZ1.,!'é漢😀▁", "'s", "<|endoftext|>"]


def reference_token_ids(texts, tokenizer_file: str = BYTE_PAIR_FILE) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def encoder_token_ids(
    texts, tokenizer_file: str = BYTE_PAIR_FILE, **options
) -> list[list[int]]:
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": [text or "" for text in texts]}
    )
    encoder = DocumentEncoder.from_file(
        get_tokenizer_path(tokenizer_file), 2, **options
    )
    encoded = encoder.encode([batch, batch[:0]])
    return [row.tolist() for _, ids in encoded for row in ids.rows()]


@settings(max_examples=5, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_chunking_preserves_token_ids(rng):
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5_000)]
    assert encoder_token_ids(texts) == reference_token_ids(texts)


def test_supports_alternate_tokenizer_and_special_tokens_as_text():
    assert encoder_token_ids(TEXTS, "word_bpe_49k.json") == reference_token_ids(
        TEXTS, "word_bpe_49k.json"
    )
    assert encoder_token_ids(["<|endoftext|>"]) == [[50256, 2]]
    assert 50256 not in encoder_token_ids(["<|endoftext|>"], special_as_text=True)[0]


def test_chunks_are_tokenized_once_until_cache_is_full(monkeypatch):
    cache_misses = []

    def fake_tokenize(uncached_chunks: pa.Array) -> RaggedArray:
        cache_misses.extend(uncached_chunks.to_pylist())
        return RaggedArray.of_lists(
            [[len(chunk)] for chunk in uncached_chunks.to_pylist()], np.uint16
        )

    cache = chunks.ChunkCache(fake_tokenize, np.uint16)
    assert cache.ids_of(pa.array(["a", "bb", "a"])).values.tolist() == [1, 2, 1]
    assert cache.ids_of(pa.array(["ccc", "bb"])).values.tolist() == [3, 2]
    monkeypatch.setattr(chunks, "MAX_TABLE_BYTES", 1)
    assert cache.ids_of(pa.array(["bb"])).values.tolist() == [2]
    assert cache_misses == ["a", "bb", "ccc", "bb"]


def test_single_task_writes_multiple_shards_of_bounded_size(spark, tmp_path):
    texts = [generate_text(seed, 20) for seed in range(60)]
    encoder = DocumentEncoder.from_file(get_tokenizer_path(BYTE_PAIR_FILE), 2)
    docs_df = make_corpus_df(spark, "documents", enumerate(texts))
    expected_ids = reference_token_ids(texts)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "1"):
        write_token_files(docs_df, encoder, str(tmp_path), shard_tokens=200)
    shards = spark.read.parquet(
        f"{resolve_read_path(spark, str(tmp_path))}/manifest"
    ).collect()
    assert len(shards) > 10 and max(shard.n_tokens for shard in shards) < 200 + max(
        map(len, expected_ids)
    )
    rows = sorted(read_token_files(spark, str(tmp_path)).collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected_ids
    assert [row.start for row in rows] == np.cumsum(
        [0, *map(len, expected_ids[:-1])]
    ).tolist()


def test_token_files_contain_all_documents_in_order_across_shards(spark, tmp_path):
    rows = [((-1) ** i * i**9, text) for i, text in enumerate(TEXTS)]
    data_dir = write_corpus(tmp_path, documents=rows)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = sorted(
            jobs.export_token_files(
                spark, data_dir, output_dir=f"{data_dir}/a b"
            ).collect()
        )
    expected_ids = reference_token_ids([text for _, text in sorted(rows)])
    starts = np.cumsum([0, *map(len, expected_ids)])
    assert actual == [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, _), start, token_ids in zip(sorted(rows), starts, expected_ids)
    ]

    tokens_dir = resolve_read_path(spark, f"{data_dir}/a b/tokens")
    manifest = sorted(spark.read.parquet(f"{tokens_dir}/manifest").collect())
    shard_arrays = [
        np.memmap(f"{tokens_dir}/{shard.name}.bin", "<u2", "r") for shard in manifest
    ]
    assert len(shard_arrays) > 1 and np.concatenate(shard_arrays).tolist() == [
        n for token_ids in expected_ids for n in token_ids
    ]
    last_shard = Shard(f"{tokens_dir}/{manifest[-1].name}", manifest[-1].id_bytes)
    assert (
        len(last_shard) == manifest[-1].n_docs
        and last_shard[-1].tolist() == expected_ids[-1]
    )


def test_token_files_handle_32_bit_ids_duplicates_and_new_versions(spark, tmp_path):
    encoder = DocumentEncoder.from_file(
        get_tokenizer_path(BYTE_PAIR_FILE), end_id=70_000
    )
    write_token_files(
        make_corpus_df(spark, "documents", [(9, "old")]), encoder, str(tmp_path)
    )
    rows = [(1, "b"), (1, "a"), (1, "a"), (None, "no id")]
    write_token_files(make_corpus_df(spark, "documents", rows), encoder, str(tmp_path))
    (tmp_path / "v2" / "shard-000000-lost.bin").write_bytes(
        b"left by a task that was lost"
    )
    actual = sorted(read_token_files(spark, str(tmp_path)).collect())
    assert [(row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in actual] == [
        (0, [64, 70_000]),
        (2, [64, 70_000]),
        (4, [65, 70_000]),
    ]


@pytest.mark.parametrize("block_bytes", [300, sentence_pieces.BLOCK_BYTES])
def test_sentencepiece_output_matches_reference_library(spark, block_bytes):
    rng = np.random.default_rng(0)
    random_texts = [
        "".join(rng.choice([*FRAGMENTS, " ", " "], size % 9)) for size in range(1_000)
    ]
    rows = [
        *enumerate([*TEXTS, *random_texts]),
        (None, "no id"),
        (4, "one"),
        (4, "same id"),
    ]
    model = sentence_pieces.SentencePieceModel.from_file(
        get_tokenizer_path(SENTENCE_PIECE_FILE)
    )
    docs_df = make_corpus_df(spark, "documents", rows)
    encoded_df = sentence_pieces.encode(docs_df, model, block_bytes)
    decoded_df = encoded_df.select("*", sentence_pieces.decode_ids("ids", model))
    reference_tokenizer = SentencePieceProcessor(
        model_file=get_tokenizer_path(SENTENCE_PIECE_FILE)
    )
    expected = [
        (doc_id, reference_tokenizer.encode(text or "")) for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids, reference_tokenizer.decode(ids) or "") for doc_id, ids in expected
    ]
    for result_df in (
        decoded_df,
        sentence_pieces.encode_and_decode(docs_df, model, block_bytes),
    ):
        assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
            expected, key=repr
        )


def test_sentencepiece_handles_only_null_or_empty_inputs(spark):
    model = sentence_pieces.SentencePieceModel.from_file(
        get_tokenizer_path(SENTENCE_PIECE_FILE)
    )
    docs_df = make_corpus_df(spark, "documents", [(1, None), (2, "")])
    assert sorted(sentence_pieces.encode(docs_df, model).collect()) == [
        (1, []),
        (2, []),
    ]
    null_ids_df = spark.sql("SELECT CAST(NULL AS array<int>) AS ids")
    assert null_ids_df.select(sentence_pieces.decode_ids("ids", model)).first()[0] == ""
