"""Document encoding that produces the same token ids as the ``tokenizers`` library.

A byte-level tokenizer spends most of its time splitting text into words with a fixed
pre-tokenization regex. Texts are therefore split at positions where that regex always splits, and
each distinct chunk is encoded once per task. Chunks that are clearly a single word also skip the
regex. Other tokenizer types receive the texts unsplit.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from dewline.llm.chunks import ChunkCache, cut, id_type
from dewline.llm.ragged import RaggedArray, rebatch_by_bytes

BATCH_BYTES = 4 * 2**20
PUNCTUATION = b".,;:!?"
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
MULTIBYTE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"
# Latin, Greek and Cyrillic letters with an optional leading space.
PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏά-ώЀ-џ]+\z"
# Plain words are encoded in batches, separated by NUL bytes. This is the vocabulary token for NUL.
SEPARATOR_TOKEN = "Ā"
WORDS_PER_CALL = 32


@dataclass(frozen=True)
class DocumentEncoder:
    """Tokenizer wrapper that appends ``end_id`` to each document and adds no other special tokens.

    Special token text inside a document is encoded as that token, matching the library default,
    unless ``special_as_text`` is set.
    """

    definition: str
    end_id: int
    special_as_text: bool
    by_words: bool

    @classmethod
    def from_file(cls, path: str, end_id: int, special_as_text: bool = False) -> Self:
        """Load a ``tokenizer.json`` on the driver. Executors do not need a copy of the file."""
        definition = Path(path).read_text(encoding="utf-8")
        by_words = _is_plain_byte_level_bpe(Tokenizer.from_str(definition))
        return cls(definition, end_id, special_as_text, by_words)

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, RaggedArray]]:
        """Yield doc ids and token ids for batches of ``doc_id`` and ``text``. Runs in a task."""
        # Each task has one core, so a thread pool would only busy-wait and waste memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.special_as_text
        dtype = id_type(max(tokenizer.get_vocab_size(), self.end_id + 1))
        encode_fn = _encode_chunks if self.by_words else _encode_texts
        cache = ChunkCache(partial(encode_fn, tokenizer, dtype), dtype)
        for batch in rebatch_by_bytes(batches, BATCH_BYTES):
            texts = RaggedArray.of_bytes(batch["text"])
            chunks, doc_offsets = cut(
                texts, _find_safe_splits(texts.values) & self.by_words
            )
            yield batch["doc_id"], cache.ids_of(chunks).joined(doc_offsets).ended_by(
                self.end_id
            )


def _encode_texts(tokenizer: Tokenizer, dtype: type, texts: pa.Array) -> RaggedArray:
    text_list = texts.to_numpy(zero_copy_only=False).tolist()
    encodings = tokenizer.encode_batch_fast(text_list, add_special_tokens=False)
    return RaggedArray.of_lists([encoding.ids for encoding in encodings], dtype)


def _encode_chunks(tokenizer: Tokenizer, dtype: type, chunks: pa.Array) -> RaggedArray:
    is_word = pc.match_substring_regex(chunks, PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    words = chunks.filter(is_word)
    non_words = chunks.filter(~is_word)
    word_tokenizer = Tokenizer(tokenizer.model)
    word_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    batch_offsets = np.append(np.arange(0, len(words), WORDS_PER_CALL), len(words))
    batches = (
        RaggedArray.of_bytes(words)
        .ended_by(0)
        .joined(batch_offsets)
        .as_bytes(pa.string())
    )
    ids = _encode_texts(word_tokenizer, dtype, batches).values
    sep_idx = np.flatnonzero(ids == tokenizer.token_to_id(SEPARATOR_TOKEN))
    word_ids = RaggedArray(
        np.delete(ids, sep_idx), np.append(0, sep_idx - np.arange(len(sep_idx)))
    )
    indices = (
        np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
    )
    return RaggedArray.stack(
        [word_ids, _encode_texts(tokenizer, dtype, non_words)]
    ).take(indices)


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the pre-tokenizer splits, regardless of context.

    These are a space or line feed after a visible character, a letter after such a line feed, and
    punctuation after a letter.
    """

    def is_any_of(byte_values: bytes) -> np.ndarray:
        return np.logical_or.reduce([data == byte for byte in byte_values])

    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_visible = (data > 0x20) & ~(
        (data >= 0x80) & np.roll(is_any_of(MULTIBYTE_SPACE_BYTES), 1)
    )
    starts_whitespace = is_any_of(b" \n") & np.roll(is_visible, 1)
    starts_line = is_letter & np.roll(starts_whitespace & is_any_of(b"\n"), 1)
    return (
        starts_whitespace
        | starts_line
        | (is_any_of(PUNCTUATION) & np.roll(is_letter, 1))
    )


def _is_plain_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE, where no token spans a split or merges with the separator."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    if not (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and isinstance(model, models.BPE)
    ):
        return False
    incompatibilities = (
        tokenizer.normalizer is not None,
        pre_tokenizer.add_prefix_space or not pre_tokenizer.use_regex,
        model.dropout or model.ignore_merges,
        model.continuing_subword_prefix or model.end_of_word_suffix,
        [token for token in tokenizer.get_vocab() if SEPARATOR_TOKEN in token]
        != [SEPARATOR_TOKEN],
    )
    return not any(incompatibilities) and not any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or _find_safe_splits(np.frombuffer(token.content.encode(), np.uint8)).any()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
