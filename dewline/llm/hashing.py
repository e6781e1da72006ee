"""Vectorised word and n-gram hashing for batches of texts, deterministic across machines."""

from collections.abc import Iterator, Sequence

import numpy as np

from dewline.llm.ragged import RaggedArray, lengths_to_offsets, slice_by_size

# Odd multipliers with well-distributed bits: the golden ratio and the SplitMix64 finaliser constants.
HASH_BASE_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
HASH_BASE_32 = np.uint32(0x9E3779B1)

# Word-character lookup table, indexed by code point. The last entry covers all higher code points.
IS_NON_WHITESPACE = np.array([chr(code) not in " \t\n\v\f\r" for code in range(128)])

MAX_CHAR_NGRAM = 4
BATCH_CHARS = 2**17


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively so that every output bit depends on every input bit."""
    for multiplier in MIX_MULTIPLIERS:
        hashes = (hashes ^ (hashes >> 30)) * multiplier
    return hashes ^ (hashes >> 31)


def batch_texts(texts: Sequence[str]) -> Iterator[Sequence[str]]:
    """Yield batches of whole texts, sized so that their working arrays fit in the CPU cache."""
    return (
        texts[rows]
        for rows in slice_by_size([len(text) + 1 for text in texts], BATCH_CHARS)
    )


class CodePointBuffer:
    """Texts concatenated into one code point array, space-padded so no n-gram spans two texts."""

    def __init__(self, texts: Sequence[str]) -> None:
        padded = [f"{' ' * (MAX_CHAR_NGRAM - 1)}{text} " for text in texts]
        self.codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        self.offsets = lengths_to_offsets([*map(len, padded)])

    def words(self, is_word_char: np.ndarray, *stem_lengths: int) -> list[RaggedArray]:
        """Return 64-bit hashes of each text's words, then of their prefixes of each stem length."""
        word_mask = is_word_char.take(self.codes, mode="clip")
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        # Subtracting prefix sums of code * BASE**position gives any substring's polynomial hash.
        powers = np.cumprod(np.full(len(self.codes), HASH_BASE_64))
        prefix_sums = np.cumsum((self.codes + 1) * powers)
        inverse_powers = powers[-starts] * np.uint64(
            pow(int(HASH_BASE_64), -len(powers), 2**64)
        )
        start_sums = prefix_sums[starts - 1]
        offsets = np.searchsorted(starts, self.offsets)
        stops = [ends, *(np.minimum(ends, starts + length) for length in stem_lengths)]
        return [
            RaggedArray(
                mix_hashes((prefix_sums[stop - 1] - start_sums) * inverse_powers),
                offsets,
            )
            for stop in stops
        ]

    def grams(self) -> Iterator[RaggedArray]:
        """Yield 32-bit hashes of each text's character 2-, 3- and 4-grams. Use the high bits."""
        hashes = self.codes * HASH_BASE_32
        for shift in range(1, MAX_CHAR_NGRAM):
            hashes = (hashes + np.roll(self.codes, -shift)) * HASH_BASE_32
            yield RaggedArray(hashes, self.offsets)
