"""A cache from text chunks to token ids, so that each distinct chunk is encoded once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dewline.llm.ragged import RaggedArray, slice_by_size

MAX_TABLE_BYTES = 32 * 2**20
BYTES_PER_CALL = 2**16


def id_type(vocab_size: int) -> type:
    """Return the smaller of uint16 and uint32 that fits every token id."""
    return np.uint16 if vocab_size <= 2**16 else np.uint32


def cut(texts: RaggedArray, split_mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split UTF-8 texts before each flagged byte; return the chunks and per-text chunk offsets."""
    is_boundary = np.append(split_mask, True)
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return RaggedArray(texts.values, offsets).as_bytes(pa.string()), np.searchsorted(
        offsets, texts.offsets
    )


class ChunkCache:
    """Cache of ``encode_fn`` results. It is cleared when full, which only affects performance."""

    def __init__(
        self, encode_fn: Callable[[pa.Array], RaggedArray], dtype: type
    ) -> None:
        self._segment, self._dtype = encode_fn, dtype
        self._clear()

    def ids_of(self, chunks: pa.Array) -> RaggedArray:
        """Return the token ids of each chunk, encoding only cache misses."""
        if self._chunks.nbytes > MAX_TABLE_BYTES:
            self._clear()
        num_cached = len(self._chunks)
        dict_array = pc.dictionary_encode(pa.concat_arrays([self._chunks, chunks]))
        self._chunks = dict_array.dictionary
        misses = self._chunks[num_cached:]
        slices = slice_by_size(pc.binary_length(misses).to_numpy(), BYTES_PER_CALL)
        self._ids = RaggedArray.stack(
            [self._ids, *(self._segment(misses[s]) for s in slices)]
        )
        return self._ids.take(dict_array.indices.to_numpy()[num_cached:])

    def _clear(self) -> None:
        self._chunks, self._ids = pa.array([], pa.string()), RaggedArray.of_lists(
            [], self._dtype
        )
