"""Tokenise batches of text, encoding each distinct word only once.

A tokenizer pre-tokenizes text with a split pattern, and tokens never cross those boundaries. Texts are
therefore split wherever the pattern is guaranteed to split, the deduplicated chunks are encoded or read
from a cache, and their ids are reassembled in document order. On prose this avoids about 90% of encodings.
"""

from __future__ import annotations

import os
import string
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from millrace.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flat_byte_view,
    value_lengths,
)
from millrace.llm.words import string_hashes

# When a worker's cached chunks and ids exceed this size, entries with no hit since the last eviction are evicted.
CACHE_BYTES = 48 * 2**20

_CHUNKS_PER_CALL = 4_096


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_SPACE = _byte_mask(string.whitespace.encode())
_IS_LETTER = _byte_mask(string.ascii_letters.encode())
_IS_PUNCTUATION = _byte_mask(string.punctuation.encode())
# In UTF-8, all non-ASCII whitespace starts with one of these four lead bytes.
_MAY_BE_SPACE = _IS_SPACE | _byte_mask(b"\xc2\xe1\xe2\xe3")


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory` (default: the `TOKENIZER_DIR` environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class TextEncoder(ABC):
    """Encodes full texts using a chunk cache. Broadcast the encoder so that workers reuse the cache.

    With `by_word`, texts are split before the last whitespace character preceding a word, after that
    character too unless it is a space, and between an ASCII letter and ASCII punctuation. This is exact
    for the GPT-2 and CLIP split patterns. Disable it for tokenizers that can merge across these boundaries.
    """

    def __init__(self, vocabulary_size: int, by_word: bool):
        self.vocabulary_size = vocabulary_size
        self.id_type = np.dtype(np.uint16 if vocabulary_size <= 2**16 else np.uint32)
        self._by_word = by_word
        self._cache = _ChunkCache()

    @abstractmethod
    def _encode_chunks(self, chunks: Sequence[str]) -> Iterable[Sequence[int]]:
        """Encode each chunk independently into token ids."""

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending `end_id` to each text if given."""
        content = flat_byte_view(texts)
        text_offsets = sizes_to_offsets(value_lengths(texts))
        is_boundary = (
            _word_boundary_mask(content)
            if self._by_word
            else np.zeros(len(content) + 1, bool)
        )
        is_boundary[text_offsets] = True
        splits = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(content)
        )
        dict_encoded = chunks.dictionary_encode()
        packed = self._cache.look_up(dict_encoded.dictionary, self._packed_ids).take(
            dict_encoded.indices
        )
        ids = flat_byte_view(packed).view(self.id_type)
        offsets = (
            sizes_to_offsets(value_lengths(packed))[
                np.searchsorted(splits, text_offsets)
            ]
            // self.id_type.itemsize
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        encoded = list(
            self._encode_chunks(chunks.to_numpy(zero_copy_only=False).tolist())
        )
        ids = np.fromiter(chain.from_iterable(encoded), self.id_type)
        return to_binary_array(ids, sizes_to_offsets(list(map(len, encoded))))


class LibraryEncoder(TextEncoder):
    """Encoder backed by a Hugging Face `tokenizers` file. Special token strings are encoded as plain text."""

    def __init__(self, path: str | Path, by_word: bool = True):
        self._definition = Path(path).read_text(encoding="utf-8")
        super().__init__(
            max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1, by_word
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid CPU oversubscription: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_chunks(self, chunks: Sequence[str]) -> Iterator[Sequence[int]]:
        for batch in batched(chunks, _CHUNKS_PER_CALL):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield encoding.ids


class _ChunkCache:
    """Caches token ids per chunk in flat arrays sorted by hash, using a quarter of the memory of a dict."""

    def __init__(self) -> None:
        # The empty chunk is a sentinel pinned at index 0, so every hash has an entry at or before it.
        self._hashes = np.zeros(1, np.uint64)
        self._met_again = np.ones(1, bool)
        self._chunks = pa.array([""], pa.large_string())
        self._ids = pa.array([b""], pa.large_binary())

    def look_up(
        self, chunks: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids for distinct `chunks`, calling `encode` on cache misses."""
        hashes = string_hashes(chunks)
        indices = np.searchsorted(self._hashes, hashes, "right") - 1
        is_miss = pc.not_equal(self._chunks.take(indices), chunks).to_numpy(
            zero_copy_only=False
        )
        self._met_again[indices[~is_miss]] = True
        new_chunks = chunks.filter(is_miss)
        new_ids = encode(new_chunks)
        ids = pc.replace_with_mask(self._ids.take(indices), is_miss, new_ids)
        self._add(hashes[is_miss], new_chunks, new_ids)
        return ids

    def _add(self, hashes: np.ndarray, chunks: pa.Array, ids: pa.Array) -> None:
        was_hit = np.append(self._met_again, np.zeros(len(hashes), bool))
        hashes = np.append(self._hashes, hashes)
        order = np.argsort(hashes, kind="stable")
        if self._chunks.nbytes + self._ids.nbytes > CACHE_BYTES:
            order = order[was_hit[order]]
            was_hit[1:] = False
        self._hashes, self._met_again = hashes[order], was_hit[order]
        self._chunks = pa.concat_arrays([self._chunks, chunks]).take(order)
        self._ids = pa.concat_arrays([self._ids, ids]).take(order)


def _word_boundary_mask(content: np.ndarray) -> np.ndarray:
    """Return a boolean mask of chunk starts over byte offsets 0 to `len(content)`, inclusive."""
    is_boundary = np.zeros(len(content) + 1, bool)
    left, right = content[:-1], content[1:]
    precedes_word = _IS_SPACE.take(left) & ~_MAY_BE_SPACE.take(right)
    is_boundary[1:-1] = precedes_word & (left != ord(" ")) | _IS_LETTER.take(
        left
    ) & _IS_PUNCTUATION.take(right)
    is_boundary[:-2] |= precedes_word
    return is_boundary
