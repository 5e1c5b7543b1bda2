"""Vectorized word and character tokenization for batches of texts."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.batches import sizes_to_offsets

# 2^64 divided by the golden ratio: an odd multiplier with well-distributed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words for a batch: text i has `vocabulary[codes[bounds[i] : bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each word occurrence."""
        return string_hashes(self.vocabulary)[self.codes]

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split a flat array of per-word values into one array per text."""
        return [values[start:stop] for start, stop in pairwise(self.bounds.tolist())]


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace. `texts` must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return Words(
        encoded.dictionary,
        codes[is_word],
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across tasks."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def window_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram of `ngram_size` consecutive words."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return ngram_hashes


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than `np.unique` on hashes."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def normalize_code_points(text: str, kept: str) -> np.ndarray:
    """Return lowercased code points, replacing those outside the `kept` major categories with spaces."""
    return _build_normalization_table(kept).take(code_points(text))


@cache
def unicode_categories() -> np.ndarray:
    """Return the two-letter Unicode general category of every code point, as bytes."""
    all_code_points = range(sys.maxunicode + 1)
    return np.fromiter(
        map(unicodedata.category, map(chr, all_code_points)), "S2", len(all_code_points)
    )


@cache
def _build_normalization_table(kept: str) -> np.ndarray:
    categories = unicode_categories()
    keep_mask = np.isin(categories.astype("S1"), [major.encode() for major in kept])
    table = np.where(keep_mask, np.arange(len(categories)), ord(" ")).astype("<u4")
    uppercase = np.flatnonzero(keep_mask & np.isin(categories, [b"Lu", b"Lt"]))
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table
