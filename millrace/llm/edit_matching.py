"""Approximate matching of items in text by word-level edit distance.

An item that allows k edits is split into k + 1 segments. By the pigeonhole principle, every occurrence
contains at least one segment unchanged. Only the spans around these exact hits are verified, using
Myers' bit-parallel edit distance ("A Fast Bit-Vector Algorithm for Approximate String Matching Based
on Dynamic Programming", 1999).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from millrace.llm.words import Words, normalize_code_points, split_words, window_hashes

# The high bits of a window's hash index a prefilter table that rejects nearly all windows in one pass.
_PREFILTER_BITS = 22


class Match(NamedTuple):
    """An item's closest match in a text and its exclusive end offset in words. Ties go to the earliest match.

    For an item that is split into passages, `item_words` is the passage length.
    """

    item_id: int | None
    distance: int
    item_words: int
    end_word: int


class _Pattern(NamedTuple):
    """A search pattern: either a whole item or one of its passages."""

    item_no: int
    item_id: int | None
    words: np.ndarray
    budget: int


class ItemIndex:
    """An inverted index of item segments, keyed by hash.

    Items shorter than `min_words` are skipped. Items longer than `passage_words` are split into
    passages of that length with 50% overlap.
    """

    def __init__(
        self,
        item_ids: Sequence[int | None],
        texts: pa.Array,
        error_rate: Fraction,
        min_words: int,
        passage_words: int | None = None,
    ):
        words = normalize_and_split_words(texts)
        self._patterns = [
            _Pattern(item_no, item_id, passage, int(error_rate * len(passage)))
            for item_no, (item_id, hashes) in enumerate(
                zip(item_ids, words.per_text(words.hashes()))
            )
            if len(hashes) >= max(min_words, 1)
            for passage in _split_passages(hashes, passage_words or len(hashes))
        ]
        self._pieces: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._widths: set[int] = set()
        self._sieve = np.zeros(2**_PREFILTER_BITS, bool)
        for pattern_idx, (_, _, pattern, max_edits) in enumerate(self._patterns):
            bounds = [
                len(pattern) * segment_idx // (max_edits + 1)
                for segment_idx in range(max_edits + 2)
            ]
            for start, stop in pairwise(bounds):
                key = int(window_hashes(pattern[start:stop], stop - start)[0])
                self._pieces[key].append((pattern_idx, start))
                self._widths.add(stop - start)
                self._sieve[key >> (64 - _PREFILTER_BITS)] = True

    def search(self, texts: pa.Array) -> list[list[Match]]:
        """Return, for each text, the closest match of every item found within its maximum edit distance."""
        words = normalize_and_split_words(texts)
        hashes = words.hashes()
        hashes_by_text = words.per_text(hashes)
        best_matches: list[dict[int, Match]] = [{} for _ in hashes_by_text]
        for (text_idx, pattern_idx), starts in self._hits(hashes, words.bounds).items():
            item_no, item_id, pattern, max_edits = self._patterns[pattern_idx]
            spans = _merged(
                (start - max_edits, start + len(pattern) + max_edits)
                for start in sorted(starts)
            )
            distance, end = min(
                _find_closest_in_range(pattern, hashes_by_text[text_idx], *span)
                for span in spans
            )
            if distance <= max_edits:
                match = Match(item_id, distance, len(pattern), end)
                best_matches[text_idx][item_no] = min(
                    match, best_matches[text_idx].get(item_no, match)
                )
        return [list(matches.values()) for matches in best_matches]

    def _hits(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Return candidate start offsets by (text, pattern), assuming no edits before the matched segment."""
        hits = defaultdict(set)
        for width in self._widths:
            windows = window_hashes(hashes, width)
            positions = np.flatnonzero(
                self._sieve.take((windows >> (64 - _PREFILTER_BITS)).view(np.int64))
            )
            text_indices = np.searchsorted(bounds, positions, "right") - 1
            offsets = positions - bounds[text_indices]
            for key, text_idx, offset in zip(
                windows[positions].tolist(), text_indices.tolist(), offsets.tolist()
            ):
                for pattern_idx, segment_offset in self._pieces.get(key, ()):
                    hits[text_idx, pattern_idx].add(offset - segment_offset)
        return hits


def normalize_and_split_words(texts: pa.Array) -> Words:
    """Split into lower-cased runs of letters, marks and digits, so whitespace and punctuation are not edits."""
    normalized = [
        normalize_code_points(text, "LMN").tobytes().decode("utf-32-le")
        for text in texts.to_pylist()
    ]
    return split_words(pa.array(normalized, pa.large_string()))


def find_closest_substring(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance from `pattern` to a substring of `text`, and its earliest end offset.

    Each column of the distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = (full_mask + 1) >> 1
    v_pos, v_neg = full_mask, 0
    distance = len(pattern)
    best_match = distance, 0
    for end, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & last_row_mask) - bool(h_neg & last_row_mask)
        best_match = min(best_match, (distance, end))
        h_pos, h_neg = h_pos << 1, h_neg << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
    return best_match


def _split_passages(words: np.ndarray, size: int) -> list[np.ndarray]:
    last_start = max(len(words) - size, 0)
    return [
        words[start : start + size]
        for start in (*range(0, last_start, max(size // 2, 1)), last_start)
    ]


def _find_closest_in_range(
    pattern: np.ndarray, words: np.ndarray, start: int, stop: int
) -> tuple[int, int]:
    distance, end = find_closest_substring(
        pattern.tolist(), words[max(start, 0) : stop].tolist()
    )
    return distance, max(start, 0) + end


def _merged(spans: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Merge overlapping spans. The input spans must have equal length and be sorted in ascending order."""
    (start, stop), *remaining = spans
    for next_start, next_stop in remaining:
        if next_start > stop:
            yield start, stop
            start = next_start
        stop = next_stop
    yield start, stop
