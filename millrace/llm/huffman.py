"""Length-limited canonical Huffman coding for arrays of token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from millrace.llm.batches import sizes_to_offsets

# A code starting at any bit offset within a byte must fit into a 32-bit window.
MAX_CODE_BITS = 25


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge (Larmore and Hirschberg, 1990).

    Unused ids get length 0. If only one id is used, it gets length 1. When counts are tied, the higher id
    never gets the longer code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot have codes of {max_bits} bits (at most {MAX_CODE_BITS})"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)

    weights, is_leaf_by_level = leaves[:0], []
    for _ in range(max_bits):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, packages])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        is_leaf_by_level.append(order < len(leaves))

    code_lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(is_leaf_by_level):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        code_lengths[used_ids[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return code_lengths


class HuffmanCode:
    """A canonical Huffman code. Codes are assigned in (length, id) order, so the lengths fully define them."""

    def __init__(self, code_lengths: np.ndarray):
        self.code_lengths = code_lengths
        self._width = int(code_lengths.max(initial=1))
        used_ids = np.flatnonzero(code_lengths)
        self._ordered = used_ids[np.argsort(code_lengths[used_ids], kind="stable")]
        self._table_spans = 1 << (
            self._width - code_lengths[self._ordered].astype(np.int64)
        )

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit integer."""
        codes = np.zeros(len(self.code_lengths), np.uint64)
        codes[self._ordered] = sizes_to_offsets(self._table_spans)[:-1].astype(
            np.uint64
        ) << (64 - self._width)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """The decoding table, which maps each `_width`-bit value to the id whose code is its prefix."""
        return np.repeat(self._ordered.astype(np.uint32), self._table_spans)

    def encode(self, ids: np.ndarray, block_tokens: int) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty array of ids. Return the MSB-first bitstream and the bit offset of each block."""
        bit_lengths = self.code_lengths.take(ids)
        if not bit_lengths.all():
            raise ValueError("an id has no code")
        bounds = sizes_to_offsets(bit_lengths).view(np.uint64)
        offsets = bounds[:-1]
        # Codes are shorter than 32 bits, so a code starts in every word and spans at most two words.
        first_code_indices = np.searchsorted(
            offsets, np.arange(0, int(offsets[-1]) + 1, 32, dtype=np.uint64)
        )
        packed_codes = np.bitwise_or.reduceat(
            self._codes.take(ids) >> (offsets & 31), first_code_indices
        )
        words = np.append(packed_codes >> 32, np.uint64(0))
        words[1:] |= packed_codes & 0xFFFFFFFF
        return (
            words.astype(">u4").tobytes()[: (int(bounds[-1]) + 7) // 8],
            offsets[::block_tokens],
        )

    def decode(
        self, bits: bytes, block_offsets: np.ndarray, block_tokens: int, count: int
    ) -> np.ndarray:
        """Decode the first `count` ids from the blocks at the given bit offsets, vectorised across blocks."""
        steps = min(block_tokens, count)
        # A partial last block reads into the zero padding, which is a valid code. The extra ids are discarded.
        padded = bits + bytes(4 * steps + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        positions = block_offsets.astype(np.int64)
        ids = np.empty((steps, len(block_offsets)), np.uint32)
        base_shift = 32 - self._width
        mask = 2**self._width - 1
        for step in range(steps):
            ids[step] = self._table.take(
                windows.take(positions >> 3) >> (base_shift - (positions & 7)) & mask
            )
            positions += self.code_lengths.take(ids[step])
        return ids.T.ravel()[:count]
