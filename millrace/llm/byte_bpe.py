"""Byte-level BPE tokenization with a finite-state transducer encoder and a streaming decoder."""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    sizes_to_offsets,
    flat_byte_view,
    value_lengths,
    text_or_empty,
    with_arrow_columns,
)
from millrace.llm.bpe_transducer import BpeTransducer
from millrace.llm.tokenization import TextEncoder
from millrace.llm.utf8_stream import Utf8Stream

# GPT-2's pre-tokenization pattern, which the rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOKENS_PER_CHUNK = 4_096


class ByteBpe(TextEncoder):
    """Byte-level BPE tokenizer in which a token's rank is both its ID and its merge priority.

    Each pattern match is encoded independently. As in `tiktoken`, a match that is already in the
    vocabulary becomes a single token. There are no special tokens.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        super().__init__(max(ranks.values()) + 1, by_word=pattern == SPLIT_PATTERN)
        self.ranks = dict(ranks)
        self._pattern = regex.compile(pattern)

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a `.tiktoken` file with one Base64-encoded token and its rank per line."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Incrementally decode chunks of token IDs; out-of-vocabulary IDs decode to U+FFFD."""
        stream = Utf8Stream()
        for chunk in chunks:
            ids = np.asarray(chunk, np.int64)
            indices = np.where(
                (0 <= ids) & (ids < self.vocabulary_size), ids, self.vocabulary_size
            )
            yield stream.feed(flat_byte_view(self._tokens.take(indices)).tobytes())
        yield stream.finish()

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode a flat array of token IDs into one string per pair of adjacent offsets."""
        texts = []
        for start, stop in pairwise(offsets.tolist()):
            chunk_offsets = [*range(start, stop, _TOKENS_PER_CHUNK), stop]
            texts.append(
                "".join(
                    self.decode_stream(ids[a:b] for a, b in pairwise(chunk_offsets))
                )
            )
        return texts

    @cached_property
    def _transducer(self) -> BpeTransducer:
        return BpeTransducer(self.ranks)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (self.vocabulary_size + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return pa.array(tokens, pa.large_binary())

    def _encode_chunks(self, chunks: Sequence[str]) -> Iterator[list[int]]:
        for chunk in chunks:
            ids = []
            for match in self._pattern.finditer(chunk):
                piece = match[0].encode()
                ids += (
                    [self.ranks[piece]]
                    if piece in self.ranks
                    else self._transducer.encode(piece)
                )
            yield ids


def encode_texts(
    docs: DataFrame, vocabulary: ByteBpe, round_trip: bool = False
) -> DataFrame:
    """Add an untruncated `token_ids` column and, if `round_trip` is set, a `decoded` text column.

    Decoding runs in the same pass. Null or empty text produces no IDs and decodes to an empty string.
    Runtime is linear in text length, even for a single long word. Duplicate rows and nulls in other
    columns are preserved, and empty input returns an empty DataFrame.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> Sequence:
        ids, offsets = broadcast_vocab.value.encode(texts)
        id_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids.astype(np.int32)
        )
        return (
            [id_lists, broadcast_vocab.value.decode(ids, offsets)]
            if round_trip
            else [id_lists]
        )

    schema = (
        "token_ids array<int>, decoded string" if round_trip else "token_ids array<int>"
    )
    return with_arrow_columns(docs, text_or_empty(), encode, schema)


def decode_ids(df: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Decode each row's `token_ids` into a `decoded` text column.

    A null or empty list decodes to an empty string. Null or unknown IDs and invalid UTF-8 bytes
    decode to U+FFFD.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(id_lists: pa.Array) -> Sequence:
        return [
            broadcast_vocab.value.decode(
                id_lists.flatten().fill_null(-1).to_numpy(),
                sizes_to_offsets(value_lengths(id_lists)),
            )
        ]

    return with_arrow_columns(df, F.col("token_ids"), decode, "decoded string")
