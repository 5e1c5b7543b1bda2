"""Store a tokenised corpus as Huffman-coded binary files, sorted by ascending `doc_id`.

All files share one canonical Huffman code built from corpus-wide token frequencies. A store is a
directory with data files in `data/` and a Parquet index of their segments in `index/`. Each task attempt
writes its own file, and the index that Spark commits references only files from successful attempts,
so a lost executor cannot expose a partially written file to readers.

All integers are little-endian. A file is a header followed by segments of complete documents:

    header    "MRHUFF01", u32 vocabulary size, u32 tokens per block, u8 code length per token id
    segment   u32 document count, u32 count of leading null ids, u32 block count, u32 CRC-32 of the rest,
              i64 id per document, u64 token count per document, u64 bit offset per block,
              the Huffman codes, most significant bit first

The bit offsets are checkpoints that allow each block to be decoded independently.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flat_byte_view,
    value_lengths,
    map_batches,
    slices_by_size,
    text_or_empty,
    with_arrow_columns,
)
from millrace.llm.binary_files import (
    attempt_file_name,
    create_file,
    open_file,
    read_exactly,
)
from millrace.llm.huffman import HuffmanCode, limited_code_lengths
from millrace.llm.tokenization import TextEncoder
from millrace.operators.ordered import offsets
from millrace.scratch import materialize, temporary_tables
from millrace.sizing import get_shuffle_partitions
from millrace.storage import Location

MAGIC = b"MRHUFF01"
_FILE_HEADER = struct.Struct("<8sII")
_SEGMENT_HEADER = struct.Struct("<IIII")
_SEGMENTS_SCHEMA = "file string, position bigint, size bigint, n_tokens bigint, min_id bigint, max_id bigint"


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    max_code_bits: int = 20,
    block_tokens: int = 512,
    segment_tokens: int = 2**20,
) -> None:
    """Encode each text without truncation, append `end_id`, and write the store to the new directory `path`.

    A null or empty text is stored as just `end_id`, and a text longer than `segment_tokens` gets an
    oversized segment. Every row is stored: null ids sort first, and duplicate ids are ordered
    deterministically by content hash. Empty input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    store_dir = Location(spark, path)
    if store_dir.exists():
        raise FileExistsError(path)
    if not 0 <= end_id < encoder.vocabulary_size:
        raise ValueError(f"end_id {end_id} is not in the vocabulary")
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    id_type = encoder.id_type

    def encode(texts: pa.Array) -> Sequence:
        return [to_binary_array(*broadcast_encoder.value.encode(texts, end_id))]

    with temporary_tables():
        texts = docs.select(F.col("doc_id").cast("bigint"), "text")
        encoded_df = materialize(
            with_arrow_columns(texts, text_or_empty(), encode, "ids binary").drop(
                "text"
            )
        )
        counts = _count_ids(encoded_df, id_type, encoder.vocabulary_size)
        code = HuffmanCode(limited_code_lengths(counts, max_code_bits))
        writer = _FileWriter(
            store_dir.uri(), code, id_type, block_tokens, segment_tokens
        )
        sort_keys = "doc_id", F.xxhash64("ids")
        sorted_df = encoded_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        segments = materialize(map_batches(sorted_df, writer.write, _SEGMENTS_SCHEMA))
        index = offsets(segments, ["file", "position"], "n_tokens").withColumnRenamed(
            "offset", "start"
        )
        index.write.parquet((store_dir / "index").path)


def read_token_store(
    spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` (corpus token offset), `n_tokens` and `ids` (packed uint32).

    If `doc_ids` is given, only that inclusive range is returned and non-overlapping segments are pruned.
    The read fails on a truncated file or a corrupt segment.
    """
    store_dir = Location(spark, path)
    store_uri = store_dir.uri()
    index = spark.read.parquet((store_dir / "index").path)
    if doc_ids:
        index = index.filter(
            (F.col("max_id") >= doc_ids[0]) & (F.col("min_id") <= doc_ids[1])
        )
    partitioned_index = index.repartitionByRange(
        get_shuffle_partitions(spark), "start"
    ).sortWithinPartitions("start")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    docs = map_batches(
        partitioned_index, lambda batches: _read_segments(store_uri, batches), schema
    )
    return docs.filter(F.col("doc_id").between(*doc_ids)) if doc_ids else docs


def _count_ids(
    encoded_df: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        histogram = np.zeros(vocabulary_size, np.int64)
        for packed_ids in (batch["ids"] for batch in batches):
            for span in slices_by_size(value_lengths(packed_ids)):
                histogram += np.bincount(
                    flat_byte_view(packed_ids[span]).view(id_type),
                    minlength=vocabulary_size,
                )
        yield np.flatnonzero(histogram), histogram[histogram > 0]

    partial_counts = map_batches(
        encoded_df.select("ids"), count_partition, "id bigint, count bigint"
    )
    counts = np.zeros(vocabulary_size, np.int64)
    for token_id, count in partial_counts.groupBy("id").sum("count").collect():
        counts[token_id] = count
    return counts


@dataclass(frozen=True)
class _FileWriter:
    folder: str
    code: HuffmanCode
    id_type: np.dtype
    block_tokens: int
    segment_tokens: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        """Write a sorted partition to a single file and yield one index row per segment."""
        if (first_batch := next(batches, None)) is None:
            return
        file_name = attempt_file_name("huff")
        with create_file(f"{self.folder}/data/{file_name}") as file:
            file.write(
                _FILE_HEADER.pack(MAGIC, len(self.code.code_lengths), self.block_tokens)
            )
            file.write(self.code.code_lengths.tobytes())
            for doc_ids, packed_ids in (
                batch.columns for batch in chain([first_batch], batches)
            ):
                sizes = value_lengths(packed_ids) // self.id_type.itemsize
                for span in slices_by_size(sizes, self.segment_tokens):
                    position = file.tell()
                    n_bytes = file.write(
                        self._segment(doc_ids[span], sizes[span], packed_ids[span])
                    )
                    id_range = pc.min_max(doc_ids[span]).as_py()
                    yield [file_name], [position], [n_bytes], [sizes[span].sum()], [
                        id_range["min"]
                    ], [id_range["max"]]

    def _segment(
        self, doc_ids: pa.Array, sizes: np.ndarray, packed_ids: pa.Array
    ) -> bytes:
        bits, checkpoints = self.code.encode(
            flat_byte_view(packed_ids).view(self.id_type), self.block_tokens
        )
        metadata = (doc_ids.fill_null(0).to_numpy(), sizes, checkpoints)
        body = b"".join([*[array.astype("<i8").tobytes() for array in metadata], bits])
        return (
            _SEGMENT_HEADER.pack(
                len(sizes), doc_ids.null_count, len(checkpoints), zlib.crc32(body)
            )
            + body
        )


def _read_segments(
    store_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    segments = chain.from_iterable(batch.to_pylist() for batch in batches)
    for file_name, file_segments in groupby(
        segments, key=lambda segment: segment["file"]
    ):
        with open_file(f"{store_uri}/data/{file_name}") as file:
            magic, vocabulary_size, block_tokens = _FILE_HEADER.unpack(
                read_exactly(file, 0, _FILE_HEADER.size)
            )
            if magic != MAGIC:
                raise ValueError(f"{file_name} is not a token file")
            code = HuffmanCode(
                np.frombuffer(
                    read_exactly(file, _FILE_HEADER.size, vocabulary_size), np.uint8
                )
            )
            for segment in file_segments:
                content = read_exactly(file, segment["position"], segment["size"])
                yield _decode_segment(content, segment["start"], code, block_tokens)


def _decode_segment(
    content: bytes, start: int, code: HuffmanCode, block_tokens: int
) -> Sequence:
    n_docs, n_null_ids, n_blocks, checksum = _SEGMENT_HEADER.unpack_from(content)
    body = content[_SEGMENT_HEADER.size :]
    if zlib.crc32(body) != checksum:
        raise ValueError(f"the segment that starts at token {start} is damaged")
    metadata = np.frombuffer(body, "<i8", 2 * n_docs + n_blocks)
    doc_ids, sizes, checkpoints = np.split(metadata, [n_docs, 2 * n_docs])
    doc_offsets = sizes_to_offsets(sizes)
    ids = code.decode(
        body[metadata.nbytes :], checkpoints, block_tokens, int(doc_offsets[-1])
    )
    masked_doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)
    return (
        masked_doc_ids,
        start + doc_offsets[:-1],
        sizes,
        to_binary_array(ids.astype("<u4", copy=False), doc_offsets),
    )
