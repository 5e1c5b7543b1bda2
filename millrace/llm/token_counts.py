"""Count tokens per document in flat, unindexed token files.

Each file contains only fixed-width token ids, with a separator id after each document. Files are split
into blocks that tasks scan independently, so one large file is scanned as fast as many small ones.
A document's length is the distance between consecutive separators. The separator preceding a block's
first one is in an earlier block, and is found by a prefix scan over one summary row per block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.batches import map_batches
from millrace.llm.binary_files import open_file, read_exactly
from millrace.operators.ordered import with_running_values
from millrace.scratch import materialize
from millrace.sizing import get_shuffle_partitions


def count_document_tokens(
    spark: SparkSession,
    path: str,
    separator_id: int,
    id_type: str = "<u2",
    block_tokens: int = 2**22,
) -> DataFrame:
    """Return one row per document in the token files at `path` (a file, directory or glob pattern).

    The columns are `file`, `doc_no` (zero-based within the file), `start` (token offset), `n_tokens`
    (including the separator) and `terminated`. `id_type` is the ids' NumPy dtype (width and byte order).

    Consecutive separators produce an empty document of one token. Ids after a file's last separator
    form a document with `terminated` set to false. A document may span any number of blocks, but not
    multiple files. Documents are not deduplicated. Empty files and empty directories produce no rows.
    The scan fails if a file's size is not a multiple of the id width.
    """
    dtype = np.dtype(id_type)
    if (
        block_tokens < 1
        or not np.iinfo(dtype).min <= separator_id <= np.iinfo(dtype).max
    ):
        raise ValueError(
            f"block_tokens must be positive, and separator_id must fit into {id_type}"
        )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for file_path, block_start, file_tokens in zip(*batch.to_pydict().values()):
                n_tokens = min(block_tokens, file_tokens - block_start)
                with open_file(file_path) as file:
                    content = read_exactly(
                        file, block_start * dtype.itemsize, n_tokens * dtype.itemsize
                    )
                is_end = np.frombuffer(content, dtype) == separator_id
                is_unterminated = (
                    block_start + n_tokens == file_tokens and not is_end[-1]
                )
                is_end[-1] |= is_unterminated
                yield [file_path], [block_start], [
                    block_start + np.flatnonzero(is_end) + 1
                ], [is_unterminated]

    blocks = _plan_blocks(spark, path, dtype.itemsize, block_tokens)
    schema = "file string, first bigint, ends array<bigint>, is_cut_off boolean"
    stats = {"n_ends": F.size("ends"), "last_end": F.array_max("ends")}
    return _merge_block_results(
        materialize(map_batches(blocks, scan_blocks, schema).withColumns(stats)),
        block_tokens,
    )


def token_totals(documents: DataFrame) -> DataFrame:
    """Aggregate `count_document_tokens` output by `file`: document count, token count and maximum length."""
    return documents.groupBy("file").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest_document"),
    )


def _plan_blocks(
    spark: SparkSession, path: str, id_bytes: int, block_tokens: int
) -> DataFrame:
    """Return each block's `file`, `first` token offset and `file_tokens`, using only the file listing."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    size_error = F.raise_error(
        F.concat("path", F.lit(f" does not hold whole ids of {id_bytes} bytes"))
    )
    n_tokens = F.when(
        F.col("length") % id_bytes == 0, F.expr(f"length div {id_bytes}")
    ).otherwise(size_error)
    file_sizes = files.filter("length > 0").select(
        F.col("path").alias("file"), n_tokens.alias("file_tokens")
    )
    block_starts = F.explode(
        F.sequence(F.lit(0), F.col("file_tokens") - 1, F.lit(block_tokens))
    )
    blocks = file_sizes.select("file", block_starts.alias("first"), "file_tokens")
    return blocks.repartition(get_shuffle_partitions(spark), "file", "first")


def _merge_block_results(block_results: DataFrame, block_tokens: int) -> DataFrame:
    stats = block_results.select("file", "first", "n_ends", "last_end")
    cumulative = with_running_values(
        stats,
        ["file"],
        ["first"],
        {"docs_before": "n_ends"},
        {"open_since": "last_end"},
    )
    # Shift the join key by one block so each block gets the previous block's running values.
    prev_state = cumulative.selectExpr(
        "file", f"first + {block_tokens} as first", "docs_before", "open_since"
    )
    ends = F.col("ends")
    starts = F.slice(F.array_prepend(ends, F.zeroifnull("open_since")), 1, F.size(ends))
    doc_spans = F.posexplode(F.arrays_zip(starts.alias("start"), ends.alias("stop")))
    return (
        block_results.join(prev_state, ["file", "first"], "left")
        .select(
            "file",
            "docs_before",
            "is_cut_off",
            "last_end",
            doc_spans.alias("place", "span"),
        )
        .selectExpr(
            "file",
            "coalesce(docs_before, 0) + place as doc_no",
            "span.start",
            "span.stop - span.start as n_tokens",
            "not (is_cut_off and span.stop = last_end) as terminated",
        )
    )
