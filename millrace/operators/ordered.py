"""Skew-resistant ordered window calculations.

A standard window shuffles every row of a key, or of the table, into one partition. These operators
split rows into blocks at boundaries sampled from the sort order, like a range partitioner. The
window runs within each block, and a few summary rows per block carry state across boundaries.
Sampling only affects how work is distributed; results are exact for any boundaries.

The input is scanned up to three times, so pass a stored or materialized table. `order_by` sorts
ascending with nulls first, and must uniquely identify each row within a key.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millrace.operators.joins import broadcast_if_small, null_safe_join
from millrace.operators.projection import with_columns_evaluated_once
from millrace.sizing import ROWS_PER_BLOCK, estimate_size_bytes, get_shuffle_partitions

# Blocks are hash-partitioned, so the load is balanced only with many more blocks than tasks.
BLOCKS_PER_TASK = 16
SAMPLES_PER_BLOCK = 4

# Limits the number of boundaries embedded in the query plan and the number of summary rows.
MAX_BLOCKS = 32_768

_BLOCK = "_block"
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


class _Blocks(NamedTuple):
    rows: DataFrame
    spans_cut: Column | None


def with_running_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, str] | None = None,
    latest: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window aggregates per key. Each mapping is from output column to input column.

    `sums` are cumulative sums and `latest` forward-fills the last non-null value, both including
    the current row. `totals` are sums over all rows of the key.
    """
    sums, latest, totals = sums or {}, latest or {}, totals or {}

    def build_window_columns(
        partition_cols: Sequence[str], sort_cols: Sequence[str], frame_end: int
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        running_frame = window.rowsBetween(_FIRST, frame_end)
        full_frame = window.rowsBetween(_FIRST, _LAST)
        return {
            **{name: F.zeroifnull(F.sum(name).over(running_frame)) for name in sums},
            **{
                name: F.last(name, ignorenulls=True).over(running_frame)
                for name in latest
            },
            **{name: F.sum(name).over(full_frame) for name in totals},
        }

    input_cols = {
        name: F.col(source) for name, source in {**sums, **latest, **totals}.items()
    }
    blocks = _split_into_blocks(df.withColumns(input_cols), keys, order_by)
    windowed_df = blocks.rows.withColumns(
        build_window_columns([_BLOCK, *keys], order_by, frame_end=0)
    )
    if blocks.spans_cut is None:
        return windowed_df.drop(_BLOCK)

    # Apply the same window to the block summaries to get each block's carry-over values.
    sort_key = F.struct(*order_by)
    summary_df = (
        blocks.rows.filter(blocks.spans_cut)
        .groupBy(_BLOCK, *keys)
        .agg(
            *[F.sum(name).alias(name) for name in (*sums, *totals)],
            *[
                F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
                for name in latest
            ],
        )
    )
    carry_cols = [
        value.alias(name)
        for name, value in build_window_columns(keys, [_BLOCK], frame_end=-1).items()
    ]
    carry_df = summary_df.select(_BLOCK, *keys, F.struct(*carry_cols).alias("_carry"))
    carry = F.col("_carry")
    return (
        null_safe_join(
            windowed_df, _broadcast_carries_if_small(carry_df), [_BLOCK, *keys], "left"
        )
        .withColumns(
            {
                **{name: F.col(name) + F.zeroifnull(carry[name]) for name in sums},
                **{name: F.coalesce(name, carry[name]) for name in latest},
                **{name: F.coalesce(carry[name], name) for name in totals},
            }
        )
        .drop(_BLOCK, "_carry")
    )


def offsets(groups_df: DataFrame, order_by: Sequence[str], size_col: str) -> DataFrame:
    """Add `offset`, the sum of `size_col` over all preceding rows.

    Adding a group's offset to a position within that group gives a gapless global sequence number.
    """
    cumulative_df = with_running_values(
        groups_df, [], order_by, sums={"offset": size_col}
    )
    return cumulative_df.withColumn("offset", F.col("offset") - F.col(size_col))


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Number runs of consecutive rows with equal `value_cols` (gaps and islands), from 1 per key."""
    value = F.struct(*value_cols)
    blocks = _split_into_blocks(df, keys, order_by)
    block_window = Window.partitionBy(_BLOCK, *keys).orderBy(*order_by)
    starts_run = (~value.eqNullSafe(F.lag(value).over(block_window))).cast("int")
    numbered_df = blocks.rows.withColumn(output_col, starts_run).withColumn(
        output_col, F.sum(output_col).over(block_window.rowsBetween(_FIRST, 0))
    )
    if blocks.spans_cut is None:
        return numbered_df.drop(_BLOCK)

    # Offset each block by the run count of earlier blocks, minus one per boundary that splits a run.
    key_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    continues_run = (
        F.col("_opening").eqNullSafe(F.lag("_closing").over(key_window)).cast("int")
    )
    cumulative_runs = F.sum(F.col("_runs") - F.col("_continues")).over(
        key_window.rowsBetween(_FIRST, 0)
    )
    carry_df = (
        numbered_df.filter(blocks.spans_cut)
        .groupBy(_BLOCK, *keys)
        .agg(
            F.max(output_col).alias("_runs"),
            F.min_by(value, output_col).alias("_opening"),
            F.max_by(value, output_col).alias("_closing"),
        )
        .withColumn("_continues", continues_run)
        .select(_BLOCK, *keys, (cumulative_runs - F.col("_runs")).alias("_carry"))
    )
    return (
        null_safe_join(
            numbered_df, _broadcast_carries_if_small(carry_df), [_BLOCK, *keys], "left"
        )
        .withColumn(output_col, F.col(output_col) + F.zeroifnull("_carry"))
        .drop(_BLOCK, "_carry")
    )


def with_lead(
    df: DataFrame, keys: Sequence[str], sequence_col: str, **columns: str
) -> DataFrame:
    """Add columns from the key's row at `sequence_col` + 1, or null if there is none.

    Implements `lead` as a one-to-one self-join to avoid key skew.
    """
    lead_df = df.select(
        *keys,
        (F.col(sequence_col) - 1).alias(sequence_col),
        *[F.col(source).alias(name) for name, source in columns.items()],
    )
    return null_safe_join(df, lead_df, [*keys, sequence_col], "left")


def _broadcast_carries_if_small(carry_df: DataFrame) -> DataFrame:
    """Broadcast the carry-over rows, checking their size first if they hold variable-length values.

    The block boundaries limit the number of rows and keys, but not the size of strings or collections.
    """
    is_variable_length = re.search(
        "string|binary|variant|array<|map<", dict(carry_df.dtypes)["_carry"]
    )
    return broadcast_if_small(carry_df) if is_variable_length else F.broadcast(carry_df)


def _split_into_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> _Blocks:
    """Assign each row a block ID and build a predicate for keys that may span a block boundary."""
    sort_key = F.struct(*keys, *order_by)
    key_hash = F.xxhash64(F.lit(0), *keys)
    sort_keys_df = df.select(sort_key.alias("position"), key_hash.alias("key_hash"))
    boundaries = _sample_block_boundaries(sort_keys_df, _count_if_large(df))

    # Binary search for the number of boundaries at or before the row. Each step resolves one bit,
    # so the search compiles to plain comparisons.
    array_type = ArrayType(sort_keys_df.schema["position"].dataType)
    labelled_df = df.withColumns({"_position": sort_key, _BLOCK: F.lit(0)})
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots = ",".join(
            boundary.position for boundary in boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        )
        pivot = F.get(
            F.from_json(
                F.lit(f"[{pivots}]"), array_type, _MICROSECOND_TIMESTAMP_OPTIONS
            ),
            _BLOCK,
        )
        next_bit = F.when(pivot <= F.col("_position"), 1).otherwise(0)
        labelled_df = labelled_df.withColumn(_BLOCK, F.shiftleft(_BLOCK, 1) + next_bit)
    # Prevent the optimizer from inlining the whole search into filters and joins.
    labelled_df = with_columns_evaluated_once(
        labelled_df.drop("_position"), **{_BLOCK: F.col(_BLOCK)}
    )

    boundary_hashes = {boundary.key_hash for boundary in boundaries}
    return _Blocks(
        labelled_df, key_hash.isin(*boundary_hashes) if boundary_hashes else None
    )


def _count_if_large(df: DataFrame) -> int | None:
    """Return the row count, or None if all rows fit in one block."""
    limit = ROWS_PER_BLOCK.of(df.sparkSession)
    # Distinct rows take more than a byte each, so the count can be skipped for a tiny table.
    if estimate_size_bytes(df) > limit and (row_count := df.count()) > limit:
        return row_count
    return None


def _sample_block_boundaries(
    sort_keys_df: DataFrame, row_count: int | None
) -> list[Row]:
    """Return evenly spaced sort keys as JSON, from a sample whose size does not grow with the data."""
    if row_count is None:
        return []
    num_blocks = min(
        BLOCKS_PER_TASK * get_shuffle_partitions(sort_keys_df.sparkSession), MAX_BLOCKS
    )
    sample_df = (
        sort_keys_df.sample(
            min(SAMPLES_PER_BLOCK * num_blocks / row_count, 1.0), seed=1
        )
        .repartition(1)
        .sortWithinPartitions("position")
        .select(
            F.to_json("position", _MICROSECOND_TIMESTAMP_OPTIONS).alias("position"),
            "key_hash",
        )
    )
    return sample_df.collect()[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK]
