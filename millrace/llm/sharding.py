"""Partition a corpus into shards balanced by byte size, token count and row count.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin
Packing", 2011): each group is assigned to the shard whose remaining capacity best aligns with its
load vector. The heuristic is sequential, so it runs in two phases. The few groups heavy enough to
cause skew on their own are assigned first. The rest are hash-partitioned into buckets ("lanes"), and
one task packs each lane into its proportional share of the remaining capacity. Groups too large for
a regular lane are bucketed with groups of similar size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import text_or_empty
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import with_running_values
from millrace.scratch import materialize
from millrace.shipping import ship_package

LOAD_COLUMNS = ("size", "n_tokens", "n_rows")
LANE_GROUPS = 50_000

# Prioritize bytes when an oversized group makes it impossible to balance all three dimensions.
_LOAD_WEIGHTS = np.array([32.0, 1.0, 1.0])

# Maximum fraction of a lane's per-shard capacity for a regular group, so other groups can offset it.
_ORDINARY_SHARE = 1 / 64
_MIN_LANE_GROUPS_PER_SHARD = 256

_ASSIGNMENT_SCHEMA = "group_id binary, shard int"


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_key: Column | None = None,
    token_count: Column | None = None,
    lane_groups: int = LANE_GROUPS,
) -> DataFrame:
    """Assign each row to a shard, returning `doc_id`, `size`, `n_tokens`, `text_crc32`, `shard` and `slot`.

    Rows with the same `group_key` (default: the text) go to the same shard. `token_count` defaults to
    the word count, and `size` is the text's UTF-8 byte length plus 1 for a separator. `slot` is the
    zero-based row number within the shard, ordered by `doc_id`. Each task packs about `lane_groups`
    groups. Ties between shards are broken by group hash, so input partitioning does not affect the result.

    Null text is treated as empty, null keys form one group, and null token counts are 0. A group is
    never split, even if it is larger than a shard. Duplicate rows and rows with a null id each get a
    slot. Empty input returns an empty DataFrame. Other columns are ignored.
    """
    stats = _measure_documents(docs, group_key, token_count)
    assigned = materialize(
        lookup_join(
            stats, _assign_groups_to_shards(stats, n_shards, lane_groups), ["group_id"]
        )
    )
    numbered = with_running_values(
        assigned, ["shard"], ["doc_id", "size", "text_crc32"], sums={"slot": "n_rows"}
    )
    return numbered.selectExpr(
        "doc_id", "size", "n_tokens", "text_crc32", "shard", "slot - 1 as slot"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    group_key: Column | None = None,
    token_count: Column | None = None,
) -> None:
    """Write full rows as Parquet to the new directory `path`, partitioned by `shard=<n>`.

    Shard assignment matches `assign_shards`. Multiple tasks write each shard, and reading its files in
    name order yields rows sorted by `doc_id`.
    """
    assignments = _assign_groups_to_shards(
        _measure_documents(docs, group_key, token_count), n_shards, LANE_GROUPS
    )
    assigned = lookup_join(
        docs.select(F.struct("*").alias("document"), _group_id(group_key)),
        assignments,
        ["group_id"],
    )
    input_columns = [
        F.col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() != "shard"
    ]
    assigned.select(*input_columns, "shard").orderBy(
        "shard", "doc_id"
    ).write.partitionBy("shard").parquet(path)


def pack(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each row of `loads` using the dot-product heuristic. `capacity` has one row per shard."""
    remaining = capacity.copy()
    shard_ids = np.empty(len(loads), np.int32)
    for i, (load, weighted_load) in enumerate(zip(loads, loads * _LOAD_WEIGHTS)):
        shard_ids[i] = shard = (remaining @ weighted_load).argmax()
        remaining[shard] -= load
    return shard_ids


def _measure_documents(
    docs: DataFrame, group_key: Column | None, token_count: Column | None
) -> DataFrame:
    text = text_or_empty()
    token_count = (
        F.regexp_count(text, F.lit(r"\S+"))
        if token_count is None
        else F.zeroifnull(token_count)
    )
    return materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text).cast("bigint") + 1).alias("size"),
            token_count.cast("bigint").alias("n_tokens"),
            F.lit(1).alias("n_rows"),
            F.crc32(text).alias("text_crc32"),
            _group_id(group_key),
        )
    )


def _group_id(group_key: Column | None) -> Column:
    return F.unhex(
        F.md5(text_or_empty() if group_key is None else F.to_json(F.struct(group_key)))
    ).alias("group_id")


def _assign_groups_to_shards(
    stats: DataFrame, n_shards: int, lane_groups: int
) -> DataFrame:
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = stats.sparkSession
    ship_package(spark)
    groups = materialize(
        stats.groupBy("group_id").agg(
            *[F.sum(name).alias(name) for name in LOAD_COLUMNS]
        )
    )
    n_groups, *totals = groups.agg(
        F.count("*"), *[F.zeroifnull(F.sum(name)) for name in LOAD_COLUMNS]
    ).first()
    target_load = np.maximum(totals, 1) / n_shards
    load_ratio = F.greatest(
        *[
            F.col(name) / target
            for name, target in zip(LOAD_COLUMNS, target_load.tolist())
        ]
    )
    lane_groups = max(lane_groups, _MIN_LANE_GROUPS_PER_SHARD * n_shards)
    max_regular_ratio = _ORDINARY_SHARE * lane_groups / max(n_groups, lane_groups)
    # Load ratios sum to at most len(LOAD_COLUMNS) * n_shards, so fewer than `lane_groups` groups are heavy.
    is_heavy = load_ratio > max(
        max_regular_ratio, len(LOAD_COLUMNS) * n_shards / lane_groups
    )

    heavy_groups = (
        groups.filter(is_heavy)
        .toArrow()
        .sort_by([("size", "descending"), ("group_id", "ascending")])
    )
    heavy_loads = _to_load_matrix(heavy_groups) / target_load
    capacity = np.ones((n_shards, len(LOAD_COLUMNS)))
    heavy_shard_ids = pack(heavy_loads, capacity)
    np.subtract.at(capacity, heavy_shard_ids, heavy_loads)
    shares = np.column_stack([_water_filling_shares(column) for column in capacity.T])

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group_id")
        loads = _to_load_matrix(lane) / target_load
        # Pack large groups first, while there is capacity to offset them. Keep the rest in hash
        # order: sorting them by size would only move the imbalance to another dimension.
        sizes = loads[:, 0]
        order = np.argsort(-np.where(sizes > 2 * sizes.mean(), sizes, 0), kind="stable")
        # Add jitter smaller than one group's load so lanes do not all round in favour of the same shard.
        jitter = np.random.default_rng(list(lane["group_id"][0].as_py())).random(
            (n_shards, 1)
        )
        shard_ids = pack(
            loads[order], shares * loads.sum(axis=0) + jitter * loads.min(axis=0)
        )
        return pa.table({"group_id": lane["group_id"].take(order), "shard": shard_ids})

    size_class = F.greatest(F.ceil(F.log2(load_ratio / max_regular_ratio)), F.lit(0))
    light_df = groups.filter(~is_heavy).withColumn("size_class", size_class)
    lanes = light_df.groupBy("size_class").agg(
        F.ceil(F.count("*") / lane_groups).alias("lanes")
    )
    bucketed = lookup_join(light_df, lanes, ["size_class"]).withColumn(
        "lane", F.pmod(F.xxhash64("group_id"), "lanes")
    )
    heavy_assignments = pa.table(
        {"group_id": heavy_groups["group_id"], "shard": heavy_shard_ids}
    )
    light_assignments = bucketed.groupBy("size_class", "lane").applyInArrow(
        pack_lane, _ASSIGNMENT_SCHEMA
    )
    return light_assignments.unionByName(
        spark.createDataFrame(heavy_assignments, _ASSIGNMENT_SCHEMA)
    )


def _to_load_matrix(groups: pa.Table) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in LOAD_COLUMNS])


def _water_filling_shares(capacity: np.ndarray) -> np.ndarray:
    """Compute each shard's share of the remaining load, equalizing the least-loaded shards by water-filling."""
    sorted_capacity = np.sort(capacity)[::-1]
    slack = (
        (np.cumsum(sorted_capacity) - capacity.sum()) / np.arange(1, len(capacity) + 1)
    ).max()
    allocation = np.maximum(capacity - slack, 0)
    return (
        allocation / allocation.sum()
        if allocation.any()
        else np.full(len(capacity), 1 / len(capacity))
    )
