"""Pure DataFrame transformations for merging a batch into existing rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import null_safe_join


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def pair_by_key(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on `keys`, returning `stored` and `batch` structs that are null for a missing side."""
    return null_safe_join(
        stored.select(*keys, F.struct("*").alias("stored")),
        batch.select(*keys, F.struct("*").alias("batch")),
        keys,
        "full",
    )


def is_newer(version: Sequence[str]) -> Column:
    """Return a predicate on `pair_by_key` output: the batch row has a new key or a higher `version`."""
    old, new = (
        F.struct(*[F.col(side)[name] for name in version])
        for side in ("stored", "batch")
    )
    return F.isnotnull("batch") & (F.isnull("stored") | (new > old))


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str] = (),
    version: Sequence[str] = (),
) -> DataFrame:
    """Insert batch rows with new keys and update existing ones. Nulls overwrite stored values.

    The batch must have one row per key. Columns in `keep` retain their stored value, even if null.
    If `version` columns are given, a row is updated only when the batch version is strictly higher.
    """
    if not keep and not version:
        return null_safe_join(
            stored, batch.select(*keys), keys, "left_anti"
        ).unionByName(batch)

    old, new = F.col("stored"), F.col("batch")
    use_batch = is_newer(version) if version else new.isNotNull()
    latest_row = F.when(use_batch, new).otherwise(old)
    original_row = F.coalesce(old, new)
    return pair_by_key(stored, batch, keys).select(
        *[
            (original_row if name in keep else latest_row)[name].alias(name)
            for name in stored.columns
        ]
    )
