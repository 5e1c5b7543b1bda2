"""Null-safe equi-joins with support for heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.scratch import materialize
from millrace.sizing import BROADCAST_BYTES, estimate_size_bytes, get_shuffle_partitions


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Each key column appears once in the result."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` to the materialized `keys_df` on all of the latter's columns.

    A range filter on the first key is pushed down, so the scan skips most of a table sorted by that key.
    """
    first_key = F.col(keys_df.columns[0])
    data_type = keys_df.schema[0].dataType
    min_key, max_key, has_null = keys_df.agg(
        F.min(first_key).cast("string"),
        F.max(first_key).cast("string"),
        F.bool_or(first_key.isNull()),
    ).first()
    in_range = first_key.between(
        F.lit(min_key).cast(data_type), F.lit(max_key).cast(data_type)
    )
    candidates = df.filter(in_range | first_key.isNull() if has_null else in_range)
    return null_safe_join(candidates, keys_df, keys_df.columns, "left_semi")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join on unskewed keys and add a broadcast hint if it is small enough."""
    df = materialize(df)
    return F.broadcast(df) if _is_broadcastable(df) else df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table with few rows per key to `df`, whose keys may be heavily skewed.

    The lookup table is materialized, then broadcast if it is small enough. Otherwise `df` is salted
    with a row hash, and each lookup row is replicated only to the salts that occur for its key.
    """
    spark = df.sparkSession
    lookup_df = materialize(lookup_df)
    if _is_broadcastable(lookup_df):
        return null_safe_join(df, F.broadcast(lookup_df), keys, how)
    salted_keys = [*keys, "_salt"]
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64("*"), 4 * get_shuffle_partitions(spark))
    )
    replicated_lookup = null_safe_join(
        salted.select(*salted_keys).distinct(), lookup_df, keys
    )
    return null_safe_join(salted, replicated_lookup, salted_keys, how).drop("_salt")


def _is_broadcastable(materialized_df: DataFrame) -> bool:
    return estimate_size_bytes(materialized_df) <= BROADCAST_BYTES.of(
        materialized_df.sparkSession
    )
