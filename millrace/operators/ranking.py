"""Per-group deduplication and ranking.

Each operator reduces every input partition to its candidate rows before the shuffle, so a skewed
group puts no more load on its reducer than any other group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the last row by `order_by`, with nulls sorted first.

    Null keys form one group. `count_col` names an optional output column for the group size.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*non_key_cols), F.struct(*order_by)).alias("_latest"),
        F.count("*").alias("_size"),
    )
    extra_cols = [F.col("_size").alias(count_col)] if count_col else []
    return latest_df.select(*keys, "_latest.*", *extra_cols)


def min_max_rows_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, tie_breaker: str
) -> DataFrame:
    """Return each group's minimum and maximum rows by `value_col`, labelled 'min' and 'max' in `kind`.

    In both cases, ties go to the row with the smallest `tie_breaker`.
    """
    row_struct = F.struct(*[name for name in df.columns if name not in keys])
    min_max_df = df.groupBy(*keys).agg(
        F.min_by(row_struct, F.struct(value_col, tie_breaker)).alias("min"),
        F.min_by(row_struct, F.struct(-F.col(value_col), tie_breaker)).alias("max"),
    )
    return min_max_df.unpivot(list(keys), ["min", "max"], "kind", "_row").select(
        *keys, "kind", "_row.*"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group by `order_by`, numbered from 1 in `place`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
