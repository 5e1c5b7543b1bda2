"""Temporal joins and interval aggregations.

Both sides are unioned into one timeline per key and scanned in order. This costs a sort regardless
of rows per key or interval length, whereas a non-equi join would compare every pair of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.merge import union_all
from millrace.operators.ordered import with_running_values
from millrace.scratch import materialize


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time: str,
    tie_breaker: str,
    output_col: str,
) -> DataFrame:
    """Add the key's latest `history_df` row at or before each row's time as the struct `output_col`.

    Among history rows with equal times, the largest `tie_breaker` wins. Times must not be null.
    """
    versions_df = history_df.select(
        *keys,
        time,
        F.lit(False).alias("_asks"),
        F.col(tie_breaker).alias("_tie"),
        F.struct(
            *[column for column in history_df.columns if column not in keys]
        ).alias("_entry"),
    )
    timeline_df = materialize(
        union_all([df.withColumn("_asks", F.lit(True)), versions_df]).withColumn(
            "_serial", F.monotonically_increasing_id()
        )
    )
    filled_df = with_running_values(
        timeline_df,
        keys,
        [time, "_asks", "_tie", "_serial"],
        latest={output_col: "_entry"},
    )
    return filled_df.filter("_asks").select(*df.columns, output_col)


def sum_within_intervals(
    intervals_df: DataFrame,
    points_df: DataFrame,
    keys: Sequence[str],
    interval_id: str,
    bounds: tuple[str, str],
    time: str,
    measures: Sequence[str],
) -> DataFrame:
    """For each interval, sum `measures` over points with the same key within its inclusive bounds.

    The output `time` is that of the last matching point. An interval with a null key or bound, or
    one that ends before it starts, matches no points.
    """
    start_col, end_col = bounds
    is_valid = F.col(start_col) <= F.col(end_col)
    for key in keys:
        is_valid &= F.isnotnull(key)
    is_valid = F.coalesce(is_valid, F.lit(False))

    # At equal timestamps, starts (-1) sort before points (0), and ends (+1) sort after them.
    endpoints_df = intervals_df.filter(is_valid).select(
        *keys,
        interval_id,
        F.stack(F.lit(2), start_col, F.lit(-1), end_col, F.lit(1)).alias(time, "_edge"),
    )
    valid_points_df = points_df.dropna(subset=[*keys, time]).select(
        *keys,
        time,
        *measures,
        F.lit(0).alias("_edge"),
        F.col(time).alias("_point_time"),
    )
    timeline_df = materialize(
        union_all([endpoints_df, valid_points_df]).withColumn(
            "_serial", F.monotonically_increasing_id()
        )
    )
    cumulative_df = with_running_values(
        timeline_df,
        keys,
        [time, "_edge", "_serial"],
        sums={f"_{measure}_so_far": measure for measure in measures},
        latest={"_last_point": "_point_time"},
    )
    last_point_time = F.max("_last_point")
    totals_df = (
        cumulative_df.filter(F.col("_edge") != 0)
        .groupBy(interval_id)
        .agg(
            *[F.sum(F.col("_edge") * F.col(f"_{m}_so_far")).alias(m) for m in measures],
            F.when(last_point_time >= F.min(time), last_point_time).alias(time),
        )
    )
    invalid_df = intervals_df.filter(~is_valid).select(
        interval_id, *[F.lit(0).alias(m) for m in measures]
    )
    return union_all([totals_df, invalid_df])


def count_open_intervals(
    intervals_df: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Count the `started` and `open` intervals at each distinct start time (`instant`).

    Intervals are half-open, [start, end), so empty and reversed intervals are never counted.
    """
    deltas_df = (
        intervals_df.filter(F.col(start_col) < F.col(end_col))
        .select(
            F.stack(F.lit(2), start_col, F.lit(1), end_col, F.lit(-1)).alias(
                "instant", "change"
            )
        )
        .groupBy("instant")
        .agg(
            F.count_if(F.col("change") > 0).alias("started"),
            F.sum("change").alias("change"),
        )
    )
    cumulative_df = with_running_values(
        materialize(deltas_df), [], ["instant"], sums={"open": "change"}
    )
    return cumulative_df.filter(F.col("started") > 0).select(
        "instant", "started", "open"
    )
