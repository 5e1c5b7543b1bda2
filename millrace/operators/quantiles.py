"""Exact quantiles and quantile-based outlier trimming.

Spark's built-in `percentile` collects every distinct value of a group in one buffer. These
operators count each distinct value and compute ranks in parallel blocks instead. The quantile q lies
at the zero-based rank q * (n - 1), interpolated linearly. The rank uses decimal arithmetic: in
floating point 0.05 * 60 is slightly above 3, which would trim readings exactly on the bound.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.operators.ordered import with_running_values
from millrace.scratch import materialize


class QuantileBand(NamedTuple):
    """Inclusive lower and upper quantiles of the values to keep."""

    low: float = 0.05
    high: float = 0.95


MIDDLE_90 = QuantileBand()


def rank_values(
    df: DataFrame, value_col: str, keys: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return each distinct `value` per group with its `occurrences`, rank range and `group_size`.

    A value covers the zero-based ranks from `first_rank` to `last_rank`. Null and NaN are excluded.
    `weight` names a column holding the number of observations each row represents.
    """
    counts_df = (
        df.filter(F.isnotnull(value_col) & ~F.isnan(value_col))
        .groupBy(*keys, F.col(value_col).alias("value"))
        .agg((F.sum(weight) if weight else F.count("*")).alias("occurrences"))
    )
    cumulative_df = with_running_values(
        materialize(counts_df),
        keys,
        ["value"],
        sums={"seen": "occurrences"},
        totals={"group_size": "occurrences"},
    )
    cumulative_count = F.col("seen")
    rank_cols = {
        "first_rank": cumulative_count - F.col("occurrences"),
        "last_rank": cumulative_count - 1,
    }
    return cumulative_df.withColumns(rank_cols).drop("seen")


def quantile(probability: float) -> Column:
    """Aggregate `rank_values` output to the exact quantile, or null if there are no values."""
    rank = _quantile_rank(probability)
    lower = F.max(F.when(F.col("first_rank") <= rank, F.col("value"))).cast("double")
    upper = F.min(F.when(F.col("last_rank") >= rank, F.col("value"))).cast("double")
    interpolated = lower + (upper - lower) * F.max(rank - F.floor(rank)).cast("double")
    return F.when(lower == upper, lower).otherwise(interpolated)


def below_band(band: QuantileBand) -> Column:
    """Return a predicate for `rank_values` rows below the lower bound, using only their ranks."""
    return F.col("last_rank") < _quantile_rank(band.low)


def above_band(band: QuantileBand) -> Column:
    """Return a predicate for `rank_values` rows above the upper bound, using only their ranks."""
    return F.col("first_rank") > _quantile_rank(band.high)


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group, with a column for each named quantile."""
    quantile_cols = [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]
    return rank_values(df, value_col, keys, weight).groupBy(*keys).agg(*quantile_cols)


def with_bounds(
    df: DataFrame,
    value_col: str,
    band: QuantileBand = MIDDLE_90,
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add the band's `low` and `high` bounds, computed per group or over the whole table."""
    bounds_df = exact_quantiles(df, value_col, band._asdict(), keys, weight)
    return (
        lookup_join(df, bounds_df, keys, "left")
        if keys
        else _with_literals(df, bounds_df)
    )


def with_approximate_bounds(
    df: DataFrame,
    value_col: str,
    band: QuantileBand = MIDDLE_90,
    accuracy: int = 10_000,
) -> DataFrame:
    """Add approximate `low` and `high` bounds: observed values within 1 / accuracy of the target rank."""
    estimates = F.percentile_approx(value_col, list(band), accuracy)
    return _with_literals(
        df, df.agg(estimates[0].alias("low"), estimates[1].alias("high"))
    )


def trim_to_band(
    df: DataFrame,
    value_col: str,
    band: QuantileBand = MIDDLE_90,
    keys: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return the rows whose value lies within the quantile band."""
    bounded_df = with_bounds(df, value_col, band, keys, weight)
    return bounded_df.filter(
        F.col(value_col).between(F.col("low"), F.col("high"))
    ).drop("low", "high")


def _quantile_rank(probability: float) -> Column:
    if not 0 <= probability <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {probability}")
    return F.lit(Decimal(str(probability))) * (F.col("group_size") - 1)


def _with_literals(df: DataFrame, statistics_df: DataFrame) -> DataFrame:
    (statistics,) = statistics_df.collect()
    return df.withColumns(
        {
            name: F.lit(value).cast("double")
            for name, value in statistics.asDict().items()
        }
    )
