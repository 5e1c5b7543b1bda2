"""Incremental load filters. Both compare against a literal to allow predicate pushdown."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def after_cursor(df: DataFrame, columns: Sequence[str], cursor: str) -> DataFrame:
    """Return rows where any of `columns` is strictly greater than the cursor. Nulls never match."""
    return df.filter(reduce(operator.or_, [F.col(name) > cursor for name in columns]))


def lookback_cutoff(run_date: date, lookback_days: int) -> date:
    """Return the earliest date that a run reloads."""
    if lookback_days < 0:
        raise ValueError("lookback_days must not be negative")
    return run_date - timedelta(days=lookback_days)


def filter_within_lookback(
    df: DataFrame, date_col: str, run_date: date, lookback_days: int
) -> DataFrame:
    """Return rows dated on or after the lookback cutoff, with no upper bound."""
    return df.filter(F.col(date_col) >= lookback_cutoff(run_date, lookback_days))
