"""Streaming deduplication that uses a date-partitioned table as its only state."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import null_safe_join
from millrace.scratch import materialize
from millrace.sinks.warehouse import WarehouseTransaction
from millrace.tables import Table


def collect_distinct_dates(df: DataFrame, date_col: Column) -> set[date]:
    """Collect the distinct values of a date expression. The result size is bounded by the date range."""
    return {value for (value,) in df.select(date_col).distinct().collect()}


def deduplicate_batch(
    target: WarehouseTransaction, state_table: Table, df: DataFrame
) -> DataFrame:
    """Append distinct unseen rows to `state_table` and return them. Only the batch's dates are read."""
    batch_df = materialize(df.select(state_table.columns).distinct())
    seen_df = target.read_days(
        state_table, collect_distinct_dates(batch_df, F.to_date(state_table.day_column))
    )
    new_df = materialize(
        null_safe_join(batch_df, seen_df, state_table.columns, "left_anti")
    )
    target.append(state_table, new_df)
    return new_df
