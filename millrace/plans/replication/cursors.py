"""Cursor-based incremental extraction and reports on late-arriving documents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import is_iso_time, iso_time_or_null, seconds_between
from millrace.operators.filters import after_cursor
from millrace.operators.joins import lookup_join
from millrace.operators.merge import union_all
from millrace.operators.projection import struct_type, with_columns_evaluated_once
from millrace.operators.quantiles import quantile, rank_values
from millrace.plans.replication.collections import (
    COLLECTIONS,
    DEFAULT_CURSOR,
    Collection,
)
from millrace.session import run_concurrently
from millrace.sinks.warehouse import WarehouseTransaction
from millrace.sources.inputs import SourceReader
from millrace.sources.schemas import SOURCE_SCHEMAS
from millrace.tables import Table


def cursor_mark_key(collection: Collection) -> str:
    """Return the key of the warehouse mark that stores the collection's extraction cursor."""
    return f"cursor/{collection.source}"


def changes_table(collection: Collection) -> Table:
    """Return the table for extracted batches, with nested values as JSON and each run's saved cursor."""
    fields = [
        f"{field.name} {'string' if field.name in collection.nested else field.dataType.simpleString()}"
        for field in struct_type(SOURCE_SCHEMAS[collection.source])
    ]
    return Table(
        f"{collection.source}_changes",
        f"{', '.join(fields)}, versions bigint, next_cursor string",
    )


def advanced_cursor(collection: Collection, documents: DataFrame, cursor: str) -> str:
    """Return the maximum of `cursor` and all valid cursor field values, even from rejected documents."""
    changes = after_cursor(documents, collection.cursor_fields, cursor)
    return changes.agg(
        F.greatest(F.max(_greatest_valid_cursor(collection)), F.lit(cursor))
    ).first()[0]


def extract_changes(target: WarehouseTransaction, sources: SourceReader) -> None:
    """Append each collection's changes since its stored cursor, and advance that cursor.

    Batches and cursors are committed atomically, so a failed run does not skip any documents.
    """

    def extract_collection(collection: Collection) -> None:
        cursor = target.mark(cursor_mark_key(collection), DEFAULT_CURSOR)
        changes = after_cursor(
            sources(collection.source), collection.cursor_fields, cursor
        )
        next_cursor = advanced_cursor(collection, changes, cursor)
        batch = collection.with_nested_as_json(
            collection.newest(changes.filter(F.isnotnull(collection.key)))
        )
        target.append(
            changes_table(collection),
            batch.withColumn("next_cursor", F.lit(next_cursor)),
        )
        target.set_mark(cursor_mark_key(collection), next_cursor)

    run_concurrently(
        target.spark,
        *[partial(extract_collection, collection) for collection in COLLECTIONS],
    )


def cursor_misses(sources: SourceReader) -> DataFrame:
    """Count the documents a daily incremental extract would miss, by collection and arrival day."""
    arrivals = union_all(
        sources(collection.source).select(
            F.lit(collection.source).alias("source"),
            F.to_date("inserted_at").alias("arrival_day"),
            F.array_max(F.array(*collection.cursor_fields)).alias("text"),
            _greatest_valid_cursor(collection).alias("valid_text"),
        )
        for collection in COLLECTIONS
    )
    group_keys = ["source", "arrival_day"]
    prior_days_window = (
        Window.partitionBy("source")
        .orderBy("arrival_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cursor = F.greatest(F.max("reached").over(prior_days_window), F.lit(DEFAULT_CURSOR))
    daily_cursors = (
        arrivals.groupBy(group_keys)
        .agg(F.max("valid_text").alias("reached"))
        .select(*group_keys, cursor.alias("cursor_text"))
    )
    return (
        lookup_join(arrivals.drop("valid_text"), daily_cursors, group_keys)
        .groupBy(*group_keys, "cursor_text")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.expr("text is null or text <= cursor_text")).alias("missed"),
        )
    )


def arrival_lag(sources: SourceReader) -> DataFrame:
    """Compute exact percentiles of the lag from event time to arrival time for each collection.

    A cursor lookback window that covers the tail of this lag captures almost all late arrivals.
    """

    def compute_lags(collection: Collection) -> DataFrame:
        timestamps = [
            iso_time_or_null(F.col(name)) for name in collection.cursor_fields
        ]
        lag = seconds_between(F.array_max(F.array(*timestamps)), F.col("inserted_at"))
        lag_df = with_columns_evaluated_once(sources(collection.source), lag=lag)
        return lag_df.select(F.lit(collection.source).alias("source"), "lag")

    return (
        rank_values(union_all(map(compute_lags, COLLECTIONS)), "lag", ["source"])
        .groupBy("source")
        .agg(
            F.sum("occurrences").alias("documents"),
            *[quantile(p / 100).alias(f"p{p}_seconds") for p in (50, 95, 99)],
        )
    )


def _greatest_valid_cursor(collection: Collection) -> Column:
    """Return the maximum valid cursor field; invalid values like 'unknown' would sort after any date."""
    valid_values = [
        F.when(is_iso_time(F.col(name)), F.col(name))
        for name in collection.cursor_fields
    ]
    return F.array_max(F.array(*valid_values))
