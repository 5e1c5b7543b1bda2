"""Incremental replication using cursors persisted in the warehouse.

Each cursor is committed in the same transaction as the rows it covers, so a failed run neither
skips nor duplicates data. These cursors are independent of those used by `cursors.extract_changes`.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.merge import union_all
from millrace.plans.replication.collections import (
    COLLECTIONS,
    DEFAULT_CURSOR,
    validate_source_names,
)
from millrace.plans.replication.cursors import advanced_cursor
from millrace.plans.replication.replicate import replicate_and_report
from millrace.session import run_concurrently
from millrace.sinks.warehouse import Warehouse, WarehouseTransaction
from millrace.sources.inputs import SourceReader
from millrace.tables import Table

REPLICATION_RUNS = Table(
    "replication_runs",
    "run_date date, table_name string, cursor_before string, cursor_after string, extracted bigint,"
    " superseded bigint, rejected bigint, inserted bigint, updated bigint, rows_after bigint",
)

_CURSORS_KEY = "replication_cursors"


def saved_cursors(state: Warehouse | WarehouseTransaction) -> dict[str, str]:
    """Return each collection's saved cursor by source, defaulting to one that selects all documents."""
    return {
        collection.source: DEFAULT_CURSOR for collection in COLLECTIONS
    } | state.mark(_CURSORS_KEY, {})


def save_cursors(target: WarehouseTransaction, cursors: Mapping[str, str]) -> None:
    """Update the cursors for the given sources, leaving the others unchanged."""
    validate_source_names(cursors)
    target.set_mark(_CURSORS_KEY, saved_cursors(target) | dict(cursors))


def replicate_from_saved_cursors(
    target: WarehouseTransaction,
    sources: SourceReader,
    run_date: date | None = None,
    advance: bool = False,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replicate all five collections, append the run report to `REPLICATION_RUNS`, and return it.

    If `advance` is set, each cursor advances to the latest valid timestamp seen. The next run then reads
    only newer documents, so it misses late-arriving ones. `overrides` take precedence over saved cursors.
    """
    cursors_before = saved_cursors(target) | dict(overrides or {})
    documents = {
        collection.source: sources(collection.source) for collection in COLLECTIONS
    }
    if advance:
        # Compute the new cursors before loading so they cannot advance past documents the load has not read.
        cursor_tasks = [
            partial(advanced_cursor, c, documents[c.source], cursors_before[c.source])
            for c in COLLECTIONS
        ]
        save_cursors(
            target, dict(zip(documents, run_concurrently(target.spark, *cursor_tasks)))
        )
    cursors_after = saved_cursors(target)
    counts = replicate_and_report(target, documents.get, cursors_before).drop(
        "rows_after"
    )
    table_stats = union_all(
        target.read(collection.table).agg(
            F.lit(collection.table.name).alias("table_name"),
            F.lit(cursors_before[collection.source]).alias("cursor_before"),
            F.lit(cursors_after[collection.source]).alias("cursor_after"),
            F.count("*").alias("rows_after"),
        )
        for collection in COLLECTIONS
    )
    report = counts.join(table_stats, "table_name").withColumn(
        "run_date", F.lit(run_date).cast("date")
    )
    target.append(REPLICATION_RUNS, report)
    return report.select(REPLICATION_RUNS.columns)
