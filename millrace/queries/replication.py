"""Queries on the document collections and their replication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.merge import union_all
from millrace.plans.daily_run import run_once
from millrace.plans.replication import (
    cursors,
    event_details,
    replicate,
    saved_cursors,
    validation,
)
from millrace.plans.replication.collections import (
    COLLECTIONS,
    DEFAULT_CURSOR,
    EVENTS,
    RECOMMENDATIONS,
    REVIEWS,
    SESSIONS,
    TICKETS,
    Collection,
)
from millrace.queries.dataset import FIRST_RUN_DATE, Dataset
from millrace.scratch import new_scratch_dir
from millrace.sinks.exports import write_sorted_export
from millrace.sources.file_order import read_sorted_export
from millrace.sources.schemas import SOURCE_SCHEMAS
from millrace.tables import MODERATION_QUEUE, SUPPORT_TICKETS, USER_SESSIONS

# Target tables already populated in the data directory by earlier runs; the other two start empty.
STORED_TABLES = (USER_SESSIONS, SUPPORT_TICKETS, MODERATION_QUEUE)

DAILY_RUN_DATES = (date(2026, 3, 29), date(2026, 3, 30), date(2026, 3, 31))


def replicate_user_sessions(
    spark: SparkSession, data_dir: str, cursor: str = DEFAULT_CURSOR
) -> DataFrame:
    """Replicate sessions into a copy of the stored table and return the result."""
    return _replicate_into_existing_table(Dataset(spark, data_dir), SESSIONS, cursor)


def replicate_support_tickets(
    spark: SparkSession, data_dir: str, cursor: str = DEFAULT_CURSOR
) -> DataFrame:
    """Replicate tickets into a copy of the stored table and return the result."""
    return _replicate_into_existing_table(Dataset(spark, data_dir), TICKETS, cursor)


def replicate_moderation_queue(
    spark: SparkSession, data_dir: str, cursor: str = DEFAULT_CURSOR
) -> DataFrame:
    """Replicate reviews into a copy of the stored moderation queue and return the result."""
    return _replicate_into_existing_table(Dataset(spark, data_dir), REVIEWS, cursor)


def replicate_event_logs(
    spark: SparkSession, data_dir: str, cursor: str = DEFAULT_CURSOR
) -> DataFrame:
    """Return the event table after two replication runs."""
    return Dataset(spark, data_dir).replicated_twice(EVENTS, cursor).read(EVENTS.table)


def replicate_user_recommendations(
    spark: SparkSession, data_dir: str, cursor: str = DEFAULT_CURSOR
) -> DataFrame:
    """Return the recommendation table after two replication runs."""
    return (
        Dataset(spark, data_dir)
        .replicated_twice(RECOMMENDATIONS, cursor)
        .read(RECOMMENDATIONS.table)
    )


def replicate_all_collections(
    spark: SparkSession, data_dir: str, since: Mapping[str, str] | None = None
) -> DataFrame:
    """Replicate all five collections in one transaction and return a per-table report."""
    dataset = Dataset(spark, data_dir)
    return dataset.warehouse(*STORED_TABLES).run(
        replicate.replicate_and_report, dataset.whole_source, since
    )


def replicate_with_stored_cursors(
    spark: SparkSession, data_dir: str, run_dates: Sequence[date] = DAILY_RUN_DATES
) -> DataFrame:
    """Run daily incremental replication, advancing the saved cursors, and return the run reports.

    Each run reads the documents inserted by the end of its run date; the final run has no cutoff.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(*STORED_TABLES)

    def read_source_as_of(run_date: date, source_name: str) -> DataFrame:
        source_df = dataset.whole_source(source_name)
        next_day = run_date + timedelta(days=1)
        return (
            source_df
            if run_date == run_dates[-1]
            else source_df.filter(F.col("inserted_at") < next_day)
        )

    for run_date in run_dates:
        job = partial(
            saved_cursors.replicate_from_saved_cursors, run_date=run_date, advance=True
        )
        run_once(
            warehouse,
            run_date,
            "replication",
            partial(job, sources=partial(read_source_as_of, run_date)),
        )
    return warehouse.read(saved_cursors.REPLICATION_RUNS)


def ticket_upsert_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the ticket upsert and return the planned action for each key."""
    dataset = Dataset(spark, data_dir)
    return replicate.plan_ticket_upsert(
        dataset.table(SUPPORT_TICKETS), dataset.source(TICKETS.source)
    )


def replication_document_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Record missing required fields and invalid timestamps in the quarantine table and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    warehouse.run(validation.check_documents, dataset.whole_source, strict)
    return warehouse.read(validation.DOCUMENT_QUARANTINE)


def incremental_extract(
    spark: SparkSession, data_dir: str, cursor: str = "2026-03-01"
) -> DataFrame:
    """Extract each collection's changes since a stored cursor and return them with the next cursor."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    with warehouse.transaction() as txn:
        for collection in COLLECTIONS:
            txn.set_mark(cursors.cursor_mark_key(collection), cursor)
    warehouse.run(cursors.extract_changes, dataset.whole_source)
    return union_all(
        warehouse.read(cursors.changes_table(collection)).select(
            F.lit(collection.source).alias("source"),
            F.col(collection.key).alias("doc_key"),
            "object_id",
            F.col(collection.version).alias("version"),
            "versions",
            "next_cursor",
        )
        for collection in COLLECTIONS
    )


def replication_cursor_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents that would never be replicated if the cursor advanced daily."""
    return cursors.cursor_misses(Dataset(spark, data_dir).source)


def replication_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrival lag percentiles per collection, for sizing the cursor's lookback window."""
    return cursors.arrival_lag(Dataset(spark, data_dir).source)


def event_log_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all event documents newest first, and read them back with their sort positions."""
    export_dir = new_scratch_dir(spark, "event-export").path
    sort_order = [F.desc_nulls_last("event_time"), F.desc("object_id")]
    write_sorted_export(
        Dataset(spark, data_dir).source(EVENTS.source), export_dir, sort_order
    )
    exported_df = read_sorted_export(spark, export_dir, SOURCE_SCHEMAS[EVENTS.source])
    return exported_df.drop("details", "inserted_at")


def event_details_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in event details, grouped by event type."""
    return event_details.profile_event_details(
        Dataset(spark, data_dir).source(EVENTS.source)
    )


def event_details_evolving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened event details after two loads; the second evolves the schema with new fields and types."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    events_df = dataset.source(EVENTS.source)
    in_first_batch = F.col("inserted_at") < FIRST_RUN_DATE
    for batch_df in (
        events_df.filter(in_first_batch),
        events_df.filter(~in_first_batch),
    ):
        warehouse.run(event_details.load_event_details, batch_df)
    return warehouse.read(event_details.get_event_details_table(warehouse))


def _replicate_into_existing_table(
    dataset: Dataset, collection: Collection, cursor: str
) -> DataFrame:
    warehouse = dataset.warehouse(collection.table)
    warehouse.run(
        replicate.replicate, collection, dataset.whole_source(collection.source), cursor
    )
    return warehouse.read(collection.table)
