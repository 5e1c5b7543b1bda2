"""The replication job: filter by cursor, deduplicate to the latest version per key, and upsert."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_text import parse_json_or_null
from millrace.operators.filters import after_cursor
from millrace.operators.merge import pair_by_key, union_all
from millrace.plans.replication.collections import (
    COLLECTIONS,
    DEFAULT_CURSOR,
    TICKETS,
    Collection,
    validate_source_names,
)
from millrace.scratch import materialize
from millrace.session import run_concurrently
from millrace.sinks.transaction import Transaction
from millrace.sources.inputs import SourceReader


def validate_latest_documents(
    collection: Collection, documents: DataFrame, cursor: str = DEFAULT_CURSOR
) -> DataFrame:
    """Return the latest document per key after the cursor, with its rejection `reason`, if any.

    Rejected documents do not fall back to an older version, which would overwrite the row with stale data.
    """
    latest_documents = collection.newest(
        after_cursor(documents, collection.cursor_fields, cursor)
    )
    return latest_documents.withColumn("reason", collection.rejection_reason())


def replicate(
    target: Transaction,
    collection: Collection,
    documents: DataFrame,
    cursor: str = DEFAULT_CURSOR,
) -> DataFrame:
    """Upsert one collection into its table and quarantine rejected documents.

    Returns the materialized result of `validate_latest_documents` that was applied.
    """
    latest_documents = materialize(
        validate_latest_documents(collection, documents, cursor)
    )
    accepted = collection.table_rows(latest_documents.filter(F.isnull("reason")))
    run_concurrently(
        target.spark,
        lambda: target.upsert(collection.table, accepted, keep=collection.insert_only),
        lambda: target.upsert(
            collection.quarantine, collection.quarantine_rows(latest_documents)
        ),
    )
    return latest_documents


def replicate_all(
    target: Transaction, sources: SourceReader, cursors: Mapping[str, str] | None = None
) -> list[DataFrame]:
    """Replicate all five collections, each from its own cursor, and return their latest documents."""
    cursors = cursors or {}
    validate_source_names(cursors)

    def replicate_collection(collection: Collection) -> DataFrame:
        cursor = cursors.get(collection.source, DEFAULT_CURSOR)
        return replicate(target, collection, sources(collection.source), cursor)

    return run_concurrently(
        target.spark, *[partial(replicate_collection, c) for c in COLLECTIONS]
    )


def replicate_and_report(
    target: Transaction, sources: SourceReader, cursors: Mapping[str, str] | None = None
) -> DataFrame:
    """Replicate all five collections and return a reconciliation report with one row per table.

    In each row, extracted = superseded + rejected + inserted + updated.
    """
    stored_before = [target.read(collection.table) for collection in COLLECTIONS]
    latest_documents = replicate_all(target, sources, cursors)
    return materialize(
        union_all(
            map(_build_replication_report, COLLECTIONS, latest_documents, stored_before)
        )
    )


def _build_replication_report(
    collection: Collection, winners: DataFrame, stored_before: DataFrame
) -> DataFrame:
    key = collection.key
    paired = pair_by_key(
        stored_before.select(key), winners.select(key, "versions", "reason"), [key]
    )
    exists_in_target = F.isnotnull("stored")
    is_rejected = F.isnotnull("batch.reason")
    is_accepted = F.isnotnull("batch") & ~is_rejected
    extracted_count = F.zeroifnull(F.sum("batch.versions"))
    return paired.agg(
        F.lit(collection.table.name).alias("table_name"),
        extracted_count.alias("extracted"),
        (extracted_count - F.count("batch")).alias("superseded"),
        F.count_if(is_rejected).alias("rejected"),
        F.count_if(is_accepted & ~exists_in_target).alias("inserted"),
        F.count_if(is_accepted & exists_in_target).alias("updated"),
        F.count_if(is_accepted | exists_in_target).alias("rows_after"),
    )


def plan_ticket_upsert(
    tickets: DataFrame, documents: DataFrame, cursor: str = DEFAULT_CURSOR
) -> DataFrame:
    """Dry-run the ticket upsert, classifying each key as 'insert', 'update', 'same' or 'untouched'.

    `goes_back` flags rows where an older version would overwrite a newer one. `ignored_change`
    flags rows where the source and target differ on an insert-only column.
    """
    accepted = validate_latest_documents(TICKETS, documents, cursor).filter(
        F.isnull("reason")
    )
    batch = TICKETS.table_rows(accepted).select(TICKETS.table.columns)
    old, new = F.col("stored"), F.col("batch")

    def columns_equal(*columns: str) -> Column:
        return F.struct(*[old[c] for c in columns]).eqNullSafe(
            F.struct(*[new[c] for c in columns])
        )

    def normalize_messages(ticket: Column) -> Column:
        """Normalize whitespace and key order in the messages JSON; return null if it is malformed."""
        return F.to_json(
            parse_json_or_null(F.coalesce(ticket["messages"], F.lit("null")), "variant")
        )

    action = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "untouched")
        .when(
            columns_equal("status", "issue_type", "updated_at")
            & (normalize_messages(old) == normalize_messages(new)),
            "same",
        )
        .otherwise("update")
    )
    return pair_by_key(tickets, batch, [TICKETS.key]).select(
        TICKETS.key,
        action.alias("action"),
        F.coalesce(new["updated_at"] < old["updated_at"], F.lit(False)).alias(
            "goes_back"
        ),
        (
            old.isNotNull() & new.isNotNull() & ~columns_equal(*TICKETS.insert_only)
        ).alias("ignored_change"),
    )
