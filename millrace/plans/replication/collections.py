"""Definitions of the five source collections and their document-to-row mappings."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_text import json_always, to_json_or_null
from millrace.functions.times import is_iso_time, iso_time_or_null
from millrace.operators.projection import struct_type
from millrace.operators.ranking import latest_per_key
from millrace.sources.schemas import DOCUMENT_SCHEMAS
from millrace.tables import (
    EVENT_LOGS,
    MODERATION_QUEUE,
    SUPPORT_TICKETS,
    USER_RECOMMENDATIONS,
    USER_SESSIONS,
    Table,
)

DEFAULT_CURSOR = "1970-01-01"


@dataclass(frozen=True)
class Collection:
    """A source of versioned documents and the table that holds their current state.

    Cursors and versions are compared as strings to match the document store's ordering.

    Attributes:
        version: the ordering field used to select the latest document per key.
        cursor_fields: a document is extracted if any of these is after the cursor.
        required: fields that must not be null.
        times: fields stored as UTC timestamps, which must be null or valid.
        nested: fields stored as JSON strings.
        insert_only: columns that are set on insert and never updated.
    """

    source: str
    table: Table
    version: str
    cursor_fields: tuple[str, ...]
    required: tuple[str, ...]
    times: tuple[str, ...]
    nested: tuple[str, ...]
    insert_only: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.table.key[0]

    @property
    def quarantine(self) -> Table:
        schema = "object_id string, reason string, document string"
        return Table(f"{self.table.name}_quarantine", schema, key=("object_id",))

    def newest(self, documents: DataFrame) -> DataFrame:
        """Return the latest document per key, with the key's document count in `versions`."""
        return latest_per_key(
            documents, [self.key], [self.version, "object_id"], "versions"
        )

    def checks(self) -> list[tuple[str, str, Column]]:
        """Return the validation checks as (field, problem, failure condition) tuples."""
        null_checks = [(name, "required", F.isnull(name)) for name in self.required]
        return null_checks + [
            (name, "bad_time", F.isnotnull(name) & ~is_iso_time(F.col(name)))
            for name in self.times
        ]

    def rejection_reason(self) -> Column:
        """Return the first failed check, such as 'bad_time:end_time', or null for a valid document."""
        return F.coalesce(
            *[
                F.when(is_invalid, f"{problem}:{name}")
                for name, problem, is_invalid in self.checks()
            ]
        )

    def with_nested_as_json(self, documents: DataFrame) -> DataFrame:
        """Serialize typed nested columns to JSON; schemaless columns are already JSON strings."""
        typed_columns = set(self.nested) - set(_text_columns(documents))
        return documents.withColumns(
            {name: to_json_or_null(F.col(name)) for name in typed_columns}
        )

    def table_rows(self, documents: DataFrame) -> DataFrame:
        """Convert timestamps to UTC and nested values to JSON strings; other columns pass through."""
        string_columns = _text_columns(documents)
        timestamp_columns = {name: iso_time_or_null(F.col(name)) for name in self.times}
        json_columns = {
            name: (
                F.coalesce(name, F.lit("null"))
                if name in string_columns
                else json_always(F.col(name))
            )
            for name in self.nested
        }
        return documents.withColumns(timestamp_columns | json_columns)

    def quarantine_rows(self, validated_documents: DataFrame) -> DataFrame:
        """Return documents with a rejection `reason`, serialized in full as JSON for later repair.

        Nested values that arrived as JSON strings are preserved verbatim.
        """
        fields = struct_type(DOCUMENT_SCHEMAS[self.source]).names
        return validated_documents.filter(F.isnotnull("reason")).select(
            "object_id", "reason", to_json_or_null(F.struct(*fields)).alias("document")
        )


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type == "string"]


SESSIONS = Collection(
    "session_docs",
    USER_SESSIONS,
    version="start_time",
    cursor_fields=("start_time",),
    required=("session_id", "user_id"),
    times=("start_time", "end_time"),
    nested=("pages_visited", "device", "actions"),
)
EVENTS = Collection(
    "event_docs",
    EVENT_LOGS,
    version="event_time",
    cursor_fields=("event_time",),
    required=("event_id",),
    times=("event_time",),
    nested=("details",),
)
TICKETS = Collection(
    "ticket_docs",
    SUPPORT_TICKETS,
    version="updated_at",
    cursor_fields=("created_at", "updated_at"),
    required=("ticket_id",),
    times=("created_at", "updated_at"),
    nested=("messages",),
    insert_only=("user_id", "created_at"),
)
RECOMMENDATIONS = Collection(
    "recommendation_docs",
    USER_RECOMMENDATIONS,
    version="last_updated",
    cursor_fields=("last_updated",),
    required=("user_id",),
    times=("last_updated",),
    nested=("recommended_products",),
)
REVIEWS = Collection(
    "review_docs",
    MODERATION_QUEUE,
    version="submitted_at",
    cursor_fields=("submitted_at",),
    required=("review_id",),
    times=("submitted_at",),
    nested=("flags",),
    insert_only=("user_id", "product_id", "submitted_at"),
)

COLLECTIONS = (SESSIONS, EVENTS, TICKETS, RECOMMENDATIONS, REVIEWS)


def validate_source_names(names: Iterable[str]) -> None:
    """Raise ValueError for unknown collections, whose cursors would otherwise be silently ignored."""
    if unknown := set(names) - {collection.source for collection in COLLECTIONS}:
        raise ValueError(f"cursors given for unknown collections: {sorted(unknown)}")
