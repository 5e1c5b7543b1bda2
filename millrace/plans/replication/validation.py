"""Pre-load validation to detect documents that would cause replication to fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.merge import union_all
from millrace.plans.replication.collections import COLLECTIONS, Collection
from millrace.sinks.transaction import Transaction
from millrace.sources.inputs import SourceReader
from millrace.tables import Table

DOCUMENT_QUARANTINE = Table(
    "document_quarantine",
    "source string, object_id string, field string, problem string, raw_value string",
)


class InvalidDocumentError(ValueError):
    """Raised when strict validation finds a document that cannot be stored."""


def find_validation_errors(collection: Collection, documents: DataFrame) -> DataFrame:
    """Return one row per document and invalid field, including superseded document versions."""
    error_structs = [
        F.when(
            is_invalid,
            F.struct(
                F.lit(field_name).alias("field"),
                F.lit(problem).alias("problem"),
                F.col(field_name).alias("raw_value"),
            ),
        )
        for field_name, problem, is_invalid in collection.checks()
    ]
    source = F.lit(collection.source).alias("source")
    return documents.select(
        source, "object_id", F.inline(F.array(*error_structs))
    ).dropna(subset="field")


def check_documents(
    target: Transaction, sources: SourceReader, strict: bool = False
) -> None:
    """Validate all collections and quarantine the errors, or raise on the first error if `strict`."""
    errors = union_all(
        find_validation_errors(c, sources(c.source)) for c in COLLECTIONS
    )
    if strict and (first_error := errors.first()):
        raise InvalidDocumentError(
            f"{first_error.source}.{first_error.field} of document {first_error.object_id}:"
            f" {first_error.problem} ({first_error.raw_value!r})"
        )
    target.overwrite(DOCUMENT_QUARANTINE, errors)
