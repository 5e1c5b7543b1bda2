"""Readers for schemaless document collections, from JSON Lines exports or directly from MongoDB."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from millrace.functions.exact_json import extract_raw_json_fields
from millrace.functions.json_text import parse_json_or_null, variant_string
from millrace.functions.text import required
from millrace.functions.times import from_epoch_seconds
from millrace.operators.projection import struct_type, with_columns_evaluated_once
from millrace.sources.schemas import DOCUMENT_SCHEMAS

# Mappings from this library's source and field names to their MongoDB names.
STORE_COLLECTIONS = {
    "session_docs": "UserSessions",
    "event_docs": "EventLogs",
    "ticket_docs": "SupportTickets",
    "recommendation_docs": "UserRecommendations",
    "review_docs": "ModerationQueue",
}
STORE_FIELDS = {"event_time": "timestamp"}

# Fields with no fixed schema, kept as JSON strings.
FREE_FORM_FIELDS = ("details",)

# Timestamp fields, stored as either strings or native MongoDB dates.
TIME_FIELDS = (
    "start_time",
    "end_time",
    "event_time",
    "created_at",
    "updated_at",
    "last_updated",
    "submitted_at",
)


def read_collection_export(
    spark: SparkSession, path: str, source: str, declared_shapes: bool = False
) -> DataFrame:
    """Read a JSON Lines export whose ids have the form `{"_id": {"$oid": ...}}`.

    Missing fields are null, undeclared fields are ignored, and native dates become ISO strings. Nested
    fields are kept as raw JSON regardless of structure. With `declared_shapes`, they are parsed into
    their declared types for reports that query them. Any line that is not exactly one document with an
    id raises an error naming the file, because skipping it would silently lose data.
    """
    raw_fields = _get_raw_json_fields(source, declared_shapes)
    types = {
        name: "variant" if name in TIME_FIELDS else dtype
        for name, dtype in _get_field_types(source).items()
    }
    schema = _build_collection_schema(
        "struct<`$oid`: string>",
        {n: t for n, t in types.items() if n not in raw_fields},
    )
    lines_df = spark.read.text(path).select(
        F.ltrim("value", F.lit("\ufeff \t")).alias("line"), "_metadata.file_path"
    )
    line = F.try_validate_utf8("line")
    error_message = F.concat(F.lit("unreadable line in "), "file_path")

    def require_object_id(document: Column) -> Column:
        return required(
            F.when(document["_id"]["$oid"].isNotNull(), document), error_message
        )

    document = F.transform(
        F.array(parse_json_or_null(line, f"struct<{schema}>")), require_object_id
    )[0]
    parsed_df = with_columns_evaluated_once(
        lines_df.filter("line != ''"), document=document
    ).select("line", "document.*")
    timestamp_cols = [
        STORE_FIELDS.get(name, name) for name in types if name in TIME_FIELDS
    ]
    parsed_df = parsed_df.withColumns(
        {name: _normalize_timestamp_string(F.col(name)) for name in timestamp_cols}
    )
    if raw_fields:
        parsed_df = parsed_df.withColumn(
            "whole", extract_raw_json_fields(line, raw_fields)
        ).select("*", "whole.*")
    return _normalize_documents(parsed_df, source, F.col("_id")["$oid"])


def read_live_collection(
    spark: SparkSession,
    uri: str,
    database: str,
    source: str,
    declared_shapes: bool = False,
) -> DataFrame:
    """Read a collection in parallel through the MongoDB Spark connector, which must be installed.

    The connector pushes the cursor filter and the projection down to MongoDB. Nested values declared
    as strings are returned as JSON.
    """
    options = {
        "connection.uri": uri,
        "database": database,
        "collection": STORE_COLLECTIONS[source],
    }
    types = _get_field_types(source) | dict.fromkeys(
        _get_raw_json_fields(source, declared_shapes), "string"
    )
    df = (
        spark.read.format("mongodb")
        .schema(_build_collection_schema("string", types))
        .options(**options)
        .load()
    )
    return _normalize_documents(df, source, F.col("_id"))


def _get_field_types(source: str) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in struct_type(DOCUMENT_SCHEMAS[source])
    }


def _get_raw_json_fields(source: str, declared_shapes: bool) -> list[str]:
    return [
        field.name
        for field in struct_type(DOCUMENT_SCHEMAS[source])
        if field.name in FREE_FORM_FIELDS
        or not (declared_shapes or isinstance(field.dataType, AtomicType))
    ]


def _build_collection_schema(id_type: str, types: dict[str, str]) -> str:
    fields = {"_id": id_type} | types
    return ", ".join(
        f"`{STORE_FIELDS.get(name, name)}` {dtype}" for name, dtype in fields.items()
    )


def _normalize_timestamp_string(value: Column) -> Column:
    """Convert a `$date` holding a string or epoch milliseconds to an ISO string.

    Plain strings are returned unchanged, and any other value is serialized as JSON.
    """
    date = F.try_variant_get(value, "$['$date']", "variant")
    millis = F.coalesce(
        F.try_variant_get(date, "$['$numberLong']", "string"), date.cast("string")
    )
    seconds = F.when(
        millis.rlike(r"^-?\d{1,15}\z"), millis.try_cast("decimal(15,0)") / 1000
    )
    iso_string = F.concat(
        F.translate(from_epoch_seconds(seconds).cast("string"), " ", "T"), F.lit("Z")
    )
    return F.coalesce(variant_string(date), iso_string, value.cast("string"))


def _normalize_documents(df: DataFrame, source: str, object_id: Column) -> DataFrame:
    """Apply the library's field names and derive `inserted_at` from the ObjectId's timestamp prefix."""
    field_names = struct_type(DOCUMENT_SCHEMAS[source]).names
    return df.select(
        object_id.alias("object_id"),
        *[F.col(STORE_FIELDS.get(name, name)).alias(name) for name in field_names],
        from_epoch_seconds(F.conv(F.substring(object_id, 1, 8), 16, 10)).alias(
            "inserted_at"
        ),
    )
