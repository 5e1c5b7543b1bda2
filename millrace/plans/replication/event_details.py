"""Profile schemaless event `details` and flatten them into a typed table with schema evolution."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_text import parse_json_or_null, variant_type
from millrace.functions.times import iso_time_or_null
from millrace.operators.merge import upsert
from millrace.operators.projection import align_by_name, with_columns_evaluated_once
from millrace.scratch import materialize
from millrace.sinks.warehouse import Warehouse, WarehouseTransaction
from millrace.sizing import repartition_for_parsing
from millrace.tables import Table

_LAYOUT_MARK_KEY = "layout/event_details"
_EVENT_DETAILS = Table(
    "event_details",
    "object_id string, event_id string, event_time timestamp_ntz, event_type string, details string",
    key=("object_id",),
)


class TooManyFieldsError(ValueError):
    """Raised when the distinct detail fields exceed the column limit, e.g. when IDs are used as keys."""


class DetailColumn(NamedTuple):
    name: str
    data_type: str


def profile_event_details(events: DataFrame) -> DataFrame:
    """Return counts and first/last seen times by event type, top-level field and JSON type.

    Non-object details are profiled as a single value with a null `field`; their type may also
    be 'absent' or 'invalid'.
    """
    parsed = with_columns_evaluated_once(
        repartition_for_parsing(events),
        whole=parse_json_or_null(F.col("details"), "variant"),
    )
    fallback_entries = F.array(
        F.struct(F.lit(None).alias("key"), F.col("whole").alias("value"))
    )
    entries = F.coalesce(_json_object_entries(F.col("whole")), fallback_entries)
    json_type = F.when(F.isnull("details"), "absent").otherwise(
        F.coalesce(variant_type(F.col("value")), F.lit("invalid"))
    )
    return (
        parsed.select("event_type", "inserted_at", "details", F.inline(entries))
        .groupBy(
            "event_type", F.col("key").alias("field"), json_type.alias("json_type")
        )
        .agg(
            F.count("*").alias("documents"),
            F.min("inserted_at").alias("first_seen"),
            F.max("inserted_at").alias("last_seen"),
        )
    )


def get_event_details_table(warehouse: Warehouse | WarehouseTransaction) -> Table:
    """Return the flattened table definition with its current schema."""
    return _table(_load_detail_schema(warehouse))


def load_event_details(
    target: WarehouseTransaction, events: DataFrame, max_columns: int = 2_000
) -> None:
    """Upsert one row per document, with a typed `detail_` column for each field of its details.

    Nested object fields are also flattened. A new field adds a column without rewriting existing
    data; a new type widens its column, from bigint to double or from any type to string.
    `details` retains the raw JSON, and widened columns are backfilled from it, so their values
    do not depend on which run loaded them. Raises TooManyFieldsError if the batch would result
    in more than `max_columns` detail columns.
    """
    parsed_events = events.withColumn(
        "event_time", iso_time_or_null(F.col("event_time"))
    )
    batch = materialize(
        _with_detail_fields(align_by_name(parsed_events, _EVENT_DETAILS.schema))
    )
    current_schema = _load_detail_schema(target)
    evolved_schema = _evolve_schema(current_schema, batch, max_columns)
    columns = {
        column.name: F.col("fields")[path] for path, column in evolved_schema.items()
    }
    if all(evolved_schema[path] == column for path, column in current_schema.items()):
        target.upsert(_table(evolved_schema), batch.withColumns(columns))
    else:
        merged = upsert(
            _with_detail_fields(target.read(_EVENT_DETAILS)), batch, _EVENT_DETAILS.key
        )
        target.overwrite(_table(evolved_schema), merged.withColumns(columns))
    target.set_mark(_LAYOUT_MARK_KEY, evolved_schema)


def _with_detail_fields(df: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        repartition_for_parsing(df),
        fields=_flatten_details(parse_json_or_null(F.col("details"), "variant")),
    )


def _json_object_entries(value: Column) -> Column:
    """Return the (key, value) pairs of a JSON object, or null for any other value."""
    return F.map_entries(value.try_cast("map<string, variant>"))


def _flatten_details(details: Column) -> Column:
    """Flatten up to two levels into a map of dotted paths to non-null values, escaping dots in keys."""

    def escape_key(entry: Column) -> Column:
        return F.regexp_replace(entry["key"], r"[.\\]", r"\\$0")

    def flatten_entry(parent: Column) -> Column:
        child_entries = F.transform(
            _json_object_entries(parent["value"]),
            lambda child: F.struct(
                F.concat_ws(".", escape_key(parent), escape_key(child)).alias("path"),
                child["value"].alias("value"),
            ),
        )
        fallback_entries = F.array(
            F.struct(escape_key(parent).alias("path"), parent["value"].alias("value"))
        )
        return F.when(F.size(child_entries) > 0, child_entries).otherwise(
            fallback_entries
        )

    leaves = F.flatten(F.transform(_json_object_entries(details), flatten_entry))
    return F.map_from_entries(
        F.filter(leaves, lambda leaf: ~F.is_variant_null(leaf["value"]))
    )


def _evolve_schema(
    schema: dict[str, DetailColumn], batch: DataFrame, max_columns: int
) -> dict[str, DetailColumn]:
    """Widen existing column types to fit the batch and add a column for each new field."""
    inferred_type = F.schema_of_variant("value")
    data_type = (
        F.when(inferred_type.isin("BIGINT", "BOOLEAN"), F.lower(inferred_type))
        .when(inferred_type.rlike("^(DECIMAL|DOUBLE)"), "double")
        .otherwise("string")
    )
    batch_fields = (
        batch.select(F.explode("fields").alias("path", "value"))
        .groupBy("path")
        .agg(F.collect_set(data_type).alias("types"))
        .orderBy("path")
        .take(max_columns + 1)
    )
    if len({*schema, *[row.path for row in batch_fields]}) > max_columns:
        raise TooManyFieldsError(
            f"the event details have more than max_columns={max_columns} fields"
        )
    evolved = dict(schema)
    for path, types in batch_fields:
        if path in evolved:
            evolved[path] = DetailColumn(
                evolved[path].name, _widen_types({evolved[path].data_type, *types})
            )
        else:
            evolved[path] = DetailColumn(
                _unique_column_name(path, evolved), _widen_types(set(types))
            )
    return evolved


def _widen_types(types: set[str]) -> str:
    if len(types) == 1:
        return types.pop()
    return "double" if types == {"bigint", "double"} else "string"


def _unique_column_name(path: str, schema: dict[str, DetailColumn]) -> str:
    name = "detail_" + re.sub(r"[^a-z0-9]+", "_", path.lower())
    existing_names = {column.name for column in schema.values()}
    while name in existing_names:
        name += "_"
    return name


def _load_detail_schema(
    warehouse: Warehouse | WarehouseTransaction,
) -> dict[str, DetailColumn]:
    return {
        path: DetailColumn(*column)
        for path, column in warehouse.mark(_LAYOUT_MARK_KEY, {}).items()
    }


def _table(schema: dict[str, DetailColumn]) -> Table:
    columns = ", ".join(
        f"{name} {data_type}" for name, data_type in sorted(schema.values())
    )
    return _EVENT_DETAILS.extended(columns) if columns else _EVENT_DETAILS
