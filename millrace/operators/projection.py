"""Schema alignment and projection helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.text import required


@cache
def struct_type(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def align_by_name(rows: DataFrame, schema: str) -> DataFrame:
    """Match the schema's column order, case and types. Missing columns are null; extras are dropped."""
    existing_cols = {name.lower() for name in rows.columns}
    return rows.selectExpr(
        *[
            f"cast({f'`{field.name}`' if field.name.lower() in existing_cols else 'null'}"
            f" as {field.dataType.simpleString()}) as `{field.name}`"
            for field in struct_type(schema)
        ]
    )


def column_difference(schema: str, other_schema: str) -> list[str]:
    """Return the columns of `schema` that are missing from `other_schema`, ignoring case."""
    other_cols = {name.lower() for name in struct_type(other_schema).names}
    return [
        name for name in struct_type(schema).names if name.lower() not in other_cols
    ]


def merge_schemas(schema: str, other_schema: str) -> str:
    """Return `schema` with any new columns from `other_schema` appended."""
    fields = struct_type(other_schema)
    new_cols = [
        f"`{name}` {fields[name].dataType.simpleString()}"
        for name in column_difference(other_schema, schema)
    ]
    return ", ".join([schema, *new_cols])


def require_non_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add not-null checks that fail the job when a null is read from any of `columns`."""
    return rows.withColumns(
        {name: required(F.col(name), f"{name} is absent") for name in columns}
    )


def align_by_position(rows: DataFrame, schema: str) -> DataFrame:
    """Match columns to the schema by position, ignoring their names."""
    target_cols = struct_type(schema).names
    if len(rows.columns) > len(target_cols):
        raise ValueError(f"{len(rows.columns)} columns do not fit into {target_cols}")
    return align_by_name(rows.toDF(*target_cols[: len(rows.columns)]), schema)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return align_by_name(spark.range(0).select().limit(0), schema)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, evaluating each expensive expression only once per row.

    Predicate pushdown inlines a projected expression into every filter pushed below it, so text
    would be reparsed for each condition. The optimizer does not push such filters through a generator.
    """
    columns_struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_cols = [f"`{name}`" for name in rows.columns if name not in columns]
    return rows.select(*passthrough_cols, F.inline(F.array(columns_struct)))
