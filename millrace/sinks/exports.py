"""File exports for downstream tools. Each writer fails if its output directory already exists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_text import parse_json_or_null
from millrace.sources.documents import FREE_FORM_FIELDS, STORE_FIELDS
from millrace.sources.sensor_csv import CSV_OPTIONS, CSV_COLUMN_MAPPING


def write_sorted_export(
    df: DataFrame, path: str, order_by: Sequence[str | Column]
) -> None:
    """Write Parquet files whose rows are globally sorted when read in file name order."""
    df.orderBy(*order_by).write.parquet(path)


def write_sensor_csv(df: DataFrame, path: str) -> None:
    """Write sensor records in the source CSV format, sorted by `line_no` across files in name order."""
    export_df = (
        df.orderBy("line_no")
        .select(*CSV_COLUMN_MAPPING.values())
        .toDF(*CSV_COLUMN_MAPPING)
    )
    export_df.write.options(**CSV_OPTIONS).csv(path)


def write_collection_export(df: DataFrame, path: str) -> None:
    """Write documents in MongoDB export format: JSON Lines with `$oid` ids and null fields omitted."""

    def to_export_column(name: str) -> Column:
        if name == "object_id":
            return F.struct(F.col(name).alias("$oid")).alias("_id")
        if name in FREE_FORM_FIELDS:
            return F.coalesce(
                parse_json_or_null(F.col(name), "variant"), F.col(name).cast("variant")
            ).alias(name)
        return F.col(name).alias(STORE_FIELDS.get(name, name))

    export_df = df.select(*[to_export_column(name) for name in df.columns])
    export_df.write.json(path, ignoreNullFields=True)
