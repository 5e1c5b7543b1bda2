"""Global row numbering based on each record's source file and position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.operators.ordered import offsets
from millrace.scratch import materialize


def add_global_row_number(df: DataFrame, output_col: str) -> DataFrame:
    """Replace `_file` and `_position` with a 1-based row number across all files.

    Files are ordered by name. Positions must be consecutive within a file but may start at any
    value. Only the per-file counts are sorted, which avoids a global sort of the records.
    """
    file_stats_df = df.groupBy("_file").agg(
        F.count("*").alias("records"), F.min("_position").alias("first_position")
    )
    offsets_df = offsets(materialize(file_stats_df), ["_file"], "records").select(
        "_file", (F.col("offset") - F.col("first_position") + 1).alias("_shift")
    )
    return (
        lookup_join(df, offsets_df, ["_file"])
        .select((F.col("_position") + F.col("_shift")).alias(output_col), "*")
        .drop("_file", "_position", "_shift")
    )


def read_sorted_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read globally sorted Parquet files, adding the global row number as `sort_position`."""
    df = spark.read.schema(schema).parquet(path)
    indexed_df = df.withColumns(
        {
            "_file": F.col("_metadata.file_name"),
            "_position": F.col("_metadata.row_index"),
        }
    )
    return add_global_row_number(indexed_df, "sort_position")
