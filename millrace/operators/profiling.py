"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from millrace.operators.merge import union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `position` and summary statistics for each `table_name` and `column_name`.

    `row_count` is the table's row count, `filled` the non-null count, `distinct_values` the distinct
    count and `greatest` the maximum of a numeric column. Each table is scanned once, and columns of
    empty tables are included.
    """
    group_cols = ["table_name", "column_name", "position"]
    cells_df = union_all(
        _unpivot_cells(table_name, df) for table_name, df in tables.items()
    )
    return (
        cells_df.groupBy(*group_cols, "text", "number")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("is_filled", F.isnotnull("text") | F.isnotnull("number"))
        .groupBy(group_cols)
        .agg(
            F.sum("weight").alias("row_count"),
            F.expr("sum(if(is_filled, weight, 0))").alias("filled"),
            F.count_if("is_filled").alias("distinct_values"),
            F.max("number").alias("greatest"),
        )
    )


def _unpivot_cells(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, plus a zero-weight null placeholder row per column."""
    cell_structs = []
    for position, field in enumerate(df.schema, start=1):
        value = F.col("row")[field.name]
        is_numeric = isinstance(field.dataType, NumericType)
        # Adding zero normalizes -0.0 to 0.0. The string distinguishes integers beyond double precision.
        cell_structs.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"),
                (value + 0 if is_numeric else value).cast("string").alias("text"),
                (value if is_numeric else F.lit(None)).cast("double").alias("number"),
            )
        )
    placeholder_df = df.sparkSession.range(0, 1, 1, 1).selectExpr("0 as weight")
    weighted_df = union_all(
        [df.selectExpr("struct(*) as row", "1 as weight"), placeholder_df]
    )
    return weighted_df.select(
        F.lit(table_name).alias("table_name"),
        "weight",
        F.inline(F.array(*cell_structs)),
    )
