"""Helpers for building small test inputs and comparing results."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.operators.projection import struct_type
from millrace.sizing import BROADCAST_BYTES, ROWS_PER_BLOCK, SMALL_TABLE_BYTES
from millrace.sources.schemas import SOURCE_SCHEMAS
from millrace.tables import (
    MODERATION_QUEUE,
    SUPPORT_TICKETS,
    TEMPERATURE_CALENDAR,
    USER_SESSIONS,
)

# Low thresholds that force small inputs through the code paths for very large or skewed data.
LARGE_DATA_CONFIG = {
    ROWS_PER_BLOCK.setting: 7,
    BROADCAST_BYTES.setting: 0,
    SMALL_TABLE_BYTES.setting: 0,
}

SCHEMAS = SOURCE_SCHEMAS | {
    table.name: table.schema
    for table in (
        TEMPERATURE_CALENDAR,
        USER_SESSIONS,
        SUPPORT_TICKETS,
        MODERATION_QUEUE,
    )
}


def create_arrow_table(schema, rows):
    """Create an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(struct_type(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema, rows):
    """Create a DataFrame. `schema` is a DDL string or the name of a source or table."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir, tables):
    """Write every source and stored table as Parquet. Those missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def table_rows(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def run_sql(data_dir, sql):
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(table_path)).create_view(table_path.stem)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def collect_rows(rows):
    return [
        tuple(row) for row in (rows.collect() if hasattr(rows, "collect") else rows)
    ]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats to nine significant digits."""

    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
    assert len(actual) == len(expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_scanned_files(df):
    """Return the files that a scan reads after Spark prunes those excluded by its filters."""
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    if not df.inputFiles():
        return set()
    partitions = scans.head().inputRDD().filePartitions()
    files = [
        file
        for index in range(partitions.size())
        for file in partitions.apply(index).files()
    ]
    return {file.toPath().toString() for file in files}
