"""Reader for temperature sensor CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import from_epoch_seconds
from millrace.scratch import materialize
from millrace.sources.file_order import add_global_row_number

# Maps CSV header names to DataFrame column names.
CSV_COLUMN_MAPPING = {
    "id": "id",
    "room_id/id": "room_id",
    "noted_date": "noted_date",
    "temp": "temp",
    "out/in": "out_in",
}

# RFC 4180: quotes inside a field are escaped by doubling, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_sensor_csv(
    spark: SparkSession, path: str, multi_line: bool | None = None
) -> DataFrame:
    """Read sensor records as raw strings, with `line_no` numbering them across files in name order.

    A mismatched header, a record with the wrong number of fields, or an unclosed quote raises an
    error naming the file.

    A file is splittable across tasks only if no field contains a line break. This is detected with a
    quick parallel scan for lines with unbalanced quotes. Pass `multi_line` explicitly to skip the scan.
    """
    if multi_line is None:
        multi_line = not _find_lines_with_unbalanced_quotes(spark, path).isEmpty()
    raw_df = (
        spark.read.schema(", ".join(f"`{name}` string" for name in CSV_COLUMN_MAPPING))
        .options(**CSV_OPTIONS, multiLine=multi_line, enforceSchema=False)
        .csv(path, mode="FAILFAST", unescapedQuoteHandling="RAISE_ERROR")
    )
    indexed_df = raw_df.select(
        *[
            F.col(f"`{name}`").alias(alias)
            for name, alias in CSV_COLUMN_MAPPING.items()
        ],
        from_epoch_seconds(F.col("_metadata.file_modification_time")).alias(
            "landed_at"
        ),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias("_file"),
        F.monotonically_increasing_id().alias("_position"),
    )
    records_df = materialize(indexed_df)
    if multi_line:
        _validate_quotes_closed(records_df, path)
    return add_global_row_number(records_df, "line_no")


def _validate_quotes_closed(df: DataFrame, path: str) -> None:
    """Raise an error if a record's last field has an unclosed quote.

    Such a field consumes the rest of the file while the record still has the expected field count.
    The check applies only to files with a line break in that field, and is skipped if there are none.
    """
    candidate_files_df = df.filter(F.col("out_in").rlike(r"[\r\n]")).select(
        "_file.file_path"
    )
    if candidate_files_df.isEmpty():
        return
    counts_df = (
        _find_lines_with_unbalanced_quotes(df.sparkSession, path)
        .groupBy("file_path")
        .count()
    )
    if (
        malformed_file := counts_df.filter("count % 2 = 1")
        .join(candidate_files_df, "file_path", "left_semi")
        .first()
    ):
        raise ValueError(f"a quote is never closed in {malformed_file.file_path}")


def _find_lines_with_unbalanced_quotes(spark: SparkSession, path: str) -> DataFrame:
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    return (
        spark.read.text(path).filter(quote_count % 2 == 1).select("_metadata.file_path")
    )
