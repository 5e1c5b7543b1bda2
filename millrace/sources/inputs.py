"""Source lookup by name within an input directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.documents import read_collection_export
from millrace.sources.landed_files import read_landed_files
from millrace.sources.schemas import DOCUMENT_SCHEMAS, SOURCE_SCHEMAS
from millrace.sources.sensor_csv import read_sensor_csv
from millrace.storage import Location

# Takes a source name and returns its DataFrame.
SourceReader = Callable[[str], DataFrame]


def read_source(
    spark: SparkSession, input_dir: str, name: str, declared_shapes: bool = False
) -> DataFrame:
    """Read `<input_dir>/<name>.parquet`, falling back to the raw files in `<input_dir>/<name>/`.

    Raw files are CSV for sensors, JSON Lines for collections, and one document per file for the pet
    and nutrition feeds. Both paths return the same columns, except that an export's nested fields
    are raw JSON strings unless `declared_shapes` is set.
    """
    schema = SOURCE_SCHEMAS[name]
    path = f"{input_dir}/{name}"
    if Location(spark, f"{path}.parquet").exists():
        return spark.read.schema(schema).parquet(f"{path}.parquet")
    if name == "temperature_readings":
        return read_sensor_csv(spark, path)
    if name in DOCUMENT_SCHEMAS:
        return read_collection_export(spark, path, name, declared_shapes)
    return read_landed_files(spark, path)
