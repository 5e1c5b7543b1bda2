"""Reader for landing directories with one fetched document per file."""

from __future__ import annotations

from datetime import datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import from_epoch_seconds
from millrace.storage import Location


def read_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read one row per file, with its full text as `body` and its modification time as `fetched_at`.

    `file_id` is the file stem if numeric (as in `17.json`), otherwise a hash of the name. Tables are
    keyed by this id, so collisions such as `7.json` and `007.json` raise an error.
    """
    listing_df = spark.read.format("binaryFile").load(landing_dir)
    names_df = _get_listed_file_names(listing_df)
    ids_df = names_df.groupBy(_derive_file_id()).agg(
        F.min("name").alias("one"), F.max("name").alias("other")
    )
    if collision := ids_df.filter("one != other").first():
        raise ValueError(
            f"{collision.one} and {collision.other} in {landing_dir} have the same file id"
        )

    files_df = spark.read.text(landing_dir, wholetext=True).select(
        F.col("_metadata.file_name").alias("name"),
        from_epoch_seconds(F.col("_metadata.file_modification_time")).alias(
            "fetched_at"
        ),
        F.col("value").alias("body"),
    )
    skipped_df = names_df.join(
        listing_df.select(F.col("_metadata.file_name").alias("name")),
        "name",
        "left_anti",
    )
    return files_df.unionByName(
        _build_empty_file_records(skipped_df, landing_dir)
    ).select(_derive_file_id(), "fetched_at", "body")


def _derive_file_id() -> Column:
    numeric_id = F.regexp_extract("name", r"^(\d+)(\.[A-Za-z]+)?\z", 1).try_cast(
        "bigint"
    )
    return F.coalesce(numeric_id, F.xxhash64("name")).alias("file_id")


def _get_listed_file_names(listing_df: DataFrame) -> DataFrame:
    """Return the `name` of every input file, including empty files, without collecting paths to Python."""
    spark = listing_df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        listing_df._jdf.inputFiles()
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).select(
        F.substring_index("value", "/", -1).alias("name")
    )


def _build_empty_file_records(skipped_df: DataFrame, landing_dir: str) -> DataFrame:
    """Build rows for the zero-byte files that Spark scans skip, so that empty fetches are still recorded."""
    spark = skipped_df.sparkSession

    def get_modification_time(name: str) -> datetime:
        millis = Location(spark, f"{landing_dir}/{unquote(name)}").modified_millis()
        return datetime(1970, 1, 1) + timedelta(milliseconds=millis)

    return spark.createDataFrame(
        [
            (row.name, get_modification_time(row.name), "")
            for row in skipped_df.collect()
        ],
        "name string, fetched_at timestamp_ntz, body string",
    )
