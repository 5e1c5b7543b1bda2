"""Manifest of landed files, with duplicate detection by content hash."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.operators.merge import union_all
from millrace.scratch import materialize


def build_file_manifest(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return each file's size and SHA-256, and the ID of the first file in its feed with the same body.

    Append-only loads store a refetched document twice, so `first_file_id != file_id` identifies the
    source of duplicate rows. Bodies are hashed during the scan and never shuffled.
    """
    body = F.col("body").cast("binary")
    digests_df = materialize(
        union_all(
            files_df.withColumn("feed", F.lit(feed)) for feed, files_df in feeds.items()
        ).select(
            "feed",
            "file_id",
            "fetched_at",
            F.octet_length(body).cast("bigint").alias("byte_count"),
            F.sha2(body, 256).alias("digest"),
        )
    )
    duplicates_df = (
        digests_df.filter(F.isnotnull("digest"))
        .groupBy("feed", "digest")
        .agg(
            F.min_by("file_id", F.struct("fetched_at", "file_id")).alias("original"),
            F.count("*").alias("fetches"),
        )
        .filter(F.col("fetches") > 1)
    )
    first_file_id = F.when(F.isnotnull("digest"), F.coalesce("original", "file_id"))
    return lookup_join(digests_df, duplicates_df, ["feed", "digest"], "left").select(
        "feed", "file_id", "byte_count", "digest", first_file_id.alias("first_file_id")
    )
