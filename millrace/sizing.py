"""Partition sizing heuristics based on data volume and cluster size.

These thresholds select between plans that return the same rows. Tests cover both sides of each threshold.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

STORED_BYTES_PER_PARTITION = 16 * 1024 * 1024
ROW_GROUP_BYTES = 128 * 1024 * 1024
MIN_BYTES_PER_PARSING_TASK = 192 * 1024


class SizeThreshold(NamedTuple):
    """A size threshold that a session setting can override."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Groups with more rows than this are split across tasks.
ROWS_PER_BLOCK = SizeThreshold("spark.millrace.rowsPerBlock", 20_000)

# Maximum stored size of a table to broadcast.
BROADCAST_BYTES = SizeThreshold("spark.millrace.broadcastBytes", 8 * 1024 * 1024)

# Upserts fully rewrite tables up to this size, which is cheaper than scanning their files for the
# changed keys and avoids accumulating small files. Larger writes are sorted by the table's key.
SMALL_TABLE_BYTES = SizeThreshold("spark.millrace.smallTableBytes", 128 * 1024 * 1024)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which operators use as a proxy for cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for stored tables but too high after joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate a partition count for stages that adaptive query execution cannot coalesce.

    The estimate is raised to the default parallelism, then capped at the shuffle partition count.
    """
    spark = df.sparkSession
    num_partitions = estimate_size_bytes(df) // STORED_BYTES_PER_PARTITION
    return min(
        max(num_partitions, spark.sparkContext.defaultParallelism),
        get_shuffle_partitions(spark),
    )


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a table stored in a few mid-sized files to parallelize expensive parsing.

    Such files often have a single row group, which only one task can read and parse. Streams and
    tables that are tiny, large or spread over many files are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or (size_bytes := estimate_size_bytes(df)) > num_cores * ROW_GROUP_BYTES
    ):
        return df
    num_partitions = min(num_cores, size_bytes // MIN_BYTES_PER_PARSING_TASK)
    return (
        df.repartition(num_partitions)
        if 0 < 2 * len(df.inputFiles()) <= num_partitions
        else df
    )
