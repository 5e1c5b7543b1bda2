"""Intermediate tables in the cluster's shared checkpoint directory.

Intermediate results that are read more than once are materialized as Parquet. This truncates
lineage, tolerates executor loss, and gives the planner accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from millrace.storage import ManagedDirectory

_temp_table_dirs: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "temporary_tables", default=None
)
_stored: WeakSet[DataFrame] = WeakSet()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> ManagedDirectory:
    """Return a unique scratch directory on shared storage."""
    return ManagedDirectory(
        spark, f"{get_scratch_root(spark).rstrip('/')}/millrace", label
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read it back, or return it unchanged if already materialized."""
    return rows if rows in _stored else _store(rows)


def materialize_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate tables it created."""
    outer_context = copy_context()
    with temporary_tables():
        return outer_context.run(_store, compute())


def _store(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    table_dir = new_scratch_dir(spark, "table")
    if (temp_dirs := _temp_table_dirs.get()) is not None:
        temp_dirs.append(table_dir)
    rows.write.parquet(table_dir.path)
    materialized_df = spark.read.schema(rows.schema).parquet(table_dir.path)
    _stored.add(materialized_df)
    return materialized_df


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables materialized inside the block on exit."""
    temp_dirs: list[ManagedDirectory] = []
    token = _temp_table_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _temp_table_dirs.reset(token)
        for table_dir in temp_dirs:
            table_dir.discard()
