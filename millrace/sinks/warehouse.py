"""A Parquet warehouse with atomic multi-table transactions.

Write cost scales with the data affected. Appends add a directory, date-partitioned tables replace
individual partitions, and large keyed tables are sorted by key so that upserts rewrite only matching files.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import merge
from millrace.operators.joins import null_safe_join, filter_by_keys
from millrace.operators.projection import (
    align_by_name,
    column_difference,
    empty_dataframe,
    merge_schemas,
)
from millrace.scratch import materialize
from millrace.sinks.snapshots import TablePart, Snapshot, StoredTable
from millrace.sinks.transaction import Store, Transaction
from millrace.sizing import (
    SMALL_TABLE_BYTES,
    estimate_size_bytes,
    estimate_num_partitions,
)
from millrace.storage import Location, ManagedDirectory, decode_file_path
from millrace.tables import Table

_DAY_PARTITION_COLUMN = "stored_day"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentModificationError(RuntimeError):
    """Raised when another transaction has already modified the same table or mark. Retry the job."""


class Warehouse(Store):
    """Tables under one root directory. Supports a single writer process and any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._publishing = threading.Lock()

    def read(self, table: Table) -> DataFrame:
        return self._begin().read(table)

    def read_as_stored(self, table: Table) -> DataFrame:
        return self._begin().read_as_stored(table)

    def mark(self, name: str, default: Any = None) -> Any:
        return self._begin().mark(name, default)

    def retired_paths(self) -> list[str]:
        """List old snapshots and the directories and files that no table references any more.

        These are retained for active readers. Call this only while no job is writing, because
        uncommitted directories also appear unreferenced.
        """
        latest = Snapshot.latest(self.root)
        stale_paths = self.root.matching("snapshots/*.json")[:-1]
        for name, metadata in latest.tables.items():
            parts_by_path = {part.path: part for part in metadata.parts}
            active_parent_dirs = {path.rpartition("/")[0] for path in parts_by_path}
            for write_dir in self.root.matching(f"{name}/write-*"):
                partitioned = write_dir in active_parent_dirs
                for path in (
                    Location(self.spark, write_dir).matching(
                        f"{_DAY_PARTITION_COLUMN}=*"
                    )
                    if partitioned
                    else [write_dir]
                ):
                    part = parts_by_path.get(path)
                    stale_paths += (
                        [f"{path}/{file}" for file in part.replaced] if part else [path]
                    )
        return stale_paths

    @contextmanager
    def transaction(self) -> Iterator[WarehouseTransaction]:
        txn = self._begin()
        try:
            yield txn
        except BaseException:
            txn.discard()
            raise
        self._publish(txn.base, txn.pending)

    def _begin(self) -> WarehouseTransaction:
        return WarehouseTransaction(self.root, Snapshot.latest(self.root))

    def _publish(self, base: Snapshot, pending: Snapshot) -> None:
        with self._publishing:
            latest = Snapshot.latest(self.root)
            conflicts = [
                name
                for name in pending.tables
                if latest.tables.get(name) != base.tables.get(name)
            ]
            conflicts += [
                name
                for name in pending.marks
                if latest.marks.get(name) != base.marks.get(name)
            ]
            if conflicts:
                raise ConcurrentModificationError(", ".join(conflicts))
            merged = Snapshot(
                latest.number + 1,
                latest.tables | pending.tables,
                latest.marks | pending.marks,
            )
            merged.save(self.root)


class WarehouseTransaction(Transaction):
    """Uncommitted changes to a warehouse. Reads within the transaction see its own writes.

    Stored columns missing from a job's `Table` definition keep their values in all retained rows.
    """

    def __init__(self, root: Location, base: Snapshot):
        self.spark = root.spark
        self.base, self.pending = base, Snapshot()
        self._root = root
        self._written: list[ManagedDirectory] = []

    def read(self, table: Table) -> DataFrame:
        return align_by_name(self.read_as_stored(table), table.schema)

    def read_as_stored(self, table: Table) -> DataFrame:
        """Read the table with its stored schema, preserving column order, names and types."""
        return self._scan(self._stored(table))

    def read_days(self, table: Table, days: Collection[date | None]) -> DataFrame:
        """Read the given date partitions. Other partitions are pruned before file listing."""
        return align_by_name(
            self._scan(
                _filter_parts_by_day(self._stored(table), lambda day: day in days)
            ),
            table.schema,
        )

    def mark(self, name: str, default: Any = None) -> Any:
        return self.pending.marks.get(name, self.base.marks.get(name, default))

    def set_mark(self, name: str, value: Any) -> None:
        """Set a small JSON value that is committed atomically with the tables."""
        self.pending.marks[name] = value

    def copy_from(self, table: Table, path: str, keep_layout: bool = False) -> None:
        """Clone existing Parquet data into the table without modifying the source.

        With `keep_layout`, the table permanently adopts the source schema, and jobs write only those
        columns. Files are shared copy-on-write, so data is rewritten immediately only if the source
        is partitioned or the table requires date partitioning.
        """
        source_df = (
            self.spark.read if keep_layout else self.spark.read.schema(table.schema)
        ).parquet(path)
        empty_table = StoredTable(
            source_df.schema.toDDL() if keep_layout else table.schema, [], keep_layout
        )
        source_dir = Location(self.spark, path)
        if table.day_column or source_dir.last("[!_.]*/*"):
            self._change(table, empty_table, source_df)
        else:
            self.pending.tables[table.name] = empty_table._replace(
                parts=[_part_from_folder(source_dir)]
            )

    def append(self, table: Table, df: DataFrame) -> None:
        self._change(table, self._widened(table), df)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        metadata = self._stored(table)
        schema = metadata.schema if metadata.fixed_layout else table.schema
        self._change(table, metadata._replace(schema=schema, parts=[]), df)

    def replace_from(self, table: Table, start_date: date, df: DataFrame) -> None:
        self._change(
            table,
            _filter_parts_by_day(
                self._widened(table), lambda day: not day or day < start_date
            ),
            df,
        )

    def replace_days(
        self, table: Table, days: Collection[date | None], df: DataFrame
    ) -> None:
        """Drop the given date partitions, then append `df`. Other partitions are not read."""
        self._change(
            table,
            _filter_parts_by_day(self._widened(table), lambda day: day not in days),
            df,
        )

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        keep: Sequence[str] = (),
        version: Sequence[str] = (),
    ) -> None:
        if not table.key:
            raise ValueError(f"{table.name} has no key to upsert on")
        metadata = self._widened(table)
        if not metadata.parts:
            self._change(table, metadata, df)
            return
        if set(version) & set(column_difference(table.schema, metadata.schema)):
            version = ()
        keep = [*keep, *column_difference(metadata.schema, table.schema)]
        self._rewrite_keys(
            table,
            align_by_name(df, metadata.schema),
            table.key,
            lambda affected_df, batch_df: merge.upsert(
                affected_df, batch_df, table.key, keep, version
            ),
        )

    def replace_keys(self, table: Table, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete rows that match a row of `keys_df` on all its columns, then append `df`."""

        def replace_matching_rows(
            affected_df: DataFrame, keys_df: DataFrame
        ) -> DataFrame:
            unmatched_df = null_safe_join(
                affected_df, keys_df, keys_df.columns, "left_anti"
            )
            return merge.union_all([unmatched_df, align_by_name(df, table.schema)])

        self._rewrite_keys(table, keys_df, keys_df.columns, replace_matching_rows)

    def compact(self, table: Table) -> None:
        """Compact the small files left by incremental writes by rebalancing and rewriting the table."""
        df = self.read_as_stored(table).hint("rebalance")
        self._change(table, self._stored(table)._replace(parts=[]), df)

    def discard(self) -> None:
        """Delete the directories written by this transaction."""
        for write_dir in self._written:
            write_dir.discard()

    def _stored(self, table: Table) -> StoredTable:
        metadata = self.pending.tables.get(table.name) or self.base.tables.get(
            table.name
        )
        return metadata or StoredTable(table.schema, [])

    def _widened(self, table: Table) -> StoredTable:
        metadata = self._stored(table)
        if metadata.fixed_layout:
            return metadata
        return metadata._replace(schema=merge_schemas(metadata.schema, table.schema))

    def _scan(self, metadata: StoredTable) -> DataFrame:
        if not metadata.parts:
            return empty_dataframe(self.spark, metadata.schema)
        reader = self.spark.read.schema(metadata.schema).option(
            "recursiveFileLookup", True
        )
        df = reader.parquet(*[part.path for part in metadata.parts])
        # Spark generates unique file names and applies this filter before opening any files.
        replaced_files = [name for part in metadata.parts for name in part.replaced]
        file_name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
        return df.filter(~file_name.isin(replaced_files)) if replaced_files else df

    def _rewrite_keys(
        self,
        table: Table,
        batch_df: DataFrame,
        keys: Sequence[str],
        rewrite: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Replace the files containing any of the batch's keys with `rewrite(affected_df, batch_df)`."""
        metadata = self._widened(table)
        affected_df = self._scan(metadata)
        retained_parts = []
        if estimate_size_bytes(affected_df) > SMALL_TABLE_BYTES.of(self.spark):
            batch_df = materialize(batch_df)
            matched_df = filter_by_keys(
                affected_df.select(*keys, "_metadata.file_path"), batch_df.select(*keys)
            )
            paths = [
                decode_file_path(path)
                for (path,) in matched_df.select("file_path").distinct().collect()
            ]
            affected_df = self._scan(
                metadata._replace(parts=[TablePart(path, 1, []) for path in paths])
            )
            retained_parts = _without_files(metadata.parts, paths)
        size_bytes = estimate_size_bytes(affected_df) + estimate_size_bytes(batch_df)
        self._change(
            table,
            metadata._replace(parts=retained_parts),
            rewrite(affected_df, batch_df),
            size_bytes,
        )

    def _change(
        self,
        table: Table,
        retained: StoredTable,
        df: DataFrame,
        size_bytes: int | None = None,
    ) -> None:
        write_dir = ManagedDirectory(
            self.spark, f"{self._root.path}/{table.name}", "write"
        )
        self._written.append(write_dir)
        df = align_by_name(df, retained.schema)
        if table.day_column:
            # Range partition by date and row hash to limit files per day while still splitting skewed days.
            row_hash = F.xxhash64("*", F.spark_partition_id())
            range_cols = {
                _DAY_PARTITION_COLUMN: F.to_date(table.day_column),
                "_hash": row_hash,
            }
            partitioned_df = df.withColumns(range_cols).repartitionByRange(
                estimate_num_partitions(df), *range_cols
            )
            partitioned_df.drop("_hash").write.partitionBy(
                _DAY_PARTITION_COLUMN
            ).parquet(write_dir.path)
            new_parts = [
                _part_from_folder(Location(self.spark, path))
                for path in write_dir.matching(f"{_DAY_PARTITION_COLUMN}=*")
            ]
            if not new_parts:
                write_dir.discard()
        else:
            if table.key and (
                size_bytes or estimate_size_bytes(df)
            ) > SMALL_TABLE_BYTES.of(self.spark):
                df = df.orderBy(*table.key)
            df.write.parquet(write_dir.path)
            new_parts = [_part_from_folder(write_dir)]
        self.pending.tables[table.name] = retained._replace(
            parts=retained.parts + new_parts
        )


def _part_from_folder(directory: Location) -> TablePart:
    return TablePart(directory.uri(), directory.count_files(), [])


def _without_files(parts: list[TablePart], paths: list[str]) -> list[TablePart]:
    """Return the parts with the given files marked as replaced, dropping parts with no active files."""
    replaced = {part.path: list(part.replaced) for part in parts}
    for path in paths:
        directory, _, file_name = path.rpartition("/")
        replaced[path if path in replaced else directory].append(file_name)
    return [
        p._replace(replaced=sorted(replaced[p.path]))
        for p in parts
        if len(replaced[p.path]) < p.files
    ]


def _filter_parts_by_day(
    metadata: StoredTable, predicate: Callable[[date | None], bool]
) -> StoredTable:
    def parse_partition_date(part: TablePart) -> date | None:
        _, separator, partition_value = part.path.rpartition(
            f"/{_DAY_PARTITION_COLUMN}="
        )
        if not separator:
            raise ValueError(f"{part.path} is not laid out by day")
        return (
            None
            if partition_value == _NULL_PARTITION_VALUE
            else date.fromisoformat(partition_value)
        )

    return metadata._replace(
        parts=[part for part in metadata.parts if predicate(parse_partition_date(part))]
    )
