"""Transaction interfaces shared by the Parquet warehouse and database sinks."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.projection import align_by_position
from millrace.tables import Table


class Transaction(ABC):
    """An atomic set of changes to any number of tables.

    Input columns are matched to table columns by name. Different tables may be modified concurrently.
    """

    spark: SparkSession

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist yet."""

    @abstractmethod
    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows without deduplicating against existing data."""

    @abstractmethod
    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Replace all rows. An empty DataFrame truncates the table."""

    @abstractmethod
    def replace_from(self, table: Table, start_date: date, df: DataFrame) -> None:
        """Delete rows dated on or after `start_date`, then append `df`. Rows with a null date are kept."""

    @abstractmethod
    def upsert(
        self,
        table: Table,
        df: DataFrame,
        keep: Sequence[str] = (),
        version: Sequence[str] = (),
    ) -> None:
        """Insert or update rows by the table's key. See `operators.merge.upsert` for the semantics."""

    def append_by_position(self, table: Table, df: DataFrame) -> None:
        """Append rows, matching columns by position rather than by name."""
        self.append(table, align_by_position(df, table.schema))


class Store(ABC):
    """A collection of tables with transactional writes."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the latest committed version of the table, which is empty if it was never written."""

    @abstractmethod
    def transaction(self) -> AbstractContextManager[Transaction]:
        """Open a transaction that commits when the block exits, or rolls back if it raises."""

    def run(self, job: Callable[..., Any], *args: Any, **kwargs: Any) -> Any:
        """Call `job(transaction, ...)` in a new transaction."""
        with self.transaction() as txn:
            return job(txn, *args, **kwargs)
