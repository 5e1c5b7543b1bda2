"""Access to a directory of sources and stored tables, with temporary warehouses for running jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.replication.collections import DEFAULT_CURSOR, Collection
from millrace.plans.replication.replicate import replicate
from millrace.scratch import new_scratch_dir
from millrace.session import configure
from millrace.sinks.warehouse import Warehouse
from millrace.sources.inputs import read_source
from millrace.tables import Table

# Empty tables are populated by an initial run as of the start of this date, then a run on current data.
FIRST_RUN_DATE = date(2026, 3, 1)


class Dataset:
    """The sources in `data_dir` and the warehouse tables stored there as `<name>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.folder = str(data_dir)

    def source(self, name: str) -> DataFrame:
        """Read a source with its declared schema, for use in reports."""
        return read_source(self.spark, self.folder, name, declared_shapes=True)

    def whole_source(self, name: str) -> DataFrame:
        """Read a source for loading, preserving the original schema of an export's nested values."""
        return read_source(self.spark, self.folder, name)

    def table(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self._path(table))

    def warehouse(self, *seed_tables: Table) -> Warehouse:
        """Create a temporary warehouse seeded with copies of the given tables."""
        warehouse = Warehouse(self.spark, new_scratch_dir(self.spark, "warehouse").path)
        if seed_tables:
            with warehouse.transaction() as target:
                for table in seed_tables:
                    target.copy_from(table, self._path(table))
        return warehouse

    def replicated_twice(
        self, collection: Collection, cursor: str = DEFAULT_CURSOR
    ) -> Warehouse:
        """Create a warehouse and replicate `collection` as of `FIRST_RUN_DATE`, then with current data."""
        warehouse = self.warehouse()
        documents = self.whole_source(collection.source)
        for snapshot in (
            documents.filter(F.col("inserted_at") < FIRST_RUN_DATE),
            documents,
        ):
            warehouse.run(replicate, collection, snapshot, cursor)
        return warehouse

    def _path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"
