"""End-to-end run of the daily pipeline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.daily_run import run_day, table_totals
from millrace.queries.dataset import Dataset
from millrace.queries.replication import STORED_TABLES
from millrace.queries.temperature import RUN_DATE
from millrace.sinks.warehouse import Warehouse
from millrace.tables import TEMPERATURE_CALENDAR


def daily_run_with_restart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily jobs with a simulated interruption and restart, and return per-table totals."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(TEMPERATURE_CALENDAR, *STORED_TABLES)
    deferred_jobs = {"temperature_recent_days", "support_stats"}
    run_day(warehouse, dataset.whole_source, run_date, stop_before=deferred_jobs)
    reopened_warehouse = Warehouse(spark, warehouse.root.path)
    run_day(reopened_warehouse, dataset.whole_source, run_date)
    return table_totals(reopened_warehouse)
