"""Restartable entry point for all daily jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.merge import union_all
from millrace.plans.feeds.nutrition import (
    check_nutrition_files,
    load_daily_values,
    load_foods,
)
from millrace.plans.feeds.pets import load_pets
from millrace.plans.marts.activity import refresh_user_activity
from millrace.plans.marts.support import refresh_support_stats
from millrace.plans.replication.saved_cursors import replicate_from_saved_cursors
from millrace.plans.temperature.loads import (
    DEFAULT_LOOKBACK_DAYS,
    load_extremes,
    load_recent_days,
)
from millrace.scratch import temporary_tables
from millrace.session import run_concurrently
from millrace.sinks.warehouse import Warehouse, WarehouseTransaction
from millrace.sources.inputs import SourceReader
from millrace.tables import DAILY_TABLES, SUPPORT_STATS, USER_ACTIVITY

# Jobs in a lane run sequentially, each after the previous one commits. Lanes share no tables.
LANES = (
    ("pets",),
    ("daily_values", "foods"),
    ("temperature_extremes", "temperature_recent_days"),
    ("replication", "support_stats", "user_activity"),
)


def get_finished_jobs(warehouse: Warehouse, run_date: date) -> list[str]:
    """Return the names of the jobs that have committed for a run date."""
    return [
        job
        for lane in LANES
        for job in lane
        if warehouse.mark(_completion_mark_key(run_date, job))
    ]


def run_once(
    warehouse: Warehouse,
    run_date: date,
    job_name: str,
    job: Callable[[WarehouseTransaction], object],
) -> None:
    """Run a job unless it has finished for this date, committing a completion marker with its output."""
    if not warehouse.mark(_completion_mark_key(run_date, job_name)):
        with warehouse.transaction() as target:
            job(target)
            target.set_mark(_completion_mark_key(run_date, job_name), True)


def run_day(
    warehouse: Warehouse,
    sources: SourceReader,
    run_date: date,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
    stop_before: Collection[str] = (),
    advance_cursors: bool = False,
) -> None:
    """Run every job that has not finished for this date.

    Each job commits its completion marker and its tables in one transaction, so rerunning after a
    failure or a stop is idempotent. A lane stops before any job in `stop_before`.
    Replication starts from the saved cursors, and advances them if `advance_cursors` is set.
    """
    get_nutrition = cache(lambda: check_nutrition_files(sources("nutrition_files")))
    get_readings = cache(lambda: sources("temperature_readings"))
    jobs: dict[str, Callable[[WarehouseTransaction], object]] = {
        "pets": lambda target: load_pets(target, sources("pet_files")),
        "daily_values": lambda target: load_daily_values(target, get_nutrition()),
        "foods": lambda target: load_foods(target, get_nutrition()),
        "temperature_extremes": lambda target: load_extremes(target, get_readings()),
        "temperature_recent_days": lambda target: load_recent_days(
            target, get_readings(), run_date, lookback_days
        ),
        "replication": lambda target: replicate_from_saved_cursors(
            target, sources, run_date, advance_cursors
        ),
        "support_stats": refresh_support_stats,
        "user_activity": refresh_user_activity,
    }
    if unknown_jobs := set(stop_before) - set(jobs):
        raise ValueError(f"unknown jobs: {sorted(unknown_jobs)}")

    def run_lane(lane: tuple[str, ...]) -> None:
        for job_name in lane:
            if job_name in stop_before:
                return
            run_once(warehouse, run_date, job_name, jobs[job_name])

    with temporary_tables():
        run_concurrently(warehouse.spark, *[partial(run_lane, lane) for lane in LANES])


def table_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each daily table and, for marts, the sum of the count measure."""
    measure_cols = {SUPPORT_STATS: "ticket_count", USER_ACTIVITY: "session_count"}
    table_dfs = [
        warehouse.read(table).selectExpr(
            f"'{table.name}' as table_name",
            "1 as row",
            f"{measure_cols.get(table, 'null')} as amount",
        )
        for table in DAILY_TABLES
    ]
    zero_rows_sql = ", ".join(
        f"('{t.name}', 0, {0 if t in measure_cols else 'null'})" for t in DAILY_TABLES
    )
    empty_table_defaults_df = warehouse.spark.sql(
        f"values {zero_rows_sql} as t(table_name, row, amount)"
    )
    return (
        union_all([*table_dfs, empty_table_defaults_df])
        .groupBy("table_name")
        .agg(F.sum("row").alias("row_count"), F.sum("amount").alias("mart_total"))
    )


def _completion_mark_key(run_date: date, job_name: str) -> str:
    return f"finished/{run_date.isoformat()}/{job_name}"
