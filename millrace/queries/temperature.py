"""Queries on temperature sensor data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.temperature import audits, loads, readings, rooms
from millrace.queries.dataset import Dataset
from millrace.sinks.warehouse import Warehouse
from millrace.tables import (
    APPENDED_CALENDAR,
    TEMPERATURE_CALENDAR,
    TEMPERATURE_THRESHOLDS,
)

RUN_DATE = date(2026, 3, 29)


def temperature_thresholds_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily extremes job and return the five coldest and five hottest indoor days."""
    return _run_extremes_job(spark, data_dir).read(TEMPERATURE_THRESHOLDS)


def temperature_calendar_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily extremes job and return the trimmed readings it appends to the calendar."""
    return _run_extremes_job(spark, data_dir).read(APPENDED_CALENDAR)


def temperature_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the calendar table with the cleaned, trimmed readings."""
    # Every row is overwritten, so the copy does not need to be partitioned by day first.
    warehouse = Dataset(spark, data_dir).warehouse(
        replace(TEMPERATURE_CALENDAR, day_column=None)
    )
    warehouse.run(loads.reload_calendar, _read_sensor_records(spark, data_dir))
    return warehouse.read(TEMPERATURE_CALENDAR)


def temperature_incremental_load(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    lookback_days: int = loads.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Reload the lookback window in a copy of the calendar table."""
    warehouse = Dataset(spark, data_dir).warehouse(TEMPERATURE_CALENDAR)
    warehouse.run(
        loads.load_recent_days,
        _read_sensor_records(spark, data_dir),
        run_date,
        lookback_days,
    )
    return warehouse.read(TEMPERATURE_CALENDAR)


def temperature_backfill_runs(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2026, 3, 25),
    last_run: date = date(2026, 3, 31),
    lookback_days: int = loads.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Backfill daily loads on a copy of the calendar table, tagging each row with its run date."""
    warehouse = Dataset(spark, data_dir).warehouse(TEMPERATURE_CALENDAR)
    records = _read_sensor_records(spark, data_dir)
    warehouse.run(loads.backfill_calendar, records, first_run, last_run, lookback_days)
    return warehouse.read(loads.BACKFILLED_CALENDAR)


def temperature_calendar_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the calendar table and return each row with its original count."""
    return (
        Dataset(spark, data_dir)
        .warehouse(TEMPERATURE_CALENDAR)
        .run(loads.compact_calendar)
    )


def temperature_calendar_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the calendar table against a full reload, reporting differences per day."""
    calendar = Dataset(spark, data_dir).table(TEMPERATURE_CALENDAR)
    return audits.reconcile_calendar(calendar, _read_sensor_records(spark, data_dir))


def temperature_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that the daily jobs drop and return the reason for each."""
    warehouse = Dataset(spark, data_dir).warehouse()
    warehouse.run(
        audits.quarantine_dropped_records, _read_sensor_records(spark, data_dir)
    )
    return warehouse.read(audits.TEMPERATURE_QUARANTINE).select("line_no", "reason")


def temperature_date_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the indoor readings whose dates change or become invalid when parsed month-first."""
    return audits.compare_date_formats(_read_sensor_records(spark, data_dir))


def temperature_percentile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact outlier bounds under both cleaning rules."""
    return audits.compute_percentile_bounds(_read_sensor_records(spark, data_dir))


def temperature_lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of readings each lookback length would load, to help tune the window."""
    return audits.compute_lookback_coverage(_read_sensor_records(spark, data_dir))


def temperature_trim_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the readings retained per day using approximate outlier bounds."""
    return audits.summarize_approximate_trim(_read_sensor_records(spark, data_dir))


def temperature_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's coldest and hottest readings after outlier trimming."""
    extremes_df = readings.get_daily_extremes(
        readings.trim_outliers(_read_sensor_records(spark, data_dir))
    )
    return extremes_df.select("noted_date", "kind", "line_no", "id", "room_id", "temp")


def temperature_room_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's five coldest and five hottest days, using per-room outlier bounds."""
    return rooms.rank_room_extremes(_read_sensor_records(spark, data_dir))


def temperature_room_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics per room with a trailing seven-day mean."""
    return rooms.compute_daily_trend(_read_sensor_records(spark, data_dir))


def temperature_indoor_outdoor_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each indoor reading with its room's latest outdoor reading as of that time."""
    return rooms.compute_indoor_outdoor_gap(_read_sensor_records(spark, data_dir))


def temperature_sensor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a day between a room's consecutive readings."""
    return rooms.find_sensor_gaps(_read_sensor_records(spark, data_dir))


def temperature_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive outliers per room."""
    return rooms.find_excursions(_read_sensor_records(spark, data_dir))


def temperature_iterative_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the readings retained per room after iterative three-sigma trimming."""
    return rooms.summarize_iterative_trim(_read_sensor_records(spark, data_dir))


def _read_sensor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).source("temperature_readings")


def _run_extremes_job(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Dataset(spark, data_dir).warehouse()
    warehouse.run(loads.load_extremes, _read_sensor_records(spark, data_dir))
    return warehouse
