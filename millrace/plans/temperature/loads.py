"""Load jobs for the temperature tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.filters import lookback_cutoff, filter_within_lookback
from millrace.operators.joins import lookup_join
from millrace.operators.quantiles import MIDDLE_90, exact_quantiles
from millrace.plans.temperature.readings import (
    DATE_AND_TEMP_COLUMNS,
    clean_readings,
    rank_extreme_days,
    trim_outliers,
    materialize_trimmed_readings,
)
from millrace.scratch import materialize
from millrace.session import run_concurrently
from millrace.sinks.transaction import Transaction
from millrace.sinks.warehouse import WarehouseTransaction
from millrace.sources.sensor_csv import CSV_COLUMN_MAPPING
from millrace.tables import (
    APPENDED_CALENDAR,
    TEMPERATURE_CALENDAR,
    TEMPERATURE_THRESHOLDS,
    Table,
)

DEFAULT_LOOKBACK_DAYS = 3

# Calendar table as written by a backfill, with the run date that each row belongs to.
BACKFILLED_CALENDAR = TEMPERATURE_CALENDAR.extended("run_date date")


def load_extremes(
    target: Transaction,
    records: DataFrame,
    thresholds: Table = TEMPERATURE_THRESHOLDS,
    calendar: Table = APPENDED_CALENDAR,
) -> None:
    """Append the five coldest and five hottest days, and all retained readings, in CSV column order."""
    csv_columns = list(CSV_COLUMN_MAPPING.values())
    trimmed = materialize_trimmed_readings(records, [*csv_columns, "line_no"])
    run_concurrently(
        target.spark,
        lambda: target.append_by_position(
            thresholds, rank_extreme_days(trimmed).select(csv_columns)
        ),
        lambda: target.append_by_position(calendar, trimmed.select(csv_columns)),
    )


def build_full_calendar(records: DataFrame) -> DataFrame:
    """Build the rows for a full reload. Unlike the daily jobs, this allows a missing ID or room."""
    return trim_outliers(records, DATE_AND_TEMP_COLUMNS).select(
        TEMPERATURE_CALENDAR.columns
    )


def reload_calendar(target: Transaction, records: DataFrame) -> None:
    """Overwrite the entire calendar table."""
    trimmed = materialize_trimmed_readings(
        records, TEMPERATURE_CALENDAR.columns, DATE_AND_TEMP_COLUMNS
    )
    target.overwrite(TEMPERATURE_CALENDAR, trimmed)


def load_recent_days(
    target: Transaction,
    records: DataFrame,
    run_date: date,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> None:
    """Overwrite the calendar from `lookback_days` before `run_date` onward to load late-arriving data.

    Outlier bounds are computed over all dates, not just the reloaded ones.
    """
    trimmed = materialize_trimmed_readings(records, TEMPERATURE_CALENDAR.columns)
    recent = filter_within_lookback(trimmed, "noted_date", run_date, lookback_days)
    target.replace_from(
        TEMPERATURE_CALENDAR, lookback_cutoff(run_date, lookback_days), recent
    )


def backfill_calendar(
    target: Transaction,
    records: DataFrame,
    first_run: date,
    last_run: date,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> None:
    """Backfill the calendar as if each daily load in the range had run on the data landed by then.

    Each date's final state depends only on the last run that reloaded it, so runs need not be
    replayed sequentially: each reading is checked once, against that run's outlier bounds.
    """
    if last_run < first_run:
        raise ValueError("last_run is before first_run")
    readings = (
        clean_readings(records)
        .withColumn("first_seen", F.greatest(F.to_date("landed_at"), F.lit(first_run)))
        .filter(F.col("first_seen") <= last_run)
    )
    temp_counts_by_run = (
        readings.groupBy("first_seen", "temp")
        .agg(F.count("*").alias("readings"))
        .withColumn("run_date", F.explode(F.sequence("first_seen", F.lit(last_run))))
    )
    bounds = exact_quantiles(
        temp_counts_by_run, "temp", MIDDLE_90._asdict(), ["run_date"], "readings"
    )
    reloaded = (
        filter_within_lookback(readings, "noted_date", first_run, lookback_days)
        .withColumn(
            "run_date",
            F.least(F.date_add("noted_date", lookback_days), F.lit(last_run)),
        )
        .filter(F.col("first_seen") <= F.col("run_date"))
    )
    trimmed = lookup_join(reloaded, bounds, ["run_date"]).filter(
        "temp between low and high"
    )
    target.replace_from(
        BACKFILLED_CALENDAR, lookback_cutoff(first_run, lookback_days), trimmed
    )


def compact_calendar(target: WarehouseTransaction) -> DataFrame:
    """Deduplicate the calendar, rewriting only the dates that contain duplicates.

    Returns the distinct rows with their original counts in `copies`. Any extra stored column, such as
    a backfill's `run_date`, takes the maximum value across the duplicates.
    """
    table = TEMPERATURE_CALENDAR
    stored = target.read_as_stored(table)
    extra_column_aggs = [
        F.max(name).alias(name) for name in stored.drop(*table.columns).columns
    ]
    deduplicated = materialize(
        stored.groupBy(table.columns).agg(
            F.count("*").alias("copies"), *extra_column_aggs
        )
    )
    days_with_duplicates = (
        deduplicated.filter(F.col("copies") > 1).select("noted_date").distinct()
    )
    affected_days = {row.noted_date for row in days_with_duplicates.collect()}
    if affected_days:
        day = F.col("noted_date")
        needs_rewrite = F.when(day.isNull(), None in affected_days).otherwise(
            day.isin(*(affected_days - {None}))
        )
        target.replace_days(table, affected_days, deduplicated.filter(needs_rewrite))
    return deduplicated.select(*table.columns, "copies")
