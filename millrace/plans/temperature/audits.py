"""Data quality audits for records that the temperature loads reject, misdate or miss."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import sensor_time_or_null
from millrace.operators.merge import union_all
from millrace.operators.quantiles import (
    MIDDLE_90,
    above_band,
    below_band,
    quantile,
    rank_values,
    with_approximate_bounds,
    with_bounds,
)
from millrace.plans.temperature.loads import build_full_calendar
from millrace.plans.temperature.readings import (
    ALL_REQUIRED_COLUMNS,
    DATE_AND_TEMP_COLUMNS,
    INDOOR,
    OUTDOOR,
    clean_readings,
    parse_readings,
)
from millrace.session import run_concurrently
from millrace.sinks.transaction import Transaction
from millrace.sources.schemas import SENSOR_RECORD_SCHEMA
from millrace.tables import TEMPERATURE_CALENDAR, Table

TEMPERATURE_QUARANTINE = Table(
    "temperature_quarantine", f"{SENSOR_RECORD_SCHEMA}, reason string"
)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the raw records rejected by the daily jobs, each with the first matching `reason`."""
    invalid_reason = (
        F.when(F.col("out_in") == OUTDOOR, "outdoor")
        .when(~F.col("out_in").eqNullSafe(INDOOR), "unknown_place")
        .when(F.isnull("noted_at"), "bad_date")
        .when(F.isnull("temp"), "bad_temp")
        .when(F.isnull("id") | F.isnull("room_id"), "missing_field")
    )
    validated = parse_readings(records.withColumn("raw", F.struct("*"))).select(
        "raw",
        invalid_reason.alias("unclean"),
        F.when(invalid_reason.isNull(), F.col("temp")).alias("temp"),
    )
    outlier_reason = F.when(F.col("temp") < F.col("low"), "too_low").when(
        F.col("temp") > F.col("high"), "too_high"
    )
    return (
        with_bounds(validated, "temp")
        .select("raw.*", F.coalesce("unclean", outlier_reason).alias("reason"))
        .filter(F.isnotnull("reason"))
    )


def quarantine_dropped_records(target: Transaction, records: DataFrame) -> None:
    """Overwrite the quarantine table in full, because new readings shift the outlier bounds."""
    target.overwrite(TEMPERATURE_QUARANTINE, get_rejected_records(records))


def compare_date_formats(records: DataFrame) -> DataFrame:
    """Count indoor records by their dates under day-first and month-first parsing."""
    day_first = F.col("day_first")
    month_first = F.col("month_first")
    effect = (
        F.when(day_first == month_first, "same")
        .when(day_first != month_first, "moved")
        .when(day_first.isNotNull(), "lost")
        .when(month_first.isNotNull(), "gained")
        .otherwise("unreadable")
    )
    raw_date = F.col("noted_date")
    return (
        records.filter(F.col("out_in") == INDOOR)
        .groupBy(
            F.to_date(sensor_time_or_null(raw_date, day_first=True)).alias("day_first"),
            F.to_date(sensor_time_or_null(raw_date, day_first=False)).alias(
                "month_first"
            ),
        )
        .agg(F.count("*").alias("readings"))
        .select(day_first, month_first, effect.alias("effect"), "readings")
    )


def compute_percentile_bounds(records: DataFrame) -> DataFrame:
    """Compute the outlier bounds and outlier counts under each of the two cleaning rules."""

    def summarize_bounds(
        rule_name: str, required_columns: tuple[str, ...]
    ) -> DataFrame:
        occurrences = F.col("occurrences")
        return rank_values(clean_readings(records, required_columns), "temp").agg(
            F.lit(rule_name).alias("cleaning"),
            F.zeroifnull(F.sum(occurrences)).alias("readings"),
            quantile(MIDDLE_90.low).alias("p5"),
            quantile(MIDDLE_90.high).alias("p95"),
            F.zeroifnull(F.sum(F.when(below_band(MIDDLE_90), occurrences))).alias(
                "below"
            ),
            F.zeroifnull(F.sum(F.when(above_band(MIDDLE_90), occurrences))).alias(
                "above"
            ),
        )

    return union_all(
        run_concurrently(
            records.sparkSession,
            partial(summarize_bounds, "date_and_temp", DATE_AND_TEMP_COLUMNS),
            partial(summarize_bounds, "all_columns", ALL_REQUIRED_COLUMNS),
        )
    )


def summarize_approximate_trim(records: DataFrame) -> DataFrame:
    """Count the readings retained per day using approximate outlier bounds from a fixed-size sketch."""
    return (
        with_approximate_bounds(clean_readings(records), "temp")
        .groupBy("noted_date")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.expr("temp between low and high")).alias("kept"),
            F.max("low").alias("p5"),
            F.max("high").alias("p95"),
        )
    )


def compute_lookback_coverage(records: DataFrame) -> DataFrame:
    """Compute the fraction of clean readings loaded when using each observed delay as the lookback.

    Daily loads miss a reading that arrives n days late if their lookback is shorter than n days.
    """
    delay_days = F.greatest(F.date_diff(F.to_date("landed_at"), "noted_date"), F.lit(0))
    cumulative_window = Window.orderBy("lookback_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        clean_readings(records)
        .groupBy(delay_days.alias("lookback_days"))
        .agg(F.count("*").alias("readings"))
        .withColumn(
            "coverage",
            F.sum("readings").over(cumulative_window)
            / F.sum("readings").over(total_window),
        )
    )


def reconcile_calendar(calendar: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile the stored calendar against a full reload by date, including duplicate rows."""
    combined = union_all(
        [
            calendar.withColumn("is_stored", F.lit(True)),
            build_full_calendar(records).withColumn("is_stored", F.lit(False)),
        ]
    )
    count_diff = F.col("stored") - F.col("expected")
    return (
        combined.groupBy(TEMPERATURE_CALENDAR.columns)
        .agg(
            F.count_if("is_stored").alias("stored"),
            F.count_if(~F.col("is_stored")).alias("expected"),
        )
        .groupBy("noted_date")
        .agg(
            F.sum("stored").alias("stored_rows"),
            F.sum("expected").alias("expected_rows"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("missing_rows"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("extra_rows"),
        )
    )
