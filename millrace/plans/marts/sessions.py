"""Session-level reports: purchase funnel, concurrency, retention, duration and active users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.arrays import steps_reached
from millrace.functions.json_text import (
    json_elements,
    parse_json_or_null,
    variant_string,
)
from millrace.functions.times import iso_time_or_null, seconds_between, start_of_week
from millrace.operators.projection import with_columns_evaluated_once
from millrace.operators.temporal import count_open_intervals
from millrace.sinks.transaction import Transaction
from millrace.sizing import repartition_for_parsing
from millrace.tables import Table

# Funnel actions in order, each mapped to the output column that counts the sessions reaching it.
FUNNEL = {
    "view_product": "viewed",
    "add_to_cart": "carted",
    "checkout": "checked_out",
    "purchase": "purchased",
}

DAILY_USER_SKETCHES = Table(
    "daily_user_sketches", "active_day date, documents bigint, users binary"
)

# 2^15 buckets: about 32 KB per day and a standard error of 0.6%.
SKETCH_BITS = 15
ACTIVE_USER_WINDOW_DAYS = (1, 7, 30)


def purchase_funnel(sessions: DataFrame) -> DataFrame:
    """Count the sessions that reach each funnel step in order, by day and device kind."""
    parsed = with_columns_evaluated_once(
        repartition_for_parsing(sessions),
        device=parse_json_or_null(F.col("device"), "variant"),
        reached=steps_reached(json_elements(F.col("actions")), list(FUNNEL)),
    )
    device_kind = variant_string(
        F.coalesce(F.try_variant_get("device", "$.kind", "variant"), "device")
    )
    return parsed.groupBy(
        F.to_date("start_time").alias("start_day"), device_kind.alias("device_kind")
    ).agg(
        F.count("*").alias("sessions"),
        *[
            F.count_if(F.col("reached") >= step).alias(name)
            for step, name in enumerate(FUNNEL.values(), start=1)
        ],
    )


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Return daily peak concurrency, measured at session start times, and when it first occurred."""
    return (
        count_open_intervals(sessions, "start_time", "end_time")
        .groupBy(F.to_date("instant").alias("start_day"))
        .agg(
            F.sum("started").alias("started"),
            F.max("open").alias("peak_open"),
            F.min_by("instant", F.struct(-F.col("open"), "instant")).alias("peak_at"),
        )
    )


def retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by their first active week."""
    active_weeks = (
        sessions.dropna(subset=["user_id", "start_time"])
        .groupBy("user_id")
        .agg(F.collect_set(start_of_week(F.col("start_time"))).alias("weeks"))
        .select(
            F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")
        )
    )
    week_offset = (F.date_diff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def duration_quantiles(sessions: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p95 and p99 session duration per day, plus an overall row with a null day.

    Each estimate is an observed duration with a relative rank error of at most 1 / accuracy.
    """
    durations = sessions.dropna(subset=["start_time", "end_time"]).select(
        F.to_date("start_time").alias("start_day"),
        seconds_between(F.col("start_time"), F.col("end_time"))
        .cast("double")
        .alias("seconds"),
    )
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx("seconds", [p / 100 for p in percentiles], accuracy)
    return durations.rollup("start_day").agg(
        F.count("*").alias("sessions"),
        *[
            estimates[index].alias(f"p{p}_seconds")
            for index, p in enumerate(percentiles)
        ],
    )


def refresh_user_sketches(target: Transaction, session_documents: DataFrame) -> None:
    """Store one HyperLogLog sketch of the active users per day."""
    user_activity = with_columns_evaluated_once(
        session_documents.filter(F.isnotnull("user_id")),
        active_day=F.to_date(iso_time_or_null(F.col("start_time"))),
    ).filter(F.isnotnull("active_day"))
    # Hash the IDs first because the sketch ignores empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS)
    daily_sketches = user_activity.groupBy("active_day").agg(
        F.count("*").alias("documents"), user_sketch.alias("users")
    )
    target.overwrite(DAILY_USER_SKETCHES, daily_sketches)


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users over trailing 1-, 7- and 30-day windows using only the daily sketches."""
    day_offset = F.col("age")
    user_counts = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(day_offset < days, F.col("users")))
        ).alias(f"users_{days}d")
        for days in ACTIVE_USER_WINDOW_DAYS
    ]
    return (
        sketches.withColumn(
            "age",
            F.explode(F.sequence(F.lit(0), F.lit(max(ACTIVE_USER_WINDOW_DAYS) - 1))),
        )
        .groupBy(F.date_add("active_day", day_offset).alias("active_day"))
        .agg(
            F.sum(F.when(day_offset == 0, F.col("documents"))).alias("documents"),
            *user_counts,
        )
        .filter(F.isnotnull("documents"))
    )
