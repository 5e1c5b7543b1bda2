"""Incremental hourly counts and gap-based sessionization of the event stream."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import epoch_seconds, seconds_between, start_of_hour
from millrace.plans.marts.events import parse_timestamped_events
from millrace.scratch import materialize
from millrace.session import run_concurrently
from millrace.sinks.warehouse import WarehouseTransaction
from millrace.streaming.duplicates import collect_distinct_dates, deduplicate_batch
from millrace.streaming.runner import StreamJob
from millrace.tables import Table

SESSION_GAP_SECONDS = 30 * 60

HOURLY_EVENTS = Table(
    "hourly_events",
    "hour_start timestamp_ntz, event_type string, events bigint, users bigint",
    key=("hour_start", "event_type"),
    day_column="hour_start",
)
COUNTED_IDS = Table(
    "counted_ids",
    "hour_start timestamp_ntz, event_type string, counted string, id string",
    day_column="hour_start",
)
EVENT_SESSIONS = Table(
    "event_sessions",
    "user_id string, started_at timestamp_ntz, ended_at timestamp_ntz, events bigint",
    key=("user_id", "started_at"),
    day_column="ended_at",
)
SLOTTED_EVENTS = Table(
    "slotted_events",
    "day date, user_id string, slot bigint, event_id string",
    day_column="day",
)

_MAX_SESSION_DAY_SPAN_KEY = "event_sessions/most_midnights"


def update_hourly_counts(target: WarehouseTransaction, documents: DataFrame) -> None:
    """Incrementally update the distinct event and user counts per hour and event type."""
    ids_df = (
        parse_timestamped_events(documents, "user_id")
        .withColumn("hour_start", start_of_hour(F.col("happened_at")))
        .unpivot(list(HOURLY_EVENTS.key), ["event_id", "user_id"], "counted", "id")
        .filter(F.isnotnull("id"))
    )
    increments_df = deduplicate_batch(target, COUNTED_IDS, ids_df).selectExpr(
        *HOURLY_EVENTS.key,
        "int(counted = 'event_id') as events",
        "int(counted = 'user_id') as users",
    )
    affected_dates = collect_distinct_dates(increments_df, F.to_date("hour_start"))
    grouped = (
        target.read_days(HOURLY_EVENTS, affected_dates)
        .unionByName(increments_df)
        .groupBy(*HOURLY_EVENTS.key)
    )
    totals_df = grouped.agg(
        F.sum("events").alias("events"), F.sum("users").alias("users")
    )
    target.replace_days(HOURLY_EVENTS, affected_dates, totals_df)


def merge_into_sessions(target: WarehouseTransaction, documents: DataFrame) -> None:
    """Add events to the stored sessions, extending them and merging any that an event bridges.

    Events are grouped into time buckets (`slot`) as wide as the session gap, so a user's events in
    one bucket always share a session. Only buckets are sorted, at most 48 per user per day
    regardless of event volume, and only changed sessions are recounted. Sessions are partitioned by
    end date, so an event's candidate sessions lie between the day before it and the maximum session
    length after it.
    """
    events_df = materialize(
        parse_timestamped_events(documents, "user_id")
        .filter(F.isnotnull("user_id"))
        .select("user_id", "event_id", "happened_at")
        .distinct()
        .withColumns(
            {
                "slot": _get_time_bucket(F.col("happened_at")),
                "day": F.to_date("happened_at"),
            }
        )
    )
    max_day_span = target.mark(_MAX_SESSION_DAY_SPAN_KEY, 0)
    candidate_dates = {
        date.fromordinal(ordinal)
        for day in map(date.toordinal, collect_distinct_dates(events_df, F.col("day")))
        for ordinal in range(
            max(day - 1, 1), min(day + 1 + max_day_span, date.max.toordinal()) + 1
        )
    }
    changed_df, _ = run_concurrently(
        target.spark,
        lambda: materialize(
            _compute_changed_sessions(
                target.read_days(EVENT_SESSIONS, candidate_dates), events_df
            )
        ),
        lambda: target.append(SLOTTED_EVENTS, events_df),
    )

    date_ranges = (
        changed_df.select(F.to_date("started_at"), F.to_date("ended_at"))
        .distinct()
        .collect()
    )
    affected_dates = {
        start + timedelta(days=n)
        for start, end in date_ranges
        for n in range((end - start).days + 1)
    }
    target.set_mark(
        _MAX_SESSION_DAY_SPAN_KEY,
        max([max_day_span, *[(end - start).days for start, end in date_ranges]]),
    )
    buckets = F.sequence(
        _get_time_bucket(F.col("started_at")), _get_time_bucket(F.col("ended_at"))
    )
    session_cols = ["user_id", "started_at", "ended_at"]
    recounted_df = (
        target.read_days(SLOTTED_EVENTS, affected_dates)
        .join(
            changed_df.select(*session_cols, F.explode(buckets).alias("slot")),
            ["user_id", "slot"],
        )
        .groupBy(session_cols)
        .agg(F.count_distinct("event_id").alias("events"))
    )
    superseded_df = changed_df.select(
        "user_id", F.explode("absorbed").alias("started_at")
    )
    unchanged_df = target.read_days(
        EVENT_SESSIONS, affected_dates & candidate_dates
    ).join(superseded_df, superseded_df.columns, "left_anti")
    target.replace_days(
        EVENT_SESSIONS,
        affected_dates & candidate_dates,
        unchanged_df.unionByName(recounted_df),
    )


def _get_time_bucket(timestamp: Column) -> Column:
    return F.floor(
        F.floor(epoch_seconds(timestamp)).cast("double") / SESSION_GAP_SECONDS
    )


def _compute_changed_sessions(
    sessions_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Return sessions with new events; `absorbed` lists the start times of the stored sessions they replace."""
    new_intervals_df = events_df.groupBy("user_id", "slot").agg(
        F.min("happened_at").alias("started_at"), F.max("happened_at").alias("ended_at")
    )
    intervals_df = sessions_df.join(
        events_df.select("user_id").distinct(), "user_id", "left_semi"
    ).unionByName(new_intervals_df, allowMissingColumns=True)
    user_window = Window.partitionBy("user_id").orderBy("started_at", "slot")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_stored = F.isnull("slot")
    return (
        intervals_df.withColumn(
            "pause", seconds_between(max_previous_end, F.col("started_at"))
        )
        .withColumn(
            "session",
            F.count_if(F.col("pause") > SESSION_GAP_SECONDS).over(user_window),
        )
        .groupBy("user_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.collect_list(F.when(is_stored, F.col("started_at"))).alias("absorbed"),
            F.bool_and(is_stored).alias("unchanged"),
        )
        .filter(~F.col("unchanged"))
    )


HOURLY_COUNTS_STREAM = StreamJob("hourly_events", "event_docs", update_hourly_counts)
EVENT_SESSIONS_STREAM = StreamJob("event_sessions", "event_docs", merge_into_sessions)
