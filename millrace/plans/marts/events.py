"""Event reports based on temporal joins with sessions and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_text import extract_json_strings
from millrace.functions.times import iso_time_or_null
from millrace.operators.projection import with_columns_evaluated_once
from millrace.operators.temporal import as_of_join, sum_within_intervals
from millrace.plans.replication.collections import EVENTS
from millrace.sizing import repartition_for_parsing


def parse_timestamped_events(documents: DataFrame, *detail_keys: str) -> DataFrame:
    """Return documents with an event ID and a valid timestamp, parsed to UTC as `happened_at`.

    The details are pruned to the string values of `detail_keys` before any downstream shuffle.
    """
    parsed = with_columns_evaluated_once(
        repartition_for_parsing(documents).filter(F.isnotnull("event_id")),
        happened_at=iso_time_or_null(F.col("event_time")),
        details=extract_json_strings(F.col("details"), *detail_keys),
    )
    return parsed.filter(F.isnotnull("happened_at")).select(
        "object_id", "event_id", "event_time", "event_type", "happened_at", "details.*"
    )


def session_event_counts(sessions: DataFrame, event_documents: DataFrame) -> DataFrame:
    """Count the user's events and errors between the start and end of each session."""
    events = EVENTS.newest(parse_timestamped_events(event_documents, "user_id")).select(
        "user_id",
        F.col("happened_at").alias("last_event_at"),
        F.lit(1).alias("events"),
        F.col("event_type").eqNullSafe("error").cast("int").alias("errors"),
    )
    return sum_within_intervals(
        sessions,
        events,
        keys=["user_id"],
        interval_id="session_id",
        bounds=("start_time", "end_time"),
        time="last_event_at",
        measures=["events", "errors"],
    )


def recommendation_conversion(
    event_documents: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Count daily purchases of products in the buyer's recommendations as of the purchase time."""
    purchases = (
        EVENTS.newest(
            parse_timestamped_events(event_documents, "user_id", "product_id")
        )
        .filter(F.col("event_type") == "purchase")
        .select("user_id", "product_id", "happened_at")
        .dropna()
    )
    recommendation_history = (
        with_columns_evaluated_once(
            recommendations, happened_at=iso_time_or_null(F.col("last_updated"))
        )
        .select("user_id", "happened_at", "object_id", "recommended_products")
        .dropna(subset=["user_id", "happened_at"])
    )
    was_recommended = F.array_contains(
        "shown.recommended_products", F.col("product_id")
    )
    return (
        as_of_join(
            purchases,
            recommendation_history,
            ["user_id"],
            "happened_at",
            "object_id",
            "shown",
        )
        .groupBy(F.to_date("happened_at").alias("purchase_day"))
        .agg(
            F.count("*").alias("purchases"),
            F.count("shown").alias("with_list"),
            F.count_if(was_recommended).alias("hits"),
        )
    )
