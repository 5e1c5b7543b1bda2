"""Queries on sessions, events, tickets and reviews."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import null_safe_join
from millrace.plans.marts import (
    activity,
    browsing,
    events,
    input_check,
    reviews,
    sales,
    sessions,
    support,
    users,
)
from millrace.plans.replication.collections import EVENTS
from millrace.queries.dataset import Dataset
from millrace.tables import (
    MODERATION_QUEUE,
    SUPPORT_STATS,
    SUPPORT_TICKETS,
    USER_ACTIVITY,
    USER_SESSIONS,
)


def support_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the support mart and return it."""
    warehouse = Dataset(spark, data_dir).warehouse(SUPPORT_TICKETS)
    warehouse.run(support.refresh_support_stats)
    return warehouse.read(SUPPORT_STATS)


def user_activity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the activity mart, counting each session once per (page, action) pair."""
    warehouse = Dataset(spark, data_dir).warehouse(USER_SESSIONS)
    warehouse.run(activity.refresh_user_activity)
    return warehouse.read(USER_ACTIVITY)


def user_activity_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart of per-user session counts (without fan-out) and top five pages and actions."""
    warehouse = Dataset(spark, data_dir).warehouse(USER_SESSIONS)
    warehouse.run(activity.refresh_ranked_activity)
    return warehouse.read(activity.RANKED_ACTIVITY)


def user_activity_incremental(
    spark: SparkSession, data_dir: str, cursor: str = "2026-02-25"
) -> DataFrame:
    """Replicate sessions and update the activity mart for affected users only, flagged as `refreshed`."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(USER_SESSIONS)
    warehouse.run(activity.refresh_user_activity)
    affected_users = warehouse.run(
        activity.replicate_sessions_into_mart,
        dataset.whole_source("session_docs"),
        cursor,
    )
    refreshed_users = affected_users.withColumn("refreshed", F.lit(True))
    return null_safe_join(
        warehouse.read(USER_ACTIVITY), refreshed_users, ["user_id"], "left"
    ).fillna(False)


def user_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the user overview mart, with one row per user across all sources."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(USER_SESSIONS, SUPPORT_TICKETS, MODERATION_QUEUE)
    warehouse.run(users.refresh_user_overview, dataset.source("recommendation_docs"))
    return warehouse.read(users.USER_OVERVIEW)


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by shared devices."""
    return users.linked_user_groups(Dataset(spark, data_dir).source("session_docs"))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session conversion funnel from product view to purchase."""
    return sessions.purchase_funnel(Dataset(spark, data_dir).table(USER_SESSIONS))


def session_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per day."""
    return sessions.peak_concurrency(Dataset(spark, data_dir).table(USER_SESSIONS))


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week of each user's first session."""
    return sessions.retention_cohorts(Dataset(spark, data_dir).table(USER_SESSIONS))


def session_duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of session duration, per day and overall."""
    return sessions.duration_quantiles(Dataset(spark, data_dir).table(USER_SESSIONS))


def active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and use them to estimate daily, weekly and monthly active users."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    warehouse.run(sessions.refresh_user_sketches, dataset.source("session_docs"))
    return sessions.active_users(warehouse.read(sessions.DAILY_USER_SKETCHES))


def session_page_action_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (page, action) pairs that co-occur in sessions."""
    return browsing.page_action_pairs(Dataset(spark, data_dir).table(USER_SESSIONS))


def frequent_pages_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that account for approximately 0.5% or more of all visits."""
    return browsing.frequent_pages(Dataset(spark, data_dir).table(USER_SESSIONS))


def page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank scores from page-to-page navigation."""
    return browsing.page_scores(Dataset(spark, data_dir).table(USER_SESSIONS))


def frequent_page_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of pages visited in the same session."""
    return browsing.frequent_page_sets(Dataset(spark, data_dir).table(USER_SESSIONS))


def session_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and errors within each session's time range."""
    dataset = Dataset(spark, data_dir)
    return events.session_event_counts(
        dataset.table(USER_SESSIONS), dataset.source("event_docs")
    )


def recommendation_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per day, how often a purchased product was in the buyer's active recommendations."""
    dataset = Dataset(spark, data_dir)
    return events.recommendation_conversion(
        dataset.source("event_docs"), dataset.source("recommendation_docs")
    )


def ticket_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ticket's status intervals from the document versions that replication discards."""
    return support.status_history(Dataset(spark, data_dir).source("ticket_docs"))


def ticket_backlog_daily(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 2, 1),
    last_day: date = date(2026, 3, 31),
) -> DataFrame:
    """Compute the end-of-day backlog of unresolved tickets by issue type."""
    return support.daily_backlog(
        Dataset(spark, data_dir).source("ticket_docs"), first_day, last_day
    )


def ticket_first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first response times for support tickets."""
    return support.first_response_times(Dataset(spark, data_dir).table(SUPPORT_TICKETS))


def support_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles and a trimmed mean of ticket resolution time."""
    return support.resolution_percentiles(
        Dataset(spark, data_dir).table(SUPPORT_TICKETS)
    )


def product_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the product review mart and return it."""
    warehouse = Dataset(spark, data_dir).warehouse(MODERATION_QUEUE)
    warehouse.run(reviews.refresh_product_review_stats)
    return warehouse.read(reviews.PRODUCT_REVIEW_STATS)


def moderation_flag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcomes and pending reviews per moderation flag."""
    return reviews.flag_stats(Dataset(spark, data_dir).table(MODERATION_QUEUE))


def product_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the event log, rebuild the sales mart from it, and return the mart."""
    warehouse = Dataset(spark, data_dir).replicated_twice(EVENTS)
    warehouse.run(sales.refresh_product_sales)
    return warehouse.read(sales.PRODUCT_SALES)


def mart_input_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the session and ticket tables that feed the marts, then store and return the errors."""
    warehouse = Dataset(spark, data_dir).warehouse(USER_SESSIONS, SUPPORT_TICKETS)
    warehouse.run(input_check.check_mart_inputs, strict)
    return warehouse.read(input_check.MART_INPUT_FINDINGS)
