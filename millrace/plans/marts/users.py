"""User-level reports that combine multiple sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import is_iso_time
from millrace.operators.graph import connected_components
from millrace.operators.joins import lookup_join
from millrace.operators.merge import union_all
from millrace.operators.projection import with_columns_evaluated_once
from millrace.plans.marts.reviews import valid_rating
from millrace.plans.marts.support import is_finished
from millrace.plans.replication.collections import RECOMMENDATIONS
from millrace.scratch import materialize
from millrace.sinks.transaction import Transaction
from millrace.tables import MODERATION_QUEUE, SUPPORT_TICKETS, USER_SESSIONS, Table

USER_OVERVIEW = Table(
    "user_overview",
    "user_id string, sessions bigint, last_session_at timestamp_ntz, tickets bigint,"
    " open_tickets bigint, reviews bigint, avg_rating double, recommended int",
)


def user_overview(
    sessions: DataFrame,
    tickets: DataFrame,
    reviews: DataFrame,
    recommendations: DataFrame,
) -> DataFrame:
    """Summarize each user's sessions, tickets, reviews and current recommendation count.

    The sources are unioned and aggregated once to avoid join fan-out.
    """
    # Recommendations without a valid timestamp still yield a user row, but never count as current.
    recommendation_counts = with_columns_evaluated_once(
        recommendations, dated=is_iso_time(F.col("last_updated"))
    ).select(
        "user_id",
        "object_id",
        F.when(F.col("dated"), F.col("last_updated")).alias("last_updated"),
        F.when(F.col("dated"), F.array_size("recommended_products")).alias("listed"),
    )
    facts = union_all(
        [
            sessions.select("user_id", F.lit(True).alias("is_session"), "start_time"),
            tickets.select("user_id", (~is_finished()).alias("is_open_ticket")),
            reviews.select(
                "user_id",
                F.lit(True).alias("is_review"),
                valid_rating().alias("rating"),
            ),
            RECOMMENDATIONS.newest(recommendation_counts).select("user_id", "listed"),
        ]
    )
    return (
        facts.filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            F.count("is_session").alias("sessions"),
            F.max("start_time").alias("last_session_at"),
            F.count("is_open_ticket").alias("tickets"),
            F.count_if("is_open_ticket").alias("open_tickets"),
            F.count("is_review").alias("reviews"),
            F.avg("rating").alias("avg_rating"),
            F.zeroifnull(F.max("listed")).alias("recommended"),
        )
    )


def refresh_user_overview(target: Transaction, recommendations: DataFrame) -> None:
    """Rebuild the overview from the stored tables and the recommendation documents."""
    input_dfs = [
        target.read(table)
        for table in (USER_SESSIONS, SUPPORT_TICKETS, MODERATION_QUEUE)
    ]
    target.overwrite(USER_OVERVIEW, user_overview(*input_dfs, recommendations))


def linked_user_groups(session_documents: DataFrame) -> DataFrame:
    """Find connected components of users who share devices, identified by their minimum user ID.

    Each user of a device is linked only to its minimum user ID, giving n edges instead of n^2.
    """
    user_devices = materialize(
        session_documents.filter(F.isnotnull("user_id"))
        .select("user_id", F.nullif("device.device_id", F.lit("")).alias("device_id"))
        .distinct()
    )
    shared_devices = (
        user_devices.filter(F.isnotnull("device_id"))
        .groupBy("device_id")
        .agg(F.min("user_id").alias("first_user"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = lookup_join(user_devices, shared_devices, ["device_id"]).select(
        "user_id", "first_user"
    )
    non_root_members = connected_components(edges).toDF("user_id", "group_id")
    members = (
        non_root_members.union(user_devices.select("user_id", "user_id"))
        .groupBy("user_id")
        .agg(F.min("group_id").alias("group_id"))
    )
    non_root_counts = non_root_members.groupBy("group_id").agg(
        F.count("*").alias("followers")
    )
    return lookup_join(members, non_root_counts, ["group_id"], "left").select(
        "user_id", "group_id", (F.zeroifnull("followers") + 1).alias("group_size")
    )
