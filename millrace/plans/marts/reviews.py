"""Reports on the moderation queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_text import json_elements
from millrace.sinks.transaction import Transaction
from millrace.tables import MODERATION_QUEUE, Table

PRODUCT_REVIEW_STATS = Table(
    "product_review_stats",
    "product_id string, reviews bigint, approved bigint, rejected bigint, voters bigint,"
    " avg_rating double",
)


def valid_rating() -> Column:
    """Return the rating if it is between 1 and 5 inclusive, otherwise null."""
    return F.when(F.col("rating").between(1, 5), F.col("rating"))


def _has_status(status: str) -> Column:
    return F.col("moderation_status") == status


def product_review_stats(reviews: DataFrame) -> DataFrame:
    """Count reviews per product and average only the latest valid, approved rating from each user."""
    is_eligible = (
        _has_status("approved") & F.isnotnull("user_id") & valid_rating().isNotNull()
    )
    per_user = (
        reviews.filter(F.isnotnull("product_id"))
        .groupBy("product_id", "user_id")
        .agg(
            F.count("*").alias("reviews"),
            *[
                F.count_if(_has_status(status)).alias(status)
                for status in ("approved", "rejected")
            ],
            F.max_by(
                "rating", F.when(is_eligible, F.struct("submitted_at", "review_id"))
            ).alias("vote"),
        )
    )
    return per_user.groupBy("product_id").agg(
        *[F.sum(name).alias(name) for name in ("reviews", "approved", "rejected")],
        F.count("vote").alias("voters"),
        F.avg("vote").alias("avg_rating"),
    )


def refresh_product_review_stats(target: Transaction) -> None:
    """Rebuild the product review mart from the stored moderation queue."""
    target.overwrite(
        PRODUCT_REVIEW_STATS, product_review_stats(target.read(MODERATION_QUEUE))
    )


def flag_stats(reviews: DataFrame) -> DataFrame:
    """Summarize moderation outcomes and backlog per flag; unflagged reviews are grouped under null."""
    flags = F.array_distinct(F.array_compact(json_elements(F.col("flags"))))
    counts = {
        s: F.count_if(_has_status(s)) for s in ("approved", "rejected", "pending")
    }
    moderated_count = counts["approved"] + counts["rejected"]
    return (
        reviews.withColumn("flag", F.explode_outer(flags))
        .groupBy("flag")
        .agg(
            F.count("*").alias("reviews"),
            *[count.alias(status) for status, count in counts.items()],
            F.try_divide(counts["rejected"], moderated_count).alias("rejection_rate"),
            F.min(F.when(_has_status("pending"), F.col("submitted_at"))).alias(
                "oldest_pending_at"
            ),
        )
    )
