"""Queries that train ML models on the stored tables and apply them to newer data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.models import forecast, moderation, recommendations, segments, tickets
from millrace.queries.dataset import Dataset
from millrace.tables import MODERATION_QUEUE, SUPPORT_TICKETS, USER_SESSIONS


def review_moderation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rejection probability for every document version of each new review."""
    dataset = Dataset(spark, data_dir)
    return moderation.score_new_reviews(
        dataset.table(MODERATION_QUEUE), dataset.source("review_docs")
    )


def ticket_issue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the issue type of each new ticket from its opening message."""
    dataset = Dataset(spark, data_dir)
    return tickets.predict_issue_types(
        dataset.table(SUPPORT_TICKETS), dataset.source("ticket_docs")
    )


def ticket_resolution_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the resolution time of each new ticket."""
    dataset = Dataset(spark, data_dir)
    return tickets.predict_resolution_times(
        dataset.table(SUPPORT_TICKETS), dataset.source("ticket_docs")
    )


def product_recommendation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unviewed products per user and flag those the user later viewed."""
    dataset = Dataset(spark, data_dir)
    recommendations_df = recommendations.recommend_products(
        dataset.table(USER_SESSIONS)
    )
    return recommendations.with_later_views(
        recommendations_df, dataset.source("session_docs")
    )


def temperature_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2026, 3, 1)
) -> DataFrame:
    """Forecast each room's daily temperature one day ahead, starting from `first_day`."""
    readings_df = Dataset(spark, data_dir).source("temperature_readings")
    return forecast.forecast_rooms(readings_df, first_day)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioural segments."""
    return segments.segment_users(Dataset(spark, data_dir).table(USER_SESSIONS))
