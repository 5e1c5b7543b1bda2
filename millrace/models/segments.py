"""Cluster users by session activity."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_text import json_elements
from millrace.functions.times import mean_seconds, seconds_between
from millrace.scratch import materialize
from millrace.sizing import repartition_for_parsing

FEATURE_COLUMNS = ("sessions", "avg_pages", "avg_actions", "avg_seconds")


def build_user_features(sessions: DataFrame) -> DataFrame:
    """Return each user's session count and mean pages, actions and duration, ignoring negative durations."""
    duration = seconds_between(F.col("start_time"), F.col("end_time"))
    return (
        repartition_for_parsing(sessions)
        .filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("sessions"),
            F.avg(F.size(json_elements(F.col("pages_visited")))).alias("avg_pages"),
            F.avg(F.size(json_elements(F.col("actions")))).alias("avg_actions"),
            F.zeroifnull(mean_seconds(F.when(duration >= 0, duration))).alias(
                "avg_seconds"
            ),
        )
    )


def segment_users(sessions: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each user's features and k-means `segment`.

    Features are log-transformed and standardised so that no single feature or heavy user dominates
    the clustering.
    """
    users = materialize(build_user_features(sessions))
    log_features = [F.log1p(name) for name in FEATURE_COLUMNS]
    stats = users.agg(
        *[F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features]
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_features, stats)
        if stddev
    ]
    if not scaled_features:
        return users.withColumn("segment", F.lit(0))
    features_df = users.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, predictionCol="segment", seed=1, tol=0.02).fit(
        features_df
    )
    return model.transform(features_df).drop("features")
