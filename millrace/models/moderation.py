"""Predict review rejections from past moderation decisions."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_text import json_elements
from millrace.functions.text import words

NUM_HASH_FEATURES = 1 << 16


def score_new_reviews(queue: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the rejection probability for each document whose review is not yet in the queue.

    Trains a logistic regression on the words, rating and flags of approved and rejected reviews.
    If either class has no examples, every document gets the smoothed overall rejection rate.
    """
    status = F.col("moderation_status")
    train_df = queue.filter(status.isin("approved", "rejected")).select(
        _feature_terms(json_elements(F.col("flags"))).alias("terms"),
        (status == "rejected").cast("double").alias("label"),
    )
    new_reviews = (
        documents.filter(F.isnotnull("review_id"))
        .join(queue, "review_id", "left_anti")
        .select("object_id", "review_id", _feature_terms(F.col("flags")).alias("terms"))
    )
    num_examples, num_rejected = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < num_rejected < num_examples:
        stages = [
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=NUM_HASH_FEATURES,
                binary=True,
            ),
            LogisticRegression(
                regParam=0.01, standardization=False, maxIter=30, tol=1e-3
            ),
        ]
        new_reviews = Pipeline(stages=stages).fit(train_df).transform(new_reviews)
        score = vector_to_array("probability")[1]
    else:
        score = F.lit((num_rejected + 1) / (num_examples + 2))
    return new_reviews.select("object_id", "review_id", score.alias("reject_score"))


def _feature_terms(flags: Column) -> Column:
    rating_term = F.concat_ws(":", F.lit("rating"), "rating")
    flag_terms = F.transform(
        F.array_compact(F.coalesce(flags, F.array())),
        lambda flag: F.concat(F.lit("flag:"), flag),
    )
    return F.concat(words(F.col("review_text")), F.array(rating_term), flag_terms)
