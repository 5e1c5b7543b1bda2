"""Product recommendations trained on product page views.

Non-negative ALS represents users and products with a few latent factors. A user-product score is the
maximum of the element-wise product of their factors. Unlike a full dot product, this allows exact
candidate pruning: the best unviewed products for a factor are in the first `places + viewed` of that
factor's ranking. Cost therefore scales with views rather than users times products, and no
higher-scoring product is missed.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_text import json_elements
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import with_running_values
from millrace.operators.ranking import top_n_per_group
from millrace.scratch import materialize
from millrace.sizing import (
    ROWS_PER_BLOCK,
    estimate_num_partitions,
    repartition_for_parsing,
)

PRODUCT_PATH = "/products/"
ALS_RANK = 10

# Every user gets this tiny weight on an extra popularity factor, so popular products backfill short lists.
POPULARITY_WEIGHT = 1e-9


def product_views(df: DataFrame, pages: Column) -> DataFrame:
    """Count views per user and product."""
    return (
        df.filter(F.isnotnull("user_id"))
        .select("user_id", F.explode(pages).alias("page"))
        .filter(
            F.col("page").startswith(PRODUCT_PATH) & (F.col("page") != PRODUCT_PATH)
        )
        .groupBy(
            "user_id",
            F.substr("page", F.lit(len(PRODUCT_PATH) + 1)).alias("product_id"),
        )
        .agg(F.count("*").alias("views"))
    )


def recommend_products(sessions: DataFrame, places: int = 10) -> DataFrame:
    """Return the top `places` unviewed products for each user with at least one product view."""
    views = materialize(
        product_views(
            repartition_for_parsing(sessions), json_elements(F.col("pages_visited"))
        )
    )
    if views.isEmpty():
        return views.select("user_id", F.lit(1).alias("place"), "product_id")
    users, products = _fit_latent_factors(views)
    return rank_unviewed_products(users, products, views, places)


def rank_unviewed_products(
    users: DataFrame, products: DataFrame, views: DataFrame, places: int
) -> DataFrame:
    """Rank unviewed products by the maximum element-wise product of user and item factors (`tastes`).

    `users` must also have a `viewed` column with the number of products each user has viewed.
    """
    item_factors = materialize(
        products.select(
            "product_id", F.posexplode("tastes").alias("taste", "appeal")
        ).withColumns({"descending": -F.col("appeal"), "one": F.lit(1)})
    )
    rankings = with_running_values(
        item_factors, ["taste"], ["descending", "product_id"], sums={"position": "one"}
    )
    # Generate positions in chunks so that a heavy user's candidates are spread across tasks.
    start = F.col("first")
    max_rank = F.col("viewed") + places
    chunk_size = ROWS_PER_BLOCK.of(users.sparkSession)
    candidate_positions = (
        users.select(
            "user_id", "viewed", F.posexplode("tastes").alias("taste", "liking")
        )
        .filter(F.col("liking") > 0)
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(chunk_size)))
        )
        .repartition("user_id", "taste", "first")
        .withColumn(
            "position",
            F.explode(F.sequence(start, F.least(start + chunk_size - 1, max_rank))),
        )
    )
    scored = (
        lookup_join(candidate_positions, rankings, ["taste", "position"])
        .groupBy("user_id", "product_id")
        .agg(F.max(F.col("liking") * F.col("appeal")).alias("score"))
        .join(views, ["user_id", "product_id"], "left_anti")
    )
    top_products = top_n_per_group(
        scored, ["user_id"], [F.desc("score"), "product_id"], places
    )
    return top_products.select("user_id", "place", "product_id")


def with_later_views(
    recommendations: DataFrame, session_documents: DataFrame
) -> DataFrame:
    """Add `viewed_later`, true if the user viewed the recommended product in `session_documents`."""
    later_views = product_views(session_documents, F.col("pages_visited"))
    return recommendations.join(later_views, ["user_id", "product_id"], "left").select(
        *recommendations.columns, F.isnotnull("views").alias("viewed_later")
    )


def _fit_latent_factors(views: DataFrame) -> tuple[DataFrame, DataFrame]:
    users = _assign_integer_ids(views, "user_id", "viewed")
    products = _assign_integer_ids(views, "product_id", "viewers")
    ratings = views.withColumn("rating", F.log1p("views"))
    ratings = lookup_join(
        ratings, users.selectExpr("user_id", "id as user"), ["user_id"]
    )
    ratings = lookup_join(
        ratings, products.selectExpr("product_id", "id as item"), ["product_id"]
    )
    num_blocks = max(estimate_num_partitions(views) // 2, 1)
    model = ALS(
        rank=ALS_RANK,
        maxIter=8,
        regParam=0.1,
        alpha=2.0,
        implicitPrefs=True,
        nonnegative=True,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=1,
    ).fit(ratings)

    def join_factors(
        indexed: DataFrame, factors: DataFrame, popularity: Column
    ) -> DataFrame:
        factor_vector = F.array_append(
            F.col("features").cast("array<double>"), popularity
        )
        return (
            indexed.join(factors, "id")
            .withColumn("tastes", factor_vector)
            .drop("id", "features")
        )

    return (
        join_factors(users, model.userFactors, F.lit(POPULARITY_WEIGHT)),
        join_factors(products, model.itemFactors, F.log1p("viewers")),
    )


def _assign_integer_ids(views: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return each key with its row count and a unique `id`, since ALS requires 32-bit integer IDs."""
    counts = materialize(
        views.groupBy(key)
        .agg(F.count("*").alias(count_col))
        .withColumn("one", F.lit(1))
    )
    indexed = with_running_values(counts, [], [key], sums={"id": "one"})
    return materialize(indexed.selectExpr(key, count_col, "int(id) as id"))
