"""Page visit analytics for user sessions."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrays import sorted_counts
from millrace.functions.json_text import json_elements
from millrace.operators.graph import page_rank
from millrace.operators.projection import empty_dataframe, with_columns_evaluated_once
from millrace.plans.marts.activity import with_pages_and_actions
from millrace.scratch import materialize
from millrace.sizing import (
    estimate_num_partitions,
    get_shuffle_partitions,
    repartition_for_parsing,
)

# Counters per frequent-items sketch; the estimation error is at most 0.03% of total visits.
MAX_TRACKED_PAGES = 10_000


def with_visited_pages(sessions: DataFrame) -> DataFrame:
    """Add a `pages` array column containing each session's page visits in order."""
    return with_columns_evaluated_once(
        repartition_for_parsing(sessions), pages=json_elements(F.col("pages_visited"))
    )


def count_session_page_actions(sessions: DataFrame) -> DataFrame:
    """Return one row per session and distinct (page, action) pair, with its count in `pairs`.

    Duplicates are counted within each array and the counts multiplied, which avoids exploding them.
    """
    array_columns = ("pages", "actions")
    sorted_df = with_columns_evaluated_once(
        with_pages_and_actions(sessions),
        **{name: F.sort_array(name) for name in array_columns},
    )
    counts_df = with_columns_evaluated_once(
        sorted_df, **{name: sorted_counts(F.col(name)) for name in array_columns}
    )
    pair_count = F.col("visits").cast("bigint") * F.col("uses")
    return (
        counts_df.select("*", F.inline("pages").alias("page", "visits"))
        .select("*", F.inline("actions").alias("action", "uses"))
        .select("session_id", "user_id", "page", "action", pair_count.alias("pairs"))
    )


def page_action_pairs(sessions: DataFrame) -> DataFrame:
    """Count co-occurrences, sessions and distinct users for each (page, action) pair."""
    return (
        count_session_page_actions(sessions)
        .groupBy("page", "action", "user_id")
        .agg(F.sum("pairs").alias("pairs"), F.count("*").alias("sessions"))
        .groupBy("page", "action")
        .agg(
            F.sum("pairs").alias("pair_count"),
            F.sum("sessions").alias("sessions"),
            F.count("user_id").alias("users"),
        )
    )


def frequent_pages(sessions: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return pages whose estimated share of visits is at least `min_share`, using bounded memory.

    Each group of input partitions builds one frequent-items sketch, and only sketches are shuffled.
    """
    num_groups = math.isqrt(get_shuffle_partitions(sessions.sparkSession))
    num_candidates = min(math.ceil(2 / min_share), MAX_TRACKED_PAGES)
    merged_sketch_sql = f"approx_top_k_combine(sketch, {MAX_TRACKED_PAGES})"
    return (
        with_visited_pages(sessions)
        .select(F.explode("pages").alias("page"))
        .filter(F.isnotnull("page"))
        .groupBy(F.pmod(F.spark_partition_id(), num_groups))
        .agg(
            F.expr(f"approx_top_k_accumulate(page, {MAX_TRACKED_PAGES})").alias(
                "sketch"
            ),
            F.count("*").alias("visits"),
        )
        # Group by a constant: unlike a global aggregate, this yields no row when there are no sketches.
        .groupBy(F.lit("all groups"))
        .agg(
            F.expr(
                f"approx_top_k_estimate({merged_sketch_sql}, {num_candidates})"
            ).alias("top"),
            F.sum("visits").alias("total_visits"),
        )
        .select(F.inline("top").alias("page", "visits"), "total_visits")
        .filter(F.col("visits") >= min_share * F.col("total_visits"))
    )


def page_scores(sessions: DataFrame) -> DataFrame:
    """Compute PageRank over the transitions between consecutive pages in each session."""
    next_pages = F.slice("pages", 2, F.size("pages"))
    transitions = (
        with_visited_pages(sessions)
        .select(F.inline(F.arrays_zip("pages", next_pages)).alias("source", "target"))
        .filter(F.isnotnull("source"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(transitions).toDF("page", "moves_out", "score")


def frequent_page_sets(
    sessions: DataFrame, min_support: float = 0.01, min_sessions: int = 5
) -> DataFrame:
    """Mine frequent itemsets of two or more pages using parallel FP-growth.

    Support is relative to the number of sessions with at least one page visit.
    """
    baskets = materialize(
        with_visited_pages(sessions)
        .select(F.array_distinct(F.array_compact("pages")).alias("items"))
        .filter(F.size("items") > 0)
    )
    spark = sessions.sparkSession
    num_baskets = baskets.count()
    min_count = max(min_sessions, math.ceil(Fraction(str(min_support)) * num_baskets))
    if min_count > num_baskets:
        return empty_dataframe(
            spark, "pages array<string>, sessions bigint, support double"
        )
    # FP-growth rounds minSupport * num_baskets up, so subtract 0.5 to get exactly `min_count`.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / num_baskets,
        numPartitions=estimate_num_partitions(baskets),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.filter(F.size("items") >= 2).select(
        F.sort_array("items").alias("pages"),
        F.col("freq").alias("sessions"),
        (F.col("freq") / num_baskets).alias("support"),
    )
