"""PageRank and connected components, implemented as iterative joins and aggregations.

Both materialize their state between passes, so losing an executor costs at most one pass. Both
handle skew by splitting the edges of high-degree nodes across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.operators.merge import union_all
from millrace.scratch import materialize
from millrace.sizing import ROWS_PER_BLOCK, get_shuffle_partitions

STEPS_PER_PASS = 8
_SMALL_EDGE_COUNT = 100
_DELTA_COLUMNS = [f"change_{step}" for step in range(STEPS_PER_PASS)]


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return the PageRank `score` and total `weight_out` of each `node`. Scores sum to 1.

    `edges` has one row per `source` and `target`, with its `weight`. Every node must appear as a
    source; a null target declares a node without adding an edge. The random walk always teleports
    from dangling nodes. The L1 error of the scores is at most `tolerance`.
    """
    edges = materialize(edges)
    has_target = F.isnotnull("target")
    nodes = materialize(
        edges.groupBy("source").agg(
            F.zeroifnull(F.sum(F.when(has_target, F.col("weight")))).alias(
                "weight_out"
            ),
            F.ceil(F.count("*") / ROWS_PER_BLOCK.of(edges.sparkSession)).alias(
                "shards"
            ),
        )
    )
    # Give each node a self-loop with a null `share` to carry its state into the next step.
    transitions = materialize(
        union_all(
            [
                lookup_join(edges.filter(has_target), nodes, ["source"]).select(
                    "source",
                    "target",
                    F.pmod(F.xxhash64("target"), F.col("shards")).alias("shard"),
                    (F.col("weight") / F.col("weight_out")).alias("share"),
                ),
                nodes.select(
                    "source", F.col("source").alias("target"), F.lit(0).alias("shard")
                ),
            ]
        )
    )
    is_sharded = not nodes.filter(F.col("shards") > 1).isEmpty()

    # Unnormalized scores satisfy score = 1 + damping * inflow, so no step needs a global sum.
    scores = nodes.withColumn("score", F.lit(1.0))
    residual_bound = math.inf
    while True:
        for step in range(STEPS_PER_PASS):
            scores = _power_iteration_step(
                scores, transitions, damping, step, is_sharded
            )
        scores = materialize(scores)
        gram_exprs = [
            f"sum({a} * {b} / greatest(score, 1))"
            for a in _DELTA_COLUMNS
            for b in _DELTA_COLUMNS
        ]
        total_score, residual, gram = scores.selectExpr(
            "sum(score)",
            f"sum(abs({_DELTA_COLUMNS[-1]}))",
            f"array({', '.join(gram_exprs)})",
        ).first()
        if (
            not residual
            or 2 * residual * damping / (1 - damping) <= tolerance * total_score
        ):
            normalized = F.col("score") / F.lit(total_score)
            return scores.select(
                F.col("source").alias("node"), "weight_out", normalized.alias("score")
            )
        # Extrapolate only while it converges at least as fast as plain power iteration is guaranteed to.
        if residual <= residual_bound:
            scores = scores.withColumn("score", _extrapolate_scores(gram))
            residual_bound = residual * damping**STEPS_PER_PASS
        else:
            residual_bound = 0
        scores = scores.drop(*_DELTA_COLUMNS)


def _power_iteration_step(
    scores: DataFrame,
    transitions: DataFrame,
    damping: float,
    step: int,
    is_sharded: bool,
) -> DataFrame:
    """Run one power iteration step and record each score's delta."""
    join_keys = ["source"]
    if is_sharded:
        join_keys.append("shard")
        scores = scores.withColumn("shard", F.expr("explode(sequence(0, shards - 1))"))
    self_loop_filter = "filter (where share is null)"
    score_expr = f"1 + {damping!r}d * coalesce(sum(share * score), 0)"
    agg_exprs = [
        *[
            f"max({name}) {self_loop_filter} as {name}"
            for name in ("weight_out", "shards", *_DELTA_COLUMNS[:step])
        ],
        f"{score_expr} - max(score) {self_loop_filter} as {_DELTA_COLUMNS[step]}",
        f"{score_expr} as score",
    ]
    return (
        transitions.join(scores.hint("shuffle_hash"), join_keys)
        .groupBy(F.col("target").alias("source"))
        .agg(*map(F.expr, agg_exprs))
    )


def _extrapolate_scores(gram: Sequence[float]) -> Column:
    """Combine the pass's iterates to minimize the residual (reduced rank extrapolation).

    `gram` is the flattened Gram matrix of the score deltas. This roughly halves the number of steps.
    """
    gram_matrix = np.reshape(gram, (STEPS_PER_PASS, STEPS_PER_PASS))
    norms = np.sqrt(np.diag(gram_matrix))
    regularized = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(STEPS_PER_PASS)
    weights = np.linalg.solve(regularized, 1 / norms) / norms
    delta_weights = np.cumsum(weights / weights.sum()).tolist()
    return F.col("score") - sum(
        F.col(name) * weight for name, weight in zip(_DELTA_COLUMNS[1:], delta_weights)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in a two-column edge list with the smallest node in its `component`.

    The smallest node of each component is omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a chain of n nodes takes about log n passes, not n.
    """
    src_col, dst_col = edges.columns
    edges = edges.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("neighbour"),
    )
    node = F.col("node")
    neighbour = F.col("neighbour")
    min_neighbour = F.col("least")
    while True:
        edges = materialize(edges.distinct())
        symmetric_edges = edges.selectExpr(
            "stack(2, node, neighbour, neighbour, node) as (node, neighbour)"
        )
        stats = (
            symmetric_edges.groupBy(node)
            .agg(
                F.count("*").alias("degree"),
                F.bool_or(neighbour < node).alias("has_parent"),
            )
            .agg(
                F.max("degree").alias("degree"),
                F.sum("degree").alias("ends"),
                F.expr("any(has_parent and degree > 1)").alias("unsettled"),
            )
            .first()
        )
        if not stats.unsettled:
            return edges.withColumnRenamed("neighbour", "component")
        # Split a node across tasks if its degree exceeds the block size or the average partition size.
        edges_per_partition = max(
            stats.ends / get_shuffle_partitions(edges.sparkSession), _SMALL_EDGE_COUNT
        )
        is_skewed = stats.degree > min(
            ROWS_PER_BLOCK.of(edges.sparkSession), edges_per_partition
        )
        large_star = (
            _with_min_neighbour(symmetric_edges, is_skewed)
            .filter(neighbour > node)
            .select(
                neighbour.alias("node"), F.least(node, min_neighbour).alias("neighbour")
            )
        )
        edges = _with_min_neighbour(large_star, is_skewed).select(
            F.when(neighbour == min_neighbour, node).otherwise(neighbour).alias("node"),
            min_neighbour.alias("neighbour"),
        )


def _with_min_neighbour(edges: DataFrame, is_skewed: bool) -> DataFrame:
    if not is_skewed:
        return edges.withColumn(
            "least", F.min("neighbour").over(Window.partitionBy("node"))
        )
    edges = materialize(edges.distinct())
    return lookup_join(
        edges, edges.groupBy("node").agg(F.min("neighbour").alias("least")), ["node"]
    )
