"""Sigma clipping: iteratively remove outliers from each group until none remain."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.operators.merge import union_all
from millrace.scratch import materialize

# Keep rounding error from clipping a value exactly on the threshold, as can happen in a group of ten.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-9


def sigma_clip(
    df: DataFrame, key: str, value_col: str, num_stddevs: float
) -> DataFrame:
    """Sigma-clip each group and return one summary row per group.

    Each iteration removes values more than `num_stddevs` population standard deviations from the mean
    of the remaining values. Converged groups are excluded from later iterations.

    The summary has the original count (`size`), the retained count (`kept`), the number of iterations
    that removed a value (`passes`), and the `least`, `mean` and `greatest` of the retained values.
    """
    threshold = num_stddevs * _ROUNDING_TOLERANCE_FACTOR
    values = df.select(key, F.col(value_col).cast("double").alias("value"))
    remaining = materialize(
        values.select(key, "value", F.lit(None).cast("bigint").alias("size"))
    )
    is_converged = ~(
        F.expr("greatest(greatest - mean, mean - least) > reach and greatest > least")
    )
    converged_dfs = []
    for iteration in itertools.count():
        summary = materialize(
            remaining.groupBy(key).agg(
                F.coalesce(F.max("size"), F.count("*")).alias("size"),
                F.count("*").alias("kept"),
                F.lit(iteration).alias("passes"),
                F.min("value").alias("least"),
                F.avg("value").alias("mean"),
                F.max("value").alias("greatest"),
                (threshold * F.stddev_pop("value")).alias("reach"),
            )
        )
        converged_dfs.append(summary.filter(is_converged).drop("reach"))
        if summary.filter(~is_converged).isEmpty():
            return union_all(converged_dfs)
        remaining = materialize(
            lookup_join(remaining.drop("size"), summary.filter(~is_converged), [key])
            .filter("abs(value - mean) <= reach")
            .select(key, "value", "size")
        )
