"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np


def quantile(values, probability):
    sorted_values = sorted(values)
    rank = Fraction(str(probability)) * (len(sorted_values) - 1)
    lower = sorted_values[int(rank)]
    upper = sorted_values[-(-rank // 1)]
    return float(lower + (upper - lower) * float(rank - int(rank)))


def rank_error(values, estimate, probability):
    """Return the normalized rank error of a quantile estimate, with a tolerance of one rank."""
    assert estimate in values
    num_below = sum(v < estimate for v in values)
    num_at_or_below = sum(v <= estimate for v in values)
    return max(
        (num_below - 1) / len(values) - probability,
        probability - (num_at_or_below + 1) / len(values),
        0,
    )


def sigma_clip(values, num_stddevs=3):
    """Sigma-clip with exact fractions; return input count, inlier count, passes, and inlier min, mean and max."""
    remaining, passes = [Fraction(str(value)) for value in values], 0
    while True:
        mean = sum(remaining) / len(remaining)
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [
            value
            for value in remaining
            if (value - mean) ** 2 <= num_stddevs**2 * variance
        ]
        if len(inliers) == len(remaining):
            return (
                len(values),
                len(inliers),
                passes,
                float(min(inliers)),
                float(mean),
                float(max(inliers)),
            )
        remaining, passes = inliers, passes + 1


def page_rank(nodes, edges, damping=0.85):
    """Compute PageRank by solving the linear system directly."""
    index = {node: position for position, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        weights[index[source], index[target]] += 1
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition_matrix.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, scores / scores.sum()))


def label_connected_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_frequent_itemsets(baskets, min_count):
    """Return the support count of each frequent itemset of two or more items, using Apriori."""
    item_counts = Counter(item for basket in baskets for item in basket)
    level, frequent_itemsets = {
        frozenset([item]) for item, count in item_counts.items() if count >= min_count
    }, {}
    while level:
        candidates = {
            a | b for a, b in combinations(level, 2) if len(a | b) == len(a) + 1
        }
        counts = {
            itemset: sum(itemset <= basket for basket in baskets)
            for itemset in candidates
        }
        level = {itemset for itemset, count in counts.items() if count >= min_count}
        frequent_itemsets |= {itemset: counts[itemset] for itemset in level}
    return frequent_itemsets


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups
