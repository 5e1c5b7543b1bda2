"""Near-duplicate detection: find candidates by min-max hashing and verify them on full shingle sets.

No step materializes all pairs within a bucket or group.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id.
2. Each bucket with multiple members is assigned to a *candidate group*, keyed by an anchor: the
   smallest id that shares any bucket with this bucket's smallest member. All buckets of a duplicate
   cluster tend to get the same anchor, so a text is shuffled about once, regardless of how many
   bands it collides in.
3. A task verifies the candidates in one group, skips pairs that are already connected, and returns
   a spanning forest. A group too large for one task is hash-partitioned into blocks.
4. Across those blocks, only members outside the group's largest (main) component can still add an
   edge. These outer members are compared with the main component and with each other, block by
   block. If they outnumber it, they are first compared only with the main component, since they
   usually merge into it.

The cost of a duplicate cluster is therefore linear in its size. Only documents that are similar to
many others without being connected to them cost more.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import sizes_to_offsets, text_or_empty, with_arrow_columns
from millrace.llm.minmax_hash import MinMaxHash
from millrace.operators.graph import connected_components
from millrace.operators.joins import broadcast_if_small, lookup_join
from millrace.scratch import materialize, materialize_result

# Per-document overhead (signature and bookkeeping) used when sizing blocks, measured in shingles.
_DOCUMENT_WEIGHT = 250


def near_duplicate_groups(
    docs: DataFrame,
    hasher: MinMaxHash | None = None,
    min_similarity: float = 0.8,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    Texts are split on ASCII whitespace, with A-Z lower-cased. Two documents share an edge if the
    Jaccard similarity of their shingle sets is at least `min_similarity`. Clusters are the connected
    components of this graph, and `kept` is true for the smallest id in each. `block_shingles` limits
    memory use per task and does not affect the result.

    Null or blank texts have no shingles and never match. Long texts are not truncated. Rows with the
    same `doc_id` are all returned, in the same component. Rows with a null id are not compared and are
    kept with a null component. Empty input produces empty output. Other columns are ignored.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    matcher = _Matcher(
        hasher or MinMaxHash(), Fraction(min_similarity).limit_denominator(10**6)
    )

    def compute_groups() -> DataFrame:
        schema = "n_shingles bigint, set_id binary, buckets array<bigint>"
        profiles = materialize(
            with_arrow_columns(texts, F.col("text"), matcher.profile, schema).drop(
                "text"
            )
        )
        is_comparable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
        distinct_sets = materialize(
            profiles.filter(is_comparable)
            .groupBy("set_id", "n_shingles")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.first("buckets").alias("buckets"),
                F.count("*").alias("n_copies"),
            )
        )
        canonical_ids = distinct_sets.filter("n_copies > 1").select(
            "set_id", F.col("doc_id").alias("original")
        )
        duplicates = lookup_join(
            profiles.filter(is_comparable).select("doc_id", "set_id"),
            canonical_ids,
            ["set_id"],
        )
        components = _find_components(
            texts,
            duplicates.select("doc_id", "original"),
            _build_candidate_groups(distinct_sets),
            matcher,
            block_shingles,
        )
        labelled = _with_component(profiles.select("doc_id", "n_shingles"), components)
        return labelled.withColumn(
            "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
        )

    return materialize_result(compute_groups)


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash | None = None, min_similarity: float = 0.8
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as `kept`, with all their original columns."""
    duplicate_ids = (
        near_duplicate_groups(docs, hasher, min_similarity)
        .filter("not kept")
        .select("doc_id")
    )
    duplicate_ids = broadcast_if_small(duplicate_ids)
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_candidate_groups(distinct_sets: DataFrame) -> DataFrame:
    """Return (`anchor`, `doc_id`, `n_shingles`) rows such that sets in the same bucket share an anchor."""
    postings = distinct_sets.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_leaders = materialize(
        postings.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
        .drop("size")
    )
    # Both join sides are plain shuffles, so adaptive query execution can split a skewed bucket across tasks.
    doc_leaders = materialize(
        postings.join(bucket_leaders, "bucket").drop("bucket").distinct()
    )
    anchors = (
        doc_leaders.groupBy("doc_id").agg(F.min("leader")).toDF("leader", "anchor")
    )
    return materialize(
        lookup_join(doc_leaders, anchors, ["leader"]).drop("leader").distinct()
    )


def _find_components(
    texts: DataFrame,
    duplicate_edges: DataFrame,
    members: DataFrame,
    matcher: _Matcher,
    block_shingles: int,
) -> DataFrame:
    """Compute connected components from `duplicate_edges` and the verified edges in each candidate group."""
    texts = materialize(texts.join(broadcast_if_small(members), "doc_id", "left_semi"))
    block_counts = members.groupBy("anchor").agg(
        _block_count(F.lit(True), block_shingles).alias("blocks")
    )
    oversized_groups = materialize(block_counts.filter("blocks > 1"))
    with_counts = lookup_join(members, oversized_groups, ["anchor"], "left")

    # Replicate the anchor to every block of its group, which connects most blocks in the first pass.
    tiles = with_counts.select(
        "anchor", "doc_id", F.zeroifnull(_hash_to_block("blocks")).alias("tile")
    ).unionByName(
        oversized_groups.selectExpr(
            "anchor", "anchor as doc_id", "explode(sequence(0, blocks - 1)) as tile"
        )
    )
    tiles = tiles.selectExpr(
        "*", "doc_id as component_id", "true as is_probe", "true as is_target"
    )
    components = connected_components(
        duplicate_edges.union(_verify_candidates(texts, tiles, matcher))
    )

    pending = with_counts.filter(F.isnotnull("blocks"))
    for main_only in (F.col("n_outer") > F.col("n_main"), F.lit(False)):
        if pending.isEmpty():
            break
        assignments = _assign_blocks(
            _with_component(pending.select(members.columns), components), block_shingles
        )
        new_edges = _verify_candidates(
            texts, _build_cross_block_tiles(assignments, main_only), matcher
        )
        components = connected_components(components.union(new_edges))
        pending = assignments.filter(main_only)
    return components


def _assign_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each group with outer members into `n_outer` outer and `n_main` main-component blocks."""
    main_components = (
        members.groupBy("anchor", "component_id")
        .count()
        .groupBy("anchor")
        .agg(F.max_by("component_id", F.struct("count", "component_id")).alias("main"))
    )
    is_outer = F.col("component_id") != F.col("main")
    members = materialize(lookup_join(members, main_components, ["anchor"]))
    block_counts = members.groupBy("anchor").agg(
        _block_count(is_outer, block_shingles).alias("n_outer"),
        _block_count(~is_outer, block_shingles).alias("n_main"),
    )
    block = F.when(is_outer, _hash_to_block("n_outer")).otherwise(
        F.col("n_outer") + _hash_to_block("n_main")
    )
    return lookup_join(
        members, block_counts.filter(F.isnotnull("n_outer")), ["anchor"]
    ).withColumn("block", block)


def _build_cross_block_tiles(assignments: DataFrame, main_only: Column) -> DataFrame:
    """Pair each outer block with every main-component block and, unless `main_only`, every outer block."""
    n_outer = F.col("n_outer")
    is_outer = F.col("block") < F.col("n_outer")
    first_partner = F.when(is_outer & main_only, n_outer).otherwise(0)
    last_partner = n_outer + F.when(is_outer, F.col("n_main")).otherwise(0) - 1
    return assignments.withColumn(
        "partner", F.explode(F.sequence(first_partner, last_partner))
    ).selectExpr(
        "anchor",
        "doc_id",
        "least(block, partner) * (n_outer + n_main) + greatest(block, partner) as tile",
        "component_id",
        "block <= partner as is_probe",
        "block >= partner as is_target",
    )


def _block_count(condition: Column, block_shingles: int) -> Column:
    return F.ceil(
        F.sum(F.when(condition, F.col("n_shingles") + _DOCUMENT_WEIGHT))
        / block_shingles
    )


def _hash_to_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(block_count_col))


def _verify_candidates(
    texts: DataFrame, tiles: DataFrame, matcher: _Matcher
) -> DataFrame:
    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        return matcher.spanning_links(tile)

    tiled_texts = texts.join(tiles, "doc_id")
    return tiled_texts.groupBy("anchor", "tile").applyInArrow(
        build_spanning_forest, "node bigint, root bigint"
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.toDF("doc_id", "component_id"), "doc_id", "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


@dataclass(frozen=True)
class _Matcher:
    """Executor-side hashing and candidate verification."""

    hashing: MinMaxHash
    threshold: Fraction

    def profile(
        self, texts: pa.Array
    ) -> tuple[list[int], list[bytes], list[np.ndarray]]:
        shingle_sets = self.hashing.shingle_sets(texts)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        return (
            [len(shingles) for shingles in shingle_sets],
            digests,
            list(self.hashing.buckets(shingle_sets)),
        )

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Compare probes with targets that share a bucket, and return (node, root) edges for merged components."""
        tile = tile.sort_by([("is_probe", "descending"), ("doc_id", "ascending")])
        shingle_sets = self.hashing.shingle_sets(tile["text"].combine_chunks())
        buckets = self.hashing.buckets(shingle_sets)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
        shingle_sets = np.split(
            encoded.indices.to_numpy(), sizes_to_offsets(sizes)[1:-1]
        )
        in_probe = np.zeros(len(encoded.dictionary), bool)

        labels = tile["component_id"].to_numpy()
        roots = labels.copy()
        is_pending = tile["is_target"].to_numpy() & (sizes > 0)
        for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
            is_pending[probe] = False
            candidates = np.flatnonzero(is_pending & (roots != roots[probe]))
            candidates = candidates[(buckets[candidates] == buckets[probe]).any(axis=1)]
            if not len(candidates):
                continue
            in_probe[shingle_sets[probe]] = True
            is_shared = in_probe.take(
                np.concatenate(
                    [shingle_sets[candidate] for candidate in candidates.tolist()]
                )
            )
            in_probe[shingle_sets[probe]] = False
            intersection = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union = sizes[probe] + sizes[candidates] - intersection
            matches = candidates[
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            ]
            roots_to_merge = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        is_relabelled = roots != labels
        return pa.table({"node": labels[is_relabelled], "root": roots[is_relabelled]})
