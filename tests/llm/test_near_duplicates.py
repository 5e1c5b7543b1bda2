import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import queries, queries_sql
from millrace.llm.minmax_hash import MinMaxHash
from millrace.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)


def get_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def cluster_by_brute_force(texts, width):
    shingle_sets = [get_shingles(text, width) for text in texts]
    component_ids = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * (
            len(left) + len(right) - len(left & right)
        ):
            low, high = sorted([component_ids[i], component_ids[j]])
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(component_ids)
    ]


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(1)
    hasher = MinMaxHash()
    estimates = []
    for _ in range(2_000):
        elements = rng.integers(2**64, size=4, dtype=np.uint64)
        signature_a, signature_b = hasher.signatures([elements[:3], elements[1:]])
        estimates.append(np.mean(signature_a == signature_b))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.005)
    assert np.var(estimates) < 0.8 * 0.5 * 0.5 / len(signature_a)


def test_sets_at_threshold_share_a_bucket_and_disjoint_sets_do_not():
    hasher = MinMaxHash(shingle_words=1)
    for case in range(300):
        words = [f"{case}w{i}" for i in range(150)]
        texts = pa.array(
            [" ".join(part) for part in (words[:45], words[5:50], words[100:])]
        )
        reference, similar, disjoint = hasher.buckets(hasher.shingle_sets(texts))
        assert (reference == similar).any() and not (reference == disjoint).any()


def test_edge_case_texts_and_threshold_boundary(spark):
    letters = "a b c d e f g h i j k l m".split()
    at_threshold = [letters[:5], letters[:6]]
    below_threshold = [letters[8:12], letters[8:13]]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "école",
        "ÉCOLE",
        *map(" ".join, at_threshold + below_threshold),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "kept", "anchor", "buckets", "n_shingles"
    )
    assert_same_rows(
        near_duplicate_groups(docs, MinMaxHash(2)), cluster_by_brute_force(texts, 2)
    )


def test_splitting_large_sparse_group_into_blocks_preserves_components(
    spark, as_if_large
):
    original = prose(1, 120)
    edit_chain = itertools.accumulate(
        range(8),
        lambda text, seed: apply_random_edits(text, 5, seed),
        initial=prose(2, 120),
    )
    variants = [apply_random_edits(original, 1 + seed % 11, seed) for seed in range(70)]
    edited_variants = [apply_random_edits(variant, 1, 0) for variant in variants[::3]]
    texts = [*variants, *edit_chain, *edited_variants, *[original] * 40, prose(3)]
    expected = cluster_by_brute_force(texts, 2)
    assert 5 < sum(kept for *_, kept in expected) < 40
    groups_df = near_duplicate_groups(
        documents(spark, texts), MinMaxHash(2), block_shingles=4_000
    )
    assert_same_rows(groups_df, expected)


def test_variants_connected_only_through_last_document_form_one_component(spark):
    original = prose(5, 100).split()
    variants = [
        " ".join(
            f"edit{seed}" if (i - seed) % 25 == 0 else word
            for i, word in enumerate(original)
        )
        for seed in range(25)
    ]
    texts = [*variants, " ".join(original)]
    assert all(kept for *_, kept in cluster_by_brute_force(variants[2:23:3], 2))
    groups_df = near_duplicate_groups(
        documents(spark, texts), MinMaxHash(2), block_shingles=1_000
    )
    assert {row.component_id for row in groups_df.collect()} == {0}


def test_deduplication_preserves_columns_repeated_ids_and_null_ids(spark):
    text = prose(4, 200)
    rows = [
        (7, text),
        (7, text),
        (9, apply_random_edits(text, 1, 0)),
        (9, apply_random_edits(text, 1, 0)),
        (None, text),
        (3, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "kept")
    )
    assert_same_rows(deduplicated_df, [(*row, "mine") for row in rows if row[0] != 9])


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, queries_sql.NEAR_DUPLICATE_COMPONENTS)
    assert_same_rows(queries.near_duplicate_components(spark, sample_dir), expected)
