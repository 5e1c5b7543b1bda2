import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.sharding import assign_shards, pack, write_shards
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def compute_shard_loads(rows):
    """Return (bytes, tokens, rows) per shard, asserting that slots are contiguous and duplicate texts share a shard."""
    rows_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        rows_by_shard[row.shard].append(row)
        shards_by_text[row.size, row.text_crc32].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in rows_by_shard.values()
    )
    return np.array(
        [
            np.sum([(r.size, r.n_tokens, 1) for r in shard], axis=0)
            for shard in rows_by_shard.values()
        ]
    )


def compute_load_imbalance(loads):
    return np.ptp(loads, axis=0) / loads.mean(axis=0)


def generate_varied_texts(count):
    """Generate texts whose word counts and word lengths vary widely and independently."""
    rng = np.random.default_rng(1)
    shapes = zip(rng.lognormal(3, 1, count).astype(int), rng.choice([1, 4, 15], count))
    return [
        f"{i} " + ("x" * word_length + " ") * n_words
        for i, (n_words, word_length) in enumerate(shapes)
    ]


def test_pack_assigns_group_to_shard_with_highest_dot_product():
    capacity = np.array([[1.0, 0.0, 1.0], [1.0, 1.0, 0.0]])
    loads = np.array(
        [[0.0, 0.5, 0.1], [0.0, 0.1, 0.5], [0.1, 0.0, 0.0], [0.1, 0.0, 0.0]]
    )
    assert pack(loads, capacity).tolist() == [1, 0, 0, 1]


def test_bytes_tokens_and_rows_are_balanced_regardless_of_partitioning(spark):
    docs = documents(spark, generate_varied_texts(6_000))
    rows = assign_shards(docs, 5, lane_groups=2_000).collect()
    assert (
        compute_load_imbalance(compute_shard_loads(rows)) < [0.01, 0.05, 0.05]
    ).all()
    assert_same_rows(assign_shards(docs.repartition(3), 5, lane_groups=2_000), rows)


def test_bytes_stay_balanced_with_heavily_duplicated_text(spark, as_if_large):
    texts = generate_varied_texts(2_000) + ["the same short text"] * 1_000
    loads = compute_shard_loads(assign_shards(documents(spark, texts), 8).collect())
    assert len(loads) == 8 and compute_load_imbalance(loads)[0] < 0.03


def test_groups_larger_than_a_lane_do_not_skew_shards(spark):
    docs = spark.range(150_000).selectExpr(
        "id as doc_id", "rpad(id, if(id < 150, 6000, 6), '.') as text"
    )
    sizes = (
        assign_shards(docs, 2, lane_groups=512)
        .groupBy("shard")
        .sum("size")
        .drop("shard")
        .collect()
    )
    assert len(sizes) == 2 and compute_load_imbalance(np.array(sizes)) < 0.02


def test_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one"), (None, None)]
    docs = with_conflicting_columns(
        documents(spark, rows), "size", "shard", "slot", "group_id"
    )
    assignments = assign_shards(docs, 4).collect()
    compute_shard_loads(assignments)
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.text_crc32) for row in assignments], expected
    )

    write_shards(docs, f"{tmp_path}/shards", 4)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(
        written_df.drop("shard"), [(*row, "mine", "mine", "mine") for row in rows]
    )
    assert_same_rows(
        written_df.select("doc_id", "shard"),
        [(row.doc_id, row.shard) for row in assignments],
    )


def test_custom_group_key_and_token_count_columns(spark):
    rows = [(n, f"text {n}", ["a", "b", None][n % 3], n or None) for n in range(9)]
    docs = create_df(spark, "doc_id bigint, text string, site string, tokens int", rows)
    assignments = assign_shards(docs, 3, F.col("site"), F.col("tokens")).collect()
    assert (
        len({(row.doc_id % 3, row.shard) for row in assignments})
        == len({row.shard for row in assignments})
        == 3
    )
    assert all(row.n_tokens == row.doc_id for row in assignments)


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []


def test_query_returns_eight_balanced_shards(spark, sample_dir):
    loads = compute_shard_loads(queries.balanced_shards(spark, sample_dir).collect())
    assert (
        len(loads) == 8 and (compute_load_imbalance(loads) < [0.02, 0.05, 0.15]).all()
    )
