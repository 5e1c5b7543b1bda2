import itertools
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm import queries
from millrace.llm.huffman import HuffmanCode, limited_code_lengths
from millrace.llm.token_store import read_token_store, write_token_store
from millrace.llm.tokenization import LibraryEncoder, vocabulary_path
from millrace.session import session_settings
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    prose,
    with_conflicting_columns,
)

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def encoder():
    return LibraryEncoder(vocabulary_path(queries.WORD_VOCABULARY))


def build_token_store_rows(rows):
    """Yield the expected (doc_id, start, n_tokens, ids) for each row. Rows must be in storage order."""
    tokenizer = Tokenizer.from_file(str(vocabulary_path(queries.WORD_VOCABULARY)))
    tokenizer.encode_special_tokens = True
    start = 0
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=7), st.integers(3, 6))
def test_code_lengths_are_optimal_within_length_limit(counts, max_bits):
    lengths = limited_code_lengths(np.array(counts), max_bits).tolist()
    candidates = itertools.combinations_with_replacement(
        range(1, max_bits + 1), len(counts)
    )
    min_cost = min(
        np.dot(sorted(counts, reverse=True), c)
        for c in candidates
        if sum(2.0**-n for n in c) <= 1
    )
    assert max(lengths) <= max_bits and sum(2.0**-n for n in lengths) == 1
    assert np.dot(counts, lengths) == min_cost


def test_codes_are_canonical():
    bits, checkpoints = HuffmanCode(np.array([3, 0, 1, 3, 2], np.uint8)).encode(
        np.array([2, 4, 0, 3]), 2
    )
    assert (bits, checkpoints.tolist()) == (bytes([0b0_10_110_11, 0b1_0000000]), [0, 3])


def test_rejects_too_many_ids_for_length_limit():
    with pytest.raises(ValueError, match="cannot have codes"):
        limited_code_lengths(np.ones(9, int), 3)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=200),
    st.integers(1, 9),
    st.booleans(),
)
def test_blocks_decode_independently(ids, block_size, skewed):
    counts = 2 ** np.arange(40) if skewed else np.bincount(ids)
    code = HuffmanCode(limited_code_lengths(counts, 18))
    bits, checkpoints = code.encode(np.array(ids), block_size)
    assert code.decode(bits, checkpoints, block_size, len(ids)).tolist() == ids
    last_block = ids[block_size * (len(checkpoints) - 1) :]
    assert (
        code.decode(bits, checkpoints[-1:], block_size, len(last_block)).tolist()
        == last_block
    )


def test_round_trip_across_multiple_files_with_edge_case_rows(
    spark, tmp_path, encoder, as_if_large
):
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, *map(prose, range(30))]),
    ]
    docs = with_conflicting_columns(documents(spark, rows[::-1]), "ids", "start")
    path = str(tmp_path / "a store")
    with session_settings(spark, NO_COALESCE_CONFIG):
        write_token_store(
            docs,
            path,
            encoder,
            1,
            max_code_bits=12,
            block_tokens=16,
            segment_tokens=300,
        )
    files = list((tmp_path / "a store" / "data").iterdir())
    expected = list(build_token_store_rows(rows))
    assert len(files) > 1
    assert_same_rows(read_token_store(spark, path), expected)

    # Simulate a partial file left by a failed task attempt.
    (files[0].parent / "00000000-lost.huff").write_bytes(files[0].read_bytes()[:-9])
    assert_same_rows(read_token_store(spark, path, (20, 25)), expected[23:29])


def test_read_fails_on_corruption_and_write_never_overwrites(spark, tmp_path, encoder):
    docs = documents(spark, [prose(1)])
    path = str(tmp_path / "store")
    write_token_store(docs, path, encoder, 1)
    with pytest.raises(FileExistsError):
        write_token_store(docs, path, encoder, 1)
    [file] = (tmp_path / "store" / "data").iterdir()
    content = file.read_bytes()
    file.write_bytes(content[:-1] + bytes([content[-1] ^ 0x80]))
    with pytest.raises(Exception, match="is damaged"):
        read_token_store(spark, path).collect()


def test_empty_table(spark, tmp_path, encoder):
    write_token_store(documents(spark, []), str(tmp_path / "store"), encoder, 1)
    assert read_token_store(spark, str(tmp_path / "store")).collect() == []


def test_query_matches_reference_tokenizer(spark, sample_dir):
    rows = build_token_store_rows(
        run_corpus_sql(sample_dir, "select doc_id, text from documents order by doc_id")
    )
    expected = [(*row[:3], zlib.crc32(row[3])) for row in rows]
    assert_same_rows(queries.stored_token_digests(spark, sample_dir), expected)
