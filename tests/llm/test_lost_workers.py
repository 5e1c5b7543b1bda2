"""Results do not change when a Python task crashes partway through its first attempt and is retried."""

import os
import uuid

import pytest
from pyspark import TaskContext

from millrace.llm import batches, language_id, queries, token_counts, token_store
from millrace.llm.tokenization import LibraryEncoder, vocabulary_path
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import documents, prose


@pytest.fixture
def lose_workers(monkeypatch, tmp_path_factory):
    """Yield a function that patches a module so each task's first attempt crashes after one output batch."""
    crash_marker_dir = tmp_path_factory.mktemp("deaths")

    def crashing_map_batches(df, compute, schema):
        def compute_then_crash(input_batches):
            for columns in compute(input_batches):
                yield columns
                if TaskContext.get().attemptNumber() == 0:
                    (crash_marker_dir / uuid.uuid4().hex).touch()
                    os._exit(1)

        return batches.map_batches(df, compute_then_crash, schema)

    yield lambda module: monkeypatch.setattr(
        module, "map_batches", crashing_map_batches
    )
    assert any(crash_marker_dir.iterdir())


def test_token_store_ignores_files_from_failed_attempts(spark, tmp_path, lose_workers):
    docs = documents(spark, map(prose, range(20)))
    encoder = LibraryEncoder(vocabulary_path(queries.WORD_VOCABULARY))

    def write_and_read(path):
        token_store.write_token_store(
            docs.coalesce(2), str(path), encoder, 1, segment_tokens=2_000
        )
        return collect_rows(token_store.read_token_store(spark, str(path)))

    expected = write_and_read(tmp_path / "undisturbed")
    store_dir = tmp_path / "disturbed"
    lose_workers(token_store)
    assert_same_rows(write_and_read(store_dir), expected)
    indexed_files = {
        row.file for row in spark.read.parquet(str(store_dir / "index")).collect()
    }
    assert indexed_files < {file.name for file in (store_dir / "data").iterdir()}


def test_retries_do_not_double_count_separators(spark, tmp_path, lose_workers):
    (tmp_path / "tokens.bin").write_bytes(bytes([5, 6, 0] * 40))
    lose_workers(token_counts)
    counts_df = token_counts.count_document_tokens(
        spark, str(tmp_path), 0, "u1", block_tokens=7
    )
    assert_same_rows(
        counts_df.select("doc_no", "start", "n_tokens"),
        [(n, 3 * n, 3) for n in range(40)],
    )


def test_retries_do_not_change_language_predictions(spark, lose_workers):
    docs = (
        documents(spark, map(prose, range(20)))
        .selectExpr("*", "string(doc_id % 2) as lang")
        .coalesce(2)
    )

    def fit_and_predict():
        return collect_rows(
            language_id.identify_languages(
                docs, language_id.fit_language_profiles(docs)
            )
        )

    expected = fit_and_predict()
    lose_workers(language_id)
    assert_same_rows(fit_and_predict(), expected)
