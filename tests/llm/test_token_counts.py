import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.token_counts import count_document_tokens, token_totals
from tests.helpers import assert_same_rows

SEPARATOR = 256

FILES = {
    "random.bin": np.random.default_rng(1)
    .choice([SEPARATOR, 1, 0, 257, 65_535], 400)
    .tolist(),
    "one long document.bin": [7] * 100 + [SEPARATOR],
    "nested/ends_on_block_borders.bin": ([7] * 7 + [SEPARATOR]) * 3,
    "only_separators.bin": [SEPARATOR] * 20,
    "cut_off.bin": [7, SEPARATOR] + [7] * 30,
    # A read misaligned by one byte would decode these ids as separators.
    "no_separator.bin": [1] * 16,
    "empty.bin": [],
}


def scan_documents_sequentially(name, ids):
    ends = [
        i + 1 for i, token in enumerate(ids) if token == SEPARATOR or i == len(ids) - 1
    ]
    return [
        (
            name.rpartition("/")[2],
            doc_no,
            start,
            stop - start,
            ids[stop - 1] == SEPARATOR,
        )
        for doc_no, (start, stop) in enumerate(zip([0, *ends], ends))
    ]


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 8), (">u4", 3), ("<u2", 10_000)]
)
def test_blockwise_counts_match_sequential_scan(
    spark, tmp_path, as_if_large, id_type, block_tokens
):
    (tmp_path / "nested").mkdir()
    for name, ids in FILES.items():
        np.array(ids, id_type).tofile(tmp_path / name)
    counts_df = count_document_tokens(
        spark, str(tmp_path), SEPARATOR, id_type, block_tokens
    )
    expected = [
        row
        for name, ids in FILES.items()
        for row in scan_documents_sequentially(name, ids)
    ]
    assert_same_rows(
        counts_df.withColumn("file", F.substring_index("file", "/", -1)), expected
    )


def test_token_totals_for_single_file(spark, tmp_path):
    np.array(FILES["cut_off.bin"], "<u2").tofile(tmp_path / "tokens.bin")
    counts_df = count_document_tokens(spark, str(tmp_path / "tokens.bin"), SEPARATOR)
    assert_same_rows(token_totals(counts_df).drop("file"), [(2, 32, 30)])


def test_truncated_token_id_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "ragged.bin").write_bytes(b"abc")
    with pytest.raises(Exception, match="ragged.bin does not hold whole ids"):
        count_document_tokens(spark, str(tmp_path), SEPARATOR)


def test_empty_directory(spark, tmp_path):
    assert count_document_tokens(spark, str(tmp_path), SEPARATOR).collect() == []
