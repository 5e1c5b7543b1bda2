import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm import tokenization
from millrace.llm.tokenization import LibraryEncoder, vocabulary_path
from tests.llm.corpora import EDGE_CASE_TEXTS, EDGE_CASE_TEXT_STRATEGY, prose


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(request.param)))
    tokenizer.encode_special_tokens = True
    return LibraryEncoder(vocabulary_path(request.param)), tokenizer


def assert_encodings_match(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:], end_id=7)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in texts
    ]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_chunking_preserves_token_ids(both, texts):
    assert_encodings_match(*both, texts)


def test_edge_case_texts(both):
    assert_encodings_match(*both, [text or "" for text in EDGE_CASE_TEXTS])


def test_cache_eviction_preserves_token_ids(both, monkeypatch):
    monkeypatch.setattr(tokenization, "CACHE_BYTES", 1_000)
    for seed in range(6):
        assert_encodings_match(*both, [prose(seed % 3)])
