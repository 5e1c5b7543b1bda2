import hashlib
import itertools

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.bpe_transducer import BpeTransducer
from millrace.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts
from millrace.llm.tokenization import vocabulary_path
from millrace.llm.utf8_stream import Utf8Stream
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    run_corpus_sql,
    documents,
    with_conflicting_columns,
)

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
BOUNDARY_BYTES = b"a\x80\x9f\xa0\xbf\xc2\xe0\xe2\xed\xf0\xf4\xff"


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_file(vocabulary_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library(vocabulary):
    return build_tiktoken_encoding(vocabulary.ranks)


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=400, deadline=None)
@given(
    text=EDGE_CASE_TEXT_STRATEGY
    | st.text(st.characters(exclude_categories=["Cs", "Cn"]))
)
def test_encoding_matches_tiktoken_and_round_trips(vocabulary, library, text):
    token_ids, offsets = vocabulary.encode(pa.array([text]))
    assert token_ids.tolist() == library.encode_ordinary(text)
    assert vocabulary.decode(token_ids, offsets) == [text]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.lists(st.text("ab", min_size=6, max_size=40), min_size=1, max_size=5),
    st.sampled_from([3, 1_000]),
)
def test_transducer_matches_tiktoken_with_unreachable_tokens_and_small_transition_table(
    tokens, pieces, max_transitions
):
    ranks = {
        token: rank
        for rank, token in enumerate([*SINGLE_BYTES, *map(str.encode, tokens)])
    }
    transducer = BpeTransducer(ranks, max_transitions)
    tiktoken_encoding = build_tiktoken_encoding(ranks)
    for piece in pieces:
        assert transducer.encode(piece.encode()) == tiktoken_encoding.encode_ordinary(
            piece
        )


def test_state_count_does_not_grow_with_word_length(vocabulary):
    transducer = BpeTransducer(vocabulary.ranks)
    transducer.encode(b"nationalisation" * 20)
    state_count = transducer.states_built
    transducer.encode(b"nationalisation" * 5_000)
    assert transducer.states_built == state_count < 60


@given(st.lists(st.lists(st.sampled_from(BOUNDARY_BYTES), max_size=4).map(bytes)))
def test_streaming_decode_matches_one_shot_decode(chunks):
    stream = Utf8Stream()
    text = "".join(map(stream.feed, chunks)) + stream.finish()
    assert text == b"".join(chunks).decode(errors="replace")


def test_decode_stream_emits_character_after_its_last_token(vocabulary):
    chunks = [[vocabulary.ranks[bytes([byte])]] for byte in "a🙂é".encode()]
    assert list(vocabulary.decode_stream(chunks)) == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "é",
        "",
    ]


def test_edge_case_rows_round_trip_in_spark(spark, vocabulary, library):
    rows = [*enumerate([*EDGE_CASE_TEXTS, "🙂é" * 5_000]), (3, "one"), (None, "one")]
    docs_df = with_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    expected = [
        (doc_id, text, library.encode_ordinary(text or ""), text or "")
        for doc_id, text in rows
    ]
    assert_same_rows(
        decode_ids(encode_texts(docs_df, vocabulary), vocabulary), expected
    )
    assert (
        encode_texts(documents(spark, []), vocabulary, round_trip=True).collect() == []
    )


def test_invalid_ids_decode_as_replacement_characters(spark, vocabulary):
    letter_id = vocabulary.ranks[b"a"]
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    rows = [(None,), ([],), ([letter_id, None, -1, 10**6],), ([lead_byte_id],)]
    decoded_df = decode_ids(
        create_df(spark, "token_ids array<int>", rows), vocabulary
    ).select("decoded")
    assert sorted(itertools.chain(*decoded_df.collect())) == [
        "",
        "",
        "a" + "�" * 3,
        "�",
    ]


def test_digest_query_matches_tiktoken(spark, sample_dir, library):
    def compute_digests(doc_id, text):
        token_ids = library.encode_ordinary(text)
        hash_inputs = ",".join(map(str, token_ids)), text
        return (
            doc_id,
            len(token_ids),
            *[hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs],
        )

    expected = itertools.starmap(
        compute_digests,
        run_corpus_sql(sample_dir, "select doc_id, text from documents"),
    )
    assert_same_rows(queries.byte_bpe_digests(spark, sample_dir), expected)
