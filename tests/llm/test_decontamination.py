from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.decontamination import (
    Benchmark,
    contamination_report,
    drop_contaminated,
)
from millrace.llm.edit_matching import ItemIndex, find_closest_substring
from tests.helpers import assert_same_rows, create_df, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    prose,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "Which of these ten invented words comes last of all?"
LONG_ITEM = prose(1, 100)


def find_closest_match_dp(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


@given(st.text("abc", max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_dynamic_programming(pattern, text):
    assert find_closest_substring(pattern, text) == find_closest_match_dp(pattern, text)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.text("abc", min_size=3, max_size=16), max_size=4),
    st.lists(st.text("abc", max_size=40), min_size=1, max_size=4),
    st.sampled_from([Fraction(0), Fraction(1, 5), Fraction(2, 5)]),
)
def test_index_search_matches_brute_force(items, texts, rate):
    def as_words(strings):
        return pa.array([" ".join(letters) for letters in strings], pa.string())

    results = ItemIndex(range(len(items)), as_words(items), rate, 3).search(
        as_words(texts)
    )
    for text, matches in zip(texts, results):
        closest = [
            (item_id, len(item), *find_closest_match_dp(item, text))
            for item_id, item in enumerate(items)
        ]
        expected = [
            (item_id, edits, size, end)
            for item_id, size, edits, end in closest
            if edits <= rate * size
        ]
        assert sorted(matches) == expected


def test_report_and_filter_across_multiple_item_blocks(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, LONG_ITEM),
        (None, "an item without any id"),
    ]
    items += [(4, None), (5, "one")]
    benchmark = Benchmark(
        with_conflicting_columns(
            create_df(spark, ITEMS_SCHEMA, items), "size", "block"
        ),
        block_bytes=400,
    )
    contaminated = {
        100: (
            f"{prose(2)}\n{QUESTION.upper().replace(' ', ',  ')} {prose(3)}",
            [(1, 0, 10, 90)],
        ),
        101: ("which of those ten invented words comes last of", [(1, 2, 10, 9)]),
        102: (
            f"{EDGE_CASE_TEXTS[-1]} {LONG_ITEM} {QUESTION}",
            [(1, 0, 10, 60_110), (2, 0, 100, 60_100)],
        ),
        None: ("An item without an id.", [(None, 1, 5, 5)]),
    }
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "which of those six invented words comes first of all"),
    ]
    rows = [*clean, *[(doc_id, text) for doc_id, (text, _) in contaminated.items()]]
    docs = with_conflicting_columns(
        documents(spark, rows * 2), "matches", "contaminated"
    )

    report = {
        row.doc_id: row[1:] for row in contamination_report(docs, benchmark).collect()
    }
    expected = {doc_id: (False, []) for doc_id, _ in clean}
    assert report == expected | {
        doc_id: (True, matches) for doc_id, (_, matches) in contaminated.items()
    }
    assert_same_rows(
        drop_contaminated(docs, benchmark),
        [(*row, "mine", "mine") for row in clean * 2],
    )


@settings(deadline=None)
@given(st.integers(5, 30), st.integers(0, 55))
def test_any_excerpt_of_one_and_a_half_passages_matches_once(passage_words, start):
    index = ItemIndex([None], pa.array([LONG_ITEM]), Fraction(0), 5, passage_words)
    excerpt = " ".join(LONG_ITEM.split()[start : start + passage_words * 3 // 2])
    [[match]] = index.search(pa.array([excerpt]))
    assert match[:3] == (None, 0, passage_words)


def test_passage_matching_detects_partial_overlap_with_long_item(spark):
    items = create_df(spark, ITEMS_SCHEMA, [(1, QUESTION), (2, LONG_ITEM)])
    excerpt = LONG_ITEM.split()[30:50]
    excerpt[7] = "changed"
    docs = documents(
        spark,
        [
            f"{prose(2)} {' '.join(excerpt)} {prose(3)}",
            QUESTION,
            LONG_ITEM,
            prose(4),
            None,
        ],
    )
    report = contamination_report(docs, Benchmark(items, passage_words=20)).select(
        "doc_id", "matches"
    )
    expected_matches = {0: [(2, 1, 20, 100)], 1: [(1, 0, 10, 10)], 2: [(2, 0, 20, 20)]}
    assert dict(report.collect()) == expected_matches | {3: [], 4: []}
    assert_same_rows(
        drop_contaminated(docs, Benchmark(items)).select("doc_id"), [(0,), (3,), (4,)]
    )
    with pytest.raises(ValueError, match="passage_words"):
        Benchmark(items, passage_words=4)


def test_handles_empty_tables_and_filters_without_shuffle(spark):
    empty_benchmark = Benchmark(create_df(spark, ITEMS_SCHEMA, []))
    filtered_df = drop_contaminated(documents(spark, [QUESTION]), empty_benchmark)
    assert filtered_df.count() == 1 and "Exchange" not in get_physical_plan(filtered_df)
    assert contamination_report(documents(spark, []), empty_benchmark).collect() == []


def test_query_flags_all_exact_matches_and_few_other_documents(spark, sample_dir):
    exact_match_sql = "select distinct doc_id from documents d join benchmark b on contains(d.text, b.text)"
    exact_ids = {doc_id for (doc_id,) in run_corpus_sql(sample_dir, exact_match_sql)}
    report = queries.benchmark_contamination(spark, sample_dir)
    flagged_ids = {row.doc_id for row in report.collect() if row.contaminated}
    assert (
        exact_ids
        and exact_ids <= flagged_ids
        and len(flagged_ids) <= 1.5 * len(exact_ids)
    )
