import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.llm import queries, queries_sql
from millrace.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from millrace.llm.quality_rules import evaluate_quality_rules, text_signals
from tests.helpers import assert_same_rows, create_df, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    prose,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def compute_base_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0d]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(1)
    repetitive = [
        "".join(rng.choices(["a ", "b ", "a\n", "#b\r\n", "\n"], k=size))
        for size in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive,
        "a a a a a",
        "a a a a a a",
        "ab c d e f a bc d e f",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "words", "lines", "n_words"
    )
    expected = [
        (doc_id, *compute_base_counts(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(text_signals(docs).select(BASE_COLUMNS), expected)


def test_signals_plan_has_no_python_udf_or_shuffle(spark):
    assert not re.search(
        "Python|Arrow|Exchange",
        get_physical_plan(text_signals(documents(spark, ["a"]))),
    )


def test_label_model_recovers_rule_accuracies(spark):
    rng = random.Random(2)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def sample_vote(label, accuracy):
        return (
            ABSTAIN
            if rng.random() < 0.3
            else label if rng.random() < accuracy else -label
        )

    labels = rng.choices([GOOD, BAD], [0.7, 0.3], k=20_000)
    rows = [
        (label, [sample_vote(label, accuracy) for accuracy in accuracies])
        for label in labels
    ]
    votes_df = create_df(spark, "label int, votes array<int>", rows)
    model = fit_label_model(votes_df, len(accuracies))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.shares[GOOD] == pytest.approx(0.7, abs=0.02)
    for votes, probability in votes_df.select(
        "votes", model.probability(F.col("votes"))
    ).take(50):
        assert probability == pytest.approx(model.posterior(votes)[GOOD])


def test_tolerates_one_bad_vote_but_rejects_low_quality_text_and_base_failures(spark):
    single_violation = prose(0, 200) + " " + "#" * 25
    low_quality = [
        " | ".join(prose(1).split()),
        "$$$ ".join(prose(2).split()),
        "!! ".join(prose(3).upper().split()),
    ]
    base_failures = [
        None,
        "",
        "nine words are not quite enough to be kept",
        prose(4, 20) * 3,
    ]
    texts = [
        single_violation,
        *low_quality,
        *base_failures,
        *[prose(seed) for seed in range(10, 40)],
    ]
    texts += [(None, prose(5)), (0, single_violation)]
    docs = with_conflicting_columns(documents(spark, texts), "votes", "kept")
    results = evaluate_quality_rules(docs).documents.collect()
    assert len(results) == len(texts)
    assert sorted(row.doc_id for row in results if not row.kept) == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]
    assert sorted(row.doc_id for row in results if row.base_failed) == [4, 5, 6, 7]
    assert all(BAD in row.votes for row in results if row.doc_id == 0)


def test_empty_table(spark):
    evaluated_df, model = evaluate_quality_rules(documents(spark, []))
    assert evaluated_df.collect() == [] and min(model.accuracies()) > 0.5


def test_query_matches_sql_and_agrees_with_labels(spark, sample_dir):
    rows = queries.rule_based_quality(spark, sample_dir).collect()
    assert_same_rows(
        [row[:7] for row in rows],
        run_corpus_sql(sample_dir, queries_sql.BASE_QUALITY_COUNTS),
    )
    labels = dict(run_corpus_sql(sample_dir, "select doc_id, quality from labels"))
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(is_correct) / len(is_correct) > 0.97
