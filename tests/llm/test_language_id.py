from collections import Counter

import pytest
import regex

from millrace.llm import queries
from millrace.llm.language_id import (
    identify_languages,
    filter_by_language,
    fit_language_profiles,
)
from tests.helpers import assert_same_rows, create_df, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    prose,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {"aa": "ta ne ri so mu", "bb": "sch ung ei te ö", "cc": "да ни ко ра"}
EXAMPLES = [
    (lang, prose(seed, 60, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(4)
]


def rank_ngrams(texts, size):
    lowered = "".join(character.lower()[0] for character in " ".join(texts))
    padded = [f" {word} " for word in regex.findall(r"[\p{L}\p{M}]+", lowered)]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda g: (-counts[g], g))[:size]
        )
    }


def nearest(text, profiles, document_size, profile_size):
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0
    doc_ranks = rank_ngrams([text], document_size)
    distance, lang = min(
        (
            sum(
                abs(ranks[g] - rank) if g in ranks else profile_size
                for g, rank in doc_ranks.items()
            ),
            lang,
        )
        for lang, ranks in profiles.items()
    )
    return lang, 1 - distance / (len(doc_ranks) * profile_size)


@pytest.fixture(scope="module")
def profiles(spark):
    ignored = [(None, "zzz zzz zzz"), ("dd", None), ("ee", "123")]
    return fit_language_profiles(
        create_df(spark, LABELLED_SCHEMA, EXAMPLES + ignored), profile_size=60
    )


def test_predictions_match_out_of_place_distance(spark, profiles):
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            prose(9, n_words, syllables)
            for syllables in SYLLABLES.values()
            for n_words in (2, 50)
        ],
    ]
    ranks = {
        lang: rank_ngrams([text for label, text in EXAMPLES if label == lang], 60)
        for lang in SYLLABLES
    }
    expected = [
        (doc_id, *nearest(text, ranks, 40, 60)) for doc_id, text in enumerate(texts)
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, texts), "score"), profiles, 40
    )
    assert_same_rows(predictions_df.select("doc_id", "lang_pred", "score"), expected)
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_ties_are_broken_alphabetically(spark):
    identical_profiles = fit_language_profiles(
        create_df(spark, LABELLED_SCHEMA, [("zz", "same text"), ("mm", "same text")])
    )
    assert identify_languages(
        documents(spark, ["same text"]), identical_profiles
    ).first()[2:] == ("mm", 1.0)


def test_filter_rejects_unknown_and_excluded_languages_and_keeps_rows_unchanged(
    spark, profiles
):
    allowed = prose(7, 50, SYLLABLES["aa"])
    excluded = prose(7, 50, SYLLABLES["bb"])
    rows = [
        (1, allowed),
        (1, allowed),
        (None, allowed),
        (2, excluded),
        (3, "日本語のテキスト"),
        (4, None),
        (5, "42"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "score", "lang_pred", "document"
    )
    assert_same_rows(
        filter_by_language(docs, profiles, ["aa"]),
        [(*row, *["mine"] * 3) for row in rows[:3]],
    )


def test_empty_tables(spark, profiles):
    assert identify_languages(documents(spark, []), profiles).collect() == []
    empty_profiles = fit_language_profiles(create_df(spark, LABELLED_SCHEMA, []))
    assert identify_languages(documents(spark, ["text"]), empty_profiles).first()[
        2:
    ] == ("und", 0.0)


def test_filter_rejects_language_missing_from_training_data(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir)
    filtered_df = filter_by_language(
        docs, fit_language_profiles(docs.filter("lang != 'fr'"))
    )
    before, after = [
        Counter(row.lang for row in df.select("lang").collect())
        for df in (docs, filtered_df)
    ]
    assert after.pop("fr", 0) < 0.05 * before.pop("fr") and after == before


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(run_corpus_sql(sample_dir, "select doc_id, lang from documents"))
    held_out = (
        queries.predicted_languages(spark, sample_dir).filter("held_out").collect()
    )
    assert len(held_out) == pytest.approx(len(labels) / 4, rel=0.2)
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out) / len(held_out)
        > 0.98
    )
