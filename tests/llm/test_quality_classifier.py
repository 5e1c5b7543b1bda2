import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import queries
from millrace.llm.quality_classifier import (
    SIZES,
    fit_quality_classifier,
    filter_by_quality,
    score_quality,
    text_statistics,
)
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    documents,
    prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed):
    return [" | ", "!! ", "### "][seed % 3].join(prose(seed, 30 + seed).split())


BAD = [generate_low_quality_text(seed) for seed in range(20)]
GOOD = [prose(seed, 30 + seed) for seed in range(40)]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id >= len(BAD))) for doc_id in range(len(BAD + GOOD))]
    ignored = [labels[0], (None, 1), (60, None), (61, 7), (999, 0)]
    docs = with_conflicting_columns(
        documents(spark, [*BAD, *GOOD, "no label", "odd label"]), "quality"
    )
    return fit_quality_classifier(
        docs.repartition(3), create_df(spark, LABELS_SCHEMA, labels + ignored), 0.3, 0.2
    )


def test_text_statistics_match_hand_computed_values():
    sizes, ratios = np.split(
        text_statistics(pa.array(["Go go go go 1!\nab.\n \nab."]))[0], [len(SIZES)]
    )
    assert np.expm1(sizes) == pytest.approx([7, 16 / 7, 7 / 3])
    char_ratios = np.array([1, 1, 2, 1]) / 16
    word_ratios = np.array([3, 0, 3, 3]) / 7
    assert np.sin(ratios) ** 2 == pytest.approx([*char_ratios, *word_ratios, 1 / 3])


def test_log_odds_match_reference_formula(model):
    class_features = [text_statistics(pa.array(texts)) for texts in (BAD, GOOD)]
    pooled_cov = (
        sum(
            np.cov(features.T, bias=True) * len(features) for features in class_features
        )
        / 60
    )
    test_features = text_statistics(
        pa.array([prose(99), generate_low_quality_text(99), "", "x y z"])
    )

    def log_joint(features):
        blended_cov = 0.7 * np.cov(features.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.8 * blended_cov + np.diag(0.2 * np.diag(pooled_cov) + 1e-4)
        centred = test_features - features.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        return (
            np.log(len(features) + 1)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )

    log_odds = model.good.log_density(test_features) - model.bad.log_density(
        test_features
    )
    assert log_odds == pytest.approx(
        log_joint(class_features[1]) - log_joint(class_features[0]), rel=1e-6
    )


def test_edge_case_texts_get_valid_probabilities(spark, model):
    scored_df = score_quality(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "score"), model
    )
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] == scores[2]


def test_filter_keeps_good_rows_unchanged(spark, model):
    rows = [
        (1, prose(70, 50)),
        (1, prose(70, 50)),
        (None, prose(71, 50)),
        (2, generate_low_quality_text(22)),
        (3, generate_low_quality_text(23)),
    ]
    filtered_df = filter_by_quality(
        with_conflicting_columns(documents(spark, rows), "score"), model
    )
    assert_same_rows(filtered_df, [(*row, "mine") for row in rows[:3]])


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0), (1, 1)], 0.5)]
)
def test_score_equals_prior_when_training_data_is_insufficient(spark, labels, score):
    docs = documents(spark, ["the same text", "the same text"])
    model = fit_quality_classifier(docs, create_df(spark, LABELS_SCHEMA, labels))
    assert score_quality(docs, model).first().score == pytest.approx(score)


def test_empty_table(spark, model):
    assert score_quality(documents(spark, []), model).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(run_corpus_sql(sample_dir, "select doc_id, quality from labels"))
    held_out = queries.predicted_quality(spark, sample_dir).filter("held_out").collect()
    is_correct = [
        row.predicted == labels[row.doc_id] for row in held_out if row.doc_id in labels
    ]
    assert sum(is_correct) / len(is_correct) > 0.95
