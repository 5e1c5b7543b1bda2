import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries, queries_sql
from millrace.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    fit_reputations,
)
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import run_corpus_sql, with_conflicting_columns

OUTCOMES_SCHEMA = "url string, is_good boolean"
LONG_PATH = "/de/" + "x" * 100_000

# All hosts here are made up for the test.
URL_PARSE_CASES = [
    (None, "", "", None, ALLOW),
    ("example.net/en/", "", "", None, ALLOW),
    ("http://", "", "", None, ALLOW),
    (
        "HTTP://WWW.Example.NET/en/a?b=/c#d",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
    ("http://example.net?x=/en/", "example.net", "", None, ALLOW),
    ("http://internet/", "internet", "/", None, ALLOW),
    ("http://net/", "net", "/", "net/", BLOCK),
    ("http://É.org/fr/\nx://y.net/", "É.org", "/fr/\nx://y.net/", "org/fr/", ALLOW),
    (
        f"http://a.example.com{LONG_PATH}",
        "a.example.com",
        LONG_PATH,
        "example.com/de/",
        BLOCK,
    ),
    ("http://tie.test/a", "tie.test", "/a", "tie.test/", BLOCK),
]


def create_outcomes_df(spark, counts):
    """Create a DataFrame of labelled pages from per-host (good, bad) counts."""
    rows = [
        (f"http://{host}/", i < n_good)
        for host, (n_good, n_bad) in counts.items()
        for i in range(n_good + n_bad)
    ]
    return create_df(
        spark, OUTCOMES_SCHEMA, [*rows, (None, False), ("http://fine0.com/", None)]
    )


def test_rules_classify_edge_case_urls_without_reputation_data(spark):
    empty_model = fit_reputations(create_df(spark, OUTCOMES_SCHEMA, []))
    rules = [
        *queries.URL_RULES,
        UrlRule(ALLOW, "tie.test", "/"),
        UrlRule(BLOCK, "tie.test", "/"),
    ]
    pages = create_df(spark, "url string", [case[:1] for case in URL_PARSE_CASES * 2])
    classified_df = classify_urls(
        with_conflicting_columns(pages, "host", "page", "fit"), empty_model, rules
    )
    expected = [(url, "mine", "mine", *rest, 0.5) for url, *rest in URL_PARSE_CASES * 2]
    assert_same_rows(classified_df.drop("reputation_bound"), expected)
    assert classify_urls(pages.limit(0), empty_model).collect() == []


def test_host_reputation_shrinks_toward_domain_and_suffix_priors(spark):
    counts = {f"fine{n}.com": (28, 2) for n in range(8)} | {
        f"h{n}.spam.co.uk": (1, 19) for n in range(4)
    }
    counts |= {
        "unlucky.fine0.com": (0, 1),
        "rotten.fine1.com": (0, 60),
        "shop.co.uk": (50, 1),
    }
    model = fit_reputations(create_outcomes_df(spark, counts))
    expected = {
        "unlucky.fine0.com": ALLOW,
        "rotten.fine1.com": BLOCK,
        "me@rotten.fine1.com.:80": BLOCK,
        "new.spam.co.uk": BLOCK,
        "new.shop.co.uk": ALLOW,
        "unheard.of": ALLOW,
        "10.0.0.1": ALLOW,
    }
    classified_df = classify_urls(
        create_df(spark, "url string", [(f"http://{host}",) for host in expected]),
        model,
    )
    rows = {row.host: row for row in classified_df.collect()}
    assert {host: row.verdict for host, row in rows.items()} == expected

    mean = model.overall
    for level, name in zip(model.strengths, ["com", "fine0.com", "unlucky.fine0.com"]):
        n_good, n_bad = np.sum(
            [pair for host, pair in counts.items() if host.endswith(name)], axis=0
        )
        weight = n_good + n_bad + model.strengths[level]
        mean = (n_good + model.strengths[level] * mean) / weight
    samples = np.random.default_rng(1).beta(weight * mean, weight * (1 - mean), 100_000)
    assert rows["unlucky.fine0.com"].reputation == pytest.approx(mean)
    assert rows["unlucky.fine0.com"].reputation_bound == pytest.approx(
        np.quantile(samples, 0.95), abs=0.01
    )


def test_recovers_prior_strength_despite_skewed_host_counts(spark):
    rng = np.random.default_rng(2)
    good_counts = rng.binomial(40, rng.beta(0.7 * 12, 0.3 * 12, 500)).tolist()
    counts = {
        f"h{n}.site.org": (n_good, 40 - n_good) for n, n_good in enumerate(good_counts)
    }
    counts["hot.site.org"] = 7_000, 3_000
    assert fit_reputations(create_outcomes_df(spark, counts)).strengths[
        "hostname"
    ] == pytest.approx(12, rel=0.25)


def test_query_matches_sql(spark, sample_dir):
    classified_df = queries.url_verdicts(spark, sample_dir)
    rule_verdicts_df = classified_df.select(
        "page_id", "host", "path", "rule", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    assert_same_rows(
        rule_verdicts_df, run_corpus_sql(sample_dir, queries_sql.URL_RULE_VERDICTS)
    )
