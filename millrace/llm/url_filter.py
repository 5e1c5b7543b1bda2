"""Allow or block URLs using explicit rules, falling back to host reputation.

Reputation is a beta posterior over the fraction of good pages. The priors are hierarchical: a host's
prior mean is its registered domain's posterior mean, a domain's is its suffix's, and a suffix's is the
global mean. Prior strength is estimated per level from the variance between siblings. As a result, one
bad page does not block a host, while an unseen host under a bad domain inherits its low reputation.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.scratch import materialize

ALLOW, BLOCK = "allow", "block"
LEVELS = ("suffix", "domain", "hostname")

# The most common multi-label public suffixes. Every top-level domain also counts as a suffix.
COMMON_SUFFIXES = (
    "ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr "
    "edu.au gov.au gov.uk ne.jp net.au or.jp org.au org.uk"
).split()

# Bounds on prior strength (a pseudo-count of pages), and the default when it cannot be estimated.
MIN_STRENGTH = 2.0
DEFAULT_STRENGTH = 10.0
MAX_STRENGTH = 1_000.0


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths starting with `path`."""

    verdict: str
    host: str
    path: str = ""


class Reputations(NamedTuple):
    """A fitted model: the global good-page rate, plus prior strength and label counts for each level."""

    overall: float
    strengths: dict[str, float]
    counts: dict[str, DataFrame]
    suffixes: Collection[str]


def fit_reputations(
    labelled_pages: DataFrame, suffixes: Collection[str] = COMMON_SUFFIXES
) -> Reputations:
    """Fit the priors on labelled pages with a `url` column and a boolean `is_good` column.

    Rows with no host or a null label are ignored. Duplicate rows are each counted.
    """
    hosts = (
        labelled_pages.filter(F.isnotnull("is_good"))
        .groupBy(url_host(F.col("url")).alias("host"))
        .agg(F.count("*").alias("pages"), F.count_if("is_good").alias("good"))
    )
    hosts = materialize(_with_host_levels(hosts, suffixes).filter("hostname != ''"))
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in ("pages", "good")]
    num_pages, num_good = hosts.agg(*sum_exprs).first()
    model = Reputations((num_good + 1) / (num_pages + 2), {}, {}, suffixes)
    for depth, level in enumerate(LEVELS):
        counts = materialize(hosts.groupBy(*LEVELS[: depth + 1]).agg(*sum_exprs))
        model.strengths[level] = _estimate_prior_strength(
            _with_posterior(counts, model, LEVELS[:depth])
        )
        model.counts[level] = counts
    return model


def classify_urls(
    pages: DataFrame,
    reputations: Reputations,
    rules: Sequence[UrlRule] = (),
    min_good_share: float = 0.5,
    confidence: float = 0.95,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, and the host's `reputation` and `reputation_bound`.

    The longest matching rule applies, and block rules win ties. If no rule matches, a `url` is blocked
    when the upper posterior bound on its host's good-page rate, at the one-sided `confidence`, is below
    `min_good_share`. A host, domain or suffix with no labels gets its parent's mean and the prior's
    uncertainty.

    A null URL, or one without `://`, gets an empty host and path and the global reputation. With no
    labelled data, only rules can block. Duplicate rows and other columns are preserved, and empty input
    produces empty output.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    pages_with_host = pages.select(
        F.struct("*").alias("page"), url_host(F.col("url")).alias("host")
    )
    hosts = _with_host_levels(
        pages_with_host.select("host").distinct(), reputations.suffixes
    )
    host_scores = _with_posterior(hosts, reputations, LEVELS).select(
        "host",
        F.col("mean").alias("reputation"),
        _upper_bound(F.col("mean"), F.col("weight"), confidence).alias(
            "reputation_bound"
        ),
    )
    fallback_verdict = F.when(
        F.col("reputation_bound") < min_good_share, BLOCK
    ).otherwise(ALLOW)
    classified = (
        lookup_join(pages_with_host, host_scores, ["host"])
        .withColumn("path", url_path(F.col("page.url")))
        .withColumn("fit", _longest_matching_rule(F.col("host"), F.col("path"), rules))
        .withColumns(
            {
                "rule": F.col("fit.rule"),
                "verdict": F.coalesce("fit.verdict", fallback_verdict),
            }
        )
    )
    added_cols = ["host", "path", "rule", "verdict", "reputation", "reputation_bound"]
    input_cols = [
        F.col("page")[name].alias(name)
        for name in pages.columns
        if name.lower() not in added_cols
    ]
    return classified.select(*input_cols, *added_cols)


def url_host(url: Column) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?` or `#`), lowercasing only ASCII letters."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_host_levels(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    """Add `hostname` (without userinfo, port or trailing dot), its registered `domain` and its `suffix`.

    An IP address is treated as its own domain, and all IP addresses share one suffix.
    """
    hostname = F.col("hostname")
    labels = F.split("hostname", r"\.")

    def last_labels(count: Column | int) -> Column:
        count = F.least(F.lit(count), F.size(labels))
        return F.array_join(F.slice(labels, -count, count), ".")

    depths = {suffix.count(".") + 1 for suffix in suffixes}
    matches = [
        F.when(last_labels(depth).isin(*suffixes), depth)
        for depth in sorted(depths, reverse=True)
    ]
    suffix_depth = F.coalesce(*matches, F.lit(1))
    is_ip_address = hostname.rlike(r"^([0-9.]+|\[.*\])$")
    return hosts.withColumn(
        "hostname", F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", "")
    ).withColumns(
        {
            "domain": F.when(is_ip_address, hostname).otherwise(
                last_labels(suffix_depth + 1)
            ),
            "suffix": F.when(is_ip_address, "in-addr.arpa").otherwise(
                last_labels(suffix_depth)
            ),
        }
    )


def _with_posterior(
    df: DataFrame, reputations: Reputations, levels: Sequence[str]
) -> DataFrame:
    """Add the posterior `mean` and `weight` (effective page count) for the last of `levels`."""
    df = df.withColumn("mean", F.lit(reputations.overall))
    for level in levels:
        strength = reputations.strengths[level]
        counts = reputations.counts[level].selectExpr(
            level, "pages as seen", "good as seen_good"
        )
        weight = F.zeroifnull("seen") + strength
        mean = (F.zeroifnull("seen_good") + strength * F.col("mean")) / weight
        df = lookup_join(df, counts, [level], "left").withColumns(
            {"mean": mean, "weight": weight}
        )
        df = df.drop("seen", "seen_good")
    return df


def _estimate_prior_strength(counts: DataFrame) -> float:
    """Estimate the beta prior's a + b by the method of moments from per-group counts and prior `mean`.

    The good-page rate over n pages has variance m (1 - m) (1 + (n - 1) c) / n, where c = 1 / (a + b + 1).
    A group's weight saturates as its page count grows, so one large group cannot dominate the estimate.
    """
    pages, mean = F.col("pages"), F.col("mean")
    weight = pages / (pages + DEFAULT_STRENGTH)
    variance = mean * (1 - mean)
    excess_var, scale = counts.agg(
        F.sum(weight * ((F.col("good") / pages - mean) ** 2 - variance / pages)),
        F.sum(weight * variance * (1 - 1 / pages)),
    ).first()
    if not scale:
        return DEFAULT_STRENGTH
    return (
        min(max(scale / excess_var - 1, MIN_STRENGTH), MAX_STRENGTH)
        if excess_var > 0
        else MAX_STRENGTH
    )


def _upper_bound(mean: Column, weight: Column, confidence: float) -> Column:
    """Return the beta posterior's upper quantile, using Paulson's (1942) cube-root odds approximation."""
    z = NormalDist().inv_cdf(confidence)
    good_var = 1 / (9 * weight * mean)
    bad_var = F.try_divide(F.lit(1), 9 * weight * (1 - mean))
    denom = (1 - bad_var) ** 2 - z * z * bad_var
    root = (
        (1 - good_var) * (1 - bad_var)
        + z * F.sqrt((1 - good_var) ** 2 * bad_var + denom * good_var)
    ) / denom
    scaled = mean * F.greatest(root, F.lit(0.0)) ** 3
    # With almost no bad pages, observed or in the prior, fall back to the trivial bound of 1.
    return F.when((bad_var < 1) & (denom > 0), scaled / (scaled + 1 - mean)).otherwise(
        1.0
    )
