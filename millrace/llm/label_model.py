"""Estimate the accuracy of labelling rules from their agreement, without ground-truth labels.

Implements the model of Dawid and Skene (1979). Each document has a latent class, good or bad. Given
that class, each rule independently votes good, votes bad or abstains with its own probabilities.
Expectation-maximisation (EM) needs only the document count for each vote pattern, so the corpus is
aggregated once and the iterations run cheaply on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD, ABSTAIN, GOOD = VOTES = -1, 0, 1

# Limits the data collected to the driver to at most 3 ** MAX_RULES vote patterns.
MAX_RULES = 12

# Prior pseudo-counts for each rule's votes. They assume that a rule rarely rejects a good document, and
# that a bad document has only a few defects and so still passes most rules. The prior makes the two
# classes identifiable, and dominates when the corpus is too small to learn from.
_PRIOR_VOTES = {
    GOOD: {BAD: 0.2, ABSTAIN: 2.8, GOOD: 17.0},
    BAD: {BAD: 5.0, ABSTAIN: 2.0, GOOD: 13.0},
}
_PRIOR_DOCUMENTS = 20.0


@dataclass(frozen=True)
class LabelModel:
    """Class priors (`shares`) and vote probabilities for each class and rule (`behaviour`)."""

    shares: dict[int, float]
    behaviour: dict[int, list[dict[int, float]]]

    def accuracies(self) -> list[float]:
        """Return the estimated accuracy of each rule, excluding abstentions."""
        accuracies = []
        for given_good, given_bad in zip(self.behaviour[GOOD], self.behaviour[BAD]):
            p_correct = (
                self.shares[GOOD] * given_good[GOOD] + self.shares[BAD] * given_bad[BAD]
            )
            p_incorrect = (
                self.shares[GOOD] * given_good[BAD] + self.shares[BAD] * given_bad[GOOD]
            )
            accuracies.append(p_correct / (p_correct + p_incorrect))
        return accuracies

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        log_odds = F.lit(math.log(self.shares[GOOD] / self.shares[BAD]))
        for rule_idx, (given_good, given_bad) in enumerate(
            zip(self.behaviour[GOOD], self.behaviour[BAD])
        ):
            log_likelihood_ratios = F.lit(
                [math.log(given_good[vote] / given_bad[vote]) for vote in VOTES]
            )
            log_odds += F.get(log_likelihood_ratios, votes[rule_idx] - BAD)
        return 1 / (1 + F.exp(-log_odds))

    def posterior(self, pattern: Sequence[int]) -> dict[int, float]:
        """Return the posterior probability of each class for one vote pattern."""
        joint = {
            label: prior
            * math.prod(
                vote_probs[vote]
                for vote_probs, vote in zip(self.behaviour[label], pattern)
            )
            for label, prior in self.shares.items()
        }
        return _normalise_counts(joint)


def fit_label_model(
    votes_df: DataFrame,
    n_rules: int,
    tolerance: float = 1e-9,
    max_iterations: int = 500,
) -> LabelModel:
    """Fit the model to the `votes` column using EM. Empty input returns the prior."""
    if not 1 <= n_rules <= MAX_RULES:
        raise ValueError(f"a label model takes 1 to {MAX_RULES} rules")
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    model = _m_step([], n_rules)
    for _ in range(max_iterations):
        expected_counts = [
            (votes, label, count * probability)
            for votes, count in pattern_counts
            for label, probability in model.posterior(votes).items()
        ]
        previous_model, model = model, _m_step(expected_counts, n_rules)
        if math.dist(previous_model.accuracies(), model.accuracies()) <= tolerance:
            break
    return model


def _m_step(
    expected_counts: Sequence[tuple[Sequence[int], int, float]], n_rules: int
) -> LabelModel:
    """Estimate the model from the prior and the expected document count for each vote pattern and class."""
    class_counts = dict.fromkeys(_PRIOR_VOTES, _PRIOR_DOCUMENTS)
    vote_counts = {
        label: [dict(prior) for _ in range(n_rules)]
        for label, prior in _PRIOR_VOTES.items()
    }
    for votes, label, weight in expected_counts:
        class_counts[label] += weight
        for counts, vote in zip(vote_counts[label], votes):
            counts[vote] += weight
    vote_probs = {
        label: [_normalise_counts(counts) for counts in by_rule]
        for label, by_rule in vote_counts.items()
    }
    return LabelModel(_normalise_counts(class_counts), vote_probs)


def _normalise_counts(counts: dict[int, float]) -> dict[int, float]:
    total = sum(counts.values())
    return {key: count / total for key, count in counts.items()}
