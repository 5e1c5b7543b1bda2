"""Heuristic quality rules combined by weak supervision, using only native Spark expressions.

Each rule votes good, votes bad or abstains. A label model learns the vote weights from the whole
corpus, and documents are filtered on their probability of being good. A single failed rule
therefore does not drop a document that passes all the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import text_or_empty
from millrace.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from millrace.scratch import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


class Rule(NamedTuple):
    """A labeling rule defined by SQL predicates over `text_signals` columns. Abstains if neither is true."""

    name: str
    bad_if: str
    good_if: str


RULES = (
    Rule("length", "n_words < 10", "n_words >= 25"),
    Rule(
        "word_length",
        "word_chars not between 3 * n_words and 12 * n_words",
        "word_chars between 3.5 * n_words and 10 * n_words",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    Rule("letters", "n_letters < 0.75 * word_chars", "n_letters > 0.9 * word_chars"),
    Rule("capitals", "n_capitals > 0.5 * n_letters", "n_capitals < 0.2 * n_letters"),
    Rule(
        "letterless_words",
        "n_letterless_words > 0.2 * n_words",
        "n_letterless_words < 0.1 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines > 0.5 * n_lines", "n_dup_lines < 0.3 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 0.2 * n_words",
        "n_repeat_words < 0.1 * n_words",
    ),
    # By Heaps' law, the vocabulary size of prose grows as a power of its length.
    Rule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.7)",
        "n_distinct_words > pow(n_words, 0.8)",
    ),
)


class RuleEvaluation(NamedTuple):
    documents: DataFrame
    model: LabelModel


def evaluate_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> RuleEvaluation:
    """Apply the rules, fit a label model to their votes, and return the scored documents and the model.

    Each output row has its signals plus `votes`, `quality_probability`, `base_failed` and `kept`.

    A text with fewer than `MIN_WORDS` words, or with more than `MAX_REPEATED_PERCENT` of them in
    repeated n-grams, fails the base check and is never kept. The model is fitted to the remaining
    rows, which are kept if their posterior probability of being good is at least `min_probability`.

    Null or blank texts have no words and fail the base check. Long texts are not truncated. Every row
    is scored and counted, including duplicates and rows with a null `doc_id`. Empty input returns an
    empty DataFrame and the prior model. Other columns are ignored.
    """
    votes = [
        F.when(F.expr(r.bad_if), BAD).when(F.expr(r.good_if), GOOD).otherwise(ABSTAIN)
        for r in rules
    ]
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    signals_df = materialize(text_signals(docs))
    votes_df = signals_df.withColumns(
        {"votes": F.array(*votes), "base_failed": base_failed}
    )
    model = fit_label_model(votes_df.filter("not base_failed"), len(rules))
    scored_df = votes_df.withColumn(
        "quality_probability", model.probability(F.col("votes"))
    )
    should_keep = ~F.col("base_failed") & (
        F.col("quality_probability") >= min_probability
    )
    return RuleEvaluation(scored_df.withColumn("kept", should_keep), model)


def text_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the per-row text statistics used by the quality rules.

    Words are delimited by ASCII whitespace. Blank lines are ignored, and a line is a duplicate if it
    equals an earlier one. `n_repeat_words` is the number of words covered by any occurrence of an
    n-gram of `REPEAT_WINDOW` words that appears more than once in the text.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized_df = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(f"{_WORD_CHARACTER}+"), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)
            ),
        }
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    word_chars = F.length(F.concat_ws("", words))
    counts = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_covered_words(F.col("repeat_starts")),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_letters": word_chars - count_matches(r"[^\s\p{L}\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_letterless_words": count_matches(r"(?:^|\s)[^\s\p{L}]++(?!\S)"),
    }
    return (
        tokenized_df.withColumn("windows", _sorted_windows(words))
        .withColumn("repeat_starts", _repeat_starts(F.col("windows")))
        .select(
            "doc_id",
            *[count.cast("bigint").alias(name) for name, count in counts.items()],
        )
    )


def _sorted_windows(words: Column) -> Column:
    """Return each sliding window's phrase and start index, sorted by phrase, or null if none can repeat.

    If all hashes are distinct then so are the phrases, which lets most texts skip the sort.
    """
    starts = F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        ),
    )
    has_duplicate_hashes = (
        F.size(F.array_distinct(hashes)) <= F.size(words) - REPEAT_WINDOW
    )
    return F.when(F.size(words) <= REPEAT_WINDOW, None).when(
        has_duplicate_hashes, F.sort_array(ngrams)
    )


def _repeat_starts(windows: Column) -> Column:
    def is_repeated(window: Column, index: Column) -> Column:
        prev_window = F.get(windows, index - 1)
        next_window = F.get(windows, index + 1)
        return (window["phrase"] == prev_window["phrase"]) | (
            window["phrase"] == next_window["phrase"]
        )

    return F.sort_array(F.filter(windows, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by at least one window. `starts` must be in ascending order."""
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return F.zeroifnull(F.aggregate(increments, F.lit(0), lambda acc, x: acc + x))
