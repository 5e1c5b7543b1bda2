"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a language or document. The out-of-place
distance sums, over the document's n-grams, the difference between their ranks in the two profiles.

N-grams have one to three characters and are extracted from lower-cased runs of letters and combining
marks, padded with a space. Each is packed into an integer that preserves lexicographic order, which
is used to break frequency ties.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    value_lengths,
    map_batches,
    slices_by_size,
    filter_by_computed_columns,
    text_or_empty,
    with_arrow_columns,
)
from millrace.llm.words import normalize_code_points
from millrace.operators.ranking import top_n_per_group

UNDETERMINED = "und"

# Limits the profiles collected and broadcast. A column with more distinct values is not a language label.
MAX_LANGUAGES = 2_000

_SPACE = ord(" ")
_CHARACTER_BITS = 21


class LanguageProfiles:
    """Ranked n-gram profiles for each language, indexed by n-gram."""

    def __init__(self, ranked_ngrams: Mapping[str, Sequence[int]], profile_size: int):
        self.languages = sorted(ranked_ngrams)
        self.profile_size = profile_size
        entries = [
            (ngram, language_idx, rank)
            for language_idx, language in enumerate(self.languages)
            for rank, ngram in enumerate(ranked_ngrams[language])
        ]
        self._ngrams, self._numbers, self._ranks = (
            np.array(sorted(entries), np.int64).reshape(-1, 3).T.copy()
        )

    def nearest(self, text: str, doc_profile_size: int) -> tuple[str, float]:
        """Return the closest language and its score, defined as 1 - distance / maximum possible distance."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_ngrams(text)
        ranked_ngrams = ngrams[
            np.lexsort((ngrams, -counts))[: min(doc_profile_size, self.profile_size)]
        ]
        starts = np.searchsorted(self._ngrams, ranked_ngrams, "left")
        match_counts = np.searchsorted(self._ngrams, ranked_ngrams, "right") - starts
        doc_ranks = np.repeat(np.arange(len(ranked_ngrams)), match_counts)
        entry_indices = (
            np.arange(len(doc_ranks))
            + (starts - (np.cumsum(match_counts) - match_counts))[doc_ranks]
        )
        # An n-gram missing from a language's profile incurs the maximum penalty, so it adds no similarity.
        similarities = self.profile_size - np.abs(
            self._ranks[entry_indices] - doc_ranks
        )
        scores = np.bincount(
            self._numbers[entry_indices], similarities, len(self.languages)
        )
        best_idx = int(scores.argmax())
        return self.languages[best_idx], float(scores[best_idx]) / (
            len(ranked_ngrams) * self.profile_size
        )


def fit_language_profiles(
    docs: DataFrame, profile_size: int = 1_000
) -> LanguageProfiles:
    """Build a profile of the most frequent n-grams for each `lang`, using the full `text` of every row.

    Rows with a null `lang` or no letters are ignored. Duplicate rows are counted each time.
    """
    labelled = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), text_or_empty()
    )
    counts = (
        map_batches(
            labelled,
            _count_ngrams_by_language,
            "lang string, ngram bigint, count bigint",
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    profiles = (
        top_n_per_group(counts, ["lang"], [F.desc("count"), "ngram"], profile_size)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("place", "ngram")))["ngram"])
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    return LanguageProfiles(dict(profiles), profile_size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, doc_profile_size: int = 300
) -> DataFrame:
    """Add `lang_pred` and a `score` ranging from 0 (no shared n-grams) to 1 (identical ranking).

    Compares the `doc_profile_size` most frequent n-grams of each text, without truncating the text.
    Ties between languages are broken alphabetically. Null texts and texts without letters get `und`
    with score 0, as does every text if `profiles` is empty. Each prediction depends only on the row's
    text, so duplicate rows and nulls in other columns pass through. Empty input produces empty output.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict_batch(texts: pa.Array) -> Sequence:
        return list(
            zip(
                *[
                    profiles_bc.value.nearest(text, doc_profile_size)
                    for text in texts.to_pylist()
                ]
            )
        )

    return with_arrow_columns(
        docs, text_or_empty(), predict_batch, "lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the rows identified as one of `languages` with a score of at least `min_score`, unchanged.

    `languages` defaults to all languages in `profiles`. Note that text in a language with no profile
    still scores about 0.4 against a language with the same alphabet.
    """
    allowed_languages = sorted(
        set(profiles.languages if languages is None else languages) - {UNDETERMINED}
    )
    condition = F.col("lang_pred").isin(allowed_languages) & (
        F.col("score") >= min_score
    )
    return filter_by_computed_columns(
        docs, lambda texts: identify_languages(texts, profiles), condition
    )


def _count_ngrams_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for languages, texts in (batch.columns for batch in batches):
        for span in slices_by_size(value_lengths(texts)):
            for language in languages[span].unique():
                language_texts = texts[span].filter(pc.equal(languages[span], language))
                ngrams, counts = _count_ngrams(" ".join(language_texts.to_pylist()))
                yield pa.repeat(language, len(ngrams)), ngrams, counts


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    characters = normalize_code_points(f" {text} ", "LM").astype(np.int64)
    in_word = characters != _SPACE
    unigrams = characters << 2 * _CHARACTER_BITS
    bigrams = unigrams[:-1] | characters[1:] << _CHARACTER_BITS
    trigrams = bigrams[:-1] | characters[2:]
    ngrams = [
        unigrams[in_word],
        bigrams[in_word[:-1] | in_word[1:]],
        trigrams[in_word[1:-1]],
    ]
    ngram_counts = pc.value_counts(pa.chunked_array(ngrams))
    return (
        ngram_counts.field("values").to_numpy(),
        ngram_counts.field("counts").to_numpy(),
    )
