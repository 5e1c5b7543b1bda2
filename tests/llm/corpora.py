"""Small test corpora. All text here is synthetic."""

import random

import duckdb
from hypothesis import strategies as st

from tests.helpers import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One  TWO\tone two\n\none two",
    "1234 !!! 5678",
    "no break wide　ideographic\x1cseparator\x85next",
    "ÉCOLE école İstanbul ΣΊΣΥΦΟΣ é ß",
    "日本語のテキスト 🙂🙂 text\x00with a zero",
    "it's  they're\n\n\n   indented  \n 'quoted' <|endoftext|> a.b,c",
    "x" * 20_000,
    " ".join(f"word{number % 9_973}" for number in range(60_000)),
]

# Fragments that exercise split pattern boundaries: whitespace, apostrophes, digits and marks.
_EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003\u3000'.,!<=-07aAeéΣ語🙂\u0301\u0338"
]
_EDGE_CASE_FRAGMENTS += ["  ", "'s", "'ll", "the", "ing"]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=25
).map("".join)


def documents(spark, texts):
    """Create a documents DataFrame from (doc_id, text) pairs, or from texts assigned IDs starting at 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(docs_df, *names):
    return docs_df.selectExpr("*", *[f"'mine' as `{name}`" for name in names])


def prose(seed, words=80, syllables="ta ne ri so mu ka le vi do pa en or"):
    """Generate sentences of synthetic words, a few of which occur frequently."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    word_list = [
        "".join(rng.choices(syllable_list, k=rng.choice([1, 2, 3, 3, 4])))
        for _ in range(words)
    ]
    sentences = [
        " ".join(word_list[start : start + 10]).capitalize() + "."
        for start in range(0, words, 10)
    ]
    return "".join(sentence + rng.choice(" \n") for sentence in sentences).strip()


def apply_random_edits(text, num_edits, seed):
    """Apply `num_edits` random word substitutions, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        new_word = f"edit{rng.randrange(10**9)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [new_word, words[index]], []]
        )
    return " ".join(words)


def run_corpus_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "labels", "pages", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).fetchall()
