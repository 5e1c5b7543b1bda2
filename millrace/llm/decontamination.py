"""Detect and remove documents that contain exact or approximate matches of benchmark test items.

The corpus is never shuffled. Items are indexed in size-bounded blocks, and each block's index is
broadcast and searched during a scan of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    filter_by_computed_columns,
    text_or_empty,
    with_arrow_columns,
)
from millrace.llm.edit_matching import ItemIndex
from millrace.operators.merge import union_all
from millrace.operators.ordered import offsets
from millrace.scratch import materialize

_MATCHES_SCHEMA = "matches array<struct<item_id: bigint, distance: int, item_words: int, end_word: int>>"


class Benchmark:
    """Benchmark test items (`item_id`, `text`) and the settings used to match them against documents.

    Words are lower-cased runs of letters and digits. A document matches an item if the word-level edit
    distance (insertions, deletions and substitutions) between the item and some span of the document
    is at most `error_rate` times the item's word count, rounded down. Items shorter than `min_words`,
    including null or blank ones, are too common to indicate contamination and never match. Items are
    deduplicated, and an item without an id is reported with a null id. Each block contains up to
    `block_bytes` of items, plus at most one more item. Larger benchmarks require one scan per block,
    which does not affect the result.

    If `passage_words` is set, longer items are split into passages of that length with 50% overlap,
    and a document matches the item if it matches any passage. This detects every exact quote of at
    least 1.5 passage lengths, regardless of where in the item it starts.
    """

    def __init__(
        self,
        items: DataFrame,
        error_rate: float = 0.2,
        min_words: int = 5,
        block_bytes: int = 8 * 2**20,
        passage_words: int | None = None,
    ):
        if not 0 <= error_rate < 1:
            raise ValueError("error_rate must be at least 0 and below 1")
        if passage_words is not None and passage_words < max(min_words, 1):
            raise ValueError("passage_words must be positive and at least min_words")
        distinct_items = items.select(
            F.col("item_id").cast("bigint"), text_or_empty().alias("text")
        ).distinct()
        with_sizes = distinct_items.selectExpr(
            "*", "xxhash64(text) as text_hash", "octet_length(text) + 1 as size"
        )
        with_offsets = offsets(
            materialize(with_sizes), ["item_id", "text_hash"], "size"
        )
        self._items = materialize(
            with_offsets.selectExpr(
                "item_id", "text", f"offset div {block_bytes} as block"
            )
        )
        rate = Fraction(error_rate).limit_denominator(10**6)
        self._index = partial(
            ItemIndex, error_rate=rate, min_words=min_words, passage_words=passage_words
        )

    def indexes(self) -> Iterator[ItemIndex]:
        """Yield one index per block. An empty benchmark yields a single empty index."""
        last_block = self._items.agg(F.zeroifnull(F.max("block"))).first()[0]
        for block in range(last_block + 1):
            items = self._items.filter(F.col("block") == block).toArrow()
            yield self._index(
                items["item_id"].to_pylist(), items["text"].combine_chunks()
            )


def contamination_report(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Return a `contaminated` flag and sorted `matches` (see `edit_matching.Match`) for each `doc_id`.

    Texts are searched without truncation, and null or empty texts are never contaminated. Rows with the
    same id are aggregated together, as are all rows with a null id. Empty input produces an empty
    report. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    matches = union_all(
        materialize(_with_matches(texts, index).drop("text"))
        for index in benchmark.indexes()
    )
    return (
        matches.select("doc_id", F.explode_outer("matches").alias("match"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("match")).alias("matches"))
        .selectExpr("doc_id", "size(matches) > 0 as contaminated", "matches")
    )


def drop_contaminated(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Drop rows whose text matches any item, leaving the rest unchanged. Rows are evaluated independently."""
    for block, index in enumerate(benchmark.indexes()):
        # Materialize between blocks so that a task never holds several block indexes in memory at once.
        docs = materialize(docs) if block else docs
        docs = filter_by_computed_columns(
            docs, partial(_with_matches, index=index), F.size("matches") == 0
        )
    return docs


def _with_matches(docs: DataFrame, index: ItemIndex) -> DataFrame:
    index_bc = docs.sparkSession.sparkContext.broadcast(index)
    return with_arrow_columns(
        docs,
        text_or_empty(),
        lambda texts: [index_bc.value.search(texts)],
        _MATCHES_SCHEMA,
    )
