"""Corpus operators exposed as `query(spark, data_dir)` functions over the full tables in `data_dir`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.byte_bpe import ByteBpe, encode_texts
from millrace.llm.decontamination import Benchmark, contamination_report
from millrace.llm.language_id import identify_languages, fit_language_profiles
from millrace.llm.minmax_hash import MinMaxHash
from millrace.llm.near_duplicates import near_duplicate_groups
from millrace.llm.quality_classifier import fit_quality_classifier, score_quality
from millrace.llm.quality_rules import evaluate_quality_rules
from millrace.llm.sharding import assign_shards
from millrace.llm.token_store import read_token_store, write_token_store
from millrace.llm.tokenization import LibraryEncoder, vocabulary_path
from millrace.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    fit_reputations,
    url_path,
)
from millrace.operators.joins import lookup_join
from millrace.scratch import new_scratch_dir
from millrace.sizing import repartition_for_parsing

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 1
MIN_GOOD_SCORE = 0.7
SHARDS = 8

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), MinMaxHash(shingle_words=2)
    )


def rule_based_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the weakly supervised quality filter."""
    return evaluate_quality_rules(read_documents(spark, data_dir)).documents.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the 75% training split."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new Huffman-coded token store and read back each document's offset, length and checksum."""
    path = new_scratch_dir(spark, "tokens").path
    encoder = LibraryEncoder(vocabulary_path(WORD_VOCABULARY))
    write_token_store(read_documents(spark, data_dir), path, encoder, END_OF_DOCUMENT)
    return read_token_store(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) as ids_crc32"
    )


def predicted_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a classifier fitted on the training split's labels."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    prediction = (F.col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", prediction
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using `URL_RULES`, falling back to host reputation.

    A page whose path ends in the id of a labelled document inherits that document's label: good if
    the document is high quality and not toxic.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", is_good.alias("is_good")
    )
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/([0-9]+)(?:/|\.html)?$", 1
    ).try_cast("bigint")
    labeled_pages = lookup_join(
        pages.withColumn("doc_id", doc_id).filter(F.isnotnull("doc_id")),
        labels,
        ["doc_id"],
    )
    return classify_urls(pages, fit_reputations(labeled_pages), URL_RULES).drop("url")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, co-locating identical texts."""
    return assign_shards(read_documents(spark, data_dir), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
        "n_tokens",
    )


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    vocabulary = ByteBpe.from_file(vocabulary_path(BYTE_VOCABULARY))
    return encode_texts(
        read_documents(spark, data_dir), vocabulary, round_trip=True
    ).selectExpr(
        "doc_id",
        "cast(size(token_ids) as bigint) as n_tokens",
        "sha2(concat_ws(',', cast(token_ids as array<string>)), 256) as ids_sha256",
        "sha2(decoded, 256) as decoded_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, match count, and closest item with its word edit distance."""
    benchmark = Benchmark(read_table(spark, data_dir, "benchmark"))
    closest_match = "array_min(transform(matches, m -> struct(m.distance as distance, m.item_id as item_id)))"
    return contamination_report(read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "cast(size(matches) as bigint) as n_items",
        f"{closest_match}.item_id as closest_item",
        f"{closest_match}.distance as edit_distance",
    )


def _is_held_out() -> Column:
    """Return a predicate for the deterministic 25% holdout split, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
