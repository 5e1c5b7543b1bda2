"""Corpus preprocessing: language and quality filtering, near-deduplication, decontamination, tokenization.

Each stage consumes the output of the previous stage. The four filter stages preserve all input
columns, regardless of their names. Every stage accepts an empty DataFrame, and long texts are never
truncated.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.batches import text_or_empty
from millrace.llm.byte_bpe import ByteBpe, encode_texts
from millrace.llm.decontamination import Benchmark, drop_contaminated
from millrace.llm.language_id import filter_by_language, fit_language_profiles
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.quality_classifier import fit_quality_classifier, filter_by_quality
from millrace.llm.queries import BYTE_VOCABULARY, read_table
from millrace.llm.tokenization import vocabulary_path
from millrace.scratch import materialize, materialize_result
from millrace.session import build_session
from millrace.sizing import repartition_for_parsing

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the `lang` labels and drop documents that match no profile.

    Null texts and texts with no letters are dropped. Rows with a null `lang` are still classified, and
    duplicate rows are kept or dropped together. If no profile can be fitted, all rows are kept.
    """
    docs = repartition_for_parsing(docs)
    profiles = fit_language_profiles(docs)
    return filter_by_language(docs, profiles) if profiles.languages else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the `labels` table and drop documents predicted to be low quality.

    Null text is scored as an empty string. Rows without an ID or label are also scored, and duplicate
    rows are kept or dropped together. If either class has no labelled document, all rows are kept.
    """
    docs = repartition_for_parsing(docs)
    model = fit_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, model) if model.knows_both_classes else docs


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest `doc_id` in each cluster.

    Clustering uses five-word shingles and a similarity threshold of 0.8. Rows with no words or a null
    ID are kept. Rows that share an ID are kept or dropped together.
    """
    return drop_near_duplicates(repartition_for_parsing(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table, allowing edits to up to 20% of it.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        repartition_for_parsing(docs), Benchmark(read_table(spark, sf_dir, "benchmark"))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return `doc_id`, `token_ids`, `n_tokens` and a round-trip check.

    Null text is encoded as an empty string. Duplicate rows and rows with a null ID are all encoded.
    """
    vocabulary = ByteBpe.from_file(vocabulary_path(BYTE_VOCABULARY))
    return encode_texts(
        repartition_for_parsing(docs), vocabulary, round_trip=True
    ).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == text_or_empty()).alias("decodes_back"),
    )


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet on shared storage."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return last_stage(spark, docs, sf_dir)

    return materialize_result(run_stages)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "inputs", help="a folder with documents, labels and benchmark as <name>.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
