"""Pet feed ingestion: JSON documents of the form `{"pets": [{...}, ...]}`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_text import (
    to_json_or_null,
    parse_json_or_null,
    protect_numbers,
    restore_numbers,
    variant_string,
)
from millrace.functions.text import normalize_text, integer_or_null
from millrace.operators.projection import with_columns_evaluated_once
from millrace.operators.ranking import top_n_per_group
from millrace.scratch import materialize
from millrace.session import run_concurrently
from millrace.sinks.transaction import Transaction
from millrace.sizing import repartition_for_parsing
from millrace.tables import PETS, build_file_quarantine_table

PETS_QUARANTINE = build_file_quarantine_table("pets")

# favFoods is a variant to preserve any JSON structure and distinguish JSON null from a missing key.
DOCUMENT_SCHEMA = (
    "struct<pets: array<struct<"
    "name: string, species: string, favFoods: variant, birthYear: string, photo: string>>>"
)


def check_pet_files(files: DataFrame) -> DataFrame:
    """Parse each file into `pets`, with numbers protected, and add a rejection `reason` if invalid."""

    def has_invalid_birth_year(pet: Column) -> Column:
        return pet["birthYear"].isNotNull() & integer_or_null(pet["birthYear"]).isNull()

    document = parse_json_or_null(protect_numbers(F.col("body")), DOCUMENT_SCHEMA)
    parsed_df = with_columns_evaluated_once(
        repartition_for_parsing(files), pets=document["pets"]
    )
    rejection_reason = (
        F.when(F.isnull("body") | (F.col("body") == ""), "empty")
        .when(~F.is_valid_utf8("body"), "not_utf8")
        .when(F.isnull("pets") | F.exists("pets", F.isnull), "not_a_list_of_pets")
        .when(F.exists("pets", has_invalid_birth_year), "bad_birth_year")
    )
    return parsed_df.withColumn("reason", rejection_reason)


def explode_pets(checked_df: DataFrame) -> DataFrame:
    """Return one row per pet in the valid files, with its source file and position."""
    return _pets_and_rejects(checked_df).filter(F.isnull("reason")).select(PETS.columns)


def load_pets(target: Transaction, files: DataFrame) -> None:
    """Append pets from valid files. Each file is either loaded or quarantined in full."""
    parsed_df = materialize(_pets_and_rejects(check_pet_files(files)))
    run_concurrently(
        target.spark,
        lambda: target.append(PETS, parsed_df.filter(F.isnull("reason"))),
        lambda: target.upsert(PETS_QUARANTINE, parsed_df.filter(F.isnotnull("reason"))),
    )


def _pets_and_rejects(checked_df: DataFrame) -> DataFrame:
    """Return a row per pet in valid files and a row with the body of each invalid file, parsing once."""
    is_valid, pet = F.isnull("reason"), F.col("pet")
    file_cols = ["file_id", "fetched_at", "reason", "body"]
    return (
        checked_df.withColumn("body", F.when(~is_valid, F.col("body")))
        .select(
            *file_cols,
            F.posexplode_outer(F.when(is_valid, F.col("pets"))).alias(
                "position", "pet"
            ),
        )
        .filter(~is_valid | pet.isNotNull())
        .select(
            *file_cols,
            (F.col("position") + 1).alias("pet_no"),
            restore_numbers(pet["name"]).alias("name"),
            restore_numbers(pet["species"]).alias("species"),
            restore_numbers(to_json_or_null(pet["favFoods"])).alias("favfoods"),
            pet["birthYear"].cast("int").alias("birthyear"),
            restore_numbers(pet["photo"]).alias("photo"),
        )
    )


def favourite_foods(pets_df: DataFrame, n: int = 3) -> DataFrame:
    """Return the top `n` foods per species by pet count, ignoring case and surrounding whitespace."""
    normalized_foods = F.transform(
        parse_json_or_null(F.col("favfoods"), "array<variant>"),
        lambda food: normalize_text(variant_string(food)),
    )
    pet_counts_df = (
        pets_df.select(
            normalize_text(F.col("species")).alias("species"),
            F.explode(F.array_distinct(normalized_foods)).alias("food"),
        )
        .filter(F.col("food") != "")
        .groupBy("species", "food")
        .agg(F.count("*").alias("pets"))
    )
    ranked_df = top_n_per_group(pet_counts_df, ["species"], [F.desc("pets"), "food"], n)
    return ranked_df.select("species", "place", "food", "pets")
