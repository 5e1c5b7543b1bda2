"""Nutrition feed ingestion: XML documents normalized into daily values, foods and two child tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import (
    finite_number_or_null,
    integer_or_null,
    hyphens_to_underscores,
)
from millrace.operators.merge import union_all
from millrace.operators.ordered import offsets
from millrace.operators.projection import with_columns_evaluated_once
from millrace.operators.ranking import latest_per_key
from millrace.scratch import materialize
from millrace.session import run_concurrently
from millrace.sinks.transaction import Transaction
from millrace.sizing import repartition_for_parsing
from millrace.sources.nutrition_xml import (
    NUTRIENTS,
    limit_batch_size,
    parse_nutrition_document,
)
from millrace.tables import (
    DAILY_VALUES,
    FOOD_MICROS,
    FOOD_NUTRIENTS,
    FOODS,
    build_file_quarantine_table,
)

NUTRITION_QUARANTINE = build_file_quarantine_table("nutrition")
DAILY_VALUES_QUARANTINE = build_file_quarantine_table("daily_values")

LOAD_ORDER = ("fetched_at", "file_id")


def check_nutrition_files(files_df: DataFrame, include_foods: bool = True) -> DataFrame:
    """Parse and validate each file once for downstream loads, recording its first error in `problem`.

    The error is 'malformed', or the section that is missing, duplicated or non-numeric:
    'daily_values', 'food' or 'micros'. `body` is kept only for invalid files. Set `include_foods`
    to False to skip materializing foods; they are still validated.
    """
    limit_batch_size(files_df.sparkSession)
    parsed_df = with_columns_evaluated_once(
        repartition_for_parsing(files_df),
        document=parse_nutrition_document(F.col("body")),
    )
    foods = F.col("document.foods")
    daily_values = F.col("document.daily_values")
    has_missing_units = F.exists(daily_values, lambda entry: entry["units"].isNull())
    validation_error = (
        F.when(foods.isNull(), "malformed")
        .when(~_all_numeric(daily_values) | has_missing_units, "daily_values")
        .when((F.size(foods) == 0) | ~F.forall(foods, _has_label), "food")
        .when(~F.forall(foods, _has_micros), "micros")
    )
    checked = parsed_df.select(
        *LOAD_ORDER, "body", "document.*", validation_error.alias("problem")
    ).withColumns(
        {
            "food_count": F.array_size("foods"),
            "body": F.when(F.isnotnull("problem"), F.col("body")),
        }
    )
    return materialize(checked if include_foods else checked.drop("foods"))


def _all_numeric(tags: Column) -> Column:
    is_numeric = F.forall(
        tags, lambda entry: finite_number_or_null(entry["text"]).isNotNull()
    )
    return tags.isNotNull() & (F.size(tags) > 0) & is_numeric


def _has_label(food: Column) -> Column:
    calories = F.array(food["calories_total"], food["calories_fat"])
    amounts = F.array(*[food[name] for name in ("serving", *NUTRIENTS)])
    return (
        food["name"].isNotNull()
        & F.forall(calories, lambda text: integer_or_null(F.trim(text)).isNotNull())
        & F.forall(amounts, lambda text: finite_number_or_null(text).isNotNull())
    )


def _has_micros(food: Column) -> Column:
    return F.forall(F.array(food["vitamins"], food["minerals"]), _all_numeric)


def quarantine_nutrition_files(target: Transaction, checked: DataFrame) -> None:
    """Upsert invalid files, including their raw bodies, into the quarantine table."""
    invalid_df = checked.filter(F.isnotnull("problem"))
    target.upsert(
        NUTRITION_QUARANTINE, invalid_df.withColumnRenamed("problem", "reason")
    )


def _has_valid_daily_values() -> Column:
    """Match files whose daily values can be loaded. Micronutrient errors invalidate only the foods."""
    return F.isnull("problem") | (F.col("problem") == "micros")


def extract_daily_values(checked: DataFrame) -> DataFrame:
    """Return one row per daily value, regardless of tag, from files with loadable daily values."""
    return (
        checked.filter(_has_valid_daily_values())
        .select(*LOAD_ORDER, F.posexplode("daily_values").alias("position", "entry"))
        .select(
            *LOAD_ORDER,
            "position",
            hyphens_to_underscores(F.col("entry.tag")).alias("nutrient"),
            F.col("entry.text").cast("double").alias("value"),
            F.col("entry.units").alias("unit"),
        )
    )


def latest_daily_values(checked: DataFrame) -> DataFrame:
    """Return the latest value and unit for each nutrient."""
    return latest_per_key(
        extract_daily_values(checked), ["nutrient"], [*LOAD_ORDER, "position"]
    )


def load_daily_values(target: Transaction, checked: DataFrame) -> None:
    """Upsert daily values by nutrient. An older file never overwrites a newer one."""
    invalid_df = checked.filter(~_has_valid_daily_values()).withColumnRenamed(
        "problem", "reason"
    )
    run_concurrently(
        target.spark,
        lambda: target.upsert(
            DAILY_VALUES, latest_daily_values(checked), version=LOAD_ORDER
        ),
        lambda: target.upsert(DAILY_VALUES_QUARANTINE, invalid_df),
    )


def extract_foods_with_ids(checked: DataFrame, last_id: int = 0) -> DataFrame:
    """Return one typed row per food in the valid files, with gapless IDs starting after `last_id`.

    IDs are assigned by load order and then position in the file, so they do not depend on how the
    files are partitioned or batched across runs.
    """
    valid_df = checked.filter(F.isnull("problem")).select(
        *LOAD_ORDER, "food_count", "foods"
    )
    food = F.col("food")
    food_no = F.col("position") + 1
    return materialize(
        offsets(valid_df, LOAD_ORDER, "food_count")
        .select("file_id", "offset", F.posexplode("foods").alias("position", "food"))
        .select(
            (F.col("offset") + food_no + last_id).alias("id"),
            "file_id",
            food_no.alias("food_no"),
            *_label_columns(food),
            "food.vitamins",
            "food.minerals",
        )
    )


def to_typed_documents(checked: DataFrame) -> DataFrame:
    """Return each file's `problem` and its loadable sections as typed nested records."""

    def cast_amounts(tags: Column) -> Column:
        return F.transform(
            tags,
            lambda entry: F.struct(
                entry["tag"].alias("name"),
                entry["text"].cast("double").alias("value"),
                entry["units"].alias("unit"),
            ),
        )

    def cast_food(food: Column) -> Column:
        micronutrient_cols = [
            cast_amounts(food[name]).alias(name) for name in ("vitamins", "minerals")
        ]
        return F.struct(*_label_columns(food), *micronutrient_cols)

    return checked.select(
        "file_id",
        "problem",
        F.when(_has_valid_daily_values(), cast_amounts(F.col("daily_values"))).alias(
            "daily_values"
        ),
        F.when(F.isnull("problem"), F.transform("foods", cast_food)).alias("foods"),
    )


def _label_columns(food: Column) -> list[Column]:
    return [
        F.nullif(food["name"], F.lit("")).alias("name"),
        F.nullif(food["mfr"], F.lit("")).alias("manufacturer"),
        food["serving"].cast("double").alias("serving_value"),
        food["serving_units"].alias("serving_unit"),
        *[
            food[name].cast("int").alias(name)
            for name in ("calories_total", "calories_fat")
        ],
        *[food[name].cast("double").alias(name) for name in NUTRIENTS],
    ]


def unpivot_nutrients(foods_df: DataFrame) -> DataFrame:
    """Unpivot the seven nutrient columns from `extract_foods_with_ids` into child rows."""
    return foods_df.withColumnRenamed("id", "food_id").unpivot(
        "food_id", list(NUTRIENTS), "nutrient", "value"
    )


def explode_micronutrients(foods_df: DataFrame) -> DataFrame:
    """Explode vitamins and minerals from `extract_foods_with_ids` into child rows, preserving tags."""
    return union_all(
        foods_df.select("id", F.inline(column)).select(
            F.col("id").alias("food_id"),
            F.lit(kind).alias("type"),
            F.col("tag").alias("name"),
            F.col("text").cast("double").alias("value"),
        )
        for kind, column in (("vitamin", "vitamins"), ("mineral", "minerals"))
    )


def load_foods(target: Transaction, checked: DataFrame) -> None:
    """Append foods from valid files with new IDs, together with their child rows."""
    last_id = target.read(FOODS).agg(F.max("id")).first()[0] or 0
    foods_df = extract_foods_with_ids(checked, last_id)
    run_concurrently(
        target.spark,
        lambda: target.append(FOODS, foods_df),
        lambda: target.append(FOOD_NUTRIENTS, unpivot_nutrients(foods_df)),
        lambda: target.append(FOOD_MICROS, explode_micronutrients(foods_df)),
        lambda: quarantine_nutrition_files(target, checked),
    )
