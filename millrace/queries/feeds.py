"""Queries on the pet and nutrition feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.feeds import food_reports, manifest, nutrition, pets
from millrace.queries.dataset import Dataset
from millrace.sinks.warehouse import Warehouse
from millrace.tables import DAILY_VALUES, FOOD_MICROS, FOOD_NUTRIENTS, FOODS, PETS


def pets_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pet documents into an empty table and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    warehouse.run(pets.load_pets, dataset.source("pet_files"))
    return warehouse.read(PETS).drop("file_id", "pet_no")


def pet_favourite_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three foods per species, ranked by the number of pets that list them."""
    files = Dataset(spark, data_dir).source("pet_files")
    return pets.favourite_foods(pets.explode_pets(pets.check_pet_files(files)))


def landed_files_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, digest and first-fetched copy of each landed file in both feeds."""
    dataset = Dataset(spark, data_dir)
    return manifest.build_file_manifest(
        {
            "pets": dataset.source("pet_files"),
            "nutrition": dataset.source("nutrition_files"),
        }
    )


def nutrition_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid nutrition documents and return each file's validation result."""
    dataset = Dataset(spark, data_dir)
    validated_files = _validate_nutrition_files(dataset, with_foods=False)
    dataset.warehouse().run(nutrition.quarantine_nutrition_files, validated_files)
    return validated_files.select("file_id", "problem", "food_count")


def nutrition_daily_values_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the recommended daily values into an empty table and return it."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    warehouse.run(
        nutrition.load_daily_values,
        _validate_nutrition_files(dataset, with_foods=False),
    )
    return warehouse.read(DAILY_VALUES).select("nutrient", "value", "unit")


def nutrition_foods_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three food tables and return the foods."""
    return (
        _load_food_tables(Dataset(spark, data_dir))
        .read(FOODS)
        .drop("file_id", "food_no")
    )


def nutrition_food_nutrients_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three food tables and return the seven nutrient rows for each food."""
    return _load_food_tables(Dataset(spark, data_dir)).read(FOOD_NUTRIENTS)


def nutrition_food_micros_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three food tables and return the vitamin and mineral rows."""
    return _load_food_tables(Dataset(spark, data_dir)).read(FOOD_MICROS)


def food_daily_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each food's nutrients as percentages of the latest daily values."""
    validated_files = _validate_nutrition_files(Dataset(spark, data_dir))
    foods = nutrition.extract_foods_with_ids(validated_files)
    return food_reports.daily_value_shares(
        foods,
        nutrition.unpivot_nutrients(foods),
        nutrition.explode_micronutrients(foods),
        nutrition.latest_daily_values(validated_files),
    )


def food_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's nutrition label history, excluding unchanged versions."""
    foods = nutrition.extract_foods_with_ids(
        _validate_nutrition_files(Dataset(spark, data_dir))
    )
    return food_reports.build_revision_history(
        foods, nutrition.unpivot_nutrients(foods)
    )


def _validate_nutrition_files(dataset: Dataset, with_foods: bool = True) -> DataFrame:
    return nutrition.check_nutrition_files(
        dataset.source("nutrition_files"), with_foods
    )


def _load_food_tables(dataset: Dataset) -> Warehouse:
    warehouse = dataset.warehouse()
    warehouse.run(nutrition.load_foods, _validate_nutrition_files(dataset))
    return warehouse
