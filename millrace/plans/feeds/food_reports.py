"""Reports over the four nutrition tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.ordered import number_runs, with_lead
from millrace.scratch import materialize
from millrace.sources.nutrition_xml import NUTRIENTS

PRODUCT = ("name", "manufacturer")
LABEL = ("serving_value", "serving_unit", "calories_total", "calories_fat", *NUTRIENTS)


def with_nutrient_columns(foods_df: DataFrame, nutrients_df: DataFrame) -> DataFrame:
    """Pivot nutrient rows into columns and join them to foods on `food_id`."""
    pivoted_df = nutrients_df.groupBy("food_id").agg(
        *[
            F.max(F.when(F.col("nutrient") == name, F.col("value"))).alias(name)
            for name in NUTRIENTS
        ]
    )
    return (
        foods_df.withColumnRenamed("id", "food_id")
        .drop(*NUTRIENTS)
        .join(pivoted_df, "food_id", "left")
    )


def daily_value_shares(
    foods_df: DataFrame,
    nutrients_df: DataFrame,
    micronutrients_df: DataFrame,
    daily_values_df: DataFrame,
) -> DataFrame:
    """Return one row per food with each nutrient as a percentage of its current daily value.

    The percentage is null if the daily value is missing or zero. Vitamin and mineral counts include
    only those with a positive amount.
    """
    recommended_df = daily_values_df.filter(F.col("nutrient").isin(*NUTRIENTS))
    daily_values = dict(
        recommended_df.groupBy("nutrient").agg(F.max("value")).collect()
    )
    micronutrient_counts_df = (
        micronutrients_df.filter(F.col("value") > 0)
        .groupBy("food_id")
        .agg(
            *[
                F.count_if(F.col("type") == kind).alias(kind)
                for kind in ("vitamin", "mineral")
            ]
        )
    )
    percentage_cols = [
        F.try_divide(
            100 * F.col(name), F.lit(daily_values.get(name)).cast("double")
        ).alias(f"{name}_pct")
        for name in NUTRIENTS
    ]
    return (
        with_nutrient_columns(foods_df, nutrients_df)
        .join(micronutrient_counts_df, "food_id", "left")
        .select(
            "food_id",
            "name",
            *percentage_cols,
            F.zeroifnull("vitamin").alias("vitamin_count"),
            F.zeroifnull("mineral").alias("mineral_count"),
        )
    )


def build_revision_history(foods_df: DataFrame, nutrients_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per revision of each product's nutrition label."""
    snapshots_df = materialize(
        with_nutrient_columns(foods_df, nutrients_df).select(
            "food_id", *PRODUCT, *LABEL
        )
    )
    revisions_df = materialize(
        number_runs(snapshots_df, PRODUCT, ["food_id"], LABEL, "revision")
        .groupBy(*PRODUCT, "revision")
        .agg(
            F.min("food_id").alias("first_food_id"),
            F.max("food_id").alias("last_food_id"),
            F.count("*").alias("sightings"),
        )
    )
    return with_lead(
        revisions_df, PRODUCT, "revision", successor="first_food_id"
    ).select(
        "first_food_id",
        *PRODUCT,
        F.col("revision").cast("int"),
        "last_food_id",
        "sightings",
        F.isnull("successor").alias("is_current"),
    )
