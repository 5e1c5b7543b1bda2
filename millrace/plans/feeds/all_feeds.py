"""Combined ingestion job for the pet and nutrition feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.plans.feeds.nutrition import load_daily_values, load_foods
from millrace.plans.feeds.pets import load_pets
from millrace.session import run_concurrently
from millrace.sinks.transaction import Transaction


def load_all_feeds(
    target: Transaction, pet_files: DataFrame, checked_nutrition: DataFrame
) -> None:
    """Load the five feed tables concurrently.

    The targets may be existing tables, in a database or registered with a warehouse. Writes are then
    aligned to each table's columns and types, and food IDs continue from the existing maximum.
    """
    run_concurrently(
        target.spark,
        lambda: load_pets(target, pet_files),
        lambda: load_daily_values(target, checked_nutrition),
        lambda: load_foods(target, checked_nutrition),
    )
