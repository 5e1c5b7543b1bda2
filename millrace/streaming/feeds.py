"""Streaming ingestion of the pet and nutrition feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.plans.feeds.nutrition import (
    check_nutrition_files,
    load_daily_values,
    load_foods,
)
from millrace.plans.feeds.pets import load_pets
from millrace.session import run_concurrently
from millrace.sinks.transaction import Transaction
from millrace.streaming.runner import StreamJob


def _load_nutrition(target: Transaction, files: DataFrame) -> None:
    checked_files = check_nutrition_files(files)
    run_concurrently(
        target.spark,
        lambda: load_daily_values(target, checked_files),
        lambda: load_foods(target, checked_files),
    )


PETS_STREAM = StreamJob("pets", "pet_files", load_pets)
NUTRITION_STREAM = StreamJob("nutrition", "nutrition_files", _load_nutrition)
