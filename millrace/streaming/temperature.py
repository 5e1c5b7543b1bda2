"""Incremental updates to the temperature tables from the stream of sensor records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.merge import union_all
from millrace.operators.quantiles import trim_to_band
from millrace.plans.temperature.readings import clean_readings, rank_extreme_days
from millrace.sinks.warehouse import WarehouseTransaction
from millrace.streaming.duplicates import collect_distinct_dates, deduplicate_batch
from millrace.streaming.runner import StreamJob
from millrace.tables import Table

TEMPERATURE_COUNTS = Table(
    "temperature_counts",
    "noted_date date, temp double, readings bigint, line_no bigint",
)
EXTREME_DAY_RANKING = Table(
    "extreme_day_ranking",
    "kind string, place int, noted_date date, temp double, line_no bigint",
)
ROOM_WINDOWS = Table(
    "room_windows",
    "room_id string, window_start timestamp_ntz, readings bigint, min_temp double,"
    " avg_temp double, max_temp double",
    key=("room_id", "window_start"),
    day_column="window_start",
)
ROOM_WINDOWS_WITH_TOTALS = ROOM_WINDOWS.extended("total_temp double")
SEEN_READINGS = Table(
    "seen_readings",
    "id string, room_id string, noted_at timestamp_ntz, temp double",
    day_column="noted_at",
)


def update_extreme_days(target: WarehouseTransaction, records: DataFrame) -> None:
    """Re-rank the coldest and hottest days using the updated quantile bounds.

    A trimmed reading can fall back in range when the bounds shift, so the state must cover every
    reading. A count and the first line number per date and temperature are sufficient.
    """
    batch_df = clean_readings(records).withColumn("readings", F.lit(1))
    counts_df = (
        target.read(TEMPERATURE_COUNTS)
        .unionByName(batch_df.select(TEMPERATURE_COUNTS.columns))
        .groupBy("noted_date", "temp")
        .agg(F.sum("readings").alias("readings"), F.min("line_no").alias("line_no"))
    )
    target.overwrite(TEMPERATURE_COUNTS, counts_df)
    trimmed_df = trim_to_band(
        target.read(TEMPERATURE_COUNTS), "temp", weight="readings"
    )
    target.overwrite(EXTREME_DAY_RANKING, rank_extreme_days(trimmed_df))


def update_room_windows(target: WarehouseTransaction, records: DataFrame) -> None:
    """Aggregate deduplicated readings into each room's 24-hour windows, sliding every 6 hours."""
    new_df = deduplicate_batch(target, SEEN_READINGS, clean_readings(records))
    increments_df = new_df.withColumn(
        "window", F.window("noted_at", "24 hours", "6 hours")
    ).select(
        "room_id",
        F.col("window.start").alias("window_start"),
        F.lit(1).alias("readings"),
        *[F.col("temp").alias(name) for name in ("min_temp", "max_temp", "total_temp")],
    )
    affected_dates = collect_distinct_dates(increments_df, F.to_date("window_start"))
    windows_df = (
        union_all(
            [target.read_days(ROOM_WINDOWS_WITH_TOTALS, affected_dates), increments_df]
        )
        .groupBy(*ROOM_WINDOWS.key)
        .agg(
            F.sum("readings").alias("readings"),
            F.min("min_temp").alias("min_temp"),
            F.max("max_temp").alias("max_temp"),
            F.sum("total_temp").alias("total_temp"),
        )
        .withColumn("avg_temp", F.col("total_temp") / F.col("readings"))
    )
    target.replace_days(ROOM_WINDOWS_WITH_TOTALS, affected_dates, windows_df)


EXTREME_DAYS_STREAM = StreamJob(
    "extreme_days", "temperature_readings", update_extreme_days
)
ROOM_WINDOWS_STREAM = StreamJob(
    "room_windows", "temperature_readings", update_room_windows
)
