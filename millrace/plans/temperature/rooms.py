"""Per-room reports. Readings may be heavily skewed toward a single room."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import minutes_between
from millrace.operators.clipping import sigma_clip
from millrace.operators.ordered import number_runs
from millrace.operators.quantiles import trim_to_band, with_bounds
from millrace.operators.temporal import as_of_join
from millrace.plans.temperature.readings import (
    OUTDOOR,
    clean_readings,
    rank_extreme_days,
    trim_outliers,
    parse_readings,
)
from millrace.scratch import materialize

MINUTES_PER_DAY = 24 * 60


def rank_room_extremes(records: DataFrame) -> DataFrame:
    """Rank each room's five coldest and five hottest days after trimming by per-room percentiles."""
    readings = clean_readings(records).select(
        "room_id", "noted_date", "temp", "line_no", "id"
    )
    ranked = rank_extreme_days(
        trim_to_band(readings, "temp", keys=["room_id"]), ["room_id"]
    )
    return ranked.select("room_id", "kind", "place", "noted_date", "temp", "id")


def compute_daily_trend(records: DataFrame) -> DataFrame:
    """Aggregate readings by room and day, excluding outliers, and add a seven-day rolling average."""
    daily_stats = (
        trim_outliers(records)
        .groupBy("room_id", "noted_date")
        .agg(
            F.count("*").alias("readings"),
            F.min("temp").alias("min_temp"),
            F.sum("temp").alias("total"),
            F.max("temp").alias("max_temp"),
        )
    )
    rolling_window = (
        Window.partitionBy("room_id")
        .orderBy(F.unix_date("noted_date"))
        .rangeBetween(-6, 0)
    )
    rolling_count = F.sum("readings").over(rolling_window)
    return daily_stats.select(
        "room_id",
        "noted_date",
        "readings",
        "min_temp",
        (F.col("total") / F.col("readings")).alias("avg_temp"),
        "max_temp",
        rolling_count.alias("week_readings"),
        (F.sum("total").over(rolling_window) / rolling_count).alias("week_avg_temp"),
    )


def compute_indoor_outdoor_gap(records: DataFrame) -> DataFrame:
    """Compare each clean indoor reading with the room's latest outdoor reading using an as-of join."""
    columns = ["room_id", "noted_at", "line_no", "temp"]
    indoor = clean_readings(records).select(columns)
    outdoor = clean_readings(records, place=OUTDOOR).select(columns)
    return as_of_join(
        indoor, outdoor, ["room_id"], "noted_at", "line_no", "outdoor"
    ).select(
        "line_no",
        "room_id",
        F.col("outdoor.line_no").alias("outdoor_line_no"),
        minutes_between(F.col("outdoor.noted_at"), F.col("noted_at")).alias(
            "age_minutes"
        ),
        (F.col("temp") - F.col("outdoor.temp")).alias("temp_gap"),
    )


def find_sensor_gaps(records: DataFrame) -> DataFrame:
    """Find gaps of more than 24 hours between a room's consecutive readings.

    Such a gap cannot fall within one day, so only each day's first and last timestamps need sorting.
    """
    daily_time_ranges = (
        parse_readings(records.select("room_id", "noted_date"))
        .dropna(subset=["room_id", "noted_at"])
        .groupBy("room_id", "noted_date")
        .agg(
            F.min("noted_at").alias("silent_until"), F.max("noted_at").alias("last_at")
        )
    )
    previous_reading_at = F.lag("last_at").over(
        Window.partitionBy("room_id").orderBy("noted_date")
    )
    return (
        daily_time_ranges.select(
            "room_id", previous_reading_at.alias("silent_from"), "silent_until"
        )
        .withColumn(
            "silent_minutes",
            minutes_between(F.col("silent_from"), F.col("silent_until")),
        )
        .filter(F.col("silent_minutes") > MINUTES_PER_DAY)
    )


def find_excursions(records: DataFrame) -> DataFrame:
    """Find runs of consecutive readings per room that are all 'low' or all 'high' outliers."""
    readings = materialize(
        clean_readings(records).select("room_id", "noted_at", "line_no", "temp")
    )
    outlier_side = F.when(F.col("temp") < F.col("low"), "low").when(
        F.col("temp") > F.col("high"), "high"
    )
    classified = with_bounds(readings, "temp").select(
        *readings.columns, outlier_side.alias("side")
    )
    peak_temp = F.when(F.col("side") == "low", F.min("temp")).otherwise(F.max("temp"))
    return (
        number_runs(classified, ["room_id"], ["noted_at", "line_no"], ["side"], "run")
        .filter(F.isnotnull("side"))
        .groupBy("room_id", "run", "side")
        .agg(
            F.min_by("line_no", F.struct("noted_at", "line_no")).alias("first_line_no"),
            F.min("noted_at").alias("started_at"),
            F.max("noted_at").alias("ended_at"),
            F.count("*").alias("readings"),
            peak_temp.alias("peak_temp"),
        )
        .select(
            "first_line_no",
            "room_id",
            "side",
            "started_at",
            "ended_at",
            "readings",
            "peak_temp",
        )
    )


def summarize_iterative_trim(records: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Summarize the readings retained per room after sigma clipping until no outliers remain."""
    clipped = sigma_clip(clean_readings(records), "room_id", "temp", num_stddevs)
    return clipped.toDF(
        "room_id", "readings", "kept", "rounds", "min_temp", "avg_temp", "max_temp"
    )
