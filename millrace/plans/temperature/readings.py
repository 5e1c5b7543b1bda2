"""Parsing, cleaning and outlier trimming of raw sensor records, shared by all temperature jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import null_if_missing, plain_number_or_null
from millrace.functions.times import (
    sensor_time_or_null,
    format_sensor_time,
    time_or_null,
)
from millrace.operators.projection import with_columns_evaluated_once
from millrace.operators.quantiles import trim_to_band
from millrace.operators.ranking import min_max_rows_per_group, top_n_per_group
from millrace.scratch import materialize

INDOOR, OUTDOOR = "In", "Out"

# The daily jobs require every field; the full reload requires only the date and temperature.
ALL_REQUIRED_COLUMNS = ("id", "room_id", "noted_at", "temp")
DATE_AND_TEMP_COLUMNS = ("noted_at", "temp")

NUM_EXTREME_DAYS = 5


def normalize_dates(records: DataFrame, pattern: str) -> DataFrame:
    """Convert dates from `pattern` (e.g. 'M-d-yyyy H:mm') to the day-first format the jobs expect."""
    return records.withColumn(
        "noted_date", format_sensor_time(time_or_null(F.col("noted_date"), pattern))
    )


def parse_readings(records: DataFrame) -> DataFrame:
    """Parse raw fields into typed columns, with null for missing or malformed values. No rows are dropped.

    `noted_at` holds the reading's timestamp and `noted_date` becomes its date. Every field passed in
    is read and parsed, so prune unused columns first; only `noted_date` is required.
    """
    parsers = dict.fromkeys(("id", "room_id", "out_in"), null_if_missing) | {
        "temp": plain_number_or_null
    }
    parsed_columns = {"noted_at": sensor_time_or_null(F.col("noted_date"))}
    parsed_columns |= {
        name: parse(F.col(name))
        for name, parse in parsers.items()
        if name in records.columns
    }
    parsed = with_columns_evaluated_once(
        records,
        **{
            name: parsed_columns[name]
            for name in (*ALL_REQUIRED_COLUMNS, "out_in")
            if name in parsed_columns
        },
    )
    return parsed.withColumn("noted_date", F.to_date("noted_at"))


def clean_readings(
    records: DataFrame,
    required_columns: Sequence[str] = ALL_REQUIRED_COLUMNS,
    place: str = INDOOR,
) -> DataFrame:
    """Return parsed readings where `out_in` exactly matches `place` and no required column is null."""
    return parse_readings(records.filter(F.col("out_in") == place)).dropna(
        subset=list(required_columns)
    )


def trim_outliers(
    records: DataFrame, required_columns: Sequence[str] = ALL_REQUIRED_COLUMNS
) -> DataFrame:
    """Return clean indoor readings between their overall 5th and 95th temperature percentiles."""
    return trim_to_band(clean_readings(records, required_columns), "temp")


def materialize_trimmed_readings(
    records: DataFrame,
    columns: Sequence[str],
    required_columns: Sequence[str] = ALL_REQUIRED_COLUMNS,
) -> DataFrame:
    """Return `columns` of the `trim_outliers` result, materializing the input to avoid reparsing on reuse."""
    return trim_to_band(
        materialize(clean_readings(records, required_columns).select(*columns)), "temp"
    )


def get_daily_extremes(
    readings: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return each day's lowest ('min') and highest ('max') reading, breaking ties by earliest line."""
    return min_max_rows_per_group(
        readings, [*group_keys, "noted_date"], "temp", "line_no"
    )


def rank_extreme_days(
    readings: DataFrame,
    group_keys: Sequence[str] = (),
    num_days: int = NUM_EXTREME_DAYS,
) -> DataFrame:
    """Rank the 'coldest' days by minimum temperature and the 'hottest' by maximum temperature.

    Ties are broken by earliest date.
    """
    is_daily_min = F.col("kind") == "min"
    sort_key = F.when(is_daily_min, F.col("temp")).otherwise(-F.col("temp"))
    ranked = top_n_per_group(
        get_daily_extremes(readings, group_keys),
        [*group_keys, "kind"],
        [sort_key, "noted_date"],
        num_days,
    )
    return ranked.withColumn(
        "kind", F.when(is_daily_min, "coldest").otherwise("hottest")
    )
