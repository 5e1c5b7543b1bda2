"""Individual job steps, each run in isolation on a full table.

Use them to inspect a job's intermediate results, or as short examples of the operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import json_text, text, times
from millrace.operators import filters, merge, projection, quantiles
from millrace.plans.feeds import nutrition, pets
from millrace.plans.marts import activity, browsing, support
from millrace.plans.replication.collections import EVENTS, SESSIONS, TICKETS, Collection
from millrace.plans.replication.replicate import validate_latest_documents
from millrace.plans.temperature import loads, readings
from millrace.queries.dataset import Dataset
from millrace.queries.temperature import RUN_DATE
from millrace.sinks.warehouse import WarehouseTransaction as Write
from millrace.sources.nutrition_xml import NUTRIENTS
from millrace.sources.sensor_csv import CSV_COLUMN_MAPPING
from millrace.tables import (
    APPENDED_CALENDAR,
    FOOD_NUTRIENTS,
    FOODS,
    SUPPORT_TICKETS,
    TEMPERATURE_CALENDAR,
    TEMPERATURE_THRESHOLDS,
    USER_ACTIVITY,
    USER_SESSIONS,
)

DEFAULT_CURSOR = "2026-03-01"
LOOKBACK_ARGS = (RUN_DATE, loads.DEFAULT_LOOKBACK_DAYS)


# Reading


def scan_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw nutrition documents as unparsed text."""
    return Dataset(spark, data_dir).source("nutrition_files")


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each JSON document's pet count and rejection reason, if any."""
    validated_df = pets.check_pet_files(Dataset(spark, data_dir).source("pet_files"))
    return validated_df.select(
        "file_id", F.array_size("pets").alias("pet_count"), "reason"
    )


def scan_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each XML document's validation result, with daily values and foods as typed records."""
    return nutrition.to_typed_documents(_validate_nutrition_files(spark, data_dir))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the tickets table from the warehouse, as a mart would."""
    return Dataset(spark, data_dir).warehouse(SUPPORT_TICKETS).read(SUPPORT_TICKETS)


# Writing


def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the four-column calendar to the five-column one by name, leaving `out_in` null."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse()
    warehouse.run(Write.append, APPENDED_CALENDAR, dataset.table(TEMPERATURE_CALENDAR))
    return warehouse.read(APPENDED_CALENDAR)


def append_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append cleaned readings that use the CSV column names, matching columns by position."""
    csv_df = (
        drop_nulls_any(spark, data_dir)
        .select(*CSV_COLUMN_MAPPING.values())
        .toDF(*CSV_COLUMN_MAPPING)
    )
    warehouse = Dataset(spark, data_dir).warehouse()
    warehouse.run(Write.append_by_position, APPENDED_CALENDAR, csv_df)
    return warehouse.read(APPENDED_CALENDAR)


def full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the tickets table with only the tickets that changed after the cursor."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(SUPPORT_TICKETS)
    warehouse.run(
        Write.overwrite, SUPPORT_TICKETS, _build_upsert_batch(dataset, TICKETS)
    )
    return warehouse.read(SUPPORT_TICKETS)


def replace_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the calendar rows from the lookback cutoff onward with untrimmed readings."""
    warehouse = Dataset(spark, data_dir).warehouse(TEMPERATURE_CALENDAR)
    cutoff = filters.lookback_cutoff(*LOOKBACK_ARGS)
    recent_df = filter_lookback(spark, data_dir)
    warehouse.run(Write.replace_from, TEMPERATURE_CALENDAR, cutoff, recent_df)
    return warehouse.read(TEMPERATURE_CALENDAR)


def upsert_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sessions after the cursor, updating all columns of matched rows."""
    return _run_upsert(Dataset(spark, data_dir), SESSIONS)


def upsert_some_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the tickets after the cursor, preserving the user and creation time of matched rows."""
    return _run_upsert(Dataset(spark, data_dir), TICKETS)


def load_parent_child(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load foods and their nutrients, then join the two tables on the generated food id."""
    warehouse = Dataset(spark, data_dir).warehouse()
    warehouse.run(nutrition.load_foods, _validate_nutrition_files(spark, data_dir))
    foods_df = warehouse.read(FOODS).select(F.col("id").alias("food_id"), "name")
    return foods_df.join(warehouse.read(FOOD_NUTRIENTS), "food_id")


def refresh_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the activity mart, counting each session once."""
    warehouse = Dataset(spark, data_dir).warehouse(USER_SESSIONS)
    warehouse.run(activity.refresh_user_activity, count_each_session_once=True)
    return warehouse.read(USER_ACTIVITY).select(
        "user_id", "session_count", "total_seconds"
    )


def load_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extremes job and union the two tables it writes in one transaction."""
    warehouse = Dataset(spark, data_dir).warehouse()
    warehouse.run(loads.load_extremes, _read_sensor_records(spark, data_dir))
    return merge.union_all(
        warehouse.read(table).withColumn("table_name", F.lit(table.name))
        for table in (TEMPERATURE_THRESHOLDS, APPENDED_CALENDAR)
    )


# Projecting


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sensor columns and rename them to match the CSV header."""
    return (
        _read_sensor_records(spark, data_dir)
        .select(*CSV_COLUMN_MAPPING.values())
        .toDF(*CSV_COLUMN_MAPPING)
    )


def project_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project event documents onto the target table's columns."""
    return Dataset(spark, data_dir).source(EVENTS.source).select(EVENTS.table.columns)


def optional_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each session's device fields, with null for a missing field or device."""
    return (
        Dataset(spark, data_dir).source(SESSIONS.source).select("object_id", "device.*")
    )


def required_fields(
    spark: SparkSession,
    data_dir: str,
    required: Sequence[str] = ("object_id", "inserted_at"),
) -> DataFrame:
    """Select each session document's ids, failing the query if a `required` field is null."""
    documents = projection.require_non_null(
        Dataset(spark, data_dir).source(SESSIONS.source), required
    )
    return documents.select("object_id", "session_id", "user_id", "inserted_at")


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each food's XML text and attributes into top-level columns."""
    return projection.align_by_name(_read_foods(spark, data_dir), FOODS.schema)


def replace_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the first message of each ticket document into top-level columns."""
    documents = Dataset(spark, data_dir).source(TICKETS.source)
    return (
        documents.select(F.get("messages", 0).alias("opening"))
        .dropna()
        .select("opening.*")
    )


# Filtering


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records whose `out_in` exactly matches the indoor value."""
    return _read_sensor_records(spark, data_dir).filter(
        F.col("out_in") == readings.INDOOR
    )


def drop_nulls_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indoor readings with no missing values, as the daily jobs require."""
    return readings.clean_readings(_read_sensor_records(spark, data_dir))


def drop_nulls_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return indoor readings with a non-null date and temperature, as the full reload requires."""
    return readings.clean_readings(
        _read_sensor_records(spark, data_dir), readings.DATE_AND_TEMP_COLUMNS
    )


def trim_percentile_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned readings between the 5th and 95th percentiles."""
    return readings.trim_outliers(_read_sensor_records(spark, data_dir))


def filter_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned readings within the daily load's lookback window."""
    return filters.filter_within_lookback(
        drop_nulls_any(spark, data_dir), "noted_date", *LOOKBACK_ARGS
    )


def filter_after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event documents whose timestamp string sorts after the cursor."""
    documents = Dataset(spark, data_dir).source(EVENTS.source)
    return filters.after_cursor(documents, EVENTS.cursor_fields, DEFAULT_CURSOR)


def filter_any_after_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket documents created or updated after the cursor, with messages as JSON."""
    documents = Dataset(spark, data_dir).source(TICKETS.source)
    return TICKETS.with_nested_as_json(
        filters.after_cursor(documents, TICKETS.cursor_fields, DEFAULT_CURSOR)
    )


# Reshaping


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid JSON documents into one row per pet."""
    return pets.explode_pets(
        pets.check_pet_files(Dataset(spark, data_dir).source("pet_files"))
    )


def explode_tagged_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid XML documents into one row per daily value, regardless of tag."""
    return nutrition.extract_daily_values(_validate_nutrition_files(spark, data_dir))


def unpivot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each food's seven nutrient columns into rows."""
    return nutrition.unpivot_nutrients(_read_foods(spark, data_dir))


def explode_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each food's vitamins and minerals, which can have arbitrary keys, into rows."""
    return nutrition.explode_micronutrients(_read_foods(spark, data_dir))


def explode_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each session's JSON array of pages into one row per page visit."""
    sessions = browsing.with_visited_pages(_read_sessions(spark, data_dir))
    return sessions.select("session_id", F.explode("pages").alias("page"))


def build_nested_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each food as a JSON record with a nested map of nutrients."""
    nutrients = F.map_from_arrays(F.lit(list(NUTRIENTS)), F.array(*NUTRIENTS)).alias(
        "nutrients"
    )
    record = json_text.json_always(F.struct("name", "manufacturer", nutrients))
    return _read_foods(spark, data_dir).select("id", record.alias("record"))


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the calendar table with the trimmed readings, keeping duplicates."""
    trimmed_df = trim_percentile_band(spark, data_dir).select(
        TEMPERATURE_CALENDAR.columns
    )
    return merge.union_all(
        [Dataset(spark, data_dir).table(TEMPERATURE_CALENDAR), trimmed_df]
    )


# Joining


def left_lateral_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each session's pages; a session without pages yields one row with a null page."""
    sessions = activity.with_pages_and_actions(_read_sessions(spark, data_dir))
    return sessions.select("session_id", F.explode("pages").alias("page"))


def double_lateral_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each (page, action) pair in the cross product of a session's pages and actions."""
    return browsing.count_session_page_actions(_read_sessions(spark, data_dir))


def attach_global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the global outlier bounds to each cleaned reading."""
    return quantiles.with_bounds(
        drop_nulls_any(spark, data_dir).select("line_no", "temp"), "temp"
    )


def lookup_selected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the raw records for each day's coldest and hottest cleaned readings."""
    extremes_df = readings.get_daily_extremes(drop_nulls_any(spark, data_dir))
    return _read_sensor_records(spark, data_dir).join(
        extremes_df, "line_no", "left_semi"
    )


def match_upsert_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each session id is in the target table, the upsert batch, or both."""
    dataset = Dataset(spark, data_dir)
    joined_df = merge.pair_by_key(
        dataset.table(USER_SESSIONS),
        _build_upsert_batch(dataset, SESSIONS),
        USER_SESSIONS.key,
    )
    return joined_df.select(
        "session_id",
        F.isnotnull("stored").alias("is_stored"),
        F.isnotnull("batch").alias("in_batch"),
    )


# Aggregating and ranking


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 5th, 50th and 95th percentiles of session duration."""
    probabilities = {"p5": 0.05, "p50": 0.5, "p95": 0.95}
    return quantiles.exact_quantiles(
        duration_seconds(spark, data_dir), "seconds", probabilities
    )


def argmin_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's lowest cleaned reading, before outlier trimming."""
    return readings.get_daily_extremes(drop_nulls_any(spark, data_dir)).filter(
        "kind = 'min'"
    )


def argmax_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's highest cleaned reading, before outlier trimming."""
    return readings.get_daily_extremes(drop_nulls_any(spark, data_dir)).filter(
        "kind = 'max'"
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by status and issue type, including groups with null keys."""
    return _compute_support_stats(spark, data_dir).select(
        *support.GROUP, "ticket_count"
    )


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean resolution time by status and issue type."""
    return _compute_support_stats(spark, data_dir).select(
        *support.GROUP, "avg_resolution_seconds"
    )


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum resolution time by status and issue type."""
    return _compute_support_stats(spark, data_dir).select(
        *support.GROUP, "max_resolution_seconds"
    )


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum weighted session seconds per user; null if no session has both a start and end time."""
    return activity.weighted_seconds(_read_sessions(spark, data_dir))


def group_distinct_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's distinct actions, including null, into a sorted JSON array."""
    mart = activity.user_activity(_read_sessions(spark, data_dir))
    return mart.select("user_id", F.to_json("popular_actions").alias("actions"))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest document and the version count for each event."""
    return EVENTS.newest(Dataset(spark, data_dir).source(EVENTS.source))


def sort_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort event documents by timestamp string in descending order, nulls last."""
    documents = Dataset(spark, data_dir).source(EVENTS.source)
    return documents.orderBy(F.desc_nulls_last("event_time"), F.desc("object_id"))


def coldest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lowest daily minima of the trimmed readings."""
    return readings.rank_extreme_days(trim_percentile_band(spark, data_dir)).filter(
        "kind = 'coldest'"
    )


def hottest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest daily maxima of the trimmed readings."""
    return readings.rank_extreme_days(trim_percentile_band(spark, data_dir)).filter(
        "kind = 'hottest'"
    )


# Converting values


def normalize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct daily-value tag in the feed to its normalized nutrient name."""
    tags = (
        _validate_nutrition_files(spark, data_dir)
        .select(F.explode("daily_values.tag").alias("tag"))
        .distinct()
    )
    return tags.withColumn("nutrient", text.hyphens_to_underscores(F.col("tag")))


def parse_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw temperature with its parsed numeric value, or null if invalid."""
    parsed_temp = text.plain_number_or_null(F.col("temp")).alias("number")
    return _read_sensor_records(spark, data_dir).select("line_no", "temp", parsed_temp)


def parse_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw calorie total with its parsed integer value, or null if invalid."""
    totals = _validate_nutrition_files(spark, data_dir).select(
        "file_id", F.explode("foods.calories_total").alias("raw")
    )
    return totals.withColumn("calories_total", text.integer_or_null(F.trim("raw")))


def parse_timestamp_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's day-first timestamp, returning null if invalid."""
    return _parse_reading_times(spark, data_dir).select("line_no", "noted_at")


def truncate_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each record's timestamp to a date."""
    return _parse_reading_times(spark, data_dir).select("line_no", "noted_date")


def subtract_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the inclusive lookback cutoff for a run on each record's landing date."""
    cutoff = F.date_sub(F.to_date("landed_at"), loads.DEFAULT_LOOKBACK_DAYS).alias(
        "cutoff"
    )
    return _read_sensor_records(spark, data_dir).select("line_no", cutoff)


def duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's duration in fractional seconds, which may be negative."""
    seconds = times.seconds_between(F.col("start_time"), F.col("end_time")).cast(
        "double"
    )
    return _read_sessions(spark, data_dir).select(
        "session_id", seconds.alias("seconds")
    )


def json_if_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pet's favourite foods as JSON: null for a missing key, 'null' for JSON null."""
    return explode_records(spark, data_dir).select("file_id", "pet_no", "favfoods")


def json_always(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each session document's nested fields as JSON, using 'null' for missing fields."""
    documents = Dataset(spark, data_dir).source(SESSIONS.source)
    return SESSIONS.table_rows(documents).select("object_id", *SESSIONS.nested)


def parse_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each session document's ISO timestamps to UTC, returning null if invalid."""
    documents = Dataset(spark, data_dir).source(SESSIONS.source)
    return SESSIONS.table_rows(documents).select("object_id", *SESSIONS.times)


def _read_sensor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).source("temperature_readings")


def _parse_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.parse_readings(
        _read_sensor_records(spark, data_dir).select("line_no", "noted_date")
    )


def _read_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table(USER_SESSIONS)


def _compute_support_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return support.support_stats(Dataset(spark, data_dir).table(SUPPORT_TICKETS))


def _validate_nutrition_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return nutrition.check_nutrition_files(scan_raw_documents(spark, data_dir))


def _read_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    return nutrition.extract_foods_with_ids(_validate_nutrition_files(spark, data_dir))


def _build_upsert_batch(dataset: Dataset, collection: Collection) -> DataFrame:
    valid_df = validate_latest_documents(
        collection, dataset.source(collection.source), DEFAULT_CURSOR
    ).filter("reason is null")
    return collection.table_rows(valid_df).select(collection.table.columns)


def _run_upsert(dataset: Dataset, collection: Collection) -> DataFrame:
    warehouse = dataset.warehouse(collection.table)
    warehouse.run(
        Write.upsert,
        collection.table,
        _build_upsert_batch(dataset, collection),
        keep=collection.insert_only,
    )
    return warehouse.read(collection.table)
