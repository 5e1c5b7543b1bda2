"""Definitions of the warehouse tables populated by the daily jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace

from millrace.operators.projection import struct_type


@dataclass(frozen=True)
class Table:
    """A table definition: name, DDL schema, upsert key and date partition column."""

    name: str
    schema: str
    key: tuple[str, ...] = ()
    day_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(struct_type(self.schema).names)

    def extended(self, extra_columns: str) -> Table:
        """Return a copy with extra columns, which read as null for rows written without them."""
        return replace(self, schema=f"{self.schema}, {extra_columns}")


PETS = Table(
    "pets",
    "file_id bigint, pet_no int, name string, species string, favfoods string, birthyear int,"
    " photo string",
)

DAILY_VALUES = Table(
    "daily_values",
    "nutrient string, value double, unit string, fetched_at timestamp_ntz, file_id bigint",
    key=("nutrient",),
)
FOODS = Table(
    "foods",
    "id bigint, name string, manufacturer string, serving_value double, serving_unit string,"
    " calories_total int, calories_fat int, file_id bigint, food_no int",
    key=("id",),
)
FOOD_NUTRIENTS = Table(
    "food_nutrients", "food_id bigint, nutrient string, value double"
)
FOOD_MICROS = Table(
    "food_micros", "food_id bigint, type string, name string, value double"
)

_SENSOR_SCHEMA = (
    "id string, room_id string, noted_date date, temp double, out_in string"
)
TEMPERATURE_THRESHOLDS = Table("temperature_thresholds", _SENSOR_SCHEMA)
APPENDED_CALENDAR = Table("appended_calendar", _SENSOR_SCHEMA)
TEMPERATURE_CALENDAR = Table(
    "temperature_calendar",
    "id string, noted_date date, temp double, room_id string",
    day_column="noted_date",
)

USER_SESSIONS = Table(
    "user_sessions",
    "session_id string, user_id string, start_time timestamp_ntz, end_time timestamp_ntz,"
    " pages_visited string, device string, actions string",
    key=("session_id",),
)
EVENT_LOGS = Table(
    "event_logs",
    "event_id string, event_time timestamp_ntz, event_type string, details string",
    key=("event_id",),
)
SUPPORT_TICKETS = Table(
    "support_tickets",
    "ticket_id string, user_id string, status string, issue_type string, messages string,"
    " created_at timestamp_ntz, updated_at timestamp_ntz",
    key=("ticket_id",),
)
USER_RECOMMENDATIONS = Table(
    "user_recommendations",
    "user_id string, recommended_products string, last_updated timestamp_ntz",
    key=("user_id",),
)
MODERATION_QUEUE = Table(
    "moderation_queue",
    "review_id string, user_id string, product_id string, review_text string, rating int,"
    " moderation_status string, flags string, submitted_at timestamp_ntz",
    key=("review_id",),
)

SUPPORT_STATS = Table(
    "support_stats",
    "status string, issue_type string, ticket_count bigint, avg_resolution_seconds double,"
    " max_resolution_seconds double",
)
USER_ACTIVITY = Table(
    "user_activity",
    "user_id string, session_count bigint, total_seconds double, popular_pages array<string>,"
    " popular_actions array<string>",
)

DAILY_TABLES = (
    PETS,
    DAILY_VALUES,
    FOODS,
    FOOD_NUTRIENTS,
    FOOD_MICROS,
    TEMPERATURE_THRESHOLDS,
    APPENDED_CALENDAR,
    TEMPERATURE_CALENDAR,
    USER_SESSIONS,
    EVENT_LOGS,
    SUPPORT_TICKETS,
    USER_RECOMMENDATIONS,
    MODERATION_QUEUE,
    SUPPORT_STATS,
    USER_ACTIVITY,
)


def build_file_quarantine_table(load_name: str) -> Table:
    """Return a load's quarantine table for invalid files, keyed by file ID to deduplicate redeliveries."""
    return Table(
        f"{load_name}_quarantine",
        "file_id bigint, fetched_at timestamp_ntz, reason string, body string",
        key=("file_id",),
    )
