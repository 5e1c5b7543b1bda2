"""Explicit schemas for the feeds and collections. Schema inference is never used."""

from __future__ import annotations

LANDED_FILE_SCHEMA = "file_id bigint, fetched_at timestamp_ntz, body string"

SENSOR_RECORD_SCHEMA = (
    "line_no bigint, id string, room_id string, noted_date string, temp string, out_in string,"
    " landed_at timestamp_ntz"
)

# Document schema for each collection. Timestamps are strings, and `details` is a JSON string.
DOCUMENT_SCHEMAS = {
    "session_docs": (
        "session_id string, user_id string, start_time string, end_time string,"
        " pages_visited array<string>,"
        " device struct<device_id: string, kind: string, os: string, browser: string>,"
        " actions array<string>"
    ),
    "event_docs": "event_id string, event_time string, event_type string, details string",
    "ticket_docs": (
        "ticket_id string, user_id string, status string, issue_type string,"
        " messages array<struct<sender: string, message: string, sent_at: string>>,"
        " created_at string, updated_at string"
    ),
    "recommendation_docs": (
        "user_id string, recommended_products array<string>, last_updated string"
    ),
    "review_docs": (
        "review_id string, user_id string, product_id string, review_text string, rating int,"
        " moderation_status string, flags array<string>, submitted_at string"
    ),
}

SOURCE_SCHEMAS = {
    "pet_files": LANDED_FILE_SCHEMA,
    "nutrition_files": LANDED_FILE_SCHEMA,
    "temperature_readings": SENSOR_RECORD_SCHEMA,
    **{
        name: f"object_id string, {fields}, inserted_at timestamp_ntz"
        for name, fields in DOCUMENT_SCHEMAS.items()
    },
}
