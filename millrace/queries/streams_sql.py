"""Expected final results of the streaming jobs, as DuckDB batch queries over the full input."""

from millrace.queries import feeds_sql, temperature_sql
from millrace.queries.marts_sql import support_stats
from millrace.queries.replication_sql import (
    newest,
    upsert_reviews_sql,
    upsert_sessions_sql,
    valid_document_predicate,
    upsert_tickets_sql,
)
from millrace.queries.shared_sql import as_json, get_json_string, utc

PET_ROWS = feeds_sql.PET_ROWS

EXTREME_DAY_RANKING = temperature_sql.EXTREME_DAY_RANKING

LATEST_EVENTS = f"""
SELECT event_id, {utc("event_time")} AS event_time, event_type, coalesce(details, 'null') AS details
FROM {newest("event_docs", "event_time IS NOT NULL AND " + valid_document_predicate("event_docs"))}
"""

LATEST_SESSIONS = upsert_sessions_sql(
    newest(
        "session_docs",
        f"start_time IS NOT NULL AND {valid_document_predicate('session_docs')}",
    )
)

LATEST_RECOMMENDATIONS = f"""
SELECT user_id, {as_json("recommended_products")} AS recommended_products,
    {utc("last_updated")} AS last_updated
FROM {newest("recommendation_docs", "last_updated IS NOT NULL AND " + valid_document_predicate("recommendation_docs"))}
"""

# Select only updatable columns: insert-only review and ticket columns depend on which version arrives first.
LATEST_REVIEW_CONTENT = f"""
SELECT review_id, review_text, rating, moderation_status, flags
FROM ({upsert_reviews_sql(newest("review_docs", "submitted_at IS NOT NULL AND " + valid_document_predicate("review_docs")))})
"""

_VALID_DATED_TICKET_PREDICATE = f"coalesce(created_at, updated_at) IS NOT NULL AND {valid_document_predicate('ticket_docs')}"

LATEST_TICKET_CONTENT = f"""
SELECT ticket_id, status, issue_type, messages, updated_at
FROM ({upsert_tickets_sql(newest("ticket_docs", _VALID_DATED_TICKET_PREDICATE))})
"""

CURRENT_SUPPORT_STATS = support_stats(
    f"""(SELECT status, issue_type, {utc("created_at")} AS created_at, {utc("updated_at")} AS updated_at
    FROM {newest("ticket_docs", _VALID_DATED_TICKET_PREDICATE)})"""
)

ROOM_WINDOWS = f"""{temperature_sql.READINGS_CTE}
SELECT room_id, time_bucket(INTERVAL 6 HOURS, noted_at) - to_hours(back) AS window_start,
    count(*) AS readings, min(temp) AS min_temp, avg(temp) AS avg_temp, max(temp) AS max_temp
FROM (
    SELECT *, unnest([0, 6, 12, 18]) AS back
    FROM (SELECT DISTINCT id, room_id, noted_at, temp FROM clean)
) GROUP BY room_id, window_start
"""

_EVENTS_CTE = f"""WITH timed AS (
    SELECT event_id, event_type, {utc("event_time")} AS happened_at,
        {get_json_string("details", "user_id")} AS user_id
    FROM event_docs WHERE event_id IS NOT NULL AND happened_at IS NOT NULL
)"""

HOURLY_EVENTS = f"""{_EVENTS_CTE}
SELECT date_trunc('hour', happened_at) AS hour_start, event_type,
    count(DISTINCT event_id) AS events, count(DISTINCT user_id) AS users
FROM timed GROUP BY hour_start, event_type
"""

EVENT_SESSIONS = f"""{_EVENTS_CTE}, pauses AS (
    SELECT *, happened_at - lag(happened_at) OVER (PARTITION BY user_id ORDER BY happened_at) AS pause
    FROM timed WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
        OVER (PARTITION BY user_id ORDER BY happened_at) AS session
    FROM pauses
)
SELECT user_id, min(happened_at) AS started_at, max(happened_at) AS ended_at,
    count(DISTINCT event_id) AS events
FROM numbered GROUP BY user_id, session
"""
