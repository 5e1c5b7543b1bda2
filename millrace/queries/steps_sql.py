"""DuckDB SQL equivalents of the individual job steps, except those that read XML."""

from millrace.queries import feeds_sql, marts_sql, temperature_sql
from millrace.queries.replication_sql import (
    accepted_documents,
    newest,
    upsert_sessions_sql,
    ticket_rows,
    upsert_tickets_sql,
)
from millrace.queries.shared_sql import (
    as_json,
    json_array_elements_text,
    json_array_elements_text_outer,
    percentile,
    seconds_between,
    utc,
)
from millrace.queries.temperature_sql import READINGS_CTE, extreme_days

_SENSOR_COLUMNS = "id, room_id, noted_date, temp, out_in"
_COMMON_COLUMNS = "landed_at, id, room_id, noted_at, temp, out_in"
_READING_COLUMNS = f"line_no, noted_date, {_COMMON_COLUMNS}"
_EXTREME_COLUMNS = f"noted_date, kind, line_no, {_COMMON_COLUMNS}"
_TICKET_CHANGED_PREDICATE = "(created_at > '2026-03-01' OR updated_at > '2026-03-01')"
_SESSION_BATCH = accepted_documents("session_docs", "start_time > '2026-03-01'")
_TICKET_BATCH = accepted_documents("ticket_docs", _TICKET_CHANGED_PREDICATE)

RAW_DOCUMENTS = "FROM nutrition_files"

STORED_TICKETS = "FROM support_tickets"

WIDENED_CALENDAR = "SELECT id, room_id, noted_date, temp, NULL::VARCHAR AS out_in FROM temperature_calendar"

CLEAN_SENSOR_ROWS = f"{READINGS_CTE} SELECT {_SENSOR_COLUMNS} FROM clean"

CHANGED_TICKET_ROWS = ticket_rows(_TICKET_BATCH)

CALENDAR_WITH_UNTRIMMED_TAIL = f"""{READINGS_CTE}
SELECT * FROM temperature_calendar WHERE noted_date < '2026-03-26' OR noted_date IS NULL
UNION ALL SELECT id, noted_date, temp, room_id FROM clean WHERE noted_date >= '2026-03-26'
"""

MERGED_SESSIONS = upsert_sessions_sql(_SESSION_BATCH)

MERGED_TICKETS = upsert_tickets_sql(_TICKET_BATCH)

UNWEIGHTED_ACTIVITY = f"""
SELECT user_id, count(*) AS session_count, fsum({seconds_between("start_time", "end_time")}) AS total_seconds
FROM user_sessions GROUP BY user_id
"""

BOTH_EXTREMES_TABLES = f"""
SELECT *, 'temperature_thresholds' AS table_name FROM ({temperature_sql.THRESHOLDS})
UNION ALL SELECT *, 'appended_calendar' FROM ({temperature_sql.KEPT_READINGS})
"""

RECORDS_WITH_CSV_HEADERS = """
SELECT id, room_id AS "room_id/id", noted_date, temp, out_in AS "out/in" FROM temperature_readings
"""

EVENT_FIELDS = "SELECT event_id, event_time, event_type, details FROM event_docs"

DEVICES = "SELECT object_id, device.* FROM session_docs"

SESSION_DOCUMENT_IDS = (
    "SELECT object_id, session_id, user_id, inserted_at FROM session_docs"
)

OPENING_MESSAGES = (
    "SELECT unnest(messages[1]) FROM ticket_docs WHERE messages[1] IS NOT NULL"
)

INDOOR_RECORDS = "FROM temperature_readings WHERE out_in = 'In'"

CLEAN_READINGS = f"{READINGS_CTE} SELECT {_READING_COLUMNS} FROM clean"

USABLE_READINGS = f"{READINGS_CTE} SELECT {_READING_COLUMNS} FROM usable"

TRIMMED_READINGS = f"{READINGS_CTE} SELECT {_READING_COLUMNS} FROM kept"

RECENT_READINGS = f"{CLEAN_READINGS} WHERE noted_date >= '2026-03-26'"

CHANGED_EVENTS = "FROM event_docs WHERE event_time > '2026-03-01'"

CHANGED_TICKETS = f"""
SELECT * REPLACE (to_json(messages)::VARCHAR AS messages) FROM ticket_docs WHERE {_TICKET_CHANGED_PREDICATE}
"""

PET_ROWS = feeds_sql.PET_ROWS

PAGE_VISITS = f"SELECT session_id, unnest({json_array_elements_text('pages_visited')}) AS page FROM user_sessions"

CALENDAR_AND_TRIMMED_READINGS = f"{READINGS_CTE} FROM temperature_calendar UNION ALL SELECT id, noted_date, temp, room_id FROM kept"

SESSIONS_WITH_PAGES = f"SELECT session_id, unnest({json_array_elements_text_outer('pages_visited')}) AS page FROM user_sessions"

SESSION_PAIRINGS = f"""
SELECT session_id, user_id, page, action, count(*) AS pairs
FROM {marts_sql.page_action_rows("user_sessions")} GROUP BY ALL
"""

READINGS_WITH_BOUNDS = (
    f"{READINGS_CTE} SELECT line_no, temp, p5 AS low, p95 AS high FROM bounded"
)

DAILY_MINIMA = f"""{READINGS_CTE} SELECT {_EXTREME_COLUMNS} FROM (SELECT *, 'min' AS kind FROM clean)
QUALIFY row_number() OVER (PARTITION BY noted_date ORDER BY temp, line_no) = 1
"""

DAILY_MAXIMA = f"""{READINGS_CTE} SELECT {_EXTREME_COLUMNS} FROM (SELECT *, 'max' AS kind FROM clean)
QUALIFY row_number() OVER (PARTITION BY noted_date ORDER BY temp DESC, line_no) = 1
"""

EXTREME_RECORDS = f"""
FROM temperature_readings
WHERE line_no IN (SELECT line_no FROM ({DAILY_MINIMA}) UNION SELECT line_no FROM ({DAILY_MAXIMA}))
"""

MATCHED_SESSION_KEYS = f"""
SELECT session_id, s.session_id IS NOT NULL AS is_stored, b.session_id IS NOT NULL AS in_batch
FROM user_sessions s FULL JOIN {_SESSION_BATCH} b USING (session_id)
"""

SESSION_LENGTHS = f"SELECT session_id, {seconds_between('start_time', 'end_time')} AS seconds FROM user_sessions"

SESSION_LENGTH_PERCENTILES = f"""
SELECT {percentile("lengths", 5)} AS p5, {percentile("lengths", 50)} AS p50,
    {percentile("lengths", 95)} AS p95
FROM (SELECT list_sort(list(seconds)) AS lengths FROM ({SESSION_LENGTHS}) WHERE seconds IS NOT NULL)
"""

TICKET_COUNTS = (
    f"SELECT status, issue_type, ticket_count FROM ({marts_sql.SUPPORT_STATS})"
)

MEAN_RESOLUTION = f"SELECT status, issue_type, avg_resolution_seconds FROM ({marts_sql.SUPPORT_STATS})"

LONGEST_RESOLUTION = f"SELECT status, issue_type, max_resolution_seconds FROM ({marts_sql.SUPPORT_STATS})"

WEIGHTED_SECONDS = f"SELECT user_id, total_seconds FROM ({marts_sql.USER_ACTIVITY})"

DISTINCT_ACTIONS = f"SELECT user_id, {as_json('popular_actions')} AS actions FROM ({marts_sql.USER_ACTIVITY})"

LATEST_EVENT_DOCUMENTS = (
    f"SELECT event_id, * EXCLUDE (event_id) FROM {newest('event_docs', 'true')}"
)

SORTED_EVENTS = "FROM event_docs ORDER BY event_time DESC NULLS LAST, object_id DESC"

COLDEST_DAYS = f"{READINGS_CTE} SELECT {_EXTREME_COLUMNS}, place FROM {extreme_days('kept')} WHERE kind = 'coldest'"

HOTTEST_DAYS = f"{READINGS_CTE} SELECT {_EXTREME_COLUMNS}, place FROM {extreme_days('kept')} WHERE kind = 'hottest'"

PARSED_TEMPERATURES = f"""{READINGS_CTE}
SELECT line_no, raw.temp, typed.temp AS number FROM temperature_readings raw JOIN typed USING (line_no)
"""

READING_TIMES = f"{READINGS_CTE} SELECT line_no, noted_at FROM typed"

READING_DAYS = f"{READINGS_CTE} SELECT line_no, noted_date FROM typed"

LOOKBACK_CUTOFFS = (
    "SELECT line_no, landed_at::DATE - 3 AS cutoff FROM temperature_readings"
)

FAVOURITE_FOODS_JSON = f"SELECT file_id, pet_no, favfoods FROM ({PET_ROWS})"

SESSION_JSON_FIELDS = f"""
SELECT object_id, {as_json("pages_visited")} AS pages_visited, {as_json("device")} AS device,
    {as_json("actions")} AS actions
FROM session_docs
"""

SESSION_UTC_TIMES = f"""
SELECT object_id, {utc("start_time")} AS start_time, {utc("end_time")} AS end_time FROM session_docs
"""
