"""DuckDB SQL implementations of the data mart queries."""

from millrace.queries.replication_sql import (
    REPLICATED_EVENTS,
    newest,
    upsert_sessions_sql,
    valid_document_predicate,
)
from millrace.queries.shared_sql import (
    json_array_elements_text,
    json_array_elements_text_outer,
    json_array_elements,
    try_parse_json,
    percentile,
    seconds_between,
    get_json_string,
    json_string_or_null,
    utc,
    get_json_value,
)

_SESSION_SECONDS = seconds_between("start_time", "end_time")
_RESOLUTION_SECONDS = seconds_between("created_at", "updated_at")


def page_action_rows(sessions_table: str) -> str:
    """Build a subquery that explodes each session into the cross product of its pages and actions."""
    return f"""(
        SELECT * EXCLUDE (actions), unnest(actions) AS action FROM (
            SELECT session_id, user_id, {_SESSION_SECONDS} AS seconds,
                {json_array_elements_text_outer("actions")} AS actions,
                unnest({json_array_elements_text_outer("pages_visited")}) AS page
            FROM {sessions_table}))"""


def _user_activity_sql(sessions_table: str) -> str:
    return f"""
    SELECT user_id, count(*) AS session_count, fsum(seconds) AS total_seconds,
        list(DISTINCT page ORDER BY page NULLS LAST) AS popular_pages,
        list(DISTINCT action ORDER BY action NULLS LAST) AS popular_actions
    FROM {page_action_rows(sessions_table)} GROUP BY user_id"""


def support_stats(tickets_table: str) -> str:
    return f"""
    SELECT status, issue_type, count(*) AS ticket_count,
        avg({_RESOLUTION_SECONDS}) AS avg_resolution_seconds,
        max({_RESOLUTION_SECONDS}) AS max_resolution_seconds
    FROM {tickets_table} GROUP BY status, issue_type"""


def _top_five_sql(column: str) -> str:
    return f"""coalesce((
        SELECT list(item ORDER BY n DESC, item)[:5] FROM (
            SELECT user_id, item, count(*) AS n
            FROM (SELECT user_id, unnest({json_array_elements_text(column)}) AS item FROM user_sessions)
            WHERE item IS NOT NULL GROUP BY user_id, item
        ) counted WHERE counted.user_id IS NOT DISTINCT FROM totals.user_id), [])"""


SUPPORT_STATS = support_stats("support_tickets")

USER_ACTIVITY = _user_activity_sql("user_sessions")

RANKED_ACTIVITY = f"""
SELECT *, {_top_five_sql("pages_visited")} AS popular_pages, {_top_five_sql("actions")} AS popular_actions
FROM (
    SELECT user_id, count(*) AS session_count, fsum({_SESSION_SECONDS}) AS total_seconds
    FROM user_sessions GROUP BY user_id
) totals
"""

ACTIVITY_AFTER_REPLICATION = f"""
WITH accepted AS (
    FROM {newest("session_docs", "start_time > '2026-02-25'")} WHERE {valid_document_predicate("session_docs")}
), affected AS (
    SELECT user_id FROM accepted
    UNION SELECT user_id FROM user_sessions SEMI JOIN accepted USING (session_id)
), replicated AS ({upsert_sessions_sql("(FROM accepted)")})
SELECT *, EXISTS (FROM affected WHERE affected.user_id IS NOT DISTINCT FROM mart.user_id) AS refreshed
FROM ({_user_activity_sql("replicated")}) mart
"""

USER_OVERVIEW = f"""
SELECT user_id, coalesce(sessions, 0) AS sessions, last_session_at, coalesce(tickets, 0) AS tickets,
    coalesce(open_tickets, 0) AS open_tickets, coalesce(reviews, 0) AS reviews, avg_rating,
    coalesce(len(recommended_products), 0)::INT AS recommended
FROM (
    SELECT user_id FROM user_sessions UNION SELECT user_id FROM support_tickets
    UNION SELECT user_id FROM moderation_queue UNION SELECT user_id FROM recommendation_docs
) LEFT JOIN (
    SELECT user_id, count(*) AS sessions, max(start_time) AS last_session_at
    FROM user_sessions GROUP BY user_id
) USING (user_id) LEFT JOIN (
    SELECT user_id, count(*) AS tickets,
        count(*) FILTER (status IS NULL OR status NOT IN ('resolved', 'closed')) AS open_tickets
    FROM support_tickets GROUP BY user_id
) USING (user_id) LEFT JOIN (
    SELECT user_id, count(*) AS reviews, avg(rating) FILTER (rating BETWEEN 1 AND 5) AS avg_rating
    FROM moderation_queue GROUP BY user_id
) USING (user_id)
LEFT JOIN {newest("recommendation_docs", utc("last_updated") + " IS NOT NULL")} USING (user_id)
WHERE user_id IS NOT NULL
"""

LINKED_USER_GROUPS = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, nullif(device.device_id, '') AS device_id
    FROM session_docs WHERE user_id IS NOT NULL
), reached(user_id, origin) AS (
    SELECT user_id, user_id FROM uses
    UNION SELECT there.user_id, origin
    FROM reached JOIN uses here USING (user_id) JOIN uses there USING (device_id)
    WHERE origin < there.user_id
)
SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY user_id
"""

PURCHASE_FUNNEL = f"""
SELECT start_day, device_kind, count(*) AS sessions,
    count(*) FILTER (trail LIKE '%v%') AS viewed,
    count(*) FILTER (trail LIKE '%v%a%') AS carted,
    count(*) FILTER (trail LIKE '%v%a%c%') AS checked_out,
    count(*) FILTER (trail LIKE '%v%a%c%p%') AS purchased
FROM (
    SELECT start_time::DATE AS start_day,
        coalesce({get_json_string("device", "kind")}, {json_string_or_null(try_parse_json("device"))}) AS device_kind,
        array_to_string([
            step[1] FOR step IN {json_array_elements_text("actions")}
            IF step IN ('view_product', 'add_to_cart', 'checkout', 'purchase')
        ], '') AS trail
    FROM user_sessions
) GROUP BY start_day, device_kind
"""

PEAK_CONCURRENCY = """
WITH spans AS (
    SELECT start_time, end_time FROM user_sessions WHERE end_time > start_time
), instants AS (
    SELECT instant, started, count(*) AS open
    FROM (SELECT start_time AS instant, count(*) AS started FROM spans GROUP BY start_time)
    JOIN spans ON start_time <= instant AND instant < end_time GROUP BY instant, started
)
SELECT instant::DATE AS start_day, sum(started)::BIGINT AS started, max(open) AS peak_open,
    first(instant ORDER BY open DESC, instant) AS peak_at
FROM instants GROUP BY start_day
"""

RETENTION_COHORTS = """
WITH weeks AS (
    SELECT user_id, date_trunc('week', start_time)::DATE AS week,
        min(date_trunc('week', start_time)::DATE) OVER (PARTITION BY user_id) AS cohort_week
    FROM user_sessions WHERE user_id IS NOT NULL AND start_time IS NOT NULL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset,
    count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM weeks JOIN (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY cohort_week
) USING (cohort_week) GROUP BY cohort_week, week, cohort_users
"""

PAGE_ACTION_PAIRS = f"""
SELECT page, action, count(*) AS pair_count, count(DISTINCT session_id) AS sessions,
    count(DISTINCT user_id) AS users
FROM {page_action_rows("user_sessions")} GROUP BY page, action
"""

_CURRENT_EVENTS = f"""(
    SELECT event_id, event_type, {utc("event_time")} AS happened_at,
        {get_json_string("details", "user_id")} AS user_id,
        {get_json_string("details", "product_id")} AS product_id
    FROM {newest("event_docs", f"event_id IS NOT NULL AND {utc('event_time')} IS NOT NULL")})"""

SESSION_EVENT_COUNTS = f"""
SELECT session_id, count(event_id) AS events, count(*) FILTER (event_type = 'error') AS errors,
    max(happened_at) AS last_event_at
FROM user_sessions s LEFT JOIN {_CURRENT_EVENTS} e
    ON e.user_id = s.user_id AND happened_at BETWEEN start_time AND end_time
GROUP BY session_id
"""

RECOMMENDATION_CONVERSION = f"""
SELECT happened_at::DATE AS purchase_day, count(*) AS purchases, count(object_id) AS with_list,
    count(*) FILTER (list_contains(recommended_products, product_id)) AS hits
FROM (
    SELECT happened_at, product_id, object_id, recommended_products
    FROM {_CURRENT_EVENTS} e
    LEFT JOIN (SELECT *, {utc("last_updated")} AS listed_at FROM recommendation_docs) r
        ON r.user_id = e.user_id AND listed_at <= happened_at
    WHERE event_type = 'purchase' AND e.user_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY listed_at DESC, object_id DESC) = 1
) GROUP BY purchase_day
"""

_TICKET_VERSIONS = f"""WITH versions AS (
    SELECT ticket_id, object_id, status, issue_type, {utc("time_text")} AS changed_at
    FROM (SELECT *, coalesce(updated_at, created_at) AS time_text FROM ticket_docs)
    WHERE ticket_id IS NOT NULL AND changed_at IS NOT NULL
)"""

STATUS_HISTORY = f"""{_TICKET_VERSIONS}, changes AS (
    SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS starts
    FROM versions WINDOW w AS (PARTITION BY ticket_id ORDER BY changed_at, object_id)
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY ticket_id ORDER BY changed_at, object_id) AS period
    FROM changes
)
SELECT ticket_id, period::INT AS period_no, status, min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY ticket_id ORDER BY period) AS valid_to,
    count(*) AS versions
FROM numbered GROUP BY ticket_id, period, status
"""

DAILY_BACKLOG = f"""{_TICKET_VERSIONS}, states AS (
    SELECT * FROM (SELECT DATE '2026-02-01' + n::INT AS backlog_day FROM range(59) AS days(n))
    JOIN versions ON changed_at < backlog_day + 1
    QUALIFY 1 = row_number() OVER (
        PARTITION BY backlog_day, ticket_id ORDER BY changed_at DESC, object_id DESC)
)
SELECT backlog_day, issue_type, count(*) AS open_tickets, min(changed_at) AS oldest_change_at
FROM states WHERE status IS NULL OR status NOT IN ('resolved', 'closed')
GROUP BY backlog_day, issue_type
"""

FIRST_RESPONSE_TIMES = f"""
WITH sent AS (
    SELECT ticket_id, sender, {utc("time_text")} AS sent_at FROM (
        SELECT ticket_id, message->>'$.sender' AS sender, message->>'$.sent_at' AS time_text
        FROM (SELECT ticket_id, unnest({json_array_elements("messages")}) AS message FROM support_tickets))
), questions AS (
    SELECT ticket_id, min(sent_at) AS asked_at FROM sent WHERE sender = 'user' GROUP BY ticket_id
), replies AS (
    SELECT ticket_id, min({seconds_between("asked_at", "sent_at")}) AS wait
    FROM sent JOIN questions USING (ticket_id)
    WHERE sender = 'support' AND sent_at >= asked_at GROUP BY ticket_id
)
SELECT issue_type, count(*) AS tickets, count(asked_at) AS asked, count(wait) AS answered,
    avg(wait) AS avg_wait_seconds, max(wait) AS max_wait_seconds
FROM support_tickets LEFT JOIN questions USING (ticket_id) LEFT JOIN replies USING (ticket_id)
GROUP BY issue_type
"""

RESOLUTION_PERCENTILES = f"""
SELECT * EXCLUDE (times),
    list_avg([t FOR t IN times IF t BETWEEN p5_seconds AND p95_seconds]) AS trimmed_avg_seconds
FROM (
    SELECT *, len(times) AS tickets, {percentile("times", 5)} AS p5_seconds,
        {percentile("times", 50)} AS p50_seconds, {percentile("times", 95)} AS p95_seconds
    FROM (
        SELECT status, issue_type, list_sort(list({_RESOLUTION_SECONDS})) AS times
        FROM support_tickets WHERE created_at IS NOT NULL AND updated_at IS NOT NULL
        GROUP BY status, issue_type))
"""

PRODUCT_REVIEW_STATS = """
WITH votes AS (
    SELECT review_id, rating AS vote FROM moderation_queue
    WHERE moderation_status = 'approved' AND user_id IS NOT NULL AND rating BETWEEN 1 AND 5
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id, user_id ORDER BY submitted_at DESC NULLS LAST, review_id DESC)
)
SELECT product_id, count(*) AS reviews,
    count(*) FILTER (moderation_status = 'approved') AS approved,
    count(*) FILTER (moderation_status = 'rejected') AS rejected,
    count(vote) AS voters, avg(vote) AS avg_rating
FROM moderation_queue LEFT JOIN votes USING (review_id)
WHERE product_id IS NOT NULL GROUP BY product_id
"""

FLAG_STATS = f"""
SELECT flag, count(*) AS reviews,
    count(*) FILTER (moderation_status = 'approved') AS approved,
    count(*) FILTER (moderation_status = 'rejected') AS rejected,
    count(*) FILTER (moderation_status = 'pending') AS pending,
    rejected / nullif(approved + rejected, 0) AS rejection_rate,
    min(submitted_at) FILTER (moderation_status = 'pending') AS oldest_pending_at
FROM moderation_queue LEFT JOIN (
    SELECT review_id, unnest(list_distinct({json_array_elements_text("flags")})) AS flag FROM moderation_queue
) USING (review_id) GROUP BY flag
"""

DAILY_PRODUCT_SALES = rf"""
WITH purchases AS (
    SELECT event_time::DATE AS sale_day, {get_json_string("details", "product_id")} AS product_id,
        {get_json_string("details", "user_id")} AS buyer, {get_json_value("details", "amount")} AS given
    FROM ({REPLICATED_EVENTS}) WHERE event_type = 'purchase'
), priced AS (
    SELECT *, CASE WHEN json_type(given) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            OR regexp_full_match({json_string_or_null("given")}, '[+-]?\d+(\.\d+)?')
        THEN try_cast(json_extract_string(given, '$') AS DOUBLE) END AS amount
    FROM purchases
)
SELECT sale_day, product_id, count(*) AS purchases,
    count(*) FILTER (isfinite(amount) IS NOT TRUE) AS unpriced, count(DISTINCT buyer) AS buyers,
    sum(amount) FILTER (isfinite(amount)) AS revenue
FROM priced GROUP BY ALL
"""

_ARRAY_ERROR_QUERIES = [
    f"""SELECT 'user_sessions' AS table_name, session_id AS row_key, '{column}' AS field,
        CASE coalesce(json_type({try_parse_json(column)}), 'broken')
            WHEN 'broken' THEN 'broken_json' WHEN 'NULL' THEN 'json_null' ELSE 'not_array' END AS problem,
        {column} AS raw_value
    FROM user_sessions WHERE {column} IS NOT NULL AND json_type({try_parse_json(column)}) IS DISTINCT FROM 'ARRAY'"""
    for column in ("pages_visited", "actions")
]
_DURATION_ERROR_QUERIES = [
    f"""SELECT '{table}', {key_col}, 'duration', if({end_col} < {start_col}, 'negative', 'missing_time'), NULL
    FROM {table} WHERE ({end_col} >= {start_col}) IS NOT TRUE"""
    for table, key_col, start_col, end_col in [
        ("user_sessions", "session_id", "start_time", "end_time"),
        ("support_tickets", "ticket_id", "created_at", "updated_at"),
    ]
]

MART_INPUT_ERRORS = " UNION ALL ".join(_ARRAY_ERROR_QUERIES + _DURATION_ERROR_QUERIES)
