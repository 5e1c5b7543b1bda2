"""DuckDB SQL implementations of the replication queries."""

from millrace.queries.shared_sql import (
    as_json,
    try_parse_json,
    percentile,
    seconds_between,
    utc,
)

# Source name -> (key field, version field, cursor fields, required fields, timestamp fields).
_SOURCE_FIELDS = {
    "session_docs": (
        "session_id",
        "start_time",
        ["start_time"],
        ["session_id", "user_id"],
        ["start_time", "end_time"],
    ),
    "event_docs": (
        "event_id",
        "event_time",
        ["event_time"],
        ["event_id"],
        ["event_time"],
    ),
    "ticket_docs": (
        "ticket_id",
        "updated_at",
        ["created_at", "updated_at"],
        ["ticket_id"],
        ["created_at", "updated_at"],
    ),
    "recommendation_docs": (
        "user_id",
        "last_updated",
        ["last_updated"],
        ["user_id"],
        ["last_updated"],
    ),
    "review_docs": (
        "review_id",
        "submitted_at",
        ["submitted_at"],
        ["review_id"],
        ["submitted_at"],
    ),
}


def valid_document_predicate(source: str) -> str:
    """Build a predicate checking that required fields are present and non-null timestamps are valid."""
    *_, required_fields, timestamp_fields = _SOURCE_FIELDS[source]
    conditions = [f"{field} IS NOT NULL" for field in required_fields]
    conditions += [
        f"({field} IS NULL OR {utc(field)} IS NOT NULL)" for field in timestamp_fields
    ]
    return " AND ".join(conditions)


def newest(source: str, condition: str) -> str:
    """Build a subquery that filters by `condition` and keeps the latest document per key."""
    key_field, version_field, *_ = _SOURCE_FIELDS[source]
    return f"""(SELECT *, count(*) OVER (PARTITION BY {key_field}) AS versions FROM {source}
        WHERE {condition} QUALIFY 1 = row_number() OVER (
            PARTITION BY {key_field} ORDER BY {version_field} DESC NULLS LAST, object_id DESC))"""


def _after_cursor_predicate(source: str, cursor: str = "'1970-01-01'") -> str:
    return (
        "("
        + " OR ".join(f"{field} > {cursor}" for field in _SOURCE_FIELDS[source][2])
        + ")"
    )


def accepted_documents(source: str, condition: str = "true") -> str:
    """Build a subquery that deduplicates documents matching `condition`, then drops invalid ones."""
    latest_sql = newest(source, f"{_after_cursor_predicate(source)} AND {condition}")
    return f"(SELECT * FROM {latest_sql} WHERE {valid_document_predicate(source)})"


def _documents_after_two_runs(source: str) -> str:
    first_run = accepted_documents(source, "inserted_at < '2026-03-01'")
    second_run = accepted_documents(source)
    return f"""(FROM {second_run} UNION ALL
        SELECT * FROM {first_run} a ANTI JOIN {second_run} b USING ({_SOURCE_FIELDS[source][0]}))"""


def _max_valid_cursor(source: str) -> str:
    max_exprs = [
        f"max({field}) FILTER ({utc(field)} IS NOT NULL)"
        for field in _SOURCE_FIELDS[source][2]
    ]
    return f"greatest({', '.join(max_exprs)})"


def upsert_sessions_sql(documents_sql: str) -> str:
    return f"""
    WITH batch AS {documents_sql}
    SELECT * FROM user_sessions ANTI JOIN batch USING (session_id)
    UNION ALL SELECT session_id, user_id, {utc("start_time")}, {utc("end_time")},
        {as_json("pages_visited")}, {as_json("device")}, {as_json("actions")} FROM batch"""


def upsert_reviews_sql(documents_sql: str) -> str:
    return f"""
    WITH batch AS {documents_sql}
    SELECT * FROM moderation_queue ANTI JOIN batch USING (review_id)
    UNION ALL SELECT review_id, s.user_id, s.product_id, b.review_text, b.rating,
        b.moderation_status, {as_json("b.flags")}, s.submitted_at
    FROM moderation_queue s JOIN batch b USING (review_id)
    UNION ALL SELECT review_id, user_id, product_id, review_text, rating, moderation_status,
        {as_json("flags")}, {utc("submitted_at")}
    FROM batch ANTI JOIN moderation_queue USING (review_id)"""


def ticket_rows(documents_sql: str) -> str:
    return f"""
    SELECT ticket_id, user_id, status, issue_type, {as_json("messages")} AS messages,
        {utc("created_at")} AS created_at, {utc("updated_at")} AS updated_at FROM {documents_sql}"""


def upsert_tickets_sql(documents_sql: str) -> str:
    return f"""
    WITH batch AS ({ticket_rows(documents_sql)})
    SELECT * FROM support_tickets ANTI JOIN batch USING (ticket_id)
    UNION ALL
    SELECT ticket_id, s.user_id, b.status, b.issue_type, b.messages, s.created_at, b.updated_at
    FROM support_tickets s JOIN batch b USING (ticket_id)
    UNION ALL SELECT * FROM batch ANTI JOIN support_tickets USING (ticket_id)"""


REPLICATED_SESSIONS = upsert_sessions_sql(accepted_documents("session_docs"))

REPLICATED_REVIEWS = upsert_reviews_sql(accepted_documents("review_docs"))

REPLICATED_TICKETS = upsert_tickets_sql(accepted_documents("ticket_docs"))

REPLICATED_EVENTS = f"""
SELECT event_id, {utc("event_time")} AS event_time, event_type, coalesce(details, 'null') AS details
FROM {_documents_after_two_runs("event_docs")}
"""

REPLICATED_RECOMMENDATIONS = f"""
SELECT user_id, {as_json("recommended_products")} AS recommended_products,
    {utc("last_updated")} AS last_updated
FROM {_documents_after_two_runs("recommendation_docs")}
"""


def _report_sql(source: str, table: str, existing_keys_sql: str) -> str:
    return f"""
    SELECT '{table}' AS table_name,
        (SELECT count(*) FROM {source} WHERE {_after_cursor_predicate(source)}) AS extracted,
        coalesce(sum(versions - 1), 0)::BIGINT AS superseded,
        count(*) FILTER (NOT ok) AS rejected,
        count(*) FILTER (ok AND NOT known) AS inserted,
        count(*) FILTER (ok AND known) AS updated,
        count(*) FILTER (ok AND NOT known) + (SELECT count(*) FROM ({existing_keys_sql})) AS rows_after
    FROM (
        SELECT versions, {valid_document_predicate(source)} AS ok, {_SOURCE_FIELDS[source][0]} IN ({existing_keys_sql}) AS known
        FROM {newest(source, _after_cursor_predicate(source))}
    )"""


# (source name, target table, query for the keys in the target before replication).
_TARGETS = [
    ("session_docs", "user_sessions", "SELECT session_id FROM user_sessions"),
    ("event_docs", "event_logs", "SELECT '' WHERE false"),
    ("ticket_docs", "support_tickets", "SELECT ticket_id FROM support_tickets"),
    ("recommendation_docs", "user_recommendations", "SELECT '' WHERE false"),
    ("review_docs", "moderation_queue", "SELECT review_id FROM moderation_queue"),
]

REPLICATION_REPORT = " UNION ALL ".join(_report_sql(*target) for target in _TARGETS)


def _daily_reports_sql(source: str, table: str, existing_keys_sql: str) -> str:
    key_field = _SOURCE_FIELDS[source][0]
    return f"""(
    WITH runs(run_date, visible_until) AS (
        VALUES (DATE '2026-03-29', TIMESTAMP '2026-03-30'), (DATE '2026-03-30', TIMESTAMP '2026-03-31'),
            (DATE '2026-03-31', TIMESTAMP 'infinity')
    ), reached AS (
        SELECT run_date, visible_until, greatest('1970-01-01', {_max_valid_cursor(source)}) AS cursor_after
        FROM runs LEFT JOIN {source} ON inserted_at < visible_until GROUP BY ALL
    ), cursors AS (
        SELECT *, lag(cursor_after, 1, '1970-01-01') OVER (ORDER BY run_date) AS cursor_before FROM reached
    ), winners AS (
        SELECT run_date, {key_field}, {valid_document_predicate(source)} AS ok, count(*) OVER versions_of_key AS versions
        FROM cursors JOIN {source} ON inserted_at < visible_until AND {_after_cursor_predicate(source, "cursor_before")}
        WINDOW versions_of_key AS (PARTITION BY run_date, {key_field})
        QUALIFY 1 = row_number() OVER (
            versions_of_key ORDER BY {_SOURCE_FIELDS[source][1]} DESC NULLS LAST, object_id DESC)
    ), judged AS (
        SELECT *, {key_field} IN ({existing_keys_sql})
            OR run_date > min(run_date) FILTER (ok) OVER (PARTITION BY {key_field}) AS known
        FROM winners
    )
    SELECT run_date, '{table}' AS table_name, cursor_before, cursor_after,
        coalesce(sum(versions), 0)::BIGINT AS extracted, coalesce(sum(versions - 1), 0)::BIGINT AS superseded,
        count(*) FILTER (NOT ok) AS rejected, count(*) FILTER (ok AND NOT known) AS inserted,
        count(*) FILTER (ok AND known) AS updated,
        sum(inserted) OVER (ORDER BY run_date)::BIGINT + (SELECT count(*) FROM ({existing_keys_sql})) AS rows_after
    FROM cursors LEFT JOIN judged USING (run_date) GROUP BY run_date, cursor_before, cursor_after)"""


DAILY_REPLICATION_REPORTS = " UNION ALL ".join(
    _daily_reports_sql(*target) for target in _TARGETS
)


def _json_leaves(text: str) -> str:
    return f"(SELECT list((fullkey, type, atom) ORDER BY fullkey) FROM json_tree({try_parse_json(text)}))"


TICKET_UPSERT_PLAN = f"""
WITH batch AS ({ticket_rows(accepted_documents("ticket_docs"))})
SELECT ticket_id, CASE
        WHEN s.ticket_id IS NULL THEN 'insert'
        WHEN b.ticket_id IS NULL THEN 'untouched'
        WHEN s.status IS NOT DISTINCT FROM b.status AND s.issue_type IS NOT DISTINCT FROM b.issue_type
            AND s.updated_at IS NOT DISTINCT FROM b.updated_at AND s.thread = b.thread THEN 'same'
        ELSE 'update' END AS action,
    coalesce(b.updated_at < s.updated_at, false) AS goes_back,
    s.ticket_id IS NOT NULL AND b.ticket_id IS NOT NULL AND (
        s.user_id IS DISTINCT FROM b.user_id OR s.created_at IS DISTINCT FROM b.created_at
    ) AS ignored_change
FROM (SELECT *, {_json_leaves("coalesce(messages, 'null')")}::VARCHAR AS thread FROM support_tickets) s
FULL JOIN (SELECT *, {_json_leaves("messages")}::VARCHAR AS thread FROM batch) b USING (ticket_id)
"""

DOCUMENT_VALIDATION_ERRORS = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, object_id, '{field}' AS field, '{error_type}' AS problem,
        {field} AS raw_value FROM {source} WHERE {condition}"""
    for source, (*_, required_fields, timestamp_fields) in _SOURCE_FIELDS.items()
    for field, error_type, condition in [
        *[(field, "required", f"{field} IS NULL") for field in required_fields],
        *[
            (field, "bad_time", f"{field} IS NOT NULL AND {utc(field)} IS NULL")
            for field in timestamp_fields
        ],
    ]
)

EXTRACTED_CHANGES = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, {key_field} AS doc_key, object_id, {version_field} AS version, versions,
        (SELECT greatest('2026-03-01', {_max_valid_cursor(source)}) FROM {source}) AS next_cursor
    FROM {newest(source, _after_cursor_predicate(source, "'2026-03-01'"))} WHERE {key_field} IS NOT NULL"""
    for source, (key_field, version_field, *_) in _SOURCE_FIELDS.items()
)

CURSOR_MISSES = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, arrival_day, cursor_text, count(*) AS documents,
        count(*) FILTER ({_after_cursor_predicate(source, "cursor_text")} IS NOT TRUE) AS missed
    FROM {source} JOIN (
        SELECT arrival_day, (
            SELECT greatest('1970-01-01', {_max_valid_cursor(source)})
            FROM {source} WHERE inserted_at < arrival_day
        ) AS cursor_text FROM (SELECT DISTINCT inserted_at::DATE AS arrival_day FROM {source})
    ) ON inserted_at::DATE = arrival_day GROUP BY arrival_day, cursor_text"""
    for source in _SOURCE_FIELDS
)

_LAGS = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, {seconds_between("own_time", "inserted_at")} AS lag
    FROM (SELECT *, greatest({", ".join(map(utc, cursor_fields))}) AS own_time FROM {source})"""
    for source, (_, _, cursor_fields, *_) in _SOURCE_FIELDS.items()
)

ARRIVAL_LAG = f"""
SELECT source, len(lags) AS documents, {percentile("lags", 50)} AS p50_seconds,
    {percentile("lags", 95)} AS p95_seconds, {percentile("lags", 99)} AS p99_seconds
FROM (SELECT source, list_sort(list(lag)) AS lags FROM ({_LAGS}) WHERE lag IS NOT NULL GROUP BY source)
"""

EVENTS_NEWEST_FIRST = """
SELECT row_number() OVER (ORDER BY event_time DESC NULLS LAST, object_id DESC) AS sort_position,
    object_id, event_id, event_time, event_type
FROM event_docs
"""

DETAILS_PROFILE = f"""
WITH documents AS (
    SELECT *, {try_parse_json("details")} AS whole FROM event_docs
), observations AS (
    SELECT event_type, inserted_at, member.key AS field, member.type AS found
    FROM (FROM documents WHERE json_type(whole) = 'OBJECT') JOIN json_each(whole) AS member ON true
    QUALIFY row_number() OVER (PARTITION BY object_id, member.key ORDER BY member.id DESC) = 1
    UNION ALL SELECT event_type, inserted_at, NULL,
        CASE WHEN details IS NULL THEN 'absent' ELSE coalesce(json_type(whole), 'invalid') END
    FROM documents WHERE json_type(whole) IS DISTINCT FROM 'OBJECT'
)
SELECT event_type, field, CASE
        WHEN found = 'VARCHAR' THEN 'string'
        WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(found) END AS json_type,
    count(*) AS documents, min(inserted_at) AS first_seen, max(inserted_at) AS last_seen
FROM observations GROUP BY ALL
"""
