"""DuckDB SQL equivalents of the temperature queries."""

from millrace.queries.shared_sql import percentile, null_if_missing


def _parse_sensor_timestamp(day_month_format: str) -> str:
    return rf"""(CASE WHEN regexp_full_match(noted_date, '\d\d?-\d\d?-\d{{4}} ([01]?\d|2[0-3]):\d\d')
        AND noted_date NOT LIKE '%-0000 %' THEN try_strptime(noted_date, '{day_month_format}-%Y %H:%M') END)"""


def _percentile_bounds(relation: str, group_keys: str = "") -> str:
    return f"""(SELECT *, {percentile("temps", 5)} AS p5, {percentile("temps", 95)} AS p95
        FROM (SELECT {group_keys} list(temp ORDER BY temp) AS temps FROM {relation} GROUP BY ALL))"""


def _with_percentile_bounds(relation: str) -> str:
    return f"""(SELECT *, (SELECT p5 FROM {_percentile_bounds(relation)}) AS p5,
        (SELECT p95 FROM {_percentile_bounds(relation)}) AS p95 FROM {relation})"""


def extreme_days(relation: str, partition_keys: str = "") -> str:
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {partition_keys} kind ORDER BY score, noted_date)::INT AS place
        FROM (
            SELECT * FROM (
                SELECT *, 'coldest' AS kind, temp AS score FROM {relation}
                UNION ALL SELECT *, 'hottest', -temp FROM {relation}
            ) QUALIFY row_number() OVER (PARTITION BY {partition_keys} kind, noted_date ORDER BY score, line_no) = 1
        ) QUALIFY place <= 5)"""


READINGS_CTE = rf"""
WITH typed AS (
    SELECT line_no, {null_if_missing("id")} AS id, {null_if_missing("room_id")} AS room_id,
        {_parse_sensor_timestamp("%d-%m")} AS noted_at, {_parse_sensor_timestamp("%d-%m")}::DATE AS noted_date,
        CASE WHEN regexp_full_match(temp, '[+-]?\d+(\.\d+)?') THEN temp::DOUBLE END AS temp,
        {null_if_missing("out_in")} AS out_in, landed_at
    FROM temperature_readings
), usable AS (
    SELECT * FROM typed WHERE out_in = 'In' AND noted_at IS NOT NULL AND temp IS NOT NULL
), clean AS (
    SELECT * FROM usable WHERE id IS NOT NULL AND room_id IS NOT NULL
), bounded AS {_with_percentile_bounds("clean")},
bounded_usable AS {_with_percentile_bounds("usable")},
kept AS (SELECT * FROM bounded WHERE temp BETWEEN p5 AND p95),
reloaded AS (SELECT id, noted_date, temp, room_id FROM bounded_usable WHERE temp BETWEEN p5 AND p95)
"""

THRESHOLDS = f"{READINGS_CTE} SELECT id, room_id, noted_date, temp, out_in FROM {extreme_days('kept')}"

EXTREME_DAY_RANKING = f"{READINGS_CTE} SELECT kind, place, noted_date, temp, line_no FROM {extreme_days('kept')}"

KEPT_READINGS = f"{READINGS_CTE} SELECT id, room_id, noted_date, temp, out_in FROM kept"

RELOADED_CALENDAR = f"{READINGS_CTE} SELECT * FROM reloaded"

CALENDAR_AFTER_DAILY_LOAD = f"""{READINGS_CTE}
SELECT * FROM temperature_calendar WHERE noted_date < '2026-03-26' OR noted_date IS NULL
UNION ALL SELECT id, noted_date, temp, room_id FROM kept WHERE noted_date >= '2026-03-26'
"""

BACKFILLED_CALENDAR = f"""{READINGS_CTE}, runs AS (
    SELECT DATE '2026-03-25' + n::INT AS run_date FROM range(7) AS days(n)
), seen AS (
    SELECT * FROM clean JOIN runs ON landed_at < run_date + 1
), inserted AS (
    SELECT id, noted_date, temp, room_id, run_date
    FROM seen JOIN {_percentile_bounds("seen", "run_date,")} USING (run_date)
    WHERE temp BETWEEN p5 AND p95 AND noted_date >= run_date - 3
)
SELECT * FROM (SELECT *, NULL::DATE AS run_date FROM temperature_calendar UNION ALL FROM inserted) r
WHERE NOT EXISTS (
    SELECT 1 FROM runs later
    WHERE (r.run_date IS NULL OR later.run_date > r.run_date) AND r.noted_date >= later.run_date - 3
)
"""

CALENDAR_DUPLICATE_COUNTS = (
    "SELECT *, count(*) AS copies FROM temperature_calendar GROUP BY ALL"
)

CALENDAR_DRIFT = f"""{READINGS_CTE}
SELECT noted_date,
    count(*) FILTER (side = 'stored') AS stored_rows,
    count(*) FILTER (side = 'expected') AS expected_rows,
    count(*) FILTER (side = 'missing') AS missing_rows,
    count(*) FILTER (side = 'extra') AS extra_rows
FROM (
    SELECT noted_date, 'stored' AS side FROM temperature_calendar
    UNION ALL SELECT noted_date, 'expected' FROM reloaded
    UNION ALL SELECT noted_date, 'missing' FROM (FROM reloaded EXCEPT ALL FROM temperature_calendar)
    UNION ALL SELECT noted_date, 'extra' FROM (FROM temperature_calendar EXCEPT ALL FROM reloaded)
) GROUP BY noted_date
"""

REJECTED_RECORDS = f"""{READINGS_CTE}
SELECT line_no, CASE
    WHEN t.out_in = 'Out' THEN 'outdoor'
    WHEN t.out_in IS DISTINCT FROM 'In' THEN 'unknown_place'
    WHEN t.noted_at IS NULL THEN 'bad_date'
    WHEN t.temp IS NULL THEN 'bad_temp'
    WHEN t.id IS NULL OR t.room_id IS NULL THEN 'missing_field'
    WHEN t.temp < p5 THEN 'too_low'
    WHEN t.temp > p95 THEN 'too_high' END AS reason
FROM typed t LEFT JOIN bounded USING (line_no) WHERE reason IS NOT NULL
"""

DATE_FORMAT_COMPARISON = f"""
SELECT day_first, month_first, CASE
    WHEN day_first IS NULL AND month_first IS NULL THEN 'unreadable'
    WHEN day_first IS NULL THEN 'gained'
    WHEN month_first IS NULL THEN 'lost'
    WHEN day_first = month_first THEN 'same' ELSE 'moved' END AS effect, count(*) AS readings
FROM (
    SELECT {_parse_sensor_timestamp("%d-%m")}::DATE AS day_first, {_parse_sensor_timestamp("%m-%d")}::DATE AS month_first
    FROM temperature_readings WHERE out_in = 'In'
) GROUP BY day_first, month_first
"""

_BOUNDS_AGGREGATES = """count(*) AS readings, max(p5) AS p5, max(p95) AS p95,
    count(*) FILTER (temp < p5) AS below, count(*) FILTER (temp > p95) AS above"""

PERCENTILE_BOUNDS = f"""{READINGS_CTE}
SELECT 'date_and_temp' AS cleaning, {_BOUNDS_AGGREGATES} FROM bounded_usable
UNION ALL SELECT 'all_columns', {_BOUNDS_AGGREGATES} FROM bounded
"""

LOOKBACK_COVERAGE = f"""{READINGS_CTE}
SELECT *, (
    SELECT avg((noted_date >= landed_at::DATE - lookback_days)::INT) FROM clean
) AS coverage
FROM (
    SELECT greatest(landed_at::DATE - noted_date, 0)::INT AS lookback_days, count(*) AS readings
    FROM clean GROUP BY lookback_days)
"""

DAILY_EXTREMES = f"""{READINGS_CTE}
SELECT noted_date, 'min' AS kind, line_no, id, room_id, temp FROM kept
QUALIFY row_number() OVER (PARTITION BY noted_date ORDER BY temp, line_no) = 1
UNION ALL SELECT noted_date, 'max', line_no, id, room_id, temp FROM kept
QUALIFY row_number() OVER (PARTITION BY noted_date ORDER BY temp DESC, line_no) = 1
"""

ROOM_EXTREMES = f"""{READINGS_CTE}, room_kept AS (
    SELECT clean.* FROM clean JOIN {_percentile_bounds("clean", "room_id,")} USING (room_id)
    WHERE temp BETWEEN p5 AND p95
)
SELECT room_id, kind, place, noted_date, temp, id FROM {extreme_days("room_kept", "room_id,")}
"""

ROOM_DAILY_TREND = f"""{READINGS_CTE}
SELECT DISTINCT ON (room_id, noted_date) room_id, noted_date,
    count(*) OVER today AS readings, min(temp) OVER today AS min_temp,
    avg(temp) OVER today AS avg_temp, max(temp) OVER today AS max_temp,
    count(*) OVER last_week AS week_readings, avg(temp) OVER last_week AS week_avg_temp
FROM kept
WINDOW today AS (PARTITION BY room_id, noted_date),
    last_week AS (PARTITION BY room_id ORDER BY noted_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

INDOOR_OUTDOOR_GAP = f"""{READINGS_CTE}, outdoor AS (
    SELECT * FROM typed
    WHERE out_in = 'Out' AND id IS NOT NULL AND noted_at IS NOT NULL AND temp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY room_id, noted_at ORDER BY line_no DESC) = 1
)
SELECT i.line_no, i.room_id, o.line_no AS outdoor_line_no,
    date_diff('minute', o.noted_at, i.noted_at) AS age_minutes, i.temp - o.temp AS temp_gap
FROM clean i ASOF LEFT JOIN outdoor o ON i.room_id = o.room_id AND i.noted_at >= o.noted_at
"""

SENSOR_GAPS = f"""{READINGS_CTE}
SELECT *, date_diff('minute', silent_from, silent_until) AS silent_minutes
FROM (
    SELECT room_id, lag(noted_at) OVER (PARTITION BY room_id ORDER BY noted_at) AS silent_from,
        noted_at AS silent_until
    FROM typed WHERE room_id IS NOT NULL AND noted_at IS NOT NULL
) WHERE silent_minutes > 24 * 60
"""

EXCURSIONS = f"""{READINGS_CTE}, sided AS (
    SELECT *, CASE WHEN temp < p5 THEN 'low' WHEN temp > p95 THEN 'high' END AS side FROM bounded
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY room_id ORDER BY noted_at, line_no)
        - row_number() OVER (PARTITION BY room_id, side ORDER BY noted_at, line_no) AS island
    FROM sided
)
SELECT first(line_no ORDER BY noted_at, line_no) AS first_line_no, room_id, side,
    min(noted_at) AS started_at, max(noted_at) AS ended_at, count(*) AS readings,
    CASE side WHEN 'low' THEN min(temp) ELSE max(temp) END AS peak_temp
FROM islands WHERE side IS NOT NULL GROUP BY room_id, side, island
"""
