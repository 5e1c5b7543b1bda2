"""DuckDB expression builders shared by the `_sql` modules.

The SQL deliberately uses straightforward window functions, inequality joins and unnests, so that it
validates the Spark code independently rather than mirroring its implementation.
"""

from __future__ import annotations

from millrace.functions.text import MISSING_MARKERS

_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"


def utc(text: str) -> str:
    """Parse an ISO 8601 string as a UTC timestamp, returning null if it is invalid."""
    return rf"""(CASE WHEN regexp_full_match({text}, '{_ISO_TIMESTAMP_PATTERN}') AND {text} >= '0001' THEN
        try_cast(regexp_extract({text}, '^.{{19}}(\.\d+)?') AS TIMESTAMP) - to_minutes(
            CASE WHEN {text}[-6] IN ('+', '-') THEN
                ({text}[-6] || '1')::INT * ({text}[-5:-4]::INT * 60 + {text}[-2:]::INT)
            ELSE 0 END) END)"""


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def try_parse_json(text: str) -> str:
    """Parse a string as JSON, returning null if it is malformed."""
    return f"try_cast({text} AS JSON)"


def json_array_elements(text: str) -> str:
    """Extract JSON array elements as JSON values, returning an empty list for non-array input."""
    return f"coalesce(json_extract({try_parse_json(text)}, '$[*]'), [])"


def json_array_elements_text(text: str) -> str:
    """Extract JSON array elements as strings, returning an empty list for non-array input."""
    return f"coalesce(json_extract_string({try_parse_json(text)}, '$[*]'), [])"


def json_array_elements_text_outer(text: str) -> str:
    return f"(CASE WHEN len({json_array_elements_text(text)}) > 0 THEN {json_array_elements_text(text)} ELSE [NULL] END)"


def json_string_or_null(value: str) -> str:
    """Extract a JSON string as VARCHAR, returning null for any other JSON type."""
    return f"(CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END)"


def get_json_value(text: str, key: str) -> str:
    """Extract a top-level key's value, taking the last if duplicated (a JSON path would take the first)."""
    values = f"json_extract({try_parse_json(text)}, '$.*')"
    keys = f"json_keys({try_parse_json(text)})"
    return f"{values}[-list_position(list_reverse({keys}), '{key}')]"


def get_json_string(text: str, key: str) -> str:
    return json_string_or_null(get_json_value(text, key))


def as_json(value: str) -> str:
    return f"coalesce(to_json({value})::VARCHAR, 'null')"


def null_if_missing(column: str) -> str:
    """Replace missing-value markers in a CSV column with null."""
    return f"(CASE WHEN {column} NOT IN {MISSING_MARKERS!r} THEN {column} END)"


def percentile(sorted_list: str, percent: int) -> str:
    """Compute a linearly interpolated percentile of a sorted list, using integer arithmetic for the rank."""
    scaled_rank = f"({percent} * (len({sorted_list}) - 1))"
    lower_value = f"{sorted_list}[{scaled_rank} // 100 + 1]"
    upper_value = f"{sorted_list}[({scaled_rank} + 99) // 100 + 1]"
    return f"({lower_value} + ({upper_value} - {lower_value}) * (mod({scaled_rank}, 100) / 100))"
