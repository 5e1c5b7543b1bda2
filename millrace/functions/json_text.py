"""Column expressions for parsing and serializing JSON strings."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Random keys prevent injection: input that closes the wrapper early cannot forge them.
_ITEMS_KEY = secrets.token_hex(8)
_END_KEY = secrets.token_hex(8)

# Delimiters for numbers temporarily encoded as strings, also random so input cannot forge them.
_OPENS = f"<{secrets.token_hex(8)}"
_CLOSES = f">{secrets.token_hex(8)}"

# Match JSON up to the next number that is not a short integer, then that number at a value boundary.
_UP_TO_NUMBER = r'(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d{1,18}+(?![\d.eE]))*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+(?:[,\]}]|\z))"


def parse_json_or_null(text: Column, data_type: str) -> Column:
    """Parse text as exactly one JSON value of `data_type`, returning null for anything else.

    `from_json` alone ignores trailing content and returns partial results. To detect this, the text
    is wrapped in an array with a trailing null, inside an object with a trailing sentinel key.
    The wrapper parses to the expected structure only if the text is a single complete value.
    """
    prefix = f'{{"wrapper":{{"{_ITEMS_KEY}":['
    suffix = f',null],"{_END_KEY}":[]}}}}'
    schema = f"wrapper map<string, array<{data_type}>>, unreadable string"
    parsed = F.from_json(
        F.concat(F.lit(prefix), text, F.lit(suffix)), schema, _STRICT_JSON_OPTIONS
    )

    def unwrap_value(result: Column) -> Column:
        items = result["wrapper"][_ITEMS_KEY]
        has_expected_keys = F.map_keys(result["wrapper"]) == F.lit(
            [_ITEMS_KEY, _END_KEY]
        )
        return F.when(
            result["unreadable"].isNull() & has_expected_keys & (F.size(items) == 2),
            items[0],
        )

    return F.transform(F.array(parsed), unwrap_value)[0]


def protect_numbers(text: Column) -> Column:
    """Encode JSON decimals, scientific notation and long integers as delimited strings.

    Spark's parser would convert them to doubles, which loses precision and turns 1e400 into "Infinity".
    Malformed JSON remains malformed. Apply `restore_numbers` to every string extracted from the result.
    """
    return F.regexp_replace(
        text, rf"\G({_UP_TO_NUMBER})({_NUMBER})", f'$1"{_OPENS}$2{_CLOSES}"'
    )


def restore_numbers(text: Column) -> Column:
    """Restore the numeric literals encoded by `protect_numbers`, in JSON text or a decoded string."""
    return F.regexp_replace(text, f'"?{_OPENS}|{_CLOSES}"?', "")


def json_elements(text: Column) -> Column:
    """Parse a JSON array into an array of strings, returning an empty array for any other input.

    String elements are decoded, nulls are preserved, and other elements are returned as JSON.
    """
    return F.coalesce(parse_json_or_null(text, "array<string>"), F.array())


def variant_type(value: Column) -> Column:
    """Return 'object', 'array', 'string', 'number', 'boolean' or 'null'; SQL null returns null."""
    schema = F.schema_of_variant(value)
    type_names = F.expr(
        "map('OBJECT', 'object', 'ARRAY', 'array', 'STRING', 'string',"
        " 'BOOLEAN', 'boolean', 'VOID', 'null')"
    )
    type_name = F.try_element_at(type_names, F.substring_index(schema, "<", 1))
    return F.when(value.isNotNull(), F.coalesce(type_name, F.lit("number")))


def variant_string(value: Column) -> Column:
    """Return the decoded value of a string variant, or null for any other type, including numbers."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def extract_json_strings(text: Column, *keys: str) -> Column:
    """Extract top-level JSON string fields into a struct; missing and non-string fields are null."""
    fields = ", ".join(f"`{key}`: variant" for key in keys)

    def extract_strings(record: Column) -> Column:
        return F.struct(*[variant_string(record[key]).alias(key) for key in keys])

    return F.transform(
        F.array(parse_json_or_null(text, f"struct<{fields}>")), extract_strings
    )[0]


def to_json_or_null(value: Column) -> Column:
    """Serialize a struct, array, map or variant as compact JSON, keeping null fields; null stays null."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def json_always(value: Column) -> Column:
    """Like `to_json_or_null`, but serialize SQL null as the JSON literal `null`."""
    return F.coalesce(to_json_or_null(value), F.lit("null"))
