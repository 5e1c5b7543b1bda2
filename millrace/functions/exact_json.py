"""Lossless extraction of nested JSON values.

Spark's variant type sorts object keys, and its JSON parser converts fractional numbers to doubles,
which loses precision and turns 1e400 into "Infinity". This step uses a small Arrow UDF to preserve
both key order and numeric literals.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence
from json.encoder import encode_basestring

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_raw_json_fields(text: Column, keys: Sequence[str]) -> Column:
    """Extract the given keys from a JSON object into a struct of compact JSON strings.

    Key order, null fields and numeric literals are preserved, and non-ASCII is not escaped. Duplicate
    keys use the last value. A field is null if its key is missing or the text is not a JSON object.
    """
    arrow_type = pa.struct([(key, pa.string()) for key in keys])

    @F.arrow_udf(", ".join(f"`{key}` string" for key in keys))
    def extract_fields(texts: pa.Array) -> pa.Array:
        # Store numeric literals as bytes to distinguish them from JSON strings.
        decode = json.JSONDecoder(parse_float=str.encode, parse_int=str.encode).decode
        records = []
        for raw_json in texts.to_pylist():
            try:
                parsed = decode(raw_json or "")
            except json.JSONDecodeError:
                parsed = None
            present_keys = parsed.keys() & set(keys) if isinstance(parsed, dict) else ()
            records.append(
                {
                    key: _escape_lone_surrogates(_to_compact_json(parsed[key]))
                    for key in present_keys
                }
            )
        return pa.array(records, arrow_type)

    return extract_fields(text)


def _to_compact_json(value: object) -> str:
    if isinstance(value, str):
        return encode_basestring(value)
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                [
                    f"{encode_basestring(k)}:{_to_compact_json(v)}"
                    for k, v in value.items()
                ]
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    return value.decode() if isinstance(value, bytes) else json.dumps(value)


def _escape_lone_surrogates(text: str) -> str:
    """Escape unpaired surrogates, which cannot be encoded as UTF-8."""
    return text.encode(errors="backslashreplace").decode()
