"""Tests for column functions with hand-computed results. The malformed JSON and dates are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace.functions import exact_json, json_text, text, times
from tests.helpers import create_df


def assert_function_results(spark, function, cases, data_type="string"):
    input_df = create_df(spark, f"value {data_type}", [(value,) for value, _ in cases])
    results = (
        input_df.select(function(F.col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )
    assert [(value, result) for (value, _), result in zip(cases, results)] == cases


def test_missing_markers_match_exactly(spark):
    unchanged_cases = [(value, value) for value in (" NA", "na", "Null", "0", " ")]
    assert_function_results(
        spark,
        text.null_if_missing,
        [(m, None) for m in text.MISSING_MARKERS] + unchanged_cases,
    )


def test_parses_plain_numbers(spark):
    invalid_inputs = [
        "21,5",
        "21.",
        ".5",
        "1e1",
        " 21",
        "21\n",
        "NaN",
        "Infinity",
        "1d",
        "٢١",
        "",
        None,
    ]
    valid_cases = [("21", 21.0), ("-0.5", -0.5), ("+007.250", 7.25)]
    assert_function_results(
        spark,
        text.plain_number_or_null,
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_parses_finite_numbers(spark):
    invalid_inputs = ["1e999", "NaN", "inf", "0x10", "1f", "1_000", ".", "e5", ""]
    valid_cases = [("5.", 5.0), ("-.5", -0.5), ("1.5E+2", 150.0), ("1e-999", 0.0)]
    assert_function_results(
        spark,
        text.finite_number_or_null,
        valid_cases + [(value, None) for value in invalid_inputs],
    )


def test_parses_only_32_bit_integers(spark):
    cases = [
        ("-2147483648", -(2**31)),
        ("+7", 7),
        ("2147483648", None),
        ("1.5", None),
        ("1.0", None),
    ]
    assert_function_results(spark, text.integer_or_null, cases)


def test_required_raises_on_null(spark):
    assert_function_results(
        spark, lambda value: text.required(value, "no name"), [("", ""), ("a", "a")]
    )
    with pytest.raises(Exception, match="no name"):
        assert_function_results(
            spark, lambda value: text.required(value, "no name"), [(None, None)]
        )


def test_tokenizes_text_without_truncation(spark):
    long_text = "x " * 5000 + "End"
    cases = [
        ("Can't  log-in, Ёж2!", ["can", "t", "log", "in", "ёж2"]),
        (None, []),
        (" ", []),
    ]
    assert_function_results(
        spark, text.words, [*cases, (long_text, ["x"] * 5000 + ["end"])]
    )


def test_iso_timestamps_are_converted_to_utc(spark):
    cases = [
        ("2026-03-08T02:30:00", datetime(2026, 3, 8, 2, 30)),
        ("2026-03-01T01:00:00.25Z", datetime(2026, 3, 1, 1, 0, 0, 250_000)),
        ("2026-03-01T01:00:00.12345", datetime(2026, 3, 1, 1, 0, 0, 123_450)),
        ("2026-03-01T01:00:00+03:00", datetime(2026, 2, 28, 22)),
        ("2026-03-01T01:00:00.000001-00:30", datetime(2026, 3, 1, 1, 30, 0, 1)),
        ("2024-02-29T00:00:00+23:59", datetime(2024, 2, 28, 0, 1)),
    ]
    assert_function_results(spark, times.iso_time_or_null, cases)


def test_invalid_or_unsupported_iso_timestamps_return_null(spark):
    suffixes = [
        ":60",
        "",
        ":00z",
        ":00+0300",
        ":00+03",
        ":00+03:60",
        ":00.",
        ":00.1234567",
        ":00\n",
    ]
    invalid_inputs = [f"2026-03-01T10:00{suffix}" for suffix in suffixes]
    invalid_inputs += [
        "2026-02-29T00:00:00",
        "2026-03-01T24:00:00",
        "2026-03-01 10:00:00",
        "2026-03-01",
    ]
    invalid_inputs += ["0000-01-01T00:00:00", "", "unknown", None]
    assert_function_results(
        spark, times.iso_time_or_null, [(value, None) for value in invalid_inputs]
    )


def test_day_month_order_is_configurable(spark):
    day_first_cases = [
        ("08-12-2018 09:30", datetime(2018, 12, 8, 9, 30)),
        ("30-11-2018 09:30", datetime(2018, 11, 30, 9, 30)),
        ("8-3-2026 2:05", datetime(2026, 3, 8, 2, 5)),
        *[
            (value, None)
            for value in ("31-02-2026 10:00", "1-1-2026 24:00", "1-1-2026 1:5", "")
        ],
    ]
    assert_function_results(spark, times.sensor_time_or_null, day_first_cases)
    month_first_cases = [
        ("08-12-2018 09:30", datetime(2018, 8, 12, 9, 30)),
        ("30-11-2018 09:30", None),
    ]
    assert_function_results(
        spark,
        lambda value: times.sensor_time_or_null(value, day_first=False),
        month_first_cases,
    )


def test_time_arithmetic_ignores_session_timezone_dst(spark):
    dst_gap_time = datetime(2026, 3, 8, 2, 30, 0, 1)
    start = F.expr("timestamp_ntz '2026-03-08 04:00'")
    for function, expected in [
        (lambda time: times.seconds_between(start, time), Decimal("-5399.999999")),
        (lambda time: times.minutes_between(time, start), 89),
        (times.start_of_hour, datetime(2026, 3, 8, 2)),
        (times.start_of_week, date(2026, 3, 2)),
        (
            lambda time: times.from_epoch_seconds(times.epoch_seconds(time)),
            dst_gap_time,
        ),
    ]:
        assert_function_results(
            spark, function, [(dst_gap_time, expected), (None, None)], "timestamp_ntz"
        )


def test_json_elements(spark):
    mixed_types_case = (
        '["a\\u00e9", null, 404, true, {"b": 1, "a": [2]}]',
        ["aé", None, "404", "true", '{"b":1,"a":[2]}'],
    )
    invalid_inputs = [
        None,
        "",
        "null",
        "7",
        '"a"',
        '{"a": [1]}',
        '["a"',
        '["a",]',
        '["a" "b"]',
        "['a']",
    ]
    invalid_inputs += [
        '["a"] x',
        '["a"]]',
        '["a"],["b"]',
        '["a"]]}',
        '["a"],',
        "[NaN]",
        '[["a",,1]]',
    ]
    invalid_inputs += [
        '["a"]],"items":[["b"]',
        '["a"],null]}}<html>',
        '["a"],null],"x":[["b"]',
    ]
    invalid_inputs += ['["a"],null]},"x":{"y":[["b"]', '["a"]]},"wrapper":{"y":[["b"]']
    assert_function_results(
        spark,
        json_text.json_elements,
        [mixed_types_case, (" [] ", []), *[(v, []) for v in invalid_inputs]],
    )


def test_extracts_only_top_level_json_strings(spark):
    cases = [
        ('{"id": "a\\"b", "other": [1]}', 'a"b'),
        ('{"id": 1, "id": "last"}', "last"),
        ('{"id": ""}', ""),
        *[
            (value, None)
            for value in ('{"id": 7}', '{"Id": "a"}', '{"x": {"id": "a"}}', None)
        ],
        *[
            (value, None)
            for value in ('[{"id": "a"}]', '{"id": "a", "cut": ', '{"id": "a"}}')
        ],
    ]
    assert_function_results(
        spark, lambda value: json_text.extract_json_strings(value, "id")["id"], cases
    )


def test_json_types(spark):
    cases = [
        ("1", "number"),
        ("1.5", "number"),
        ("1e400", "number"),
        ("9" * 50, "number"),
    ]
    cases += [
        ('"1"', "string"),
        ("null", "null"),
        ("false", "boolean"),
        ("[{}]", "array"),
    ]
    cases += [("{}", "object"), ("1 2", None), (None, None)]
    assert_function_results(
        spark,
        lambda value: json_text.variant_type(
            json_text.parse_json_or_null(value, "variant")
        ),
        cases,
    )


def test_raw_json_fields_preserve_key_order_nulls_and_numeric_literals(spark):
    raw_json = '{"z": [1.50, -0, 1E400, 9007199254740993], "a": null, "\\u00e9": "\\n\\ud800", "k": 1, "k": 2}'
    compact_json = (
        '{"z":[1.50,-0,1E400,9007199254740993],"a":null,"é":"\\n\\ud800","k":2}'
    )
    cases = [
        (f'{{"v": 0, "v": {raw_json}}}', compact_json),
        ('{"v": "[1]"}', '"[1]"'),
        ('{"v": null}', "null"),
    ]
    cases += [(value, None) for value in ('{"w": 1}', "[1]", "{", None)]
    assert_function_results(
        spark,
        lambda value: exact_json.extract_raw_json_fields(value, ["v"])["v"],
        cases,
    )


def test_protected_numbers_round_trip_and_malformed_json_returns_null(spark):
    def round_trip(value):
        parsed = json_text.parse_json_or_null(
            json_text.protect_numbers(value), "variant"
        )
        return json_text.restore_numbers(json_text.to_json_or_null(parsed))

    valid_inputs = [
        "1e400",
        "-0.0",
        "9" * 2_000,
        '[1.50,7,-7,"1.50",true,null]',
        '{"a\\"1.0,":[1E+2,"\\\\",2.0]}',
    ]
    valid_inputs += [
        "[" + '"a\\n",1,' * 50_000 + "1.0]",
        '["' + "\\n" * 50_000 + '",1.0]',
    ]
    invalid_inputs = [
        "[01.5]",
        "[1.]",
        "[.5]",
        "[+1.5]",
        "[1.5.5]",
        "[1e]",
        "[--1.5]",
        "{1.5:2}",
        "[1.5 2.5]",
    ]
    invalid_inputs += ['["a,1.5]', None]
    assert_function_results(
        spark,
        round_trip,
        [(v, v) for v in valid_inputs] + [(v, None) for v in invalid_inputs],
    )


def test_serialized_json_is_compact_and_preserves_field_order_and_nulls(spark):
    cases = [({"z": 'é🙂"\n', "a": None}, '{"z":"é🙂\\"\\n","a":null}'), (None, "null")]
    assert_function_results(
        spark, json_text.json_always, cases, "struct<z: string, a: string>"
    )
