"""Tests for source readers, using on-disk files with valid and malformed synthetic data."""

import itertools
import json
import os
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from millrace.plans.feeds.manifest import build_file_manifest
from millrace.scratch import new_scratch_dir
from millrace.session import session_settings
from millrace.sinks.exports import (
    write_collection_export,
    write_sensor_csv,
    write_sorted_export,
)
from millrace.sources.documents import read_collection_export
from millrace.sources.file_order import read_sorted_export
from millrace.sources.inputs import read_source
from millrace.sources.landed_files import read_landed_files
from millrace.sources.sensor_csv import read_sensor_csv
from tests.helpers import assert_same_rows, create_df, collect_rows

HEADER = "id,room_id/id,noted_date,temp,out/in"
SMALL_FILES_CONFIG = {"spark.sql.files.maxRecordsPerFile": 3}

SPECIAL_CHARACTERS = ",\"\\\n\r #\t'aé🙂\ufeff\x00"

cell_strategy = st.none() | st.text(alphabet=SPECIAL_CHARACTERS, max_size=5)


@pytest.mark.parametrize(
    "alphabet",
    [SPECIAL_CHARACTERS, SPECIAL_CHARACTERS.replace("\n\r", "")],
    ids=["whole", "splittable"],
)
def test_csv_round_trip_preserves_all_short_strings(spark, alphabet):
    values = [
        "".join(chars)
        for n in range(4)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    assert_csv_round_trip(
        spark,
        [(None,) * 5, tuple(HEADER.split(",")), *[(value,) * 5 for value in values]],
    )


@pytest.mark.thorough
@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            cell_strategy, cell_strategy, cell_strategy, cell_strategy, cell_strategy
        ),
        min_size=10,
        max_size=20,
    )
)
def test_multi_file_csv_round_trip_preserves_values_and_order(spark, rows):
    with session_settings(spark, SMALL_FILES_CONFIG):
        assert_csv_round_trip(spark, rows)


def assert_csv_round_trip(spark, rows):
    output_dir = new_scratch_dir(spark, "csv").path
    records = [(7 * index, *row) for index, row in enumerate(rows)]
    write_sensor_csv(
        create_df(spark, "temperature_readings", records[::-1]), output_dir
    )
    expected = [
        (n, *[value or None for value in row]) for n, row in enumerate(rows, start=1)
    ]
    assert_same_rows(read_sensor_csv(spark, output_dir).drop("landed_at"), expected)


def test_csv_records_are_numbered_in_file_name_order(spark, tmp_path, either_scale):
    input_dir = tmp_path / "temperature_readings"
    input_dir.mkdir()
    (input_dir / "b.csv").write_bytes(
        f"{HEADER}\r\nr2,A,d,1,In\r\nr3,A,d,1,In\r\n".encode()
    )
    (input_dir / "c.csv").write_text(f"{HEADER}\n")
    (input_dir / "a.csv").write_text(f"{HEADER}\nr1,A,d,1,In")
    readings_df = read_source(spark, str(tmp_path), "temperature_readings")
    assert_same_rows(
        readings_df.select("line_no", "id", "out_in"),
        [(n, f"r{n}", "In") for n in (1, 2, 3)],
    )


def test_large_csv_file_is_split_and_preserves_row_order(spark, tmp_path):
    path = tmp_path / "large.csv"
    path.write_text(
        "\n".join([HEADER, *[f'{n},"A, ""B""",d,1,In' for n in range(1, 2001)]])
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        readings_df = read_sensor_csv(spark, str(path))
    assert len(readings_df.inputFiles()) > 20
    assert_same_rows(
        readings_df.select("line_no", "id"), [(n, str(n)) for n in range(1, 2001)]
    )


def test_csv_header_mismatch_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\nr1,A,d,1,In\n")
    (tmp_path / "b.csv").write_text(
        "id,temp,noted_date,room_id/id,out/in\nr2,1,d,A,In\n"
    )
    with pytest.raises(Exception, match="b.csv"):
        read_sensor_csv(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("record", "multi_line"),
    [
        ('r2,"A,d,1,In', None),
        ('r2,A,d,1,"In', None),
        ('r2,A,d,1,"In\nr9,"B",d,1,In', None),
        ("r2,A,d,21,5,In", None),
        ("r2,A,d,21,5,In", True),
        ('r2,"A\nB",d,1,In', False),
    ],
)
def test_malformed_csv_record_raises_with_file_name(
    spark, tmp_path, record, multi_line
):
    (tmp_path / "damaged.csv").write_text(
        f"{HEADER}\nr1,A,d,1,In\n{record}\nr3,A,d,1,In\nr4,A,d,1,In\n"
    )
    with pytest.raises(Exception, match="damaged.csv"):
        read_sensor_csv(spark, str(tmp_path), multi_line)


@pytest.mark.parametrize(
    "name", ["session_docs", "ticket_docs", "recommendation_docs", "review_docs"]
)
def test_json_lines_round_trip_preserves_documents(spark, awkward_dir, tmp_path, name):
    documents_df = read_source(spark, awkward_dir, name)
    write_collection_export(documents_df, str(tmp_path / name))
    exported_df = read_source(spark, str(tmp_path), name, declared_shapes=True)
    assert exported_df.dtypes == documents_df.dtypes
    assert_same_rows(exported_df.drop("inserted_at"), documents_df.drop("inserted_at"))


def test_export_reader_maps_source_field_names_and_object_id_timestamps(
    spark, tmp_path
):
    (tmp_path / "events.json").write_text(
        '{"_id": {"$oid": "6955e08300d552dde3000000"}, "timestamp": "t", "details": "ping", "x": 1}\n'
        '{"_id": {"$oid": "0000003c0000000000000000"}, "event_id": "", "details": {"a": [1]}}\n'
    )
    assert collect_rows(
        read_collection_export(spark, str(tmp_path), "event_docs").drop("object_id")
    ) == [
        (None, "t", None, '"ping"', datetime(2026, 1, 1, 2, 48, 35)),
        ("", None, None, '{"a":[1]}', datetime(1970, 1, 1, 0, 1)),
    ]


@pytest.mark.parametrize(
    "line",
    [
        b'{"_id": {"$oid": "02"}, "sta',
        b'{"_id": {"$oid": "02"}}{"_id": {"$oid": "03"}}',
        b'{"_id": {"$oid": "02"}} garbage',
        b'{"_id": {"$oid": "02"}, "status": "\xe9"}',
        b'{"status": "no id"}',
        b'[{"_id": {"$oid": "02"}}]',
    ],
)
def test_malformed_export_line_fails_scan(spark, tmp_path, line):
    (tmp_path / "tickets.json").write_bytes(b'{"_id": {"$oid": "01"}}\n\n' + line)
    with pytest.raises(Exception, match="unreadable line in .*tickets.json"):
        read_collection_export(spark, str(tmp_path), "ticket_docs").collect()


def test_extended_json_dates_are_converted_to_iso_strings(spark, tmp_path):
    expected_by_input = {
        '{"$date": "2026-03-08T02:30:00.5Z"}': "2026-03-08T02:30:00.5Z",
        '{"$date": {"$numberLong": "1772937000120"}}': "2026-03-08T02:30:00.12Z",
        '{"$date": {"$numberLong": "-1"}}': "1969-12-31T23:59:59.999Z",
        '{"$date": 60000}': "1970-01-01T00:01:00Z",
        '{"$date": true}': '{"$date":true}',
        '"60000"': "60000",
        "null": None,
    }
    lines = [
        f'{{"_id": {{"$oid": "01"}}, "end_time": {raw_time}}}'
        for raw_time in expected_by_input
    ]
    (tmp_path / "sessions.json").write_text("\n".join(lines))
    end_times_df = read_collection_export(spark, str(tmp_path), "session_docs").select(
        "end_time"
    )
    assert collect_rows(end_times_df) == [
        (expected,) for expected in expected_by_input.values()
    ]


def test_duplicate_file_id_raises(spark, tmp_path):
    (tmp_path / "7.json").write_text("{}")
    (tmp_path / "007.json").write_text("")
    with pytest.raises(ValueError, match="007.json and 7.json"):
        read_landed_files(spark, str(tmp_path))


def test_landed_files_are_read_in_full_including_empty_files(spark, tmp_path):
    input_dir = tmp_path / "pet_files"
    input_dir.mkdir()
    file_contents = {
        "3.json": '{\r\n"é": 1}\n',
        "1.json": '{\r\n"é": 1}\n',
        "2.json": "",
        "no number": "",
    }
    for minute, (file_name, content) in enumerate(file_contents.items()):
        (input_dir / file_name).write_bytes(content.encode())
        os.utime(input_dir / file_name, (60 * minute, 60 * minute))
    files_df = read_source(spark, str(tmp_path), "pet_files")
    assert_same_rows(
        files_df.drop("file_id"),
        [
            (datetime(1970, 1, 1, 0, minute), content)
            for minute, content in enumerate(file_contents.values())
        ],
    )
    manifest_df = build_file_manifest({"pets": files_df}).filter(
        "file_id between 1 and 3"
    )
    assert_same_rows(
        manifest_df.select("file_id", "byte_count", "first_file_id"),
        [(3, 12, 3), (1, 12, 3), (2, 0, 2)],
    )


def test_sorted_export_preserves_global_order_across_files(
    spark, tmp_path, either_scale
):
    output_dir = str(tmp_path / "export")
    multi_file_config = SMALL_FILES_CONFIG | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }
    with session_settings(spark, multi_file_config):
        write_sorted_export(
            spark.range(60).selectExpr("-id as value"), output_dir, ["value"]
        )
    exported_df = read_sorted_export(spark, output_dir, "value bigint")
    assert_same_rows(
        exported_df, [(position, position - 60) for position in range(1, 61)]
    )
