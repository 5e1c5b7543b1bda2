"""Tests for replication, using hand-written synthetic documents."""

import json
from contextlib import suppress
from datetime import datetime

import pytest

from millrace.plans.replication import (
    cursors,
    event_details,
    replicate,
    saved_cursors,
    validation,
)
from millrace.plans.replication.collections import EVENTS, SESSIONS
from millrace.queries import replication, steps
from millrace.sources.documents import read_collection_export
from millrace.tables import EVENT_LOGS, SUPPORT_STATS, USER_ACTIVITY
from tests.helpers import (
    assert_same_rows,
    create_df,
    collect_rows,
    table_rows,
    write_tables,
)


def day(day_of_month):
    return day_of_month and datetime(2024, 1, day_of_month)


def text(day_of_month):
    return day_of_month and day(day_of_month).isoformat()


def make_source_reader(spark, **rows_by_source):
    return lambda name: create_df(spark, name, rows_by_source.get(name, []))


def test_rejected_latest_version_does_not_fall_back_to_older_version(spark, warehouse):
    documents = [("a", "e1", text(1)), ("b", "e1", "unknown"), ("c", None, text(1))]
    for _ in range(2):
        warehouse.run(
            replicate.replicate, EVENTS, create_df(spark, "event_docs", documents)
        )
    assert collect_rows(warehouse.read(EVENT_LOGS)) == []
    quarantined_rows = warehouse.read(EVENTS.quarantine).orderBy("object_id").collect()
    assert [row[:2] for row in quarantined_rows] == [
        ("b", "bad_time:event_time"),
        ("c", "required:event_id"),
    ]
    assert json.loads(quarantined_rows[0].document)["event_time"] == "unknown"


def test_replicates_nested_fields_of_any_json_type(spark, warehouse, tmp_path):
    common_fields = {"_id": {"$oid": "01"}, "user_id": "u", "start_time": text(1)}
    documents = [
        common_fields
        | {"session_id": "s1", "device": "kiosk", "actions": [1, {"a": None}]},
        common_fields
        | {"session_id": "s2", "device": {"screen": [800, 600], "kind": "tv"}},
        common_fields | {"device": 7},
    ]
    (tmp_path / "sessions.json").write_text("\n".join(map(json.dumps, documents)))
    exported_df = read_collection_export(
        spark, f"{tmp_path}/sessions.json", SESSIONS.source
    )
    warehouse.run(replicate.replicate, SESSIONS, exported_df)
    assert_same_rows(
        warehouse.read(SESSIONS.table).select("device", "actions"),
        [('"kiosk"', '[1,{"a":null}]'), ('{"screen":[800,600],"kind":"tv"}', "null")],
    )
    assert (
        json.loads(warehouse.read(SESSIONS.quarantine).first().document)["device"]
        == "7"
    )


def test_unreadable_collection_aborts_replication_of_all_collections(spark, warehouse):
    source_reader = make_source_reader(spark, event_docs=[("a", "e1", text(1))])

    def fail_on_reviews(name):
        if name == "review_docs":
            raise OSError("export is gone")
        return source_reader(name)

    with pytest.raises(OSError):
        warehouse.run(replicate.replicate_all, fail_on_reviews)
    assert collect_rows(warehouse.read(EVENT_LOGS)) == []


def test_each_collection_has_its_own_cursor(spark, warehouse):
    source_reader = make_source_reader(
        spark,
        event_docs=[("a", "e1", text(5))],
        session_docs=[("a", "s1", "u", text(5))],
    )
    report_df = warehouse.run(
        replicate.replicate_and_report, source_reader, {"event_docs": text(5)}
    )
    assert collect_rows(report_df.filter("rows_after > 0")) == [
        ("user_sessions", 1, 0, 0, 1, 0, 1)
    ]
    with pytest.raises(ValueError, match="events"):
        warehouse.run(replicate.replicate_all, source_reader, {"events": text(5)})


def test_strict_validation_reports_invalid_field_and_writes_nothing(spark, warehouse):
    source_reader = make_source_reader(
        spark, session_docs=[("a", "s1", "u", text(1), "")]
    )
    with pytest.raises(validation.InvalidDocumentError, match="session_docs.end_time"):
        warehouse.run(validation.check_documents, source_reader, strict=True)
    assert warehouse.read(validation.DOCUMENT_QUARANTINE).isEmpty()
    warehouse.run(validation.check_documents, make_source_reader(spark), strict=True)


def test_cursors_advance_per_batch_and_ignore_invalid_timestamps(spark, warehouse):
    first_batch = [("a", "e1", text(1)), ("b", None, text(2))]
    warehouse.run(
        cursors.extract_changes, make_source_reader(spark, event_docs=first_batch)
    )
    assert warehouse.mark(cursors.cursor_mark_key(EVENTS)) == text(2)
    assert warehouse.mark(cursors.cursor_mark_key(SESSIONS)) == "1970-01-01"

    second_batch = [("c", "e2", text(2)), ("d", "e3", text(3)), ("e", "e4", "unknown")]
    warehouse.run(
        cursors.extract_changes,
        make_source_reader(spark, event_docs=first_batch + second_batch),
    )
    assert warehouse.mark(cursors.cursor_mark_key(EVENTS)) == text(3)
    assert_same_rows(
        warehouse.read(cursors.changes_table(EVENTS)).select("event_id", "next_cursor"),
        [("e1", text(2)), ("e3", text(3)), ("e4", text(3))],
    )


def test_saved_cursors_advance_only_on_request_and_atomically_with_tables(
    spark, warehouse
):
    def run_replication(documents, advance):
        job = saved_cursors.replicate_from_saved_cursors
        report_df = warehouse.run(
            job, make_source_reader(spark, event_docs=documents), advance=advance
        )
        return report_df.filter("table_name = 'event_logs'").first()[2:5]

    first_batch = [("a", "e1", text(2)), ("b", "e2", "unknown")]
    late_batch = [("c", "e3", text(1))]
    assert run_replication(first_batch, advance=False) == (
        "1970-01-01",
        "1970-01-01",
        2,
    )
    with pytest.raises(KeyboardInterrupt), warehouse.transaction() as txn:
        saved_cursors.replicate_from_saved_cursors(
            txn, make_source_reader(spark, event_docs=late_batch), advance=True
        )
        raise KeyboardInterrupt
    assert run_replication(first_batch, advance=True) == ("1970-01-01", text(2), 2)
    assert run_replication(first_batch + late_batch, advance=True) == (
        text(2),
        text(2),
        1,
    )
    assert collect_rows(warehouse.read(EVENT_LOGS).select("event_id")) == [("e1",)]


def test_missing_required_field_fails_query(spark, awkward_dir, tmp_path):
    missing_id_dir = write_tables(tmp_path, {"session_docs": [{"inserted_at": day(1)}]})
    with pytest.raises(Exception, match="object_id is absent"):
        steps.required_fields(spark, missing_id_dir).collect()
    with pytest.raises(Exception, match="(session|user)_id is absent"):
        steps.required_fields(spark, awkward_dir, SESSIONS.required).collect()


def load_details(warehouse, details_by_id, **options):
    documents = [
        {"object_id": object_id, "details": details}
        for object_id, details in details_by_id.items()
    ]
    events_df = create_df(warehouse.spark, "event_docs", documents)
    warehouse.run(event_details.load_event_details, events_df, **options)
    details_df = warehouse.read(event_details.get_event_details_table(warehouse))
    rows_by_id = {row.object_id: row.asDict() for row in details_df.collect()}
    assert all(
        rows_by_id[object_id]["details"] == details
        for object_id, details in details_by_id.items()
    )
    return {
        object_id: {
            column: v
            for column, v in row.items()
            if v is not None and column.startswith("detail_")
        }
        for object_id, row in rows_by_id.items()
    }


def test_details_schema_evolution_adds_columns_and_widens_types(warehouse):
    first_result = load_details(
        warehouse, {"a": '{"amount": 2, "code": 404, "ok": true, "later": null}'}
    )
    assert first_result == {
        "a": {"detail_amount": 2, "detail_code": 404, "detail_ok": True}
    }
    batch = {
        "b": '{"amount": 2.5, "code": "E1", "client": {"build": 7, "tags": ["x"]}}',
        "c": "[1]",
    }
    second_result = load_details(warehouse, batch)
    assert second_result == {
        "a": {"detail_amount": 2.0, "detail_code": "404", "detail_ok": True},
        "b": {
            "detail_amount": 2.5,
            "detail_code": "E1",
            "detail_client_build": 7,
            "detail_client_tags": '["x"]',
        },
        "c": {},
    }
    assert load_details(warehouse, batch) == second_result


def test_repeated_type_widening_preserves_values(warehouse):
    for object_id, code in [
        ("a", "9007199254740993"),
        ("b", "404"),
        ("c", "2.5"),
        ("d", '"E1"'),
        ("e", "404"),
    ]:
        stored_details = load_details(warehouse, {object_id: f'{{"code": {code}}}'})
    codes = [stored_details[object_id]["detail_code"] for object_id in "abcde"]
    assert codes == ["9007199254740993", "404", "2.5", "E1", "404"]


def test_each_field_gets_a_column_unless_max_columns_is_exceeded(warehouse):
    colliding_fields = '{"A.b": 1, "a": {"b": 2}, "a.b": 3, "z": 4}'
    with pytest.raises(event_details.TooManyFieldsError, match="max_columns=3"):
        load_details(warehouse, {"a": colliding_fields}, max_columns=3)
    stored_details = load_details(
        warehouse,
        {"a": colliding_fields, "b": json.dumps({f"f{n}": n for n in range(201)})},
    )
    assert (
        sorted(stored_details["a"].values()) == [1, 2, 3, 4]
        and len(stored_details["b"]) == 201
    )


def test_details_table_contains_every_document(spark, data_dir):
    stored_rows = replication.event_details_evolving_table(spark, data_dir).collect()
    details_by_id = {
        row["object_id"]: row["details"] for row in table_rows(data_dir, "event_docs")
    }
    assert sorted(row.object_id for row in stored_rows) == sorted(details_by_id)
    for row in stored_rows:
        assert row.details == details_by_id[row.object_id]
        with suppress(TypeError, AttributeError, json.JSONDecodeError):
            amount = json.loads(row.details).get("amount")
            assert (amount and float(amount)) == (
                row["detail_amount"] and float(row["detail_amount"])
            )
