"""Tests that write modes behave consistently across warehouse and database sinks and roll back on failure."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace.scratch import (
    materialize,
    materialize_result,
    get_scratch_root,
    temporary_tables,
)
from millrace.session import session_settings
from millrace.sinks.warehouse import ConcurrentModificationError
from millrace.storage import Location
from millrace.tables import Table
from tests.helpers import (
    create_arrow_table,
    assert_same_rows,
    get_scanned_files,
    create_df,
    collect_rows,
)

KEYED_TABLE = Table(
    "keyed", "id string, owner string, value int, version int", key=("id",)
)
PARTITIONED_TABLE = Table("dated", "id int, day date", day_column="day")
ARRAY_TABLE = Table("lists", "id string, items array<string>")


def write(store, mode, table, *rows, **options):
    with store.transaction() as txn:
        getattr(txn, mode)(
            table, rows=create_df(store.spark, table.schema, rows), **options
        )


def test_replace_from_preserves_files_in_earlier_partitions(warehouse):
    write(
        warehouse,
        "append",
        PARTITIONED_TABLE,
        (1, date(2024, 1, 13)),
        (2, None),
        (3, date(2024, 1, 14)),
    )
    files_before = get_scanned_files(warehouse.read(PARTITIONED_TABLE))
    write(warehouse, "replace_from", PARTITIONED_TABLE, first_day=date(2024, 1, 14))
    snapshot_path, partition_path = warehouse.retired_paths()
    assert snapshot_path.endswith("01.json") and partition_path.endswith("=2024-01-14")
    assert get_scanned_files(warehouse.read(PARTITIONED_TABLE)) == {
        file for file in files_before if not file.startswith(partition_path)
    }


def test_replace_from_rejects_data_not_partitioned_by_day(warehouse):
    write(
        warehouse,
        "append",
        replace(PARTITIONED_TABLE, day_column=None),
        (1, date(2024, 1, 14)),
    )
    with pytest.raises(ValueError, match="not laid out by day"):
        write(warehouse, "replace_from", PARTITIONED_TABLE, first_day=date(2024, 1, 14))


def test_large_table_rewrites_only_files_with_changed_keys(
    spark, warehouse, as_if_large
):
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        write(warehouse, "append", KEYED_TABLE, *[(key, None, 0, 0) for key in "cab"])
    file_a, file_b, file_c = sorted(get_scanned_files(warehouse.read(KEYED_TABLE)))
    write(warehouse, "upsert", KEYED_TABLE, ("b", None, 1, 1), ("d", None, 1, 1))
    assert get_scanned_files(warehouse.read(KEYED_TABLE)) & {
        file_a,
        file_b,
        file_c,
    } == {file_a, file_c}
    with warehouse.transaction() as txn:
        txn.replace_keys(
            KEYED_TABLE,
            create_df(spark, "id string", [("c",)]),
            create_df(spark, KEYED_TABLE.schema, []),
        )
    assert get_scanned_files(warehouse.read(KEYED_TABLE)) & {
        file_a,
        file_b,
        file_c,
    } == {file_a}

    # Simulate a retention job deleting the retired paths.
    assert {file_b, file_c} < set(warehouse.retired_paths())
    for path in warehouse.retired_paths():
        Path(path.removeprefix("file:")).unlink()

    with warehouse.transaction() as txn:
        txn.compact(KEYED_TABLE)
    assert len(get_scanned_files(warehouse.read(KEYED_TABLE))) == 1
    assert_same_rows(
        warehouse.read(KEYED_TABLE).select("id", "value"),
        [("a", 0), ("b", 1), ("d", 1)],
    )


def test_upsert_and_compaction_preserve_undeclared_columns(warehouse, either_scale):
    extended_table = KEYED_TABLE.extended("note string")
    write(
        warehouse,
        "append",
        extended_table,
        ("a", None, 0, 0, "kept"),
        ("b", None, 0, 0, "also kept"),
    )
    write(warehouse, "upsert", KEYED_TABLE, ("b", None, 1, 1), ("c", None, 1, 1))
    with warehouse.transaction() as txn:
        txn.compact(KEYED_TABLE)
    stored_df = warehouse.read(extended_table).select("id", "value", "note")
    assert_same_rows(
        stored_df, [("a", 0, "kept"), ("b", 1, "also kept"), ("c", 1, None)]
    )


def test_snapshot_size_does_not_grow_with_file_count(spark, warehouse):
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": 1}):
        for file_count in (10, 99):
            write(warehouse, "overwrite", ARRAY_TABLE, *[("a", None)] * file_count)
    first_size, second_size = [
        path.stat().st_size
        for path in Path(warehouse.root.path).glob("snapshots/*.json")
    ]
    assert (
        first_size == second_size
        and len(get_scanned_files(warehouse.read(ARRAY_TABLE))) == 99
    )


def test_keep_layout_preserves_source_schema_across_writes(
    spark, warehouse, tmp_path, either_scale
):
    source_schema = "Theirs string, VALUE double, Id string"
    create_df(spark, source_schema, [("mine", 0.0, "a")]).write.parquet(
        f"{tmp_path}/theirs"
    )
    with warehouse.transaction() as txn:
        txn.copy_from(KEYED_TABLE, f"{tmp_path}/theirs", keep_layout=True)
    write(
        warehouse,
        "upsert",
        KEYED_TABLE,
        ("a", "ann", 1, 1),
        ("b", "bo", 2, 1),
        version=["version"],
    )
    assert_same_rows(
        warehouse.read_as_stored(KEYED_TABLE), [("mine", 1.0, "a"), (None, 2.0, "b")]
    )
    write(warehouse, "overwrite", KEYED_TABLE, ("c", "cy", 3, 1))
    assert (
        warehouse.read_as_stored(KEYED_TABLE).dtypes
        == create_df(spark, source_schema, []).dtypes
    )
    assert collect_rows(warehouse.read(KEYED_TABLE)) == [("c", None, 3, None)]


def test_reads_use_snapshot_isolation(warehouse):
    write(warehouse, "append", ARRAY_TABLE, ("old", None))
    snapshot_df = warehouse.read(ARRAY_TABLE)
    write(warehouse, "overwrite", ARRAY_TABLE, ("new", None))
    assert collect_rows(snapshot_df) == [("old", None)]


def test_upsert_into_copied_table_does_not_modify_source(spark, warehouse, tmp_path):
    source_path = str(tmp_path / "original")
    create_df(spark, KEYED_TABLE.schema, [("a", None, 1, 1)]).write.parquet(source_path)
    with warehouse.transaction() as txn:
        txn.copy_from(KEYED_TABLE, source_path)
    write(warehouse, "upsert", KEYED_TABLE, ("a", None, 2, 2))
    assert collect_rows(warehouse.read(KEYED_TABLE)) == [("a", None, 2, 2)]
    assert collect_rows(spark.read.parquet(source_path)) == [("a", None, 1, 1)]


def test_upsert_replaces_copied_file_with_special_characters_in_name(
    warehouse, tmp_path, as_if_large
):
    (tmp_path / "original").mkdir()
    for key, file_name in [("a", "a 100%+1.parquet"), ("b", "plain.parquet")]:
        pq.write_table(
            create_arrow_table(KEYED_TABLE.schema, [(key, None, 1, 1)]),
            tmp_path / "original" / file_name,
        )
    with warehouse.transaction() as txn:
        txn.copy_from(KEYED_TABLE, f"{tmp_path}/original")
    write(warehouse, "upsert", KEYED_TABLE, ("a", None, 2, 2))
    assert_same_rows(
        warehouse.read(KEYED_TABLE), [("a", None, 2, 2), ("b", None, 1, 1)]
    )


def test_failed_transaction_rolls_back_marks_and_data_files(spark, warehouse):
    with pytest.raises(KeyboardInterrupt), warehouse.transaction() as txn:
        txn.append(ARRAY_TABLE, create_df(spark, ARRAY_TABLE.schema, [("a", None)]))
        txn.set_mark("cursor", "2026")
        raise KeyboardInterrupt
    assert warehouse.mark("cursor") is None
    assert not list(Path(warehouse.root.path).rglob("*.parquet"))


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.append(ARRAY_TABLE, create_df(spark, ARRAY_TABLE.schema, [("outer", None)]))
        write(warehouse, "append", PARTITIONED_TABLE, (1, None))
    with pytest.raises(
        ConcurrentModificationError, match="lists"
    ), warehouse.transaction() as txn:
        txn.append(ARRAY_TABLE, create_df(spark, ARRAY_TABLE.schema, [("lost", None)]))
        write(warehouse, "append", ARRAY_TABLE, ("inner", None))
    assert collect_rows(warehouse.read(PARTITIONED_TABLE)) == [(1, None)]
    assert_same_rows(warehouse.read(ARRAY_TABLE).select("id"), [("outer",), ("inner",)])


def test_temporary_tables_use_scratch_root_and_are_deleted_on_exit(spark):
    outer_df = materialize(spark.range(1))
    with temporary_tables():
        path = materialize(spark.range(1)).inputFiles()[0]
        assert get_scratch_root(spark) in path and Location(spark, path).exists()
    assert not Location(spark, path).exists()
    assert outer_df.count() == 1


def test_materialize_result_keeps_output_and_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    def double_ids():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].selectExpr("2 * id as id")

    assert_same_rows(materialize_result(double_ids), [(0,), (2,), (4,)])
    assert not Location(spark, intermediate_dfs[0].inputFiles()[0]).exists()
