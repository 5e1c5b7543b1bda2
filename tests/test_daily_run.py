"""Tests for the daily pipeline run through the Python API and the CLI."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from millrace import cli
from millrace.plans.daily_run import LANES, get_finished_jobs, run_day, table_totals
from millrace.queries import (
    daily,
    feeds_sql,
    marts_sql,
    replication_sql,
    streams_sql,
    temperature_sql,
)
from millrace.queries.dataset import Dataset
from millrace.queries.replication import STORED_TABLES
from millrace.session import session_settings
from millrace.sources.schemas import DOCUMENT_SCHEMAS
from millrace.tables import (
    DAILY_TABLES,
    EVENT_LOGS,
    PETS,
    SUPPORT_STATS,
    TEMPERATURE_CALENDAR,
)
from tests.helpers import assert_same_rows, collect_rows, run_sql

RUN_DATE = date(2026, 3, 29)
INITIAL_TABLES = (TEMPERATURE_CALENDAR, *STORED_TABLES)


@pytest.fixture(scope="module")
def unbroken(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    warehouse = data.warehouse(*INITIAL_TABLES)
    run_day(warehouse, data.source, RUN_DATE)
    return warehouse


def test_marts_are_built_from_newly_replicated_tables(unbroken, sample_dir):
    def count_rows(sql):
        return run_sql(sample_dir, f"SELECT count(*) FROM ({sql})")[1][0][0]

    totals = {row.table_name: row for row in table_totals(unbroken).collect()}
    page_actions_sql = marts_sql.page_action_rows(
        f"({replication_sql.REPLICATED_SESSIONS})"
    )
    assert totals["user_activity"].mart_total == count_rows(page_actions_sql)
    assert totals["support_stats"].mart_total == count_rows(
        replication_sql.REPLICATED_TICKETS
    )
    assert totals["pets"][1:] == (count_rows(feeds_sql.PETS), None)
    assert totals["temperature_calendar"].row_count == count_rows(
        temperature_sql.CALENDAR_AFTER_DAILY_LOAD
    )


def test_restarted_run_matches_uninterrupted_run(spark, unbroken, sample_dir):
    assert_same_rows(
        daily.daily_run_with_restart(spark, sample_dir), table_totals(unbroken)
    )


@pytest.mark.thorough
def test_run_with_empty_input_reports_all_tables(spark, empty_dir):
    marts = ("support_stats", "user_activity")
    expected = [
        (table.name, 0, 0 if table.name in marts else None) for table in DAILY_TABLES
    ]
    assert_same_rows(daily.daily_run_with_restart(spark, empty_dir), expected)


def test_failed_run_resumes_without_duplicate_appends(spark, unbroken, sample_dir):
    data = Dataset(spark, sample_dir)
    warehouse = data.warehouse(*INITIAL_TABLES)

    def read_source_failing_on_reviews(name):
        if name == "review_docs":
            raise OSError("export is late")
        return data.source(name)

    with pytest.raises(OSError):
        run_day(warehouse, read_source_failing_on_reviews, RUN_DATE)
    assert get_finished_jobs(warehouse, RUN_DATE) == [
        job for lane in LANES[:-1] for job in lane
    ]
    assert warehouse.read(SUPPORT_STATS).isEmpty()

    run_day(warehouse, data.source, RUN_DATE)
    for table in DAILY_TABLES:
        assert_same_rows(warehouse.read(table), unbroken.read(table))


@pytest.mark.thorough
def test_individual_cli_commands_match_daily_run(
    spark, warehouse, unbroken, sample_dir, tmp_path
):
    def run_cli(*args):
        cli.main([*args, "--warehouse", warehouse.root.path])

    input_args = ("--inputs", sample_dir)
    for table in INITIAL_TABLES:
        run_cli("import-table", table.name, f"{sample_dir}/{table.name}.parquet")
    for job in ("pets", "nutrition", "temperature-extremes"):
        run_cli(job, *input_args)
    run_cli("temperature-recent-days", "--run-date", "2026-03-29", *input_args)
    run_cli("replicate", "--cursor", "event_docs=1970-01-01", *input_args)
    run_cli("support-stats")
    run_cli("user-activity")
    assert_same_rows(table_totals(warehouse), table_totals(unbroken))

    run_cli("temperature-reload", *input_args)
    run_cli("export-table", "temperature_calendar", str(tmp_path / "calendar"))
    _, expected = run_sql(sample_dir, temperature_sql.RELOADED_CALENDAR)
    assert_same_rows(spark.read.parquet(str(tmp_path / "calendar")), expected)


def test_stream_and_report_commands(spark, warehouse, sample_dir, tmp_path):
    (tmp_path / "landing").mkdir()
    pq.write_table(
        pq.read_table(f"{sample_dir}/pet_files.parquet"),
        tmp_path / "landing" / "1.parquet",
    )
    cli.main(
        [
            "stream",
            "pets",
            "--landing",
            f"{tmp_path}/landing",
            "--warehouse",
            warehouse.root.path,
        ]
    )
    assert_same_rows(warehouse.read(PETS), run_sql(sample_dir, streams_sql.PET_ROWS)[1])

    cli.main(
        ["report", "moderation_flag_stats", f"{tmp_path}/flags", "--inputs", sample_dir]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/flags"),
        run_sql(sample_dir, marts_sql.FLAG_STATS)[1],
    )


def test_daily_run_on_raw_files_splits_csv_and_uses_saved_cursors(
    spark, warehouse, tmp_path, capsys
):
    def run_cli(*args):
        cli.main([*args, "--warehouse", warehouse.root.path])
        return capsys.readouterr().out

    # These raw files are synthetic test data.
    event_template = '{{"_id":{{"$oid":"0{0}"}},"event_id":"e{0}","timestamp":"2026-03-0{0}T00:00:00","details":1.0}}'
    records = [f"r{i},A,29-03-2026 08:00,20,In" for i in range(300)]
    contents = dict.fromkeys(
        [*DOCUMENT_SCHEMAS, "pet_files", "nutrition_files"], ""
    ) | {
        "event_docs": "\n".join(map(event_template.format, (1, 3))),
        "temperature_readings": "\n".join(
            ["id,room_id/id,noted_date,temp,out/in", *records]
        ),
    }
    for name, content in contents.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "1.txt").write_text(content)

    run_cli("saved-cursors", "--set", "event_docs=2026-03-02")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4_000}):
        run_cli(
            "day",
            "--run-date",
            "2026-03-29",
            "--inputs",
            str(tmp_path),
            "--advance-cursors",
        )
    assert collect_rows(warehouse.read(EVENT_LOGS).select("event_id", "details")) == [
        ("e3", "1.0")
    ]
    assert warehouse.read(TEMPERATURE_CALENDAR).distinct().count() == 300
    assert "event_docs=2026-03-03T00:00:00" in run_cli("saved-cursors")
    assert "snapshots/000000000001.json" in run_cli("list-retired")


def test_daily_run_handles_large_feed_with_low_memory(low_memory_spark, bulky_feed_dir):
    totals_df = daily.daily_run_with_restart(low_memory_spark, bulky_feed_dir)
    counts = {row.table_name: row.row_count for row in totals_df.collect()}
    assert (counts["daily_values"], counts["foods"], counts["food_nutrients"]) == (
        3,
        200,
        1400,
    )
