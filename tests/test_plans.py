"""Tests that physical plans retain the optimizations needed for large inputs."""

import re

import pytest

from millrace.operators.joins import filter_by_keys
from millrace.plans.replication.collections import TICKETS
from millrace.plans.replication.replicate import validate_latest_documents
from millrace.plans.temperature import readings, rooms
from millrace.queries import steps
from millrace.queries.dataset import Dataset
from millrace.scratch import materialize
from millrace.session import session_settings
from millrace.sizing import repartition_for_parsing
from millrace.tables import USER_SESSIONS
from tests.helpers import get_physical_plan


@pytest.fixture
def data(spark, sample_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield Dataset(spark, sample_dir)


def test_cursor_filter_is_pushed_down_and_partial_aggregation_precedes_shuffle(data):
    plan = get_physical_plan(
        validate_latest_documents(TICKETS, data.source(TICKETS.source), "2026-03-01")
    )
    assert "PushedFilters: [Or(GreaterThan(created_at,2026-03-01)," in plan
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max_by")


def test_trim_outliers_avoids_shuffles_and_joins_and_parses_dates_once(data):
    plan = get_physical_plan(
        readings.trim_outliers(data.source("temperature_readings"))
    )
    assert "EqualTo(out_in,In)" in plan
    assert "Exchange" not in plan and "Join" not in plan
    assert plan.count("regexp_replace") == 1


def test_scans_prune_unused_columns(spark, sample_dir, data):
    assert "ReadSchema: struct<line_no:bigint,noted_date:string>" in get_physical_plan(
        steps.truncate_to_date(spark, sample_dir)
    )
    assert "ReadSchema: struct<room_id:string,noted_date:string>" in get_physical_plan(
        rooms.find_sensor_gaps(data.source("temperature_readings"))
    )


def test_batch_key_range_is_pushed_down_to_scan(spark, data):
    keys_df = spark.sql("values ('s1'), ('s5') as batch(session_id)")
    plan = get_physical_plan(filter_by_keys(data.table(USER_SESSIONS), keys_df))
    assert "GreaterThanOrEqual(session_id,s1), LessThanOrEqual(session_id,s5)" in plan


def test_repartitions_only_mid_sized_tables_with_few_files(
    spark, large_sample_dir, awkward_dir
):
    single_file_df = Dataset(spark, large_sample_dir).table(USER_SESSIONS)
    assert "RoundRobin" in get_physical_plan(repartition_for_parsing(single_file_df))
    multi_file_df = materialize(
        single_file_df.repartition(spark.sparkContext.defaultParallelism)
    )
    for df in (multi_file_df, Dataset(spark, awkward_dir).table(USER_SESSIONS)):
        assert repartition_for_parsing(df) is df
