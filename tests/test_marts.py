"""Tests for marts with hand-computed results, and for reports that have no SQL equivalent."""

import itertools
import math
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from millrace.plans.marts import browsing, input_check, sales, sessions
from millrace.queries import marts
from millrace.queries.shared_sql import json_array_elements_text, seconds_between, utc
from millrace.tables import EVENT_LOGS, USER_ACTIVITY, USER_SESSIONS
from tests import brute_force
from tests.helpers import assert_same_rows, create_df, collect_rows, run_sql

NOON = datetime(2024, 1, 1, 12)


def seconds_after_noon(elapsed):
    return None if elapsed is None else NOON + timedelta(seconds=elapsed)


SESSIONS = [
    (
        "s1",
        "u1",
        NOON,
        seconds_after_noon(600),
        '["home","cart"]',
        None,
        '["click","click","buy"]',
    ),
    ("s2", "u1", NOON, seconds_after_noon(60), "[]", None, '["click"]'),
    ("s3", "u2", NOON, None, '["home"]', None, "null"),
]


def read_visited_pages(data_dir):
    _, rows = run_sql(
        data_dir,
        f"SELECT {json_array_elements_text('pages_visited')} FROM user_sessions",
    )
    return [pages for (pages,) in rows]


def test_daily_sales_accepts_numbers_and_plain_numeric_strings(spark):
    amounts = ["2", "-0.5", "1e1", '"+3.25"', '9, "amount": 0']
    amounts += ['"1e1"', '" 1"', "1e400", "true", "null", "[1]"]
    purchases = [
        ("e", NOON, "purchase", f'{{"user_id": "u", "amount": {amount}}}')
        for amount in amounts
    ]
    other_events = [
        ("e", NOON, "purchase", '{"product_id": "p", "user_id": 7}'),
        ("e", NOON, "Purchase", "{}"),
    ]
    assert_same_rows(
        sales.daily_sales(
            create_df(spark, EVENT_LOGS.schema, purchases + other_events)
        ),
        [(NOON.date(), None, 11, 6, 1, 14.75), (NOON.date(), "p", 1, 1, 0, None)],
    )


def test_input_validation_records_errors_and_strict_mode_raises_without_writing(
    spark, warehouse
):
    errors_by_input = {
        "": "broken_json",
        "[1] x": "broken_json",
        " null\n": "json_null",
    }
    errors_by_input |= {'"[]"': "not_array", " [{}] ": None}
    rows = [(text, "u", NOON, NOON, text) for text in errors_by_input] + [
        ("back", "u", NOON, seconds_after_noon(-1)),
        ("open", "u"),
    ]
    with warehouse.transaction() as txn:
        txn.append(USER_SESSIONS, create_df(spark, "user_sessions", rows))
    with pytest.raises(input_check.InvalidMartInput, match="pages_visited"):
        warehouse.run(input_check.check_mart_inputs, strict=True)
    assert warehouse.read(input_check.MART_INPUT_FINDINGS).isEmpty()

    warehouse.run(input_check.check_mart_inputs)
    errors_df = warehouse.read(input_check.MART_INPUT_FINDINGS).select(
        "row_key", "problem"
    )
    expected = [
        *errors_by_input.items(),
        ("back", "negative"),
        ("open", "missing_time"),
    ]
    assert_same_rows(errors_df, [row for row in expected if row[1]])


def test_page_rank(spark, data_dir):
    paths = read_visited_pages(data_dir)
    edges = [
        edge for path in paths for edge in itertools.pairwise(path) if None not in edge
    ]
    pages = sorted({page for path in paths for page in path} - {None})
    scores = brute_force.page_rank(pages, edges)
    out_degrees = Counter(source for source, _ in edges)
    expected = [(page, out_degrees[page], float(scores[page])) for page in pages]
    assert_same_rows(marts.page_rank(spark, data_dir), expected)


def test_frequent_page_sets(spark, data_dir):
    baskets = [
        basket
        for path in read_visited_pages(data_dir)
        if (basket := set(path) - {None})
    ]
    itemsets = brute_force.find_frequent_itemsets(
        baskets, max(5, math.ceil(len(baskets) / 100))
    )
    expected = [
        (sorted(pages), count, count / len(baskets))
        for pages, count in itemsets.items()
    ]
    assert_same_rows(marts.frequent_page_sets(spark, data_dir), expected)


def test_page_set_support_threshold_is_inclusive(spark):
    paths = [('["a","b"]',)] * 7 + [('["c","d"]',)] * 6 + [('["e"]',)] * 687
    itemsets_df = browsing.frequent_page_sets(
        create_df(spark, "pages_visited string", paths)
    )
    assert collect_rows(itemsets_df) == [(["a", "b"], 7, 0.01)]


def test_frequent_pages(spark, data_dir):
    counts = Counter(
        page
        for path in read_visited_pages(data_dir)
        for page in path
        if page is not None
    )
    check_frequent_pages(
        marts.frequent_pages_approx(spark, data_dir), counts, counts.total()
    )


def test_frequent_pages_when_cardinality_exceeds_sketch_capacity(spark):
    page_expr = "case when id % 200 = 0 then 'often' when id % 300 = 1 then 'seldom' else string(id) end"
    paths_df = spark.range(600_000).select(
        F.expr(f"to_json(array({page_expr}))").alias("pages_visited")
    )
    check_frequent_pages(
        browsing.frequent_pages(paths_df), {"often": 3000, "seldom": 2000}, 600_000
    )


def check_frequent_pages(report_df, exact_counts, total):
    rows = report_df.collect()
    assert {row.page for row in rows} >= {
        p for p, n in exact_counts.items() if n >= 0.005 * total
    }
    for page, estimate, total_visits in rows:
        assert total_visits == total and exact_counts[page] >= 0.004 * total
        assert abs(estimate - exact_counts[page]) <= math.ceil(0.001 * total)


def test_duration_quantiles(spark, data_dir):
    duration_sql = seconds_between("start_time", "end_time")
    _, rows = run_sql(
        data_dir,
        f"SELECT start_time::DATE, {duration_sql} AS s FROM user_sessions WHERE s NOT NULL",
    )
    durations = brute_force.group_by_key(
        [*rows, *[(None, duration) for _, duration in rows]]
    )
    report = marts.session_duration_quantiles_approx(spark, data_dir).collect()
    assert {row.start_day: row.sessions for row in report} == {
        d: len(v) for d, v in durations.items()
    }
    for day, _, *estimates in report:
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
            assert brute_force.rank_error(durations[day], estimate, quantile) <= 0.005


def test_active_users(spark, data_dir):
    activity_sql = f"SELECT {utc('start_time')}::DATE AS day, user_id FROM session_docs"
    users_by_day = brute_force.group_by_key(
        run_sql(data_dir, f"{activity_sql} WHERE day NOT NULL AND user_id NOT NULL")[1]
    )
    report = marts.active_users_approx(spark, data_dir).collect()
    assert {row.active_day: row.documents for row in report} == {
        d: len(u) for d, u in users_by_day.items()
    }
    for window_end, _, *estimates in report:
        for estimate, window_days in zip(estimates, sessions.ACTIVE_USER_WINDOW_DAYS):
            exact_count = len(
                {
                    u
                    for day in users_by_day
                    if 0 <= (window_end - day).days < window_days
                    for u in users_by_day[day]
                }
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_user_sketches_stay_small_and_accurate_at_high_cardinality(spark, warehouse):
    documents_df = spark.range(400_000).selectExpr(
        "string(id div 2) as user_id",
        "concat('2026-01-0', 1 + id % 4, 'T00:00:00') as start_time",
    )
    warehouse.run(sessions.refresh_user_sketches, documents_df)
    sketches_df = warehouse.read(sessions.DAILY_USER_SKETCHES)
    assert all(len(row.users) < 40_000 for row in sketches_df.collect())
    latest_row = (
        sessions.active_users(sketches_df).orderBy(F.desc("active_day")).first()
    )
    assert (latest_row.users_1d, latest_row.users_7d) == pytest.approx(
        (100_000, 200_000), rel=0.03
    )
