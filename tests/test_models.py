"""Tests that each model beats its baseline on held-out data and has no target leakage."""

import json
import math
import random
from collections import Counter
from datetime import date
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.models import forecast, moderation, recommendations, segments, tickets
from millrace.queries import models
from millrace.queries.dataset import Dataset
from millrace.queries.shared_sql import json_array_elements_text, seconds_between
from millrace.queries.temperature_sql import READINGS_CTE
from millrace.tables import MODERATION_QUEUE, SUPPORT_TICKETS
from tests.brute_force import group_by_key
from tests.helpers import assert_same_rows, create_df, collect_rows, run_sql

MARCH = date(2026, 3, 1)


def test_moderation_scores_rank_rejections_first(spark, data_dir):
    _, new_reviews = run_sql(
        data_dir,
        """SELECT object_id, moderation_status FROM review_docs
        ANTI JOIN moderation_queue USING (review_id) WHERE review_id IS NOT NULL""",
    )
    predictions = models.review_moderation_model(spark, data_dir).collect()
    assert sorted(row.object_id for row in predictions) == sorted(dict(new_reviews))
    assert all(0 <= row.reject_score <= 1 for row in predictions)
    statuses = dict(new_reviews)
    scores = group_by_key(
        (statuses[row.object_id], row.reject_score) for row in predictions
    )
    if len(scores["approved"]) + len(scores["rejected"]) >= 200:
        pairwise_signs = np.sign(
            np.subtract.outer(scores["rejected"], scores["approved"])
        )
        assert (pairwise_signs.mean() + 1) / 2 >= 0.8


def get_new_ticket_ids(data_dir):
    new_tickets_sql = "SELECT DISTINCT ticket_id FROM ticket_docs ANTI JOIN support_tickets USING (ticket_id)"
    return run_sql(data_dir, f"{new_tickets_sql} WHERE ticket_id IS NOT NULL")[1]


def test_issue_type_model_meets_accuracy_threshold(spark, data_dir):
    predictions = models.ticket_issue_model(spark, data_dir).collect()
    assert_same_rows([row[:1] for row in predictions], get_new_ticket_ids(data_dir))
    assert all(row.predicted_issue in tickets.ISSUE_TYPES for row in predictions)
    labeled_rows = [row for row in predictions if row.issue_type in tickets.ISSUE_TYPES]
    if len(labeled_rows) >= 200:
        assert (
            fmean(row.issue_type == row.predicted_issue for row in labeled_rows) >= 0.8
        )


def test_resolution_time_model_beats_geometric_mean_baseline(spark, data_dir):
    predictions = models.ticket_resolution_model(spark, data_dir).collect()
    assert_same_rows([row[:1] for row in predictions], get_new_ticket_ids(data_dir))
    assert all(0 < row.predicted_seconds < math.inf for row in predictions)
    log_durations = np.log(
        [row[1:] for row in predictions if row.actual_seconds is not None]
    )
    if len(log_durations) >= 100:
        _, ((baseline,),) = run_sql(
            data_dir,
            f"""SELECT avg(ln({seconds_between("created_at", "updated_at")})) FROM support_tickets
            WHERE status IN ('resolved', 'closed') AND updated_at > created_at""",
        )
        predicted, actual = log_durations.T
        assert (
            np.abs(predicted - actual).mean() <= 0.8 * np.abs(baseline - actual).mean()
        )


def get_viewed_products(data_dir, table, pages_expr):
    visits_sql = f"SELECT user_id, unnest({pages_expr}) AS page FROM {table} WHERE user_id IS NOT NULL"
    _, views = run_sql(
        data_dir,
        f"SELECT user_id, page[11:] FROM ({visits_sql}) WHERE page LIKE '/products/_%'",
    )
    return set(views)


def test_recommendations_fill_top_k_exclude_viewed_and_beat_popularity_baseline(
    spark, data_dir
):
    train_views = get_viewed_products(
        data_dir, "user_sessions", json_array_elements_text("pages_visited")
    )
    holdout_views = get_viewed_products(data_dir, "session_docs", "pages_visited")
    viewer_counts = Counter(product for _, product in train_views)
    products_by_popularity = sorted(
        viewer_counts, key=lambda product: (-viewer_counts[product], product)
    )
    rows = sorted(models.product_recommendation_model(spark, data_dir).collect())
    recs_by_user = group_by_key((row.user_id, row) for row in rows)
    views_by_user = group_by_key(train_views)
    baseline_hits = 0
    assert recs_by_user.keys() <= views_by_user.keys()
    for user in views_by_user:
        unviewed = [
            product
            for product in products_by_popularity
            if (user, product) not in train_views
        ]
        assert [row.place for row in recs_by_user[user]] == list(
            range(1, len(unviewed[:10]) + 1)
        )
        assert len(
            {row.product_id for row in recs_by_user[user]} & set(unviewed)
        ) == len(recs_by_user[user])
        baseline_hits += sum(
            (user, product) in holdout_views for product in unviewed[:10]
        )
    assert all(
        row.viewed_later == ((row.user_id, row.product_id) in holdout_views)
        for row in rows
    )
    if len(views_by_user) >= 200:
        assert sum(row.viewed_later for row in rows) > 1.5 * baseline_hits


def test_top_k_ranking_matches_brute_force_scoring(spark, either_scale):
    rng = random.Random(3)
    user_factors = {
        f"u{n}": [rng.choice([0, rng.random()]) for _ in range(3)] + [0.01]
        for n in range(20)
    }
    product_factors = {f"p{n}": [rng.random() for _ in range(4)] for n in range(40)}
    viewed = {
        user: rng.sample(sorted(product_factors), rng.choice([1, 5, 38, 40]))
        for user in user_factors
    }
    expected = []
    for user, user_vector in user_factors.items():
        scores = {
            p: max(np.multiply(user_vector, v))
            for p, v in product_factors.items()
            if p not in viewed[user]
        }
        top_products = sorted(scores, key=scores.get, reverse=True)[:5]
        expected += [
            (user, rank, product) for rank, product in enumerate(top_products, start=1)
        ]
    actual_df = recommendations.rank_unviewed_products(
        create_df(
            spark,
            "user_id string, tastes array<double>, viewed bigint",
            [
                (user, user_vector, len(viewed[user]))
                for user, user_vector in user_factors.items()
            ],
        ),
        create_df(
            spark, "product_id string, tastes array<double>", product_factors.items()
        ),
        create_df(
            spark,
            "user_id string, product_id string",
            [(u, p) for u in viewed for p in viewed[u]],
        ),
        places=5,
    )
    assert_same_rows(actual_df, expected)


def test_user_id_hash_collisions_do_not_affect_recommendations(spark):
    names_df = spark.range(200_000).selectExpr("concat('user_', id) as name")
    collisions_df = (
        names_df.groupBy(F.hash("name"))
        .agg(F.collect_list("name").alias("names"))
        .filter("size(names) > 1")
    )
    user_a, user_b = collisions_df.first().names

    def make_session(user, category, products):
        return {
            "user_id": user,
            "pages_visited": json.dumps([f"/products/{category}{n}" for n in products]),
        }

    rows = [
        make_session(f"{category}{n}", category, range(4))
        for category in "ab"
        for n in range(20)
    ]
    rows += [make_session(user_a, "a", range(3)), make_session(user_b, "b", range(3))]
    sessions_df = create_df(spark, "user_sessions", rows)
    top_product_by_user = dict(
        recommendations.recommend_products(sessions_df, places=1)
        .drop("place")
        .collect()
    )
    assert (top_product_by_user[user_a], top_product_by_user[user_b]) == ("a3", "b3")


def test_issue_type_model_uses_rare_terms_in_large_vocabulary(spark):
    common_text = " ".join(f"w{i}" for i in range(270_000))
    history = [
        {
            "ticket_id": issue,
            "issue_type": issue,
            "messages": json.dumps([{"message": f"{common_text} {word}"}]),
        }
        for issue, word in [("payment", "invoice"), ("refund", "moneyback")]
    ]
    new_tickets_df = create_df(
        spark,
        "ticket_docs",
        [{"ticket_id": "new", "messages": [{"message": "moneyback"}]}],
    )
    predictions_df = tickets.predict_issue_types(
        create_df(spark, "support_tickets", history), new_tickets_df
    )
    assert collect_rows(predictions_df) == [("new", None, "refund")]


def test_forecast_beats_per_room_median_baseline(spark, data_dir):
    daily_medians_sql = f"{READINGS_CTE} SELECT room_id, noted_date, median(temp) FROM clean GROUP BY ALL"
    _, daily_medians = run_sql(data_dir, daily_medians_sql)
    history_by_room = group_by_key(
        (room, temp) for room, day, temp in daily_medians if day < MARCH
    )
    rows = models.temperature_forecast(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [d for d in daily_medians if d[1] >= MARCH and d[0] in history_by_room],
    )
    assert all(math.isfinite(row.predicted_temp) for row in rows)
    if len(rows) >= 200:
        error = median(abs(row.actual_temp - row.predicted_temp) for row in rows)
        assert error <= 0.7 * median(
            abs(row.actual_temp - median(history_by_room[row.room_id])) for row in rows
        )


def test_forecast_ignores_same_day_and_future_readings(spark, sample_dir):
    readings_df = Dataset(spark, sample_dir).source("temperature_readings")
    should_modify = F.col("noted_date").rlike(r"^[23]\d-0?3-") & F.col("temp").rlike(
        r"^\d+$"
    )
    modified_df = readings_df.withColumn(
        "temp", F.when(should_modify, "23").otherwise(F.col("temp"))
    )
    expected_df, actual_df = (
        forecast.forecast_rooms(df, MARCH)
        .filter("noted_date <= '2026-03-20'")
        .drop("actual_temp")
        for df in (readings_df, modified_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_predictions_have_no_target_leakage(spark, sample_dir):
    data = Dataset(spark, sample_dir)
    for predict, table, source, target_col, actual_col in [
        (
            moderation.score_new_reviews,
            MODERATION_QUEUE,
            "review_docs",
            "moderation_status",
            "",
        ),
        (
            tickets.predict_issue_types,
            SUPPORT_TICKETS,
            "ticket_docs",
            "issue_type",
            "issue_type",
        ),
        (
            tickets.predict_resolution_times,
            SUPPORT_TICKETS,
            "ticket_docs",
            "updated_at",
            "actual_seconds",
        ),
    ]:
        train_df = data.table(table)
        documents_df = data.source(source)
        masked_df = documents_df.withColumn(target_col, F.lit("hidden"))
        assert_same_rows(
            predict(train_df, masked_df).drop(actual_col),
            predict(train_df, documents_df).drop(actual_col),
        )


@pytest.mark.parametrize(
    "history", ["false", "issue_type = 'login'", "messages not like '%message%'"]
)
def test_ticket_models_handle_little_or_no_training_data(spark, awkward_dir, history):
    data = Dataset(spark, awkward_dir)
    train_df = data.table(SUPPORT_TICKETS).filter(history)
    documents_df = data.source("ticket_docs")
    issues = {
        row.predicted_issue
        for row in tickets.predict_issue_types(train_df, documents_df).collect()
    }
    assert len(issues) == 1 and issues < set(tickets.ISSUE_TYPES)
    resolution_times = tickets.predict_resolution_times(
        train_df, documents_df
    ).collect()
    assert all(row.predicted_seconds > 0 for row in resolution_times)


@pytest.mark.parametrize("history", ["false", "moderation_status = 'rejected'"])
def test_scores_reviews_with_empty_or_single_class_training_data(
    spark, awkward_dir, history
):
    data = Dataset(spark, awkward_dir)
    train_df = data.table(MODERATION_QUEUE).filter(history)
    predictions_df = moderation.score_new_reviews(train_df, data.source("review_docs"))
    assert all(0.5 <= row.reject_score < 1 for row in predictions_df.collect())


def test_forecast_with_one_day_of_history_repeats_last_value(spark):
    readings = [
        (1, "a", "Hall", "28-02-2026 10:00", "20", "In"),
        (2, "b", "Hall", "01-03-2026 10:00", "25", "In"),
    ]
    predictions_df = forecast.forecast_rooms(
        create_df(spark, "temperature_readings", readings), MARCH
    )
    assert collect_rows(predictions_df) == [("Hall", MARCH, 25.0, 20.0)]


def test_segments_explain_most_of_the_variance(spark, data_dir):
    duration_sql = seconds_between("start_time", "end_time")
    _, expected = run_sql(
        data_dir,
        f"""SELECT user_id, count(*), avg(len({json_array_elements_text("pages_visited")})),
            avg(len({json_array_elements_text("actions")})), coalesce(avg({duration_sql}) FILTER ({duration_sql} >= 0), 0)
        FROM user_sessions WHERE user_id IS NOT NULL GROUP BY user_id""",
    )
    rows = models.user_segments(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert {row.segment for row in rows} <= set(range(5))
    if len(rows) >= 200:
        log_features = np.log1p([row[1:-1] for row in rows])
        scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
            axis=0
        )
        clusters = group_by_key(
            zip([row.segment for row in rows], scaled_features)
        ).values()
        assert (
            sum(np.var(cluster, axis=0).sum() * len(cluster) for cluster in clusters)
            <= 0.45 * scaled_features.size
        )


@pytest.mark.parametrize("paths", [["[]"], ["[1]"] * 3, ["[]", "[]", "[1, 2]"]])
def test_users_with_identical_features_share_a_segment(spark, paths):
    sessions = [
        {"user_id": str(n), "pages_visited": path} for n, path in enumerate(paths)
    ]
    segments_df = segments.segment_users(create_df(spark, "user_sessions", sessions))
    assert segments_df.select("avg_pages", "segment").distinct().count() == len(
        set(paths)
    )
