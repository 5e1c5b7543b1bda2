"""Predict the issue type and resolution time of tickets that have not been loaded yet."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_text import parse_json_or_null
from millrace.functions.text import normalize_text, words
from millrace.functions.times import iso_time_or_null
from millrace.operators.joins import lookup_join
from millrace.operators.ranking import latest_per_key
from millrace.plans.marts.support import is_finished, resolution_seconds
from millrace.scratch import materialize

ISSUE_TYPES = ("payment", "delivery", "login", "refund", "technical", "account")

# Additive smoothing: the pseudo-count added to every word under every issue type.
WORD_SMOOTHING = 0.5

# Prior weight, in tickets, that shrinks each issue type's estimate toward the global mean.
PRIOR_TICKETS = 2
DEFAULT_RESOLUTION_SECONDS = 24 * 60 * 60


def predict_issue_types(tickets: DataFrame, documents: DataFrame) -> DataFrame:
    """Classify each new ticket with naive Bayes on the words of its first message.

    The model is a DataFrame of word counts, so there is no limit on vocabulary size.
    """
    messages = parse_json_or_null(F.col("messages"), "variant")
    train_df = tickets.filter(F.col("issue_type").isin(*ISSUE_TYPES)).select(
        "issue_type",
        words(F.try_variant_get(messages, "$[0].message", "string")).alias("terms"),
    )
    with_first_message = documents.withColumn("opening", F.get("messages.message", 0))
    new_tickets = _new_tickets(tickets, with_first_message, "issue_type", "opening")

    log_priors, log_likelihoods = _fit_naive_bayes(materialize(train_df))
    terms = new_tickets.select(
        "ticket_id",
        "issue_type",
        F.explode_outer(words(F.col("opening"))).alias("term"),
    )
    scores = F.array(
        *[F.zeroifnull(F.sum(issue)) + log_priors[issue] for issue in ISSUE_TYPES]
    )
    prediction = F.element_at(
        F.lit(list(ISSUE_TYPES)),
        F.expr("int(array_position(scores, array_max(scores)))"),
    )
    return (
        lookup_join(terms, log_likelihoods, ["term"], "left")
        .groupBy("ticket_id", "issue_type")
        .agg(scores.alias("scores"))
        .select("ticket_id", "issue_type", prediction.alias("predicted_issue"))
    )


def _fit_naive_bayes(train_df: DataFrame) -> tuple[dict[str, float], DataFrame]:
    """Return the log prior of each issue type and a DataFrame of per-type log likelihoods by `term`."""
    count_exprs = [
        F.count_if(F.col("issue_type") == issue).alias(issue) for issue in ISSUE_TYPES
    ]
    class_counts = train_df.agg(*count_exprs).first()
    term_counts = materialize(
        train_df.withColumn("term", F.explode("terms"))
        .groupBy("term")
        .agg(*count_exprs)
    )
    smoothed = {issue: F.col(issue) + WORD_SMOOTHING for issue in ISSUE_TYPES}
    totals = term_counts.agg(
        *[F.sum(count).alias(issue) for issue, count in smoothed.items()]
    ).first()
    return (
        {
            issue: math.log(class_counts[issue]) if class_counts[issue] else -math.inf
            for issue in ISSUE_TYPES
        },
        term_counts.withColumns(
            {
                issue: F.ln(count / F.lit(totals[issue]))
                for issue, count in smoothed.items()
            }
        ),
    )


def predict_resolution_times(tickets: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each new ticket's predicted resolution time, and the actual time if it is finished.

    Resolution times span orders of magnitude, so the model is a ridge regression of log time on issue
    type. Its closed-form solution is a per-type mean shrunk toward the global mean.
    """
    actual_seconds = F.when(
        is_finished() & (resolution_seconds() > 0), resolution_seconds()
    ).cast("double")
    issue = normalize_text(F.col("issue_type"))
    issue_stats = (
        tickets.filter(actual_seconds.isNotNull())
        .groupBy(issue.alias("issue"))
        .agg(
            F.sum(F.ln(actual_seconds)).alias("log_sum"), F.count("*").alias("finished")
        )
    )
    global_log_mean = issue_stats.agg(F.sum("log_sum") / F.sum("finished")).first()[0]
    if global_log_mean is None:
        global_log_mean = math.log(DEFAULT_RESOLUTION_SECONDS)

    timestamp_cols = ("created_at", "updated_at")
    new_tickets = _new_tickets(
        tickets, documents, "status", "issue_type", *timestamp_cols
    ).withColumns(
        {
            "issue": issue,
            **{name: iso_time_or_null(F.col(name)) for name in timestamp_cols},
        }
    )
    log_seconds = (F.zeroifnull("log_sum") + PRIOR_TICKETS * global_log_mean) / (
        F.zeroifnull("finished") + PRIOR_TICKETS
    )
    return lookup_join(new_tickets, issue_stats, ["issue"], "left").select(
        "ticket_id",
        F.exp(log_seconds).alias("predicted_seconds"),
        actual_seconds.alias("actual_seconds"),
    )


def _new_tickets(tickets: DataFrame, documents: DataFrame, *columns: str) -> DataFrame:
    """Return the most recently inserted document for each ticket not in `tickets`."""
    valid_docs = documents.filter(F.isnotnull("ticket_id")).select(
        "ticket_id", "object_id", *columns
    )
    return latest_per_key(valid_docs, ["ticket_id"], ["object_id"]).join(
        tickets, "ticket_id", "left_anti"
    )
