"""Data quality checks for stored sessions and tickets that would break or distort the marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_text import parse_json_or_null
from millrace.sinks.transaction import Transaction
from millrace.sizing import repartition_for_parsing
from millrace.tables import SUPPORT_TICKETS, USER_SESSIONS, Table

MART_INPUT_FINDINGS = Table(
    "mart_input_findings",
    "table_name string, row_key string, field string, problem string, raw_value string",
)

ARRAY_FIELDS = ("pages_visited", "actions")


class InvalidMartInput(ValueError):
    """Raised in strict mode when a session's pages or actions are not a JSON array."""


def find_input_problems(sessions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return one finding for each invalid field of each stored row.

    Pages and actions are flagged as 'broken_json', 'json_null' or 'not_array'; the marts treat these
    as empty. Durations are flagged as 'missing_time' (skipped by the marts) or 'negative' (included).
    """
    array_checks = [_array_finding(name) for name in ARRAY_FIELDS]
    session_findings = _run_checks(
        USER_SESSIONS,
        repartition_for_parsing(sessions),
        *array_checks,
        _duration_finding("start_time", "end_time"),
    )
    return session_findings.unionByName(
        _run_checks(
            SUPPORT_TICKETS, tickets, _duration_finding("created_at", "updated_at")
        )
    )


def check_mart_inputs(target: Transaction, strict: bool = False) -> None:
    """Write the findings table. With `strict`, raise instead if any pages or actions are invalid."""
    findings = find_input_problems(
        target.read(USER_SESSIONS), target.read(SUPPORT_TICKETS)
    )
    if strict and (
        finding := findings.filter(F.col("field").isin(*ARRAY_FIELDS)).first()
    ):
        raise InvalidMartInput(
            f"{finding.field} of session {finding.row_key}: {finding.problem}"
        )
    target.overwrite(MART_INPUT_FINDINGS, findings)


def _run_checks(table: Table, df: DataFrame, *checks: Column) -> DataFrame:
    results = df.select(F.lit(table.name), table.key[0], F.inline(F.array(*checks)))
    return results.toDF(*MART_INPUT_FINDINGS.columns).filter(F.isnotnull("problem"))


def _array_finding(name: str) -> Column:
    raw_json = F.col(name)
    trimmed = F.btrim(raw_json, F.lit(" \t\r\n"))
    problem = (
        F.when(trimmed == "null", "json_null")
        .when(
            raw_json.isNotNull() & parse_json_or_null(raw_json, "string").isNull(),
            "broken_json",
        )
        .when(~trimmed.startswith("["), "not_array")
    )
    return _finding_struct(name, problem, raw_json)


def _duration_finding(start_col: str, end_col: str) -> Column:
    is_missing = F.isnull(start_col) | F.isnull(end_col)
    problem = F.when(is_missing, "missing_time").when(
        F.col(end_col) < F.col(start_col), "negative"
    )
    return _finding_struct("duration", problem, F.lit(None).cast("string"))


def _finding_struct(field: str, problem: Column, raw_value: Column) -> Column:
    return F.struct(
        F.lit(field).alias("field"),
        problem.alias("problem"),
        raw_value.alias("raw_value"),
    )
