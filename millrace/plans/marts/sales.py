"""The daily sales mart, built from the purchases in the replicated event log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.json_text import (
    parse_json_or_null,
    variant_string,
    variant_type,
)
from millrace.functions.text import plain_number_or_null
from millrace.operators.projection import with_columns_evaluated_once
from millrace.sinks.transaction import Transaction
from millrace.tables import EVENT_LOGS, Table

PRODUCT_SALES = Table(
    "product_sales",
    "sale_day date, product_id string, purchases bigint, unpriced bigint, buyers bigint, revenue double",
)

_PURCHASE_SCHEMA = "struct<product_id: variant, user_id: variant, amount: variant>"


def daily_sales(events: DataFrame) -> DataFrame:
    """Aggregate purchases, unpriced purchases, distinct buyers and revenue by UTC day and product.

    Purchases without a product ID are grouped under null. Revenue is null if no purchase has an amount.
    """
    purchases = events.filter(F.col("event_type") == "purchase").select(
        "event_time", "details"
    )
    return (
        with_columns_evaluated_once(
            purchases, details=parse_json_or_null(F.col("details"), _PURCHASE_SCHEMA)
        )
        .select(
            F.to_date("event_time").alias("sale_day"),
            variant_string(F.col("details.product_id")).alias("product_id"),
            variant_string(F.col("details.user_id")).alias("buyer"),
            _parse_amount(F.col("details.amount")).alias("amount"),
        )
        .groupBy("sale_day", "product_id")
        .agg(
            F.count("*").alias("purchases"),
            F.count_if(F.isnull("amount")).alias("unpriced"),
            F.count_distinct("buyer").alias("buyers"),
            F.sum("amount").alias("revenue"),
        )
    )


def refresh_product_sales(target: Transaction) -> None:
    """Rebuild the sales mart from the stored events."""
    target.overwrite(PRODUCT_SALES, daily_sales(target.read(EVENT_LOGS)))


def _parse_amount(value: Column) -> Column:
    """Parse a JSON number or plain numeric string; return null if it is invalid or not finite."""
    number = F.when(variant_type(value) == "number", value.try_cast("double"))
    amount = F.coalesce(number, plain_number_or_null(variant_string(value)))
    return F.when(F.abs(amount) < float("inf"), amount)
