"""Column expressions for missing-value handling, numeric parsing and text normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values treated as null in CSV feeds.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A cast alone would also accept surrounding whitespace, "Infinity", "NaN", "1d" and hexadecimal.
_INTEGER = r"^[+-]?\d+\z"
_PLAIN_NUMBER = r"^[+-]?\d+(\.\d+)?\z"
_SCIENTIFIC_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def null_if_missing(cell: Column) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    return F.when(~cell.isin(*MISSING_MARKERS), cell)


def integer_or_null(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer; other input, such as "1.5", returns null."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def plain_number_or_null(text: Column) -> Column:
    """Parse digits with an optional sign and fraction, such as "-21.5", as a double; null if invalid."""
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))


def finite_number_or_null(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation as a double; null if invalid."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(_SCIENTIFIC_NUMBER) & (F.abs(number) < float("inf")), number
    )


def required(value: Column, message: str | Column) -> Column:
    """Return the value unchanged, or fail the job with `message` if it is null."""
    return F.coalesce(value, F.raise_error(message))


def hyphens_to_underscores(name: Column) -> Column:
    """Replace hyphens with underscores, e.g. "total-fat" becomes "total_fat"."""
    return F.translate(name, "-", "_")


def normalize_text(text: Column) -> Column:
    """Trim and lowercase text for matching manually entered values."""
    return F.lower(F.trim(text))


def words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens; null returns an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0
    )
