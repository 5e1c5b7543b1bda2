"""Column expressions for timestamps and durations.

All timestamps are `timestamp_ntz` values in UTC, and no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_TIME = (
    r"^((?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)
_SENSOR_TIME = r"^(\d\d?)-(\d\d?)-((?!0000)\d{4}) (\d\d?:\d\d)\z"
_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"


def iso_time_or_null(text: Column) -> Column:
    """Parse `YYYY-MM-DDThh:mm:ss[.ffffff][Z|+hh:mm|-hh:mm]` into a UTC timestamp; null if invalid."""
    local_timestamp = F.regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    suffix = F.substring(text, -6, 6)
    offset = F.when(F.substring(text, -6, 1).isin("+", "-"), suffix)
    zero_offset = F.expr("interval '0:00' hour to minute")
    return local_timestamp - F.coalesce(
        offset.try_cast("interval hour to minute"), zero_offset
    )


def is_iso_time(text: Column) -> Column:
    """Return whether the text is a valid ISO timestamp; false for null."""
    return iso_time_or_null(text).isNotNull()


def sensor_time_or_null(text: Column, day_first: bool = True) -> Column:
    """Parse `DD-MM-YYYY hh:mm` or `MM-DD-YYYY hh:mm` into a timestamp; null if invalid.

    `day_first` sets the field order, because inferring it could silently swap days and months.
    """
    replacement = "$3-$2-$1 $4" if day_first else "$3-$1-$2 $4"
    reordered = F.regexp_replace(text, _SENSOR_TIME, replacement)
    return F.when(text.rlike(_SENSOR_TIME), reordered.try_cast("timestamp_ntz"))


def time_or_null(text: Column, pattern: str) -> Column:
    """Parse a timestamp using a Spark datetime pattern with no time zone; null if it does not match."""
    utc_timestamp = F.try_to_timestamp(
        F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")
    )
    return from_epoch_seconds(utc_timestamp)


def format_sensor_time(time: Column) -> Column:
    """Format a timestamp as `DD-MM-YYYY hh:mm`."""
    return F.regexp_replace(
        time.cast("string"), r"^(\d+)-(\d+)-(\d+) (\d+:\d+).*", "$3-$2-$1 $4"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in seconds as an exact decimal, so sums do not depend on partitioning."""
    return (end - start).cast("decimal(18,6)")


def minutes_between(start: Column, end: Column) -> Column:
    """Return `end - start` in whole minutes."""
    return (end - start).cast("interval minute").cast("bigint")


def mean_seconds(seconds: Column) -> Column:
    """Average decimal seconds at full double precision; null if all values are null."""
    return F.try_divide(F.sum(seconds).cast("double"), F.count(seconds))


def start_of_hour(time: Column) -> Column:
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def start_of_week(time: Column) -> Column:
    """Return the Monday on or before a timestamp or date."""
    day = time.cast("date")
    return F.date_sub(day, F.weekday(day))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds or a timezone-aware timestamp to a UTC `timestamp_ntz`."""
    elapsed = seconds.cast("decimal(18,6)").cast("interval second")
    return F.expr(_EPOCH) + elapsed


def epoch_seconds(time: Column) -> Column:
    return seconds_between(F.expr(_EPOCH), time)
