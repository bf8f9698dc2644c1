"""Time helpers. Jobs compute in epoch milliseconds and report UTC in any session time zone."""

from datetime import UTC, datetime
from time import time_ns

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    expr,
    hour,
    lit,
    minute,
    pmod,
    replace,
    rpad,
    second,
    substring,
    substring_index,
    timestamp_add,
    translate,
    unix_date,
    unix_millis,
    when,
)

from rowtide.functions.columns import as_column

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_ISO_LOCAL = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_MONTH_DAY_YEAR = r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"


def now_ms() -> int:
    """Return the current wall-clock time in epoch milliseconds."""
    return time_ns() // 1_000_000


def epoch_ms(utc_text: str) -> int:
    """Convert a UTC day or time such as ``2024-03-15 12:00`` to epoch milliseconds."""
    parsed = datetime.fromisoformat(utc_text)
    return round(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp() * 1000)


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round an integer down to a multiple of ``step``, e.g. to truncate epoch time to the hour."""
    return as_column(value) - pmod(as_column(value), lit(step))


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``."""
    return timestamp_add("MILLISECOND", ms, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def utc_day(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return epoch_ms_to_timestamp(ms).cast("date")


def to_epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to integer epoch seconds."""
    seconds_of_day = 3600 * hour(timestamp) + 60 * minute(timestamp) + second(timestamp)
    return (
        unix_date(as_column(timestamp).cast("date")).cast("bigint") * (DAY_MS // 1000)
        + seconds_of_day
    )


def parse_iso_ms(text: Column | str) -> Column:
    """Parse an ISO-8601 string to epoch milliseconds, or null if invalid. Defaults to UTC."""
    text = as_column(text)
    zoned_text = when(text.rlike(rf"{_ISO_LOCAL}{_ISO_ZONE}\z"), text).when(
        text.rlike(rf"{_ISO_LOCAL}\z"), concat(text, lit("Z"))
    )
    return unix_millis(zoned_text.try_cast("timestamp"))


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a UTC ``timestamp_ntz`` as ISO-8601, e.g. ``2024-02-01T09:05:03.1200000Z``."""
    # date_format would convert via the session time zone and shift timestamps in a DST gap.
    text = as_column(timestamp).cast("string")
    datetime_part = translate(substring(text, 1, 19), " ", "T")
    return concat(
        datetime_part, lit("."), rpad(substring(text, 21, 6), 7, "0"), lit("Z")
    )


def order_day(text: Column | str = "date") -> Column:
    """Parse an ``M/d/yyyy`` string to a date. Invalid dates and other formats return null."""
    text = as_column(text)
    year = substring_index(text, "/", -1)
    month_and_day = substring_index(text, "/", 2)
    year_month_day = concat_ws("-", year, replace(month_and_day, lit("/"), lit("-")))
    return when(text.rlike(_MONTH_DAY_YEAR), year_month_day.try_cast("date"))
