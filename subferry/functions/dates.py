"""Date parsing and UTC calendar arithmetic, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from subferry.functions.text import is_full_match

# Sign-up dates use month, day, year order with a consistent separator and a two- or four-digit year.
DATE_PATTERN = r"(\d\d?)([/-])( ?\d|\d\d)\2(\d{4}|\d\d)"
# Two-digit years at or above the pivot map to the 1900s; lower values map to the 2000s.
CENTURY_PIVOT = 69

SECONDS_PER_DAY = 86_400


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def parse_instant(text: Column) -> Column:
    """Parse an ISO timestamp, assuming UTC if it has no offset. Returns null if unparseable."""
    utc_suffix = (
        F.when(text.rlike(":.*[Z+-]"), "")
        .when(text.contains(":"), "Z")
        .otherwise("T00:00:00Z")
    )
    # Spark only parses a time zone if it follows a seconds field.
    with_seconds = F.regexp_replace(text, r"\A([^:]*:\d\d)(?!:)", "$1:00")
    return F.concat(with_seconds, utc_suffix).try_cast("timestamp")


def _split_date_parts(text: Column) -> tuple[Column, Column, Column]:
    normalized = F.replace(text, F.lit("-"), F.lit("/"))
    day = F.substring_index(F.substring_index(normalized, "/", 2), "/", -1)
    return (
        F.substring_index(normalized, "/", 1),
        day,
        F.substring_index(normalized, "/", -1),
    )


def parse_date(text: Column) -> Column:
    """Parse an untrimmed date string to a timestamp at midnight UTC. Returns null for invalid dates."""
    parts = _split_date_parts(text)
    month, day, year = (part.try_cast("int") for part in parts)
    full_year = (
        F.when(F.length(parts[-1]) == 4, F.when(year > 0, year))
        .when(year >= CENTURY_PIVOT, year + 1900)
        .otherwise(year + 2000)
    )
    zero = F.lit(0)
    midnight = F.try_make_timestamp(
        full_year, month, day, zero, zero, zero, F.lit("UTC")
    )
    return F.when(is_full_match(text, DATE_PATTERN), midnight)


def detect_date_format(text: Column) -> Column:
    """Return the format of a string accepted by ``parse_date``, such as ``m/d/yyyy`` or ``m-d-yy``."""
    month_and_day = F.when(text.contains("/"), "m/d/").otherwise("m-d-")
    return F.concat(
        month_and_day, F.repeat(F.lit("y"), F.length(_split_date_parts(text)[-1]))
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")
