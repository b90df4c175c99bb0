"""Parse speeds, prices and amounts from text. Monetary values are returned as integer cents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from subferry.functions.text import is_full_match

# Patterns for an integer, a monetary amount with commas removed, and a speed with its unit.
INTEGER_PATTERN = r"\s*[+-]?\d{1,16}\s*"
MONEY_PATTERN = r"-?\d{1,9}(\.\d\d?)?"
SPEED_PATTERN = r"(\d+)(\D*)"

CENTS_PER_UNIT = 100


def parse_integer(text: Column) -> Column:
    """Parse an integer. Returns null for any other format, such as ``999.00`` or ``1,299``."""
    return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))


def price_cents(text: Column) -> Column:
    """Convert a price in whole currency units to cents. Returns null if it is not an integer."""
    return parse_integer(text) * CENTS_PER_UNIT


def _remove_commas(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit(""))


def is_money(text: Column) -> Column:
    """Check whether the text is a valid monetary amount, such as ``-1,299.5``. Returns false for null."""
    return is_full_match(_remove_commas(text), MONEY_PATTERN)


def money_to_cents(text: Column) -> Column:
    """Convert an already validated amount to cents, without rounding."""
    return (_remove_commas(text).try_cast("decimal(11,2)") * CENTS_PER_UNIT).cast(
        "bigint"
    )


def money_cents(text: Column) -> Column:
    """Validate an amount and convert it to cents. Returns null if unparseable."""
    return F.when(is_money(text), money_to_cents(text))


def zero_if_null(number: Column) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def rate_limit(text: Column) -> Column:
    """Parse a rate limit. Returns 0 for non-integer text and null for null input."""
    return F.when(text.isNotNull(), zero_if_null(parse_integer(text)))


def speed_value(text: Column) -> Column:
    """Parse the first digit sequence. Returns 0 if it is missing or overflows a bigint, and null for null input."""
    return F.when(
        text.isNotNull(),
        zero_if_null(F.regexp_extract(text, SPEED_PATTERN, 1).try_cast("bigint")),
    )


def speed_unit(text: Column) -> Column:
    """Extract the untrimmed non-digit text after the first digit sequence, or an empty string if there are no digits."""
    return F.regexp_extract(text, SPEED_PATTERN, 2)
