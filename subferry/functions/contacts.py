"""Validation and normalization of email addresses and phone numbers.

Phone numbers have two validation rules. The importer *stores* any part of plausible length, while
the audit treats a field as *valid* only if the entire value is a single mobile number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from subferry.functions.text import ascii_digits, is_full_match

# The provider's contact data rules: valid formats, delimiters between numbers in one field, the
# accepted length range for stored numbers, and the placeholder for an unknown email address.
EMAIL_PATTERN = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,7}\b"
MOBILE_PATTERN = r"(\d\d\s?|0)\d{3}\s?\d{3}\s?\d{4}"
PHONE_SEPARATORS = ("; ", ", ", "/")
PHONE_LENGTH_RANGE = (6, 15)
UNKNOWN_EMAIL = "N/A"

# A subscriber number has ten digits; a trunk or country prefix adds up to two.
SUBSCRIBER_DIGITS = 10
PREFIX_DIGITS = 2


def is_valid_email(email: Column) -> Column:
    """Check whether the untrimmed text is a single email address. Returns false for null."""
    return is_full_match(email, EMAIL_PATTERN)


def is_valid_mobile(number: Column) -> Column:
    """Check whether the untrimmed text is one mobile number, allowing Unicode digits and whitespace. False for null."""
    return is_full_match(number, f"(?U){MOBILE_PATTERN}")


def email_or_unknown(email: Column) -> Column:
    """Return the email address if valid, otherwise the ``UNKNOWN_EMAIL`` placeholder."""
    return F.when(is_valid_email(email), email).otherwise(UNKNOWN_EMAIL)


def split_phone_numbers(contact: Column) -> Column:
    """Split a contact field on the phone separators, without trimming or dropping empty parts."""
    # Splitting on a single character is several times faster than splitting on a regex.
    *multi_char_separators, delimiter = PHONE_SEPARATORS
    for separator in multi_char_separators:
        contact = F.replace(contact, F.lit(separator), F.lit(delimiter))
    return F.split(contact, delimiter)


def phone_number_at(contact: Column, position: int) -> Column:
    """Return the part of a contact field at the 1-based ``position``, or null if out of range."""
    return F.get(split_phone_numbers(contact), position - 1)


def _has_valid_phone_length(phone: Column) -> Column:
    return F.length(phone).between(*PHONE_LENGTH_RANGE)


def valid_phone_or_null(phone: Column) -> Column:
    """Return the value if its length is within ``PHONE_LENGTH_RANGE``, otherwise null."""
    return F.when(_has_valid_phone_length(phone), phone)


def phone_validation_result(phone: Column) -> Column:
    """Return the validation result to log: ``true`` if stored, ``false`` if null, otherwise the rejected value."""
    return F.when(_has_valid_phone_length(phone), "true").otherwise(
        F.coalesce(phone, F.lit("false"))
    )


def email_validation_result(email: Column) -> Column:
    """Return the validation result to log: ``true`` if valid, otherwise the rejected value."""
    return F.when(is_valid_email(email), "true").otherwise(email)


def normalize_phone_numbers(candidates: Column) -> Column:
    """Keep candidates with a valid digit count, stripping prefixes and punctuation so format variants compare equal."""
    numbers = F.filter(
        F.transform(candidates, ascii_digits),
        lambda digits: F.length(digits).between(
            SUBSCRIBER_DIGITS, SUBSCRIBER_DIGITS + PREFIX_DIGITS
        ),
    )
    return F.transform(
        numbers, lambda digits: F.right(digits, F.lit(SUBSCRIBER_DIGITS))
    )


def normalize_email(email: Column) -> Column:
    """Lowercase an email address for case-insensitive comparison. Returns null if invalid."""
    return F.when(is_valid_email(email), F.lower(email))


def recovered_email(email: Column) -> Column:
    """Extract and lowercase the first valid email address in free text. Returns null if none is found."""
    return F.lower(F.get(F.filter(F.split(email, r"[,;\s]"), is_valid_email), 0))


def recovered_mobile(contact: Column) -> Column:
    """Extract the first phone number from free text, in national format. Returns null if none is found."""
    return F.concat(
        F.lit("0"), F.get(normalize_phone_numbers(F.split(contact, "[,;/]")), 0)
    )
