"""General-purpose string predicates and normalization helpers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ENYE = "\N{LATIN SMALL LETTER N WITH TILDE}"
CAPITAL_ENYE = "\N{LATIN CAPITAL LETTER N WITH TILDE}"
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

# Mojibake (UTF-8 decoded as Windows-1252) and decomposed Unicode forms of both letters.
ENYE_REPLACEMENTS = {
    "\N{LATIN CAPITAL LETTER A WITH TILDE}\N{PLUS-MINUS SIGN}": ENYE,
    "n\N{COMBINING TILDE}": ENYE,
    "\N{LATIN CAPITAL LETTER A WITH TILDE}\N{LEFT SINGLE QUOTATION MARK}": CAPITAL_ENYE,
    "N\N{COMBINING TILDE}": CAPITAL_ENYE,
}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text``, including any trailing newline, matches the pattern. Returns false for null."""
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def is_non_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty."""
    return text.isNotNull() & (text != "")


def normalize_text(text: Column) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return F.lower(F.trim(text))


def squeezed(text: Column) -> Column:
    """Lowercase and trim the text, then collapse repeated spaces. Returns null if the result is empty."""
    return null_if_empty(F.regexp_replace(normalize_text(text), " {2,}", " "))


def ascii_digits(text: Column) -> Column:
    """Remove all characters except the ASCII digits 0-9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def has_non_ascii(text: Column) -> Column:
    """Check for code points above 127, which take more than one byte in UTF-8."""
    return F.octet_length(text) != F.length(text)


def has_enye(text: Column) -> Column:
    """Check whether the text contains a precomposed lowercase ñ."""
    return text.contains(ENYE)


def repair_enye(text: Column) -> Column:
    """Replace mojibake and decomposed forms of ñ and Ñ with the precomposed characters."""
    for variant, replacement in ENYE_REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(replacement))
    return text


def shape(text: Column) -> Column:
    """Build a format mask: ``9`` for each digit, ``a`` for each run of ASCII letters, other characters unchanged."""
    return F.translate(F.regexp_replace(text, "[A-Za-z]+", "a"), "012345678", "9" * 9)


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions in the given order, or null if none is true."""
    return null_if_empty(
        F.concat_ws(
            ",", *(F.when(condition, label) for label, condition in conditions.items())
        )
    )


def differing_fields(left: Column, right: Column, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs, using null-safe equality."""
    return concat_matching_labels(
        {field: ~left[field].eqNullSafe(right[field]) for field in fields}
    )
