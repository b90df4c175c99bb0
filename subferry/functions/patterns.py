"""Helpers for ``LIKE`` patterns stored in column values.

A client's profile is a pattern matched against the full plan name: ``%`` matches any sequence of
characters, ``_`` matches one, and a backslash escapes any following character. Spark's ``LIKE``
raises on most such escapes, so patterns are converted to regular expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_dangling_escape(pattern: Column) -> Column:
    """Check whether the pattern ends in an unpaired backslash, which makes it invalid. Returns false for null."""
    trailing_backslash_count = F.length(
        F.regexp_extract(F.reverse(pattern), r"\A\\+", 0)
    )
    return (
        pattern.isNotNull()
        & pattern.endswith("\\")
        & (trailing_backslash_count % 2 == 1)
    )


def extract_literal_segments(pattern: Column) -> Column:
    """Extract and unescape the literal segments between wildcards. Any matching string contains all of them."""
    segments = F.regexp_extract_all(pattern, F.lit(r"(?s)(?:[^\\%_]++|\\.)++"), 0)
    return F.transform(
        segments, lambda segment: F.regexp_replace(segment, r"(?s)\\(.)", "$1")
    )


def has_wildcard(pattern: Column) -> Column:
    """Check whether the pattern contains an unescaped ``%`` or ``_``."""
    return F.regexp_replace(pattern, r"(?s)\\.", "").rlike("[%_]")


def like_to_regex(pattern: Column) -> Column:
    """Convert a valid ``LIKE`` pattern to an equivalent regular expression.

    Each segment after a ``%`` becomes an atomic group that matches its earliest occurrence. This
    preserves all matches and prevents catastrophic backtracking on patterns with many ``%`` wildcards.
    """

    def token_to_regex(token: Column) -> Column:
        literal = F.concat(F.lit(r"\Q"), F.right(token, F.lit(1)), F.lit(r"\E"))
        return (
            F.when(token.startswith("%"), ")(?>.*?")
            .when(token == "_", ".")
            .otherwise(literal)
        )

    tokens = F.regexp_extract_all(pattern, F.lit(r"(?s)\\.|%+|."), 0)
    return F.concat(
        F.lit(r"(?s)\A(?>"),
        F.array_join(F.transform(tokens, token_to_regex), ""),
        F.lit(r"\z)"),
    )
