"""Detect and redact credentials using only built-in Spark functions.

Each rule's regex implies trigrams that a matching text must contain. A trigram index selects the candidate documents
for each rule, and the regex runs only on those. Rules with no required trigrams fall back to a full scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.llm.frames import (
    sanitize_text,
    stashed_column,
    read_corpus,
    restore_columns,
    stash_columns,
)
from subferry.llm.spans import let, merged, running_sums, text_outside_spans
from subferry.llm.trigrams import (
    MATCH_ALL,
    find_candidate_documents,
    posting_position,
    min_match_length,
    build_trigram_postings,
    build_trigram_query,
)
from subferry.sources.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """A detection rule: leftmost, non-overlapping ``pattern`` matches whose ``group`` is at least ``min_length`` long.

    The pattern must use only regex syntax supported by both Java and Python.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self):
        if min_match_length(self.pattern) == 0:
            raise ValueError(f"the pattern of {self.kind} matches the empty text")


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Credentials identifiable by their published formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"(?<!\w)xox[a-z]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_login", r"://[^\s:/@]+:[^\s/@]+@"),
)
RULES = (*BASE_RULES, *FORMAT_RULES)


def _find_rule_matches(text: Column, rule: Rule, rank: int) -> Column:
    """Return a rule's matches. Spark does not expose their offsets, so these are summed from gap and match lengths."""

    def build_secret(match: Column, stop: Column) -> Column:
        start = stop - F.length(match)
        kind = F.lit(rule.kind)
        return F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            stop.alias("stop"),
            kind.alias("kind"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        stops = running_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        secrets = F.zip_with(matches, stops, build_secret)
        groups = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
        valid_or_null = F.zip_with(
            secrets,
            groups,
            lambda secret, group: F.when(F.length(group) >= rule.min_length, secret),
        )
        return F.when(F.size(matches) > 0, F.array_compact(valid_or_null))

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate_matches)


def _scan_documents(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Stash the input columns and add the sanitized ``text`` and the ``secrets`` found in it."""
    numeric_id = F.coalesce(
        F.col("doc_id").try_cast("long"), F.xxhash64("doc_id", "text")
    )
    indexed = stash_columns(documents, **posting_position(numeric_id))
    text = sanitize_text(stashed_column(documents, "text"))
    queries = {
        rule: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if queries:
        query_trigrams = {
            trigram
            for query in queries.values()
            for alternative in query
            for trigram in alternative
        }
        postings = build_trigram_postings(
            indexed.withColumn("text", text), query_trigrams
        )
        indexed = indexed.join(
            materialize(find_candidate_documents(postings, list(queries.values()))),
            "block",
            "left",
        )

    def apply_rule(rank: int, rule: Rule) -> Column:
        matches = _find_rule_matches(F.col("text"), rule, rank)
        if rule in queries:
            matches = F.when(
                F.col("candidates")[list(queries).index(rule)].bitwiseAND(F.col("bit"))
                != 0,
                matches,
            )
        return F.coalesce(matches, F.array())

    sorted_matches = F.sort_array(
        F.concat(*(apply_rule(rank, rule) for rank, rule in enumerate(rules)))
    )
    return indexed.withColumn("text", text).withColumn(
        "secrets", F.transform(sorted_matches, lambda s: s.dropFields("rank"))
    )


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``secrets``: the ``start``, exclusive ``stop`` and ``kind`` of every match, with offsets in code points.

    Matches are sorted by start, then by rule order; matches of different rules may overlap. Null or empty text has
    no matches, and long texts are not truncated. Each row is scanned independently, including duplicate rows and
    rows with null ids. Other columns pass through, except an existing ``secrets`` column. Empty input returns
    no rows.
    """
    return restore_columns(
        documents, _scan_documents(documents, rules), secrets=F.col("secrets")
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each merged ``find_secrets`` span in ``text`` with ``mask``. Other data and null texts are unchanged."""
    masked = F.array_join(
        text_outside_spans(F.col("text"), merged(F.col("secrets"))), mask
    )
    text = F.when(F.size("secrets") > 0, masked).otherwise(
        stashed_column(documents, "text")
    )
    return restore_columns(documents, _scan_documents(documents, rules), text=text)


def secret_report(spark: SparkSession, corpus: str) -> DataFrame:
    """Count and locate the secrets in each document of a corpus directory, without exposing their values."""

    def filter_by_kind(*rules: Rule) -> Column:
        return F.filter(
            "secrets", lambda secret: secret["kind"].isin([rule.kind for rule in rules])
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])
            ),
            ",",
        )

    return find_secrets(read_corpus(spark, corpus)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(rule)).cast("long").alias(f"n_{rule.kind}")
            for rule in BASE_RULES
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_RULES)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
