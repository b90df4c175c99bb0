"""Wildcard pattern matching against names using an equi-join.

Testing every pattern against every name requires a cross join. Instead, each pattern gets one join key
(its probe) that every match must contain: the whole name if there is no wildcard, otherwise a suffix of
its longest literal segment. Each name is exploded into itself and all its short substrings, and only
pairs that share a probe are tested against the full pattern.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subferry.functions.patterns import (
    like_to_regex,
    has_dangling_escape,
    has_wildcard,
    extract_literal_segments,
)

# Longer probes yield fewer false positives, but each name generates this many substrings per character.
PROBE_LENGTH = 6


def _probe(pattern: Column, segments: Column) -> Column:
    by_length = F.transform(
        segments, lambda segment: F.struct(F.length(segment), segment.alias("run"))
    )
    longest = F.coalesce(F.array_max(by_length)["run"], F.lit(""))
    return F.when(
        has_wildcard(pattern), F.right(longest, F.lit(PROBE_LENGTH))
    ).otherwise(longest)


def _candidate_probes(name: Column) -> Column:
    def get_substrings_at(start: Column) -> Column:
        return F.array(
            *(F.substring(name, start, length) for length in range(1, PROBE_LENGTH + 1))
        )

    substrings = F.flatten(
        F.transform(F.sequence(F.lit(1), F.length(name) + 1), get_substrings_at)
    )
    return F.array_union(F.array(name), substrings)


def match_patterns(
    patterns_df: DataFrame, column: str, names_df: DataFrame
) -> DataFrame:
    """Match the distinct patterns in ``column`` case-insensitively against the ``name`` column of ``names_df``.

    Returns one row per matching pattern: ``column``, ``match_count`` and ``match_id``, the smallest
    matching ``id``. Null patterns, invalid patterns and null names never match.
    """
    lowered = F.lower(column)
    # If this were nullable, Spark would infer a null check and push it down, building the regex for every input row.
    regex = F.coalesce(like_to_regex(lowered), F.lit(""))
    probe_df = (
        patterns_df.select(column)
        .filter(F.col(column).isNotNull() & ~has_dangling_escape(F.col(column)))
        .distinct()
        .withColumns({"_runs": extract_literal_segments(lowered), "_regex": regex})
        .withColumn("_probe", _probe(lowered, F.col("_runs")))
    )
    index_df = (
        names_df.filter(F.col("name").isNotNull())
        .groupBy(F.lower("name").alias("_name"))
        .agg(F.count("*").alias("_ids"), F.min("id").alias("_id"))
        .withColumn("_probe", F.explode(_candidate_probes(F.col("_name"))))
    )
    # The regex is compiled for every candidate pair, so run the cheaper substring check first.
    has_all_segments = F.forall(
        "_runs", lambda segment: F.col("_name").contains(segment)
    )
    # Force a sort-merge join: Spark estimates an exploded DataFrame at its input's size and would broadcast it.
    return (
        probe_df.join(index_df.hint("merge"), "_probe")
        .filter(has_all_segments & F.regexp_like("_name", F.col("_regex")))
        .groupBy(column)
        .agg(F.sum("_ids").alias("match_count"), F.min("_id").alias("match_id"))
    )
