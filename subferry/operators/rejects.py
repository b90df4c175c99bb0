"""Row-level validation that separates rejected rows so that one invalid row does not fail a run."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame

from subferry.functions.text import concat_matching_labels

Rules = Mapping[str, Column]
"""Maps each rejection reason to a boolean condition, which must never evaluate to null."""


def violates_any_rule(rules: Rules) -> Column:
    """Return a condition that is true for rows that violate at least one rule."""
    return reduce(operator.or_, rules.values())


def accepted_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that violate no rule. Null checks in the rules are pushed down to the file scan."""
    return df.filter(~violates_any_rule(rules))


def rejected_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that violate any rule, with all their ``reasons`` listed in rule order."""
    return df.filter(violates_any_rule(rules)).withColumn(
        "reasons", concat_matching_labels(rules)
    )
