"""Set-based insert-if-not-exists and upsert operations."""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from subferry.operators.picking import first_per_key

# Push down a batch's key values individually up to this cardinality; above it, push down ranges.
MAX_FILTER_VALUES = 1000
MAX_FILTER_RANGES = 300
_MAX_PREFIX_LENGTH = 16
# Parquet evaluates IN lists value by value only up to this length.
_VALUES_PER_LIST = 10


def anti_join(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing``. Keys containing a null never match."""
    return df.join(existing.select(*keys), list(keys), "left_anti")


def _balanced_or(predicates: list[Column]) -> Column:
    """Combine predicates into a balanced OR tree, since a long chain would overflow the optimizer's stack."""
    if len(predicates) <= 1:
        return predicates[0] if predicates else F.lit(False)
    middle = len(predicates) // 2
    return _balanced_or(predicates[:middle]) | _balanced_or(predicates[middle:])


def _count_and_days(batch: DataFrame, key: str) -> Column:
    """Estimate a key's distinct count. Dates have bounded cardinality, so they are collected in the same pass."""
    if batch.schema[key].dataType != DateType():
        return F.struct(F.approx_count_distinct(key), F.lit(None))
    dates = F.collect_set(key)
    return F.struct(F.size(dates), F.when(F.size(dates) <= MAX_FILTER_VALUES, dates))


def _runs(dates: list[date]) -> list[tuple[date, date]]:
    """Return the inclusive start and end of each run of consecutive dates."""
    ordinals = {day.toordinal() for day in dates}
    starts = sorted(day for day in dates if day.toordinal() - 1 not in ordinals)
    ends = sorted(day for day in dates if day.toordinal() + 1 not in ordinals)
    return list(zip(starts, ends))


def _build_in_filter(batch: DataFrame, key: str, dates: list[date] | None) -> Column:
    if dates is not None:
        return _balanced_or(
            [F.col(key).between(start, end) for start, end in _runs(dates)]
        )
    values = [value for (value,) in batch.select(key).dropna().distinct().collect()]
    offsets = range(0, len(values), _VALUES_PER_LIST)
    return _balanced_or(
        [
            F.col(key).isin(values[offset : offset + _VALUES_PER_LIST])
            for offset in offsets
        ]
    )


def _build_range_filter(batch: DataFrame, key: str) -> Column:
    """Build one min/max range per key prefix, using the longest prefix estimated to fit ``MAX_FILTER_RANGES``."""
    values = batch.select(key).dropna()
    prefixes = [
        F.substring(F.col(key).cast("string"), 1, length)
        for length in range(_MAX_PREFIX_LENGTH, -1, -1)
    ]
    counts = values.agg(*map(F.approx_count_distinct, prefixes)).first()
    prefix = next(
        prefix for prefix, count in zip(prefixes, counts) if count <= MAX_FILTER_RANGES
    )
    ranges = values.groupBy(prefix).agg(F.min(key), F.max(key)).collect()
    return _balanced_or(
        [F.col(key).between(lower, upper) for _, lower, upper in ranges]
    )


def prune_by_batch_keys(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    hashes: Sequence[str] = (),
) -> DataFrame:
    """Filter ``existing`` with predicates that keep all non-null keys of ``batch`` and let Parquet skip pages.

    If ``existing`` is sorted by the keys, only the ranges overlapping the batch are read, so a batch of new
    account numbers plus a few old ones does not scan the history in between. Keys in ``hashes`` are filtered
    only when their values are few enough to list, since range filters on hashes would skip almost nothing.
    """
    key_stats = batch.agg(*(_count_and_days(batch, key) for key in keys)).first()
    for key, (count, dates) in zip(keys, key_stats):
        if count <= MAX_FILTER_VALUES:
            existing = existing.filter(_build_in_filter(batch, key, dates))
        elif key not in hashes:
            existing = existing.filter(_build_range_filter(batch, key))
    return existing


def semi_join_batch(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``existing`` whose key is in ``batch``. Assumes ``existing`` has few rows per key.

    An anti or outer join would scan and shuffle a large existing table even for a small batch.
    """
    return prune_by_batch_keys(existing, batch, keys).join(
        batch.select(*keys).distinct(), list(keys), "left_semi"
    )


def first_row_per_new_key(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the lowest-``ord`` row for each key not in ``existing``, with the key's ``row_count``.

    The batch must have no null keys. It is deduplicated first, so the join input is already
    partitioned by key and free of skew.
    """
    return anti_join(first_per_key(batch, keys), existing, keys)


def rows_to_insert(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``first_row_per_new_key``, for an unenforced key that may be duplicated in ``existing`` or contain nulls.

    Every row with a null in its key is inserted, since such keys never match.
    """
    has_null_key = reduce(operator.or_, (F.col(key).isNull() for key in keys))
    new_rows = first_row_per_new_key(
        batch.filter(~has_null_key), existing.select(*keys).distinct(), keys
    )
    return new_rows.unionByName(
        batch.filter(has_null_key).withColumn("row_count", F.lit(1))
    )


def overlay(existing: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``existing`` after upserting ``changes``, which must have one row per key."""
    return (
        anti_join(existing, changes, keys).unionByName(changes).select(existing.columns)
    )


def get_max_id(existing: DataFrame) -> int:
    """Return the largest ``id``, or 0 if the table is empty."""
    return existing.agg(F.max("id")).first()[0] or 0
