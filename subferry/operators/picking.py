"""Deduplication to one row per key.

These operators use an aggregation rather than a window. With map-side partial aggregation, each task
shuffles at most one row per key, however many rows the key has. Select only the required columns
beforehand, since every column of the selected row is shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str | Column,
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_struct = F.struct(*(name for name in df.columns if name not in keys))
    deduped_df = df.groupBy(*keys).agg(
        agg_func(value_struct, order).alias("_row"), F.count("*").alias("row_count")
    )
    return deduped_df.select(*keys, "_row.*", "row_count")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: str | Column = "ord"
) -> DataFrame:
    """Return the row with the lowest ``order`` per key, plus the key's ``row_count``. Null is a regular key."""
    return _select_row_per_key(df, keys, order, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: str | Column = "ord"
) -> DataFrame:
    """Return the row with the highest ``order`` per key, plus the key's ``row_count``. Null is a regular key."""
    return _select_row_per_key(df, keys, order, F.max_by)


def last_non_null_per_key(
    df: DataFrame, keys: Sequence[str], **values: Column
) -> DataFrame:
    """Return each key's ``row_count`` and, independently for each of ``values``, the last non-null value by ``ord``."""
    projected_df = df.select(
        *keys, "ord", *(value.alias(name) for name, value in values.items())
    )
    latest_cols = (
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("ord"))).alias(name)
        for name in values
    )
    return projected_df.groupBy(*keys).agg(
        *latest_cols, F.count("*").alias("row_count")
    )
