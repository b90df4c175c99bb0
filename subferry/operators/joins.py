"""Skew-tolerant joins from a large DataFrame to a table with few rows per key."""

import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from subferry.functions.numbers import zero_if_null
from subferry.operators.sampling import (
    SAMPLES_PER_BUCKET,
    sample_for_partitioning,
    get_bucket_count,
)
from subferry.sources.scratch import materialize

# Conservative estimate of the per-field overhead in a broadcast table, excluding string data.
_BYTES_PER_FIELD = 16
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a flat table's uncompressed size is within the session's broadcast threshold."""
    limit = _broadcast_limit(table.sparkSession)
    if limit <= 0:
        return False
    string_sizes = (
        zero_if_null(F.octet_length(field.name))
        for field in table.schema
        if field.dataType == StringType()
    )
    row_bytes = sum(string_sizes, F.lit(_BYTES_PER_FIELD * len(table.columns)))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


class SaltedJoin:
    """A join on ``keys`` that salts hot keys, including null, to spread their rows across tasks.

    A key is hot if it exceeds one task's share of ``like``, which can be any DataFrame that has the key
    columns, is distributed like the rows to be joined, and is cheap to scan. Hot keys cannot outnumber
    the buckets. They are collected once, so both join sides and all task retries see the same set.
    """

    def __init__(self, like: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        # Cast first, since equal keys of different types would hash differently.
        self._hash = F.xxhash64(
            *(F.col(key).cast(like.schema[key].dataType) for key in keys)
        )
        sample_counts = Counter(
            key_hash
            for (key_hash,) in sample_for_partitioning(
                like.select(self._hash)
            ).collect()
        )
        # Very wide rows yield a smaller sample than requested.
        skew_threshold = max(
            sample_counts.total() / get_bucket_count(like.sparkSession),
            SAMPLES_PER_BUCKET / 8,
        )
        hot_keys = [
            {"_heavy_hash": key_hash, "_salts": ceil(2 * count / skew_threshold)}
            for key_hash, count in sample_counts.items()
            if count > skew_threshold
        ]
        self._heavy = (
            like.sparkSession.createDataFrame(pa.Table.from_pylist(hot_keys))
            if hot_keys
            else None
        )

    def join(
        self, df: DataFrame, table: DataFrame, row_id: str, how: str = "left"
    ) -> DataFrame:
        """Perform a left, inner, semi or anti join. ``row_id`` is a column of ``df`` that varies within a key.

        Only the ``table`` rows with hot keys are replicated, once per salt.
        """
        if self._heavy is None:
            return df.join(table, self._keys, how)
        num_salts = F.coalesce(F.col("_salts"), F.lit(1))
        salted = self._with_salt(df, F.pmod(F.xxhash64(row_id), num_salts))
        replicated = self._with_salt(
            table, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            F.broadcast(self._heavy), self._hash == F.col("_heavy_hash"), "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))


def build_skew_reference(df: DataFrame, table_sizes: Mapping[str, int]) -> DataFrame:
    """Return the DataFrame to pass as ``like`` for multiple lookups from ``df``.

    ``table_sizes`` maps each join key to its lookup table's row count. Every lookup too large to broadcast
    scans the result for hot keys, so if there are several, they share one materialized sample.
    """
    # A lookup table has at least two columns: a key and a value.
    max_broadcast_rows = _broadcast_limit(df.sparkSession) // (2 * _BYTES_PER_FIELD)
    if sum(size > max_broadcast_rows for size in table_sizes.values()) < 2:
        return df
    return materialize(sample_for_partitioning(df.select(*table_sizes)))


def prepare_lookup_join(
    like: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies a ``lookup_join``.

    Size and skew checks run up front, so multiple joins can be prepared concurrently.
    """
    if fits_broadcast(table):
        return lambda df: df.join(F.broadcast(table), list(keys), how)
    return partial(SaltedJoin(like, keys).join, table=table, row_id=row_id, how=how)


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if ``table`` is small enough, otherwise a ``SaltedJoin``.

    The size check evaluates ``table``, so materialize it first if it is expensive to compute. If ``df``
    is expensive, pass its source table as ``like``.
    """
    return prepare_lookup_join(df if like is None else like, table, keys, row_id, how)(
        df
    )
