"""Skew-resistant window functions that do not require all rows of a key to fit in one task.

A standard window sends all rows of a key to one task, or the whole table if there is no key.
``SlicedWindow`` range-partitions each skewed key into similarly sized slices using sampled boundaries,
evaluates the window within each slice, and adjusts the result with aggregates of the key's other slices.
The sample size bounds the number of boundaries and aggregates. Without skewed keys it is a standard window.

A row's slice is a pure function of its values and the boundaries, which are literals in the query plan.
Retried tasks therefore produce the same rows, and no checkpointing is needed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from subferry.functions.numbers import zero_if_null
from subferry.operators.sampling import (
    SAMPLES_PER_BUCKET,
    sample_for_partitioning,
    estimate_sort_tasks,
)

# Slices are hash-partitioned, so the load is balanced only if each task gets several.
SLICES_PER_SHARE = 4
_SAMPLED_PER_SLICE = SAMPLES_PER_BUCKET // SLICES_PER_SHARE

_SLICE = "_slice"
_POSITION = "_position"
_KEY_HASH = "_key_hash"
_EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


@dataclass(frozen=True)
class WindowCalculation:
    """A window function evaluated in three steps.

    ``summary`` aggregates one slice. ``carry`` takes a window over a key's slices and the summary column,
    and returns the value carried over from the other slices. ``finish`` takes a window over the row's own
    slice and the carried value, which is null for a key that was not split, and returns the final result.
    """

    summary: Column
    carry: Callable[[WindowSpec, Column], Column]
    finish: Callable[[WindowSpec, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> WindowCalculation:
    """Compute the cumulative sum of ``value`` per key, including the current row. Nulls count as 0."""
    return WindowCalculation(
        summary=F.sum(value),
        carry=lambda window, total: F.sum(total).over(_preceding_frame(window)),
        finish=lambda window, carry: zero_if_null(
            F.sum(value).over(_cumulative_frame(window))
        )
        + zero_if_null(carry),
    )


def row_number() -> WindowCalculation:
    """Compute the 1-based row number within each key as a 64-bit integer."""
    return running_sum(F.lit(1))


def key_sum(value: Column) -> WindowCalculation:
    """Compute the sum of ``value`` over all rows of the key. Nulls count as 0."""
    return WindowCalculation(
        summary=zero_if_null(F.sum(value)),
        carry=lambda window, total: F.sum(total).over(_unbounded_frame(window)) - total,
        finish=lambda window, carry: zero_if_null(
            F.sum(value).over(_unbounded_frame(window))
        )
        + zero_if_null(carry),
    )


def last_non_null(value: Column) -> WindowCalculation:
    """Forward-fill ``value`` per key, using the last non-null value up to and including the current row."""
    return WindowCalculation(
        summary=F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION))),
        carry=lambda window, last: F.last(last, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        finish=lambda window, carry: F.coalesce(
            F.last(value, ignorenulls=True).over(_cumulative_frame(window)), carry
        ),
    )


def previous_row(*columns: str) -> WindowCalculation:
    """Get a struct of ``columns`` from the key's previous row (lag), or null for its first row."""
    row = F.struct(*columns)
    return WindowCalculation(
        summary=F.max_by(row, _POSITION),
        carry=lambda window, last: F.lag(last).over(window),
        finish=lambda window, carry: F.coalesce(F.lag(row).over(window), carry),
    )


def next_row(*columns: str) -> WindowCalculation:
    """Get a struct of ``columns`` from the key's next row (lead), or null for its last row."""
    row = F.struct(*columns)
    return WindowCalculation(
        summary=F.min_by(row, _POSITION),
        carry=lambda window, first: F.lead(first).over(window),
        finish=lambda window, carry: F.coalesce(F.lead(row).over(window), carry),
    )


def _borders(sample_df: DataFrame) -> list[tuple[int, int, str]]:
    """Return the sorted slice boundaries as (key hash, index within the key's sample, position as JSON)."""
    by_key = sample_df.groupBy(F.col(_POSITION)[_KEY_HASH].alias(_KEY_HASH))
    sorted_df = by_key.agg(F.sort_array(F.collect_list(_POSITION)).alias("positions"))
    indexed_df = sorted_df.select(
        _KEY_HASH, F.posexplode("positions").alias("place", _POSITION)
    )
    is_boundary = (F.col("place") > 0) & (F.col("place") % _SAMPLED_PER_SLICE == 0)
    return sorted(
        indexed_df.filter(is_boundary)
        .withColumn(_POSITION, F.to_json(_POSITION, _EXACT_TIMES))
        .collect()
    )


class SlicedWindow:
    """A window partitioned by ``keys`` and sorted ascending by ``order``, which must be unique within a key.

    Slice boundaries are sampled from ``like``: any DataFrame with the key and order columns and a
    distribution similar to the input's. This is usually the raw table, which is cheaper to scan than a
    derived DataFrame. An unrepresentative sample affects load balancing, never correctness. Null is
    treated as a regular key.

    The partition count scales with the size of the input files of ``like``, keeping partition size bounded.
    It is set explicitly because adaptive query execution (AQE) uses compressed sizes and would otherwise
    coalesce the partitions.

    ``drop_copies`` deduplicates identical rows without the extra shuffle of a separate ``distinct``.
    """

    def __init__(
        self,
        like: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        drop_copies: bool = False,
    ):
        self._keys = list(keys)
        self._order = list(order)
        self._drop_copies = drop_copies
        key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})" if keys else "0"
        self._position = F.struct(F.expr(key_hash).alias(_KEY_HASH), *order).alias(
            _POSITION
        )

        self._tasks = estimate_sort_tasks(like)
        sample_df = sample_for_partitioning(
            like.select(*keys, *order), self._tasks
        ).select(self._position)
        boundaries = _borders(sample_df)
        self._borders = [position for _, _, position in boundaries]
        self._borders_type = ArrayType(sample_df.schema[_POSITION].dataType)
        skewed_hashes = ", ".join(
            dict.fromkeys(str(skewed_hash) for skewed_hash, _, _ in boundaries)
        )
        self._is_heavy = F.expr(
            f"{key_hash} IN ({skewed_hashes})" if boundaries else "false"
        )

    def with_columns(
        self, df: DataFrame, **calculations: WindowCalculation
    ) -> DataFrame:
        """Add one column per calculation, at the cost of one shuffle and an extra scan for skewed keys."""
        skewed_df = df.filter(self._is_heavy)
        if self._drop_copies:
            # Only skewed keys can have enough duplicates to overload a task, so deduplicate them first.
            skewed_df = skewed_df.distinct()
            df = skewed_df.union(df.filter(~self._is_heavy))

        slice_keys = (
            self._keys if self._keys and not self._borders else [*self._keys, _SLICE]
        )
        sliced_df = self.with_slice(df).drop(_POSITION)
        partitioned_df = (
            sliced_df.repartition(self._tasks, *slice_keys)
            if self._tasks
            else sliced_df.repartition(*slice_keys)
        )
        if self._drop_copies:
            partitioned_df = partitioned_df.distinct()
        carry_cols = dict.fromkeys(calculations, F.lit(None))
        if self._borders:
            carry_df = F.broadcast(self._carries(skewed_df, calculations))
            partitioned_df = partitioned_df.join(
                carry_df, F.struct(*slice_keys) == F.col("_receiver"), "left"
            )
            carry_cols = {name: F.col(f"_carry_{name}") for name in calculations}

        window = Window.partitionBy(*slice_keys).orderBy(*self._order)
        result_cols = (
            calc.finish(window, carry_cols[name]).alias(name)
            for name, calc in calculations.items()
        )
        return partitioned_df.select(*df.columns, *result_cols)

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice`` by binary search: the number of boundaries at or before the row, or 0 for unskewed keys."""
        df = df.withColumns(
            {_POSITION: F.when(self._is_heavy, self._position), _SLICE: F.lit(0)}
        )
        for bit in reversed(range(len(self._borders).bit_length())):
            # Each search step embeds only the boundaries it can reach, so each appears in the plan once.
            candidates = f"[{','.join(self._borders[2**bit - 1 :: 2 ** (bit + 1)])}]"
            boundary = F.get(
                F.from_json(F.lit(candidates), self._borders_type, _EXACT_TIMES), _SLICE
            )
            df = df.withColumn(
                _SLICE,
                2 * F.col(_SLICE)
                + F.when(F.col(_POSITION) >= boundary, 1).otherwise(0),
            )
        return df

    def _carries(
        self, skewed_df: DataFrame, calculations: dict[str, WindowCalculation]
    ) -> DataFrame:
        """Return one row of carried values per slice of each skewed key, at most two rows per boundary."""
        key_hash = F.min(F.col(_POSITION)[_KEY_HASH]).alias(_KEY_HASH)
        summary_cols = (calc.summary.alias(name) for name, calc in calculations.items())
        summary_df = (
            self.with_slice(skewed_df)
            .groupBy(*self._keys, _SLICE)
            .agg(key_hash, *summary_cols)
        )
        window = Window.partitionBy(_KEY_HASH, *self._keys).orderBy(_SLICE)
        carry_cols = (
            calc.carry(window, F.col(name)).alias(f"_carry_{name}")
            for name, calc in calculations.items()
        )
        return summary_df.select(
            F.struct(*self._keys, _SLICE).alias("_receiver"), *carry_cols
        )
