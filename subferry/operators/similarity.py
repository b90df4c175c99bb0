"""Exact edit-distance similarity joins that avoid all-pairs comparison.

Each string is split into more than ``max_edits`` segments. In any match, all but ``max_edits`` segments
appear unchanged, shifted by a few positions at most. One side is indexed by a signature for each combination
of omitted segments, the other probes with each possible placement of the edits, and only the candidate pairs
from this equi-join are compared. There are no false negatives, and a string of any length produces a fixed
number of 8-byte signatures. Based on Li, Deng, Wang and Feng, "Pass-Join" (VLDB 2011).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subferry.functions.constants import collection_literal
from subferry.operators.joins import lookup_join
from subferry.operators.sampling import get_shuffle_partitions
from subferry.sources.scratch import materialize

_CORE = "_core"
_SIGNATURE = "_signature"
_LAYOUTS_TYPE = "array<struct<growth: int, stretches: array<array<int>>>>"


@dataclass(frozen=True)
class _Segmentation:
    """Generates signatures by splitting ``_core`` into ``segments`` parts, up to ``max_edits`` of which may differ."""

    segments: int
    max_edits: int

    @property
    def crowd_limit(self) -> int:
        """The number of strings per signature above which doubling the segments is cheaper than comparing them."""
        return 8 * self.segments**2

    def filed(self, df: DataFrame) -> DataFrame:
        """Build the index side of the join, with one signature per combination of unedited segments."""
        return self._with_signatures(df, [(0,) * self.max_edits])

    def probes(self, df: DataFrame, least_growth: int) -> DataFrame:
        """Build the probe side, with signatures for all possible matches that are at least ``least_growth`` shorter."""
        changes = [
            deltas
            for deltas in product(
                range(-self.max_edits, self.max_edits + 1), repeat=self.max_edits
            )
            if sum(map(abs, deltas)) <= self.max_edits and sum(deltas) >= least_growth
        ]
        # Exploding into signatures greatly expands the data, so set a partition count that AQE will not coalesce.
        partitioned_df = df.repartition(
            get_shuffle_partitions(df.sparkSession), *df.columns
        )
        return self._with_signatures(partitioned_df, changes)

    def _layouts(self, changes: list[tuple[int, ...]]) -> list[dict]:
        """Enumerate the possible positions of unedited segments, given the length ``changes`` of the edited ones.

        Each entry in ``stretches`` is a run of unedited segments: (first segment, exclusive end segment, shift).
        """
        layouts = set()
        for edited, deltas in product(
            combinations(range(self.segments), self.max_edits), changes
        ):
            starts = (0, *(segment + 1 for segment in edited))
            ends = (*edited, self.segments)
            spans = zip(starts, ends, accumulate(deltas, initial=0))
            layouts.add(
                (
                    sum(deltas),
                    tuple(
                        (start, end, shift if start < end else 0)
                        for start, end, shift in spans
                    ),
                )
            )
        return [
            {"growth": length_delta, "stretches": runs}
            for length_delta, runs in sorted(layouts)
        ]

    def _with_signatures(
        self, df: DataFrame, changes: list[tuple[int, ...]]
    ) -> DataFrame:
        indexed_length = F.col("_length") - F.col("growth")

        def get_offset(segment: Column) -> Column:
            return F.floor(segment * indexed_length / self.segments).cast("int")

        hash_cols = []
        for index in range(self.max_edits + 1):
            start, end, shift = (F.col("stretches")[index][part] for part in range(3))
            hash_cols += [
                start,
                F.substring(
                    _CORE,
                    get_offset(start) + shift + 1,
                    get_offset(end) - get_offset(start),
                ),
            ]
        with_length_df = df.withColumn("_length", F.length(_CORE))
        exploded_df = with_length_df.select(
            "*", F.inline(collection_literal(self._layouts(changes), _LAYOUTS_TYPE))
        )
        return exploded_df.select(
            *df.columns, F.xxhash64(indexed_length, *hash_cols).alias(_SIGNATURE)
        ).drop(_CORE)


def _join_candidates(
    index_df: DataFrame, probe_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    # Force a sort-merge join: Spark estimates an exploded DataFrame at its input's size and would broadcast it.
    return index_df.join(probe_df.hint("merge"), join_keys).drop(_SIGNATURE)


def _verified(pairs: DataFrame, text: str, other: str, max_edits: int) -> DataFrame:
    return pairs.withColumn("distance", F.levenshtein(text, other, max_edits)).filter(
        F.col("distance") >= 0
    )


def find_similar_pairs_between(
    many: DataFrame, text: str, few: DataFrame, other: str, max_edits: int
) -> DataFrame:
    """Join rows of ``many`` and ``few`` within ``max_edits``, adding ``distance``. Pairs may be duplicated."""
    segmentation = _Segmentation(max_edits + 1, max_edits)
    index_df = segmentation.filed(many.withColumn(_CORE, F.col(text)))
    probe_df = segmentation.probes(
        few.withColumn(_CORE, F.col(other)), least_growth=-max_edits
    )
    return _verified(
        _join_candidates(index_df, probe_df, [_SIGNATURE]), text, other, max_edits
    )


def _common_prefix_length(text: Column) -> Column:
    """Return an aggregate for a group's common prefix length, found by comparing its min and max strings."""
    char_matches = F.zip_with(
        F.split(F.min(text), ""), F.split(F.max(text), ""), lambda x, y: x.eqNullSafe(y)
    )
    return F.array_position(F.array_append(char_matches, False), False).cast("int") - 1


def _strip_common_affixes(df: DataFrame, block: Sequence[str], text: str) -> DataFrame:
    """Add ``_core``: ``text`` without its block's common prefix and suffix. Edit distances are unaffected."""
    prefix_length = _common_prefix_length(F.col(text))
    suffix_length = F.least(
        _common_prefix_length(F.reverse(text)), F.min(F.length(text)) - prefix_length
    )
    affixes_df = df.groupBy(*block).agg(
        prefix_length.alias("_start"), suffix_length.alias("_end")
    )
    core = F.substring(
        text, F.col("_start") + 1, F.length(text) - F.col("_start") - F.col("_end")
    )
    return lookup_join(df, affixes_df, block, text).select(
        *block, text, core.alias(_CORE)
    )


def find_similar_pairs_within(
    df: DataFrame, block: Sequence[str], text: str, other: str, max_edits: int
) -> DataFrame:
    """Self-join each block's distinct strings, returning each pair within ``max_edits`` once.

    The result has the ``block``, ``text``, ``other`` and ``distance`` columns. Strings are compared only within
    small signature buckets. Those in oversized buckets are matched again with common affixes stripped and
    twice as many segments, until no oversized bucket remains.
    """
    join_keys = [_SIGNATURE, *block]
    pending_df = df.select(*block, text, F.col(text).alias(_CORE))
    segmentation = _Segmentation(max_edits + 1, max_edits)
    candidates = []
    while True:
        index_df = segmentation.filed(pending_df)
        probe_df = segmentation.probes(
            pending_df.withColumnRenamed(text, other), least_growth=0
        )
        skewed_keys_df = materialize(
            index_df.groupBy(*join_keys)
            .count()
            .filter(F.col("count") > segmentation.crowd_limit)
        )
        if skewed_keys_df.isEmpty():
            candidates.append(_join_candidates(index_df, probe_df, join_keys))
            break
        index_df, probe_df = lookup_join(
            index_df, skewed_keys_df, join_keys, text
        ), lookup_join(probe_df, skewed_keys_df, join_keys, other, like=index_df)
        is_skewed = F.col("count").isNotNull()
        candidates.append(
            _join_candidates(
                index_df.filter(~is_skewed), probe_df.filter(~is_skewed), join_keys
            ).drop("count")
        )
        skewed_df = materialize(
            index_df.union(probe_df).filter(is_skewed).select(*block, text).distinct()
        )
        pending_df = _strip_common_affixes(skewed_df, block, text)
        segmentation = _Segmentation(2 * segmentation.segments, max_edits)
    is_ordered_pair = (F.length(text) < F.length(other)) | (F.col(text) < F.col(other))
    return _verified(
        reduce(DataFrame.union, candidates).filter(is_ordered_pair),
        text,
        other,
        max_edits,
    ).distinct()
