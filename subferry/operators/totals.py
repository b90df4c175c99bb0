"""Rollups over pre-aggregated data, so that the source rows are aggregated only once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAND_TOTAL_LEVEL = "total"


def roll_up(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Re-aggregate the finest-grained totals in ``df`` by each named grouping set, and add a grand total.

    The ``level`` column distinguishes rolled-up keys from null keys. Unlike ``rollup``, this returns the
    grand total row even for empty input, with the aggregates evaluated over nulls.
    """
    keys = list(
        dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    )

    def build_level_struct(level: str, group_keys: Sequence[str]) -> Column:
        key_cols = (
            F.when(F.lit(key in group_keys), F.col(key)).alias(key) for key in keys
        )
        return F.struct(F.lit(level).alias("level"), *key_cols)

    grouping_sets = F.inline(
        F.array(
            *(
                build_level_struct(level, group_keys)
                for level, group_keys in {**levels, GRAND_TOTAL_LEVEL: ()}.items()
            )
        )
    )
    exploded_df = df.select(
        grouping_sets, *(name for name in df.columns if name not in keys)
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(GRAND_TOTAL_LEVEL).alias("level")
    )
    return (
        exploded_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("level", *keys)
        .agg(*aggregates)
    )
