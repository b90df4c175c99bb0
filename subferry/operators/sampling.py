"""Bounded-size sampling for detecting data skew.

Samples only affect partitioning. Results never depend on which rows were sampled.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Work is split into one bucket per shuffle partition, up to this limit.
MAX_BUCKETS = 8192
# Number of sampled rows that represent one bucket of the table.
SAMPLES_PER_BUCKET = 32
# Overestimates the on-disk row size, so row counts derived from file sizes are underestimates.
_CONSERVATIVE_ROW_BYTES = 256
# Input bytes per sort task. Hashed and sorted rows take tens of times their on-disk size.
SCANNED_BYTES_PER_SORT = 8 * 1024**2


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_bucket_count(spark: SparkSession, tasks: int | None = None) -> int:
    """Return the bucket count: ``tasks``, defaulting to the shuffle partition count, capped at ``MAX_BUCKETS``."""
    return min(tasks or get_shuffle_partitions(spark), MAX_BUCKETS)


def get_input_sizes(df: DataFrame) -> list[int]:
    """Return the total file size in bytes of each source table in the query plan of ``df``."""
    java_leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaves = [java_leaves.apply(index) for index in range(java_leaves.size())]
    return [
        leaf.relation().sizeInBytes()
        for leaf in leaves
        if leaf.nodeName() == "LogicalRelation"
    ]


def estimate_sort_tasks(df: DataFrame) -> int | None:
    """Estimate the number of sort tasks from the input file sizes. Return None if one task is enough."""
    required_tasks = ceil(sum(get_input_sizes(df)) / SCANNED_BYTES_PER_SORT)
    return (
        max(required_tasks, get_shuffle_partitions(df.sparkSession))
        if required_tasks > 1
        else None
    )


def _estimate_min_rows(df: DataFrame) -> int:
    """Return a low row count estimate from the input file sizes, or an exact count if there are no input files."""
    sizes = get_input_sizes(df)
    return max(sizes) // _CONSERVATIVE_ROW_BYTES if sizes else df.count()


def sample_for_partitioning(df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Sample at most ``SAMPLES_PER_BUCKET`` rows per bucket in one pass, by oversampling and then downsampling."""
    sample_size = get_bucket_count(df.sparkSession, tasks) * SAMPLES_PER_BUCKET
    oversampled_df = df.sample(
        fraction=sample_size / max(_estimate_min_rows(df), sample_size), seed=0
    )
    return oversampled_df.orderBy(F.rand(seed=1)).limit(sample_size)
