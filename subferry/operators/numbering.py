"""Assign consecutive IDs without moving all rows to a single partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subferry.functions.constants import collection_literal
from subferry.sources.scratch import materialize


def assign_ids(df: DataFrame, after: int, order: str = "ord") -> DataFrame:
    """Add a consecutive ``id`` starting at ``after`` + 1, ordered by the unique column ``order``.

    Sorted rows are numbered within each partition, then offset by the row counts of preceding partitions.
    The numbered rows are materialized so that all readers and task retries see the same IDs.
    """
    temp_columns = {
        "_partition": F.spark_partition_id(),
        "_counter": F.monotonically_increasing_id(),
    }
    numbered = materialize(df.orderBy(order).withColumns(temp_columns))
    offsets = []
    for partition, start, count in sorted(
        numbered.groupBy("_partition").agg(F.min("_counter"), F.count("*")).collect()
    ):
        offsets += [None] * (partition - len(offsets)) + [after + 1 - start]
        after += count
    offset = collection_literal(offsets, "array<bigint>")[F.col("_partition")]
    return numbered.withColumn("id", F.col("_counter") + offset).drop(*temp_columns)
