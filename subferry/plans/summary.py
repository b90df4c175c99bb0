"""Load metrics that reconcile source row counts with load outcomes."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from subferry.functions.dates import timestamp_literal
from subferry.functions.numbers import zero_if_null
from subferry.sources.outputs import LOAD_SUMMARY
from subferry.sources.tables import Table

_COUNTS = (
    "rows_read",
    "filtered",
    "rejected",
    "inserted",
    "updated",
    "rows_before",
    "rows_of_new_keys",
)


def observe_source_counts(
    source: DataFrame, observation: Observation, filtered: Column, rejected: Column
) -> DataFrame:
    """Attach an observation to ``source`` so that its first full scan also collects ``Load.counts``."""
    excluded_counts = F.count_if(filtered).alias("filtered"), F.count_if(
        rejected
    ).alias("rejected")
    return source.observe(
        observation, F.count("*").alias("rows_read"), *excluded_counts
    )


def _change_metrics(updated: Column | bool) -> dict[str, Column]:
    is_new = ~F.lit(updated)
    return {
        "inserted": is_new,
        "updated": F.lit(updated),
        "rows_of_new_keys": F.when(is_new, F.col("row_count")),
    }


def observe_change_counts(
    changes: DataFrame, observation: Observation, updated: Column | bool = False
) -> DataFrame:
    """Attach an observation to ``changes`` so that writing them also collects ``Load.change_counts``."""
    sums = (
        zero_if_null(F.sum(metric.cast("bigint"))).alias(name)
        for name, metric in _change_metrics(updated).items()
    )
    return changes.observe(observation, *sums)


@dataclass(frozen=True)
class Load:
    """The inputs and changes of loading one extract into one table. All DataFrames are lazy.

    ``stored`` is the table before the load. ``changes`` are the rows to write, each with the
    ``row_count`` of the accepted source rows that share its key. ``filtered`` and ``rejected`` are
    predicates on the source rows; ``updated`` and ``planless`` are predicates on the changes.
    When provided, the precomputed ``counts``, ``rows_before`` and ``change_counts`` let the summary avoid
    scanning ``source``, ``stored`` and ``changes`` respectively. ``change_counts`` does not cover ``planless``.
    """

    table: Table
    source: DataFrame
    stored: DataFrame
    changes: DataFrame
    filtered: Column | bool = False
    rejected: Column | bool = False
    updated: Column | bool = False
    planless: Column | None = None
    counts: Observation | None = None
    rows_before: int | None = None
    change_counts: Observation | None = None

    def tallies(self) -> list[DataFrame]:
        """Return metric DataFrames that sum to the load's counts. The first ensures an empty load still has a row."""

        def select_metrics(df: DataFrame, **metrics: Column | int | None) -> DataFrame:
            metric_columns = (
                F.lit(value).cast("bigint").alias(name)
                for name, value in metrics.items()
            )
            return df.select(F.lit(self.table.name).alias("target"), *metric_columns)

        one_row = self.source.sparkSession.range(1, numPartitions=1)
        source_metrics = {
            "rows_read": 1,
            "filtered": self.filtered,
            "rejected": self.rejected,
        }
        change_metrics = {
            **_change_metrics(self.updated),
            "default_plans": self.planless,
        }
        size = self.rows_before
        return [
            select_metrics(one_row, default_plans=None if self.planless is None else 0),
            (
                select_metrics(one_row, **self.counts.get)
                if self.counts
                else select_metrics(self.source, **source_metrics)
            ),
            (
                select_metrics(self.stored, rows_before=1)
                if size is None
                else select_metrics(one_row, rows_before=size)
            ),
            (
                select_metrics(one_row, **self.change_counts.get)
                if self.change_counts
                else select_metrics(self.changes, **change_metrics)
            ),
        ]


def summarize(loads: Iterable[Load], run_time: datetime) -> DataFrame:
    """Build one summary row per load in a single aggregation. The outcome counts sum to ``rows_read``.

    ``skipped_existing`` counts accepted rows whose key already existed and that changed nothing;
    ``skipped_repeat`` counts duplicate rows for keys that this load inserted.
    """
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    metrics = reduce(union_by_name, (df for load in loads for df in load.tallies()))
    totals = metrics.groupBy("target").agg(
        *(F.sum(name).alias(name) for name in (*_COUNTS, "default_plans"))
    )
    derived = {
        "skipped_existing": F.expr(
            "rows_read - filtered - rejected - rows_of_new_keys - updated"
        ),
        "skipped_repeat": F.expr("rows_of_new_keys - inserted"),
        "rows_after": F.expr("rows_before + inserted"),
        "run_time": timestamp_literal(run_time),
    }
    return totals.fillna(0, _COUNTS).withColumns(derived).select(LOAD_SUMMARY.columns)
