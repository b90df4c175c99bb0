"""Tests that sliced windows match native Spark windows while splitting skewed keys across tasks."""

import random
from datetime import timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from subferry.operators import ordering, sampling
from subferry.operators.numbering import assign_ids
from subferry.operators.ordering import SlicedWindow
from subferry.session import changed_settings
from tests.support import (
    NON_DEFAULT_SESSION_CONF,
    collect_as_dict,
    day,
    get_query_plan,
    collect_row_counts,
)

ORDER_COLUMNS = ["moment", "label", "ord"]


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(1)
    keys = ["hot"] * 40 + [None] * 20 + [f"k{i}" for i in range(60)]
    timestamps = [None, *(day(245) + timedelta(microseconds=i) for i in range(4))]
    labels = [None, "", "a", '"', "\\", "\n", "ｚ", "𝒜"]
    values = [None] * 30 + [-5, 0, 2**40]
    rows = [
        (*map(rng.choice, (keys, timestamps, labels, values)), i) for i in range(3000)
    ]
    return spark.createDataFrame(
        rows, "key string, moment timestamp, label string, value bigint, ord bigint"
    ).cache()


def _apply_sliced_window(df, sample_df, keys, drop_copies=False):
    value = F.col("value")
    return SlicedWindow(sample_df, keys, ORDER_COLUMNS, drop_copies).with_columns(
        df,
        place=ordering.row_number(),
        so_far=ordering.running_sum(value),
        total=ordering.key_sum(value),
        known=ordering.last_non_null(value),
        before=ordering.previous_row("ord"),
        after=ordering.next_row("ord"),
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("likeness", ["true", "false", "key = 'k1' OR label = 'a'"])
def test_matches_native_window_regardless_of_sample_quality(
    spark, events, keys, likeness
):
    window = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    expected_df = events.select(
        "ord",
        F.row_number().over(window),
        F.coalesce(F.sum("value").over(window), F.lit(0)),
        F.coalesce(F.sum("value").over(Window.partitionBy(*keys)), F.lit(0)),
        F.last("value", ignorenulls=True).over(window),
        F.lag("ord").over(window),
        F.lead("ord").over(window),
    )
    with changed_settings(spark, NON_DEFAULT_SESSION_CONF):
        sliced_df = _apply_sliced_window(events, events.where(likeness), keys)
        assert collect_row_counts(
            sliced_df,
            "ord",
            "place",
            "so_far",
            "total",
            "known",
            "before.ord",
            "after.ord",
        ) == collect_row_counts(expected_df)


@pytest.mark.parametrize("likeness", ["true", "false"])
def test_drop_copies_removes_duplicates(events, likeness):
    duplicated_df = events.union(events.where("ord % 2 = 0"))
    deduplicated_df = _apply_sliced_window(
        duplicated_df, duplicated_df.where(likeness), ["key"], drop_copies=True
    )
    columns = ("ord", "place", "so_far", "total", "known", "before.ord", "after.ord")
    assert collect_row_counts(deduplicated_df, *columns) == collect_row_counts(
        _apply_sliced_window(events, events, ["key"]), *columns
    )


def test_deduplication_and_window_share_one_shuffle_without_skew(spark):
    df = spark.range(1000).withColumn("key", F.col("id") % 500)
    numbered_df = SlicedWindow(df, ["key"], ["id"], drop_copies=True).with_columns(
        df, place=ordering.row_number()
    )
    assert get_query_plan(numbered_df).count("hashpartitioning") == 1


def test_skewed_keys_are_split_into_small_slices(events):
    slice_counts_df = (
        SlicedWindow(events, ["key"], ORDER_COLUMNS)
        .with_slice(events)
        .groupBy("key", "_slice")
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < events.count() / 10


@pytest.mark.parametrize("size", [20_000, 100_000])
def test_rows_per_task_stay_bounded_as_table_grows(spark, tmp_path, monkeypatch, size):
    monkeypatch.setattr(sampling, "SCANNED_BYTES_PER_SORT", 8_000)
    spark.range(size).coalesce(1).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows").withColumn(
        "key", F.col("id") * (F.col("id") % 2)
    )
    numbered_df = SlicedWindow(df, ["key"], ["id"], drop_copies=True).with_columns(
        df, place=ordering.row_number()
    )
    result_pdf = numbered_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert result_pdf["task"].value_counts().max() < 8_000
    assert dict(zip(result_pdf["id"], result_pdf["place"])) == {
        i: 1 if i % 2 else i // 2 + 1 for i in range(size)
    }


def test_query_plan_stays_small_with_thousands_of_slices(spark):
    df = spark.range(50_000)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "1000"}):
        sliced_window = SlicedWindow(df, [], ["id"])
    numbered_df = sliced_window.with_columns(df, place=ordering.row_number())
    assert len(get_query_plan(numbered_df)) < 200_000
    assert numbered_df.where("place <> id + 1").isEmpty()


def test_global_window_avoids_single_partition(events):
    assert "SinglePartition" not in get_query_plan(
        _apply_sliced_window(events, events, [])
    )


def test_ids_follow_sort_order_across_partitions(spark, events):
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = assign_ids(events.where("ord % 3 = 0").repartition(5), after=10)
    assert len(numbered_df.inputFiles()) > 1
    assert collect_as_dict(numbered_df, "ord", "id") == {
        3 * i: 11 + i for i in range(1000)
    }


def test_ids_are_stable_across_task_retries(spark):
    @F.pandas_udf("bigint")
    def fail_on_first_attempt(values):
        if (
            TaskContext.get().partitionId() == 1
            and TaskContext.get().attemptNumber() == 0
        ):
            raise OSError("task lost")
        return values

    df = spark.range(500, numPartitions=3).select(
        fail_on_first_attempt("id").alias("ord")
    )
    assert collect_as_dict(assign_ids(df, after=0), "ord", "id") == {
        i: i + 1 for i in range(500)
    }
