"""Tests for salted joins, broadcast size checks and join-based load operators."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from subferry.operators.joins import (
    SaltedJoin,
    fits_broadcast,
    lookup_join,
    build_skew_reference,
)
from subferry.operators.loads import overlay, rows_to_insert
from subferry.operators.totals import roll_up
from subferry.session import changed_settings
from tests.support import NO_BROADCAST_CONF, get_query_plan, collect_row_counts


@pytest.fixture
def rows(spark):
    return spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(600).selectExpr(
        "int(id % 300) AS key", "repeat('x', 100) || id AS name"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, table, how):
    with changed_settings(spark, NO_BROADCAST_CONF):
        assert collect_row_counts(
            SaltedJoin(rows, ["key"]).join(rows, table, "id", how)
        ) == collect_row_counts(rows.join(table, "key", how))


def test_salting_distributes_skewed_and_null_keys_across_partitions(spark, rows, table):
    with changed_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = (
            SaltedJoin(rows, ["key"])
            .join(rows, table, "id")
            .withColumn("task", F.spark_partition_id())
        )
        partitions_per_key = Counter(
            key for key, _ in collect_row_counts(joined_df, "key", "task")
        )
    assert min(partitions_per_key[7], partitions_per_key[None]) > 2
    assert partitions_per_key[10] == 1


@pytest.mark.parametrize(
    ("threshold", "fits"), [("1m", True), ("50kb", False), ("-1", False)]
)
def test_broadcasts_only_when_measured_size_is_within_threshold(
    spark, rows, table, threshold, fits
):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert fits_broadcast(table) == fits
        assert (
            "_salt" not in get_query_plan(lookup_join(rows, table, ["key"], "id"))
        ) == fits


def test_large_lookup_joins_detect_skewed_keys_from_shared_sample(spark, rows, table):
    assert build_skew_reference(rows, {"key": 10**9, "id": 600}) is rows
    with changed_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        sample_df = build_skew_reference(rows, {"key": 600, "id": 600})
        assert sample_df.count() < rows.count() / 10
        joined_df = lookup_join(rows, table, ["key"], "id", like=sample_df)
        assert collect_row_counts(joined_df) == collect_row_counts(
            rows.join(table, "key", "left")
        )
        partitions_per_key = Counter(
            key
            for key, _ in collect_row_counts(
                joined_df.withColumn("task", F.spark_partition_id()), "key", "task"
            )
        )
    assert min(partitions_per_key[7], partitions_per_key[None]) > 2


def test_inserts_first_row_per_new_key_and_all_null_key_rows(spark):
    batch_df = spark.createDataFrame(
        [(1, None), (2, None), (3, "a"), (5, "b"), (4, "b")], "ord bigint, name string"
    )
    existing_df = spark.createDataFrame([("a",), ("a",), (None,)], "name string")
    assert collect_row_counts(
        rows_to_insert(batch_df, existing_df, ["name"]), "ord", "row_count"
    ) == Counter([(1, 1), (2, 1), (4, 2)])


def test_overlay_upserts_rows(spark):
    existing_df = spark.createDataFrame(
        [(1, "old"), (2, "old")], "id bigint, name string"
    )
    updates_df = spark.createDataFrame(
        [(None, 2), ("new", 3)], "name string, id bigint"
    )
    assert collect_row_counts(overlay(existing_df, updates_df, ["id"])) == Counter(
        [(1, "old"), (2, None), (3, "new")]
    )


def test_roll_up_distinguishes_null_keys_from_totals_and_handles_empty_input(spark):
    detail_df = spark.createDataFrame(
        [("a", 1), (None, 2)], "key string, amount bigint"
    )
    totals = [
        collect_row_counts(roll_up(df, {"each": ["key"]}, F.sum("amount")))
        for df in (detail_df, detail_df.limit(0))
    ]
    assert totals[0] == Counter(
        [("each", "a", 1), ("each", None, 2), ("total", None, 3)]
    )
    assert totals[1] == Counter([("total", None, None)])
