"""Tests for atomic multi-table publishing, input schema validation and scratch directories."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from subferry.sources import target as target_module
from subferry.sources.files import SharedPath
from subferry.sources.inputs import LEGACY_GROUP
from subferry.sources.scratch import materialize, create_scratch_folder, scratch_scope
from subferry.sources.tables import MissingColumnsError, Table, read_table
from subferry.sources.target import Target, published_table
from tests.support import collect_as_dict, collect_row_counts

LEFT_TABLE = Table("left", "id bigint, name", ("id",))
RIGHT_TABLE = Table("right", "id bigint, name")


def make_named_rows(spark, name: str, start: int, end: int):
    return spark.range(start, end, numPartitions=1).withColumn("name", F.lit(name))


def test_draft_writes_are_isolated_until_published(spark, target):
    store = Target(spark, target)
    with store.publishing() as draft:
        draft.append(LEFT_TABLE, make_named_rows(spark, "a", 0, 2))
        draft.append(RIGHT_TABLE, make_named_rows(spark, "a", 0, 3))
        assert (draft.read(LEFT_TABLE).count(), store.read(LEFT_TABLE).count()) == (
            2,
            0,
        )
    assert (store.read(LEFT_TABLE).count(), store.read(RIGHT_TABLE).count()) == (2, 3)


def test_failed_write_leaves_all_tables_unchanged(spark, target):
    store = Target(spark, target)
    store.store(LEFT_TABLE, make_named_rows(spark, "old", 0, 1))
    with pytest.raises(Exception, match="disk full"), store.publishing() as draft:
        draft.replace(LEFT_TABLE, make_named_rows(spark, "new", 0, 1))
        draft.replace(
            RIGHT_TABLE, spark.range(1).withColumn("name", F.raise_error("disk full"))
        )
    assert collect_row_counts(store.read(LEFT_TABLE)) == Counter([(0, "old")])
    assert store.latest_number() == 1


def test_concurrent_publish_fails_instead_of_overwriting(spark, target):
    store = Target(spark, target)
    with pytest.raises(FileExistsError), store.publishing() as stale_draft:
        stale_draft.replace(LEFT_TABLE, make_named_rows(spark, "slower", 0, 1))
        store.store(LEFT_TABLE, make_named_rows(spark, "faster", 0, 1))
    assert collect_row_counts(store.read(LEFT_TABLE)) == Counter([(0, "faster")])


def test_compaction_preserves_appends_and_upserts(spark, target, monkeypatch):
    monkeypatch.setattr(target_module, "MAX_INCREMENTS", 2)
    store = Target(spark, target)
    for step in range(6):
        with store.publishing() as draft:
            draft.upsert(LEFT_TABLE, make_named_rows(spark, str(step), step, step + 3))
            draft.append(RIGHT_TABLE, make_named_rows(spark, str(step), 0, 1))
    assert collect_as_dict(store.read(LEFT_TABLE), "id", "name") == {
        row_id: str(min(row_id, 5)) for row_id in range(8)
    }
    assert collect_row_counts(store.read(RIGHT_TABLE)) == Counter(
        (0, str(step)) for step in range(6)
    )
    assert (
        len({Path(file).parent for file in store.read(RIGHT_TABLE).inputFiles()}) <= 3
    )
    assert collect_as_dict(
        published_table(spark, target, "left", release=2), "id", "name"
    ) == {0: "0", 1: "1", 2: "1", 3: "1"}


def test_compaction_skips_large_files_until_increments_outgrow_base(
    spark, target, monkeypatch
):
    monkeypatch.setattr(target_module, "MAX_INCREMENTS", 4)
    store = Target(spark, target)
    files_after_large_write = {}
    for step, size in enumerate([1, 50_000, 1, 1, 1, 1, 1, 1]):
        with store.publishing() as draft:
            draft.append(RIGHT_TABLE, make_named_rows(spark, str(step), 0, size))
            draft.upsert(LEFT_TABLE, make_named_rows(spark, str(step), 0, size))
        if step == 1:
            files_after_large_write = {
                table: set(store.read(table).inputFiles())
                for table in (LEFT_TABLE, RIGHT_TABLE)
            }
    assert files_after_large_write[RIGHT_TABLE] <= set(
        store.read(RIGHT_TABLE).inputFiles()
    )
    assert files_after_large_write[LEFT_TABLE].isdisjoint(
        store.read(LEFT_TABLE).inputFiles()
    )
    assert collect_row_counts(store.read(LEFT_TABLE), "name") == Counter(
        {("1",): 49_999, ("7",): 1}
    )


def test_split_writes_empty_table_with_schema(spark, target):
    with Target(spark, target).publishing() as draft:
        draft.split(
            [LEFT_TABLE, RIGHT_TABLE],
            make_named_rows(spark, "a", 0, 2).withColumn("side", F.lit("left")),
            by="side",
        )
    assert draft.read(LEFT_TABLE).count() == 2
    stored_df = spark.read.parquet(*draft.read(RIGHT_TABLE).inputFiles())
    assert (stored_df.columns, stored_df.count()) == (RIGHT_TABLE.columns, 0)


def test_unknown_table_error_lists_published_tables(spark, target):
    Target(spark, target).store(LEFT_TABLE, make_named_rows(spark, "a", 0, 1))
    with pytest.raises(LookupError, match="no table right; it has: left"):
        published_table(spark, target, "right")


def test_read_table_raises_on_missing_table_or_column(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), LEGACY_GROUP)
    pq.write_table(
        pa.table({"ord": [1], "name": ["a"]}), LEGACY_GROUP.path_in(tmp_path)
    )
    with pytest.raises(MissingColumnsError, match="group_code"):
        read_table(spark, str(tmp_path), LEGACY_GROUP)


def test_scratch_scope_removes_only_directories_created_inside_it(spark):
    outer_dir = SharedPath(spark, create_scratch_folder(spark, "kept"))
    with scratch_scope():
        scoped_file = SharedPath(spark, materialize(spark.range(3)).inputFiles()[0])
        assert scoped_file.exists()
    assert outer_dir.exists() and not scoped_file.exists()


def test_cluster_requires_shared_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )
