"""The target folder: Parquet tables with atomic multi-table commits.

A job writes its output to new folders under ``tables/`` and then commits a small manifest,
``releases/<number>.json``, that lists the folders of every table. Readers use the latest manifest,
so they never see partial output, and a failed run leaves the published tables unchanged.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.operators.loads import overlay
from subferry.operators.picking import last_per_key
from subferry.sources.files import SharedPath
from subferry.sources.scratch import create_scratch_folder, scratch_scope
from subferry.sources.tables import Table, read_table

# Once a table has this many parts or this many patches, the newest and smallest ones are compacted.
MAX_INCREMENTS = 16
# Parquet stores min/max statistics per page, so a key lookup in a sorted file reads about this many rows.
ROWS_PER_PAGE = 1000


@dataclass
class _TableManifest:
    """A table's entry in a release manifest. Rows in ``patches`` replace earlier rows with the same ``key``."""

    layout: str
    key: Sequence[str]
    parts: list[str]
    patches: list[str] = field(default_factory=list)


class Target:
    """A target folder. Omitting ``folder`` performs a dry run in a scratch folder.

    ``baseline`` is the source folder containing a snapshot of the new system. Each table is read from
    that snapshot until a job first writes to it. Tables without a baseline start empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        baseline: str | None = None,
    ):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark, "target")
        self.baseline = baseline

    def release_file(self, number: int) -> SharedPath:
        """Return the manifest path for release ``number``. The release is published once this file exists."""
        return SharedPath(self.spark, f"{self.folder}/releases/{number:010d}.json")

    def latest_number(self) -> int:
        """Return the latest release number, or 0 if there is none. Release numbers are contiguous."""
        upper_bound = 1
        while self.release_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not self.release_file(number).exists(),
        )

    def latest(self) -> Release:
        """Return the latest release, for consistent reads across tables."""
        return Release(self, self.latest_number())

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` from the latest release."""
        return self.latest().read(table)

    @contextmanager
    def drafting(self) -> Iterator[Draft]:
        """Yield a draft of the next release. On exit, cancel pending writes and remove its scratch tables."""
        with scratch_scope():
            draft = Draft(self, self.latest_number())
            try:
                yield draft
            finally:
                draft.stop_writing()

    @contextmanager
    def publishing(self) -> Iterator[Draft]:
        """Yield a draft and publish it if the block succeeds. The draft remains readable afterwards."""
        with self.drafting() as draft:
            yield draft
            draft.publish()

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` in a new release and return the published rows."""
        with self.publishing() as draft:
            draft.replace(table, df)
        return draft.read(table)


class Release:
    """A snapshot of all target tables, with the job ``progress`` committed alongside them."""

    def __init__(self, target: Target, number: int):
        self.target = target
        self.number = number
        manifest = json.loads(target.release_file(number).read_text()) if number else {}
        self.progress: dict = manifest.get("progress", {})
        self._stored = {
            name: _TableManifest(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self._initial: dict[Table, DataFrame] = {}

    def holds(self, table: Table) -> bool:
        """Return whether ``table`` has been written as of this release."""
        return table.name in self._stored

    def knows(self, table: Table) -> bool:
        """Return whether ``table`` has been written or is supplied by the baseline snapshot."""
        if self.holds(table) or not (table.baseline and self.target.baseline):
            return self.holds(table)
        path = table.baseline.path_in(self.target.baseline)
        return (
            not table.baseline.optional or SharedPath(self.target.spark, path).exists()
        )

    def tables(self) -> dict[str, Table]:
        """Return the tables written as of this release, keyed by name."""
        return {
            name: Table(name, entry.layout, tuple(entry.key))
            for name, entry in self._stored.items()
        }

    def read(self, table: Table) -> DataFrame:
        """Read ``table``, applying its patches to its parts by key in write order (merge-on-read)."""
        if not self.holds(table):
            return self._initial_rows(table)
        entry = self._stored[table.name]
        base_df = self._scan(table, entry.parts)
        return (
            overlay(base_df, self._merged_patches(table, entry.patches), table.key)
            if entry.patches
            else base_df
        )

    def _initial_rows(self, table: Table) -> DataFrame:
        if table not in self._initial:
            spark = self.target.spark
            baseline = self.target.baseline
            df = (
                read_table(spark, baseline, table.baseline)
                if self.knows(table)
                else spark.range(1).limit(0)
            )
            self._initial[table] = table.conform(df)
        return self._initial[table]

    def _path(self, folder: str) -> str:
        return f"{self.target.folder}/{folder}"

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        return self.target.spark.read.schema(table.schema).parquet(
            *map(self._path, folders)
        )

    def _merged_patches(self, table: Table, folders: list[str]) -> DataFrame:
        patch_dfs = [self._scan(table, [folder]) for folder in folders]
        if len(patch_dfs) == 1:
            return patch_dfs[0]
        indexed_dfs = (
            patch_df.withColumn("_patch", F.lit(index))
            for index, patch_df in enumerate(patch_dfs)
        )
        return last_per_key(
            reduce(DataFrame.union, indexed_dfs), table.key, "_patch"
        ).select(table.columns)


class Draft(Release):
    """An uncommitted release. Its changes are visible only to its own reads until ``publish`` is called.

    Each change submits its Spark job immediately, so independent tables are written concurrently.
    A failed write raises when its table is next read, or on ``publish``.
    """

    def __init__(self, target: Target, previous_number: int):
        super().__init__(target, previous_number)
        self.number = previous_number + 1
        self._job_tag = f"subferry-draft-{uuid.uuid4().hex}"
        self._writers = ThreadPoolExecutor()
        self._writes: dict[str, Future] = {}

    def start_afresh(self) -> None:
        """Clear all tables and progress from this draft. Earlier releases remain readable."""
        self._stored, self.progress = {}, {}

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite ``table`` with ``df``."""
        self._stored[table.name] = _TableManifest(
            table.layout, table.key, [self._start_write(table, df)]
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to ``table``. The first write copies the baseline; later writes are incremental."""
        df = df.select(table.columns)
        if not self.holds(table):
            self.replace(table, self.read(table).union(df))
            return
        entry = self._stored[table.name]
        if to_compact := self._due_for_merging(entry.parts):
            entry.parts[-len(to_compact) :] = [
                self._start_merge(table, self._scan(table, to_compact))
            ]
        entry.parts.append(self._start_write(table, df))

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert ``df``, using patches to avoid rewriting unchanged rows. ``df`` must have one row per key."""
        df = df.select(table.columns)
        if not self.holds(table):
            self.replace(table, overlay(self.read(table), df, table.key))
            return
        entry = self._stored[table.name]
        to_compact = self._due_for_merging(entry.patches)
        if to_compact and self._size(entry.patches) >= self._size(entry.parts):
            entry.parts, entry.patches = [
                self._start_merge(table, self.read(table))
            ], []
        elif to_compact:
            entry.patches[-len(to_compact) :] = [
                self._start_merge(table, self._merged_patches(table, to_compact))
            ]
        entry.patches.append(self._start_write(table, df))

    def split(self, tables: Sequence[Table], df: DataFrame, by: str) -> None:
        """Overwrite several tables in one pass over ``df``, routing each row to the table named in column ``by``."""
        folder = self._new_folder("-".join(table.name for table in tables))
        df.write.partitionBy(by).parquet(self._path(folder))
        for table in tables:
            partition_folder = f"{folder}/{by}={table.name}"
            if SharedPath(self.target.spark, self._path(partition_folder)).exists():
                self._stored[table.name] = _TableManifest(
                    table.layout, table.key, [partition_folder]
                )
            else:
                self.replace(table, df.limit(0))

    def finish_writing(self, table: Table | None = None) -> None:
        """Wait for all pending writes, or only for the parts of ``table`` if given, without publishing."""
        self._wait_for(self._stored[table.name].parts if table else list(self._writes))

    def stop_writing(self) -> None:
        """Cancel the writes that are still running."""
        if not all(future.done() for future in self._writes.values()):
            self.target.spark.sparkContext.cancelJobsWithTag(self._job_tag)
        self._writers.shutdown(cancel_futures=True)

    def publish(self) -> None:
        """Commit all changes atomically. Raises ``FileExistsError`` if another run published first."""
        self.finish_writing()
        manifest = {
            "tables": {name: asdict(entry) for name, entry in self._stored.items()},
            "progress": self.progress,
        }
        self.target.release_file(self.number).create_text(
            json.dumps(manifest, indent=1)
        )

    def _new_folder(self, name: str) -> str:
        return f"tables/{name}/{self.number}-{uuid.uuid4().hex}"

    def _size(self, folders: list[str]) -> int:
        self._wait_for(folders)
        return sum(
            SharedPath(self.target.spark, self._path(folder)).size()
            for folder in folders
        )

    def _due_for_merging(self, folders: list[str]) -> list[str]:
        """Select the newest folders for compaction, stopping at one larger than their combined size.

        This limits write amplification: a row is rewritten only as its folder doubles in size.
        """
        if len(folders) < MAX_INCREMENTS:
            return []
        sizes = [self._size([folder]) for folder in folders]
        count = 2
        while count < len(sizes) and sizes[-count - 1] <= sum(sizes[-count:]):
            count += 1
        return folders[-count:]

    def _start_merge(self, table: Table, df: DataFrame) -> str:
        return self._start_write(
            table, df.repartitionByRange(*table.sorted_by) if table.sorted_by else df
        )

    def _start_write(self, table: Table, df: DataFrame) -> str:
        table.require_columns(df.columns)
        folder = self._new_folder(table.name)

        @inheritable_thread_target(self.target.spark)
        def write() -> None:
            self.target.spark.sparkContext.addJobTag(self._job_tag)
            output_df, options = table.conform(df), {}
            if table.sorted_by:
                output_df = output_df.sortWithinPartitions(*table.sorted_by)
                options = {"parquet.page.row.count.limit": ROWS_PER_PAGE}
            output_df.write.options(**options).parquet(self._path(folder))

        self._writes[folder] = self._writers.submit(write)
        return folder

    def _wait_for(self, folders: list[str]) -> None:
        for folder in self._writes.keys() & folders:
            self._writes[folder].result()

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        self._wait_for(folders)
        return super()._scan(table, folders)


def published_table(
    spark: SparkSession, target: str, table: str, release: int | None = None
) -> DataFrame:
    """Read a target table by name, such as ``import_log``, dropping its password column.

    Pass ``release`` to read the table as of that release instead of the latest one.
    """
    target_store = Target(spark, target)
    snapshot = (
        target_store.latest() if release is None else Release(target_store, release)
    )
    tables = snapshot.tables()
    if table not in tables:
        raise LookupError(
            f"{target} has no table {table}; it has: {', '.join(sorted(tables)) or 'none'}"
        )
    return snapshot.read(tables[table]).drop("password")
