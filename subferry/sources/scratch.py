"""Store intermediate tables in the cluster's shared directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from subferry.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Create an empty shared directory, deleted when the enclosing ``scratch_scope`` or the application exits."""
    scratch_dir = TemporaryFolder(
        spark, parent or _get_shared_folder(spark), f"subferry-{purpose}"
    )
    scoped_dirs = _scoped_folders.get()
    if scoped_dirs is not None:
        scoped_dirs.append(scratch_dir)
    return scratch_dir.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so they do not accumulate during long runs."""
    scoped_dirs: list[TemporaryFolder] = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scoped_dirs:
            scratch_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate a DataFrame once and truncate its lineage.

    The data is written as Parquet rather than checkpointed, so downstream reads benefit from column
    pruning and the optimizer has accurate size statistics.
    """
    path = f"{create_scratch_folder(rows.sparkSession, 'step')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
