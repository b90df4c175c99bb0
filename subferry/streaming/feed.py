"""Stream files from a folder and publish each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from subferry.sources.files import SharedPath
from subferry.sources.tables import Table
from subferry.sources.target import Draft, Target

AddBatch = Callable[[Draft, DataFrame], object]
"""Callback that applies a micro-batch's changes to a draft."""


def _checkpoint_path(target: Target, job: str) -> SharedPath:
    return SharedPath(target.spark, f"{target.folder}/checkpoints/{job}")


def publish_once(
    target: Target, job: str, add_batch: AddBatch, batch: DataFrame, batch_id: int
) -> None:
    """Publish a micro-batch together with its id, and skip it if Spark replays it after a crash."""
    with target.drafting() as draft:
        if batch_id > draft.progress.get(job, -1):
            add_batch(draft, batch)
            draft.progress[job] = batch_id
            draft.publish()


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads Parquet files from a folder and its subfolders, oldest first.

    With a trigger ``interval`` such as ``5 minutes``, the job keeps polling for new files. Otherwise it
    processes the available files and stops, resuming from its checkpoint on the next run.
    """

    folder: str
    interval: str | None = None
    files_per_batch: int | None = None

    def rows(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read ``table`` as a stream with its declared schema. Fails if the existing files lack a column."""
        try:
            table.require_columns(
                spark.read.parquet(self.folder, recursiveFileLookup=True).columns
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return (
            spark.readStream.schema(table.schema)
            .options(**options)
            .parquet(self.folder, recursiveFileLookup=True)
        )

    def start(
        self, writer: DataStreamWriter, target: Target, job: str
    ) -> StreamingQuery:
        """Start a streaming query, checkpointing in the target folder to keep the checkpoint with the output."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", _checkpoint_path(target, job).location)
            .start()
        )

    def publish(
        self, df: DataFrame, target: Target, job: str, add_batch: AddBatch
    ) -> StreamingQuery:
        """Start a streaming query that publishes one release per micro-batch of ``df``."""
        # Without the checkpoint, batch ids would restart at 0 and new batches would be skipped as replays.
        if (
            job in target.latest().progress
            and not _checkpoint_path(target, job).exists()
        ):
            raise RuntimeError(
                f"{job} has published to {target.folder}, but its checkpoint is gone"
            )
        return self.start(
            df.writeStream.foreachBatch(partial(publish_once, target, job, add_batch)),
            target,
            job,
        )
