"""Resumable batched client load, so an interrupted run loses at most one batch."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.plans.clients import add_clients, add_import_log
from subferry.sources.inputs import LEGACY_CLIENT
from subferry.sources.outputs import (
    DETAIL,
    IMPORT_LOG,
    INSTALLATION,
    PROFILE,
    SUBSCRIPTION,
)
from subferry.sources.tables import read_table
from subferry.sources.target import Draft, Release, Target

# Key under which a release records the last published ord and the upper bounds of the pending batches.
BATCH_PROGRESS_KEY = "client_batches"


def _batch_upper_bounds(clients: DataFrame, batches: int) -> list[int]:
    """Return the inclusive upper ``ord`` bounds of up to ``batches`` similarly sized batches."""
    if batches < 1:
        raise ValueError("batches must be at least 1")
    percentiles = [number / batches for number in range(1, batches + 1)]
    bounds, max_ord = clients.agg(
        F.percentile_approx("ord", percentiles), F.max("ord")
    ).first()
    return (
        []
        if max_ord is None
        else sorted({bound for bound in bounds[:-1] if bound < max_ord} | {max_ord})
    )


def add_next_batch(draft: Draft, clients: DataFrame, batches: int) -> bool:
    """Add the next unpublished batch to a draft; return whether there was one.

    Progress is committed in the same draft as the rows, so the two stay consistent. Once all planned
    batches are published, any rows since added to the extract are split into up to ``batches`` new batches.
    """
    progress = draft.progress.get(
        BATCH_PROGRESS_KEY, {"published_through": None, "planned": []}
    )
    watermark = progress["published_through"]
    remaining = (
        clients if watermark is None else clients.filter(F.col("ord") > watermark)
    )
    pending_bounds = progress["planned"] or _batch_upper_bounds(remaining, batches)
    if pending_bounds:
        batch = remaining.filter(F.col("ord") <= pending_bounds[0])
        add_import_log(draft, batch, continued=watermark is not None)
        add_clients(draft, batch, continued=watermark is not None)
        draft.progress[BATCH_PROGRESS_KEY] = {
            "published_through": pending_bounds[0],
            "planned": pending_bounds[1:],
        }
    return bool(pending_bounds)


def publish_next_batch(target: Target, clients: DataFrame, batches: int) -> bool:
    """Publish the next batch, resuming from the target's recorded progress; return whether there was one."""
    with target.drafting() as draft:
        if has_batch := add_next_batch(draft, clients, batches):
            draft.publish()
    return has_batch


def stored_row_counts(release: Release) -> DataFrame:
    """Count the rows in each child table and in the import log per migrated subscription."""
    count_inputs = {
        "detail_rows": release.read(DETAIL),
        "profile_rows": release.read(PROFILE),
        "installation_rows": release.read(INSTALLATION),
        "log_rows": release.read(IMPORT_LOG).withColumnRenamed("account_number", "id"),
    }
    unioned = reduce(
        DataFrame.union,
        (
            df.select("id", F.lit(kind).alias("kind"))
            for kind, df in count_inputs.items()
        ),
    )
    counts = unioned.groupBy("id").agg(
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in count_inputs)
    )
    migrated = release.read(SUBSCRIPTION).filter(F.col("release").isNotNull())
    return (
        migrated.select("id", "name", "server_name")
        .join(counts, "id", "left")
        .fillna(0, list(count_inputs))
    )


def migrate_in_batches(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 10
) -> DataFrame:
    """Start or resume a client load in batches of ascending ``ord``, publishing each batch separately.

    Returns the stored row counts of each migrated subscription.
    """
    target_store = Target(spark, target, source)
    clients = read_table(spark, source, LEGACY_CLIENT)
    while publish_next_batch(target_store, clients, batches):
        pass
    return stored_row_counts(target_store.latest())


def migrate_resume(
    spark: SparkSession, source: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Simulate a worst-case restart on real data to show that no rows are lost or duplicated.

    One batch is published and the next is written but never published. ``migrate_in_batches`` then resumes
    using only the state in the target folder, and every child row count that it returns must be 1.
    """
    target_store = Target(spark, target, source)
    clients = read_table(spark, source, LEGACY_CLIENT)
    publish_next_batch(target_store, clients, batches)
    with target_store.drafting() as abandoned_draft:
        add_next_batch(abandoned_draft, clients, batches)
        abandoned_draft.finish_writing()
    return migrate_in_batches(spark, source, target_store.folder, batches)
