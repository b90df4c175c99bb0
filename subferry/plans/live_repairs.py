"""Apply repairs to existing rows in the live database without overwriting edits made since the snapshot."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.plans.go_live import Publication
from subferry.plans.logins import login_contact_sync
from subferry.plans.repairs import (
    FIELDS_TO_SYNC,
    default_plan_repair,
    detail_contact_backfill,
    subscription_catch_up,
)
from subferry.session import run_concurrently
from subferry.sources.database import Database
from subferry.sources.database_writes import write_changes
from subferry.sources.live import LIVE_TABLES, get_baseline_snapshot, publish_snapshot
from subferry.sources.outputs import DETAIL, PLAN, SUBSCRIPTION, USER
from subferry.sources.tables import Table
from subferry.sources.target import Release, Target

# Columns that repairs can modify, by table.
REPAIRED_COLUMNS = {
    SUBSCRIPTION: (*FIELDS_TO_SYNC, "plan_id"),
    DETAIL: ("email", "mobile"),
    USER: ("email", "phone"),
}

REPAIR_LOG = Table(
    "repair_log",
    "table_name, id, column_name, old_value, new_value, live_value, outcome",
)


def _changed_values(
    release: Release, table: Table, publication: Publication
) -> DataFrame:
    """Diff a table against the baseline snapshot, returning one row per changed value with all fields as strings."""
    columns = REPAIRED_COLUMNS[table]
    before = (
        get_baseline_snapshot(release)
        .read(table)
        .select("id", F.struct(*columns).alias("old"))
    )
    after = release.read(table).select(
        "id", *columns, F.struct(*columns).alias("repaired")
    )
    changed = after.join(before, "id").filter(F.col("repaired") != F.col("old"))
    if "plan_id" in columns:
        changed = publication.with_live_ids(changed, "plan_id", PLAN)
    diffs = (
        F.when(
            ~F.col("repaired")[name].eqNullSafe(F.col("old")[name]),
            F.array(
                F.lit(name),
                F.col("old")[name].cast("string"),
                F.col(name).cast("string"),
            ),
        )
        for name in columns
    )
    exploded = changed.select(
        F.col("id").cast("string"),
        F.explode(F.array_compact(F.array(*diffs))).alias("cell"),
    )
    return exploded.selectExpr(
        "id", "cell[0] AS column_name", "cell[1] AS old_value", "cell[2] AS new_value"
    )


def _union_with_table_names(database: Database, dfs: list[DataFrame]) -> DataFrame:
    name_columns = (
        F.lit(database.names.get(table.name, table.name)).alias("table_name")
        for table in REPAIRED_COLUMNS
    )
    return reduce(
        DataFrame.union,
        (df.select(name_column, "*") for name_column, df in zip(name_columns, dfs)),
    )


def prepare_repairs(
    spark: SparkSession, source: str, target: str, database: Database
) -> DataFrame:
    """Snapshot the live database into a target folder, run all repairs on it and return the changes.

    Repairs sync names and servers from the legacy system, rematch subscriptions without a plan, backfill missing
    contact data and sync logins from the detail table. The database is not modified until ``publish_repairs`` runs.
    """
    target_store = Target(spark, target, source)
    publish_snapshot(target_store, database, [PLAN, *REPAIRED_COLUMNS])
    for repair in (
        subscription_catch_up,
        default_plan_repair,
        detail_contact_backfill,
        login_contact_sync,
    ):
        repair(spark, source, target)
    release = target_store.latest()
    publication = Publication(release, database)
    return _union_with_table_names(
        database,
        [_changed_values(release, table, publication) for table in REPAIRED_COLUMNS],
    )


def publish_repairs(
    spark: SparkSession, source: str, target: str, database: Database
) -> DataFrame:
    """Write all values repaired since the snapshot to the live database and return the change log.

    New plans are inserted first. A change is ``applied`` if the live value equals either the snapshot value or the
    new value. Otherwise it is skipped and logged as ``conflict`` if the value was edited, or ``gone`` if the row was
    deleted. Publishing is idempotent. The log is stored as ``repair_log``.
    """
    with Target(spark, target, source).publishing() as draft:
        publication = Publication(draft, database)
        publication.send_list(PLAN)

        def apply_changes(table: Table) -> DataFrame:
            return write_changes(
                database, LIVE_TABLES[table], _changed_values(draft, table, publication)
            )

        outcomes = run_concurrently(
            spark, *(partial(apply_changes, table) for table in REPAIRED_COLUMNS)
        )
        draft.replace(REPAIR_LOG, _union_with_table_names(database, outcomes))
    return draft.read(REPAIR_LOG)
