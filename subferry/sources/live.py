"""Table definitions for the new system's live database, and baseline snapshots for migrations."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.sources import outputs
from subferry.sources.control_totals import compute_control_totals
from subferry.sources.database import Database, DatabaseTable, read_rows
from subferry.sources.inputs import LIVE_LINK, LIVE_ROLE, TARGET_CODE
from subferry.sources.tables import Table, write_source_tables
from subferry.sources.target import Release, Target

# The live database stores each code list in a separate table.
CODE_TABLES = (
    Table("subscription_status", "id bigint, status"),
    Table("subscription_mode", "id bigint, name"),
    Table("disconnection_mode", "id bigint, name"),
    Table("connection_type", "id bigint, name"),
)

_LINEAGE_COLUMNS = ("source_ord", "release")
# Progress key that stores the release number of the latest snapshot.
_SNAPSHOT_RELEASE = "snapshot_release"


def live_table(table: Table, **options) -> DatabaseTable:
    """Build the database table definition for a published table, excluding lineage columns."""
    types = {
        field.name: field.dataType.simpleString()
        for field in table.schema
        if field.name not in _LINEAGE_COLUMNS
    }
    return DatabaseTable(table.name, types, **options)


# Parent tables are listed before their child tables.
LIVE_TABLES = {
    **{table: live_table(table) for table in CODE_TABLES},
    outputs.SERVER: live_table(outputs.SERVER, key=("location",), is_list=True),
    outputs.GROUPING: live_table(outputs.GROUPING, key=("name",), is_list=True),
    outputs.PLAN: live_table(outputs.PLAN, key=outputs.PLAN_KEY, is_list=True),
    outputs.SUBSCRIPTION: live_table(outputs.SUBSCRIPTION),
    # A detail row may outlive its subscription. A new subscription's detail overwrites the orphaned row.
    outputs.DETAIL: live_table(outputs.DETAIL, overwrites=True),
    outputs.PROFILE: live_table(outputs.PROFILE, parent=outputs.SUBSCRIPTION.name),
    outputs.INSTALLATION: live_table(
        outputs.INSTALLATION, parent=outputs.SUBSCRIPTION.name
    ),
    outputs.USER: live_table(outputs.USER, key=("username",), assigns_ids=True),
    **{
        table: live_table(table, key=tuple(table.columns), parent=outputs.USER.name)
        for table in (outputs.USER_SUBSCRIPTION, outputs.USER_ROLE)
    },
    outputs.WIDE_PLAN: live_table(
        outputs.WIDE_PLAN, key=outputs.PLAN_KEY, is_list=True
    ),
    outputs.WIDE_GROUPING: live_table(
        outputs.WIDE_GROUPING, key=("name",), is_list=True
    ),
    outputs.WIDE_SERVER: live_table(
        outputs.WIDE_SERVER, key=("location",), is_list=True
    ),
    outputs.WIDE_SUBSCRIPTION: live_table(outputs.WIDE_SUBSCRIPTION, overwrites=True),
}


def read_live(
    spark: SparkSession, database: Database, table: Table, *columns: str
) -> DataFrame:
    """Read ``columns`` (all by default) of a table from the live database. Rows are fetched at evaluation time."""
    db_table = LIVE_TABLES[table]
    projection = Table(
        table.name,
        ", ".join(
            f"{name} {db_table.types[name]}" for name in columns or db_table.types
        ),
    )
    return read_rows(
        spark,
        database,
        table.name,
        projection.schema,
        "id" if "id" in db_table.types else db_table.key[0],
    )


def snapshot_database(
    spark: SparkSession, database: Database, landing: str
) -> DataFrame:
    """Snapshot the live database into the landing directory and return the control totals of its tables.

    Tasks read in separate transactions, so use a database with no concurrent writes, or a paused replica.
    """
    code_dfs = (
        read_live(spark, database, table).select(F.lit(table.name), "*")
        for table in CODE_TABLES
    )
    table_mapping = {table.baseline: table for table in LIVE_TABLES if table.baseline}
    table_mapping |= {
        LIVE_LINK: outputs.USER_SUBSCRIPTION,
        LIVE_ROLE: outputs.USER_ROLE,
    }
    snapshot_dfs = {
        TARGET_CODE: reduce(DataFrame.union, code_dfs).toDF(*TARGET_CODE.columns)
    }
    snapshot_dfs |= {
        snapshot_table: read_live(spark, database, table)
        for snapshot_table, table in table_mapping.items()
    }
    write_source_tables(spark, landing, snapshot_dfs)
    return compute_control_totals(spark, landing, snapshot_dfs)


def publish_snapshot(
    target: Target, database: Database, tables: Iterable[Table]
) -> None:
    """Publish a database snapshot of ``tables`` as the baseline for subsequent jobs on the target.

    Data derived from an earlier snapshot is not carried forward, so a directory used by a migration is rejected.
    """
    with target.publishing() as draft:
        if draft.number > 1 and _SNAPSHOT_RELEASE not in draft.progress:
            raise ValueError(
                f"{target.folder} holds other work; a snapshot needs a target folder of its own"
            )
        draft.start_afresh()
        for table in tables:
            draft.replace(
                table, table.conform(read_live(target.spark, database, table))
            )
        draft.progress[_SNAPSHOT_RELEASE] = draft.number


def get_baseline_snapshot(release: Release) -> Release:
    """Return the latest database snapshot published to the target, falling back to the one in its source directory."""
    return Release(release.target, release.progress.get(_SNAPSHOT_RELEASE, 0))
