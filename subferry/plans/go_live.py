"""Publish migrated rows from a target folder to the live relational database."""

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subferry.operators.joins import lookup_join
from subferry.plans.logins import SNAPSHOT_LOGIN_ID
from subferry.plans.wide_catalog import WIDE_LOOKUPS
from subferry.sources import outputs
from subferry.sources.database import Database, create_tables
from subferry.sources.database_writes import write_parent_child_rows, write_lookup_rows
from subferry.sources.live import LIVE_TABLES
from subferry.sources.scratch import scratch_scope
from subferry.sources.tables import Table
from subferry.sources.target import Release, Target

_REPORT_SCHEMA = pa.schema(
    {"table_name": pa.string(), "offered": pa.int64(), "written": pa.int64()}
)


def _added_rows(release: Release, table: Table) -> DataFrame:
    """Return the rows written by migration jobs, excluding those from the snapshot."""
    return release.read(table).filter(
        F.col("release" if "release" in table.columns else "source_ord").isNotNull()
    )


class Publication:
    """Writes a release to a database and tracks how its lookup table ids map to live ids."""

    def __init__(self, release: Release, database: Database):
        self._release, self._database = release, database
        self._moves: dict[Table, DataFrame | None] = {}
        self.report: list[dict] = []

    def send_list(self, table: Table) -> None:
        """Insert a lookup table's migrated rows whose natural keys are not yet in the database."""
        if self._release.holds(table):
            live_table = LIVE_TABLES[table]
            df = _added_rows(self._release, table)
            create_tables(self._database, [live_table])
            submitted, written, self._moves[table] = write_lookup_rows(
                self._database, live_table, df
            )
            self.report.append(
                {"table_name": table.name, "offered": submitted, "written": written}
            )

    def with_live_ids(self, df: DataFrame, foreign_key: str, table: Table) -> DataFrame:
        """Remap ``foreign_key`` to the live database ids of an already published lookup table."""
        if self._moves.get(table) is None:
            return df
        joined = lookup_join(
            df,
            self._moves[table].withColumnRenamed("id", foreign_key),
            [foreign_key],
            "id",
        )
        return joined.withColumn(
            foreign_key, F.coalesce("live_id", foreign_key)
        ).select(df.columns)

    def send_families(self, parent: Table, df: DataFrame, *children: Table) -> None:
        """Write the columns in ``df`` to the parent table, plus the child rows of each parent that is written."""
        live_parent, *live_children = (
            LIVE_TABLES[table] for table in (parent, *children)
        )
        create_tables(self._database, [live_parent, *live_children])
        columns = df.drop("id").columns if live_parent.assigns_ids else df.columns
        projected_parent = replace(
            live_parent,
            types={
                name: dtype
                for name, dtype in live_parent.types.items()
                if name in columns
            },
        )
        nested_df = df.select(
            F.col("id").alias("parent_id"),
            F.struct(*projected_parent.types).alias(projected_parent.name),
        )
        for child, live_child in zip(children, live_children):
            child_df = self._release.read(child).select(
                live_child.key[0], F.struct(*live_child.types)
            )
            nested_df = nested_df.join(
                child_df.toDF("parent_id", live_child.name), "parent_id", "left"
            )
        submitted, written = write_parent_child_rows(
            self._database,
            [projected_parent, *live_children],
            nested_df.drop("parent_id"),
        )
        self.report += [
            {"table_name": table.name, "offered": submitted, "written": written}
            for table in (live_parent, *live_children)
        ]


def publish_release(release: Release, database: Database) -> list[dict]:
    """Write a release's migrated rows to the database in foreign key dependency order."""
    publication = Publication(release, database)
    for table, live_table in LIVE_TABLES.items():
        if live_table.is_list:
            publication.send_list(table)
    if release.holds(outputs.PROFILE):
        df = publication.with_live_ids(
            _added_rows(release, outputs.SUBSCRIPTION), "plan_id", outputs.PLAN
        )
        publication.send_families(
            outputs.SUBSCRIPTION,
            df,
            outputs.DETAIL,
            outputs.PROFILE,
            outputs.INSTALLATION,
        )
    if SNAPSHOT_LOGIN_ID in release.progress:
        df = release.read(outputs.USER).filter(
            F.col("id") > release.progress[SNAPSHOT_LOGIN_ID]
        )
        publication.send_families(
            outputs.USER, df, outputs.USER_SUBSCRIPTION, outputs.USER_ROLE
        )
    if release.holds(outputs.WIDE_SUBSCRIPTION):
        # The second phone number is maintained only in the live table, so exclude it from the upsert.
        df = _added_rows(release, outputs.WIDE_SUBSCRIPTION).drop("cpnum_2")
        for lookup in WIDE_LOOKUPS:
            df = publication.with_live_ids(df, lookup.reference, lookup.table)
        publication.send_families(outputs.WIDE_SUBSCRIPTION, df)
    return publication.report


def publish_to_database(
    spark: SparkSession, target: str, database: Database
) -> DataFrame:
    """Write a target folder's migrated rows to the live database and return submitted and written counts per table.

    Missing tables are created and existing ones are used as is. Rows created in the live system since the snapshot
    are preserved: plans, servers and groupings are matched by name, and subscriptions are remapped to their plan's
    existing or newly assigned live id. The database generates login ids. Existing subscriptions and logins are
    skipped along with their child rows; only wide rows are upserted. Safe to rerun after a failure.
    """
    with scratch_scope():
        report = publish_release(Target(spark, target).latest(), database)
    return spark.createDataFrame(pa.Table.from_pylist(report, _REPORT_SCHEMA))
